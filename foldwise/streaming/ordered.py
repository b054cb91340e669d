"""Apply a topic's records in offset order, in whatever order its files arrive.

A file source may bring later offsets first, and may bring a record twice.
Each micro-batch is therefore put with the records that still wait, and only
those before the first missing offset of their partition go on.  They are
folded onto the users' stored states.  Everything a micro-batch changes is
published by one commit under its batch id, so a batch that is run again
changes nothing.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldwise.functions import avro
from foldwise.operators import changelog as cl
from foldwise.plans import events as ev
from foldwise.plans.rejects import avro_rejects_from
from foldwise.plans.users import user_state_records
from foldwise.sources.published import PublishedTables
from foldwise.sources.topics import read_topic_stream
from foldwise.sources.workspace import stored

#: Offsets of a partition that one task looks through for the first missing one.
SPAN = 1 << 16
#: Micro-batches after which the changed states are merged into one folder.
MERGE_EVERY = 20

CHANGELOG = "id string, partition int, offset bigint, ts timestamp, deleted boolean, firstName string, lastName string, emailAddress string, validated boolean"
REJECTS = "source string, partition int, offset bigint, reason string, position string"
STATE_RECORDS = "partition int, offset bigint, key binary, value binary, topic string"

#: From a batch's changelog and its rejected records: the tables to add to.
Outputs = Callable[[DataFrame, Callable[[], DataFrame]], dict[str, DataFrame]]


def unbroken_until(records: DataFrame, read: dict[str, int]) -> dict[str, int]:
    """For each partition of ``records`` the first offset that is missing, counted on from ``read``.

    Offsets are counted by ranges first; only the range in which a partition
    breaks off is looked at offset by offset.
    """
    start = _position(read)
    offsets = records.where(F.col("offset") >= start).select("partition", "offset", start.alias("start"), F.floor(F.col("offset") / SPAN).alias("range")).distinct()
    first = F.greatest(F.col("range") * SPAN, "start")
    ranges = offsets.groupBy("partition", "start", "range").agg(F.count("*").alias("n"))
    following = F.floor(F.col("start") / SPAN) + F.row_number().over(Window.partitionBy("partition").orderBy("range")) - 1
    broken = F.when(F.col("range") != following, following).when(F.col("n") < (F.col("range") + 1) * SPAN - first, F.col("range"))
    ends = ranges.select("partition", "range", broken.alias("broken")).groupBy("partition").agg(F.coalesce(F.min("broken"), F.max("range") + 1).alias("last_range"))
    near = offsets.join(ends, "partition").where("range = last_range")
    nth = F.row_number().over(Window.partitionBy("partition").orderBy("offset"))
    runs = near.select("partition", (F.col("offset") == first + nth - 1).alias("in_run")).groupBy("partition").agg(F.count_if("in_run").alias("run"))
    until = F.greatest(F.col("last_range") * SPAN, start) + F.coalesce("run", F.lit(0))
    return read | {str(p): n for p, n in ends.join(runs, "partition", "left").select("partition", until).collect()}


def _position(read: dict[str, int]) -> Column:
    """The offset up to which a row's partition has been read."""
    if not read:
        return F.lit(0).cast("bigint")
    known = F.create_map(*[F.lit(v).cast("bigint" if i % 2 else "int") for item in read.items() for i, v in enumerate(item)])
    return F.coalesce(F.try_element_at(known, F.col("partition")), F.lit(0).cast("bigint"))


def _latest_states(states: DataFrame) -> DataFrame:
    """Each id's last changelog row."""
    rest = [c for c in states.columns if c != "id"]
    return states.groupBy("id").agg(F.max_by(F.struct(*rest), "offset").alias("last")).select("id", "last.*").select(*states.columns)


def _as_events(states: DataFrame) -> DataFrame:
    """Live states as events before all others, for the fold to go on from."""
    return states.where("not deleted").select(
        F.col("id").alias("key"), "partition", F.lit(-1).cast("bigint").alias("offset"), F.col("ts").alias("timestamp"), F.lit("UserUpdated").alias("kind"), *cl.STATE_FIELDS
    )


def run_in_order(spark: SparkSession, source: str, registry: DataFrame, out_dir: str, outputs: Outputs,
                 max_files: int | None = None, trigger: dict | None = None, gaps: bool = False) -> PublishedTables:
    """Fold the Avro user topic as it is read and add what ``outputs`` gives to the tables below ``out_dir``.

    The topic's offsets must have no gaps, or ``gaps`` must say that they may:
    a broker that removes old records leaves gaps, but keeps its order, so
    records then go on as they come.
    """
    schemas = ev.schemas_named(registry, ev.USER_EVENT_RECORDS)
    records = ev.with_user_event(read_topic_stream(spark, source, max_files), schemas)

    def apply(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        tables = PublishedTables(session, out_dir)
        if batch_id <= tables.number:
            return
        read = tables.facts.get("read", {})
        waiting = [*tables.folders.get("waiting", []), tables.write(batch, "waiting")]
        known = tables.read_folders(waiting, batch.schema)
        if gaps:
            until = read | {str(p): n for p, n in known.groupBy("partition").agg(F.max("offset") + 1).collect()}
        else:
            until = unbroken_until(known, read)
        due = known.where((F.col("offset") >= _position(read)) & (F.col("offset") < _position(until))).dropDuplicates(["partition", "offset"])
        if known.where(F.col("offset") >= _position(until)).isEmpty():
            waiting = []

        due = stored(due, "due_records")
        events = ev.user_events(due)
        before = tables.read("states", CHANGELOG)
        touched = _latest_states(before.join(events.select(F.col("key").alias("id")).distinct(), "id", "left_semi"))
        folded = stored(events.unionByName(_as_events(touched), allowMissingColumns=True), "user_events")
        changes = stored(cl.fold_changelog(folded).where("offset >= 0"), "changelog")

        def rejects() -> DataFrame:
            return avro_rejects_from(due, folded, [s.schema_id for s in schemas]).drop("timestamp")

        added = {name: tables.write(frame, name) for name, frame in outputs(changes, rejects).items()}
        added["states"] = tables.write(_latest_states(changes), "states")
        replaced = {"waiting": waiting}
        if len(tables.folders.get("states", [])) >= MERGE_EVERY:
            every = tables.read_folders([*tables.folders["states"], added.pop("states")], CHANGELOG)
            replaced["states"] = [tables.write(_latest_states(every), "states")]
        tables.publish(batch_id, added, replaced, {"read": until})

    checkpoint = os.path.join(out_dir, "_checkpoints", "ordered")
    query = records.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()
    query.awaitTermination()
    return PublishedTables(spark, out_dir)


def materialize_users(spark: SparkSession, source: str, registry: DataFrame, out_dir: str, **options) -> PublishedTables:
    """Keep the user table, the user-state topic and the quarantine below ``out_dir`` up to date.

    Read the results with :func:`current_users`, and with ``read("users-state",
    STATE_RECORDS)`` and ``read("quarantine", REJECTS)`` of the returned tables.
    """
    upserted = avro.schema_by_name(avro.registry_schemas(registry), "UserUpserted")

    def outputs(changes: DataFrame, rejects: Callable[[], DataFrame]) -> dict[str, DataFrame]:
        topic = user_state_records(changes, upserted).withColumn("topic", F.lit("users-state"))
        return {"users-state": topic.repartition("key").sortWithinPartitions("partition", "offset"), "quarantine": rejects()}

    return run_in_order(spark, source, registry, out_dir, outputs, **options)


def current_users(tables: PublishedTables) -> DataFrame:
    """The user table as of the latest commit, in stored column names."""
    return cl.to_stored_columns(_latest_states(tables.read("states", CHANGELOG)).where("not deleted"))
