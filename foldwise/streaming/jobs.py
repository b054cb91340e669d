"""Structured Streaming versions of the shop's jobs.

Each job reads a topic as a stream (a folder of topic files here, or
``format("kafka")`` via :func:`foldwise.sources.topics.read_kafka_stream`),
keeps its own checkpoint, and can be stopped and started again: a restart
resumes from the checkpoint without losing or repeating output.  Jobs run with
``trigger(availableNow=True)`` by default, which processes what is there in
bounded micro-batches and stops; pass another trigger to keep them running.

The ``*_stream`` functions at the bottom run a job over a topic table twice
(the second run is a restart with nothing new) and return its output as a
DataFrame.
"""

from __future__ import annotations

import math
import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from foldwise.functions import avro
from foldwise.functions.text import utc_day, uuid_from
from foldwise.operators import changelog as cl
from foldwise.plans import events as ev
from foldwise.plans.json_topic import log_lines
from foldwise.sources import sinks
from foldwise.sources.topics import ORDER_TOPIC, USER_TOPIC_AVRO, USER_TOPIC_JSON, read_topic_stream, table_path
from foldwise.sources.workspace import fresh_dir
from foldwise.streaming import enrichment, ordered, persister, stateful

AVAILABLE_NOW = {"availableNow": True}


def _checkpoint(out_dir: str, name: str = "checkpoint") -> str:
    return os.path.join(out_dir, "_checkpoints", name)


def _run(writer, trigger: dict | None = None) -> None:
    query = writer.trigger(**(trigger or AVAILABLE_NOW)).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---------------------------------------------------------------- streaming plans


def user_events_stream(spark: SparkSession, source: str, schemas: list[avro.AvroSchema], max_files: int | None = None) -> DataFrame:
    """Decoded user events of a user-topic stream (tombstones and fully decoded records)."""
    return ev.user_events(ev.with_user_event(read_topic_stream(spark, source, max_files), schemas))


def orders_stream(spark: SparkSession, source: str, schemas: list[avro.AvroSchema], max_files: int | None = None) -> DataFrame:
    return ev.orders_from(read_topic_stream(spark, source, max_files), schemas)


# ---------------------------------------------------------------- jobs


def user_changelog_stream_job(spark: SparkSession, source: str, registry: DataFrame, out_dir: str, **options) -> DataFrame:
    """Add the user topic's changelog to a table, each row once; returns the table so far.

    ``options`` are those of :func:`foldwise.streaming.ordered.run_in_order`.
    """
    tables = ordered.run_in_order(spark, source, registry, out_dir, lambda changes, rejects: {"changelog": changes}, **options)
    return tables.read("changelog", ordered.CHANGELOG)


def validated_users_stream_job(spark: SparkSession, source: str, registry: DataFrame, out_dir: str, **options) -> DataFrame:
    """Add (id, fullName) of each validated state to a table as the changelog is folded; returns the table so far."""
    name = cl.full_name(F.col("firstName"), F.col("lastName")).alias("fullName")

    def outputs(changes: DataFrame, rejects) -> dict[str, DataFrame]:
        return {"validated_users": cl.validated_states(changes).select("partition", "offset", "id", name)}

    tables = ordered.run_in_order(spark, source, registry, out_dir, outputs, **options)
    return tables.read("validated_users", "partition int, offset bigint, id string, fullName string")


def signup_mails_stream_job(spark: SparkSession, source: str, registry: DataFrame, out_dir: str,
                            max_files: int | None = None, trigger: dict | None = None) -> str:
    """Append a sign-up mail per UserCreated record to an outbox, once per mail across retries and restarts."""
    schemas = ev.schemas_named(registry, ev.USER_EVENT_RECORDS)
    outbox = os.path.join(out_dir, "outbox")
    mails = user_events_stream(spark, source, schemas, max_files).where(F.col("kind") == F.lit("UserCreated"))
    mails = mails.select("partition", "offset", "id", "firstName", "lastName", "emailAddress", "validated").withColumn(
        "mail_id", uuid_from("signup", F.col("id"), F.lit("signup"), F.col("partition"), F.col("offset"))
    )

    def deliver(batch: DataFrame, batch_id: int) -> None:
        sinks.append_once(batch, outbox, "mail_id")

    _run(mails.writeStream.foreachBatch(deliver).option("checkpointLocation", _checkpoint(out_dir)), trigger)
    return outbox


def orders_per_user_per_day_stream_job(spark: SparkSession, source: str, registry: DataFrame, out_dir: str,
                                       max_files: int | None = None, trigger: dict | None = None) -> str:
    """Keep running per-user daily counts: each micro-batch writes its updated counts under its batch id.

    No watermark: late records still count.  Copies of one record (the same
    position read twice) are counted once.
    """
    schemas = ev.schemas_named(registry, ev.ORDER_RECORDS)
    updates = os.path.join(out_dir, "updates")
    counts = (
        orders_stream(spark, source, schemas, max_files)
        .dropDuplicates(["partition", "offset"])
        .groupBy(F.col("userId").alias("id"), utc_day(F.col("ts")).alias("date"))
        .agg(F.count(F.lit(1)).alias("orderCount"))
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch(batch, updates, batch_id)

    _run(counts.writeStream.outputMode("update").foreachBatch(publish)
         .option("checkpointLocation", _checkpoint(out_dir)), trigger)
    return updates


def latest_counts(spark: SparkSession, updates: str) -> DataFrame:
    """The current count of each (id, date) from the per-batch updates."""
    u = spark.read.parquet(updates)
    return u.groupBy("id", "date").agg(F.max_by(F.col("orderCount"), F.col("batch")).alias("orderCount"))


def closed_daily_windows_stream_job(spark: SparkSession, source: str, registry: DataFrame, out_dir: str,
                                    max_files: int | None = None, trigger: dict | None = None,
                                    grace: str = "0 seconds") -> str:
    """Emit each user's daily count once, when the stream's event time passes the day's end.

    A watermark with no delay closes a day as soon as any record reaches its
    end; later records of that day are dropped (and reported by Spark as
    rows dropped by the watermark).
    """
    schemas = ev.schemas_named(registry, ev.ORDER_RECORDS)
    out = os.path.join(out_dir, "closed_days")
    counts = (
        orders_stream(spark, source, schemas, max_files)
        .withWatermark("ts", grace)
        .dropDuplicates(["partition", "offset", "ts"])
        .groupBy(F.col("userId").alias("id"), F.window("ts", "1 day").alias("w"))
        .agg(F.count(F.lit(1)).alias("orderCount"))
        .select("id", utc_day(F.col("w.start")).alias("date"), "orderCount")
    )
    _run(counts.writeStream.format("parquet").option("path", out)
         .option("checkpointLocation", _checkpoint(out_dir)).outputMode("append"), trigger)
    return out


def enrich_orders_stream_job(spark: SparkSession, user_source: str, order_source: str, registry: DataFrame,
                             out_dir: str, max_files: int | None = None, trigger: dict | None = None) -> str:
    """Enrich orders with the buyer's current e-mail as both topics stream in, keyed by order id.

    Copies of one order record (the same position read twice) are enriched
    once.  Files may arrive in any order of offsets.
    """
    user_schemas = ev.schemas_named(registry, ev.USER_EVENT_RECORDS)
    order_schemas = ev.schemas_named(registry, ev.ORDER_RECORDS)
    users = user_events_stream(spark, user_source, user_schemas, max_files).where(F.col("key").isNotNull()).select(
        F.col("key").alias("userId"), F.col("timestamp").alias("ts"), "partition", "offset", "kind", "emailAddress",
    )
    orders = orders_stream(spark, order_source, order_schemas, max_files)
    out, kept = os.path.join(out_dir, "orders_enriched"), os.path.join(out_dir, "kept")

    def enrich(batch: DataFrame, batch_id: int) -> None:
        enrichment.enrich_batch(batch, batch_id, out, kept)

    _run(users.unionByName(orders, allowMissingColumns=True).writeStream.foreachBatch(enrich)
         .option("checkpointLocation", _checkpoint(out_dir)), trigger)
    return out


def validation_reminders_stream_start(spark: SparkSession, source: str, registry: DataFrame, out_dir: str,
                                      delay_ms: int, trigger: dict | None = None):
    """Start the processing-time reminder job; returns the running query (stop it when done)."""
    schemas = ev.schemas_named(registry, ev.USER_EVENT_RECORDS)
    person = F.when(~F.col("kind").isin("UserValidated", "Tombstone"), F.to_json(F.struct(*cl.STATE_FIELDS)))
    events = user_events_stream(spark, source, schemas).where(F.col("key").isNotNull()).select(
        F.pmod(F.xxhash64("key"), F.lit(stateful.USER_GROUPS)).alias("group"), "key", "offset", "kind", person.alias("person")
    )
    reminders = events.groupBy("group").applyInPandasWithState(
        stateful.for_each_user(stateful.reminder_timer(delay_ms)),
        stateful.REMINDER_EVENT_SCHEMA,
        stateful.GROUP_STATE_SCHEMA,
        "append",
        GroupStateTimeout.ProcessingTimeTimeout,
    ).select(
        "id", "event", F.timestamp_millis("at_ms").alias("at"), F.timestamp_millis("due_ms").alias("due_at"),
        "firstName", "lastName", "emailAddress",
    )
    out = os.path.join(out_dir, "reminders")
    writer = (reminders.writeStream.format("parquet").option("path", out)
              .option("checkpointLocation", _checkpoint(out_dir)).outputMode("append"))
    return writer.trigger(**(trigger or {"processingTime": "1 second"})).start(), out


def topic_fanout_job(spark: SparkSession, source: str, out_dir: str, trigger: dict | None = None) -> dict[str, str]:
    """Run the user persister and the sign-up mailer as two consumers of the JSON user topic.

    Each has its own checkpoint, so each reads every record and keeps its own
    position; stopping or replaying one does not affect the other.  Read the
    persister's user table with :func:`foldwise.streaming.persister.persisted_table`.
    """
    paths = {name: os.path.join(out_dir, name) for name in ("persister", "mailer")}

    def persist(batch: DataFrame, batch_id: int) -> None:
        persister.persist_batch(batch, batch_id, paths["persister"])

    def mail(batch: DataFrame, batch_id: int) -> None:
        mails = ev.json_events(ev.with_json_event(batch)).where(F.col("kind") == F.lit("UserCreated"))
        mail_id = uuid_from("signup-json", F.col("partition"), F.col("offset"))
        sinks.append_once(mails.withColumn("mail_id", mail_id), os.path.join(paths["mailer"], "outbox"), "mail_id")

    def consumer(name: str, handle):
        def consume(batch: DataFrame, batch_id: int) -> None:
            handle(batch, batch_id)
            positions = batch.groupBy("partition").agg(F.count(F.lit(1)).alias("records"), F.max("offset").alias("last_offset"))
            sinks.write_batch(positions.withColumn("consumer", F.lit(name)), os.path.join(paths[name], "positions"), batch_id)
        return consume

    for name, handle in (("persister", persist), ("mailer", mail)):
        _run(read_topic_stream(spark, source).writeStream.foreachBatch(consumer(name, handle))
             .option("checkpointLocation", _checkpoint(out_dir, name)), trigger)
    return paths


def record_log_stream_job(spark: SparkSession, source: str, out_dir: str, trigger: dict | None = None) -> str:
    """Append one 'key: value' line per record to a text sink, from the earliest offset."""
    out = os.path.join(out_dir, "lines")
    lines = log_lines(read_topic_stream(spark, source)).select(F.col("line").alias("value"))
    _run(lines.writeStream.format("text").option("path", out)
         .option("checkpointLocation", _checkpoint(out_dir)).outputMode("append"), trigger)
    return out


# ---------------------------------------------------------------- queries over topic tables


def user_changelog_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The user changelog computed by the streaming fold, with a restart from its checkpoint."""
    out_dir = fresh_dir(spark, "user_changelog_stream")
    source, registry = table_path(tables_dir, USER_TOPIC_AVRO), ev.read_registry(spark, tables_dir)
    user_changelog_stream_job(spark, source, registry, out_dir)
    return user_changelog_stream_job(spark, source, registry, out_dir)


def materialize_user_state_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The user table kept by the streaming job, with a restart from its checkpoint."""
    out_dir = fresh_dir(spark, "materialize_user_state_stream")
    source, registry = table_path(tables_dir, USER_TOPIC_AVRO), ev.read_registry(spark, tables_dir)
    ordered.materialize_users(spark, source, registry, out_dir)
    return ordered.current_users(ordered.materialize_users(spark, source, registry, out_dir))


def validated_users_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated users streamed from the changelog fold, with a restart from the checkpoint."""
    out_dir = fresh_dir(spark, "validated_users_stream")
    source, registry = table_path(tables_dir, USER_TOPIC_AVRO), ev.read_registry(spark, tables_dir)
    validated_users_stream_job(spark, source, registry, out_dir)
    return validated_users_stream_job(spark, source, registry, out_dir)


def persist_users_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The user table of the JSON sign-up flow kept by the streaming persister, with a restart."""
    out_dir, source = fresh_dir(spark, "persist_users_stream"), table_path(tables_dir, USER_TOPIC_JSON)
    persister.persist_users_job(spark, source, out_dir)
    return persister.persisted_table(persister.persist_users_job(spark, source, out_dir))


def signup_mails_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sign-up outbox after the mailer stream ran, stopped and restarted."""
    out_dir = fresh_dir(spark, "signup_mails_stream")
    source, registry = table_path(tables_dir, USER_TOPIC_AVRO), ev.read_registry(spark, tables_dir)
    outbox = signup_mails_stream_job(spark, source, registry, out_dir)
    signup_mails_stream_job(spark, source, registry, out_dir)
    return spark.read.parquet(outbox).drop("mail_id")


def orders_per_user_per_day_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest running count of each (user, day) after the order stream ran and restarted."""
    out_dir = fresh_dir(spark, "orders_per_user_per_day_stream")
    source, registry = table_path(tables_dir, ORDER_TOPIC), ev.read_registry(spark, tables_dir)
    updates = orders_per_user_per_day_stream_job(spark, source, registry, out_dir)
    orders_per_user_per_day_stream_job(spark, source, registry, out_dir)
    return latest_counts(spark, updates)


def closed_daily_windows_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily counts emitted once per closed day by the watermarked order stream."""
    out_dir = fresh_dir(spark, "closed_daily_windows_stream")
    source, registry = table_path(tables_dir, ORDER_TOPIC), ev.read_registry(spark, tables_dir)
    out = closed_daily_windows_stream_job(spark, source, registry, out_dir)
    closed_daily_windows_stream_job(spark, source, registry, out_dir)
    return spark.read.parquet(out)


def enrich_orders_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders enriched as the user and order topics stream in together."""
    out_dir = fresh_dir(spark, "enrich_orders_stream")
    registry = ev.read_registry(spark, tables_dir)
    users, orders = table_path(tables_dir, USER_TOPIC_AVRO), table_path(tables_dir, ORDER_TOPIC)
    out = enrich_orders_stream_job(spark, users, orders, registry, out_dir)
    return spark.read.parquet(out).drop("batch")


def validation_reminders_stream(spark: SparkSession, tables_dir: str,
                                delay_ms: int = 30 * 86_400 * 1000, run_seconds: float = 0.0) -> DataFrame:
    """Reminder events (armed, cancelled, sent) of the processing-time reminder job.

    The job is started, left running for ``run_seconds`` after the topic is
    read, and stopped; with the default 30-day delay no reminder is due yet,
    so the result shows the armed and cancelled timers.
    """
    out_dir = fresh_dir(spark, "validation_reminders_stream")
    source, registry = table_path(tables_dir, USER_TOPIC_AVRO), ev.read_registry(spark, tables_dir)
    query, out = validation_reminders_stream_start(spark, source, registry, out_dir, delay_ms)
    try:
        # A long topic may take any time; a query that fails ends the wait.
        wait_until_idle(query, timeout_s=math.inf)
        if run_seconds:
            time.sleep(run_seconds)
            wait_until_idle(query, timeout_s=math.inf)
    finally:
        query.stop()
    return spark.read.parquet(out)


def wait_until_idle(query, timeout_s: float = 600.0, poll_s: float = 0.5) -> None:
    """Wait until a running query has processed its input.

    It then waits for its next trigger or, when its batches take longer than
    the trigger, has finished a batch that began after this call and found no
    new input.
    """
    deadline = time.monotonic() + timeout_s
    before = query.lastProgress.batchId if query.lastProgress else -1
    while time.monotonic() < deadline:
        if query.exception() is not None:
            raise query.exception()
        status, progress = query.status, query.lastProgress
        if progress is not None:
            waiting = not status["isDataAvailable"] and not status["isTriggerActive"]
            if waiting or (progress.batchId > before + 1 and progress.numInputRows == 0):
                return
        time.sleep(poll_s)
    raise TimeoutError("streaming query did not become idle in time")


def topic_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records consumed per consumer and partition, each consumer with its own position."""
    out_dir = fresh_dir(spark, "topic_fanout")
    paths = topic_fanout_job(spark, table_path(tables_dir, USER_TOPIC_JSON), out_dir)
    positions = [spark.read.parquet(os.path.join(p, "positions")) for p in paths.values()]
    both = positions[0].unionByName(positions[1])
    return both.groupBy("consumer", "partition").agg(
        F.sum("records").alias("records"), F.max("last_offset").alias("last_offset")
    )
