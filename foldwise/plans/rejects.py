"""Records of the user topics that cannot be applied, and the typed event table.

Reasons: ``malformed`` (the value cannot be decoded), ``unknown_schema``
(framed Avro with an id that is not a user event), ``missing_type`` (JSON
record without an EventType header) and ``unknown_user`` (a validation of a
user that does not exist at that point).  A tombstone is recognised before
any parsing, so a bad record never deletes a user.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.avro import frame_schema_id
from foldwise.functions.text import record_position, utc_day, utf8_text
from foldwise.operators import changelog as cl
from foldwise.plans import events as ev
from foldwise.sources.workspace import fresh_dir, stored

REJECT_COLUMNS = ["source", "partition", "offset", "reason", "position"]


def reject_rows(df: DataFrame, source: str) -> DataFrame:
    """Records with a ``reason`` as rows of a quarantine table, and their timestamp."""
    return df.select(
        F.lit(source).alias("source"),
        "partition",
        "offset",
        "reason",
        record_position(F.col("topic"), F.col("partition"), F.col("offset")).alias("position"),
        "timestamp",
    )


def avro_rejects_from(records_with_ev: DataFrame, events: DataFrame, user_ids: list[int]) -> DataFrame:
    """Avro user-topic rejects with their record timestamp."""
    undecodable = records_with_ev.where(F.col("value").isNotNull() & F.col("ev").isNull())
    sid = frame_schema_id(F.col("value"))
    reason = F.when(sid.isNotNull() & ~sid.isin(user_ids), F.lit("unknown_schema")).otherwise(F.lit("malformed"))
    bad = undecodable.select("topic", "partition", "offset", "timestamp", reason.alias("reason"))
    refused = cl.rejected_validations(events)
    unknown = (
        events.where(F.col("kind") == F.lit("UserValidated"))
        .select("topic", "partition", "offset", "timestamp")
        .join(refused, ["partition", "offset"], "left_semi")
        .withColumn("reason", F.lit("unknown_user"))
    )
    return reject_rows(bad.unionByName(unknown), "avro")


def avro_rejects(spark: SparkSession, tables_dir: str, with_timestamp: bool = False) -> DataFrame:
    schemas = ev.schemas_named(ev.read_registry(spark, tables_dir), ev.USER_EVENT_RECORDS)
    records = stored(ev.with_user_event(ev.user_records(spark, tables_dir), schemas), "user_records")
    out = avro_rejects_from(records, ev.user_events(records), [s.schema_id for s in schemas])
    return out if with_timestamp else out.drop("timestamp")


def json_unknown_validations(events: DataFrame) -> DataFrame:
    """JSON validations that name no user created before them, in (timestamp, partition, offset) order."""
    order = F.struct("timestamp", "partition", "offset")
    first_created = (
        events.where(F.col("kind") == F.lit("UserCreated")).groupBy("id").agg(F.min(order).alias("c_at"))
    )
    v = events.where(F.col("kind") == F.lit("UserValidated")).withColumn("v_at", order)
    return (
        v.join(first_created, "id", "left")
        .where(F.col("c_at").isNull() | (F.col("v_at") < F.col("c_at")))
        .select("partition", "offset")
    )


def unusable_json(records_with_ev: DataFrame) -> DataFrame:
    """JSON user records that no earlier or later record could make good, with their record timestamp."""
    et = F.col("event_type")
    reason = (
        F.when(et.isNull(), F.lit("missing_type"))
        .when(et.isin("UserCreated", "UserValidated") & F.col("ev").isNull(), F.lit("malformed"))
    )
    return reject_rows(records_with_ev.withColumn("reason", reason).where(F.col("reason").isNotNull()), "json")


def json_rejects_from(records_with_ev: DataFrame) -> DataFrame:
    """JSON user-topic rejects with their record timestamp."""
    events = records_with_ev.where(F.col("ev").isNotNull()).select(
        "topic", "partition", "offset", "timestamp", *[F.col("ev")[c].alias(c) for c in ev.EVENT_COLUMNS]
    )
    unknown = (
        events.join(json_unknown_validations(events), ["partition", "offset"], "left_semi")
        .select("topic", "partition", "offset", "timestamp")
        .withColumn("reason", F.lit("unknown_user"))
    )
    return unusable_json(records_with_ev).unionByName(reject_rows(unknown, "json"))


def json_rejects(spark: SparkSession, tables_dir: str, with_timestamp: bool = False) -> DataFrame:
    out = json_rejects_from(stored(ev.with_json_event(ev.json_records(spark, tables_dir)), "json_records"))
    return out if with_timestamp else out.drop("timestamp")


def all_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejects of both user topics with their record timestamps."""
    return avro_rejects(spark, tables_dir, True).unionByName(json_rejects(spark, tables_dir, True))


class RejectedRecord(RuntimeError):
    """Raised in strict mode for the first record that cannot be applied."""


def reject_bad_records_job(spark: SparkSession, tables_dir: str, quarantine: str, strict: bool = False) -> DataFrame:
    """Write the rejects to a quarantine table, or in strict mode fail on the first one."""
    rejects = all_rejects(spark, tables_dir).select(*REJECT_COLUMNS)
    if strict:
        first = rejects.orderBy("source", "partition", "offset").select("position", "reason").take(1)
        if first:
            raise RejectedRecord(f"record {first[0]['position']} rejected: {first[0]['reason']}")
    rejects.write.mode("overwrite").parquet(quarantine)
    return spark.read.parquet(quarantine)


def reject_bad_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User-topic records that cannot be applied, with reason and position, as written to quarantine."""
    return reject_bad_records_job(spark, tables_dir, os.path.join(fresh_dir(spark, "rejects"), "quarantine"))


def rejected_record_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejects per source, reason and UTC day of the record timestamp."""
    return (
        all_rejects(spark, tables_dir)
        .groupBy("source", "reason", utc_day(F.col("timestamp")).alias("date"))
        .agg(F.count(F.lit(1)).alias("rejects"))
    )


def land_user_events_job(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Write both user topics as one typed event table, and their rejects to quarantine."""
    avro_events = ev.decode_user_topic(spark, tables_dir).select(
        F.lit("avro").alias("source"), "partition", "offset", F.col("timestamp").alias("ts"), "key",
        *ev.EVENT_COLUMNS,
    )
    json_records = ev.with_json_event(ev.json_records(spark, tables_dir))
    json_events = json_records.where(F.col("ev").isNotNull()).select(
        F.lit("json").alias("source"), "partition", "offset", F.col("timestamp").alias("ts"),
        utf8_text(F.col("key")).alias("key"), *[F.col("ev")[c].alias(c) for c in ev.EVENT_COLUMNS],
    )
    paths = {"events": os.path.join(out_dir, "events"), "quarantine": os.path.join(out_dir, "quarantine")}
    avro_events.unionByName(json_events).write.mode("overwrite").partitionBy("source").parquet(paths["events"])
    all_rejects(spark, tables_dir).select(*REJECT_COLUMNS).write.mode("overwrite").parquet(paths["quarantine"])
    return paths


def land_user_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both user topics as one typed event table with source and kind columns."""
    paths = land_user_events_job(spark, tables_dir, fresh_dir(spark, "land_user_events"))
    return spark.read.parquet(paths["events"]).select(
        "source", "partition", "offset", "ts", "key", *ev.EVENT_COLUMNS
    )

