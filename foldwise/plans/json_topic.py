"""Jobs over the JSON user topic, and conversions between the JSON and Avro encodings.

Each JSON record names its kind in the last ``EventType`` header.  The
persister applies records in (timestamp, partition, offset) order: a sign-up
creates or replaces the user with the payload's id, a validation sets the
flag of a user that exists at that point.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions import avro
from foldwise.functions.jsoncodec import to_compact_json
from foldwise.functions.text import utf8_bytes, utf8_text, uuid_from
from foldwise.plans import events as ev
from foldwise.plans.rejects import json_rejects_from
from foldwise.sources import sinks
from foldwise.sources.topics import empty_headers, header_value, single_header
from foldwise.sources.workspace import fresh_dir


# route_by_event_type stated in DuckDB SQL over the raw topic table, used as a test oracle.
ROUTE_BY_EVENT_TYPE_SQL = """
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM user_topic_json),
t AS (
  SELECT "partition", "offset",
         decode(list_filter(headers, lambda h: h.key = 'EventType')[-1].value) AS event_type
  FROM r)
SELECT "partition", "offset", event_type,
       CASE WHEN event_type IS NULL THEN 'missing_type'
            WHEN event_type = 'UserCreated' THEN 'created'
            WHEN event_type = 'UserValidated' THEN 'validated'
            ELSE 'skipped' END AS route
FROM t
"""


def routed(records: DataFrame) -> DataFrame:
    """Records with ``event_type`` and ``route``: created, validated, missing_type or skipped."""
    et = utf8_text(header_value(F.col("headers"), "EventType"))
    route = (
        F.when(et.isNull(), F.lit("missing_type"))
        .when(et == F.lit("UserCreated"), F.lit("created"))
        .when(et == F.lit("UserValidated"), F.lit("validated"))
        .otherwise(F.lit("skipped"))
    )
    return records.withColumn("event_type", et).withColumn("route", route)


def route_by_event_type_job(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Write the routed records and the number of skipped records of this run."""
    r = routed(ev.json_records(spark, tables_dir)).select("partition", "offset", "event_type", "route")
    paths = {"routes": os.path.join(out_dir, "routes"), "report": os.path.join(out_dir, "report")}
    r.write.mode("overwrite").parquet(paths["routes"])
    written = spark.read.parquet(paths["routes"])
    written.groupBy("route").agg(F.count(F.lit(1)).alias("records")).write.mode("overwrite").parquet(paths["report"])
    return paths


def route_by_event_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each JSON record's handler by its last EventType header; a report beside the routes counts each."""
    return spark.read.parquet(route_by_event_type_job(spark, tables_dir, fresh_dir(spark, "route_by_event_type"))["routes"])


def json_topic_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed JSON user records as typed events."""
    return ev.json_events(ev.with_json_event(ev.json_records(spark, tables_dir)))


def persisted_users(events: DataFrame) -> DataFrame:
    """The user table the JSON persister builds from well-formed events.

    Per payload id the last sign-up wins; it is validated when it says so or
    when a validation follows it.  Two grouped aggregates; no per-user sort.
    """
    order = F.struct("timestamp", "partition", "offset")
    last_created = (
        events.where(F.col("kind") == F.lit("UserCreated"))
        .groupBy("id")
        .agg(
            F.max_by(F.struct("firstName", "lastName", "emailAddress", "validated"), order).alias("c"),
            F.max(order).alias("c_at"),
        )
    )
    last_validation = (
        events.where(F.col("kind") == F.lit("UserValidated")).groupBy("id").agg(F.max(order).alias("v_at"))
    )
    validated = F.col("c.validated") | F.coalesce(F.col("v_at") > F.col("c_at"), F.lit(False))
    return last_created.join(last_validation, "id", "left").select(
        "id",
        F.col("c.firstName").alias("first_name"),
        F.col("c.lastName").alias("last_name"),
        F.col("c.emailAddress").alias("email_address"),
        validated.alias("is_validated"),
    )


def persist_users_job(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Write the user table, the quarantine of refused records and the count of skipped types.

    The topic is parsed once into a table of routed records below ``out_dir``;
    the three outputs are read from it, so no record is parsed twice.
    """
    paths = {k: os.path.join(out_dir, k) for k in ("records", "users", "quarantine", "skipped")}
    ev.with_json_event(ev.json_records(spark, tables_dir)).write.mode("overwrite").parquet(paths["records"])
    records = spark.read.parquet(paths["records"])
    events = ev.json_events(records)
    persisted_users(events).write.mode("overwrite").parquet(paths["users"])
    json_rejects_from(records).drop("timestamp").write.mode("overwrite").parquet(paths["quarantine"])
    skipped = records.where(F.col("event_type").isNotNull() & ~F.col("event_type").isin("UserCreated", "UserValidated"))
    skipped.groupBy("event_type").agg(F.count(F.lit(1)).alias("records")).write.mode("overwrite").parquet(paths["skipped"])
    return paths


def persist_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored user table built from the JSON user topic."""
    paths = persist_users_job(spark, tables_dir, fresh_dir(spark, "persist_users"))
    return spark.read.parquet(paths["users"])


def signup_mails_json(spark: SparkSession, tables_dir: str, outbox: str | None = None) -> DataFrame:
    """One validation mail per well-formed JSON sign-up, each appended once to ``outbox``."""
    events = json_topic_decode(spark, tables_dir)
    mails = events.where(F.col("kind") == F.lit("UserCreated")).select(
        "partition", "offset", "id", "firstName", "lastName", "emailAddress"
    ).withColumn("mail_id", uuid_from("signup-json", F.col("partition"), F.col("offset")))
    return sinks.append_once(mails, outbox or fresh_dir(spark, "signup_json_outbox"), "mail_id").drop("mail_id")


def json_records_of(events: DataFrame) -> DataFrame:
    """Typed user events as JSON records with an EventType header, keyed by user id."""
    kind = F.col("kind")
    full = to_compact_json({c: F.col(c) for c in ["id", "firstName", "lastName", "emailAddress", "validated"]})
    only_id = to_compact_json({"id": F.col("id")})
    value = (
        F.when(kind.isin("UserCreated", "UserUpdated"), full)
        .when(kind == F.lit("UserValidated"), only_id)
    )
    headers = F.when(kind == F.lit("Tombstone"), empty_headers()).otherwise(single_header("EventType", utf8_bytes(kind)))
    key = F.when(kind == F.lit("Tombstone"), F.col("key")).otherwise(F.col("id"))
    return events.select(
        "partition", "offset", utf8_bytes(key).alias("key"), utf8_bytes(value).alias("value"), headers.alias("headers")
    )


def json_topic_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The decoded Avro user events re-encoded as JSON records."""
    return json_records_of(ev.decode_user_topic(spark, tables_dir))


def avro_records_of(events: DataFrame, schemas: list[avro.AvroSchema]) -> DataFrame:
    """JSON-decoded events as framed Avro records keyed by payload id; rows that cannot be encoded dropped."""
    created = avro.schema_by_name(schemas, "UserCreated")
    validated = avro.schema_by_name(schemas, "UserValidated")
    cols = {c: F.col(c) for c in ["id", "firstName", "lastName", "emailAddress", "validated"]}
    value = (
        F.when(F.col("kind") == F.lit("UserCreated"), avro.encode_record(created, cols))
        .when(F.col("kind") == F.lit("UserValidated"), avro.encode_record(validated, cols))
    )
    return events.select(
        "partition", "offset", "timestamp", utf8_bytes(F.col("id")).alias("key"), value.alias("value"),
        empty_headers().alias("headers"),
    ).where(F.col("value").isNotNull())


def avro_topic_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The JSON user topic moved to Avro, written to a topic export keeping per-key order."""
    schemas = avro.registry_schemas(ev.read_registry(spark, tables_dir))
    records = avro_records_of(json_topic_decode(spark, tables_dir), schemas)
    out = os.path.join(fresh_dir(spark, "avro_topic_encode"), "users-avro")
    sinks.append_records(records.withColumn("topic", F.lit("users")), out, order=["timestamp", "partition", "offset"])
    return spark.read.parquet(out).select("partition", "offset", "timestamp", "key", "value", "headers")


def topic_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The JSON user topic from its earliest offset, key and value as text, headers as they are."""
    return ev.json_records(spark, tables_dir).select(
        "topic", "partition", "offset", "timestamp",
        utf8_text(F.col("key")).alias("key"), utf8_text(F.col("value")).alias("value"), "headers",
    )


def log_lines(records: DataFrame) -> DataFrame:
    """One 'key: value' line per record, null written as the word null."""
    def text(name: str) -> F.Column:
        return F.coalesce(utf8_text(F.col(name)), F.lit("null"))

    return records.select("partition", "offset", F.concat(text("key"), F.lit(": "), text("value")).alias("line"))


def record_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A 'key: value' line for every record of the JSON user topic, also appended to a text sink."""
    lines = log_lines(ev.json_records(spark, tables_dir))
    sinks.append_lines(lines, fresh_dir(spark, "record_log"))
    return lines

