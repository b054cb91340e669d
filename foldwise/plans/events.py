"""Typed events from the raw topics of the shop.

The user topic carries framed Avro records of three kinds (UserCreated,
UserUpdated, UserValidated) and tombstones; the order topic carries framed
OrderPlaced records; the older JSON user topic names each record's kind in an
``EventType`` header.  Every function here keeps each record's position so
later steps can order a key's events and report bad records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions import avro
from foldwise.functions.jsoncodec import decode_user_json
from foldwise.functions.text import utf8_text
from foldwise.sources.topics import (
    ORDER_TOPIC,
    USER_TOPIC_AVRO,
    USER_TOPIC_JSON,
    distinct_records,
    header_value,
    read_topic,
    table_path,
)

USER_EVENT_RECORDS = ("UserCreated", "UserUpdated", "UserValidated")
ORDER_RECORDS = ("OrderPlaced",)
TOMBSTONE = "Tombstone"
EVENT_COLUMNS = ["kind", "id", "firstName", "lastName", "emailAddress", "validated"]


def read_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "schema_registry"))


def schemas_named(registry: DataFrame, names: tuple[str, ...]) -> list[avro.AvroSchema]:
    """The registry's schemas for the given simple record names."""
    return [s for s in avro.registry_schemas(registry) if s.name in names]


def user_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_records(read_topic(spark, table_path(tables_dir, USER_TOPIC_AVRO)))


def order_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_records(read_topic(spark, table_path(tables_dir, ORDER_TOPIC)))


def json_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_records(read_topic(spark, table_path(tables_dir, USER_TOPIC_JSON)))


def with_user_event(records: DataFrame, schemas: list[avro.AvroSchema]) -> DataFrame:
    """Records with the decoded struct ``ev`` (null when the value cannot be decoded)."""
    return avro.with_avro_decoded(records, "value", schemas, "ev")


def user_events(records_with_ev: DataFrame) -> DataFrame:
    """Decoded user events: one row per tombstone or fully decoded record.

    Columns: topic, partition, offset, timestamp, key (UTF-8), kind, id,
    firstName, lastName, emailAddress, validated.
    """
    ev = F.col("ev")
    kind = F.when(F.col("value").isNull(), F.lit(TOMBSTONE)).otherwise(
        F.element_at(F.split(ev["record_name"], r"\."), -1)
    )
    return (
        records_with_ev.where(F.col("value").isNull() | ev.isNotNull())
        .select(
            "topic",
            "partition",
            "offset",
            "timestamp",
            utf8_text(F.col("key")).alias("key"),
            kind.alias("kind"),
            ev["id"].alias("id"),
            ev["firstName"].alias("firstName"),
            ev["lastName"].alias("lastName"),
            ev["emailAddress"].alias("emailAddress"),
            ev["validated"].alias("validated"),
        )
    )


def decode_user_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Avro user topic as typed events (see :func:`user_events`)."""
    schemas = schemas_named(read_registry(spark, tables_dir), USER_EVENT_RECORDS)
    return user_events(with_user_event(user_records(spark, tables_dir), schemas))


def orders_from(records: DataFrame, schemas: list[avro.AvroSchema]) -> DataFrame:
    """Decoded OrderPlaced records: partition, offset, ts, id, userId, productId."""
    decoded = avro.with_avro_decoded(records, "value", schemas, "o")
    o = F.col("o")
    return decoded.where(o.isNotNull()).select(
        "partition",
        "offset",
        F.col("timestamp").alias("ts"),
        o["id"].alias("id"),
        o["userId"].alias("userId"),
        o["productId"].alias("productId"),
    )


def decode_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    schemas = schemas_named(read_registry(spark, tables_dir), ORDER_RECORDS)
    return orders_from(order_records(spark, tables_dir), schemas)


def with_json_event(records: DataFrame) -> DataFrame:
    """JSON records with ``event_type`` (last EventType header) and decoded struct ``ev``."""
    et = utf8_text(header_value(F.col("headers"), "EventType"))
    return records.withColumn("event_type", et).withColumn(
        "ev", decode_user_json(F.col("value"), F.col("event_type"))
    )


def json_events(records_with_ev: DataFrame) -> DataFrame:
    """Well-formed JSON user events: partition, offset, timestamp, kind, id, names, validated."""
    ev = F.col("ev")
    return records_with_ev.where(ev.isNotNull()).select(
        "partition", "offset", "timestamp", *[ev[c].alias(c) for c in EVENT_COLUMNS]
    )
