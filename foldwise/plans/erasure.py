"""Find and remove what is left of deleted users, as erasure requests demand."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.text import utf8_text
from foldwise.plans import events as ev
from foldwise.plans.requests import named_user, read_requests
from foldwise.plans.users import deleted_ids, read_user_store
from foldwise.sources.topics import ORDER_TOPIC, USER_TOPIC_AVRO, USER_TOPIC_JSON
from foldwise.sources.workspace import stored


def _at() -> Column:
    return F.concat_ws("@", "partition", "offset")


def references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user id that a record of any table names: id, source, position, recorded_at.

    A user record may name one id in its key and another in its body.  Keys
    count even where the body cannot be decoded.
    """
    def of_topic(records: DataFrame, source: str) -> DataFrame:
        ids = F.array_distinct(F.array(utf8_text(F.col("key")), F.col("ev.id")))
        return records.where("value is not null").select(F.explode(ids).alias("id"), F.lit(source).alias("source"), _at().alias("position"), F.col("timestamp").alias("recorded_at"))

    schemas = ev.schemas_named(ev.read_registry(spark, tables_dir), ev.USER_EVENT_RECORDS)
    sources = [
        of_topic(ev.with_user_event(ev.user_records(spark, tables_dir), schemas), USER_TOPIC_AVRO),
        of_topic(ev.with_json_event(ev.json_records(spark, tables_dir)), USER_TOPIC_JSON),
        ev.decode_orders(spark, tables_dir).select("userId", F.lit(ORDER_TOPIC), _at(), "ts"),
        read_user_store(spark, tables_dir).select("id", F.lit("user_store"), "id", F.lit(None).cast("timestamp")),
        read_requests(spark, tables_dir).select(named_user(), F.lit("user_requests"), F.col("request_id").cast("string"), F.col("received_at").cast("timestamp")),
    ]
    every = sources[0]
    for source in sources[1:]:
        every = every.union(source)
    return every.where("id is not null")


def erasure_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record that still refers to a user whose last event is a deletion, one row for each such id."""
    deleted = stored(deleted_ids(spark, tables_dir), "deleted_ids")
    return references(spark, tables_dir).join(deleted, "id", "left_semi")
