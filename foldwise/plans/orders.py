"""Order jobs: landing, daily counts, closed days, late records and enrichment.

Orders are the distinct records of the order topic that hold exactly one
framed OrderPlaced record; a producer retry at a later offset is a separate
record.  One wholesale buyer can own a large share of all orders, so every
step that groups by buyer either aggregates map-side first or scans in
time buckets (see :mod:`foldwise.operators.segmented`).
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions import avro
from foldwise.functions.text import record_position, utc_day, utf8_bytes
from foldwise.operators import daily
from foldwise.operators.asof import asof_lookup
from foldwise.plans import events as ev
from foldwise.plans.users import stored_changelog
from foldwise.sources import sinks
from foldwise.sources.workspace import fresh_dir, stored

ORDER_COLUMNS = ["partition", "offset", "ts", "date", "id", "userId", "productId"]


# dedupe_redelivered_records stated in DuckDB SQL over the raw order topic, used as a test oracle.
DEDUPE_REDELIVERED_RECORDS_SQL = """
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM order_topic)
SELECT "partition", min("offset") AS "offset", key, "timestamp", count(*) AS copies
FROM r GROUP BY "partition", key, value, headers, "timestamp"
"""


def orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.decode_orders(spark, tables_dir)


def order_quarantine(records: DataFrame, order_ids: list[int]) -> DataFrame:
    """Order records that cannot be landed: null, unknown schema or malformed, with position."""
    sid = avro.frame_schema_id(F.col("value"))
    reason = (
        F.when(F.col("value").isNull(), F.lit("null_value"))
        .when(sid.isNotNull() & ~sid.isin(order_ids), F.lit("unknown_schema"))
        .otherwise(F.lit("malformed"))
    )
    return records.where(F.col("o").isNull()).select(
        "partition", "offset", F.col("timestamp").alias("ts"), reason.alias("reason"),
        record_position(F.col("topic"), F.col("partition"), F.col("offset")).alias("position"),
    )


def land_orders_job(spark: SparkSession, tables_dir: str, table: str, quarantine: str) -> None:
    """Append the order records not landed yet to a date-partitioned table; quarantine the rest.

    A rerun adds only the records that the table or the quarantine does not
    hold yet, each judged by its own rows.  A file that arrives late with low
    offsets is landed, and a quarantine whose write failed is made good.

    The topic is read and decoded once.  The decoded records stay on the
    executors' disks until both outputs are written.
    """
    schemas = ev.schemas_named(ev.read_registry(spark, tables_dir), ev.ORDER_RECORDS)
    decoded = avro.with_avro_decoded(ev.order_records(spark, tables_dir), "value", schemas, "o")
    o = F.col("o")
    # Only the reason for a rejection is read from the value itself.
    rejected_value = F.when(o.isNull(), F.col("value")).alias("value")
    placed = o.dropFields("schema_id", "record_name").alias("o")
    decoded = decoded.select("topic", "partition", "offset", "timestamp", rejected_value, placed).persist(StorageLevel.DISK_ONLY)
    good = decoded.where(o.isNotNull()).select(
        "partition", "offset", F.col("timestamp").alias("ts"), utc_day(F.col("timestamp")).alias("date"),
        o["id"].alias("id"), o["userId"].alias("userId"), o["productId"].alias("productId"),
    )
    bad = order_quarantine(decoded, [s.schema_id for s in schemas])
    try:
        _not_in(good, table, ["date", "partition", "offset"]).write.mode("append").partitionBy("date").parquet(table)
        _not_in(bad, quarantine, ["partition", "offset"]).write.mode("append").parquet(quarantine)
    finally:
        decoded.unpersist()


def _not_in(rows: DataFrame, path: str, keys: list[str]) -> DataFrame:
    """Rows whose keys the table at ``path`` lacks; all rows while there is no table."""
    if not sinks.exists(rows.sparkSession, path):
        return rows
    return rows.join(rows.sparkSession.read.parquet(path).select(*keys), keys, "left_anti").select(rows.columns)


def land_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order topic landed as a typed table partitioned by UTC date (run twice: the rerun adds nothing)."""
    out = fresh_dir(spark, "land_orders")
    table, quarantine = os.path.join(out, "orders"), os.path.join(out, "quarantine")
    land_orders_job(spark, tables_dir, table, quarantine)
    land_orders_job(spark, tables_dir, table, quarantine)
    return spark.read.parquet(table).select(*ORDER_COLUMNS)


def orders_per_user_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each buyer's orders per UTC day of the record timestamp."""
    return daily.daily_counts(orders(spark, tables_dir), "userId")


def closed_daily_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final daily counts: only days that stream time (the latest order time) has passed."""
    return daily.closed_day_counts(orders(spark, tables_dir), "userId")


def late_order_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders that arrive after their day was closed by their partition's stream time."""
    return daily.late_records(stored(orders(spark, tables_dir), "orders")).select(
        "partition", "offset", "id", "userId", "ts", "stream_ts"
    )


def with_buyer_state(placed: DataFrame, changelog: DataFrame) -> DataFrame:
    """Orders with ``buyer``: the buyer's changelog state at the order's time (null if none)."""
    return asof_lookup(
        placed,
        "userId",
        "ts",
        changelog,
        "id",
        "ts",
        "offset",
        F.struct("deleted", "emailAddress"),
        "buyer",
    )


def enriched(with_state: DataFrame) -> DataFrame:
    live = F.col("buyer").isNotNull() & ~F.col("buyer.deleted")
    return with_state.where(live).select(
        "partition", "offset", "id", "userId", F.col("buyer.emailAddress").alias("userEmailAddress"), "productId"
    )


def enrich_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order with the e-mail its buyer had at the order's time; orders without a live buyer dropped."""
    return enriched(with_buyer_state(stored(orders(spark, tables_dir), "orders"), stored_changelog(spark, tables_dir)))


def unmatched_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders that enrichment drops, with the reason no live buyer was found."""
    changelog = stored_changelog(spark, tables_dir)
    state = with_buyer_state(stored(orders(spark, tables_dir), "orders"), changelog)
    missed = state.where(F.col("buyer").isNull() | F.col("buyer.deleted"))
    known = changelog.select(F.col("id").alias("userId")).distinct().withColumn("known", F.lit(True))
    reason = (
        F.when(F.col("buyer").isNotNull(), F.lit("deleted"))
        .when(F.col("known").isNotNull(), F.lit("not_yet_created"))
        .otherwise(F.lit("unknown_user"))
    )
    return missed.join(known, "userId", "left").select("partition", "offset", "id", "userId", reason.alias("reason"))


def enriched_order_records(enriched_orders: DataFrame, schema: avro.AvroSchema) -> DataFrame:
    value = avro.encode_record(schema, {c: F.col(c) for c in ["id", "userId", "userEmailAddress", "productId"]})
    return enriched_orders.select("partition", "offset", utf8_bytes(F.col("id")).alias("key"), value.alias("value"))


def enriched_orders_topic(spark: SparkSession, tables_dir: str, topic: str | None = None) -> DataFrame:
    """Enriched orders as OrderPlacedEnriched records keyed by order id, written to ``topic`` once."""
    schema = avro.schema_by_name(avro.registry_schemas(ev.read_registry(spark, tables_dir)), "OrderPlacedEnriched")
    records = enriched_order_records(enrich_orders(spark, tables_dir), schema)
    return sinks.append_once(records, topic or fresh_dir(spark, "enriched_orders_topic"), ["partition", "offset"], key="key")


def daily_count_records(counts: DataFrame, schema: avro.AvroSchema) -> DataFrame:
    value = avro.encode_record(schema, {"id": F.col("id"), "orderCount": F.col("orderCount"), "date": F.col("date")})
    return counts.select("id", "date", "orderCount", utf8_bytes(F.col("id")).alias("key"), value.alias("value"))


def orders_per_user_per_day_topic(spark: SparkSession, tables_dir: str, topic: str | None = None) -> DataFrame:
    """Final daily counts as UserOrdersPerDay records keyed by user id, written to ``topic`` once per closed day.

    A count that has been written stays as it is, whatever comes late.
    """
    schema = avro.schema_by_name(avro.registry_schemas(ev.read_registry(spark, tables_dir)), "UserOrdersPerDay")
    records = daily_count_records(closed_daily_windows(spark, tables_dir), schema)
    return sinks.append_once(records, topic or fresh_dir(spark, "orders_per_user_per_day_topic"), ["id", "date"], key="key")


def redelivered_copies(records: DataFrame) -> DataFrame:
    """Groups of records a producer wrote more than once: same key, value, headers and timestamp.

    Copies share a partition.  The group keeps its first (lowest) offset and
    the number of positions in it.  A hash aggregate with a partial step, so a
    group with many copies is pre-counted on every mapper.
    """
    return records.groupBy("partition", "key", "value", "headers", "timestamp").agg(
        F.min("offset").alias("offset"), F.count(F.lit(1)).alias("copies")
    )


def dedupe_redelivered_records_job(spark: SparkSession, tables_dir: str, out: str) -> str:
    """Write the order topic without producer retries: the first copy of each record."""
    groups = redelivered_copies(ev.order_records(spark, tables_dir))
    groups.select("partition", "offset", "key", "value", "headers", "timestamp", "copies").write.mode(
        "overwrite"
    ).parquet(out)
    return out


def dedupe_redelivered_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per group of redelivered copies: first position, key, timestamp and copy count."""
    out = dedupe_redelivered_records_job(spark, tables_dir, os.path.join(fresh_dir(spark, "dedupe"), "orders"))
    return spark.read.parquet(out).select("partition", "offset", "key", "timestamp", "copies")
