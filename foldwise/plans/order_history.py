"""Orders in the order of their buyers' history: features for each order, and a topic keyed by buyer.

One wholesale buyer may place a large share of all orders.  Running counts are
therefore taken in stretches of time (see :mod:`foldwise.operators.segmented`),
so that no task holds all orders of a buyer or of a partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldwise.functions import avro
from foldwise.functions.partitioner import default_partition
from foldwise.functions.text import MICROS_PER_DAY, utf8_bytes
from foldwise.operators.asof import asof_lookup, split_hot_keys
from foldwise.operators.segmented import Scan, segmented_scan, segmented_scans, time_bucket
from foldwise.plans import events as ev
from foldwise.plans.orders import orders
from foldwise.plans.users import stored_changelog
from foldwise.sources.workspace import fresh_dir, stored

MICROS_PER_HOUR = MICROS_PER_DAY // 24
MICROS_PER_MINUTE = MICROS_PER_HOUR // 60
#: A buyer with more orders than this is spread over many tasks.
HOT_ROWS = 10_000


def earlier_orders(placed: DataFrame, bucket_micros: int = MICROS_PER_HOUR) -> DataFrame:
    """For each buyer and moment with an order: userId, ts, prior_orders and orders_24h.

    Both come from one running count.  It is read at the order's own moment and
    a day before it, and the difference is the orders of that day.
    """
    counts = placed.where("userId is not null").groupBy("userId", "ts").agg(F.count("*").alias("n"))
    at = F.unix_micros("ts")
    moments = F.array(F.struct(at.alias("at"), F.col("n")), F.struct((at - MICROS_PER_DAY).alias("at"), F.lit(0).cast("bigint").alias("n")))
    # At one moment, the row that only reads the count (n = 0) comes before the one that adds to it.
    rows = counts.select("userId", "ts", F.inline(moments))
    bucket = F.floor(F.col("at") / bucket_micros).cast("bigint")
    running = segmented_scan(rows, ["userId"], ["at", "n"], bucket, F.col("n"), "before", "sum", inclusive=False)
    prior, day_ago = F.max(F.when(F.col("n") > 0, F.col("before"))), F.max(F.when(F.col("n") == 0, F.col("before")))
    return running.groupBy("userId", "ts").agg(prior.alias("prior_orders"), (prior - day_ago).alias("orders_24h"))


def account_ages(changelog: DataFrame, bucket_micros: int = MICROS_PER_DAY) -> DataFrame:
    """The changelog with signed_up_at and email_since, both null for deletions.

    They say when the unbroken stretch of live states, and of live states with
    this e-mail, began, by record time.
    """
    order, bucket = ["ts", "offset"], time_bucket(F.col("ts"), bucket_micros)
    state = F.struct("deleted", "emailAddress")
    changes = segmented_scan(changelog.where("id is not null"), ["id"], order, bucket, state, "previous", "last", inclusive=False)
    live, fresh = ~F.col("deleted"), F.col("previous").isNull() | F.col("previous.deleted")
    other = ~F.col("previous.emailAddress").eqNullSafe(F.col("emailAddress"))
    starts = [Scan(F.when(live & fresh, F.col("ts")), "signed_up_at"), Scan(F.when(live & (fresh | other), F.col("ts")), "email_since")]
    aged = segmented_scans(changes, ["id"], order, bucket, starts)
    return aged.select("id", "ts", "offset", *[F.when(live, F.col(s.out)).alias(s.out) for s in starts])


FEATURES = ["partition", "offset", "id", "userId", "ts", "prior_orders", "orders_24h", "new_product", "signed_up_at", "email_since"]


def risk_features(placed: DataFrame, changelog: DataFrame, hot_rows: int = HOT_ROWS) -> DataFrame:
    """What was known about the buyer at the time of each order; nothing later changes a row.

    Buyers with more than ``hot_rows`` orders are spread over many tasks, which
    takes several joins; their orders are stored apart, so that these joins do
    not read all orders again.  The orders of all others are shuffled once.
    """
    ages = account_ages(changelog)
    hot, others = split_hot_keys(placed.where("userId is not null"), "userId", hot_rows, keep_keys=True)
    hot = stored(hot.unionByName(placed.where("userId is null")), "hot_orders")
    return _features_in_stretches(hot, ages).unionByName(_features_by_buyer(others, ages))


def _features_in_stretches(placed: DataFrame, ages: DataFrame) -> DataFrame:
    known = asof_lookup(placed, "userId", "ts", ages, "id", "ts", "offset", F.struct("signed_up_at", "email_since"), "buyer")
    first = placed.groupBy("userId", "productId").agg(F.min("ts").alias("first_ts"))
    joined = known.join(earlier_orders(placed), ["userId", "ts"], "left").join(first, ["userId", "productId"], "left")
    return joined.withColumn("new_product", F.col("ts") == F.col("first_ts")).select("*", "buyer.*").select(FEATURES)


def _features_by_buyer(placed: DataFrame, ages: DataFrame) -> DataFrame:
    """The same by windows over each buyer's orders and account changes together."""
    changes = ages.select(F.col("id").alias("userId"), "ts", F.col("offset").alias("change"), F.struct("signed_up_at", "email_since").alias("account"))
    rows = placed.withColumn("placed", F.lit(1)).unionByName(changes, allowMissingColumns=True).withColumn("at", F.unix_micros("ts"))
    buyer = Window.partitionBy("userId")
    # At one moment, changes come before orders.
    so_far = buyer.orderBy("at", F.col("placed").asc_nulls_first(), "change").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = buyer.orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    last_day = buyer.orderBy("at").rangeBetween(-MICROS_PER_DAY, -1)
    first = F.min(F.when(F.col("placed") == 1, F.col("ts"))).over(Window.partitionBy("userId", "productId"))
    known = rows.withColumns({
        "account": F.last("account", ignorenulls=True).over(so_far),
        "prior_orders": F.count("placed").over(earlier),
        "orders_24h": F.count("placed").over(last_day),
        "new_product": F.col("ts") == first,
    })
    return known.where("placed = 1").select("*", "account.*").select(FEATURES)


def order_risk_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order with its buyer's history up to that moment, for fraud checks and for training models."""
    return risk_features(stored(orders(spark, tables_dir), "orders"), stored_changelog(spark, tables_dir))


def keyed_by_user(records: DataFrame, partitions: int, bucket_micros: int = MICROS_PER_MINUTE) -> DataFrame:
    """Order records with ``userId`` as records of a topic keyed by it, numbered in order of time."""
    key = utf8_bytes(F.col("userId"))
    keyed = records.select(
        default_partition(key, partitions).alias("partition"), key.alias("key"), "value", "timestamp", "headers",
        F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"),
    )
    # Both the numbers and the sizes of the stretches before them are read from the table.
    keyed = stored(keyed, "keyed_orders")
    order = ["timestamp", "source_partition", "source_offset"]
    numbered = segmented_scan(keyed, ["partition"], order, time_bucket(F.col("timestamp"), bucket_micros), F.lit(1), "offset", "sum", inclusive=False)
    return numbered.select("partition", "offset", "key", "value", "timestamp", "headers", "source_partition", "source_offset")


def orders_by_user_topic(spark: SparkSession, tables_dir: str, partitions: int = 12, topic: str | None = None) -> DataFrame:
    """The order topic keyed by buyer, written to the new folder ``topic``.

    Each buyer's orders then stand in one partition, in order of time, where
    producers put new records with that key.
    """
    schemas = ev.schemas_named(ev.read_registry(spark, tables_dir), ev.ORDER_RECORDS)
    decoded = avro.with_avro_decoded(ev.order_records(spark, tables_dir), "value", schemas, "o")
    records = decoded.where("o.userId is not null").withColumn("userId", F.col("o.userId"))
    topic = topic or fresh_dir(spark, "orders_by_user_topic")
    keyed_by_user(records, partitions).sortWithinPartitions("partition", "offset").write.parquet(topic)
    return spark.read.parquet(topic)
