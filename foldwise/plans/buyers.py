"""Who buys, how often, and for how long after signing up.

One wholesale buyer may place a large share of all orders, so every job first
reduces the orders to a few rows for each buyer and day or week.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldwise.functions.text import MICROS_PER_DAY, utc_day
from foldwise.plans.orders import orders, orders_per_user_per_day
from foldwise.plans.users import user_changelog
from foldwise.sources.workspace import stored

WEEK_MICROS = 7 * MICROS_PER_DAY


def top_buyers(counts: DataFrame, k: int) -> DataFrame:
    """The ``k`` ids with the most orders of each date, equal counts in order of the ids' bytes.

    Spark keeps only ``k`` rows of a date in each task before it shuffles.
    """
    order = Window.partitionBy("date").orderBy(F.desc("orderCount"), "id")
    return counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("date", "rank", "id", "orderCount")


def buyer_daily_spend_rank(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The buyers with the most orders of each UTC day, for account managers.  Orders carry no price."""
    return top_buyers(orders_per_user_per_day(spark, tables_dir), k)


def sign_ups(changelog: DataFrame) -> DataFrame:
    """When each id first had a live state: id, signed_up_at."""
    return changelog.where("not deleted").groupBy("id").agg(F.min_by("ts", "offset").alias("signed_up_at"))


def cohort_retention(signed_up: DataFrame, placed: DataFrame) -> DataFrame:
    """cohort (Monday of the sign-up week), week, users and buyers.

    Weeks are spans of seven days from a buyer's own sign-up.  The orders of a
    buyer in one calendar week lie in at most two of them, so the first and the last of
    these orders tell which.  That leaves two rows for each buyer and week to join.
    """
    micros = F.unix_micros("ts")
    ends = placed.groupBy("userId", F.floor(micros / WEEK_MICROS)).agg(F.min(micros).alias("first"), F.max(micros).alias("last"))
    since = F.unix_micros("signed_up_at")
    week = lambda at: F.floor((F.col(at) - since) / WEEK_MICROS).cast("int")
    cohort = F.date_trunc("week", utc_day(F.col("signed_up_at")).cast("timestamp_ntz")).cast("date").alias("cohort")
    users = signed_up.select("id", "signed_up_at", cohort)
    active = ends.join(users, F.col("userId") == F.col("id")).select("cohort", "id", F.explode(F.array(week("first"), week("last"))).alias("week"))
    buyers = active.where("week >= 0").distinct().groupBy("cohort", "week").agg(F.count("*").alias("buyers"))
    return buyers.join(users.groupBy("cohort").agg(F.count("*").alias("users")), "cohort").select("cohort", "week", "users", "buyers")


def signup_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of each week's new users order in each week after signing up."""
    return cohort_retention(sign_ups(user_changelog(spark, tables_dir)), orders(spark, tables_dir))


def active_per_day(placed: DataFrame, spans: tuple[int, ...]) -> DataFrame:
    """date, ``buyers_<n>d`` for each span of n days that ends on the date, and new_buyers.

    A buyer counts from a day with an order until the span after it ends or a
    new order takes over.  These stretches never overlap, so distinct buyers
    are a running sum of starts less ends, with no row for each day that a
    buyer stays active.
    """
    days = placed.where("userId is not null").select("userId", utc_day(F.col("ts")).alias("date")).distinct()
    by_day = Window.partitionBy("userId").orderBy("date")
    days = days.select("date", F.lead("date").over(by_day).alias("next"), F.lag("date").over(by_day).isNull().cast("int").alias("is_new"))
    changes = [F.struct(F.col("date"), F.lit(n).alias("span"), F.lit(1).alias("change")) for n in spans]
    changes += [F.struct(F.least(F.date_add("date", n), "next").alias("date"), F.lit(n).alias("span"), F.lit(-1).alias("change")) for n in spans]
    changes.append(F.struct(F.col("date"), F.lit(0).alias("span"), F.col("is_new").alias("change")))
    per_day = days.select(F.inline(F.array(*changes))).groupBy("date").agg(*[F.sum(F.when(F.col("span") == n, F.col("change"))).alias(f"c{n}") for n in (0, *spans)])

    # From here on there is one row a day.
    calendar = days.agg(F.sequence(F.min("date"), F.max("date")).alias("days")).select(F.explode("days").alias("date"))
    known = lambda n: F.coalesce(F.col(f"c{n}"), F.lit(0)).cast("bigint")
    running = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return calendar.join(per_day, "date", "left").select(
        "date", *[F.sum(known(n)).over(running).alias(f"buyers_{n}d") for n in spans], known(0).alias("new_buyers")
    )


def active_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Different buyers on each day, in its last 7 and in its last 30 days, and those who had never ordered before."""
    return active_per_day(orders(spark, tables_dir), (1, 7, 30))


def bought_together(placed: DataFrame, min_buyers: int) -> DataFrame:
    """Pairs of products that ``min_buyers`` buyers or more have each ordered both of.

    A wholesale buyer may hold most of the catalogue, and so most of its pairs.
    The ``min_buyers - 1`` buyers with the most products therefore make no
    pairs: a pair with enough buyers always has one more buyer, who makes it.
    How many of the large buyers hold both products is then looked up.
    """
    held = stored(placed.where("userId is not null and productId is not null").select("userId", F.col("productId").alias("product")).distinct(), "held_products")
    everyone = held.agg(F.count_distinct("userId")).scalar()
    enough = held.groupBy("product").agg(F.count("*").alias("buyers")).where(F.col("buyers") >= min_buyers)
    usual = held.join(enough.select("product"), "product")
    large = usual.groupBy("userId").count().orderBy(F.desc("count"), "userId").limit(min_buyers - 1).select("userId", F.lit(True).alias("large"))
    marked = stored(usual.join(large, "userId", "left"), "usual_products")

    small = marked.where("large is null")
    second = small.select("userId", F.col("product").alias("product_b"))
    pairs = small.withColumnRenamed("product", "product_a").join(second, "userId").where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count("*").alias("small_buyers"))

    products = marked.groupBy("product").agg(F.count("*").alias("buyers"), F.collect_set(F.when(F.col("large"), F.col("userId"))).alias("large"))
    side = lambda s: products.select(F.col("product").alias(f"product_{s}"), F.col("buyers").alias(f"buyers_{s}"), F.col("large").alias(f"large_{s}"))
    both = F.col("small_buyers") + F.size(F.array_intersect("large_a", "large_b"))
    lift = F.col("buyers").cast("double") * everyone / (F.col("buyers_a").cast("double") * F.col("buyers_b"))
    counted = pairs.join(side("a"), "product_a").join(side("b"), "product_b").withColumn("buyers", both).where(F.col("buyers") >= min_buyers)
    return counted.select("product_a", "product_b", "buyers", "buyers_a", "buyers_b", lift.alias("lift"))


def products_bought_together(spark: SparkSession, tables_dir: str, min_buyers: int = 5) -> DataFrame:
    """Products that the same buyers order, for recommendations; ``lift`` is 1 where buyers choose them independently."""
    return bought_together(orders(spark, tables_dir), min_buyers)
