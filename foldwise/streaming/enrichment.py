"""Enrich orders with their buyers while both topics stream in.

Each micro-batch is one batch job.  It looks up the state that each buyer had
among the events read so far, so a wholesale buyer's orders are spread over
many tasks.  Two small tables are carried on: the newest whole state of each
user, and which order positions have been read, as one bit each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.operators.asof import asof_lookup
from foldwise.sources import sinks
from foldwise.sources.published import PublishedTables
from foldwise.sources.workspace import stored
from foldwise.streaming.ordered import MERGE_EVERY

STATES = "userId string, offset bigint, live boolean, emailAddress string"
POSITIONS = "partition int, range bigint, read binary"


def user_states(events: DataFrame) -> DataFrame:
    """The whole state in each created, updated or tombstone event; a validation changes no e-mail."""
    live = F.col("kind") != F.lit("Tombstone")
    return events.where(F.col("kind") != F.lit("UserValidated")).select("userId", "ts", "offset", live.alias("live"), "emailAddress")


def newest_states(states: DataFrame) -> DataFrame:
    """Each user's state with the greatest offset, in whatever order they were read."""
    return states.groupBy("userId").agg(F.max_by(F.struct("offset", "live", "emailAddress"), "offset").alias("s")).select("userId", "s.*")


def enrich_with_user(orders: DataFrame, states: DataFrame, before: DataFrame) -> DataFrame:
    """Orders with their buyer's e-mail; those without a live buyer are left out.

    The buyer's state is the one with the greatest offset among those of
    ``before`` and those of ``states`` timed at or before the order.
    """
    known = before.withColumn("ts", F.lit("0001-01-01").cast("timestamp")).unionByName(states)
    state = F.struct("offset", "live", "emailAddress")
    found = asof_lookup(orders, "userId", "ts", known, "userId", "ts", "offset", state, "buyer", mode="max")
    return found.where("buyer.live").select(
        "partition", "offset", "id", "userId", F.col("buyer.emailAddress").alias("userEmailAddress"), "productId"
    )


def _range(offset: str) -> Column:
    return F.bitmap_bucket_number(F.col(offset)).alias("range")


def positions(orders: DataFrame) -> DataFrame:
    """The orders' positions: one bit each, in a row for each range of offsets."""
    return orders.groupBy("partition", _range("offset")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(F.col("offset"))).alias("read"))


def unread(orders: DataFrame, read: DataFrame) -> DataFrame:
    """Orders whose position is not among those ``read``."""
    read = read.groupBy("partition", "range").agg(F.bitmap_or_agg("read").alias("read"))
    bit = F.bitmap_bit_position(F.col("offset"))
    byte = F.conv(F.hex(F.col("read").substr((F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    known = F.coalesce(F.getbit(byte, (bit % 8).cast("int")), F.lit(0)) == 1
    return orders.withColumn("range", _range("offset")).join(read, ["partition", "range"], "left").where(~known).select(orders.columns)


def enrich_batch(batch: DataFrame, batch_id: int, out: str, kept: str) -> None:
    """Write the enriched orders of one micro-batch below ``out``, and what later ones need below ``kept``.

    ``batch`` holds user events and, with a null ``kind``, orders.  A batch
    that is run again writes the same rows in the same place.
    """
    tables = PublishedTables(batch.sparkSession, kept)
    if batch_id <= tables.number:
        return
    rows = stored(batch, "users_and_orders")
    states = user_states(rows.where("kind is not null"))
    orders = rows.where("kind is null").select("partition", "offset", "ts", "id", "userId", "productId").distinct()
    before = tables.read("states", STATES)
    if tables.folders.get("positions"):
        orders = unread(orders, tables.read("positions", POSITIONS))
    if tables.folders.get("states"):
        before = stored(newest_states(before.join(rows.select("userId").distinct(), "userId", "left_semi")), "buyers")
    sinks.write_batch(enrich_with_user(stored(orders, "new_orders"), states, before), out, batch_id)

    added = {"states": newest_states(states.drop("ts")), "positions": positions(rows.where("kind is null"))}
    replaced = {}
    if len(tables.folders.get("states", [])) >= MERGE_EVERY:
        every = tables.read("states", STATES).unionByName(added.pop("states"))
        replaced["states"] = [tables.write(newest_states(every), "states")]
    tables.publish(batch_id, {name: tables.write(frame, name) for name, frame in added.items()}, replaced)
