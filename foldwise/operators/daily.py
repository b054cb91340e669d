"""Per-key counts in tumbling UTC days, closed days and late records.

Event time is the record timestamp.  Stream time is the greatest event time
seen so far; a day is closed once stream time reaches its end (an event at
exactly midnight closes the previous day), with no grace period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.functions.text import utc_day, utc_day_end_micros
from foldwise.operators.segmented import offset_bucket, segmented_scan

DEFAULT_ROWS_PER_BUCKET = 1 << 20


def daily_counts(events: DataFrame, key: str, ts: str = "ts") -> DataFrame:
    """One row per (key, UTC day) with events: id, date, orderCount.

    A hash aggregate with a map-side partial count, so a hot key is reduced
    on every mapper before the shuffle.
    """
    return (
        events.groupBy(F.col(key).alias("id"), utc_day(F.col(ts)).alias("date"))
        .agg(F.count(F.lit(1)).alias("orderCount"))
    )


def closed_day_counts(events: DataFrame, key: str, ts: str = "ts", grace_micros: int = 0) -> DataFrame:
    """Daily counts of the days that ended at or before stream time (the greatest ``ts``).

    Stream time is a scalar subquery: a plain maximum that needs no shuffle of
    the events, which Spark evaluates once and inlines as a literal filter, so
    nothing is collected by hand.
    """
    stream_time = events.select(F.max(F.unix_micros(F.col(ts)))).scalar()
    return daily_counts(events, key, ts).where(utc_day_end_micros(F.col("date")) + F.lit(grace_micros) <= stream_time)


def late_records(events: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Records whose UTC day had already closed in their partition's stream time when they arrived.

    Stream time at an offset is the greatest timestamp at lower offsets of the
    same partition: a running max per topic partition.  A partition is a hot
    key by nature, so the scan is bucketed by offset range.
    Adds ``stream_ts`` and keeps only the late rows.
    """
    scanned = segmented_scan(
        events,
        ["partition"],
        ["offset"],
        offset_bucket(F.col("offset"), rows_per_bucket),
        F.col("ts"),
        "stream_ts",
        "max",
        inclusive=False,
    )
    late = utc_day_end_micros(utc_day(F.col("ts"))) <= F.unix_micros(F.col("stream_ts"))
    return scanned.where(F.col("stream_ts").isNotNull() & late)
