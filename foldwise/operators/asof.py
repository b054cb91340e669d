"""As-of lookup: for each probe row, the latest state of its key at the probe's time.

Spark has no as-of join.  An equi-join on the key followed by a range filter
would compare every probe of a key with every state of that key.  Instead,
probes and states are put in one frame, ordered by time (states before probes
at the same instant, then by the state's offset), and the last non-null state
is carried forward to each probe: linear in the rows, with no pairs.  The scan
of a hot key (a wholesale buyer's orders) is bucketed by event time, so its
probes are spread over many tasks.  All other keys need one plain window, so
their rows are shuffled once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldwise.operators.segmented import segmented_scan, time_bucket
from foldwise.sources.workspace import stored

# Event time per scan bucket of a hot key: one hour.
DEFAULT_BUCKET_MICROS = 3_600 * 1_000_000
# A key with more rows than this is hot.
DEFAULT_HOT_ROWS = 100_000


def split_hot_keys(rows: DataFrame, key: str, hot_rows: int, keep_keys: bool = False) -> tuple[DataFrame, DataFrame]:
    """The rows of keys with more than ``hot_rows`` rows, and all other rows.

    There are few hot keys, at most one for each ``hot_rows`` rows, so they are
    sent to every task and the rows stay where they are.  With ``keep_keys``
    they are stored, so that jobs which each use one part do not count again.
    """
    keys = rows.groupBy(key).count().where(F.col("count") > F.lit(hot_rows)).select(key)
    hot = F.broadcast(stored(keys, "hot_keys") if keep_keys else keys)
    return rows.join(hot, key, "left_semi"), rows.join(hot, key, "left_anti")


def asof_lookup(
    probes: DataFrame,
    probe_key: str,
    probe_ts: str,
    states: DataFrame,
    state_key: str,
    state_ts: str,
    state_order: str,
    state_value: Column,
    out: str,
    bucket_micros: int = DEFAULT_BUCKET_MICROS,
    hot_rows: int = DEFAULT_HOT_ROWS,
    mode: str = "last",
) -> DataFrame:
    """Add ``out`` to each probe: ``state_value`` of the state row of the same key
    with the greatest (``state_ts``, ``state_order``) among those with
    ``state_ts`` at or before the probe's ``probe_ts``; null when there is none.
    With ``mode`` "max" it is the greatest ``state_value`` among them instead.

    Probes with a null key get null.  Keys with more than ``hot_rows`` rows are
    scanned in buckets of ``bucket_micros``; the result is the same for every
    value of both.
    """
    probe_cols = probes.columns
    p = probes.select(
        *[F.col(c) for c in probe_cols],
        F.col(probe_key).alias("__k"),
        F.unix_micros(F.col(probe_ts)).alias("__t"),
        F.lit(1).alias("__rank"),
        F.lit(None).cast("bigint").alias("__so"),
    )
    s = states.where(F.col(state_key).isNotNull()).select(
        F.col(state_key).alias("__k"),
        F.unix_micros(F.col(state_ts)).alias("__t"),
        F.lit(0).alias("__rank"),
        F.col(state_order).cast("bigint").alias("__so"),
        state_value.alias("__sv"),
    )
    both = p.where(F.col("__k").isNotNull()).unionByName(s, allowMissingColumns=True)
    hot, others = split_hot_keys(both, "__k", hot_rows)
    order = ["__t", "__rank", "__so"]
    in_time = F.floor(F.col("__t") / F.lit(bucket_micros)).cast("bigint")
    so_far = Window.partitionBy("__k").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = F.max("__sv") if mode == "max" else F.last("__sv", ignorenulls=True)
    scanned = segmented_scan(hot, ["__k"], order, in_time, F.col("__sv"), out, mode).unionByName(others.withColumn(out, found.over(so_far)))
    found = scanned.where(F.col("__rank") == F.lit(1)).select(*probe_cols, out)
    missing_key = probes.where(F.col(probe_key).isNull()).withColumn(out, F.lit(None).cast(found.schema[out].dataType))
    return found.unionByName(missing_key)


__all__ = ["asof_lookup", "time_bucket", "DEFAULT_BUCKET_MICROS"]
