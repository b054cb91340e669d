"""Running scans over ordered rows of a key that split hot keys across tasks.

A plain window partitioned by key sends all rows of a key to one task; when
one key holds a large share of the data (a wholesale buyer, a busy topic
partition) that task becomes the job.  These scans add a bucket to the window
partition, e.g. a range of offsets or an hour of event time, so a hot key is
spread over many tasks.  Each bucket then needs the value carried in from the
buckets before (or after) it.  That carry comes from one summary row per
(key, bucket), so its size follows the number of buckets, not rows; it is
joined back on (key, bucket).

Several scans over the same key, order and bucket share one pass: one window
operator, one aggregate and one join.  Every scan is exact: the result equals
the unbucketed window.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_B = "__seg_bucket"


@dataclass(frozen=True)
class Scan:
    """One scan of ``value`` into column ``out``.

    ``mode``:

    * ``last`` -- the last non-null value at or before the row (strictly
      before when ``inclusive`` is false);
    * ``max`` -- the greatest value at or before the row (strictly before
      when ``inclusive`` is false);
    * ``sum`` -- the sum of the values at or before the row (strictly before
      when ``inclusive`` is false), 0 where there are none;
    * ``next`` -- the first non-null value strictly after the row.
    """

    value: Column
    out: str
    mode: str = "last"
    inclusive: bool = True


def segmented_scans(df: DataFrame, keys: list[str], order: list[str], bucket: Column, scans: list[Scan]) -> DataFrame:
    """Add each scan's ``out`` column.

    One window operator over (key, bucket) computes each row's value within
    its bucket and the bucket's summary (its last, greatest or first value).
    The summaries are read back from the window's output, which is already
    partitioned by (key, bucket), so the input is shuffled once; the carry
    across buckets is a window over one row per (key, bucket).

    ``bucket`` must not decrease along ``order`` within a key, and key
    columns must not be null.
    """
    values = {f"__seg_v{j}": s.value for j, s in enumerate(scans)}
    df = df.withColumns({_B: bucket, **values})
    inner = Window.partitionBy(*keys, _B).orderBy(*order)
    whole = inner.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    outer = Window.partitionBy(*keys).orderBy(_B)
    # "next" scans read backwards, so their frames grow row by row instead of being summed up anew for each row.
    inner_back = Window.partitionBy(*keys, _B).orderBy(*[F.col(c).desc() for c in order])
    outer_back = Window.partitionBy(*keys).orderBy(F.col(_B).desc())
    local, summary, per_bucket, carry, combine = {}, {}, [], [], {}
    for j, s in enumerate(scans):
        v, sm, car = f"__seg_v{j}", f"__seg_s{j}", f"__seg_c{j}"
        loc = f"__seg_l{j}"
        if s.mode == "next":
            local[loc] = F.last(v, ignorenulls=True).over(inner_back.rowsBetween(Window.unboundedPreceding, -1))
            summary[sm] = F.first(v, ignorenulls=True).over(whole)
            carry.append(F.last(sm, ignorenulls=True).over(outer_back.rowsBetween(Window.unboundedPreceding, -1)).alias(car))
        elif s.mode in ("last", "max", "sum"):
            end = Window.currentRow if s.inclusive else -1
            frame = inner.rowsBetween(Window.unboundedPreceding, end)
            before = outer.rowsBetween(Window.unboundedPreceding, -1)
            if s.mode == "last":
                local[loc] = F.last(v, ignorenulls=True).over(frame)
                summary[sm] = F.last(v, ignorenulls=True).over(whole)
                carry.append(F.last(sm, ignorenulls=True).over(before).alias(car))
            elif s.mode == "sum":
                local[loc] = F.sum(v).over(frame)
                summary[sm] = F.sum(v).over(whole)
                carry.append(F.sum(sm).over(before).alias(car))
            else:
                local[loc] = F.max(v).over(frame)
                summary[sm] = F.max(v).over(whole)
                carry.append(F.max(sm).over(before).alias(car))
        else:
            raise ValueError(s.mode)
        per_bucket.append(F.first(sm).alias(sm))
        if s.mode == "sum":
            combine[s.out] = F.coalesce(F.col(loc), F.lit(0)) + F.coalesce(F.col(car), F.lit(0))
        else:
            combine[s.out] = F.greatest(F.col(loc), F.col(car)) if s.mode == "max" else F.coalesce(F.col(loc), F.col(car))
    windowed = df.withColumns({**local, **summary})
    carried = windowed.groupBy(*keys, _B).agg(*per_bucket).select(*keys, _B, *carry)
    scanned = windowed.join(carried, [*keys, _B], "left")
    drop = [_B, *values, *local, *summary, *[f"__seg_c{j}" for j in range(len(scans))]]
    return scanned.withColumns(combine).drop(*drop)


def segmented_scan(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    bucket: Column,
    value: Column,
    out: str,
    mode: str = "last",
    inclusive: bool = True,
) -> DataFrame:
    """A single :class:`Scan` (see :func:`segmented_scans`)."""
    return segmented_scans(df, keys, order, bucket, [Scan(value, out, mode, inclusive)])


def offset_bucket(offset: Column, rows_per_bucket: int) -> Column:
    """Bucket of a record offset: consecutive ranges of ``rows_per_bucket`` offsets."""
    return F.floor(offset / F.lit(rows_per_bucket)).cast("bigint")


def time_bucket(ts: Column, micros_per_bucket: int) -> Column:
    """Bucket of a timestamp: consecutive ranges of ``micros_per_bucket`` microseconds."""
    return F.floor(F.unix_micros(ts) / F.lit(micros_per_bucket)).cast("bigint")
