"""Reminders for users who stay unvalidated for a given delay.

A changelog row is pending when the user exists and is not validated.  A run
is a maximal stretch of consecutive pending rows of one user; its clock
starts at the run's first row.  A validation or deletion at or before the due
time cancels the reminder; further unvalidated rows neither reset nor repeat
it.  A later run may give another reminder.

Runs are found in one segmented pass over each user's changelog: a pending
row belongs to the run after the last non-pending row before it (``run_key``,
its offset, or -1 when there is none), and the row that ends the run is the
first non-pending row after it.  Runs are then grouped by (id, run_key).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.functions.text import plus_micros, uuid_from
from foldwise.operators.segmented import Scan, offset_bucket, segmented_scans

DEFAULT_DELAY_MICROS = 30 * 86_400 * 1_000_000
DEFAULT_ROWS_PER_BUCKET = 1 << 20


def pending_rows(changelog: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Pending changelog rows with ``run_key`` and ``next_done_ts`` (ts of the row that ends the run)."""
    pending = ~F.col("deleted") & ~F.coalesce(F.col("validated"), F.lit(False))
    rows = changelog.withColumn("pending", pending)
    scanned = segmented_scans(
        rows,
        ["id"],
        ["offset"],
        offset_bucket(F.col("offset"), rows_per_bucket),
        [
            Scan(F.when(~F.col("pending"), F.col("offset")), "run_key", "last"),
            Scan(F.when(~F.col("pending"), F.col("ts")), "next_done_ts", "next"),
        ],
    )
    return scanned.where(F.col("pending")).withColumn("run_key", F.coalesce(F.col("run_key"), F.lit(-1).cast("bigint")))


def _reminders(pending: DataFrame, delay_micros: int, as_of: Column) -> DataFrame:
    runs = pending.groupBy("id", "run_key").agg(
        F.min_by(F.struct("ts", "next_done_ts"), F.col("offset")).alias("head")
    )
    due = plus_micros(F.col("head.ts"), delay_micros)
    done = F.col("head.next_done_ts")
    cancelled = done.isNotNull() & (done <= due)
    return runs.where(~cancelled & (due <= as_of)).select(
        "id", "run_key", F.col("head.ts").alias("run_start"), due.alias("due_at")
    )


def reminders(
    changelog: DataFrame,
    delay_micros: int = DEFAULT_DELAY_MICROS,
    as_of: Column | None = None,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Reminders due by ``as_of`` (default: the latest ts of the changelog).

    Columns: id, run_start, due_at.
    """
    if as_of is None:
        as_of = changelog.select(F.max("ts")).scalar()
    return _reminders(pending_rows(changelog, rows_per_bucket), delay_micros, as_of).drop("run_key")


def reminder_mails(
    changelog: DataFrame,
    delay_micros: int = DEFAULT_DELAY_MICROS,
    as_of: Column | None = None,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """One mail per reminder with the user's state at the due time.

    The state is the run's last row (by offset) stamped at or before the due
    time.  Columns: mail_id, id, due_at, firstName, lastName, emailAddress.
    """
    if as_of is None:
        as_of = changelog.select(F.max("ts")).scalar()
    pending = pending_rows(changelog, rows_per_bucket)
    due = _reminders(pending, delay_micros, as_of)
    state = (
        pending.select("id", "run_key", "offset", "ts", "firstName", "lastName", "emailAddress")
        .join(due, ["id", "run_key"])
        .where(F.col("ts") <= F.col("due_at"))
        .groupBy("id", "run_key", "due_at")
        .agg(F.max_by(F.struct("firstName", "lastName", "emailAddress"), F.col("offset")).alias("s"))
    )
    return state.select(
        uuid_from("reminder", F.col("id"), F.unix_micros(F.col("due_at"))).alias("mail_id"),
        "id",
        "due_at",
        "s.firstName",
        "s.lastName",
        "s.emailAddress",
    )
