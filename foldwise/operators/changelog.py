"""Fold keyed events into a changelog, and turn a changelog into tables.

The fold reads a key's events in offset order.  Created and updated events
replace the state with their payload; a validation sets the flag of a live
state and is rejected when there is none; a tombstone clears the state and is
always forwarded.  One changelog row is emitted per applied event.

Because created, updated and tombstone events carry the whole state, the state
after any event is "the last non-validation event so far, with the flag set if
that event was followed by a validation".  So the fold is a running
last-value scan, computed with :func:`segmented_scan` so that a key with a
huge history is split over several tasks instead of sorted in one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.operators.segmented import offset_bucket, segmented_scan

STATE_FIELDS = ["firstName", "lastName", "emailAddress", "validated"]
CHANGELOG_COLUMNS = ["id", "partition", "offset", "ts", "deleted", *STATE_FIELDS]

# Offsets per scan bucket: bounds the rows of one key sorted by a single task.
DEFAULT_ROWS_PER_BUCKET = 1 << 20


def _folded(events: DataFrame, rows_per_bucket: int) -> DataFrame:
    """Events of non-null keys with ``__base``: the last non-validation event at or before each row."""
    kind = F.col("kind")
    base = F.when(
        kind != F.lit("UserValidated"),
        F.struct(kind.alias("kind"), *[F.col(c).alias(c) for c in STATE_FIELDS]),
    )
    keyed = events.where(F.col("key").isNotNull()).select(
        "key", "partition", "offset", F.col("timestamp").alias("ts"), "kind", *STATE_FIELDS
    )
    return segmented_scan(
        keyed, ["key"], ["offset"], offset_bucket(F.col("offset"), rows_per_bucket), base, "__base", "last"
    )


def _live(base: Column) -> Column:
    return base.isNotNull() & (base["kind"] != F.lit("Tombstone"))


def fold_changelog(events: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """The changelog of decoded user events (see :func:`foldwise.plans.events.user_events`).

    Columns: id (record key), partition, offset, ts, deleted, firstName,
    lastName, emailAddress, validated (state fields null on deleted rows).
    """
    f = _folded(events, rows_per_bucket)
    base = F.col("__base")
    is_validation = F.col("kind") == F.lit("UserValidated")
    deleted = F.col("kind") == F.lit("Tombstone")
    emitted = f.where(~is_validation | _live(base))

    def state(name: str) -> Column:
        if name == "validated":
            own = F.col("validated")
            return F.when(deleted, F.lit(None)).when(is_validation, F.lit(True)).otherwise(own)
        return F.when(deleted, F.lit(None)).when(is_validation, base[name]).otherwise(F.col(name))

    return emitted.select(
        F.col("key").alias("id"),
        "partition",
        "offset",
        "ts",
        deleted.alias("deleted"),
        *[state(c).cast("boolean" if c == "validated" else "string").alias(c) for c in STATE_FIELDS],
    )


def rejected_validations(events: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Validations that the fold refuses because the key has no live state: partition, offset."""
    f = _folded(events, rows_per_bucket)
    return f.where((F.col("kind") == F.lit("UserValidated")) & ~_live(F.col("__base"))).select(
        "partition", "offset"
    )


def latest_by_key(changelog: DataFrame) -> DataFrame:
    """Current table: per id the row with the greatest offset, then deleted ids dropped.

    A grouped ``max_by`` with a map-side partial aggregate; no sort of a key's
    history is needed.
    """
    last = changelog.groupBy("id").agg(
        F.max_by(F.struct(*[c for c in CHANGELOG_COLUMNS if c != "id"]), F.col("offset")).alias("r")
    )
    return last.where(~F.col("r.deleted")).select(
        "id", "r.partition", "r.offset", *[F.col(f"r.{c}").alias(c) for c in STATE_FIELDS]
    )


def current_states(events: DataFrame) -> DataFrame:
    """The last changelog row of each id, straight from the events.

    Equals the row with the greatest offset of :func:`fold_changelog`.  Only
    each key's last whole state and its last event matter, so one grouped
    aggregate does; no history is sorted.  Keys that only have refused
    validations give no row.
    """
    whole = F.when(F.col("kind") != F.lit("UserValidated"), F.col("offset"))
    state = F.struct("offset", "partition", (F.col("kind") == F.lit("Tombstone")).alias("deleted"), *STATE_FIELDS)
    last = (
        events.where(F.col("key").isNotNull())
        .groupBy(F.col("key").alias("id"))
        .agg(F.max_by(state, whole).alias("s"), F.max(F.struct("offset", "partition")).alias("e"))
        .where(F.col("s").isNotNull())
    )
    # Only validations can follow the last whole state; a deleted user refuses them.
    validated_since = ~F.col("s.deleted") & (F.col("e.offset") > F.col("s.offset"))
    fields = {c: F.when(~F.col("s.deleted"), F.col(f"s.{c}")) for c in STATE_FIELDS}
    fields["validated"] = F.when(validated_since, F.lit(True)).otherwise(fields["validated"])
    return last.select(
        "id",
        *[F.when(validated_since, F.col(f"e.{c}")).otherwise(F.col(f"s.{c}")).alias(c) for c in ("partition", "offset")],
        "s.deleted",
        *[value.alias(c) for c, value in fields.items()],
    )


def state_as_of(changelog: DataFrame, at: Column) -> DataFrame:
    """The table as it stood at ``at``: per id the latest (ts, offset) row with ts <= at, unless deleted."""
    last = (
        changelog.where(F.col("ts") <= at)
        .groupBy("id")
        .agg(F.max_by(F.struct("deleted", *STATE_FIELDS), F.struct("ts", "offset")).alias("r"))
    )
    return last.where(~F.col("r.deleted")).select("id", *[F.col(f"r.{c}").alias(c) for c in STATE_FIELDS])


def versions(changelog: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Each live state with the span it was current: valid_to is the ts of the id's next row."""
    scanned = segmented_scan(
        changelog,
        ["id"],
        ["offset"],
        offset_bucket(F.col("offset"), rows_per_bucket),
        F.col("ts"),
        "valid_to",
        "next",
    )
    return scanned.where(~F.col("deleted")).select(
        "id", "partition", "offset", F.col("ts").alias("valid_from"), "valid_to", *STATE_FIELDS
    )


def validated_states(changelog: DataFrame) -> DataFrame:
    """Changelog rows of live, validated users; no tombstones and no unvalidated states."""
    return changelog.where(~F.col("deleted") & F.col("validated")).drop("deleted")


def full_name(first: Column, last: Column) -> Column:
    """First name, one space, last name, verbatim."""
    return F.concat(first, F.lit(" "), last)


def to_stored_columns(users: DataFrame) -> DataFrame:
    """Domain column names to the stored table's names."""
    return users.select(
        "id",
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        F.col("emailAddress").alias("email_address"),
        F.col("validated").alias("is_validated"),
    )


def to_domain_columns(stored: DataFrame) -> DataFrame:
    """The stored table's column names to the domain's (exact inverse of :func:`to_stored_columns`)."""
    return stored.select(
        "id",
        F.col("first_name").alias("firstName"),
        F.col("last_name").alias("lastName"),
        F.col("email_address").alias("emailAddress"),
        F.col("is_validated").alias("validated"),
    )
