"""Column helpers for bytes, text, identifiers and UTC time.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never depend on the session time zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def utf8_text(binary: Column) -> Column:
    """Bytes as UTF-8 text; invalid sequences become U+FFFD, null stays null."""
    return F.make_valid_utf8(binary.cast("string"))


def utf8_bytes(text: Column) -> Column:
    """Text as its UTF-8 bytes."""
    return text.cast("binary")


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_day_end_micros(day: Column) -> Column:
    """Microseconds since the epoch of the midnight that ends a UTC date."""
    return (F.unix_date(day).cast("bigint") + F.lit(1)) * F.lit(MICROS_PER_DAY)


def plus_micros(ts: Column, micros: int) -> Column:
    """A timestamp shifted by a fixed number of microseconds (no calendar arithmetic)."""
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(int(micros)))


def timestamp_literal(value: _dt.datetime | str) -> Column:
    """A timestamp constant; naive values and strings are read as UTC."""
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    epoch = _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)
    delta = value - epoch
    micros = (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
    return F.timestamp_micros(F.lit(micros))


def duration_micros(days: float = 0, hours: float = 0, seconds: float = 0) -> int:
    return int(round((days * 86_400 + hours * 3_600 + seconds) * 1_000_000))


def uuid_from(namespace: str, *parts: Column) -> Column:
    """A stable UUID-shaped id derived from a namespace and some columns.

    The same inputs always give the same id, so replaying a request creates
    no second entity; different inputs give different ids.
    """
    digest = F.sha2(F.concat_ws("\u001f", F.lit(namespace), *[p.cast("string") for p in parts]), 256)
    return F.concat_ws(
        "-",
        F.substring(digest, 1, 8),
        F.substring(digest, 9, 4),
        F.substring(digest, 13, 4),
        F.substring(digest, 17, 4),
        F.substring(digest, 21, 12),
    )


def record_position(topic: Column, partition: Column, offset: Column) -> Column:
    """Readable position of a record: ``topic-partition@offset``."""
    return F.format_string("%s-%d@%d", topic, partition, offset)
