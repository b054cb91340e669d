"""The user changelog and the tables derived from it, against a row-by-row model."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from foldwise.operators import changelog as cl
from foldwise.plans import events as ev
from foldwise.plans import users
from foldwise.sources.topics import read_topic, table_path
from tests import model


def _raw(spark, folder):
    return [r.asDict() for r in read_topic(spark, table_path(folder, "user_topic_avro")).collect()]


def _expected(spark, folder):
    return model.changelog(model.user_events(_raw(spark, folder)))


def test_changelog_matches_row_by_row_fold(spark, odd):
    expected, _ = _expected(spark, odd)
    got = [tuple(r) for r in users.user_changelog(spark, odd).select(*cl.CHANGELOG_COLUMNS).collect()]
    assert sorted(got, key=lambda r: (r[1], r[2])) == sorted(expected, key=lambda r: (r[1], r[2]))


def test_fold_is_exact_with_tiny_buckets(spark, odd):
    events = ev.decode_user_topic(spark, odd)
    wide = cl.fold_changelog(events).collect()
    narrow = cl.fold_changelog(events, rows_per_bucket=3).collect()
    assert sorted(map(tuple, wide)) == sorted(map(tuple, narrow))


def test_rejected_validations(spark, odd):
    _, rejected = _expected(spark, odd)
    got = cl.rejected_validations(ev.decode_user_topic(spark, odd)).collect()
    assert sorted(map(tuple, got)) == sorted(rejected)


def test_latest_by_key_decides_deletion_after_picking_the_last_row(spark, odd):
    expected, _ = _expected(spark, odd)
    last = {}
    for row in expected:
        if row[0] not in last or row[2] > last[row[0]][2]:
            last[row[0]] = row
    want = sorted((r[0], r[1], r[2], *r[5:]) for r in last.values() if not r[4])
    got = sorted(map(tuple, users.latest_by_key(spark, odd).collect()))
    assert got == want


def test_state_as_of_uses_time_then_offset(spark, odd):
    at = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    expected, _ = _expected(spark, odd)
    best = {}
    for row in expected:
        if row[3].replace(tzinfo=row[3].tzinfo or dt.timezone.utc) <= at:
            if row[0] not in best or (row[3], row[2]) > (best[row[0]][3], best[row[0]][2]):
                best[row[0]] = row
    want = sorted((r[0], *r[5:]) for r in best.values() if not r[4])
    got = sorted(map(tuple, users.user_state_as_of(spark, odd, at).collect()))
    assert got == want


def test_versions_span_to_the_next_row(spark, small):
    expected, _ = _expected(spark, small)
    by_id = {}
    for row in sorted(expected, key=lambda r: r[2]):
        by_id.setdefault(row[0], []).append(row)
    want = []
    for rows in by_id.values():
        for i, row in enumerate(rows):
            if not row[4]:
                nxt = rows[i + 1][3] if i + 1 < len(rows) else None
                want.append((row[0], row[2], row[3], nxt))
    got = users.user_versions(spark, small).select("id", "offset", "valid_from", "valid_to").collect()
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_validated_users_keep_trailing_space(spark):
    rows = [("A", 0, 1, dt.datetime(2026, 1, 1), False, "first-name", "last-name", "e", True),
            ("B", 0, 2, dt.datetime(2026, 1, 1), False, "Solo", "", "e", True),
            ("C", 0, 3, dt.datetime(2026, 1, 1), False, "x", "y", "e", False),
            ("D", 0, 4, dt.datetime(2026, 1, 1), True, None, None, None, None)]
    schema = "id string, partition int, offset bigint, ts timestamp, deleted boolean, firstName string, lastName string, emailAddress string, validated boolean"
    c = spark.createDataFrame(rows, schema)
    got = cl.validated_states(c).select("id", cl.full_name(F.col("firstName"), F.col("lastName")).alias("n")).collect()
    assert sorted(map(tuple, got)) == [("A", "first-name last-name"), ("B", "Solo ")]


def test_lifecycle_summary_counts_applied_events(spark, odd):
    events = model.user_events(_raw(spark, odd))
    rows, _ = model.changelog(events)
    applied = {(r[1], r[2]) for r in rows}
    want = {}
    for e in events:
        if (e["partition"], e["offset"]) in applied:
            ts = e["ts"] if e["ts"].tzinfo is None else e["ts"].astimezone(dt.timezone.utc).replace(tzinfo=None)
            key = (ts.date(), e["kind"])
            want[key] = want.get(key, 0) + 1
    got = {(r["date"], r["kind"]): r["events"] for r in users.user_lifecycle_summary(spark, odd).collect()}
    assert got == want
