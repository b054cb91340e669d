"""Validation reminders against a row-by-row model, and on hand-made histories."""

from __future__ import annotations

import datetime as dt

from foldwise.functions.text import timestamp_literal
from foldwise.operators import reminders as rm
from foldwise.plans import users

DAY = dt.timedelta(days=1)
SCHEMA = ("id string, partition int, offset bigint, ts timestamp, deleted boolean, "
          "firstName string, lastName string, emailAddress string, validated boolean")


def _pending(row) -> bool:
    return not row[4] and not row[8]


def _model(rows, delay, as_of):
    by_id = {}
    for r in rows:
        by_id.setdefault(r[0], []).append(r)
    out = []
    for uid, hist in by_id.items():
        hist.sort(key=lambda r: r[2])
        i = 0
        while i < len(hist):
            if not _pending(hist[i]):
                i += 1
                continue
            j = i
            while j + 1 < len(hist) and _pending(hist[j + 1]):
                j += 1
            start = hist[i][3]
            due = start + delay
            end = hist[j + 1] if j + 1 < len(hist) else None
            if not (end is not None and end[3] <= due) and due <= as_of:
                state = max((r for r in hist[i:j + 1] if r[3] <= due), key=lambda r: r[2])
                out.append((uid, start, due, state[5], state[6], state[7]))
            i = j + 1
    return out


def test_hand_made_histories(spark):
    t0 = dt.datetime(2026, 1, 1)
    rows = [
        # A: unvalidated for 30 days -> one reminder, even with later updates.
        ("A", 0, 1, t0, False, "a", "x", "a@x", False),
        ("A", 0, 2, t0 + 10 * DAY, False, "a2", "x", "a2@x", False),
        ("A", 0, 3, t0 + 40 * DAY, False, "a3", "x", "a3@x", False),
        # B: validated before the due time -> none.
        ("B", 0, 4, t0, False, "b", "y", "b@y", False),
        ("B", 0, 5, t0 + 29 * DAY, False, "b", "y", "b@y", True),
        # C: validated exactly at the due time -> cancelled; a second stretch later -> reminder.
        ("C", 0, 6, t0, False, "c", "z", "c@z", False),
        ("C", 0, 7, t0 + 30 * DAY, False, "c", "z", "c@z", True),
        ("C", 0, 8, t0 + 31 * DAY, False, "c", "z", "c@z", False),
        # D: deleted one second after the due time -> the reminder stands.
        ("D", 0, 9, t0, False, "d", "w", "d@w", False),
        ("D", 0, 10, t0 + 30 * DAY + dt.timedelta(seconds=1), True, None, None, None, None),
    ]
    as_of = t0 + 90 * DAY
    df = spark.createDataFrame(rows, SCHEMA)
    got = rm.reminders(df, as_of=timestamp_literal(as_of), rows_per_bucket=2).collect()
    assert sorted((r["id"], r["run_start"]) for r in got) == [("A", t0), ("C", t0 + 31 * DAY), ("D", t0)]
    mails = rm.reminder_mails(df, as_of=timestamp_literal(as_of)).collect()
    assert sorted((m["id"], m["firstName"]) for m in mails) == [("A", "a2"), ("C", "c"), ("D", "d")]
    assert len({m["mail_id"] for m in mails}) == 3


def test_reminders_match_model_on_topic(spark, odd):
    changelog = users.user_changelog(spark, odd)
    rows = [tuple(r) for r in changelog.collect()]
    as_of = max(r[3] for r in rows)
    want = _model(rows, 30 * DAY, as_of)
    got = users.validation_reminders(spark, odd).collect()
    assert sorted((r["id"], r["run_start"], r["due_at"]) for r in got) == sorted(w[:3] for w in want)
    mails = rm.reminder_mails(changelog).collect()
    assert sorted((m["id"], m["due_at"], m["firstName"], m["lastName"], m["emailAddress"]) for m in mails) == sorted(
        (w[0], w[2], w[3], w[4], w[5]) for w in want
    )
