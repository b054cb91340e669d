"""Streams equal their batch jobs across micro-batches and restarts from the checkpoint."""

from __future__ import annotations

import json
import os
import shutil
import time

import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from foldwise.plans import events as ev
from foldwise.plans import json_topic, orders, users
from foldwise.sources.topics import table_path
from foldwise.streaming import enrichment, jobs, stateful


def _split_topic(src: str, dest: str, parts: int) -> list[str]:
    """Cut a topic export into ``parts`` files of consecutive offset ranges, oldest first."""
    table = pq.read_table(src)
    offsets = table.column("offset").to_pylist()
    hi = max(offsets) + 1
    files = []
    os.makedirs(dest, exist_ok=True)
    for k in range(parts):
        lo_k, hi_k = hi * k // parts, hi * (k + 1) // parts
        mask = [lo_k <= o < hi_k for o in offsets]
        path = os.path.join(dest, f"part-{k:03d}.parquet")
        pq.write_table(table.filter(mask), path)
        os.utime(path, (1_700_000_000 + k, 1_700_000_000 + k))
        files.append(path)
    return files


def _staged(files, stage, upto):
    for f in files[:upto]:
        target = os.path.join(stage, os.path.basename(f))
        if not os.path.exists(target):
            shutil.copy2(f, target)


def test_changelog_stream_equals_batch_with_restart(spark, small, scratch):
    files = _split_topic(table_path(small, "user_topic_avro"), os.path.join(scratch, "all"), 4)
    stage = os.path.join(scratch, "stage")
    os.makedirs(stage)
    registry = ev.read_registry(spark, small)
    out_dir = os.path.join(scratch, "out")
    _staged(files, stage, 2)
    jobs.user_changelog_stream_job(spark, stage, registry, out_dir, max_files=1)
    _staged(files, stage, 4)
    jobs.user_changelog_stream_job(spark, stage, registry, out_dir, max_files=1)
    # A third run reads nothing new and must not repeat rows.
    streamed = sorted(map(tuple, jobs.user_changelog_stream_job(spark, stage, registry, out_dir, max_files=1).collect()))
    batch = sorted(map(tuple, users.user_changelog(spark, small).collect()))
    assert streamed == batch


def test_signup_mails_stream_delivers_each_mail_once(spark, small, scratch):
    files = _split_topic(table_path(small, "user_topic_avro"), os.path.join(scratch, "all"), 3)
    stage = os.path.join(scratch, "stage")
    os.makedirs(stage)
    registry = ev.read_registry(spark, small)
    out_dir = os.path.join(scratch, "out")
    _staged(files, stage, 1)
    jobs.signup_mails_stream_job(spark, stage, registry, out_dir)
    _staged(files, stage, 3)
    outbox = jobs.signup_mails_stream_job(spark, stage, registry, out_dir, max_files=1)
    got = spark.read.parquet(outbox).drop("mail_id").collect()
    assert len(got) == len(set(map(tuple, got)))
    assert sorted(map(tuple, got)) == sorted(map(tuple, users.signup_mails(spark, small).collect()))


def test_running_daily_counts_equal_batch(spark, small, scratch):
    files = _split_topic(table_path(small, "order_topic"), os.path.join(scratch, "all"), 3)
    stage = os.path.join(scratch, "stage")
    os.makedirs(stage)
    registry = ev.read_registry(spark, small)
    out_dir = os.path.join(scratch, "out")
    _staged(files, stage, 2)
    jobs.orders_per_user_per_day_stream_job(spark, stage, registry, out_dir, max_files=1)
    _staged(files, stage, 3)
    updates = jobs.orders_per_user_per_day_stream_job(spark, stage, registry, out_dir, max_files=1)
    got = sorted(map(tuple, jobs.latest_counts(spark, updates).collect()))
    assert got == sorted(map(tuple, orders.orders_per_user_per_day(spark, small).collect()))


def test_closed_windows_stream_emits_each_day_once(spark, small, scratch):
    out_dir = os.path.join(scratch, "out")
    registry = ev.read_registry(spark, small)
    out = jobs.closed_daily_windows_stream_job(spark, table_path(small, "order_topic"), registry, out_dir)
    rows = [tuple(r) for r in spark.read.parquet(out).collect()]
    assert len(rows) == len({(r[0], r[1]) for r in rows})
    batch = {(r["id"], r["date"]): r["orderCount"] for r in orders.orders_per_user_per_day(spark, small).collect()}
    # Emitted days are closed, and their counts never exceed the batch count (late rows are dropped).
    for i, d, n in rows:
        assert 0 < n <= batch[(i, d)]


def test_an_order_read_twice_is_enriched_once(spark, small, scratch):
    """The same order file arrives again under another name, after the first was read."""
    stage = os.path.join(scratch, "orders")
    os.makedirs(stage)
    registry = ev.read_registry(spark, small)
    source, out_dir = table_path(small, "user_topic_avro"), os.path.join(scratch, "out")
    for name in ("first", "again"):
        shutil.copy(table_path(small, "order_topic"), os.path.join(stage, f"{name}.parquet"))
        out = jobs.enrich_orders_stream_job(spark, source, stage, registry, out_dir)
        rows = [(r["partition"], r["offset"]) for r in spark.read.parquet(out).collect()]
        assert rows and len(rows) == len(set(rows))


def test_orders_with_lower_offsets_may_arrive_later(spark, small, scratch):
    """The users are read first; then the orders come in two files, the later offsets before the earlier ones."""
    registry, source = ev.read_registry(spark, small), table_path(small, "user_topic_avro")
    topic = spark.read.parquet(table_path(small, "order_topic"))
    middle = topic.approxQuantile("offset", [0.5], 0.01)[0]

    def enriched(name, files):
        stage = os.path.join(scratch, name)
        for rows in (topic.limit(0), *files):
            rows.coalesce(1).write.mode("append").parquet(stage)
            out = jobs.enrich_orders_stream_job(spark, source, stage, registry, os.path.join(scratch, f"{name}_out"))
        return sorted((r["partition"], r["offset"]) for r in spark.read.parquet(out).collect())

    at_once = enriched("at_once", [topic])
    assert at_once and enriched("parts", [topic.where(F.col("offset") > middle), topic.where(F.col("offset") <= middle)]) == at_once


def test_an_overdue_reminder_is_sent_before_a_later_validation():
    class State:
        exists, hasTimedOut = True, False
        get = (3, True, "Ann", "Lee", "ann@example.org", False, -1, 1_000, True)

        def update(self, new):
            self.new = new

    state = State()
    validation = pd.DataFrame([{"offset": 4, "kind": "UserValidated"}])
    (events,) = stateful.reminder_timer(1_000)(("A",), iter([validation]), state)
    assert list(events["event"]) == ["sent"]
    assert state.new[-3:] == (4, None, False)


def test_topic_scan_stream_equals_batch(spark, small, scratch):
    src = table_path(small, "user_topic_json")
    stream = jobs.read_topic_stream(spark, src)
    q = stream.writeStream.format("parquet").option("path", os.path.join(scratch, "scan")).option(
        "checkpointLocation", os.path.join(scratch, "ck")).trigger(availableNow=True).start()
    q.awaitTermination()
    streamed = spark.read.parquet(os.path.join(scratch, "scan")).dropDuplicates(["topic", "partition", "offset"])
    got = json_topic.log_lines(streamed).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, json_topic.record_log(spark, small).collect()))


def test_processing_time_reminder_fires_once(spark, small, scratch):
    registry = ev.read_registry(spark, small)
    query, out = jobs.validation_reminders_stream_start(
        spark, table_path(small, "user_topic_avro"), registry, os.path.join(scratch, "out"), delay_ms=1500
    )
    try:
        jobs.wait_until_idle(query, timeout_s=120)
        time.sleep(4)
        jobs.wait_until_idle(query, timeout_s=120)
    finally:
        query.stop()
    events = [r.asDict() for r in spark.read.parquet(out).collect()]
    sent = [e["id"] for e in events if e["event"] == "sent"]
    armed = [e["id"] for e in events if e["event"] == "armed"]
    cancelled = [e["id"] for e in events if e["event"] == "cancelled"]
    assert sent and len(sent) == len(set(sent))
    assert len(armed) == len(sent) + len(cancelled)


def test_read_orders_are_known_by_one_bit_each(spark):
    """Made-up positions around the ends of bytes and of ranges."""
    offsets = [0, 1, 7, 8, 9, 32_768, 32_769, 65_536]
    placed = spark.createDataFrame([(p, o) for p in (0, 1) for o in offsets], "partition int, offset bigint")
    read = enrichment.positions(placed.where("partition = 0 and offset <> 8"))
    assert read.count() == 3
    assert sorted(map(tuple, enrichment.unread(placed, read).collect())) == [(0, 8), *[(1, o) for o in offsets]]


def test_users_of_one_group_have_their_own_reminders():
    """Made-up users: one validated, one overdue without new events, one that stays unvalidated."""
    class State:
        exists, hasTimedOut, wait = True, False, None
        person = [3, True, "Ann", "Lee", "ann@example.org", False, -1]
        get = (json.dumps({"validated": [*person, 9e15, True], "overdue": [*person, 1_000, True]}),)

        def update(self, new):
            self.users = json.loads(new[0])

        def setTimeoutDuration(self, ms):
            self.wait = ms

    state, person = State(), '{"firstName": "Bo", "validated": false}'
    rows = pd.DataFrame([("validated", 4, "UserValidated", None), ("new", 5, "UserCreated", person)], columns=["key", "offset", "kind", "person"])
    (events,) = stateful.for_each_user(stateful.reminder_timer(60_000))((0,), iter([rows]), state)
    assert sorted(zip(events["id"], events["event"])) == [("new", "armed"), ("overdue", "sent"), ("validated", "cancelled")]
    assert {key: user[-1] for key, user in state.users.items()} == {"validated": False, "overdue": False, "new": True}
    assert 50_000 < state.wait <= 61_000
