"""The streaming user table: any order of files, stops and repeated micro-batches give the rows of the batch job."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from foldwise.plans import events as ev
from foldwise.plans import rejects, users
from foldwise.sources.topics import table_path
from foldwise.streaming import jobs, ordered


@pytest.fixture(scope="module")
def expected(spark, odd):
    return {
        "users": _rows(users.materialize_user_state(spark, odd)),
        "users-state": _rows(users.user_state_topic(spark, odd)),
        "quarantine": _rows(rejects.reject_bad_records(spark, odd).where("source = 'avro'")),
        "changelog": _rows(users.user_changelog(spark, odd)),
    }


def _rows(frame):
    return sorted(map(tuple, frame.collect()), key=repr)


def _parts(spark, odd):
    """The topic in four ranges of offsets."""
    topic = spark.read.parquet(table_path(odd, "user_topic_avro"))
    cuts = [-1, *topic.approxQuantile("offset", [0.2, 0.5, 0.7], 0.001), 1e9]
    return [topic.where(F.col("offset").between(a + 1, b)) for a, b in zip(map(int, cuts), map(int, cuts[1:]))]


def _check(tables, expected):
    assert _rows(ordered.current_users(tables)) == expected["users"]
    assert _rows(tables.read("users-state", ordered.STATE_RECORDS).drop("topic")) == expected["users-state"]
    assert _rows(tables.read("quarantine", ordered.REJECTS)) == expected["quarantine"]


def test_files_in_reverse_order_and_twice(spark, odd, scratch, expected):
    stage, out, registry = os.path.join(scratch, "topic"), os.path.join(scratch, "out"), ev.read_registry(spark, odd)
    parts = _parts(spark, odd)
    for part in [parts[3], parts[1], parts[2], parts[1], parts[0]]:
        part.coalesce(1).write.mode("append").parquet(stage)
        tables = ordered.materialize_users(spark, stage, registry, out, max_files=1)
    _check(tables, expected)
    assert tables.folders["waiting"] == []


def test_a_stop_halfway_and_a_repeated_batch_change_nothing(spark, odd, scratch, expected, monkeypatch):
    stage, out, registry = os.path.join(scratch, "topic"), os.path.join(scratch, "out"), ev.read_registry(spark, odd)
    parts = _parts(spark, odd)
    monkeypatch.setattr(ordered, "MERGE_EVERY", 2)
    publish = ordered.PublishedTables.publish

    def stop(*_):
        raise RuntimeError("stopped before the commit")

    def publish_then_stop(*args):
        publish(*args)
        raise RuntimeError("stopped after the commit")

    for part, act in zip(parts, (stop, publish_then_stop, stop, publish)):
        part.coalesce(1).write.mode("append").parquet(stage)
        monkeypatch.setattr(ordered.PublishedTables, "publish", act)
        if act is publish:
            tables = ordered.materialize_users(spark, stage, registry, out)
        else:
            with pytest.raises(Exception, match="stopped"):
                ordered.materialize_users(spark, stage, registry, out)
    _check(tables, expected)


def test_changelog_of_files_out_of_order(spark, odd, scratch, expected):
    stage, out, registry = os.path.join(scratch, "topic"), os.path.join(scratch, "out"), ev.read_registry(spark, odd)
    for part in reversed(_parts(spark, odd)):
        part.coalesce(1).write.mode("append").parquet(stage)
        changes = jobs.user_changelog_stream_job(spark, stage, registry, out)
    assert _rows(changes) == expected["changelog"]


def test_first_missing_offsets(spark, monkeypatch):
    monkeypatch.setattr(ordered, "SPAN", 4)
    offsets = {0: range(30), 1: [*range(9), *range(10, 20)], 2: [5, 6], 3: [0, 1, 2, 3], 4: [*range(8, 11), 12], 5: [*range(4), *range(8, 12)]}
    records = spark.createDataFrame([(p, o) for p, own in offsets.items() for o in own] * 2, "partition int, offset bigint")
    assert ordered.unbroken_until(records, {"4": 8, "6": 3}) == {"0": 30, "1": 9, "2": 0, "3": 4, "4": 11, "5": 4, "6": 3}
