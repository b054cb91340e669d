"""Outputs that last from run to run: later runs add what is new, and only that."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from foldwise.plans import json_topic, orders, rejects, users
from foldwise.sources.topics import table_path
from foldwise.streaming import jobs, persister


def _rows(frame):
    return sorted(map(tuple, frame.collect()), key=repr)


@pytest.mark.parametrize("late_first", [False, True])
def test_persister_resumes_with_parts_in_any_order(spark, odd, scratch, late_first, monkeypatch):
    monkeypatch.setattr(persister, "MERGE_EVERY", 1)
    stage, out = os.path.join(scratch, "topic"), os.path.join(scratch, "out")
    topic = spark.read.parquet(table_path(odd, "user_topic_json"))
    middle = topic.approxQuantile("offset", [0.5], 0.01)[0]
    early, late = topic.where(F.col("offset") <= middle + 2), topic.where(F.col("offset") > middle)
    for part in (late, early, late) if late_first else (early, late):
        part.coalesce(1).write.mode("append").parquet(stage)
        tables = persister.persist_users_job(spark, stage, out)
    assert _rows(persister.persisted_table(tables)) == _rows(json_topic.persist_users(spark, odd))
    assert _rows(persister.quarantine(tables)) == _rows(rejects.reject_bad_records(spark, odd).where("source = 'json'"))
    routes = json_topic.route_by_event_type(spark, odd).where("route = 'skipped'")
    assert _rows(persister.skipped_types(tables)) == _rows(routes.groupBy("event_type").count())


@pytest.mark.parametrize("job", [
    users.signup_mails, json_topic.signup_mails_json, users.validation_reminder_mails,
    users.user_state_topic, users.validated_users_topic, orders.enriched_orders_topic, orders.orders_per_user_per_day_topic,
], ids=lambda job: job.__name__)
def test_a_second_run_adds_nothing(spark, small, scratch, job):
    out = os.path.join(scratch, "out")
    first = _rows(job(spark, small, out))
    assert first and _rows(job(spark, small, out)) == first == _rows(job(spark, small))


def test_fanout_builds_the_user_table_and_the_outbox(spark, small, scratch):
    paths = jobs.topic_fanout_job(spark, table_path(small, "user_topic_json"), scratch)
    tables = persister.PublishedTables(spark, paths["persister"])
    assert _rows(persister.persisted_table(tables)) == _rows(json_topic.persist_users(spark, small))
    mails = spark.read.parquet(os.path.join(paths["mailer"], "outbox"))
    assert _rows(mails.select("partition", "offset")) == _rows(json_topic.signup_mails_json(spark, small).select("partition", "offset"))
