"""Plan checks: batch jobs stay in the JVM and never compare all pairs of rows."""

from __future__ import annotations

import pytest

from foldwise.plans import json_topic, orders, rejects, requests, users

BATCH_JOBS = [
    users.user_changelog,
    users.latest_by_key,
    users.user_versions,
    users.validation_reminders,
    users.reconcile_user_table,
    orders.enrich_orders,
    orders.unmatched_orders,
    orders.late_order_records,
    orders.closed_daily_windows,
    json_topic.json_topic_decode,
    json_topic.route_by_event_type,
    rejects.rejected_record_summary,
    requests.build_user_events,
]


@pytest.mark.parametrize("job", BATCH_JOBS, ids=lambda j: j.__name__)
def test_no_pairwise_join_and_no_python(spark, small, job):
    plan = job(spark, small)._jdf.queryExecution().executedPlan().toString()
    for operator in ("NestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert operator not in plan, operator


def test_hot_buyer_is_scanned_in_time_buckets(spark, small):
    plan = orders.enrich_orders(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "__seg_bucket" in plan
