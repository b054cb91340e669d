"""Queries that plain SQL can state, compared with DuckDB over the same tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from foldwise.plans import json_topic, orders, requests, users

CASES = {
    "route_by_event_type": (json_topic.ROUTE_BY_EVENT_TYPE_SQL, json_topic.route_by_event_type),
    "latest_by_timestamp": (users.LATEST_BY_TIMESTAMP_SQL, users.latest_by_timestamp),
    "dedupe_redelivered_records": (orders.DEDUPE_REDELIVERED_RECORDS_SQL, orders.dedupe_redelivered_records),
    "user_projections": (requests.USER_PROJECTIONS_SQL, requests.user_projections),
    "mark_validated": (requests.MARK_VALIDATED_SQL, requests.mark_validated),
    "lookup_users": (requests.LOOKUP_USERS_SQL, requests.lookup_users),
    "accept_commands": (requests.ACCEPT_COMMANDS_SQL, requests.accept_commands),
}


def _value(v):
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None) if v.utcoffset() is None else (v - v.utcoffset()).replace(tzinfo=None)
    return v


def _norm(rows):
    return sorted((tuple(_value(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_query_equals_sql(spark, name, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in os.listdir(tables):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(tables, f)}')")
    sql, query = CASES[name]
    want = con.execute(sql).fetchall()
    got = [tuple(r) for r in query(spark, tables).collect()]
    assert _norm(got) == _norm(want)
