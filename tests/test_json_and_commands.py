"""JSON user topic and the command service against row-by-row models."""

from __future__ import annotations

import json
import re

from pyspark.sql import functions as F

from foldwise.functions.jsoncodec import decode_user_json, parse_request_body
from foldwise.plans import json_topic, requests
from foldwise.sources.topics import read_topic, table_path
from tests import model


def test_strict_json_decoding(spark):
    # Made-up record bodies for the test, well-formed and broken.
    cases = [
        ('{"id":"a","firstName":"F","lastName":null,"emailAddress":"e","validated":true}', "UserCreated", ("a", "F", None, "e", True)),
        ('{"id":"a"}', "UserCreated", ("a", None, None, None, False)),
        ('{"id":"a","nickname":"n"}', "UserCreated", None),
        ('{"id":"a","validated":"yes"}', "UserCreated", None),
        ('{"id":5}', "UserCreated", None),
        ('{"id":"a","firstName":3}', "UserCreated", None),
        ('{"id":"a"', "UserCreated", None),
        ('{"id":"a"} x', "UserCreated", None),
        ('[{"id":"a"}]', "UserCreated", None),
        ('', "UserCreated", None),
        ('{"id":"v"}', "UserValidated", ("v", None, None, None, None)),
        ('{"id":"v","x":1}', "UserValidated", None),
        ('{"id":"v"}', "UserArchived", None),
        ('{"id":"v"}', None, None),
    ]
    df = spark.createDataFrame([(bytearray(v.encode()), t) for v, t, _ in cases], "value binary, t string")
    got = df.select(decode_user_json(F.col("value"), F.col("t")).alias("e")).collect()
    for (_, _, want), r in zip(cases, got):
        e = r["e"]
        assert (None if e is None else (e["id"], e["firstName"], e["lastName"], e["emailAddress"], e["validated"])) == want


def test_json_decode_matches_model(spark, odd):
    raw = [r.asDict() for r in read_topic(spark, table_path(odd, "user_topic_json")).dropDuplicates(["partition", "offset"]).collect()]
    want = set()
    for r in raw:
        e = model.json_event(r["value"], model.event_type(r["headers"]))
        if e is not None:
            want.add((r["partition"], r["offset"], *e))
    got = json_topic.json_topic_decode(spark, odd).drop("timestamp").collect()
    assert set(map(tuple, got)) == want


def test_persist_users_applies_in_time_order(spark, odd):
    raw = [r.asDict() for r in read_topic(spark, table_path(odd, "user_topic_json")).dropDuplicates(["partition", "offset"]).collect()]
    table = {}
    for r in sorted(raw, key=lambda r: (r["timestamp"], r["partition"], r["offset"])):
        e = model.json_event(r["value"], model.event_type(r["headers"]))
        if e is None:
            continue
        if e[0] == "UserCreated":
            table[e[1]] = [e[2], e[3], e[4], e[5]]
        elif e[1] in table:
            table[e[1]][3] = True
    got = {r["id"]: [r["first_name"], r["last_name"], r["email_address"], r["is_validated"]]
           for r in json_topic.persisted_users(json_topic.json_topic_decode(spark, odd)).collect()}
    assert got == table


def _body(text):
    if text is None:
        return None
    try:
        obj = json.loads(text, object_pairs_hook=lambda kv: kv)
    except ValueError:
        return None
    if not isinstance(obj, list):
        return None
    keys = [k for k, _ in obj]
    if len(keys) != len(set(keys)):
        return None
    d = dict(obj)
    for k in ("firstName", "lastName", "emailAddress"):
        if d.get(k) is not None and not isinstance(d[k], str):
            return None
    return d


def test_command_service_matches_model(spark, odd):
    req = {r["request_id"]: r.asDict() for r in spark.read.parquet(table_path(odd, "user_requests")).collect()}
    store = {r["id"]: r.asDict() for r in spark.read.parquet(table_path(odd, "user_store")).collect()}
    want = {}
    for rid, r in req.items():
        m, path = r["method"], r["path"]
        v = re.fullmatch(r"/users/([^/]+)/validate", path)
        u = re.fullmatch(r"/users/([^/]+)", path)
        if m == "POST" and path == "/users":
            cmd, pid = "create", None
        elif m == "POST" and v:
            cmd, pid = "validate", v.group(1)
        elif m == "PUT" and u:
            cmd, pid = "update", u.group(1)
        elif m == "DELETE" and u:
            cmd, pid = "delete", u.group(1)
        else:
            want[rid] = (404, None, None)
            continue
        body = _body(r["body"]) if cmd in ("create", "update") else {}
        if body is None:
            want[rid] = (400, None, pid)
        elif cmd != "create" and pid not in store:
            want[rid] = (404, None, pid)
        elif cmd in ("create", "update") and any(body.get(k) is None for k in ("firstName", "lastName", "emailAddress")):
            want[rid] = (500, None, pid)
        else:
            kind = {"create": "UserCreated", "validate": "UserValidated", "update": "UserUpdated", "delete": "Tombstone"}[cmd]
            want[rid] = (200, kind, pid)
    got = {r["request_id"]: r for r in requests.command_results(requests.read_requests(spark, odd), requests.read_user_store(spark, odd)).collect()}
    assert set(got) == set(want)
    for rid, (status, kind, pid) in want.items():
        g = got[rid]
        assert (g["status"], g["kind"]) == (status, kind), rid
        if kind == "UserCreated":
            assert g["id"] and g["validated"] is False
        elif pid is not None:
            assert g["id"] == pid
        if kind == "UserUpdated":
            assert g["validated"] == bool(store[pid]["is_validated"])


def test_created_ids_are_stable_per_request(spark, odd):
    a = {r["request_id"]: r["id"] for r in requests.create_users(spark, odd).collect()}
    b = {r["request_id"]: r["id"] for r in requests.create_users(spark, odd).collect()}
    assert a == b and len(set(a.values())) == len(a)


def test_request_body_parsing(spark):
    # Made-up request bodies for the test.
    bodies = ['{"firstName":"a","lastName":"b","emailAddress":"c","phone":"1"}', '{"firstName": "a" }',
              '{"firstName":1}', '{"firstName":"a"', None, '["a"]']
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    got = [r["p"] for r in df.select(parse_request_body(F.col("body")).alias("p")).collect()]
    assert [None if g is None else tuple(g) for g in got] == [("a", "b", "c"), ("a", None, None), None, None, None, None]
