"""Reports and repair jobs on odd tables, each against a plain row-by-row count."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from foldwise.plans import buyers, erasure, json_topic, orders, rejects, requests, run_report, users
from foldwise.sources.topics import table_path

DAY = dt.timedelta(days=1)


def _rows(frame):
    return sorted(map(tuple, frame.collect()), key=repr)


@pytest.fixture(scope="module")
def placed(spark, odd):
    return orders.orders(spark, odd).select("userId", "ts").collect()


@pytest.fixture(scope="module")
def changes(spark, odd):
    return users.user_changelog(spark, odd).collect()


def test_top_buyers_of_each_day(spark, odd, placed):
    counts = Counter((ts.date(), buyer) for buyer, ts in placed)
    days = defaultdict(list)
    for (date, buyer), n in counts.items():
        days[date].append((-n, buyer.encode(), buyer))
    want = [(date, rank, buyer, -n) for date, own in days.items() for rank, (n, _, buyer) in enumerate(sorted(own)[:10], 1)]
    ranked = buyers.buyer_daily_spend_rank(spark, odd)
    assert _rows(ranked) == sorted(want, key=repr)
    assert ranked._jdf.queryExecution().executedPlan().toString().count("WindowGroupLimit") >= 2


def test_ties_of_buyers_go_by_bytes(spark):
    day = dt.date(2026, 1, 1)
    counts = spark.createDataFrame([(i, day, 2) for i in ("b", "B", "é", "a")], "id string, date date, orderCount bigint")
    assert [r["id"] for r in sorted(buyers.top_buyers(counts, 3).collect(), key=lambda r: r["rank"])] == ["B", "a", "b"]


def _retention(signed_up, placed):
    monday = lambda ts: ts.date() - ts.weekday() * DAY
    users_of, buyers_of = Counter(map(monday, signed_up.values())), defaultdict(set)
    for buyer, ts in placed:
        if buyer in signed_up and ts >= signed_up[buyer]:
            buyers_of[monday(signed_up[buyer]), (ts - signed_up[buyer]) // (7 * DAY)].add(buyer)
    return sorted([(c, w, users_of[c], len(b)) for (c, w), b in buyers_of.items()], key=repr)


def test_cohorts_count_buyers_once_a_week(spark, odd, placed, changes):
    signed_up = {}
    for r in sorted(changes, key=lambda r: r["offset"]):
        if not r["deleted"]:
            signed_up.setdefault(r["id"], r["ts"])
    assert _rows(buyers.signup_cohort_retention(spark, odd)) == _retention(signed_up, placed)


def test_an_order_exactly_a_week_later_is_in_the_next_week(spark):
    start = dt.datetime(2026, 2, 4, 13, 7, 5)
    placed = [("a", start + k * 7 * DAY - early) for k in range(4) for early in (dt.timedelta(0), dt.timedelta(microseconds=1))] + [("a", start + 9 * DAY), ("x", start)]
    got = buyers.cohort_retention(spark.createDataFrame([("a", start), ("b", start)], "id string, signed_up_at timestamp"), spark.createDataFrame(placed, "userId string, ts timestamp"))
    assert _rows(got) == _retention({"a": start, "b": start}, placed) == [(dt.date(2026, 2, 2), k, 2, 1) for k in range(4)]


def test_active_buyers(spark, odd, placed):
    days = defaultdict(set)
    for buyer, ts in placed:
        days[buyer].add(ts.date())
    first, last = min(min(d) for d in days.values()), max(max(d) for d in days.values())
    want = []
    for date in (first + k * DAY for k in range((last - first).days + 1)):
        spans = [sum(any(date - n * DAY < d <= date for d in own) for own in days.values()) for n in (1, 7, 30)]
        want.append((date, *spans, sum(min(own) == date for own in days.values())))
    assert _rows(buyers.active_buyers(spark, odd)) == sorted(want, key=repr)


def test_replay_sees_earlier_effects(spark, odd):
    log = requests.parsed_commands(requests.read_requests(spark, odd)).collect()
    table = {r["id"]: [f"store:{r['id']}", *r] for r in users.read_user_store(spark, odd).collect()}
    for r in sorted(log, key=lambda r: (r["received_at"], r["request_id"])):
        names = r["payload"] and [r["payload"][n] for n in ("firstName", "lastName", "emailAddress")]
        usable = names and None not in names
        if r["command"] == "create" and usable:
            table[r["request_id"]] = [f"request:{r['request_id']}", None, *names, False]
        elif r["path_id"] in table:
            row = table[r["path_id"]]
            if r["command"] == "delete":
                del table[r["path_id"]]
            elif r["command"] == "validate":
                row[5] = True
            elif r["command"] == "update" and usable:
                row[2:5], row[5] = names, bool(row[5])
    got = requests.replay_request_log(spark, odd).collect()
    assert len({r["id"] for r in got}) == len(got)
    shown = lambda row: (row[0], row[1] if row[0].startswith("store:") else None, *row[2:])
    assert sorted(map(shown, got), key=repr) == sorted(map(shown, table.values()), key=repr)


@pytest.mark.parametrize("at", [users.SNAPSHOT_TIME, dt.datetime(2026, 3, 5, tzinfo=dt.timezone.utc)])
def test_stale_stored_rows(spark, odd, changes, at):
    history, want = defaultdict(list), []
    for r in changes:
        if r["ts"] <= at.replace(tzinfo=None):
            history[r["id"]].append(r)
    text = lambda v: str(v).lower() if isinstance(v, bool) else v
    for stored in users.read_user_store(spark, odd).collect():
        own = sorted(history[stored["id"]], key=lambda r: (r["ts"], r["offset"]))
        if not own:
            continue

        def since(alike):
            start = len(own)
            while start and alike(own[start - 1]):
                start -= 1
            return own[start]["ts"]

        if own[-1]["deleted"]:
            want.append((stored["id"], "deletion", None, None, since(lambda r: r["deleted"])))
            continue
        for old, new in zip(users.STORE_COLUMNS[1:], ("firstName", "lastName", "emailAddress", "validated")):
            if stored[old] != own[-1][new]:
                want.append((stored["id"], old, text(stored[old]), text(own[-1][new]), since(lambda r: not r["deleted"] and r[new] == own[-1][new])))
    assert want and _rows(users.stale_user_store_rows(spark, odd, at)) == sorted(want, key=repr)


def test_erasure_finds_every_reference_once(spark, odd, changes):
    last = {}
    for r in sorted(changes, key=lambda r: r["offset"]):
        last[r["id"]] = r["deleted"]
    gone = {i for i, deleted in last.items() if deleted}
    want = set()
    for source, decoded in (("user_topic_avro", users.avro_topic_decode(spark, odd)), ("user_topic_json", json_topic.json_topic_decode(spark, odd))):
        bodies = {(r["partition"], r["offset"]): r["id"] for r in decoded.collect()}
        for r in spark.read.parquet(table_path(odd, source)).where("value is not null").collect():
            key = r["key"] and bytes(r["key"]).decode("utf-8", "replace")
            for named in {key, bodies.get((r["partition"], r["offset"]))} & gone:
                want.add((named, source, f"{r['partition']}@{r['offset']}", r["timestamp"]))
    want |= {(r["userId"], "order_topic", f"{r['partition']}@{r['offset']}", r["ts"]) for r in orders.orders(spark, odd).collect() if r["userId"] in gone}
    want |= {(r["id"], "user_store", r["id"], None) for r in users.read_user_store(spark, odd).collect() if r["id"] in gone}
    for r in requests.read_requests(spark, odd).collect():
        parts = r["path"].split("/")
        if parts[:2] == ["", "users"] and (len(parts) == 3 or parts[3:] == ["validate"]) and parts[2] in gone:
            want.add((parts[2], "user_requests", str(r["request_id"]), r["received_at"]))
    assert {w[1] for w in want} == {"user_topic_avro", "user_topic_json", "order_topic", "user_store", "user_requests"}
    assert _rows(erasure.erasure_inventory(spark, odd)) == sorted(want, key=repr)


def test_every_record_has_one_outcome(spark, odd, changes):
    at = lambda rows: {(r["partition"], r["offset"]) for r in rows}
    rejected = rejects.reject_bad_records(spark, odd).collect()
    late, good = at(orders.late_order_records(spark, odd).collect()), at(orders.orders(spark, odd).collect())
    json_rejected = at(r for r in rejected if r["source"] == "json")
    outcomes = {
        "user_topic_avro": {"applied": at(changes), "rejected": at(r for r in rejected if r["source"] == "avro")},
        "user_topic_json": {"applied": at(json_topic.json_topic_decode(spark, odd).collect()) - json_rejected, "rejected": json_rejected},
        "order_topic": {"applied": good - late, "late": late},
    }
    want = []
    for source, known in outcomes.items():
        every = at(spark.read.parquet(table_path(odd, source)).collect())
        known["rejected" if source == "order_topic" else "skipped"] = every - set().union(*known.values())
        for p in {p for p, _ in every}:
            count = lambda name: sum(q == p for q, _ in known.get(name, ()))
            own = [o for q, o in every if q == p]
            want.append((source, p, len(own), max(own), *map(count, run_report.OUTCOMES)))
            assert sum(want[-1][4:]) == len(own)
    assert _rows(run_report.consumer_run_report(spark, odd)) == sorted(want, key=repr)
