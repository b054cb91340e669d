"""Order features, the topic keyed by buyer and product pairs, each against a plain model on odd tables."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from foldwise.functions.partitioner import murmur2
from foldwise.plans import buyers, order_history, orders, users
from foldwise.sources.topics import table_path

DAY = dt.timedelta(days=1)


def _features(placed, changes):
    """Plain model: look at every other order and change of the buyer."""
    of_buyer, history = defaultdict(list), defaultdict(list)
    for o in placed:
        of_buyer[o["userId"]].append(o)
    for c in sorted(changes, key=lambda c: (c["ts"], c["offset"])):
        history[c["id"]].append(c)
    for o in placed:
        prior = [p for p in of_buyer[o["userId"]] if p["ts"] < o["ts"]]
        known = [c for c in history[o["userId"]] if c["ts"] <= o["ts"]]
        signed_up = email_since = None
        alike = True
        for c in reversed(known):
            if c["deleted"]:
                break
            signed_up = c["ts"]
            alike = alike and c["emailAddress"] == known[-1]["emailAddress"]
            email_since = c["ts"] if alike else email_since
        recent = sum(p["ts"] >= o["ts"] - DAY for p in prior)
        new = o["productId"] not in {p["productId"] for p in prior}
        yield (o["partition"], o["offset"], o["id"], o["userId"], o["ts"], len(prior), recent, new, signed_up, email_since)


def test_order_features(spark, odd):
    want = set(_features(orders.orders(spark, odd).collect(), users.user_changelog(spark, odd).collect()))
    got = order_history.order_risk_features(spark, odd).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want
    assert any(w[-2] != w[-1] for w in want)


def test_order_features_with_ties_and_deletions(spark):
    """Made-up orders and changes of three users, many of them at the same hours."""
    pick, start = random.Random(5), dt.datetime(2026, 2, 1)
    at = lambda: start + pick.randrange(60) * dt.timedelta(hours=1)
    placed = [(k % 2, k, f"o{k}", pick.choice("abcd"), at(), pick.choice(["p", "q", "r"])) for k in range(60)]
    changes = [(pick.choice("abc"), at(), k, pick.random() < 0.3, pick.choice(["x@a", "y@a", None])) for k in range(40)]
    placed = spark.createDataFrame(placed, "partition int, offset bigint, id string, userId string, ts timestamp, productId string")
    changes = spark.createDataFrame(changes, "id string, ts timestamp, offset bigint, deleted boolean, emailAddress string")
    want = set(_features(placed.collect(), changes.collect()))
    assert set(map(tuple, order_history.risk_features(placed, changes).collect())) == want
    # Buyers with more than 15 orders are spread over tasks; with 0, all are.
    for hot_rows in (15, 0):
        assert set(map(tuple, order_history.risk_features(placed, changes, hot_rows).collect())) == want


def test_only_large_buyers_orders_are_read_again(spark, monkeypatch):
    """Made-up orders: a large buyer, a small one with a repeated order id, and orders without a buyer."""
    kept, store = {}, order_history.stored

    def keep(frame, name):
        kept[name] = store(frame, name)
        return kept[name]

    monkeypatch.setattr(order_history, "stored", keep)
    start = dt.datetime(2026, 2, 1)
    buyers_of = ["large"] * 5 + ["small"] * 2 + [None] * 2
    placed = [(0, k, f"o{k // 2}", buyer, start + k * dt.timedelta(hours=1), "p") for k, buyer in enumerate(buyers_of)]
    placed = spark.createDataFrame(placed, "partition int, offset bigint, id string, userId string, ts timestamp, productId string")
    changes = spark.createDataFrame([("small", start, 0, False, "x@a")], "id string, ts timestamp, offset bigint, deleted boolean, emailAddress string")
    got = {r["offset"]: tuple(r)[5:] for r in order_history.risk_features(placed, changes, 3).collect()}
    want = {k: (k, k, k == 0, None, None) for k in range(5)} | {5: (0, 0, True, start, start), 6: (1, 1, False, start, start)}
    assert got == want | {k: (None,) * 5 for k in (7, 8)}
    assert sorted(r["offset"] for r in kept["hot_orders"].collect()) == [0, 1, 2, 3, 4, 7, 8]


@pytest.mark.parametrize("hours", [1, 24, 10_000])
def test_orders_of_the_last_day_include_its_first_moment(spark, hours):
    start = dt.datetime(2026, 2, 1)
    times = [start, start, start + DAY, start + DAY + dt.timedelta(milliseconds=1), start + 3 * DAY]
    placed = spark.createDataFrame([("a", t) for t in times], "userId string, ts timestamp")
    got = order_history.earlier_orders(placed, hours * order_history.MICROS_PER_HOUR).orderBy("ts").collect()
    assert [(r["prior_orders"], r["orders_24h"]) for r in got] == [(0, 0), (2, 2), (3, 1), (4, 0)]


def _murmur2(data: bytes) -> int:
    """The published hash, on Python integers."""
    m, low = 0x5BD1E995, 0xFFFFFFFF
    h = 0x9747B28C ^ len(data)
    cut = len(data) // 4 * 4
    for k in range(0, cut, 4):
        word = int.from_bytes(data[k : k + 4], "little") * m & low
        h = (h * m & low) ^ ((word ^ word >> 24) * m & low)
    if data[cut:]:
        h = (h ^ int.from_bytes(data[cut:], "little")) * m & low
    h = (h ^ h >> 13) * m & low
    return h ^ h >> 15


def test_hash_of_keys(spark):
    keys = [b"", b"a", b"foobar", b"abcd", "größe".encode(), b"\xff\x00\x80", b"0123456789abcdef-0123456789"]
    got = spark.createDataFrame([(k,) for k in keys], "key binary").select("key", murmur2(F.col("key"))).collect()
    assert {bytes(k): h for k, h in got} == {k: _murmur2(k) for k in keys}
    assert _murmur2(b"foobar") == -790332482 % 2**32


def test_orders_keyed_by_buyer(spark, odd):
    raw = {(r["partition"], r["offset"]): r for r in spark.read.parquet(table_path(odd, "order_topic")).collect()}
    by_partition = defaultdict(list)
    for o in orders.orders(spark, odd).collect():
        by_partition[(_murmur2(o["userId"].encode()) & 0x7FFFFFFF) % 12].append((o["ts"], o["partition"], o["offset"], o["userId"]))
    want = {}
    for partition, own in by_partition.items():
        for number, (ts, p, o, buyer) in enumerate(sorted(own)):
            want[partition, number] = (buyer.encode(), raw[p, o]["value"], ts, raw[p, o]["headers"], p, o)
    got = order_history.orders_by_user_topic(spark, odd).collect()
    assert len(got) == len(want) and {(r[0], r[1]): tuple(r[2:]) for r in got} == want


@pytest.mark.parametrize("least", [1, 2, 5])
def test_products_bought_together(spark, odd, least):
    baskets = defaultdict(set)
    for o in orders.orders(spark, odd).collect():
        baskets[o["userId"]].add(o["productId"])
    single = Counter(p for own in baskets.values() for p in own)
    pairs = Counter(pair for own in baskets.values() for pair in combinations(sorted(own), 2))
    want = {(a, b): (n, single[a], single[b], n * len(baskets) / (single[a] * single[b])) for (a, b), n in pairs.items() if n >= least}
    got = {r[:2]: r[2:] for r in map(tuple, buyers.products_bought_together(spark, odd, least).collect())}
    assert got.keys() == want.keys() and all(got[p] == pytest.approx(want[p]) for p in want)
