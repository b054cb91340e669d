"""Orders: as-of enrichment, unmatched reasons, daily counts, closed days and late records."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from foldwise.functions import avro
from foldwise.operators import daily
from foldwise.operators.asof import asof_lookup
from foldwise.plans import orders
from foldwise.plans import users
from foldwise.sources.topics import ENVELOPE_SCHEMA, table_path


def _orders_py(spark, folder):
    return [r.asDict() for r in orders.orders(spark, folder).collect()]


def test_enrich_and_unmatched_match_brute_force(spark, small):
    changelog = [r.asDict() for r in users.user_changelog(spark, small).collect()]
    by_user = {}
    for c in changelog:
        by_user.setdefault(c["id"], []).append(c)
    enriched, unmatched = set(), set()
    for o in _orders_py(spark, small):
        rows = [c for c in by_user.get(o["userId"], []) if c["ts"] <= o["ts"]]
        if not rows:
            reason = "not_yet_created" if o["userId"] in by_user else "unknown_user"
            unmatched.add((o["partition"], o["offset"], o["id"], o["userId"], reason))
            continue
        state = max(rows, key=lambda c: (c["ts"], c["offset"]))
        if state["deleted"]:
            unmatched.add((o["partition"], o["offset"], o["id"], o["userId"], "deleted"))
        else:
            enriched.add((o["partition"], o["offset"], o["id"], o["userId"], state["emailAddress"], o["productId"]))
    assert set(map(tuple, orders.enrich_orders(spark, small).collect())) == enriched
    assert set(map(tuple, orders.unmatched_orders(spark, small).collect())) == unmatched


def test_asof_counts_a_change_at_the_same_instant_and_splits_hot_keys(spark):
    def t(hour: int) -> dt.datetime:
        return dt.datetime(2026, 1, 1, hour)

    states = spark.createDataFrame(
        [("A", t(1), 5, "a1"), ("A", t(3), 6, "a2"), ("A", t(3), 4, "a0"), ("B", t(2), 1, "b1")],
        "id string, ts timestamp, offset bigint, email string",
    )
    probes = spark.createDataFrame(
        [("o1", "A", t(0)), ("o2", "A", t(1)), ("o3", "A", t(3)), ("o4", "A", t(9)), ("o5", "B", t(1)), ("o6", None, t(5))],
        "oid string, userId string, ts timestamp",
    )
    for bucket, hot in ((1, 0), (3_600_000_000, 4), (10**15, 0), (1, 100)):
        got = asof_lookup(probes, "userId", "ts", states, "id", "ts", "offset", F.col("email"), "e", bucket, hot)
        assert dict(got.select("oid", "e").collect()) == {"o1": None, "o2": "a1", "o3": "a2", "o4": "a2", "o5": None, "o6": None}


def _orders_df(spark, rows):
    return spark.createDataFrame(
        [(0, i, dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=d), u) for i, (u, d) in enumerate(rows)],
        "partition int, offset bigint, ts timestamp, userId string",
    )


def _counts(df):
    return sorted((r["id"], r["date"].toordinal() - dt.date(1970, 1, 1).toordinal(), r["orderCount"]) for r in df.collect())


def test_a_day_closes_once_any_order_reaches_its_end(spark):
    day = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    midnight, instant = day + dt.timedelta(days=1), dt.timedelta(microseconds=1)
    rows = [
        ("late", day + dt.timedelta(hours=9)),
        ("early", midnight - instant),
        ("early", midnight),
        ("other", midnight + dt.timedelta(hours=30)),
        ("late", day + dt.timedelta(hours=10)),
    ]
    placed = spark.createDataFrame([(0, n, ts, who) for n, (who, ts) in enumerate(rows)], "partition int, offset bigint, ts timestamp, userId string")
    got = {tuple(r) for r in daily.closed_day_counts(placed, "userId").collect()}
    assert got == {("late", dt.date(2026, 3, 1), 2), ("early", dt.date(2026, 3, 1), 1), ("early", dt.date(2026, 3, 2), 1)}
    assert daily.closed_day_counts(placed.where(F.col("ts") < F.lit(midnight)), "userId").count() == 0


def test_closed_days_shuffle_the_orders_once(spark, scratch):
    placed = _orders_df(spark, [("a", 0), (None, 0), (None, 0), ("a", 1)])
    placed.write.parquet(f"{scratch}/placed")
    closed = daily.closed_day_counts(spark.read.parquet(f"{scratch}/placed"), "userId")
    assert closed._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert {tuple(r) for r in closed.collect()} == {("a", dt.date(1970, 1, 1), 1), (None, dt.date(1970, 1, 1), 2)}


def test_landing_again_adds_what_either_output_lacks(spark, odd, scratch):
    table, quarantine = f"{scratch}/orders", f"{scratch}/quarantine"
    orders.land_orders_job(spark, odd, table, quarantine)
    landed, refused = (spark.read.parquet(p) for p in (table, quarantine))
    want = landed.count(), refused.count()
    low, kept = f"{scratch}/without_low", f"{scratch}/half"
    landed.where("offset > 20").write.partitionBy("date").parquet(low)
    refused.where("offset % 2 = 0").write.parquet(kept)
    orders.land_orders_job(spark, odd, low, kept)
    assert (spark.read.parquet(low).count(), spark.read.parquet(kept).count()) == want


def test_both_landing_outputs_come_from_records_decoded_once(spark, odd, scratch, monkeypatch):
    seen, refuse = [], orders.order_quarantine

    def watch(records, ids):
        bad = refuse(records, ids)
        seen.append((records, bad._jdf.queryExecution().executedPlan().toString()))
        return bad

    monkeypatch.setattr(orders, "order_quarantine", watch)
    orders.land_orders_job(spark, odd, f"{scratch}/orders", f"{scratch}/quarantine")
    [(records, plan)] = seen
    assert "InMemoryTableScan" in plan
    assert not records.storageLevel.useDisk  # given back after the run


def test_landing_copies_retries_and_damaged_records(spark, small, scratch):
    """Made-up records: one exported twice, its retry, an empty id, no value, a cut body, an unknown schema."""
    tables, table, quarantine = (f"{scratch}/{name}" for name in ("tables", "orders", "quarantine"))
    registry = spark.read.parquet(table_path(small, "schema_registry"))
    registry.write.parquet(table_path(tables, "schema_registry"))
    placed = avro.schema_by_name(avro.registry_schemas(registry), "OrderPlaced")
    texts = spark.createDataFrame([("o1", "u1", "p1"), ("", "u1", "p1")], "id string, userId string, productId string")
    good, empty = (bytes(r[0]) for r in texts.orderBy(F.desc("id")).select(avro.encode_record(placed, {c: F.col(c) for c in texts.columns})).collect())
    ts = dt.datetime(2026, 3, 1, 12)
    values = {0: good, 1: good, 2: empty, 3: None, 4: good[:-1], 5: good[:4] + b"\x07" + good[5:]}
    rows = [(None, value, "orders", 0, offset, ts, 0, []) for offset, value in values.items()]
    spark.createDataFrame([*rows, rows[0], rows[3]], ENVELOPE_SCHEMA).write.parquet(table_path(tables, "order_topic"))
    for _ in range(2):
        orders.land_orders_job(spark, tables, table, quarantine)
        landed = spark.read.parquet(table).select("offset", "id", "userId", "productId", "ts").collect()
        assert sorted(map(tuple, landed)) == [(0, "o1", "u1", "p1", ts), (1, "o1", "u1", "p1", ts), (2, "", "u1", "p1", ts)]
        refused = spark.read.parquet(quarantine).select("offset", "reason").collect()
        assert sorted(map(tuple, refused)) == [(3, "null_value"), (4, "malformed"), (5, "unknown_schema")]


def test_late_records_use_the_partition_stream_time(spark):
    rows = [("A", 0), ("A", 2), ("B", 1), ("B", 2), ("C", 0)]
    df = _orders_df(spark, rows)
    for size in (1, 2, 1 << 20):
        late = daily.late_records(df, rows_per_bucket=size).select("offset").collect()
        assert sorted(r[0] for r in late) == [2, 4]


def test_orders_per_day_counts_every_record(spark, small):
    want = {}
    for o in _orders_py(spark, small):
        key = (o["userId"], o["ts"].astimezone(dt.timezone.utc).date() if o["ts"].tzinfo else o["ts"].date())
        want[key] = want.get(key, 0) + 1
    got = {(r["id"], r["date"]): r["orderCount"] for r in orders.orders_per_user_per_day(spark, small).collect()}
    assert got == want


def test_redelivered_copies_keep_the_first_offset(spark, odd):
    raw = [r.asDict() for r in spark.read.parquet(f"{odd}/order_topic.parquet").collect()]
    positions = {}
    for r in raw:
        positions[(r["partition"], r["offset"])] = r
    groups = {}
    for (p, off), r in positions.items():
        k = (p, r["key"] and bytes(r["key"]), r["value"] and bytes(r["value"]),
             tuple((h["key"], bytes(h["value"]) if h["value"] is not None else None) for h in r["headers"]), r["timestamp"])
        groups.setdefault(k, []).append(off)
    want = sorted((k[0], min(v), len(v)) for k, v in groups.items())
    got = orders.redelivered_copies(orders.ev.order_records(spark, odd)).select("partition", "offset", "copies").collect()
    assert sorted(map(tuple, got)) == want

