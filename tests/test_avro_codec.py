"""The Avro codec: strict decoding against a plain-Python decoder, and exact encodings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from foldwise.functions import avro
from foldwise.plans import events as ev
from foldwise.sources.topics import read_topic, table_path
from tests import model


def _schemas(spark, folder, names):
    return ev.schemas_named(ev.read_registry(spark, folder), names)


def test_user_topic_decode_matches_python_decoder(spark, odd):
    schemas = _schemas(spark, odd, ev.USER_EVENT_RECORDS)
    records = read_topic(spark, table_path(odd, "user_topic_avro"))
    rows = avro.with_avro_decoded(records, "value", schemas, "ev").select("offset", "partition", "value", "ev").collect()
    assert rows
    decodable = 0
    for r in rows:
        expected = model.decode_avro(None if r["value"] is None else bytes(r["value"]), model.USER_LAYOUTS)
        got = r["ev"]
        if expected is None:
            assert got is None, (r["partition"], r["offset"])
            continue
        decodable += 1
        sid, vals = expected
        names = ["id"] if sid == 103 else ["id", "firstName", "lastName", "emailAddress", "validated"]
        assert got["schema_id"] == sid
        assert [got[n] for n in names] == vals
    assert decodable > 0


def test_order_topic_decode_matches_python_decoder(spark, odd):
    schemas = _schemas(spark, odd, ev.ORDER_RECORDS)
    records = read_topic(spark, table_path(odd, "order_topic"))
    rows = avro.with_avro_decoded(records, "value", schemas, "o").select("value", "o").collect()
    for r in rows:
        expected = model.decode_avro(None if r["value"] is None else bytes(r["value"]), {201: "sss"})
        if expected is None:
            assert r["o"] is None
        else:
            assert [r["o"]["id"], r["o"]["userId"], r["o"]["productId"]] == expected[1]


def test_rejects_truncated_padded_and_foreign_frames(spark):
    schema = avro.AvroSchema(103, "shop.users.UserValidated", (avro.AvroField("id", "string"),))
    good = bytes([0, 0, 0, 0, 103]) + model.encode_string("A")
    cases = [
        (good, "A"),
        (good[:-1], None),                     # truncated body
        (good + b"\x00", None),                # a byte left over
        (b"\x01" + good[1:], None),            # wrong first byte
        (bytes([0, 0, 0, 0, 104]) + good[5:], None),  # another schema id
        (b"\x00\x00", None),                   # shorter than the frame
        (b"", None),
        (bytes([0, 0, 0, 0, 103]) + b"\x80", None),   # unterminated varint
        (bytes([0, 0, 0, 0, 103]) + b"\x01", None),   # negative length
    ]
    df = spark.createDataFrame([(bytearray(b),) for b, _ in cases], "v binary")
    got = [r["d"] for r in avro.with_avro_decoded(df, "v", [schema], "d").select("d").collect()]
    assert [None if g is None else g["id"] for g in got] == [want for _, want in cases]


def test_encodings_match_the_avro_spec(spark):
    validated = avro.AvroSchema(103, "shop.users.UserValidated", (avro.AvroField("id", "string"),))
    per_day = avro.AvroSchema(
        301,
        "shop.users.UserOrdersPerDay",
        (avro.AvroField("id", "string"), avro.AvroField("orderCount", "long"), avro.AvroField("date", "date")),
    )
    df = spark.createDataFrame([("A", 2, dt.date(1970, 1, 1))], "id string, n bigint, d date")
    row = df.select(
        avro.encode_record(validated, {"id": F.col("id")}).alias("v"),
        avro.encode_record(per_day, {"id": F.col("id"), "orderCount": F.col("n"), "date": F.col("d")}).alias("c"),
    ).first()
    assert bytes(row["v"]).hex() == "0000000067" + "0241"
    assert bytes(row["c"]).hex() == "000000012d" + "02410400"


def test_encode_then_decode_round_trips(spark):
    fields = (
        avro.AvroField("id", "string"),
        avro.AvroField("name", "string"),
        avro.AvroField("n", "long"),
        avro.AvroField("flag", "boolean"),
        avro.AvroField("day", "date"),
    )
    schema = avro.AvroSchema(7, "test.Record", fields)
    # Made-up values for the test: empty, long, non-ASCII text and extreme numbers.
    rows = [
        ("a", "", 0, True, dt.date(1970, 1, 1)),
        ("é漢字", "x" * 300, -1, False, dt.date(2026, 4, 2)),
        ("k", "Ünïcødé " * 40, 2**62, True, dt.date(1900, 3, 4)),
        ("m", "tab\tnew\nline", -(2**63), False, dt.date(2100, 12, 31)),
        ("z", "y" * 70000, 123456789012, True, dt.date(1969, 12, 31)),
    ]
    df = spark.createDataFrame(rows, "id string, name string, n bigint, flag boolean, day date")
    encoded = df.select("*", avro.encode_record(schema, {f.name: F.col(f.name) for f in fields}).alias("v"))
    back = avro.with_avro_decoded(encoded, "v", [schema], "d").select("d").collect()
    for original, r in zip(rows, back):
        d = r["d"]
        assert (d["id"], d["name"], d["n"], d["flag"], d["day"]) == original
    python_bytes = model.encode_string("é漢字") + model.encode_string("x" * 300) + model.encode_varint(-1) + b"\x00"
    second = encoded.collect()[1]["v"]
    assert bytes(second)[5:].startswith(python_bytes)


def test_generic_reading_names_fields_as_text(spark, odd):
    schemas = avro.registry_schemas(ev.read_registry(spark, odd))
    records = read_topic(spark, table_path(odd, "order_topic"))
    rows = (
        avro.with_avro_fields_as_text(records, "value", schemas, "g")
        .where(F.col("g").isNotNull())
        .select("value", "g")
        .limit(50)
        .collect()
    )
    assert rows
    for r in rows:
        sid, vals = model.decode_avro(bytes(r["value"]), {201: "sss"})
        assert r["g"]["record_name"] == "shop.orders.OrderPlaced"
        assert [(f["field"], f["field_value"]) for f in r["g"]["fields"]] == list(zip(["id", "userId", "productId"], vals))


def test_fields_that_may_be_null(spark):
    spec = '{"type": "record", "name": "Note", "fields": [{"name": "id", "type": "string"}, {"name": "text", "type": ["null", "string"]}, {"name": "n", "type": ["long", "null"]}]}'
    schema = avro.parse_schema(9, "shop.Note", spec)
    rows = [("a", "b", 300), ("c", None, None), ("d", "", 0)]
    df = spark.createDataFrame(rows, "id string, text string, n long")
    framed = df.select(avro.encode_record(schema, {c: F.col(c) for c in df.columns}).alias("value"))
    bad = spark.createDataFrame([(bytes([0, 0, 0, 0, 9, 2, 97, 4, 2]),)], "value binary")
    got = avro.with_avro_decoded(framed.union(bad), "value", [schema]).collect()
    assert bytes(got[1]["value"]) == bytes([0, 0, 0, 0, 9, 2, 99, 0, 2])
    assert [(r["avro"]["id"], r["avro"]["text"], r["avro"]["n"]) for r in got[:3]] == rows
    assert got[3]["avro"] is None
