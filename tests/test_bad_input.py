"""Records and bodies that are almost right.  All values are made up for these tests."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from foldwise.functions.avro import frame_schema_id
from foldwise.functions.jsoncodec import parse_object
from foldwise.operators.segmented import offset_bucket, segmented_scan


def test_schema_ids_are_unsigned(spark):
    frames = [(bytes([0, 0, 0, 0, 101, 2]), 101), (bytes([0, 255, 255, 255, 255, 2]), 2**32 - 1), (bytes([0, 128, 0, 0, 0]), 2**31), (b"\x01abcd", None), (b"", None), (None, None)]
    rows = spark.createDataFrame(frames, "value binary, want bigint")
    assert [r[0] for r in rows.select(frame_schema_id(F.col("value"))).collect()] == [want for _, want in frames]


def test_only_one_whole_object_is_json(spark):
    good = ['{"id":"a"}', ' {"id":"a"}\n', '{"id":"a"}\t', "{}", '{"id":"}"}']
    bad = ['{"id":"a"}}', '{"id":"a"} junk}', '{"id":"a"} {"id":"b","z":1}', '{"id":"a"},{}', '{"id":"a"}],[{}', '{"id":"a"', "[]", '"a"', "", "null", None]
    rows = spark.createDataFrame([(t,) for t in good + bad], "text string")
    got = [r[0] for r in rows.select(parse_object(F.col("text")).isNotNull()).collect()]
    assert got == [True] * len(good) + [False] * len(bad)


def test_next_value_of_a_long_history_takes_seconds(spark):
    rows = spark.range(200_000).select(F.lit("one").alias("key"), F.col("id").alias("offset"), F.when(F.col("id") % 3 == 0, F.col("id")).alias("mark"))
    began = time.monotonic()
    found = segmented_scan(rows, ["key"], ["offset"], offset_bucket(F.col("offset"), 1 << 20), F.col("mark"), "next", "next")
    wrong = found.where(~F.col("next").eqNullSafe(F.when(F.floor(F.col("offset") / 3) * 3 + 3 < 200_000, F.floor(F.col("offset") / 3) * 3 + 3)))
    assert wrong.count() == 0
    assert time.monotonic() - began < 60
