"""Keyed topics as tables: the record envelope, readers and record identity.

A topic table has the column layout of Spark's Kafka source, so the same
jobs run on Parquet exports of a topic and on a live broker
(``format("kafka")`` with ``includeHeaders``).  A record is identified by its
``(topic, partition, offset)``; an export may hold a record twice, and such
identical rows count once.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

HEADER_TYPE = T.ArrayType(
    T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.BinaryType())])
)

ENVELOPE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
    T.StructField("headers", HEADER_TYPE),
])

POSITION = ["topic", "partition", "offset"]

USER_TOPIC_AVRO = "user_topic_avro"
USER_TOPIC_JSON = "user_topic_json"
ORDER_TOPIC = "order_topic"


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """Read a topic export from its earliest offset with the explicit envelope schema."""
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


# New topic files that one micro-batch takes unless a job says how many: about this many bytes.
BATCH_BYTES = 1 << 30


def read_topic_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The same export read as a stream; each new file is a new stretch of the topic.

    ``path`` is a folder of topic files, or one file, in which case its folder
    is watched for that file name only.  A micro-batch takes that many files,
    or files of about BATCH_BYTES, so a long backlog is read in bounded steps.
    """
    reader = spark.readStream.schema(ENVELOPE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(BATCH_BYTES))
    if _is_file(spark, path):
        folder, name = os.path.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def read_kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str) -> DataFrame:
    """A live topic with the same envelope, from the earliest offset."""
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("includeHeaders", "true")
        .load()
        .select(*ENVELOPE_SCHEMA.fieldNames())
    )


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per record position; an export's identical copies count once.

    Rows equal in position are whole copies, so any one of them stands for the
    record.  Comparing whole rows needs no sort: it is a hash aggregate with a
    map-side partial step, so repeated exports collapse before the shuffle.
    """
    return records.distinct()


def header_value(headers: Column, name: str) -> Column:
    """Bytes of the last header called ``name`` (names may repeat; the last one counts), or null."""
    matches = F.filter(headers, lambda h: h["key"] == F.lit(name))
    return F.try_element_at(matches, F.lit(-1))["value"]


def single_header(name: str, value: Column) -> Column:
    """A header list with one entry."""
    return F.array(F.struct(F.lit(name).alias("key"), value.cast("binary").alias("value")))


def empty_headers() -> Column:
    return F.array().cast(HEADER_TYPE)
