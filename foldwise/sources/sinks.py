"""Sinks: outbox, table versions, quarantine, topic appends and text lines.

Every sink is safe to retry.  An outbox append adds only ids it does not hold
yet; a table version is written to a new folder and never over the files it
was computed from; a micro-batch writes below its own batch id, so a retried
batch replaces exactly its own output.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def read_if_exists(spark: SparkSession, path: str, schema) -> DataFrame:
    if exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def append_once(rows: DataFrame, path: str, ids: str | list[str], key: str | None = None, order: list[str] | None = None) -> DataFrame:
    """Append the rows whose ``ids`` the Parquet table at ``path`` does not hold yet; returns the table.

    Rows are de-duplicated on their ids first, so a batch holding the same mail
    twice adds it once.  The anti-join against the existing ids is a shuffle
    join; running the same append again adds nothing.  With a ``key``, each
    key's rows stay together, in ``order``, as in a topic.
    """
    spark = rows.sparkSession
    ids = [ids] if isinstance(ids, str) else ids
    fresh = rows.dropDuplicates(ids)
    if exists(spark, path):
        fresh = fresh.join(spark.read.parquet(path).select(*ids), ids, "left_anti").select(rows.columns)
    if key:
        fresh = fresh.repartition(F.col(key)).sortWithinPartitions(*(order or ids))
    fresh.write.mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def write_version(table: DataFrame, base: str, version: int | str) -> str:
    """Write ``table`` as a new version folder below ``base`` and return its path.

    Readers of an older version are never disturbed: no file is overwritten.
    """
    path = os.path.join(base, f"version={version}")
    table.write.mode("errorifexists").parquet(path)
    return path


def write_batch(df: DataFrame, base: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch below its own id; a retry of the batch overwrites only itself."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(os.path.join(base, f"batch={batch_id}"))


def append_records(records: DataFrame, path: str, key: str = "key", order: list[str] | None = None) -> None:
    """Append keyed records to a topic export, keeping each key's records in ``order``.

    Records are hash-partitioned by key, as a producer's partitioner would, and
    sorted by ``order`` within each partition, so one key's records stay in
    order in one file.  A failed write fails the job.
    """
    out = records.repartition(F.col(key))
    if order:
        out = out.sortWithinPartitions(*order)
    out.write.mode("append").parquet(path)


def append_lines(lines: DataFrame, path: str, column: str = "line") -> None:
    """Append text lines, one per row, to a text sink."""
    lines.select(F.col(column).alias("value")).write.mode("append").text(path)
