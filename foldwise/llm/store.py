"""Intermediate tables in the cluster's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from foldwise.sources.workspace import fresh_dir


def stored(frame: DataFrame, job: str) -> DataFrame:
    """Write a frame once below ``spark.checkpoint.dir`` and read it back.

    Later steps read files that every executor can open, so a lost executor
    costs only its running tasks, and nothing before this point runs again.
    """
    path = fresh_dir(frame.sparkSession, job)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
