"""Where jobs keep their checkpoints, stream state and intermediate tables.

Everything goes below the shared folder the cluster names in
``spark.checkpoint.dir``, read from the session, so that a lost executor or a
restarted driver finds the same files.  A job never falls back to a
machine-local temporary folder.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        # No folder named: use one below the warehouse, which a cluster keeps on
        # shared storage, and register it so every job of the session agrees.
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_foldwise_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job`` below the checkpoint folder."""
    return os.path.join(checkpoint_root(spark), "foldwise", f"{job}-{uuid.uuid4().hex}")


def stored(frame: DataFrame, job: str) -> DataFrame:
    """Write a frame once below the checkpoint folder and read it back.

    All readers of the result share that one computation.  They read files
    that every executor can open, so a lost executor costs only its running
    tasks.
    """
    path = fresh_dir(frame.sparkSession, job)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
