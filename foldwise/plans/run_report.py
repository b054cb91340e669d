"""What became of every record: one outcome each, counted for each topic partition."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions import avro
from foldwise.operators import daily
from foldwise.plans import events as ev
from foldwise.plans.rejects import avro_rejects_from, json_rejects_from
from foldwise.sources.topics import ORDER_TOPIC, USER_TOPIC_AVRO, USER_TOPIC_JSON
from foldwise.sources.workspace import fresh_dir, stored

OUTCOMES = ("applied", "skipped", "rejected", "late")


def outcomes(records: DataFrame, marked: DataFrame, otherwise: Column) -> DataFrame:
    """partition, offset and outcome of each record: that in ``marked`` (partition, offset, outcome), else ``otherwise``."""
    rest = records.select("partition", "offset", otherwise.alias("otherwise"))
    return rest.join(marked, ["partition", "offset"], "left").select("partition", "offset", F.coalesce("outcome", "otherwise").alias("outcome"))


def _marked(records: DataFrame, outcome: str) -> DataFrame:
    return records.select("partition", "offset", F.lit(outcome).alias("outcome"))


def user_record_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Avro user records; those without a key belong to no user and are skipped."""
    schemas = ev.schemas_named(ev.read_registry(spark, tables_dir), ev.USER_EVENT_RECORDS)
    records = stored(ev.with_user_event(ev.user_records(spark, tables_dir), schemas), "user_records")
    rejected = avro_rejects_from(records, ev.user_events(records), [s.schema_id for s in schemas])
    return outcomes(records, _marked(rejected, "rejected"), F.when(F.col("key").isNull(), "skipped").otherwise("applied"))


def json_record_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """JSON user records; those of unknown types are skipped."""
    records = stored(ev.with_json_event(ev.json_records(spark, tables_dir)), "json_records")
    return outcomes(records, _marked(json_rejects_from(records), "rejected"), F.when(F.col("ev").isNull(), "skipped").otherwise("applied"))


def order_record_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order records; those that hold no order are rejected."""
    schemas = ev.schemas_named(ev.read_registry(spark, tables_dir), ev.ORDER_RECORDS)
    records = stored(avro.with_avro_decoded(ev.order_records(spark, tables_dir), "value", schemas, "o").select("partition", "offset", F.col("timestamp").alias("ts"), F.col("o").isNotNull().alias("is_order")), "order_records")
    late = daily.late_records(records.where("is_order"))
    return outcomes(records, _marked(late, "late"), F.when(F.col("is_order"), "applied").otherwise("rejected"))


def consumer_run_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each topic partition: records, last_offset, and how many were applied, skipped, rejected or late.

    Every record has exactly one outcome, so the four counts add up to
    ``records``.  The report of each run is written to a folder of its own.
    """
    sources = {USER_TOPIC_AVRO: user_record_outcomes, USER_TOPIC_JSON: json_record_outcomes, ORDER_TOPIC: order_record_outcomes}
    report = None
    for source, outcomes_of in sources.items():
        counts = outcomes_of(spark, tables_dir).groupBy(F.lit(source).alias("source"), "partition").agg(
            F.count("*").alias("records"), F.max("offset").alias("last_offset"), *[F.count_if(F.col("outcome") == o).alias(o) for o in OUTCOMES]
        )
        report = counts if report is None else report.union(counts)
    out = os.path.join(fresh_dir(spark, "consumer_run_report"), "report")
    report.write.parquet(out)
    return spark.read.parquet(out)
