"""The user table of the JSON sign-up flow, kept up to date as its topic is read.

What a user's records add up to is kept as a small summary: the last and the
first sign-up and the last validation.  Summaries of any parts of the topic
merge into the summary of the whole, so files may come in any order, in any
number of runs, and more than once.  A validation counts as rejected until a
sign-up before it has been read.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.plans import events as ev
from foldwise.plans.rejects import REJECT_COLUMNS, reject_rows, unusable_json
from foldwise.sources.published import PublishedTables
from foldwise.sources.topics import distinct_records, read_topic_stream
from foldwise.sources.workspace import stored

AT = "struct<timestamp: timestamp, partition: int, offset: bigint>"
SUMMARY = f"id string, user struct<firstName: string, lastName: string, emailAddress: string, validated: boolean>, created {AT}, first_created {AT}, validated {AT}"
VALIDATIONS = f"id string, topic string, at {AT}"
REJECTS = "source string, partition int, offset bigint, reason string, position string"
SKIPPED = "partition int, offset bigint, event_type string"
#: Micro-batches after which the summaries are merged into one folder.
MERGE_EVERY = 20


def summarised(events: DataFrame) -> DataFrame:
    """One summary for each user id in typed JSON events."""
    at = F.struct("timestamp", "partition", "offset")
    created, validated = (F.when(F.col("kind") == kind, at) for kind in ("UserCreated", "UserValidated"))
    return merged(events.select("id", F.struct("firstName", "lastName", "emailAddress", "validated").alias("user"), created.alias("created"), created.alias("first_created"), validated.alias("validated")))


def merged(summaries: DataFrame) -> DataFrame:
    """The summaries of each id as one."""
    return summaries.groupBy("id").agg(
        F.max_by("user", "created").alias("user"), F.max("created").alias("created"), F.min("first_created").alias("first_created"), F.max("validated").alias("validated")
    )


def persisted_table(tables: PublishedTables) -> DataFrame:
    """The user table as of the latest commit, in stored column names."""
    users = merged(tables.read("summaries", SUMMARY)).where("created is not null")
    flag = F.col("user.validated") | F.coalesce(F.col("validated") > F.col("created"), F.lit(False))
    return users.select("id", F.col("user.firstName").alias("first_name"), F.col("user.lastName").alias("last_name"), F.col("user.emailAddress").alias("email_address"), flag.alias("is_validated"))


def quarantine(tables: PublishedTables) -> DataFrame:
    """Records that could not be applied, as of the latest commit."""
    early = tables.read("early_validations", VALIDATIONS).select("topic", "at.*", F.lit("unknown_user").alias("reason"))
    return tables.read("rejects", REJECTS).unionByName(reject_rows(early, "json").select(*REJECT_COLUMNS))


def skipped_types(tables: PublishedTables) -> DataFrame:
    """How many records of each unknown type were skipped."""
    return tables.read("skipped", SKIPPED).groupBy("event_type").agg(F.count("*").alias("records"))


def persist_batch(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Apply raw records of the JSON user topic; a batch that is already committed changes nothing."""
    tables = PublishedTables(batch.sparkSession, out_dir)
    if batch_id <= tables.number:
        return
    records = stored(ev.with_json_event(distinct_records(batch)), "json_records")
    events = records.where("ev is not null").select("topic", "partition", "offset", "timestamp", "ev.*")

    new = tables.write(summarised(events), "summaries")
    summaries = [*tables.folders.get("summaries", []), new]
    every = tables.read_folders(summaries, SUMMARY)
    validations = events.where("kind = 'UserValidated'").select("id", "topic", F.struct("timestamp", "partition", "offset").alias("at"))
    open_ones = tables.read("early_validations", VALIDATIONS).union(validations).distinct()
    first = every.join(open_ones.select("id").distinct(), "id", "left_semi").groupBy("id").agg(F.min("first_created").alias("first_created"))
    early = open_ones.join(first, "id", "left").where("first_created is null or at < first_created").select("id", "topic", "at")

    known_type = F.col("event_type").isin("UserCreated", "UserValidated")
    unknown = records.where(F.col("event_type").isNotNull() & ~known_type).select("partition", "offset", "event_type")
    added = {
        name: tables.write(rows.join(tables.read(name, schema), ["partition", "offset"], "left_anti"), name)
        for name, rows, schema in (("rejects", unusable_json(records).drop("timestamp"), REJECTS), ("skipped", unknown, SKIPPED))
    }
    if len(summaries) > MERGE_EVERY:
        summaries = [tables.write(merged(every), "summaries")]
    tables.publish(batch_id, added, {"summaries": summaries, "early_validations": [tables.write(early, "early_validations")]})


def persist_users_job(spark: SparkSession, source: str, out_dir: str, max_files: int | None = None, trigger: dict | None = None) -> PublishedTables:
    """Read what is new in the topic since the last run and bring the tables below ``out_dir`` up to date."""
    records = read_topic_stream(spark, source, max_files)
    writer = records.writeStream.foreachBatch(lambda batch, batch_id: persist_batch(batch, batch_id, out_dir))
    writer.option("checkpointLocation", os.path.join(out_dir, "_checkpoints", "persister")).trigger(**(trigger or {"availableNow": True})).start().awaitTermination()
    return PublishedTables(spark, out_dir)
