"""User jobs over the Avro user topic: decode, changelog, tables, mails and derived topics.

Each public function takes a session and the folder holding the shop's
tables and returns a DataFrame; jobs that must leave output behind (tables,
topics, outboxes) write it below the session's checkpoint folder and return
what they wrote.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions import avro
from foldwise.functions.text import record_position, timestamp_literal, utc_day, utf8_bytes, utf8_text, uuid_from
from foldwise.operators import changelog as cl
from foldwise.operators import reminders as rm
from foldwise.plans import events as ev
from foldwise.plans.rejects import avro_rejects
from foldwise.sources import sinks
from foldwise.sources.topics import table_path
from foldwise.sources.workspace import fresh_dir, stored

SNAPSHOT_TIME = _dt.datetime(2026, 4, 2, tzinfo=_dt.timezone.utc)
STORE_COLUMNS = ["id", "first_name", "last_name", "email_address", "is_validated"]


# latest_by_timestamp stated in DuckDB SQL over the raw Avro user topic, used as a test oracle.
LATEST_BY_TIMESTAMP_SQL = """
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM user_topic_avro WHERE key IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY "timestamp" DESC, "offset" ASC) AS rn FROM r)
SELECT decode(key) AS key, "partition", "offset", "timestamp", value FROM ranked WHERE rn = 1
"""


def read_user_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "user_store")).select(*STORE_COLUMNS)


def avro_topic_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mixed Avro user topic as typed events; undecodable records are left out."""
    return ev.decode_user_topic(spark, tables_dir).select(
        "partition", "offset", "timestamp", "key", *ev.EVENT_COLUMNS
    )


def user_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every applied user event as the full state after it, deletions included.

    The fold reads its input twice, so the topic is decoded into a table first.
    """
    return cl.fold_changelog(stored(ev.decode_user_topic(spark, tables_dir), "user_events"))


def stored_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The changelog as a table, for jobs that read it more than once."""
    return stored(user_changelog(spark, tables_dir), "changelog")


def latest_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current user table: last changelog row per id, deleted ids removed."""
    current = cl.current_states(ev.decode_user_topic(spark, tables_dir))
    return current.where(~F.col("deleted")).select("id", "partition", "offset", *cl.STATE_FIELDS)


def user_state_as_of(spark: SparkSession, tables_dir: str, at: _dt.datetime = SNAPSHOT_TIME) -> DataFrame:
    """The user table as it stood at ``at``, in the stored table's column names."""
    return cl.to_stored_columns(cl.state_as_of(user_changelog(spark, tables_dir), timestamp_literal(at)))


def current_validated_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users who currently exist and are validated, with their full names."""
    cur = latest_by_key(spark, tables_dir)
    return cur.where(F.col("validated")).select("id", cl.full_name(F.col("firstName"), F.col("lastName")).alias("fullName"))


def filter_validated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated user states; unvalidated states and deletions give nothing."""
    return cl.validated_states(user_changelog(spark, tables_dir)).select(
        "id", "partition", "offset", "ts", *cl.STATE_FIELDS
    )


def validated_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each validated state as (id, fullName) under its changelog position."""
    return filter_validated(spark, tables_dir).select(
        "partition", "offset", "id", cl.full_name(F.col("firstName"), F.col("lastName")).alias("fullName")
    )


def user_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every live state of each user with the span during which it was current."""
    return cl.versions(stored_changelog(spark, tables_dir))


def materialized_users(changelog: DataFrame) -> DataFrame:
    """The user table that applying the changelog produces, in stored column names."""
    return cl.to_stored_columns(cl.latest_by_key(changelog).drop("partition", "offset"))


def user_state_records(changelog: DataFrame, upserted: avro.AvroSchema) -> DataFrame:
    """The changelog as user-state topic records: UserUpserted, or a tombstone for a deletion."""
    value = F.when(
        ~F.col("deleted"),
        avro.encode_record(upserted, {c: F.col(c) for c in ["id", *cl.STATE_FIELDS]}),
    )
    return changelog.select("partition", "offset", utf8_bytes(F.col("id")).alias("key"), value.alias("value"))


def user_state_topic(spark: SparkSession, tables_dir: str, topic: str | None = None) -> DataFrame:
    """The changelog written to the Avro user-state topic (schema from the registry).

    ``topic`` names a topic folder that lasts: a later run adds only what is new.
    """
    upserted = avro.schema_by_name(avro.registry_schemas(ev.read_registry(spark, tables_dir)), "UserUpserted")
    records = user_state_records(user_changelog(spark, tables_dir), upserted)
    return sinks.append_once(records, topic or fresh_dir(spark, "user_state_topic"), ["partition", "offset"], key="key")


def materialize_user_state_job(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Apply all user events: write the user table, the user-state topic and the quarantine.

    The changelog is computed once and written as a table, so the three
    outputs are cut from one lineage and the topic is not decoded three times.
    """
    events = stored(ev.decode_user_topic(spark, tables_dir), "user_events")
    changelog_path = os.path.join(out_dir, "changelog")
    cl.fold_changelog(events).write.mode("overwrite").parquet(changelog_path)
    changelog = spark.read.parquet(changelog_path)
    upserted = avro.schema_by_name(avro.registry_schemas(ev.read_registry(spark, tables_dir)), "UserUpserted")
    paths = {
        "table": os.path.join(out_dir, "users"),
        "topic": os.path.join(out_dir, "users-state"),
        "quarantine": os.path.join(out_dir, "quarantine"),
    }
    materialized_users(changelog).write.mode("overwrite").parquet(paths["table"])
    sinks.append_records(
        user_state_records(changelog, upserted).withColumn("topic", F.lit("users-state")),
        paths["topic"],
        order=["partition", "offset"],
    )
    avro_rejects(spark, tables_dir).write.mode("overwrite").parquet(paths["quarantine"])
    return paths


def materialize_user_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The user table after applying every event of the topic."""
    paths = materialize_user_state_job(spark, tables_dir, fresh_dir(spark, "materialize_user_state"))
    return spark.read.parquet(paths["table"])


def table_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows replaced or added by the current states rebuilt from the topic; deletions not applied."""
    store = read_user_store(spark, tables_dir)
    changes = cl.to_stored_columns(latest_by_key(spark, tables_dir))
    result = store.join(changes.select("id"), "id", "left_anti").unionByName(changes)
    out = fresh_dir(spark, "table_upsert")
    return spark.read.parquet(sinks.write_version(result, out, 1))


def deleted_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids whose last applied event on the topic is a deletion."""
    return cl.current_states(ev.decode_user_topic(spark, tables_dir)).where("deleted").select("id")


def table_delete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows of users whose last event on the topic is not a deletion."""
    store = read_user_store(spark, tables_dir)
    result = store.join(deleted_ids(spark, tables_dir), "id", "left_anti")
    out = fresh_dir(spark, "table_delete")
    return spark.read.parquet(sinks.write_version(result, out, 1))


def reconcile(store: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Differences between two user tables: id, status, differing columns."""
    s = store.select("id", *[F.col(c).alias(f"s_{c}") for c in STORE_COLUMNS[1:]], F.lit(True).alias("in_s"))
    t = rebuilt.select("id", *[F.col(c).alias(f"t_{c}") for c in STORE_COLUMNS[1:]], F.lit(True).alias("in_t"))
    j = s.join(t, "id", "full")
    diffs = [F.when(~F.col(f"s_{c}").eqNullSafe(F.col(f"t_{c}")), F.lit(c)) for c in STORE_COLUMNS[1:]]
    differing = F.concat_ws(",", *diffs)
    status = (
        F.when(F.col("in_t").isNull(), F.lit("only_store"))
        .when(F.col("in_s").isNull(), F.lit("only_topic"))
        .when(differing != F.lit(""), F.lit("differs"))
    )
    return j.select("id", status.alias("status"), F.when(status == F.lit("differs"), differing).alias("differing")).where(
        F.col("status").isNotNull()
    )


def reconcile_user_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the stored snapshot with the state rebuilt from the topic at the snapshot time."""
    return reconcile(read_user_store(spark, tables_dir), user_state_as_of(spark, tables_dir))


def stale_rows(store: DataFrame, changelog: DataFrame) -> DataFrame:
    """What each stored row lacks of its user's current state: id, missing, stored_value, topic_value, since.

    ``since`` is when the current value came to stay.  It is the first change
    after the last one that had another value (or, for values, a deletion).
    Both are found by grouped minima and maxima, so no user's history is
    sorted or gathered.
    """
    changes = changelog.join(store.select("id"), "id", "left_semi")
    at = F.struct("ts", "offset")
    last = changes.groupBy("id").agg(F.max_by(F.struct("deleted", *cl.STATE_FIELDS), at).alias("last"))
    with_last = changes.join(last, "id")
    unlike = {"deleted": ~F.col("deleted")} | {c: F.col("deleted") | ~F.col(c).eqNullSafe(F.col("last")[c]) for c in cl.STATE_FIELDS}
    broken = with_last.groupBy("id").agg(*[F.max(F.when(other, at)).alias(f"broken_{c}") for c, other in unlike.items()])
    kept = lambda c: F.when(F.col(f"broken_{c}").isNull() | (at > F.col(f"broken_{c}")), F.col("ts"))
    since = with_last.join(broken, "id").groupBy("id").agg(F.first("last").alias("last"), *[F.min(kept(c)).alias(f"since_{c}") for c in unlike])

    def row(missing: str, when: Column, since: str, old: Column, new: Column) -> Column:
        return F.when(when, F.struct(F.lit(missing).alias("missing"), old.cast("string").alias("stored_value"), new.cast("string").alias("topic_value"), F.col(since).alias("since")))

    none, gone = F.lit(None), F.col("last.deleted")
    rows = [row("deletion", gone, "since_deleted", none, none)]
    for old, new in zip(STORE_COLUMNS[1:], cl.STATE_FIELDS):
        current = F.col("last")[new]
        rows.append(row(old, ~gone & ~F.col(old).eqNullSafe(current), f"since_{new}", F.col(old), current))
    return store.join(since, "id").select("id", F.inline(F.array_compact(F.array(*rows))))


def stale_user_store_rows(spark: SparkSession, tables_dir: str, at: _dt.datetime = SNAPSHOT_TIME) -> DataFrame:
    """Stored users that lag the topic at ``at``, one row for each missing change, for repair jobs."""
    changelog = stored_changelog(spark, tables_dir).where(F.col("ts") <= timestamp_literal(at))
    return stale_rows(read_user_store(spark, tables_dir), changelog)


def validated_user_records(changelog: DataFrame, schema: avro.AvroSchema) -> DataFrame:
    """A ValidatedUser record for every validated state in the changelog."""
    name = cl.full_name(F.col("firstName"), F.col("lastName"))
    users = cl.validated_states(changelog).select("partition", "offset", "id", name.alias("fullName"))
    return users.withColumn("value", avro.encode_record(schema, {"id": F.col("id"), "fullName": F.col("fullName")}))


def validated_users_topic(spark: SparkSession, tables_dir: str, topic: str | None = None) -> DataFrame:
    """ValidatedUser records (schema from the registry) for every validated state, written to ``topic`` once."""
    schema = avro.schema_by_name(avro.registry_schemas(ev.read_registry(spark, tables_dir)), "ValidatedUser")
    records = validated_user_records(user_changelog(spark, tables_dir), schema)
    return sinks.append_once(records, topic or fresh_dir(spark, "validated_users_topic"), ["partition", "offset"], key="id")


def validation_reminders(
    spark: SparkSession,
    tables_dir: str,
    delay_micros: int = rm.DEFAULT_DELAY_MICROS,
    as_of: _dt.datetime | None = None,
) -> DataFrame:
    """Users still unvalidated ``delay`` after becoming so, once per stretch, as of a time."""
    at = timestamp_literal(as_of) if as_of is not None else None
    return rm.reminders(stored_changelog(spark, tables_dir), delay_micros, at).drop("run_start_offset")


def validation_reminder_mails(spark: SparkSession, tables_dir: str, outbox: str | None = None) -> DataFrame:
    """Reminder mails with the user's state at the due time, each appended once to ``outbox``."""
    mails = rm.reminder_mails(stored_changelog(spark, tables_dir))
    return sinks.append_once(mails, outbox or fresh_dir(spark, "reminder_outbox"), "mail_id")


def signup_mail_rows(events: DataFrame) -> DataFrame:
    """One mail per UserCreated event, whatever its validated flag."""
    return events.where(F.col("kind") == F.lit("UserCreated")).select(
        "partition", "offset", "id", "firstName", "lastName", "emailAddress", "validated"
    )


def signup_mails(spark: SparkSession, tables_dir: str, outbox: str | None = None) -> DataFrame:
    """Validation mails for every UserCreated record, each appended once to ``outbox``.

    An outbox that lasts makes later runs add only the mails of new records.
    """
    mails = signup_mail_rows(ev.decode_user_topic(spark, tables_dir))
    return sinks.append_once(mails.withColumn("mail_id", signup_mail_id(mails)), outbox or fresh_dir(spark, "signup_outbox"), "mail_id").drop("mail_id")


def signup_mail_id(mails: DataFrame) -> F.Column:
    return uuid_from("signup", F.col("id"), F.lit("signup"), F.col("partition"), F.col("offset"))


def outbox_rows(mails: DataFrame, reason: str) -> DataFrame:
    return mails.select(
        uuid_from(reason, F.col("id"), F.lit(reason), F.col("partition"), F.col("offset")).alias("mail_id"),
        F.lit(reason).alias("reason"),
        "id",
        "emailAddress",
        "partition",
        "offset",
    )


def mail_outbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The outbox after appending the sign-up mails twice: each mail is held once."""
    mails = outbox_rows(signup_mail_rows(ev.decode_user_topic(spark, tables_dir)), "signup")
    outbox = os.path.join(fresh_dir(spark, "mail_outbox"), "outbox")
    sinks.append_once(mails, outbox, "mail_id")
    sinks.append_once(mails, outbox, "mail_id")
    return spark.read.parquet(outbox)


def persist_avro_users(events: DataFrame) -> DataFrame:
    """The user table of the Avro sign-up flow: creations replace, validations set the flag.

    Updates and tombstones are skipped.  Per payload id, in (partition, offset)
    order: the last creation wins, and it is validated when it says so or when
    a validation follows it.  Two grouped aggregates, no sort of a user's history.
    """
    order = F.struct("partition", "offset")
    created = events.where(F.col("kind") == F.lit("UserCreated"))
    last_created = created.groupBy("id").agg(
        F.max_by(F.struct("firstName", "lastName", "emailAddress", "validated"), order).alias("c"),
        F.max(order).alias("c_at"),
    )
    last_validation = (
        events.where(F.col("kind") == F.lit("UserValidated")).groupBy("id").agg(F.max(order).alias("v_at"))
    )
    j = last_created.join(last_validation, "id", "left")
    validated = F.col("c.validated") | F.coalesce(F.col("v_at") > F.col("c_at"), F.lit(False))
    return j.select(
        "id",
        F.col("c.firstName").alias("first_name"),
        F.col("c.lastName").alias("last_name"),
        F.col("c.emailAddress").alias("email_address"),
        validated.alias("is_validated"),
    )


def avro_unknown_validations(events: DataFrame) -> DataFrame:
    """Validations in the Avro sign-up flow that name no user created before them."""
    order = F.struct("partition", "offset")
    first_created = (
        events.where(F.col("kind") == F.lit("UserCreated")).groupBy("id").agg(F.min(order).alias("c_at"))
    )
    v = events.where(F.col("kind") == F.lit("UserValidated")).withColumn("v_at", order)
    j = v.join(first_created, "id", "left")
    return j.where(F.col("c_at").isNull() | (F.col("v_at") < F.col("c_at"))).select("topic", "partition", "offset")


def persist_users_avro_job(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Write the Avro sign-up flow's user table, its rejects and its count of skipped types.

    The topic is decoded once into an event table below ``out_dir``; the
    outputs are read from it.
    """
    paths = {k: os.path.join(out_dir, k) for k in ("events", "users", "quarantine", "skipped")}
    ev.decode_user_topic(spark, tables_dir).write.mode("overwrite").parquet(paths["events"])
    events = spark.read.parquet(paths["events"])
    persist_avro_users(events).write.mode("overwrite").parquet(paths["users"])
    avro_unknown_validations(events).select(
        "partition", "offset", F.lit("unknown_user").alias("reason"),
        record_position(F.col("topic"), F.col("partition"), F.col("offset")).alias("position"),
    ).write.mode("overwrite").parquet(paths["quarantine"])
    events.where(F.col("kind").isin("UserUpdated", "Tombstone")).groupBy("kind").count().write.mode(
        "overwrite"
    ).parquet(paths["skipped"])
    return paths


def persist_users_avro(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The user table built from the Avro topic's creations and validations only."""
    paths = persist_users_avro_job(spark, tables_dir, fresh_dir(spark, "persist_users_avro"))
    return spark.read.parquet(paths["users"])


def latest_by_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw key, the record with the newest timestamp; on a tie the lowest offset."""
    records = ev.user_records(spark, tables_dir).where(F.col("key").isNotNull())
    best = records.groupBy("key").agg(
        F.max_by(
            F.struct("partition", "offset", "timestamp", "value"),
            F.struct(F.col("timestamp"), (-F.col("offset")).alias("neg_offset")),
        ).alias("r")
    )
    return best.select(utf8_text(F.col("key")).alias("key"), "r.partition", "r.offset", "r.timestamp", "r.value")


def avro_topic_inspect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both Avro topics read without compiled types: record name and each field as text."""
    schemas = avro.registry_schemas(ev.read_registry(spark, tables_dir))
    records = ev.user_records(spark, tables_dir).unionByName(ev.order_records(spark, tables_dir))
    decoded = avro.with_avro_fields_as_text(records, "value", schemas, "g").where(F.col("g").isNotNull())
    return decoded.select(
        "topic", "partition", "offset", F.col("g.record_name").alias("record_name"), F.inline(F.col("g.fields"))
    )


def user_lifecycle_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applied user events per UTC day and kind, for monitoring sign-up health.

    Only events the changelog applied count: a refused validation is not a
    validation.  Columns: date, kind, events.
    """
    decoded = stored(ev.decode_user_topic(spark, tables_dir).where(F.col("key").isNotNull()), "user_events")
    applied = decoded.join(cl.fold_changelog(decoded).select("partition", "offset"), ["partition", "offset"], "left_semi")
    return applied.groupBy(utc_day(F.col("timestamp")).alias("date"), "kind").agg(F.count(F.lit(1)).alias("events"))
