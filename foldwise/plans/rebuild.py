"""Rebuild everything that is derived from the shop's topics in one run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foldwise.functions import avro
from foldwise.operators import changelog as cl
from foldwise.operators import daily
from foldwise.operators import reminders as rm
from foldwise.plans import events as ev
from foldwise.plans import orders, rejects, users
from foldwise.sources.published import PublishedTables
from foldwise.sources.workspace import fresh_dir, stored

#: The column that tells whose records an output holds.
KEYS = {
    "user-table": "id", "users-state": "key", "validated-users": "id", "orders-enriched": "key",
    "orders-per-user-per-day": "id", "signup-mails": "id", "reminder-mails": "id",
}


def rebuild_outputs(spark: SparkSession, tables_dir: str, out_dir: str) -> PublishedTables:
    """Write all outputs and the rejected records below ``out_dir`` and publish them by one commit.

    Each topic is decoded once.  Readers see either all outputs of the run
    before or all of this one, so a run that stops halfway is simply repeated.
    """
    registry = ev.read_registry(spark, tables_dir)
    schemas = avro.registry_schemas(registry)
    user_schemas, order_schemas = (ev.schemas_named(registry, names) for names in (ev.USER_EVENT_RECORDS, ev.ORDER_RECORDS))
    user_records = stored(ev.with_user_event(ev.user_records(spark, tables_dir), user_schemas), "user_records")
    decoded = avro.with_avro_decoded(ev.order_records(spark, tables_dir), "value", order_schemas, "o")
    # Only the reason for a rejection is read from the value itself.
    rejected_value = F.when(F.col("o").isNull(), F.col("value")).alias("value")
    order_records = stored(decoded.select("topic", "partition", "offset", "timestamp", rejected_value, "o"), "order_records")
    events = ev.user_events(user_records)
    placed = order_records.where("o is not null").select("partition", "offset", F.col("timestamp").alias("ts"), "o.id", "o.userId", "o.productId")
    changelog = stored(cl.fold_changelog(events), "changelog")

    outputs = {
        "user-table": users.materialized_users(changelog),
        "users-state": users.user_state_records(changelog, avro.schema_by_name(schemas, "UserUpserted")),
        "validated-users": users.validated_user_records(changelog, avro.schema_by_name(schemas, "ValidatedUser")),
        "orders-enriched": orders.enriched_order_records(orders.enriched(orders.with_buyer_state(placed, changelog)), avro.schema_by_name(schemas, "OrderPlacedEnriched")),
        "orders-per-user-per-day": orders.daily_count_records(daily.closed_day_counts(placed, "userId"), avro.schema_by_name(schemas, "UserOrdersPerDay")),
        "signup-mails": users.signup_mail_rows(events),
        "reminder-mails": rm.reminder_mails(changelog),
        "rejected-users": rejects.avro_rejects_from(user_records, events, [s.schema_id for s in user_schemas]),
        "rejected-orders": orders.order_quarantine(order_records, [s.schema_id for s in order_schemas]),
    }
    tables = PublishedTables(spark, out_dir)
    tables.publish(tables.number + 1, replaced={name: [tables.write(rows, name)] for name, rows in outputs.items()}, facts={"schemas": {name: rows.schema.jsonValue() for name, rows in outputs.items()}})
    return tables


def read_output(tables: PublishedTables, name: str) -> DataFrame:
    """One output of the latest complete run."""
    return tables.read(name, StructType.fromJson(tables.facts["schemas"][name]))


def rebuild_shop_outputs(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild the user table, the derived topics and the mail lists; report the records and different keys of each."""
    tables = rebuild_outputs(spark, tables_dir, out_dir or fresh_dir(spark, "rebuild_shop_outputs"))
    report = None
    for name, key in KEYS.items():
        counts = read_output(tables, name).agg(F.lit(name).alias("output"), F.count("*").alias("records"), F.count_distinct(key).alias("keys"))
        report = counts if report is None else report.union(counts)
    return report
