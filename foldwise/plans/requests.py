"""The user command service over the HTTP request log, as batch jobs.

Each request is one command against one snapshot of the stored user table;
requests never see each other's effects.  Commands:

* ``POST /users`` creates a user with a new id (derived from the request id,
  so a replay creates no second user) and validated false;
* ``POST /users/{id}/validate`` validates;
* ``PUT /users/{id}`` replaces names and e-mail, keeping the stored flag;
* ``DELETE /users/{id}`` deletes.

Paths match exactly.  Status: 404 for an unknown path or an id missing from
the store, 400 for a body that is not a JSON object of string-or-null names,
500 for a create or update whose names include a null (it cannot be
published), else 200 with one event.  The lookup against the store is a
join with the snapshot, so its cost follows the two tables' sizes.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions import avro
from foldwise.functions.jsoncodec import NAME_FIELDS, parse_request_body
from foldwise.functions.text import utf8_bytes, uuid_from
from foldwise.operators import changelog as cl
from foldwise.plans import events as ev
from foldwise.plans.users import STORE_COLUMNS, read_user_store
from foldwise.sources import sinks
from foldwise.sources.topics import single_header, table_path
from foldwise.sources.workspace import fresh_dir, stored

VALIDATE_PATH = r"^/users/([^/]+)/validate\z"
USER_PATH = r"^/users/([^/]+)\z"
EVENT_COLUMNS = ["kind", "id", "firstName", "lastName", "emailAddress", "validated"]


# Request-log queries that need no JSON parsing, stated in DuckDB SQL, used as test oracles.
USER_PROJECTIONS_SQL = """
SELECT id, first_name AS firstName, last_name AS lastName, email_address AS emailAddress,
       is_validated AS validated
FROM user_store
"""

MARK_VALIDATED_SQL = """
WITH v AS (
  SELECT DISTINCT regexp_extract(path, '^/users/([^/]+)/validate$', 1) AS id
  FROM user_requests WHERE method = 'POST' AND regexp_matches(path, '^/users/([^/]+)/validate$'))
SELECT s.id, s.first_name, s.last_name, s.email_address,
       CASE WHEN v.id IS NOT NULL THEN true ELSE s.is_validated END AS is_validated
FROM user_store s LEFT JOIN v ON s.id = v.id
"""

LOOKUP_USERS_SQL = """
WITH ids AS (
  SELECT DISTINCT CASE
    WHEN regexp_matches(path, '^/users/([^/]+)/validate$') THEN regexp_extract(path, '^/users/([^/]+)/validate$', 1)
    WHEN regexp_matches(path, '^/users/([^/]+)$') THEN regexp_extract(path, '^/users/([^/]+)$', 1) END AS id
  FROM user_requests)
SELECT i.id, s.id IS NOT NULL AS found, s.first_name, s.last_name, s.email_address, s.is_validated
FROM ids i LEFT JOIN user_store s ON i.id = s.id
WHERE i.id IS NOT NULL
"""

ACCEPT_COMMANDS_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM user_requests),
c AS (
  SELECT request_id,
         CASE WHEN method = 'POST' AND regexp_matches(path, '^/users/([^/]+)/validate$')
                THEN regexp_extract(path, '^/users/([^/]+)/validate$', 1)
              WHEN method = 'DELETE' AND regexp_matches(path, '^/users/([^/]+)$')
                THEN regexp_extract(path, '^/users/([^/]+)$', 1) END AS id,
         CASE WHEN method = 'POST' THEN 'UserValidated' ELSE 'Tombstone' END AS kind
  FROM r)
SELECT request_id, id, kind FROM c WHERE id IN (SELECT id FROM user_store)
"""


def read_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The request log, one row per request id (a request logged twice counts once)."""
    return spark.read.parquet(table_path(tables_dir, "user_requests")).dropDuplicates(["request_id"])


def parsed_commands(requests: DataFrame) -> DataFrame:
    """Requests with ``command`` (create, validate, update, delete or null), ``path_id`` and ``payload``."""
    method, path = F.col("method"), F.col("path")
    validate_id = F.regexp_extract(path, VALIDATE_PATH, 1)
    user_id = F.regexp_extract(path, USER_PATH, 1)
    command = (
        F.when((method == F.lit("POST")) & (path == F.lit("/users")), F.lit("create"))
        .when((method == F.lit("POST")) & (validate_id != F.lit("")), F.lit("validate"))
        .when((method == F.lit("PUT")) & (user_id != F.lit("")), F.lit("update"))
        .when((method == F.lit("DELETE")) & (user_id != F.lit("")), F.lit("delete"))
    )
    path_id = F.when(command == F.lit("validate"), validate_id).when(command.isin("update", "delete"), user_id)
    payload = F.when(command.isin("create", "update"), parse_request_body(F.col("body")))
    return requests.select("request_id", "received_at", "method", command.alias("command"), path_id.alias("path_id"), payload.alias("payload"))


def _name_present(payload: Column) -> Column:
    ok = F.lit(True)
    for n in NAME_FIELDS:
        ok = ok & payload[n].isNotNull()
    return ok


def command_results(requests: DataFrame, store: DataFrame) -> DataFrame:
    """One row per request: request_id, status, kind, id, names, validated."""
    cmds = parsed_commands(requests)
    stored = store.select(F.col("id").alias("path_id"), F.col("is_validated").alias("stored_validated"), F.lit(True).alias("found"))
    j = cmds.join(stored, "path_id", "left")
    cmd, payload = F.col("command"), F.col("payload")
    found = F.coalesce(F.col("found"), F.lit(False))
    body_bad = cmd.isin("create", "update") & payload.isNull()
    status = (
        F.when(cmd.isNull(), F.lit(404))
        .when(body_bad, F.lit(400))
        .when(cmd.isin("validate", "update", "delete") & ~found, F.lit(404))
        .when(cmd.isin("create", "update") & ~_name_present(payload), F.lit(500))
        .otherwise(F.lit(200))
    )
    ok = status == F.lit(200)
    kind = F.when(ok, F.when(cmd == F.lit("create"), F.lit("UserCreated"))
                  .when(cmd == F.lit("validate"), F.lit("UserValidated"))
                  .when(cmd == F.lit("update"), F.lit("UserUpdated"))
                  .when(cmd == F.lit("delete"), F.lit("Tombstone")))
    new_id = uuid_from("user", F.col("request_id"))
    ident = F.when(cmd == F.lit("create"), F.when(ok, new_id)).otherwise(F.col("path_id"))
    carries_names = ok & cmd.isin("create", "update")
    validated = (
        F.when(ok & (cmd == F.lit("create")), F.lit(False))
        .when(ok & (cmd == F.lit("update")), F.coalesce(F.col("stored_validated"), F.lit(False)))
    )
    return j.select(
        "request_id",
        status.alias("status"),
        kind.alias("kind"),
        ident.alias("id"),
        *[F.when(carries_names, payload[n]).alias(n) for n in NAME_FIELDS],
        validated.alias("validated"),
        "method",
        "command",
        "received_at",
    )


def _results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return command_results(read_requests(spark, tables_dir), read_user_store(spark, tables_dir))


def published_events(results: DataFrame) -> DataFrame:
    return results.where(F.col("status") == F.lit(200)).select("request_id", *EVENT_COLUMNS)


def user_records_of(events: DataFrame, schemas: list[avro.AvroSchema]) -> DataFrame:
    """Accepted events as user-topic records: keyed Avro values, tombstones as null, an EventType header."""
    cols = {c: F.col(c) for c in ["id", "firstName", "lastName", "emailAddress", "validated"]}
    value = F.lit(None).cast("binary")
    for name in ("UserCreated", "UserUpdated", "UserValidated"):
        value = F.when(F.col("kind") == F.lit(name), avro.encode_record(avro.schema_by_name(schemas, name), cols)).otherwise(value)
    return events.select(
        "request_id",
        F.lit("users").alias("topic"),
        utf8_bytes(F.col("id")).alias("key"),
        value.alias("value"),
        single_header("EventType", utf8_bytes(F.col("kind"))).alias("headers"),
    )


def user_command_service_job(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Answer every request, and append the accepted events to the user topic in request order."""
    results = _results(spark, tables_dir)
    paths = {"responses": os.path.join(out_dir, "responses"), "topic": os.path.join(out_dir, "users")}
    results.drop("method", "command", "received_at").write.mode("overwrite").parquet(paths["responses"])
    written = spark.read.parquet(paths["responses"])
    schemas = avro.registry_schemas(ev.read_registry(spark, tables_dir))
    sinks.append_records(user_records_of(published_events(written), schemas), paths["topic"], order=["request_id"])
    return paths


def user_command_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged request answered against the stored snapshot, with the event it produced."""
    paths = user_command_service_job(spark, tables_dir, fresh_dir(spark, "user_command_service"))
    return spark.read.parquet(paths["responses"])


def create_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UserCreated events of accepted create requests."""
    r = _results(spark, tables_dir)
    return r.where((F.col("status") == F.lit(200)) & (F.col("kind") == F.lit("UserCreated"))).select(
        "request_id", "id", *NAME_FIELDS, "validated"
    )


def build_user_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The events that accepted requests produce, keyed by user id."""
    return published_events(_results(spark, tables_dir))


def accept_commands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UserValidated events and tombstones of validate and delete requests for stored users."""
    r = _results(spark, tables_dir)
    return r.where((F.col("status") == F.lit(200)) & F.col("kind").isin("UserValidated", "Tombstone")).select(
        "request_id", "id", "kind"
    )


def update_commands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UserUpdated events of update requests for stored users, keeping the stored flag."""
    r = _results(spark, tables_dir)
    return r.where((F.col("status") == F.lit(200)) & (F.col("kind") == F.lit("UserUpdated"))).select(
        "request_id", "id", *NAME_FIELDS, "validated"
    )


def not_found_commands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate, update and delete requests for ids the store does not hold."""
    r = _results(spark, tables_dir)
    return r.where(
        (F.col("status") == F.lit(404)) & F.col("command").isin("validate", "update", "delete")
    ).select("request_id", "method", "id")


def named_user() -> Column:
    """The user id in a request's path, whatever its method; null when the path names none."""
    validate_id = F.regexp_extract(F.col("path"), VALIDATE_PATH, 1)
    user_id = F.regexp_extract(F.col("path"), USER_PATH, 1)
    return F.when(validate_id != F.lit(""), validate_id).when(user_id != F.lit(""), user_id)


def lookup_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids named in request paths, looked up in the stored table."""
    req = read_requests(spark, tables_dir)
    ids = req.select(named_user().alias("id")).where(F.col("id").isNotNull()).distinct()
    store = read_user_store(spark, tables_dir).withColumn("found", F.lit(True))
    return ids.join(store, "id", "left").select(
        "id", F.coalesce(F.col("found"), F.lit(False)).alias("found"), *STORE_COLUMNS[1:]
    )


def mark_validated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored table with the flag set for users named by validate requests."""
    req = spark.read.parquet(table_path(tables_dir, "user_requests"))
    validate_id = F.regexp_extract(F.col("path"), VALIDATE_PATH, 1)
    named = (
        req.where((F.col("method") == F.lit("POST")) & (validate_id != F.lit("")))
        .select(validate_id.alias("id"))
        .distinct()
        .withColumn("named", F.lit(True))
    )
    store = read_user_store(spark, tables_dir)
    return store.join(named, "id", "left").select(
        "id", "first_name", "last_name", "email_address",
        F.when(F.col("named").isNotNull(), F.lit(True)).otherwise(F.col("is_validated")).alias("is_validated"),
    )


def user_projections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored user rows in the domain's camel-case names."""
    return cl.to_domain_columns(read_user_store(spark, tables_dir))


def replayed(requests: DataFrame, store: DataFrame) -> DataFrame:
    """The user table after the requests, each seeing the effects of those before it.

    No request creates an id that another one names, so a deleted user stays
    deleted, and what a user's requests add up to does not need them in one
    place: any deletion removes the user, the last accepted update gives the
    names, and any validation sets the flag.  A much requested user is
    therefore summed up in every task before the shuffle.
    """
    commands = stored(parsed_commands(requests), "commands")
    command, payload = F.col("command"), F.col("payload")
    accepted = payload.isNotNull() & _name_present(payload)
    effects = commands.where(F.col("path_id").isNotNull()).groupBy(F.col("path_id").alias("id")).agg(
        F.max(command == "delete").alias("deleted"),
        F.max(command == "validate").alias("validated"),
        F.max_by(F.when((command == "update") & accepted, payload), F.when((command == "update") & accepted, F.struct("received_at", "request_id"))).alias("names"),
    )
    updated = F.col("names").isNotNull()
    kept = store.join(effects, "id", "left").where(~F.coalesce("deleted", F.lit(False))).select(
        F.concat(F.lit("store:"), "id").alias("origin"), "id",
        *[F.when(updated, F.col("names")[new]).otherwise(F.col(old)).alias(old) for old, new in zip(STORE_COLUMNS[1:], NAME_FIELDS)],
        F.when(F.col("validated"), True).when(updated, F.coalesce("is_validated", F.lit(False))).otherwise(F.col("is_validated")).alias("is_validated"),
    )
    created = commands.where((command == "create") & accepted).select(
        F.concat(F.lit("request:"), "request_id").alias("origin"), uuid_from("user", F.col("request_id")).alias("id"),
        *[payload[new].alias(old) for old, new in zip(STORE_COLUMNS[1:], NAME_FIELDS)], F.lit(False).alias("is_validated"),
    )
    return kept.union(created)


def replay_request_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored snapshot with all logged requests applied in order, written as a new table version."""
    table = replayed(read_requests(spark, tables_dir), read_user_store(spark, tables_dir))
    return spark.read.parquet(sinks.write_version(table, fresh_dir(spark, "replay_request_log"), 1))


def topic_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted events appended to the user topic as keyed Avro records; returns what was appended."""
    out = fresh_dir(spark, "topic_publish")
    paths = user_command_service_job(spark, tables_dir, out)
    return spark.read.parquet(paths["topic"]).select("request_id", "topic", "key", "value", "headers")
