"""Accounts that seem to belong to one person, for merging."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.operators.components import connected_components
from foldwise.plans.requests import create_users
from foldwise.plans.users import latest_by_key, stored_changelog


def comparable_email(email: Column) -> Column:
    """An e-mail without spaces at its ends and with A to Z in lower case; null if nothing is left."""
    return F.nullif(F.translate(F.trim(email), string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def linked_accounts(emails: DataFrame) -> DataFrame:
    """Groups of accounts that share e-mails, directly or over others, from (account, email) rows.

    Each account is linked with the first account of each of its e-mails, so
    an address that many accounts share gives one link for each, not all pairs.
    Returns account, group_id (the group's first account by UTF-8 bytes) and
    accounts (their number); accounts that share nothing are left out.
    """
    owned = emails.select("account", comparable_email(F.col("email")).alias("email")).where("account is not null and email is not null").distinct()
    first = owned.groupBy("email").agg(F.min("account").alias("first"))
    groups = connected_components(owned.join(first, "email").select(F.col("account").alias("a"), F.col("first").alias("b")))
    sizes = groups.groupBy("component").agg(F.count("*").alias("accounts"))
    return groups.join(sizes, "component").select(F.col("node").alias("account"), F.col("component").alias("group_id"), "accounts")


def duplicate_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current users and newly requested ones that share an e-mail, an earlier one included."""
    current = latest_by_key(spark, tables_dir).select("id")
    had = stored_changelog(spark, tables_dir).join(current, "id", "left_semi")
    requested = create_users(spark, tables_dir).select(F.concat(F.lit("request:"), "request_id").alias("account"), F.col("emailAddress").alias("email"))
    return linked_accounts(had.select(F.concat(F.lit("user:"), "id").alias("account"), F.col("emailAddress").alias("email")).union(requested))
