"""Retried writes add nothing: landing reruns, outbox appends and strict rejects."""

from __future__ import annotations

import os

import pytest

from foldwise.plans import orders, rejects, users


def test_landing_rerun_adds_no_record(spark, small, scratch):
    table, quarantine = os.path.join(scratch, "orders"), os.path.join(scratch, "quarantine")
    orders.land_orders_job(spark, small, table, quarantine)
    first = spark.read.parquet(table).count(), spark.read.parquet(quarantine).count()
    orders.land_orders_job(spark, small, table, quarantine)
    assert (spark.read.parquet(table).count(), spark.read.parquet(quarantine).count()) == first
    assert first[0] == orders.orders(spark, small).count()


def test_outbox_holds_each_mail_once(spark, small):
    box = users.mail_outbox(spark, small)
    assert box.count() == box.select("mail_id").distinct().count() == users.signup_mails(spark, small).count()


def test_strict_mode_fails_on_the_first_reject(spark, small, scratch):
    with pytest.raises(rejects.RejectedRecord):
        rejects.reject_bad_records_job(spark, small, os.path.join(scratch, "q"), strict=True)
