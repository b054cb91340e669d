"""One run writes all outputs of the shop; a run that stops halfway leaves the last complete ones."""

from __future__ import annotations

import pytest

from foldwise.plans import orders, rebuild, rejects, users


def _rows(frame):
    return sorted(map(tuple, frame.collect()), key=repr)


def test_rebuilt_outputs_equal_the_single_jobs(spark, odd, scratch, monkeypatch):
    single = {
        "user-table": users.materialize_user_state, "users-state": users.user_state_topic, "validated-users": users.validated_users_topic,
        "orders-enriched": orders.enriched_orders_topic, "orders-per-user-per-day": orders.orders_per_user_per_day_topic,
        "signup-mails": users.signup_mails, "reminder-mails": users.validation_reminder_mails,
    }
    want = {name: _rows(job(spark, odd)) for name, job in single.items()}
    report = _rows(rebuild.rebuild_shop_outputs(spark, odd, scratch))
    assert [(name, n) for name, n, _ in report] == sorted((name, len(rows)) for name, rows in want.items())
    assert dict((name, keys) for name, _, keys in report)["user-table"] == len(want["user-table"])

    write = rebuild.PublishedTables.write

    def stop_at_mails(self, frame, table):
        if table == "signup-mails":
            raise RuntimeError("stopped halfway")
        return write(self, frame, table)

    monkeypatch.setattr(rebuild.PublishedTables, "write", stop_at_mails)
    with pytest.raises(RuntimeError, match="halfway"):
        rebuild.rebuild_outputs(spark, odd, scratch)
    tables = rebuild.PublishedTables(spark, scratch)
    assert tables.number == 0
    assert {name: _rows(rebuild.read_output(tables, name)) for name in want} == want
    monkeypatch.undo()
    again = rebuild.rebuild_outputs(spark, odd, scratch)
    assert again.number == 1 and {name: _rows(rebuild.read_output(again, name)) for name in want} == want
    rejected = rebuild.read_output(again, "rejected-users").drop("timestamp")
    assert _rows(rejected) == _rows(rejects.reject_bad_records(spark, odd).where("source = 'avro'"))


def test_values_of_decoded_orders_are_not_stored_again(spark, odd, scratch, monkeypatch):
    kept, store = {}, rebuild.stored

    def keep(frame, name):
        kept[name] = store(frame, name)
        return kept[name]

    monkeypatch.setattr(rebuild, "stored", keep)
    rebuild.rebuild_outputs(spark, odd, scratch)
    orders_kept = kept["order_records"]
    assert orders_kept.where("o is not null and value is not null").isEmpty()
    assert not orders_kept.where("o is null and value is not null").isEmpty()
