"""Accounts of one person: chains of shared e-mails, against a plain search."""

from __future__ import annotations

from collections import Counter, defaultdict

from foldwise.plans import accounts, requests, users


def _groups(emails):
    """Plain search: walk from account to account over shared e-mails."""
    of_email, of_account = defaultdict(set), defaultdict(set)
    for account, email in emails:
        if email and email.strip(" "):
            plain = "".join(c.lower() if "A" <= c <= "Z" else c for c in email.strip(" "))
            of_email[plain].add(account)
            of_account[account].add(plain)
    group = {}
    for start in sorted(of_account, key=str.encode):
        waiting = [start]
        while waiting:
            account = waiting.pop()
            if account not in group:
                group[account] = start
                waiting += [other for email in of_account[account] for other in of_email[email]]
    sizes = Counter(group.values())
    return sorted((a, g, sizes[g]) for a, g in group.items() if sizes[g] > 1)


def test_accounts_chain_over_shared_emails(spark):
    # Made-up addresses.
    rows = [("user:b", "x@a.example"), ("user:b", "Y@a.example "), ("user:c", " y@A.example"), ("request:7", "x@a.example"), ("user:d", ""), ("user:e", "  "), ("user:f", None), ("user:g", None), ("user:h", "É@a.example"), ("user:i", "é@a.example"), ("user:b", "x@a.example")]
    got = accounts.linked_accounts(spark.createDataFrame(rows, "account string, email string"))
    assert sorted(map(tuple, got.collect())) == _groups(rows) == [("request:7", "request:7", 3), ("user:b", "request:7", 3), ("user:c", "request:7", 3)]


def test_duplicate_accounts_equal_a_plain_search(spark, odd):
    current = {r["id"] for r in users.latest_by_key(spark, odd).collect()}
    emails = [(f"user:{r['id']}", r["emailAddress"]) for r in users.user_changelog(spark, odd).collect() if r["id"] in current]
    emails += [(f"request:{r['request_id']}", r["emailAddress"]) for r in requests.create_users(spark, odd).collect()]
    want = _groups(emails)
    assert want
    assert sorted(map(tuple, accounts.duplicate_accounts(spark, odd).collect())) == want


def test_current_table_and_deletions_follow_the_changelog(spark, small):
    changes = sorted(users.user_changelog(spark, small).collect(), key=lambda r: r["offset"])
    last = {r["id"]: r for r in changes}
    fields = ["id", "partition", "offset", "firstName", "lastName", "emailAddress", "validated"]
    want = sorted(tuple(r[f] for f in fields) for r in last.values() if not r["deleted"])
    assert sorted(map(tuple, users.latest_by_key(spark, small).collect())) == want
    assert {r["id"] for r in users.deleted_ids(spark, small).collect()} == {i for i, r in last.items() if r["deleted"]}
