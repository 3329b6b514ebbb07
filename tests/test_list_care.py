"""Hand-worked cases of follow-ups, suppression, name checks, industries and contact refreshes.

All contacts, addresses and errors here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from dispatchlens import jobs, schemas
from dispatchlens.operators import attempts, contacts, outcomes
from dispatchlens.operators.identity import contact_identity_clusters
from dispatchlens.sources.tables import Tables

T0 = dt.datetime(2024, 1, 1, 12, tzinfo=dt.timezone.utc)


def _contact(i, name, address, industry=None, sent=None):
    return (i, name, address, "", "", industry, "", None, 0, sent, "pending", None, None)


def test_followups_count_whole_days(spark):
    rows = [(1, 7, "sent", 0, False), (2, 7, "failed", 23, True), (3, 7, "sent", 24, True), (4, 7, "SENT", 25, True), (5, 8, "success", 0, False), (6, 8, "sent", None, True)]
    emails = spark.createDataFrame(
        [(i, None, c, "a", "a@x.io", None, None if h is None else T0 + dt.timedelta(hours=h), s, None, f) for i, c, s, h, f in rows], schemas.ATTEMPTS)
    got = sorted((r.company_id, r.days_since, r.attempts, r.successful, r.failed) for r in attempts.followup_attempts(emails).collect())
    assert got == [(7, 0, 1, 0, 1), (7, 1, 2, 1, 0)]


def test_a_later_success_clears_a_shared_address(spark):
    people = spark.createDataFrame([_contact(1, "a", " Jobs@x.io"), _contact(2, "b", "jobs@X.io", sent=T0), _contact(3, "c", "hr@y.io"), _contact(4, "d", "")], schemas.COMPANIES)
    refused = "550 no such user"
    events = [(1, 1, False, refused), (1, 1, False, refused), (2, 3, True, None), (3, 3, False, refused), (4, 4, False, refused), (5, 2, False, "550 Daily QUOTA exceeded")]
    seen = spark.createDataFrame([(s, T0 + dt.timedelta(hours=s), c, "s@z.io", ok, e) for s, c, ok, e in events], schemas.OUTCOMES)
    listed = outcomes.suppression_list(seen, people)
    assert sorted((r.address, r.bounces, r.contacts, r.pending_contacts) for r in listed.collect()) == [("hr@y.io", 1, 1, 1), ("jobs@x.io", 1, 2, 1)]
    later = seen.union(spark.createDataFrame([(9, T0, 2, "s@z.io", True, None)], schemas.OUTCOMES))
    assert [r.address for r in outcomes.suppression_list(later, people).collect()] == ["hr@y.io"]


def test_industries_without_attempts_have_rate_zero(spark):
    people = spark.createDataFrame([_contact(1, "a", "a@x.io", "Green Energy"), _contact(2, "b", "b@x.io")], schemas.COMPANIES)
    emails = spark.createDataFrame([(i, None, 1, "a", "a@x.io", None, T0, s, None, False) for i, s in enumerate(["sent", "failed", "SENT", "sent"])], schemas.ATTEMPTS)
    got = {r.industry_key: (r.contacts, r.attempts, r.successful, r.failed, r.success_rate) for r in attempts.industry_performance(people, emails).collect()}
    assert got == {"energy": (1, 4, 2, 1, 50.0), "default": (1, 0, 0, 0, 0.0)}


def test_refresh_adds_only_unknown_contacts(spark):
    known = spark.createDataFrame([_contact(5, "Acme ", "hr@acme.io", sent=T0)], schemas.COMPANIES)
    rows = [("ACME", "HR@acme.io"), ("Birch", "hr@birch.io"), ("birch ", "hr@birch.io"), (None, "x@y.io"), ("Cedar", "hr@cedar.io")]
    raw = spark.createDataFrame([("f", i, n, a, None, None, None, None, None, None) for i, (n, a) in enumerate(rows, 2)], schemas.RAW_CONTACTS)
    added = contacts.new_contacts(raw, known)
    assert sorted((r.id, r.company_name) for r in added.collect()) == [(6, "Birch"), (7, "Cedar")]
    assert contacts.new_contacts(raw, known.union(added)).isEmpty()
    assert [r.src_row for r in contacts.known_rows(raw, known).collect()] == [2]


def test_refreshed_table_keeps_every_known_contact(spark, sf0001):
    known, after = Tables(spark, sf0001).companies, jobs.refresh_contacts(spark, sf0001)
    assert after.columns == known.columns
    assert known.exceptAll(after).isEmpty()
    largest = known.agg(F.max("id")).first()[0]
    added = sorted(r.id for r in after.where(F.col("id") > largest).collect())
    assert added == list(range(largest + 1, largest + 1 + len(added)))
    assert after.count() == known.count() + len(added)


def test_industry_job_counts_every_contact(spark, sf0001):
    rows = jobs.industry_performance(spark, sf0001).collect()
    assert sum(r.contacts for r in rows) == Tables(spark, sf0001).companies.count()
    assert all((r.keywords is None) == (r.industry_key == "default") for r in rows)


def test_long_chains_are_one_cluster(spark):
    """Neighbours share a name or an address; the smallest id is at the end where the others are largest."""
    order = [0, *range(400, 0, -1)]
    people = spark.createDataFrame([_contact(i, f"n{k // 2}", f"a{(k + 1) // 2}") for k, i in enumerate(order)], schemas.COMPANIES)
    assert {(r.cluster_id, r.cluster_size) for r in contact_identity_clusters(people).collect()} == {(0, 401)}
