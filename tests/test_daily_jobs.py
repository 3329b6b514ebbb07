"""Jobs that go on from their last run. All contacts, senders and errors are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from dispatchlens import daily_jobs, schemas
from dispatchlens.operators import alignment, ledger, outcomes, restore, trends
from dispatchlens.plans.batch import UnknownTemplateError
from dispatchlens.plans.followups import plan_followups
from dispatchlens.sources.files import read_send_log_csv
from dispatchlens.sources.runs import Runs
from dispatchlens.sources.tables import Tables, table_path
from dispatchlens.streaming.cooldowns import stream_live_cooldowns
from dispatchlens.streaming.jobs import table_stream
from tests.helpers import norm_rows

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 3, 30, 12, tzinfo=UTC)


def _contact(i, name="a", address="a@x.io", sent=None, status="pending", error=None):
    return (i, name, address, "", "", None, "", None, 0, sent, status, error, None)


def _attempt(i, contact, at, status="sent", error=None, followup=False):
    return (i, None, contact, "a", "a@x.io", None, at, status, error, followup)


def _tables(spark, folder: str, **rows) -> str:
    for name, data in rows.items():
        spark.createDataFrame(data, schemas.TABLES[name]).write.parquet(table_path(folder, name))
    return folder


@pytest.fixture
def small_tables(spark, tmp_path) -> str:
    day = T0 + dt.timedelta(days=1)
    quota = "Daily QUOTA exceeded"
    happened = [(1, T0, 1, "s@x.io", True, None), (2, day, 2, "s@x.io", False, "no such host"), (3, day, 3, "t@x.io", False, quota), (3, day, 3, "t@x.io", False, quota),
                (4, day, 4, "s@x.io", False, "busy"), (5, day, 4, "s@x.io", True, None), (6, day, 99, "s@x.io", True, None)]
    return _tables(
        spark, str(tmp_path / "tables"), companies=[_contact(i, f"c{i}") for i in range(1, 8)], ledger=[_attempt(10, 2, None, "pending")], outcomes=happened,
        templates=[("default", "Hi {company_name}", "{hr_name}, {position} {x}", False, None)],
        sender_accounts=[(i, None, None, None, s, None, None, None, None, None) for i, s in enumerate(["s@x.io", "t@x.io"])])


def test_closing_days_one_after_another(spark, small_tables, tmp_path):
    root = str(tmp_path / "store")

    def close(day: int) -> list[tuple]:
        return sorted((r.company_id, r.seq_in_batch, r.sender_email, r.subject) for r in daily_jobs.nightly_close(spark, small_tables, dt.date(2024, 3, day), store_root=root).collect())

    def stored() -> tuple:
        now = Tables(spark, Runs(spark, "closed_days", root).latest())
        logged = read_send_log_csv(spark, f"{root}/*/send_log_csv").count()
        return {r.id: r.status for r in now.companies.collect()}, sorted((r.id, r.company_id, r.status) for r in now.ledger.collect()), logged

    # t@x.io rests after its quota failure, and the contact it failed to reach is planned again.
    first = close(31)
    assert first == [(i, k, "s@x.io", f"Hi c{i}") for k, i in enumerate([1, 3, 5, 6, 7])]
    after = stored()
    assert after == ({1: "pending", 2: "failed", 3: "pending", 4: "sent", 5: "pending", 6: "pending", 7: "pending"}, [(10, 2, "failed"), (11, 4, "sent")], 3)
    assert close(31) == first and stored() == after
    assert [r[0] for r in close(30)] == [3, 5, 6, 7]
    assert stored()[1:] == ([(10, 2, "failed"), (11, 4, "sent"), (12, 1, "sent")], 4)


def test_a_failed_close_changes_nothing(spark, small_tables, tmp_path):
    root = str(tmp_path / "store")
    with pytest.raises(UnknownTemplateError):
        daily_jobs.nightly_close(spark, small_tables, template="none", store_root=root)
    assert Runs(spark, "closed_days", root).latest() is None


def test_closing_with_an_account_file(spark, small_tables, tmp_path):
    path = tmp_path / "accounts.json"
    path.write_text(json.dumps({"email_accounts": [{"sender_email": "new@x.io", "password": "made up"}]}))
    assert {r.sender_email for r in daily_jobs.nightly_close(spark, small_tables, accounts_file=str(path)).collect()} == {"new@x.io"}


def test_disagreeing_tables_by_hand(spark):
    later = T0 + dt.timedelta(hours=1)
    people = spark.createDataFrame([
        _contact(1, sent=T0, status="sent"), _contact(2, sent=T0, status="sent"), _contact(3), _contact(4, sent=T0, status="sent"), _contact(5, sent=T0, status="failed", error="Failed"),
        _contact(6), _contact(7, sent=T0, status="sent"), _contact(8)], schemas.COMPANIES)
    rows = spark.createDataFrame([
        _attempt(1, 1, T0), _attempt(2, 2, later, "failed", "x"), _attempt(3, 3, T0, "failed"), _attempt(4, 3, T0, "sent"), _attempt(6, 5, T0, "sent"),
        _attempt(7, 6, None), _attempt(8, 7, T0), _attempt(9, 7, None), _attempt(10, 77, T0), _attempt(11, None, T0)], schemas.ATTEMPTS)
    found = alignment.disagreements(people, rows)
    got = {r.company_id: (r.issue, r.status, r.error_message) for r in found.collect()}
    assert got == {2: ("differs", "failed", "x"), 3: ("not_in_contacts", "sent", None), 4: ("not_in_ledger", "sent", None), 5: ("differs", "failed", "Failed"), 7: ("differs", "sent", None)}
    people, rows = alignment.aligned_contacts(people, found), alignment.aligned_ledger(people, rows, found)
    assert people.count() == 8 and rows.count() == 11
    assert [(r.id, r.sent_date, r.is_followup) for r in rows.where("company_id = 4").collect()] == [(12, T0.replace(tzinfo=None), False)]
    assert alignment.disagreements(people, rows).isEmpty()


def test_aligning_again_finds_nothing(spark, sf0001, tmp_path):
    root = str(tmp_path / "store")
    assert daily_jobs.align_databases(spark, sf0001, root).count() > 0
    assert daily_jobs.align_databases(spark, sf0001, root).count() == 0


def test_history_gives_the_state_at_any_time(spark, sf0001):
    t = Tables(spark, sf0001)
    for time in (dt.datetime(2024, 1, 20, 5, tzinfo=UTC), dt.datetime(2024, 2, 28, tzinfo=UTC), dt.datetime(2025, 1, 1, tzinfo=UTC)):
        got = {(r.company_id, r.status, r.valid_from) for r in daily_jobs.contact_state_at(spark, sf0001, time).collect()}
        until = outcomes.deciding_outcomes(t.outcomes.where(F.col("ts") <= F.lit(time)))
        want = ledger.apply_decisions_to_contacts(t.companies, until).join(until.select(F.col("company_id").alias("id")), "id", "left_semi")
        assert got == {(r.id, r.status, r.sent_timestamp) for r in want.collect()} != set()


def test_new_days_are_added_to_the_recipients(spark, tmp_path):
    def table(name: str, days: dict) -> str:
        rows = [(i, None, i, "a", address, None, T0 + dt.timedelta(days=day), "sent", None, False) for day, addresses in days.items() for i, address in enumerate(addresses)]
        return _tables(spark, str(tmp_path / name), sent_emails=[*rows, _attempt(99, 1, None)])

    def counts(folder: str) -> list[tuple]:
        return [(r.date.day, round(r.recipients_7d), round(r.recipients_30d)) for r in daily_jobs.rolling_recipients(spark, folder, root).orderBy("date").collect()]

    root = str(tmp_path / "store")
    assert counts(table("one", {-9: ["a", " A", "b", ""], -8: ["c"]})) == [(21, 2, 2), (22, 3, 3)]
    # The first day's attempts are gone from the second table, but their sketch is kept.
    assert counts(table("two", {-8: ["c", "d"], -1: ["a"]})) == [(21, 2, 2), (22, 4, 4), *((d, 4, 4) for d in range(23, 28)), (28, 2, 4), (29, 1, 4)]


def test_recipient_counts_are_close(spark, sf001):
    rows = Tables(spark, sf001).sent_emails.where("sent_date is not null and trim(hr_email) <> ''").selectExpr("cast(sent_date as date) d", "lower(trim(hr_email)) a").distinct().collect()
    for r in trends.rolling_recipients(trends.recipient_sketches(Tables(spark, sf001).sent_emails)).collect():
        for days, got in ((7, r.recipients_7d), (30, r.recipients_30d)):
            exact = len({x.a for x in rows if 0 <= (r.date - x.d).days < days})
            assert abs(got - exact) <= 0.05 * exact


def test_live_cooldowns_open_close_and_survive_stops(spark, sf0001, tmp_path):
    t, root, folder = Tables(spark, sf0001), str(tmp_path / "store"), str(tmp_path / "in")
    parts = [t.outcomes.where(F.expr(f"seq % 1500 div 500 = {i}")) for i in range(3)]  # early and late outcomes in every part

    def run(new: list):
        for part in new:
            part.coalesce(1).write.mode("append").parquet(folder)
        return stream_live_cooldowns(table_stream(spark, folder, "outcomes", files_per_trigger=1), root)

    run(parts[:2])
    final = run(parts[2:])
    latest = t.outcomes.agg(F.max("ts")).first()[0]
    want = [(r.sender_email, r.start_ts, r.end_ts, "closed" if r.end_ts <= latest else "open") for r in outcomes.sender_cooldowns(t.outcomes).collect()]
    assert norm_rows(final.collect()) == norm_rows(want)
    # An open cooldown is reported before its end, and again when another sender's outcome is as late as that.
    event = [(1, T0, 1, "quiet@x.io", False, "rate limit")], [(2, T0 + dt.timedelta(hours=24), 2, "other@x.io", True, None)]
    root, folder = root + "2", folder + "2"
    states = [[r.state for r in run([spark.createDataFrame(rows, schemas.OUTCOMES)]).collect()] for rows in event]
    assert states == [["open"], ["closed"]]
    reports = [[r.state for r in spark.read.parquet(table_path(r.folder, "reports")).collect()] for r in Runs(spark, "batch", root).completed().orderBy("number").collect()]
    assert reports == states


def test_due_followups_by_hand(spark):
    as_of = T0 + dt.timedelta(days=7)
    people = spark.createDataFrame([_contact(i, f"c{i}") for i in range(1, 8)], schemas.COMPANIES)
    tried = [_attempt(1, 1, T0), _attempt(2, 2, T0 - dt.timedelta(days=3)), _attempt(3, 3, T0 + dt.timedelta(seconds=1)), _attempt(4, 4, T0, "failed"), _attempt(5, 5, T0), _attempt(6, 5, T0, "failed", followup=True),
             _attempt(7, 6, T0 - dt.timedelta(days=9)), _attempt(8, 6, T0, "SENT"), _attempt(9, 7, None), _attempt(10, 99, T0)]
    accounts = spark.createDataFrame([(i, None, None, None, s, None, None, None, None, None) for i, s in enumerate("xy")], schemas.SENDER_ACCOUNTS)
    templates = spark.createDataFrame([("follow_up", "Again, {company_name}", "", False, None)], schemas.TEMPLATES)
    plan = plan_followups(people, spark.createDataFrame(tried, schemas.ATTEMPTS), accounts, templates, as_of, daily_limit=2)
    assert sorted((r.run_no, r.place, r.company_id, r.sender_email, r.subject) for r in plan.collect()) == [(1, 0, 2, "x", "Again, c2"), (1, 1, 1, "y", "Again, c1"), (2, 0, 6, "x", "Again, c6")]


def test_due_schedules_take_contacts_by_turns(spark, tmp_path):
    def request(i: int, name: str, day: int, **more) -> tuple:
        return i, T0, json.dumps({"name": name, "scheduled_time": f"2024-03-{day}T10:00:00", **more})

    requests = [request(1, "late", 30, daily_limit=10 ** 18), request(2, "known", 1, daily_limit=3), request(3, "early", 10, daily_limit=2, template="short"), request(4, "none", 12, daily_limit=0),
                request(5, "early", 9, daily_limit=9), request(6, "next", 31, daily_limit="7"), request(7, "tie", 30, daily_limit=1.5), (8, T0, "{")]
    people = [_contact(i, f"c{i}", sent=T0 if i == 2 else None) for i in range(1, 7)]
    folder = _tables(
        spark, str(tmp_path / "tables"), companies=people, schedule_requests=requests, campaigns=[(7, "known", "default", T0, None, 5, 0, 0, 0.0, "active")],
        templates=[("default", "Hi {company_name}", "", False, None), ("short", "Hi", "", False, None)],
        sender_accounts=[(i, None, None, None, s, None, None, None, None, None) for i, s in enumerate(["s@x.io", "t@x.io"])])
    root = str(tmp_path / "store")

    def launch(day: int) -> list[tuple]:
        plan = daily_jobs.launch_due_schedules(spark, folder, dt.datetime(2024, 3, day, 12, tzinfo=UTC), root)
        return sorted((r.company_id, r.campaign_name, r.place, r.sender_email, r.subject) for r in plan.collect())

    assert launch(15) == [(1, "early", 0, "s@x.io", "Hi"), (3, "early", 1, "t@x.io", "Hi")]
    assert launch(15) == []
    assert launch(30) == [(i, "late", k, "st"[k % 2] + "@x.io", f"Hi c{i}") for k, i in enumerate([4, 5, 6])]
    now = Tables(spark, Runs(spark, "launches", root).latest()).campaigns
    assert sorted((r.id, r.name, r.total_companies) for r in now.collect()) == [(7, "known", 5), (8, "early", 2), (9, "none", 0), (10, "late", 3), (11, "tie", 0)]


def test_launching_with_an_unknown_template_changes_nothing(spark, tmp_path):
    request = json.dumps({"name": "a", "scheduled_time": "2024-03-01", "template": "missing"})
    folder = _tables(spark, str(tmp_path / "tables"), companies=[_contact(1)], schedule_requests=[(1, T0, request)], campaigns=[], templates=[], sender_accounts=[])
    with pytest.raises(UnknownTemplateError):
        daily_jobs.launch_due_schedules(spark, folder, store_root=str(tmp_path / "store"))
    assert Runs(spark, "launches", str(tmp_path / "store")).latest() is None


def test_restored_contacts_by_hand(spark):
    people = spark.createDataFrame([_contact(1, "Acme ", "HR@a.io"), _contact(2, "acme", "hr@a.io", T0, "sent"), _contact(3, "b", ""), _contact(4, None, "c@c.io"), _contact(5, "d", "d@d.io")], schemas.COMPANIES)
    lines = [(1, "s", "hr@a.io", "2024-01-02 00:00:00", "failed", "ACME"), (2, "s", "hr@a.io", "2024-01-02 00:00:00", "Success", "acme"), (3, "s", "hr@a.io", "2024-02-30 00:00:00", "failed", "acme"),
             (4, "s", " ", "2024-01-01 00:00:00", "failed", "B"), (5, "s", "c@c.io", "2024-01-01 00:00:00", "success", None), (6, "s", "x", None, "success", "x")]
    log = spark.createDataFrame(lines, schemas.SEND_LOG)
    after = restore.restored_contacts(people, log)
    assert {r.id: (r.sent_timestamp and r.sent_timestamp.day, r.status, r.error_message) for r in after.collect()} == {
        1: (2, "sent", None), 2: (30, "sent", None), 3: (1, "failed", "Failed"), 4: (None, "pending", None), 5: (None, "pending", None)}
    assert norm_rows(restore.restored_contacts(after, log).collect()) == norm_rows(after.collect())
    assert {r.line_no: r.reason for r in restore.unused_lines(people, log).collect()} == {3: "impossible date", 5: "no matching contact", 6: "empty date"}
