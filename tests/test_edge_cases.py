"""Hand-worked cases on small invented rows (example.com / example.org addresses)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dispatchlens import schemas
from dispatchlens.functions.text import format_size, is_valid_email, sanitize_filename
from dispatchlens.operators import attachments, campaigns, contacts, ledger, outcomes, runlog
from dispatchlens.plans import batch

UTC = dt.timezone.utc


def ts(*a) -> dt.datetime:
    return dt.datetime(*a, tzinfo=UTC)


def companies_df(spark, rows):
    """rows: dicts with any of the contacts columns; the rest are NULL."""
    full = [tuple(r.get(c) for c in schemas.COMPANY_COLUMNS) for r in rows]
    return spark.createDataFrame(full, schemas.COMPANIES)


def attempts_df(spark, rows):
    full = [tuple(r.get(c) for c in schemas.ATTEMPT_COLUMNS) for r in rows]
    return spark.createDataFrame(full, schemas.ATTEMPTS)


def raw_df(spark, rows):
    cols = [f.split()[0] for f in schemas.RAW_CONTACTS.split(", ")]
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], schemas.RAW_CONTACTS)


def outcomes_df(spark, rows):
    return spark.createDataFrame(rows, schemas.OUTCOMES)


# --- cleaning -------------------------------------------------------------------
def test_load_keeps_first_of_normalized_pair_and_case_sensitive_names(spark):
    raw = raw_df(spark, [
        {"src_file": "a.xlsx", "src_row": 2, "company_name": "Acme", "hr_email": "\tHR@Example.com "},
        {"src_file": "a.xlsx", "src_row": 3, "company_name": "Acme", "hr_email": "hr@example.com", "location": "X"},
        {"src_file": "a.xlsx", "src_row": 4, "company_name": "ACME", "hr_email": "hr@example.com"},
        {"src_file": "a.xlsx", "src_row": 5, "company_name": "Blank", "hr_email": "   "},
        {"src_file": "a.xlsx", "src_row": 6, "company_name": None, "hr_email": "x@example.com"},
        {"src_file": "b.xlsx", "src_row": 2, "company_name": "Yr", "hr_email": "y@example.com", "founded_year": "1999.0"},
        {"src_file": "b.xlsx", "src_row": 3, "company_name": "Yr2", "hr_email": "z@example.com", "founded_year": "unknown"},
    ])
    out = {r["id"]: r for r in contacts.load_contacts(raw).collect()}
    assert [out[i]["company_name"] for i in sorted(out)] == ["Acme", "ACME", "Blank", "Yr", "Yr2"]
    assert out[1]["hr_email"] == "hr@example.com" and out[1]["location"] == ""
    assert out[3]["hr_email"] == ""
    assert out[4]["founded_year"] == 1999 and out[5]["founded_year"] is None
    assert {r["status"] for r in out.values()} == {"pending"}


def test_load_fails_without_required_columns(spark):
    raw = spark.createDataFrame([("a", 1, "Acme")], "src_file string, src_row long, company_name string")
    with pytest.raises(ValueError):
        contacts.load_contacts(raw)


def test_email_pattern_anchored_at_start_only(spark):
    df = spark.createDataFrame([("a@example.com junk",), (" a@example.com",), ("a@example.c",), (None,)], "e string")
    assert [r[0] for r in df.select(is_valid_email("e")).collect()] == [True, False, False, None]


def test_profile_counts(spark):
    raw = raw_df(spark, [
        {"src_file": "f", "src_row": i, "company_name": "n", "hr_email": e}
        for i, e in enumerate(["a@example.com", "a@example.com", "bad", None])
    ])
    r = contacts.profile_contacts(raw).first()
    assert (r.total_rows, r.empty_emails, r.invalid_emails, r.duplicate_emails, r.unique_emails) == (4, 1, 1, 1, 2)
    assert r.completion_rate == 75.0


def test_conform_adds_defaults_and_is_idempotent(spark):
    df = spark.createDataFrame([(1, "Acme", None), (2, "B", "")], "id long, company_name string, position string")
    once = contacts.conform_contacts(df)
    twice = contacts.conform_contacts(once)
    assert once.collect() == twice.collect()
    rows = {r.id: r for r in once.collect()}
    assert rows[1].position == "Software Engineer" and rows[2].position == ""
    assert rows[1].status == "pending" and rows[1].email_sent == 0
    with pytest.raises(ValueError):
        contacts.conform_contacts(spark.createDataFrame([(1,)], "id long"))


# --- planning ---------------------------------------------------------------------
AS_OF = ts(2024, 3, 31, 23, 59, 59)


def _pending_with_sent_today(spark, sent_today: int):
    rows = [{"id": i, "company_name": f"C{i}", "hr_email": f"hr{i}@example.com"} for i in range(1, 11)]
    rows += [{"id": 100 + k, "company_name": "S", "hr_email": "s@example.com", "sent_timestamp": ts(2024, 3, 31, 9),
              "status": "sent"} for k in range(sent_today)]
    return companies_df(spark, rows)


def test_batch_quota_then_checkpoint(spark):
    picked = batch.pick_batch(_pending_with_sent_today(spark, 2), AS_OF, daily_limit=5, checkpoint=2)
    assert [r.id for r in picked.orderBy("id").collect()] == [3]


def test_batch_ignores_checkpoint_when_nothing_sent_today(spark):
    picked = batch.pick_batch(_pending_with_sent_today(spark, 0), AS_OF, daily_limit=5, checkpoint=2)
    assert [r.id for r in picked.orderBy("id").collect()] == [1, 2, 3, 4, 5]


def test_batch_empty_at_limit(spark):
    picked = batch.pick_batch(_pending_with_sent_today(spark, 5), AS_OF, daily_limit=5)
    assert picked.count() == 0


def test_rotation_skips_exhausted_sender_and_renders(spark):
    contacts_df = _pending_with_sent_today(spark, 0)
    accounts = spark.createDataFrame(
        [(0, "a", None, None, "A@example.org", None, None, None, None, True),
         (1, "b", None, None, "B@example.org", None, None, None, None, None),
         (2, "c", None, None, "C@example.org", None, None, None, None, True)], schemas.SENDER_ACCOUNTS)
    outs = outcomes_df(spark, [(1, ts(2024, 3, 31, 12), 99, "B@example.org", False, "Quota exceeded")])
    templates = spark.createDataFrame(
        [("default", "Hi {company_name}", "p { color: red } {company_name} {unknown} {position}", False, None)],
        schemas.TEMPLATES)
    plan = batch.plan_daily_batch(contacts_df, outs, accounts, templates, AS_OF, daily_limit=4)
    rows = plan.orderBy("seq_in_batch").collect()
    assert [r.sender_email for r in rows] == ["A@example.org", "C@example.org", "A@example.org", "C@example.org"]
    assert rows[0].content == "p { color: red } C1 {unknown} Software Engineer"
    assert rows[0].subject == "Hi C1"
    with pytest.raises(batch.UnknownTemplateError):
        batch.plan_daily_batch(contacts_df, outs, accounts, templates, AS_OF, template="nope")


def test_render_keeps_dollar_signs_literally(spark):
    from dispatchlens.functions.text import render

    df = spark.createDataFrame([("A$1",)], "n string")
    out = df.select(render(F.lit("{company_name} and {company_name}"), [("company_name", F.col("n"))])).first()[0]
    assert out == "A$1 and A$1"


# --- ledger -----------------------------------------------------------------------
def test_missing_from_ledger_uses_normalized_keys(spark):
    cs = companies_df(spark, [
        {"id": 1, "company_name": "acme", "hr_email": "x@example.com", "sent_timestamp": ts(2024, 1, 2), "status": "sent"},
        {"id": 2, "company_name": "Beta", "hr_email": "b@example.com", "sent_timestamp": ts(2024, 1, 2), "status": "sent"},
        {"id": 3, "company_name": " beta ", "hr_email": "B@example.com", "sent_timestamp": ts(2024, 1, 3),
         "status": "failed"},
        {"id": 4, "company_name": "Gamma", "hr_email": None, "sent_timestamp": ts(2024, 1, 3), "status": "sent"},
    ])
    led = attempts_df(spark, [{"id": 10, "company_id": 1, "company_name": " ACME", "hr_email": "X@example.com",
                               "status": "sent"}])
    added = ledger.sync_missing_ledger(cs, led).orderBy("id").collect()
    assert [(r.id, r.company_id) for r in added] == [(11, 2), (12, 3), (13, 4)]
    summary = ledger.sync_summary(cs, led).first()
    assert (summary.processed, summary.added, summary.skipped, summary.tracking_count) == (4, 3, 1, 4)
    assert summary.synchronized


def test_record_and_upsert_last_outcome_wins_and_exhaustion_changes_nothing(spark):
    cs = companies_df(spark, [
        {"id": 1, "company_name": "A", "hr_email": "a@example.com", "status": "failed", "error_message": "Failed",
         "sent_timestamp": ts(2024, 1, 1), "email_sent": 0},
        {"id": 2, "company_name": "B", "hr_email": "b@example.com", "status": "pending", "email_sent": 0},
        {"id": 3, "company_name": "C", "hr_email": "c@example.com", "status": "pending", "email_sent": 0},
    ])
    outs = outcomes_df(spark, [
        (5, ts(2024, 1, 5), 1, "s@example.org", True, None),
        (4, ts(2024, 1, 9), 1, "s@example.org", False, "timed out"),
        (6, ts(2024, 1, 6), 2, "s@example.org", False, "550 mailbox unavailable"),
        (7, ts(2024, 1, 7), 3, "s@example.org", False, "connection reset"),
        (7, ts(2024, 1, 7), 3, "s@example.org", False, "connection reset"),
        (8, ts(2024, 1, 8), 42, "s@example.org", True, None),
    ])
    after = {r.id: r for r in ledger.record_outcomes(cs, outs).collect()}
    assert after[1].status == "sent" and after[1].error_message is None and after[1].sent_timestamp == dt.datetime(2024, 1, 5)
    assert after[2].status == "pending" and after[2].sent_timestamp is None
    assert after[3].status == "failed" and after[3].error_message == "Failed"
    led = attempts_df(spark, [
        {"id": 7, "company_id": 1, "company_name": "old", "hr_email": "old@example.com", "status": "failed",
         "campaign_id": 9, "is_followup": True},
        {"id": 8, "company_id": 1, "company_name": "old", "hr_email": "old@example.com", "status": "failed"},
    ])
    nxt = {r.id: r for r in ledger.upsert_ledger(led, outs, cs).collect()}
    assert set(nxt) == {7, 8, 9}
    assert nxt[7].company_name == "A" and nxt[7].campaign_id == 9 and nxt[7].is_followup and nxt[7].status == "sent"
    assert nxt[9].company_id == 3 and nxt[9].status == "failed" and nxt[9].is_followup is False


def test_mark_sent_through_restamps_earlier_failure(spark):
    cs = companies_df(spark, [
        {"id": 1, "company_name": "A", "status": "failed", "error_message": "boom", "email_sent": 0,
         "sent_timestamp": ts(2024, 3, 30, 8)},
        {"id": 2, "company_name": "B", "status": "sent", "email_sent": 0, "sent_timestamp": ts(2024, 3, 31, 8)},
        {"id": 3, "company_name": "C", "status": "pending", "email_sent": None},
        {"id": 9, "company_name": "D", "status": "pending", "email_sent": 0},
    ])
    out = {r.id: r for r in contacts.mark_sent_through(cs, 5, AS_OF).collect()}
    assert out[1].status == "sent" and out[1].error_message == "boom" and out[1].email_sent == 1
    assert out[2].email_sent == 0
    assert out[3].status == "pending"
    assert out[9].status == "pending"


def test_mark_sent_by_name_repeats_and_skips_unknown(spark):
    cs = companies_df(spark, [{"id": 5, "company_name": "Acme", "hr_email": "a@example.com"},
                              {"id": 3, "company_name": "Acme", "hr_email": "b@example.com"},
                              {"id": 4, "company_name": "acme", "hr_email": "c@example.com"}])
    led = attempts_df(spark, [{"id": 20, "company_name": "x", "hr_email": "x@example.com", "status": "sent"}])
    rows = ledger.mark_sent_by_name(cs, led, ["Acme", "Nope", "Acme"], AS_OF).orderBy("id").collect()
    assert [(r.id, r.company_id, r.hr_email, r.status) for r in rows] == [
        (21, 3, "b@example.com", "success"), (22, 3, "b@example.com", "success")]


# --- retention and stats ----------------------------------------------------------
def test_retention_cutoff_is_strict_and_keeps_null(spark):
    emails = attempts_df(spark, [
        {"id": 1, "company_name": "a", "hr_email": "a", "status": "sent", "sent_date": ts(2023, 12, 31, 23, 59, 59)},
        {"id": 2, "company_name": "a", "hr_email": "a", "status": "sent", "sent_date": ts(2024, 1, 1)},
        {"id": 3, "company_name": "a", "hr_email": "a", "status": "sent", "sent_date": None},
    ])
    camps = spark.createDataFrame([], schemas.CAMPAIGNS)
    r = campaigns.apply_retention(emails, camps, ts(2024, 1, 31), 30).first()
    assert (r.deleted_emails, r.kept_emails) == (1, 2)


def test_stats_on_empty_log(spark):
    r = campaigns.campaign_stats(spark.createDataFrame([], schemas.ATTEMPTS),
                                 spark.createDataFrame([], schemas.CAMPAIGNS)).first()
    assert (r.total_sent, r.success_rate, r.total_campaigns) == (0, 0.0, 0)


# --- functions ----------------------------------------------------------------------
def test_industry_keys(spark):
    df = spark.createDataFrame([(1, "Retail Technology"), (2, "Fintech"), (3, "Banking and Finance"), (4, None)],
                               "id long, industry string")
    got = {r.id: r.industry_key for r in contacts.industry_profile(df).collect()}
    assert got == {1: "technology", 2: "default", 3: "finance", 4: "default"}


def test_classification(spark):
    outs = outcomes_df(spark, [(1, ts(2024, 1, 1), 1, "s", False, "550 mailbox unavailable"),
                               (2, ts(2024, 1, 1), 1, "s", False, "timed out"),
                               (3, ts(2024, 1, 1), 1, "s", False, None),
                               (4, ts(2024, 1, 1), 1, "s", True, None)])
    got = {r.seq: (r.exhausted, r.error_label) for r in outcomes.classify_outcomes(outs).collect()}
    assert got == {1: (True, "Exhausted"), 2: (False, "Failed"), 3: (False, "Failed"), 4: (False, None)}


def test_sizes_and_names(spark):
    df = spark.createDataFrame([(0, "a/b:c.txt"), (1023, " .. "), (1280, "ok"), (1024**4, "x")], "n long, f string")
    rows = df.select(format_size("n").alias("s"), sanitize_filename("f").alias("f")).collect()
    assert [r.s for r in rows] == ["0 B", "1023.0 B", "1.2 KB", "1024.0 GB"]
    assert [r.f for r in rows][:2] == ["a_b_c.txt", "untitled"]


def test_attachment_checks(spark):
    templates = spark.createDataFrame(
        [("t", "s", "b", False, ["a.PDF", "b.pdf", "c", "gone.pdf", "a.PDF"]), ("u", "s", "b", False, None)],
        schemas.TEMPLATES)
    files = spark.createDataFrame([("a.PDF", 5242880), ("b.pdf", 5242881), ("c", 10)], schemas.ATTACHMENT_FILES)
    got = {r.path: (r.valid, r.error) for r in attachments.validate_attachments(templates, files).collect()}
    assert got == {"a.PDF": (True, None), "b.pdf": (False, "too_large"), "c": (False, "bad_type"),
                   "gone.pdf": (False, "missing")}


def test_run_progress_remaining(spark):
    camps = spark.createDataFrame([(1, "a", None, ts(2024, 3, 31, 23, 58, 59), None, 100, 0, 0, 0.0, "active")],
                                  schemas.CAMPAIGNS)
    emails = attempts_df(spark, [{"id": i, "campaign_id": 1, "company_name": "x", "hr_email": "x", "status": "sent"}
                                 for i in range(25)])
    r = campaigns.run_progress(camps, emails, AS_OF).first()
    assert (r.percent, r.elapsed_seconds, r.remaining_seconds) == (25.0, 60, 180)


def test_run_history_unfinished_runs_and_separator_in_message(spark):
    lines = spark.createDataFrame([
        ("h/scheduler_audit.log", 1, "2024-01-01 10:00:00 - Campaign ENDED"),
        ("h/scheduler_audit.log", 2, "2024-01-01 10:00:00 - Campaign STARTED"),
        ("h/scheduler_audit.log", 3, "2024-01-01 10:00:05 - Campaign ERROR: exit - status 1"),
        ("h/scheduler_audit.log", 4, ""),
        ("h/scheduler_audit.log", 5, "2024-01-01 10:01:00 - Campaign ENDED"),
        ("h/scheduler_audit.log", 6, "2024-01-01 11:00:00 - Campaign STARTED"),
        ("h/scheduler_audit.log", 7, "2024-01-01 12:00:00 - Campaign STARTED"),
        ("h/scheduler_audit.log", 8, "2024-01-01 12:00:30 - Campaign ENDED"),
    ], schemas.AUDIT_LINES)
    runs = {r.start_line_no: r for r in runlog.run_history(lines).collect()}
    assert sorted(runs) == [2, 6, 7]
    assert runs[2].error == "exit - status 1" and runs[2].duration_seconds == 60
    assert runs[6].end_ts is None and runs[6].duration_seconds is None
    assert runs[7].duration_seconds == 30
    # 10:00:00 in Asia/Kolkata is 04:30:00 UTC.
    assert runs[2].start_ts == dt.datetime(2024, 1, 1, 4, 30, 0)


def test_cooldowns_exactly_24_hours_apart_stay_in_one_interval(spark):
    outs = outcomes_df(spark, [
        (1, ts(2024, 1, 1, 0), 1, "s@example.org", False, "Daily limit reached"),
        (2, ts(2024, 1, 2, 0), 1, "s@example.org", False, "quota"),
        (3, ts(2024, 1, 3, 0, 0, 1), 1, "s@example.org", False, "quota"),
        (3, ts(2024, 1, 3, 0, 0, 1), 1, "s@example.org", False, "quota"),
        (4, ts(2024, 1, 3, 0, 0, 2), 1, "t@example.org", False, "timed out"),
    ])
    got = sorted((r.start_ts, r.end_ts, r.events) for r in outcomes.sender_cooldowns(outs, AS_OF).collect())
    assert got == [(dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 3), 2),
                   (dt.datetime(2024, 1, 3, 0, 0, 1), dt.datetime(2024, 1, 4, 0, 0, 1), 1)]


def test_personalized_messages_fill_every_placeholder(spark):
    cs = companies_df(spark, [
        {"id": 1, "company_name": "Acme", "hr_email": "a@example.com", "industry": "Retail Technology",
         "location": None},
        {"id": 2, "company_name": "Beta", "hr_email": "b@example.com", "industry": "Fintech", "location": ""},
    ])
    accounts = spark.createDataFrame([(0, "a", None, None, "s@example.org", None, None, None, None, True)],
                                     schemas.SENDER_ACCOUNTS)
    body = "{company_name}|{location}|{industry_note}|{role_interest}|{sender_email}|{sender_name}|{other}"
    templates = spark.createDataFrame([("default", "Hi", body, False, None)], schemas.TEMPLATES)
    outs = spark.createDataFrame([], schemas.OUTCOMES)
    rows = {r.company_id: r.content for r in batch.personalized_messages(
        cs, outs, accounts, templates, AS_OF, sender_profile={"sender_name": "Sam"}).collect()}
    assert rows[1] == "Acme|your location|your engineering work|software development|s@example.org|Sam|{other}"
    assert rows[2] == "Beta||your organisation|software engineering|s@example.org|Sam|{other}"


def test_exhausted_file_removes_sender_from_rotation(spark):
    cs = companies_df(spark, [{"id": i, "company_name": f"C{i}", "hr_email": f"c{i}@example.com"} for i in (1, 2)])
    accounts = spark.createDataFrame(
        [(0, "a", None, None, "a@example.org", None, None, None, None, True),
         (1, "b", None, None, "b@example.org", None, None, None, None, True)], schemas.SENDER_ACCOUNTS)
    templates = spark.createDataFrame([("default", "s", "b", False, None)], schemas.TEMPLATES)
    outs = spark.createDataFrame([], schemas.OUTCOMES)
    tired = spark.createDataFrame([("a@example.org",)], "sender_email string")
    plan = batch.plan_daily_batch(cs, outs, accounts, templates, AS_OF, exhausted=tired)
    assert {r.sender_email for r in plan.collect()} == {"b@example.org"}


def test_named_stats_summary_and_supplied_totals(spark):
    camps = spark.createDataFrame(
        [(1, "a", None, ts(2024, 1, 1), None, 10, 0, 0, 0.0, "active"),
         (2, "b", None, ts(2024, 1, 2), ts(2024, 1, 3), 5, 4, 1, 75.0, "completed")], schemas.CAMPAIGNS)
    emails = attempts_df(spark, [
        {"id": 1, "campaign_id": 1, "company_name": "x", "hr_email": "x", "status": "sent"},
        {"id": 2, "campaign_id": 2, "company_name": "x", "hr_email": "x", "status": "failed"},
        {"id": 3, "campaign_id": None, "company_name": "x", "hr_email": "x", "status": "sent"},
    ])
    r = campaigns.campaign_stats(emails, camps, name="a").first()
    assert (r.total_sent, r.total_successful, r.success_rate, r.total_campaigns) == (1, 1, 100.0, 2)
    assert campaigns.campaigns_summary(camps, name="b").first().success_rate == 75.0
    totals = spark.createDataFrame([(1, 9, 2, 50.0)], "id long, total_sent long, total_failed long, success_rate double")
    done = {r.id: r for r in campaigns.complete_campaigns(camps, emails, AS_OF, totals).collect()}
    assert (done[1].total_sent, done[1].total_failed, done[1].success_rate, done[1].status) == (9, 2, 50.0, "completed")
    assert done[2].total_sent == 4


def test_finished_batch_moves_resume_point(spark):
    outs = outcomes_df(spark, [(1, ts(2024, 1, 1), 7, "s", True, None)])
    batch_rows = spark.createDataFrame([(7,), (9,)], "company_id long")
    assert outcomes.resume_checkpoint(outs, batch_rows).first().last_processed_id == 9
    none = outcomes_df(spark, [(1, ts(2024, 1, 1), 7, "s", False, "quota")])
    assert outcomes.resume_checkpoint(none, batch_rows).first().last_processed_id == 0


def test_send_window_flags_at_boundaries(spark):
    from dispatchlens.operators import attempts

    rows = attempts_df(spark, [
        {"id": 1, "company_name": "x", "hr_email": "x", "status": "sent", "sent_date": ts(2024, 3, 30, 10, 30)},  # Sat
        {"id": 2, "company_name": "x", "hr_email": "x", "status": "sent", "sent_date": ts(2024, 3, 26, 9, 0)},  # Tue
        {"id": 3, "company_name": "x", "hr_email": "x", "status": "sent", "sent_date": ts(2024, 3, 25, 11, 0)},  # Mon
        {"id": 4, "company_name": "x", "hr_email": "x", "status": "sent", "sent_date": ts(2024, 3, 28, 18, 0)},  # Thu
        {"id": 5, "company_name": "x", "hr_email": "x", "status": "sent", "sent_date": None},
    ])
    got = {r.id: (r.optimal_hour, r.avoided_hour, r.best_day) for r in attempts.send_window_flags(rows).collect()}
    assert got == {1: (True, False, False), 2: (True, False, True), 3: (False, False, False),
                   4: (False, True, True), 5: (None, None, None)}


def test_provider_caps_for_odd_addresses(spark):
    from dispatchlens.operators import senders

    accounts = spark.createDataFrame(
        [(0, "a", None, None, "Someone@GMAIL.com", None, None, None, None, True),
         (1, "b", None, None, "a@b@hotmail.com", None, None, None, None, True),
         (2, "c", None, None, "no-at-sign", None, None, None, None, True),
         (3, "d", None, None, "x@outlook.com.example.org", None, None, None, None, True)], schemas.SENDER_ACCOUNTS)
    got = {r.pos: (r.domain, r.daily_cap) for r in senders.sender_daily_caps(accounts).collect()}
    assert got == {0: ("gmail.com", 500), 1: ("hotmail.com", 300), 2: (None, 100), 3: ("outlook.com.example.org", 100)}


def test_reconcile_ignores_case_and_outer_spaces(spark):
    from dispatchlens.operators import sendlog

    log = spark.createDataFrame([(2, "s", " A@Example.com", "2024-01-01 00:00:00", "success", "A"),
                                 (3, "s", "b@example.com", "2024-01-01 00:00:00", "failed", "B"),
                                 (4, "s", "   ", "", "failed", "C")], schemas.SEND_LOG)
    led = attempts_df(spark, [{"id": 1, "company_name": "A", "hr_email": "a@example.COM\t", "status": "sent"},
                              {"id": 2, "company_name": "D", "hr_email": "d@example.com", "status": "sent"},
                              {"id": 3, "company_name": "D", "hr_email": "D@example.com", "status": "failed"}])
    got = {r.address: (r.log_lines, r.ledger_rows, r.side) for r in sendlog.reconcile_send_log_ledger(log, led).collect()}
    assert got == {"b@example.com": (1, 0, "log_only"), "d@example.com": (0, 2, "ledger_only")}


def test_report_parameters(spark):
    cs = companies_df(spark, [
        {"id": 1, "company_name": "A", "status": "sent", "sent_timestamp": ts(2024, 3, 31, 8)},
        {"id": 2, "company_name": "B", "status": "failed", "sent_timestamp": ts(2024, 3, 31, 9)},
        {"id": 3, "company_name": "C", "status": "sent", "sent_timestamp": ts(2024, 3, 30, 9)},
        {"id": 4, "company_name": "D", "status": "pending"},
        {"id": 5, "company_name": "E", "status": "pending"},
    ])
    q = contacts.daily_quota(cs, AS_OF, daily_limit=2).first()
    assert (q.sent_today, q.remaining, q.limit_reached) == (2, 0, True)
    assert [r.id for r in contacts.pending_contacts(cs, limit=1).collect()] == [4]
    assert [r.id for r in contacts.sent_report(cs, dt.date(2024, 3, 30)).collect()] == [3]
    assert [r.id for r in contacts.attempted_report(cs).collect()] == [2, 1, 3]


def test_named_campaign_view_and_tail_with_copies(spark):
    camps = spark.createDataFrame([(1, "a", None, ts(2024, 1, 1), None, 1, 0, 0, 0.0, "active"),
                                   (2, "b", None, ts(2024, 1, 2), None, 1, 0, 0, 0.0, "active")], schemas.CAMPAIGNS)
    emails = attempts_df(spark, [
        {"id": i, "campaign_id": 1 + i % 2, "company_name": "x", "hr_email": "x", "status": "failed",
         "sent_date": ts(2024, 1, 1, i)} for i in range(6)])
    assert sorted(r.id for r in campaigns.campaign_emails(emails, camps, name="b").collect()) == [1, 3, 5]
    assert [r.id for r in campaigns.failed_emails(emails, camps, limit=2).collect()] == [5, 4]
    lines = spark.createDataFrame([("h/x.log", i, f"l{i}") for i in range(1, 15)] + [("h/x.log", 14, "l14")],
                                  schemas.AUDIT_LINES)
    tail = [r.line_no for r in runlog.tail_run_log(lines).collect()]
    assert tail == list(range(5, 15))


def test_more_parameters_and_empty_inputs(spark):
    cs = companies_df(spark, [
        {"id": 1, "company_name": "A", "hr_email": "a@example.com", "status": "sent", "sent_timestamp": ts(2024, 3, 1)},
        {"id": 7, "company_name": "B", "hr_email": "b@example.com", "status": "sent", "sent_timestamp": ts(2024, 3, 2)},
    ])
    empty_ledger = spark.createDataFrame([], schemas.ATTEMPTS)
    names = spark.createDataFrame([(0, "B"), (1, "A")], "pos long, name string")
    rows = ledger.mark_sent_by_name(cs, empty_ledger, names, AS_OF).orderBy("id").collect()
    assert [(r.id, r.company_id) for r in rows] == [(1, 7), (2, 1)]
    assert [r.company_id for r in ledger.sync_missing_ledger(cs, empty_ledger, min_id=5).collect()] == [7]

    camps = spark.createDataFrame(
        [(1, "old", None, ts(2023, 1, 1), ts(2023, 1, 2), 1, 1, 0, 100.0, "completed"),
         (2, "open", None, ts(2023, 1, 1), None, 1, 0, 0, 0.0, "completed"),
         (3, "live", None, ts(2023, 1, 1), ts(2023, 1, 2), 1, 0, 0, 0.0, "active")], schemas.CAMPAIGNS)
    r = campaigns.apply_retention(empty_ledger, camps, AS_OF, 30).first()
    assert (r.deleted_campaigns, r.kept_campaigns, r.deleted_emails, r.kept_emails) == (1, 2, 0, 0)

    prof = contacts.profile_contacts(raw_df(spark, [])).first()
    assert prof.total_rows == 0 and prof.completion_rate is None
    summary = campaigns.campaigns_summary(spark.createDataFrame([], schemas.CAMPAIGNS)).first()
    assert summary.name == "All Campaigns" and summary.total_sent is None and summary.success_rate is None
