"""Runnable jobs over a folder of campaign tables, one per report or table update.

Every job takes ``(spark, tables_dir)``, reads the tables it needs from
``<tables_dir>/<name>.parquet`` and returns a DataFrame. Read-only reports return a
lazy plan. Jobs that produce new table versions write them to a fresh versioned
store under the session's shared folder (``spark.checkpoint.dir``), publish them
together, and return the published result read back, which also cuts lineage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchlens.functions.text import sanitize_filename
from dispatchlens.functions.time import DEFAULT_AS_OF, utc_date
from dispatchlens.operators import attachments, attempts, campaigns, contacts, ledger, outcomes, runlog
from dispatchlens.operators import cooldowns, misspellings, schedules, senders, sendlog, trends
from dispatchlens.plans import backlog, batch, capacity
from dispatchlens.session import fresh_folder
from dispatchlens.sources.files import read_exhausted_senders, read_send_log_csv, read_text_log, write_send_log_csv
from dispatchlens.sources.tables import Tables, table_path
from dispatchlens.store import VersionedStore, commit_tables
from dispatchlens.streaming import jobs as streams

DEFAULT_REPAIR_TARGET_ID = contacts.DEFAULT_REPAIR_TARGET_ID


def _store(spark: SparkSession, purpose: str) -> VersionedStore:
    return VersionedStore(spark, fresh_folder(spark, purpose))


# --- campaign table updates -----------------------------------------------
def track_emails(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Append the ledger's rows, as a batch of fresh attempts, to the attempt log."""
    t = Tables(spark, tables_dir)
    new = campaigns.track_emails(t.sent_emails, t.ledger, as_of)
    store = _store(spark, "attempt_log")
    version = store.next_version()
    store.append("sent_emails", new, version, base=[table_path(tables_dir, "sent_emails")])
    store.publish(version)
    return spark.read.parquet(store.version_path("sent_emails", version))


def start_campaigns(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Get-or-create campaigns named by schedule requests; unusable requests are set aside."""
    t = Tables(spark, tables_dir)
    store = _store(spark, "campaigns")
    commit_tables(store, {
        "campaigns": schedules.start_campaigns(t.campaigns, t.schedule_requests, as_of),
        "rejected_requests": schedules.start_campaign_rejects(t.schedule_requests),
    })
    return store.read("campaigns")


def register_schedules(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Register schedule requests once per name; rejected requests are quarantined with a reason."""
    t = Tables(spark, tables_dir)
    store = _store(spark, "scheduled_campaigns")
    commit_tables(store, {
        "scheduled_campaigns": schedules.register_schedules(t.schedule_requests, as_of),
        "rejected_requests": schedules.schedule_rejects(t.schedule_requests),
    })
    return store.read("scheduled_campaigns")


def complete_campaigns(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Close active campaigns with totals computed from their attempts."""
    t = Tables(spark, tables_dir)
    store = _store(spark, "campaigns")
    commit_tables(store, {"campaigns": campaigns.complete_campaigns(t.campaigns, t.sent_emails, as_of)})
    return store.read("campaigns")


def apply_retention(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                    days: int = 30) -> DataFrame:
    """Write the attempts and campaigns that survive retention; report what was removed."""
    t = Tables(spark, tables_dir)
    kept_emails, kept_campaigns = campaigns.retention_split(t.sent_emails, t.campaigns, as_of, days)
    store = _store(spark, "retention")
    commit_tables(store, {"sent_emails": kept_emails, "campaigns": kept_campaigns})
    return campaigns.apply_retention(t.sent_emails, t.campaigns, as_of, days)


# --- campaign reports -----------------------------------------------------
def campaign_stats(spark: SparkSession, tables_dir: str, name: str | None = None) -> DataFrame:
    """Attempt statistics across all campaigns, or of the one called ``name``."""
    t = Tables(spark, tables_dir)
    return campaigns.campaign_stats(t.sent_emails, t.campaigns, name)


def campaign_stats_by_campaign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attempt statistics for every campaign by name; campaigns without attempts show zeros."""
    t = Tables(spark, tables_dir)
    return campaigns.campaign_stats_by_campaign(t.sent_emails, t.campaigns)


def campaigns_summary(spark: SparkSession, tables_dir: str, name: str | None = None) -> DataFrame:
    """One 'All Campaigns' row (date span, summed totals, plain mean success rate), or the row called ``name``."""
    return campaigns.campaigns_summary(Tables(spark, tables_dir).campaigns, name)


def recent_campaigns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most recently started completed campaigns."""
    return campaigns.recent_campaigns(Tables(spark, tables_dir).campaigns)


def campaign_emails(spark: SparkSession, tables_dir: str, name: str | None = None) -> DataFrame:
    """Newest attempts with their campaign name (all of one campaign when ``name`` is given)."""
    t = Tables(spark, tables_dir)
    return campaigns.campaign_emails(t.sent_emails, t.campaigns, name)


def failed_emails(spark: SparkSession, tables_dir: str, name: str | None = None) -> DataFrame:
    """Newest failed attempts with their error and campaign name."""
    t = Tables(spark, tables_dir)
    return campaigns.failed_emails(t.sent_emails, t.campaigns, name)


def run_progress(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Percent done, elapsed and estimated remaining time of every active campaign."""
    t = Tables(spark, tables_dir)
    return campaigns.run_progress(t.campaigns, t.sent_emails, as_of)


def send_schedule(spark: SparkSession, tables_dir: str, daily_limit: int = 500) -> DataFrame:
    """Pacing plan per campaign under a daily limit: days, per-day volume, batches, spacing."""
    return schedules.send_schedule(Tables(spark, tables_dir).campaigns, daily_limit)


def next_run_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next daily scheduler slot after each request time, and the wait until it."""
    return schedules.next_run_times(Tables(spark, tables_dir).schedule_requests)


def campaign_report(spark: SparkSession, tables_dir: str, name: str = "spring_drive_07",
                    as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Write the recipient report of one campaign as a dataset named from the campaign and time."""
    t = Tables(spark, tables_dir)
    report = campaigns.campaign_report(t.sent_emails, t.campaigns, name, as_of)
    label = spark.range(1).select(sanitize_filename(F.lit(name)).alias("n")).first()["n"]
    store = _store(spark, "reports")
    commit_tables(store, {f"{label}_{as_of.strftime('%Y%m%d_%H%M%S')}": report})
    return report


def summary_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the campaign summary and the overall line; return the campaign summary."""
    t = Tables(spark, tables_dir)
    summary = campaigns.summary_report(t.campaigns)
    store = _store(spark, "reports")
    commit_tables(store, {"campaign_summary": summary,
                          "overall_summary": campaigns.overall_summary(t.sent_emails, t.campaigns)})
    return store.read("campaign_summary").orderBy(F.col("date").desc(), F.col("name").desc())


def export_analytics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the four export datasets as one published version; return the attempts."""
    t = Tables(spark, tables_dir)
    store = _store(spark, "export")
    commit_tables(store, {
        "campaigns": campaigns.campaigns_newest_first(t.campaigns),
        "attempts": campaigns.export_attempts(t.sent_emails, t.campaigns),
        "daily_counts": attempts.daily_trends(t.sent_emails, days=None).drop("success_rate"),
        "template_counts": attempts.template_performance(t.sent_emails).drop("success_rate"),
    })
    return store.read("attempts")


# --- attempt-log analytics ------------------------------------------------
def daily_trends(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                 days: int | None = 30) -> DataFrame:
    """Outcome counts and success rate per UTC date over a trailing period (all time with days=None)."""
    return attempts.daily_trends(Tables(spark, tables_dir).sent_emails, as_of, days)


def template_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome counts and success rate per template, busiest first."""
    return attempts.template_performance(Tables(spark, tables_dir).sent_emails)


def campaign_daily_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome counts per campaign per day across the whole attempt log."""
    return attempts.campaign_daily_outcomes(Tables(spark, tables_dir).sent_emails)


def repeat_contact_attempts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contacts attempted more than once, with counts and first and last attempt."""
    return attempts.repeat_contact_attempts(Tables(spark, tables_dir).sent_emails)


def approx_daily_recipients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attempts and approximate distinct recipients per day."""
    return attempts.approx_daily_recipients(Tables(spark, tables_dir).sent_emails)


def send_window_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each attempt time fell in an optimal hour, an avoided hour and on a best day."""
    return attempts.send_window_flags(Tables(spark, tables_dir).sent_emails)


def recipient_domain_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome counts and success rate per recipient mail domain."""
    return attempts.recipient_domain_outcomes(Tables(spark, tables_dir).sent_emails)


# --- contacts --------------------------------------------------------------
def load_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the contacts table with cleaned sheet rows and start an empty ledger."""
    t = Tables(spark, tables_dir)
    store = _store(spark, "contacts")
    version = store.next_version()
    path = store.write("companies", contacts.load_contacts(t.raw_contacts), version)
    store.write("ledger", t.ledger.limit(0), version)
    # The row count comes from the written files' footers, not from a second pass.
    loaded = spark.read.parquet(path).count()
    store.write("load_report", spark.createDataFrame([(loaded,)], "loaded_rows BIGINT"), version)
    store.publish(version)
    return store.read("companies")


def load_contact_workbooks(spark: SparkSession, workbook_dir: str, ledger_dir: str | None = None) -> DataFrame:
    """Load contacts straight from a folder of .xlsx workbooks (first sheet of each).

    Writes the contacts snapshot, an empty ledger (shaped like the one in
    ``ledger_dir`` when given) and the loaded row count as one published version.
    """
    from dispatchlens.schemas import ATTEMPTS
    from dispatchlens.sources.workbooks import read_contact_workbooks

    raw = read_contact_workbooks(spark, workbook_dir)
    store = _store(spark, "contacts")
    version = store.next_version()
    path = store.write("companies", contacts.load_contacts(raw), version)
    empty = Tables(spark, ledger_dir).ledger.limit(0) if ledger_dir else spark.createDataFrame([], ATTEMPTS)
    store.write("ledger", empty, version)
    loaded = spark.read.parquet(path).count()
    store.write("load_report", spark.createDataFrame([(loaded,)], "loaded_rows BIGINT"), version)
    store.publish(version)
    return store.read("companies")


def ingest_send_log_csv(spark: SparkSession, csv_paths: str | list[str]) -> DataFrame:
    """Type CSV send-log files directly: lines numbered in file order, bad times quarantined."""
    lines = read_send_log_csv(spark, csv_paths, numbered=True)
    typed = sendlog.ingest_send_log(lines).withColumn("day", utc_date("date_sent")).hint("rebalance", "day")
    store = _store(spark, "send_log")
    commit_tables(store, {"send_log": typed, "send_log_rejects": sendlog.send_log_rejects(lines)},
                  partition_by={"send_log": ["day"]})
    return store.read("send_log").select(
        "line_no", "sender_email", "recipient_email", "date_sent", "status", "company_name"
    )


def loaded_row_count(spark: SparkSession, store_root: str) -> int:
    """Rows loaded by the latest published contact load under ``store_root``."""
    return VersionedStore(spark, store_root).read("load_report").first()["loaded_rows"]


def conform_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The contacts table brought to the current schema with defaults."""
    return contacts.conform_contacts(Tables(spark, tables_dir).companies)


def profile_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality profile of uncleaned sheet rows: missing fields, bad and repeated addresses."""
    return contacts.profile_contacts(Tables(spark, tables_dir).raw_contacts)


def email_validity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw address flagged as well-formed or not."""
    return contacts.email_validity(Tables(spark, tables_dir).raw_contacts)


def pending_contacts(spark: SparkSession, tables_dir: str, limit: int = 0) -> DataFrame:
    """Contacts never attempted, in send order."""
    return contacts.pending_contacts(Tables(spark, tables_dir).companies, limit)


def dashboard_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard headline counts of attempted and pending contacts."""
    return contacts.dashboard_totals(Tables(spark, tables_dir).companies)


def daily_quota(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                daily_limit: int = 500) -> DataFrame:
    """Today's attempts, the allowance left and whether the limit is reached."""
    return contacts.daily_quota(Tables(spark, tables_dir).companies, as_of, daily_limit)


def industry_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The industry key that selects each contact's tailored wording."""
    return contacts.industry_profile(Tables(spark, tables_dir).companies)


def mark_sent_through(spark: SparkSession, tables_dir: str, target_id: int = DEFAULT_REPAIR_TARGET_ID,
                      as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Bulk-mark contacts through ``target_id`` and write the result as a new contacts version."""
    t = Tables(spark, tables_dir)
    store = _store(spark, "contacts")
    commit_tables(store, {"companies": contacts.mark_sent_through(t.companies, target_id, as_of)})
    return store.read("companies")


def contact_identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contacts grouped into clusters linked by a shared normalized name or address."""
    from dispatchlens.operators.identity import contact_identity_clusters as clusters

    return clusters(Tables(spark, tables_dir).companies)


def sent_summary(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Successful sends all-time and today, the last one, and all-time failures."""
    return contacts.sent_summary(Tables(spark, tables_dir).companies, as_of)


def attempted_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every attempted contact with time, status and error, newest first."""
    return contacts.attempted_report(Tables(spark, tables_dir).companies)


def sent_report(spark: SparkSession, tables_dir: str, date: dt.date | None = None) -> DataFrame:
    """Successfully sent contacts, optionally for one day, newest first."""
    return contacts.sent_report(Tables(spark, tables_dir).companies, date)


def daily_series(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Attempts per day for the ten days ending on the as-of date, zero-filled."""
    return contacts.daily_series(Tables(spark, tables_dir).companies, as_of)


def consistency_check(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Headline counts of contacts and ledger, and whether they agree."""
    t = Tables(spark, tables_dir)
    return contacts.consistency_check(t.companies, t.ledger, as_of)


# --- send log and scheduler logs ------------------------------------------
def ingest_send_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type the send log, partitioned by day; lines with a bad time are quarantined."""
    t = Tables(spark, tables_dir)
    # Rebalance by day: one shuffle that gathers each day into few files, with adaptive
    # execution splitting a day that is too big for one task and merging small ones.
    typed = sendlog.ingest_send_log(t.send_log).withColumn("day", utc_date("date_sent")).hint("rebalance", "day")
    store = _store(spark, "send_log")
    commit_tables(store, {"send_log": typed, "send_log_rejects": sendlog.send_log_rejects(t.send_log)},
                  partition_by={"send_log": ["day"]})
    return store.read("send_log").select(
        "line_no", "sender_email", "recipient_email", "date_sent", "status", "company_name"
    )


def tail_send_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last twenty send-log lines, oldest first."""
    return sendlog.tail_send_log(Tables(spark, tables_dir).send_log)


def sender_status(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """For every sender account: exhausted or not, and today's send-log lines."""
    t = Tables(spark, tables_dir)
    return sendlog.sender_status(t.sender_accounts, t.send_log, t.outcomes, as_of)


def sender_daily_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sender's share of a day's valid send-log lines, for rotation fairness."""
    return sendlog.sender_daily_mix(Tables(spark, tables_dir).send_log)


def reconcile_send_log_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recipients found in only one of the send log and the ledger."""
    t = Tables(spark, tables_dir)
    return sendlog.reconcile_send_log_ledger(t.send_log, t.ledger)


def parse_run_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse run-log lines; unparseable ones are quarantined with their position."""
    lines = Tables(spark, tables_dir).audit_lines
    store = _store(spark, "audit")
    commit_tables(store, {"run_log": runlog.parse_run_log(lines), "run_log_rejects": runlog.run_log_rejects(lines)})
    return store.read("run_log")


def parse_login_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse login lines; unparseable ones are quarantined."""
    lines = Tables(spark, tables_dir).audit_lines
    store = _store(spark, "audit")
    commit_tables(store, {"login_log": runlog.parse_login_log(lines),
                          "login_log_rejects": runlog.login_log_rejects(lines)})
    return store.read("login_log")


def run_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scheduler runs reconstructed from the run log: start, end, error and duration."""
    return runlog.run_history(Tables(spark, tables_dir).audit_lines)


def run_history_from_files(spark: SparkSession, log_paths: str | list[str]) -> DataFrame:
    """Scheduler runs reconstructed straight from run-log text files (numbered per file)."""
    return runlog.run_history(read_text_log(spark, log_paths))


def tail_run_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last ten lines of each scheduler log, oldest first."""
    return runlog.tail_run_log(Tables(spark, tables_dir).audit_lines)


# --- senders, attachments ---------------------------------------------------
def sender_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enabled sender accounts with each setting resolved against the defaults."""
    return senders.sender_roster(Tables(spark, tables_dir).sender_accounts)


def sender_daily_caps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily send cap of every sender account by its mail provider."""
    return senders.sender_daily_caps(Tables(spark, tables_dir).sender_accounts)


def validate_attachments(spark: SparkSession, tables_dir: str, max_mb: float = 5) -> DataFrame:
    """Every template attachment checked for presence, size and file type."""
    t = Tables(spark, tables_dir)
    return attachments.validate_attachments(t.templates, t.attachment_files, max_mb)


def format_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Human-readable size label of every file in the manifest."""
    return attachments.format_sizes(Tables(spark, tables_dir).attachment_files)


def sanitize_filenames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Safe file names for attachment paths and campaign report names."""
    t = Tables(spark, tables_dir)
    return attachments.sanitize_filenames(t.attachment_files, t.campaigns)


# --- outcomes ---------------------------------------------------------------
def classify_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each delivery outcome labelled success, exhausted sender or plain failure."""
    return outcomes.classify_outcomes(Tables(spark, tables_dir).outcomes)


def resume_checkpoint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where to resume sending after a stop: the last recorded contact, and how many were recorded."""
    return outcomes.resume_checkpoint(Tables(spark, tables_dir).outcomes)


def sender_cooldowns(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Intervals during which each sender counts as exhausted after quota failures."""
    return outcomes.sender_cooldowns(Tables(spark, tables_dir).outcomes, as_of)


def sender_cap_breaches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sender-days whose attempts exceed the provider's daily cap."""
    return outcomes.sender_cap_breaches(Tables(spark, tables_dir).outcomes)


def send_gap_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, median and 90th percentile spacing between a sender's consecutive sends."""
    return outcomes.send_gap_quantiles(Tables(spark, tables_dir).outcomes)


def sender_outcome_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sender: outcomes, successes, plain failures, quota exhaustions and first and last time."""
    return outcomes.sender_outcome_summary(Tables(spark, tables_dir).outcomes)


def late_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcomes that arrived after newer events had already been seen, and by how much."""
    return outcomes.late_outcomes(Tables(spark, tables_dir).outcomes)


def outcome_replays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcomes delivered more than once, and whether the copies agree."""
    return outcomes.outcome_replays(Tables(spark, tables_dir).outcomes)


# --- recording outcomes -----------------------------------------------------
def record_outcomes(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Apply outcomes to contacts and ledger, append the send log, check, publish together.

    The deciding outcomes are computed once and written; contacts, ledger and the
    send-log lines are all derived from that written table. The consistency check
    runs on the written versions before they are published.
    """
    t = Tables(spark, tables_dir)
    store = _store(spark, "recorded")
    version = store.next_version()
    decisions_path = store.write("decisions", outcomes.deciding_outcomes(t.outcomes), version)
    decided = spark.read.parquet(decisions_path)
    contacts_path = store.write("companies", ledger.apply_decisions_to_contacts(t.companies, decided), version)
    ledger_path = store.write("ledger", ledger.apply_decisions_to_ledger(t.ledger, decided, t.companies), version)
    log_lines = ledger.send_log_rows(t.outcomes, t.companies)
    write_send_log_csv(log_lines, store.version_path("send_log_csv", version), mode="overwrite")
    check = contacts.consistency_check(spark.read.parquet(contacts_path), spark.read.parquet(ledger_path), as_of)
    store.write("consistency_check", check, version)
    store.publish(version)
    return store.read("companies")


def upsert_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge outcomes into the ledger and write the next ledger version."""
    t = Tables(spark, tables_dir)
    store = _store(spark, "ledger")
    commit_tables(store, {"ledger": ledger.upsert_ledger(t.ledger, t.outcomes, t.companies)})
    return store.read("ledger")


def append_send_log(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Append send-log CSV lines for processed outcomes not logged before.

    The seqs already logged are kept beside the CSV files, so running the job again
    on the same outcomes appends nothing new.
    """
    t = Tables(spark, tables_dir)
    store = VersionedStore(spark, store_root) if store_root else _store(spark, "send_log_csv")
    rows = ledger.send_log_rows(t.outcomes, t.companies)
    versions = store.published_versions()
    if versions:
        logged = spark.read.parquet(*[store.version_path("logged_seqs", v) for v in versions])
        rows = rows.join(logged, "seq", "left_anti")
    version = store.next_version()
    path = store.write("logged_seqs", rows.select("seq"), version)
    new_seqs = spark.read.parquet(path)
    new_rows = ledger.send_log_rows(t.outcomes, t.companies).join(new_seqs, "seq", "left_semi")
    write_send_log_csv(new_rows, store.version_path("send_log_csv", version), mode="overwrite")
    store.publish(version)
    return new_rows


def verify_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read-back after recording: do contacts and ledger agree on status and time?"""
    t = Tables(spark, tables_dir)
    return ledger.verify_batch(t.outcomes, t.companies, t.ledger)


def sync_missing_ledger(spark: SparkSession, tables_dir: str, min_id: int = 0) -> DataFrame:
    """Append attempted contacts missing from the ledger as a new ledger version."""
    t = Tables(spark, tables_dir)
    store = _store(spark, "ledger")
    version = store.next_version()
    added = ledger.sync_missing_ledger(t.companies, t.ledger, min_id)
    added_path = store.append("ledger", added, version, base=[table_path(tables_dir, "ledger")])
    summary = ledger.sync_summary(t.companies, t.ledger, min_id)
    store.write("sync_summary", summary, version)
    store.publish(version)
    return spark.read.parquet(added_path)


def sync_summary(spark: SparkSession, tables_dir: str, min_id: int = 0) -> DataFrame:
    """Processed, added and skipped counts of a ledger sync, and whether counts then agree."""
    t = Tables(spark, tables_dir)
    return ledger.sync_summary(t.companies, t.ledger, min_id)


def mark_sent_by_name(spark: SparkSession, tables_dir: str, names: list[str] | DataFrame | None = None,
                      as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Append 'success' ledger rows for listed company names as a new ledger version.

    ``names`` defaults to the ``names_to_mark`` table.
    """
    t = Tables(spark, tables_dir)
    names = t.names_to_mark if names is None else names
    rows = ledger.mark_sent_by_name(t.companies, t.ledger, names, as_of)
    store = _store(spark, "ledger")
    version = store.next_version()
    path = store.append("ledger", rows, version, base=[table_path(tables_dir, "ledger")])
    store.publish(version)
    return spark.read.parquet(path)


# --- planning ---------------------------------------------------------------
def plan_daily_batch(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                     daily_limit: int = 500, checkpoint: int = 0, template: str = "default",
                     exhausted_file: str | None = None) -> DataFrame:
    """Plan today's messages and write them as a dataset.

    ``exhausted_file`` optionally names a JSON list of sender addresses to leave out
    as well as those in a cooldown.
    """
    t = Tables(spark, tables_dir)
    exhausted = read_exhausted_senders(spark, exhausted_file) if exhausted_file else None
    plan = batch.plan_daily_batch(t.companies, t.outcomes, t.sender_accounts, t.templates, as_of, daily_limit,
                                  checkpoint, template, exhausted)
    store = _store(spark, "plans")
    commit_tables(store, {"planned_messages": plan})
    return store.read("planned_messages")


def personalized_messages(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                          daily_limit: int = 500, template: str = "default") -> DataFrame:
    """Today's plan rendered with the full personalisation (industry wording, sender fields)."""
    t = Tables(spark, tables_dir)
    return batch.personalized_messages(t.companies, t.outcomes, t.sender_accounts, t.templates, as_of,
                                       daily_limit, template)


# --- streams ----------------------------------------------------------------
def stream_sender_counts(spark: SparkSession, tables_dir: str, lateness: str = "1 day") -> DataFrame:
    """Stream the outcomes table through the per-sender daily count."""
    root = fresh_folder(spark, "stream_sender_counts")
    source = streams.table_stream(spark, tables_dir, "outcomes", pattern="outcomes.parquet")
    return streams.stream_sender_counts(source, VersionedStore(spark, root + "/out"), root + "/checkpoint", lateness)


def stream_sender_cooldowns(spark: SparkSession, tables_dir: str, lateness: str = "3 days") -> DataFrame:
    """Stream the outcomes table into sender cooldown intervals, emitted as they close."""
    root = fresh_folder(spark, "stream_sender_cooldowns")
    source = streams.table_stream(spark, tables_dir, "outcomes", pattern="outcomes.parquet")
    return streams.stream_closed_cooldowns(source, VersionedStore(spark, root + "/out"), root + "/checkpoint",
                                           lateness)


def stream_daily_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the attempt log through the daily outcome counts."""
    root = fresh_folder(spark, "stream_daily_trends")
    source = streams.table_stream(spark, tables_dir, "sent_emails", pattern="sent_emails.parquet")
    return streams.stream_daily_trends(source, VersionedStore(spark, root + "/out"), root + "/checkpoint")


def stream_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the outcomes table into contacts and ledger versions."""
    t = Tables(spark, tables_dir)
    root = fresh_folder(spark, "stream_ledger")
    source = streams.table_stream(spark, tables_dir, "outcomes", pattern="outcomes.parquet")
    return streams.stream_ledger(source, t.companies, t.ledger, VersionedStore(spark, root + "/out"),
                                 root + "/checkpoint")


# --- follow-up, list care and backlog ---------------------------------------
def followup_attempts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Follow-ups per contact after its first successful send, by days since that send."""
    return attempts.followup_attempts(Tables(spark, tables_dir).sent_emails)


def industry_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attempt results per industry key, with the keywords that suit its messages."""
    t = Tables(spark, tables_dir)
    return attempts.industry_performance(t.companies, t.sent_emails)


def sender_error_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failures per sender and day by kind of error: account trouble against bad addresses."""
    return outcomes.sender_error_classes(Tables(spark, tables_dir).outcomes)


def suppression_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses to stop mailing: the mailbox was refused and nothing got through since."""
    t = Tables(spark, tables_dir)
    return outcomes.suppression_list(t.outcomes, t.companies)


def check_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check the typed-in names of ``names_to_mark`` against the contacts before marking them."""
    t = Tables(spark, tables_dir)
    return contacts.check_names(t.names_to_mark, t.companies)


def campaign_dossier(spark: SparkSession, tables_dir: str, name: str = "spring_drive_07") -> DataFrame:
    """One campaign's record and statistics; writes all its attempts and failures as datasets."""
    t = Tables(spark, tables_dir)
    commit_tables(_store(spark, "dossier"), {"attempts": campaigns.campaign_emails(t.sent_emails, t.campaigns, name),
                                             "failures": campaigns.failed_emails(t.sent_emails, t.campaigns, name)})
    return campaigns.campaign_dossier(t.campaigns, t.sent_emails, name)


def backlog_schedule(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF, daily_limit: int = 500) -> DataFrame:
    """When, and from which sender account, every pending contact will be mailed."""
    t = Tables(spark, tables_dir)
    return backlog.backlog_schedule(t.companies, t.sender_accounts, as_of, daily_limit)


def refresh_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add new sheet rows to the contacts, keeping everyone's send state, as a new version.

    A report of rows read, dropped, already known, added and repeated within the sheets is published with it.
    """
    t = Tables(spark, tables_dir)
    store = _store(spark, "contacts")
    version = store.next_version()
    base = table_path(tables_dir, "companies")
    path = store.append("companies", contacts.new_contacts(t.raw_contacts, t.companies).select(t.companies.columns), version, [base])
    added = spark.read.parquet(path).count()
    report = t.raw_contacts.agg(F.count(F.lit(1)).alias("rows_read"), F.count_if(F.col("company_name").isNull() | F.col("hr_email").isNull()).alias("dropped"))
    known = contacts.known_rows(t.raw_contacts, t.companies).agg(F.count(F.lit(1)).alias("known"))
    report = report.crossJoin(known).withColumn("added", F.lit(added).cast("long"))
    store.write("refresh_report", report.withColumn("repeated", F.expr("rows_read - dropped - known - added")), version)
    store.publish(version)
    return store.read("companies", schema=t.companies.schema)


def sends_during_cooldown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages sent from an account while it should have rested after a quota-type failure."""
    return cooldowns.sends_during_cooldown(Tables(spark, tables_dir).outcomes)


def sender_capacity_plan(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The whole backlog dealt to the sender accounts within each provider's daily cap."""
    t = Tables(spark, tables_dir)
    return capacity.sender_capacity_plan(t.companies, t.sender_accounts, as_of)


def misspelt_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contact names and addresses that differ by one or two typing errors."""
    return misspellings.misspelt_contacts(Tables(spark, tables_dir).companies)


def attempt_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attempt outcomes by campaign, template and day with all subtotals."""
    return trends.attempt_cube(Tables(spark, tables_dir).sent_emails)


def success_rate_shifts(spark: SparkSession, tables_dir: str, min_score: float = 20) -> DataFrame:
    """Days on which a campaign's success rate changed for good, with the rate in each period."""
    return trends.success_rate_shifts(Tables(spark, tables_dir).sent_emails, min_score)
