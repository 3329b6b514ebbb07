"""Jobs that go on from where their last run stopped.

Each takes ``(spark, tables_dir)`` like the other jobs. With ``store_root``, a run starts from
the tables that the last completed run left there; without it, every run starts afresh.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchlens.functions.time import DEFAULT_AS_OF, day_start, on_utc_day
from dispatchlens.operators import alignment, history, ledger, outcomes, restore, trends
from dispatchlens.plans import batch, followups, launches
from dispatchlens.sources.files import read_sender_accounts, write_send_log_csv
from dispatchlens.sources.runs import Runs
from dispatchlens.sources.tables import Tables, table_path
from dispatchlens.streaming.cooldowns import stream_live_cooldowns
from dispatchlens.streaming.jobs import table_stream


def align_databases(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Bring contacts and ledger to each contact's latest attempt; return the contacts that were out of step."""
    runs = Runs(spark, "aligned", store_root)
    now = Tables(spark, runs.latest() or tables_dir)
    found = runs.write("disagreements", alignment.disagreements(now.companies, now.ledger))
    runs.write("companies", alignment.aligned_contacts(now.companies, found))
    runs.write("ledger", alignment.aligned_ledger(now.companies, now.ledger, found))
    runs.complete()
    return found


def nightly_close(spark: SparkSession, tables_dir: str, day: dt.date = dt.date(2024, 3, 31), plan_at: dt.datetime = dt.datetime(2024, 4, 1, 9, tzinfo=dt.timezone.utc),
                  daily_limit: int = 500, template: str = "default", accounts_file: str | None = None, store_root: str | None = None) -> DataFrame:
    """Record a day's outcomes in contacts, ledger and send log, then plan the next messages.

    Contacts and ledger come from the last closed day under ``store_root``. A day can be closed
    again: outcomes that arrived since are added, and nothing is recorded or logged twice.
    ``accounts_file`` names a JSON account file to use instead of the table of sender accounts.
    Nothing is kept of a run that fails, for example because the template doesn't exist.
    """
    given = Tables(spark, tables_dir)
    runs = Runs(spark, "closed_days", store_root)
    before = Tables(spark, runs.latest() or tables_dir)
    happened = given.outcomes.where(on_utc_day("ts", day))
    decided = runs.write("decisions", outcomes.deciding_outcomes(happened))
    contacts = runs.write("companies", ledger.apply_decisions_to_contacts(before.companies, decided))
    runs.write("ledger", ledger.apply_decisions_to_ledger(before.ledger, decided, before.companies))

    lines = ledger.send_log_rows(happened, before.companies)
    for earlier in runs.labelled(day.isoformat()):  # an outcome belongs to one day, so no other day can have logged it
        lines = lines.join(spark.read.parquet(table_path(earlier, "logged")).select("seq"), "seq", "left_anti")
    logged = runs.write("logged", lines)
    write_send_log_csv(logged, f"{runs.folder}/send_log_csv")

    accounts = read_sender_accounts(spark, accounts_file) if accounts_file else given.sender_accounts
    plan = runs.write("planned_messages", batch.plan_daily_batch(contacts, given.outcomes, accounts, given.templates, plan_at, daily_limit, template=template))
    runs.complete(day.isoformat())
    return plan


def contact_state_at(spark: SparkSession, tables_dir: str, time: dt.datetime | None = None, store_root: str | None = None) -> DataFrame:
    """Write the history of every contact's status; return all of it, or what held at ``time``."""
    given = Tables(spark, tables_dir)
    runs = Runs(spark, "contact_history", store_root)
    periods = runs.write("contact_history", history.contact_history(given.outcomes, given.companies))
    runs.complete()
    return periods if time is None else history.state_at(periods, time)


def rolling_recipients(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Approximate distinct recipients over the last 7 and 30 days, for each day.

    One sketch per day is kept under ``store_root``. The next run only reads attempts from the last
    stored day on, because that day may not have been over.
    """
    attempts = Tables(spark, tables_dir).sent_emails
    runs = Runs(spark, "recipient_sketches", store_root)
    folder = runs.latest()
    kept = spark.read.parquet(table_path(folder, "recipient_sketches")) if folder else None
    newest = kept.agg(F.max("date").alias("date")).first()["date"] if folder else None
    if newest is None:
        sketches = trends.recipient_sketches(attempts)
    else:
        sketches = trends.recipient_sketches(attempts.where(F.col("sent_date") >= F.lit(day_start(newest)))).unionByName(kept.where(F.col("date") < F.lit(newest)))
    sketches = runs.write("recipient_sketches", sketches)
    runs.complete()
    return trends.rolling_recipients(sketches)


def plan_followups(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF, wait_days: int = 7, daily_limit: int = 500, template: str = "follow_up",
                   store_root: str | None = None) -> DataFrame:
    """Plan a follow-up for everyone who was mailed, has waited long enough and got none; write the messages."""
    given = Tables(spark, tables_dir)
    plan = followups.plan_followups(given.companies, given.sent_emails, given.sender_accounts, given.templates, as_of, wait_days, daily_limit, template)
    runs = Runs(spark, "followups", store_root)
    plan = runs.write("planned_messages", plan)
    runs.complete()
    return plan


def launch_due_schedules(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF, store_root: str | None = None) -> DataFrame:
    """Start every scheduled campaign whose time has come, give it contacts of its own and plan its messages.

    Campaigns that an earlier run under ``store_root`` launched are not launched again, and their
    contacts stay theirs. Nothing is kept of a run that fails, for example on an unknown template.
    """
    given = Tables(spark, tables_dir)
    runs = Runs(spark, "launches", store_root)
    earlier = [table_path(folder, "planned_messages") for folder in runs.labelled("")]
    campaigns = Tables(spark, runs.latest() or tables_dir).campaigns
    free = given.companies
    if earlier:
        free = free.join(spark.read.parquet(*earlier).select(F.col("company_id").alias("id")), "id", "left_anti")
    due = runs.write("due_schedules", launches.due_schedules(given.schedule_requests, campaigns, as_of))
    plan = runs.write("planned_messages", launches.plan_launches(due, free, given.sender_accounts, given.templates))
    runs.write("campaigns", launches.launched_campaigns(campaigns, due, plan, as_of))
    runs.complete()
    return plan


def restore_from_send_log(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Restore from the send log who was already mailed, and complete the ledger; return the contacts."""
    given = Tables(spark, tables_dir)
    runs = Runs(spark, "restored", store_root)
    now = Tables(spark, runs.latest() or tables_dir)
    contacts = runs.write("companies", restore.restored_contacts(now.companies, given.send_log))
    runs.write("ledger", now.ledger.unionByName(ledger.sync_missing_ledger(contacts, now.ledger)))
    runs.write("unused_lines", restore.unused_lines(now.companies, given.send_log))
    runs.complete()
    return contacts


def live_cooldowns(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Follow the outcomes as a stream and report sender cooldowns when they open and when they close."""
    source = table_stream(spark, tables_dir, "outcomes", pattern="outcomes.parquet")
    return stream_live_cooldowns(source, Runs(spark, "live_cooldowns", store_root).root)


NIGHTLY_CLOSE_SQL = f"""
WITH quota AS (SELECT *, timezone('UTC', ts) AS moment, {outcomes.EXHAUSTED_SQL} AS exhausted FROM outcomes),
done AS (SELECT company_id, arg_max(moment, seq) AS moment FROM quota WHERE NOT exhausted AND CAST(moment AS DATE) = DATE '2024-03-31' GROUP BY company_id),
people AS (SELECT c.id, c.company_name, c.hr_email, coalesce(d.moment, timezone('UTC', c.sent_timestamp)) AS moment FROM companies c LEFT JOIN done d ON d.company_id = c.id),
today AS (SELECT count(*) AS n FROM people WHERE CAST(moment AS DATE) = DATE '2024-04-01'),
pending AS (SELECT *, row_number() OVER (ORDER BY id) - 1 AS k FROM people WHERE moment IS NULL),
resting AS (SELECT sender_email FROM quota WHERE exhausted AND moment > TIMESTAMP '2024-03-31 09:00:00' AND moment <= TIMESTAMP '2024-04-01 09:00:00'),
free AS (SELECT sender_email, row_number() OVER (ORDER BY pos) - 1 AS slot, count(*) OVER () AS n FROM sender_accounts
         WHERE coalesce(enabled, true) AND sender_email NOT IN (SELECT sender_email FROM resting))
SELECT id AS company_id, CAST(k AS BIGINT) AS seq_in_batch, hr_email AS to_email, company_name, sender_email,
       replace(replace(coalesce(subject, ''), '{{company_name}}', coalesce(company_name, '')), '{{position}}', 'Software Engineer') AS subject,
       replace(replace(replace(replace(coalesce(body, ''), '{{company_name}}', coalesce(company_name, '')), '{{hr_email}}', coalesce(hr_email, '')),
               '{{hr_name}}', 'HR Manager'), '{{position}}', 'Software Engineer') AS content
FROM pending JOIN today ON k < 500 - today.n JOIN templates t ON t.name = 'default' LEFT JOIN free ON slot = k % free.n
"""
