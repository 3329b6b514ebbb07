"""Campaign statistics, detail views and campaign table updates.

Attempts are rows of the attempt log (``sent_emails`` schema). Outcome counts
are defined as: ``total_sent`` counts every attempt,
``successful`` only status exactly 'sent' (so 'success' and 'SENT' do not count),
``failed`` only 'failed', and ``success_rate = successful / total_sent * 100``.
Every aggregate is a single pass whose partial aggregation runs before the shuffle,
so a hot campaign costs no more than any other.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dispatchlens.functions.time import as_utc, day_start, utc_text, whole_seconds_between
from dispatchlens.operators.ordering import assign_dense_ids
from dispatchlens.schemas import ATTEMPT_COLUMNS, CAMPAIGN_COLUMNS


def rate(successful: Column, total: Column) -> Column:
    """successful / total * 100, 0.0 when there is nothing to divide."""
    return F.when(total > 0, successful.cast("double") / total * F.lit(100.0)).otherwise(F.lit(0.0))


def outcome_aggs(total: str = "total_sent", successful: str = "successful", failed: str = "failed") -> list[Column]:
    return [
        F.count(F.lit(1)).alias(total),
        F.count_if(F.col("status") == "sent").alias(successful),
        F.count_if(F.col("status") == "failed").alias(failed),
    ]


def with_campaign_name(emails: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Inner join of attempts to campaigns on campaign_id; unknown and NULL ids drop out.

    The campaigns table is a small settings table; Catalyst broadcasts it when its
    file size is under the broadcast threshold and falls back to a shuffle join.
    """
    names = campaigns.select(F.col("id").alias("campaign_id"), F.col("name").alias("campaign_name"))
    return emails.join(names, "campaign_id", "inner")


# ---------------------------------------------------------------------------
def campaign_stats(emails: DataFrame, campaigns: DataFrame, name: str | None = None) -> DataFrame:
    """Overall attempt statistics, plus the number of campaign names.

    With ``name``, only the attempts of that campaign (exact name) count; attempts
    without a campaign are then left out.
    """
    if name is not None:
        ids = campaigns.where(F.col("name") == F.lit(name)).select(F.col("id").alias("campaign_id"))
        emails = emails.join(ids, "campaign_id", "left_semi")
    stats = emails.agg(
        *outcome_aggs("total_sent", "total_successful", "total_failed"),
        F.count_if(F.col("is_followup")).alias("total_followups"),
    )
    names = campaigns.agg(F.count_distinct("name").alias("total_campaigns"))
    return stats.crossJoin(names).select(
        "total_sent", "total_successful", "total_failed", "total_followups",
        rate(F.col("total_successful"), F.col("total_sent")).alias("success_rate"),
        "total_campaigns",
    )


CAMPAIGN_STATS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS total_sent,
       CAST(count_if(status = 'sent') AS BIGINT) AS total_successful,
       CAST(count_if(status = 'failed') AS BIGINT) AS total_failed,
       CAST(count_if(coalesce(is_followup, false)) AS BIGINT) AS total_followups,
       CASE WHEN count(*) > 0 THEN count_if(status = 'sent')::DOUBLE / count(*) * 100 ELSE 0.0 END AS success_rate,
       (SELECT CAST(count(DISTINCT name) AS BIGINT) FROM campaigns) AS total_campaigns
FROM sent_emails
"""


def campaign_stats_by_campaign(emails: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Attempt statistics for every campaign, zero for campaigns without attempts."""
    per_id = (
        emails.where(F.col("campaign_id").isNotNull())
        .groupBy("campaign_id")
        .agg(*outcome_aggs("total_sent", "total_successful", "total_failed"),
             F.count_if(F.col("is_followup")).alias("total_followups"))
    )
    joined = campaigns.select(F.col("id").alias("campaign_id"), F.col("name").alias("campaign_name")).join(
        per_id, "campaign_id", "left"
    )
    zero = F.lit(0).cast("long")
    return joined.select(
        "campaign_name",
        F.coalesce("total_sent", zero).alias("total_sent"),
        F.coalesce("total_successful", zero).alias("total_successful"),
        F.coalesce("total_failed", zero).alias("total_failed"),
        F.coalesce("total_followups", zero).alias("total_followups"),
        rate(F.coalesce("total_successful", zero), F.coalesce("total_sent", zero)).alias("success_rate"),
    )


CAMPAIGN_STATS_BY_CAMPAIGN_SQL = """
WITH per_id AS (
  SELECT campaign_id, count(*) AS t, count_if(status = 'sent') AS s, count_if(status = 'failed') AS f,
         count_if(coalesce(is_followup, false)) AS fu
  FROM sent_emails WHERE campaign_id IS NOT NULL GROUP BY campaign_id)
SELECT c.name AS campaign_name,
       CAST(coalesce(t, 0) AS BIGINT) AS total_sent, CAST(coalesce(s, 0) AS BIGINT) AS total_successful,
       CAST(coalesce(f, 0) AS BIGINT) AS total_failed, CAST(coalesce(fu, 0) AS BIGINT) AS total_followups,
       CASE WHEN coalesce(t, 0) > 0 THEN s::DOUBLE / t * 100 ELSE 0.0 END AS success_rate
FROM campaigns c LEFT JOIN per_id p ON p.campaign_id = c.id
"""


def campaigns_summary(campaigns: DataFrame, name: str | None = None) -> DataFrame:
    """One 'All Campaigns' row: date span, summed totals and the unweighted mean rate.

    With ``name``, that campaign's own row in the same columns instead.
    """
    if name is not None:
        return campaigns.where(F.col("name") == F.lit(name)).select(
            "name", "start_date", "end_date", "total_companies", "total_sent", "total_failed", "success_rate"
        )
    return campaigns.agg(
        F.min("start_date").alias("start_date"),
        F.max("end_date").alias("end_date"),
        F.sum("total_companies").cast("long").alias("total_companies"),
        F.sum("total_sent").cast("long").alias("total_sent"),
        F.sum("total_failed").cast("long").alias("total_failed"),
        F.avg("success_rate").alias("success_rate"),
    ).select(F.lit("All Campaigns").alias("name"), "*")


CAMPAIGNS_SUMMARY_SQL = """
SELECT 'All Campaigns' AS name, timezone('UTC', min(start_date)) AS start_date,
       timezone('UTC', max(end_date)) AS end_date,
       CAST(sum(total_companies) AS BIGINT) AS total_companies, CAST(sum(total_sent) AS BIGINT) AS total_sent,
       CAST(sum(total_failed) AS BIGINT) AS total_failed, avg(success_rate) AS success_rate
FROM campaigns
"""


def recent_campaigns(campaigns: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` most recently started completed campaigns, newest first."""
    return (
        campaigns.where(F.col("status") == "completed")
        .orderBy(F.col("start_date").desc_nulls_last(), F.col("id").desc())
        .limit(n)
        .select("name", F.col("start_date").alias("date"), F.col("total_sent").alias("sent"), "success_rate")
    )


RECENT_CAMPAIGNS_SQL = """
SELECT name, timezone('UTC', start_date) AS date, total_sent AS sent, success_rate
FROM campaigns WHERE status = 'completed'
ORDER BY start_date DESC NULLS LAST, id DESC LIMIT 5
"""


def campaign_emails(emails: DataFrame, campaigns: DataFrame, name: str | None = None, limit: int = 1000) -> DataFrame:
    """Attempts with their campaign name, newest first.

    With ``name``: every attempt of that campaign. Without: the ``limit`` newest of all,
    computed as a per-partition top-k that Spark merges into the final ``limit`` rows.
    """
    joined = with_campaign_name(emails, campaigns)
    if name is not None:
        joined = joined.where(F.col("campaign_name") == F.lit(name))
    ordered = joined.orderBy(F.col("sent_date").desc_nulls_last(), F.col("id").desc())
    if name is None:
        ordered = ordered.limit(limit)
    return ordered.select("id", "campaign_name", "company_name", "hr_email", "sent_date", "status",
                          "is_followup", "error_message")


CAMPAIGN_EMAILS_SQL = """
SELECT e.id, c.name AS campaign_name, e.company_name, e.hr_email, timezone('UTC', e.sent_date) AS sent_date,
       e.status, e.is_followup, e.error_message
FROM sent_emails e JOIN campaigns c ON e.campaign_id = c.id
ORDER BY e.sent_date DESC NULLS LAST, e.id DESC LIMIT 1000
"""


def failed_emails(emails: DataFrame, campaigns: DataFrame, name: str | None = None, limit: int = 500) -> DataFrame:
    """Failed attempts with their error and campaign name, newest first."""
    joined = with_campaign_name(emails.where(F.col("status") == "failed"), campaigns)
    if name is not None:
        joined = joined.where(F.col("campaign_name") == F.lit(name))
    ordered = joined.orderBy(F.col("sent_date").desc_nulls_last(), F.col("id").desc())
    if name is None:
        ordered = ordered.limit(limit)
    return ordered.select("id", "campaign_name", "company_name", "hr_email", "error_message", "sent_date")


FAILED_EMAILS_SQL = """
SELECT e.id, c.name AS campaign_name, e.company_name, e.hr_email, e.error_message,
       timezone('UTC', e.sent_date) AS sent_date
FROM sent_emails e JOIN campaigns c ON e.campaign_id = c.id
WHERE e.status = 'failed'
ORDER BY e.sent_date DESC NULLS LAST, e.id DESC LIMIT 500
"""


def complete_campaigns(campaigns: DataFrame, emails: DataFrame, as_of: dt.datetime | None = None,
                       totals: DataFrame | None = None) -> DataFrame:
    """Close every active campaign with totals and rate computed from its attempts.

    ``totals`` (id, total_sent, total_failed, success_rate) lets a caller supply the
    figures instead; active campaigns it does not list are computed as usual.
    """
    as_of = as_utc(as_of)
    per_id = (
        emails.where(F.col("campaign_id").isNotNull())
        .groupBy(F.col("campaign_id").alias("id"))
        .agg(F.count(F.lit(1)).alias("_n"), F.count_if(F.col("status") == "sent").alias("_s"),
             F.count_if(F.col("status") == "failed").alias("_f"))
    )
    active = F.col("status") == "active"
    zero = F.lit(0).cast("long")
    n, s, f = (F.coalesce(c, zero) for c in ("_n", "_s", "_f"))
    joined = campaigns.join(per_id, "id", "left")
    new_sent, new_failed, new_rate = n, f, rate(s, n)
    if totals is not None:
        given = totals.select("id", F.col("total_sent").alias("_ts"), F.col("total_failed").alias("_tf"),
                              F.col("success_rate").alias("_tr"), F.lit(True).alias("_given"))
        joined = joined.join(given, "id", "left")
        supplied = F.coalesce(F.col("_given"), F.lit(False))
        new_sent = F.when(supplied, F.col("_ts")).otherwise(new_sent)
        new_failed = F.when(supplied, F.col("_tf")).otherwise(new_failed)
        new_rate = F.when(supplied, F.col("_tr")).otherwise(new_rate)
    return joined.select(
        "id", "name", "template_used", "start_date",
        F.when(active, F.lit(as_of)).otherwise(F.col("end_date")).alias("end_date"),
        "total_companies",
        F.when(active, new_sent).otherwise(F.col("total_sent")).alias("total_sent"),
        F.when(active, new_failed).otherwise(F.col("total_failed")).alias("total_failed"),
        F.when(active, new_rate).otherwise(F.col("success_rate")).alias("success_rate"),
        F.when(active, F.lit("completed")).otherwise(F.col("status")).alias("status"),
    )


COMPLETE_CAMPAIGNS_SQL = """
WITH per_id AS (
  SELECT campaign_id, count(*) AS n, count_if(status = 'sent') AS s, count_if(status = 'failed') AS f
  FROM sent_emails WHERE campaign_id IS NOT NULL GROUP BY campaign_id)
SELECT c.id, c.name, c.template_used, timezone('UTC', c.start_date) AS start_date,
       CASE WHEN c.status = 'active' THEN TIMESTAMP '2024-03-31 23:59:59' ELSE timezone('UTC', c.end_date) END AS end_date,
       c.total_companies,
       CASE WHEN c.status = 'active' THEN CAST(coalesce(n, 0) AS BIGINT) ELSE c.total_sent END AS total_sent,
       CASE WHEN c.status = 'active' THEN CAST(coalesce(f, 0) AS BIGINT) ELSE c.total_failed END AS total_failed,
       CASE WHEN c.status = 'active' THEN (CASE WHEN coalesce(n, 0) > 0 THEN s::DOUBLE / n * 100 ELSE 0.0 END)
            ELSE c.success_rate END AS success_rate,
       CASE WHEN c.status = 'active' THEN 'completed' ELSE c.status END AS status
FROM campaigns c LEFT JOIN per_id p ON p.campaign_id = c.id
"""


def retention_cutoffs(as_of: dt.datetime | None, days: int) -> tuple[dt.datetime, dt.datetime]:
    """Midnight UTC ``days`` and ``2 * days`` before the as-of date."""
    start = day_start(as_utc(as_of))
    return start - dt.timedelta(days=days), start - dt.timedelta(days=2 * days)


def retention_split(emails: DataFrame, campaigns: DataFrame, as_of: dt.datetime | None = None,
                    days: int = 30) -> tuple[DataFrame, DataFrame]:
    """Attempts and campaigns that survive retention. NULL dates are kept."""
    email_cut, campaign_cut = retention_cutoffs(as_of, days)
    kept_emails = emails.where(~F.coalesce(F.col("sent_date") < F.lit(email_cut), F.lit(False)))
    expired = (F.col("status") == "completed") & (F.col("end_date") < F.lit(campaign_cut))
    kept_campaigns = campaigns.where(~F.coalesce(expired, F.lit(False)))
    return kept_emails, kept_campaigns


def apply_retention(emails: DataFrame, campaigns: DataFrame, as_of: dt.datetime | None = None,
                    days: int = 30) -> DataFrame:
    """Counts of attempts and campaigns deleted and kept by the retention rule."""
    email_cut, campaign_cut = retention_cutoffs(as_of, days)
    old = F.coalesce(F.col("sent_date") < F.lit(email_cut), F.lit(False))
    expired = F.coalesce((F.col("status") == "completed") & (F.col("end_date") < F.lit(campaign_cut)), F.lit(False))
    e = emails.agg(F.count_if(old).alias("deleted_emails"), F.count_if(~old).alias("kept_emails"))
    c = campaigns.agg(F.count_if(expired).alias("deleted_campaigns"), F.count_if(~expired).alias("kept_campaigns"))
    return e.crossJoin(c)


APPLY_RETENTION_SQL = """
SELECT (SELECT CAST(count_if(coalesce(timezone('UTC', sent_date) < TIMESTAMP '2024-03-01 00:00:00', false)) AS BIGINT) FROM sent_emails) AS deleted_emails,
       (SELECT CAST(count_if(NOT coalesce(timezone('UTC', sent_date) < TIMESTAMP '2024-03-01 00:00:00', false)) AS BIGINT) FROM sent_emails) AS kept_emails,
       (SELECT CAST(count_if(coalesce(status = 'completed' AND timezone('UTC', end_date) < TIMESTAMP '2024-01-31 00:00:00', false)) AS BIGINT) FROM campaigns) AS deleted_campaigns,
       (SELECT CAST(count_if(NOT coalesce(status = 'completed' AND timezone('UTC', end_date) < TIMESTAMP '2024-01-31 00:00:00', false)) AS BIGINT) FROM campaigns) AS kept_campaigns
"""


def run_progress(campaigns: DataFrame, emails: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Percent done, elapsed and estimated remaining seconds of every active campaign."""
    as_of = as_utc(as_of)
    counts = emails.where(F.col("campaign_id").isNotNull()).groupBy("campaign_id").agg(F.count(F.lit(1)).alias("_n"))
    active = campaigns.where(F.col("status") == "active").select("id", "total_companies", "start_date")
    joined = active.join(counts.withColumnRenamed("campaign_id", "id"), "id", "left")
    current = F.coalesce(F.col("_n"), F.lit(0).cast("long"))
    total = F.col("total_companies")
    elapsed = whole_seconds_between(F.lit(as_of), F.col("start_date"))
    return joined.select(
        "id",
        current.alias("current"),
        total.alias("total"),
        F.when(total != 0, F.round(current.cast("double") / total * F.lit(100.0), 1)).alias("percent"),
        elapsed.alias("elapsed_seconds"),
        F.when(current != 0, (elapsed.cast("double") * total / current - elapsed).cast("long")).alias("remaining_seconds"),
    )


RUN_PROGRESS_SQL = """
WITH n AS (SELECT campaign_id, count(*) AS n FROM sent_emails WHERE campaign_id IS NOT NULL GROUP BY campaign_id),
a AS (
  SELECT c.id, CAST(coalesce(n.n, 0) AS BIGINT) AS cur, c.total_companies AS tot,
         epoch_us(TIMESTAMPTZ '2024-03-31 23:59:59+00') - epoch_us(c.start_date) AS el_us
  FROM campaigns c LEFT JOIN n ON n.campaign_id = c.id WHERE c.status = 'active')
SELECT id, cur AS current, tot AS total,
       CASE WHEN tot <> 0 THEN round(cur::DOUBLE / tot * 100, 1) END AS percent,
       CAST(trunc(el_us / 1000000.0) AS BIGINT) AS elapsed_seconds,
       CASE WHEN cur <> 0 THEN CAST(trunc(CAST(trunc(el_us / 1000000.0) AS BIGINT)::DOUBLE * tot / cur
            - CAST(trunc(el_us / 1000000.0) AS BIGINT)) AS BIGINT) END AS remaining_seconds
FROM a
"""


def track_emails(emails: DataFrame, batch: DataFrame, as_of: dt.datetime | None = None,
                 order_col: str = "id") -> DataFrame:
    """Attempt rows appended for a batch of new attempts, numbered after the log's largest id.

    Rows missing a name, address or status are dropped; repeats are kept. Returns
    only the new rows; ``emails.unionByName(result)`` is the next attempt log.
    """
    as_of = as_utc(as_of)
    kept = batch.dropna(subset=["company_name", "hr_email", "status"]).withColumnRenamed(order_col, "_order")
    base = emails.agg(F.max("id").alias("base"))
    numbered = assign_dense_ids(kept, ["_order"], "id", base)
    return numbered.select(
        "id", "campaign_id", "company_id", "company_name", "hr_email", "template_used",
        F.coalesce(F.col("sent_date"), F.lit(as_of)).alias("sent_date"),
        "status", "error_message",
        F.coalesce(F.col("is_followup"), F.lit(False)).alias("is_followup"),
    )


TRACK_EMAILS_SQL = """
SELECT (SELECT coalesce(max(id), 0) FROM sent_emails) + row_number() OVER (ORDER BY l.id) AS id,
       campaign_id, company_id, company_name, hr_email, template_used,
       coalesce(timezone('UTC', sent_date), TIMESTAMP '2024-03-31 23:59:59') AS sent_date,
       status, error_message, coalesce(is_followup, false) AS is_followup
FROM ledger l
WHERE company_name IS NOT NULL AND hr_email IS NOT NULL AND status IS NOT NULL
"""


def campaign_report(emails: DataFrame, campaigns: DataFrame, name: str = "spring_drive_07",
                    as_of: dt.datetime | None = None) -> DataFrame:
    """Recipients of one campaign, each stamped with the report time."""
    as_of = as_utc(as_of)
    ids = campaigns.where(F.col("name") == F.lit(name)).select(F.col("id").alias("campaign_id"))
    rows = emails.join(ids, "campaign_id", "left_semi")
    return rows.select(
        "id",
        F.coalesce("company_name", F.lit("")).alias("company_name"),
        F.coalesce("hr_email", F.lit("")).alias("hr_email"),
        F.lit(as_of).alias("sent_timestamp"),
    )


CAMPAIGN_REPORT_SQL = """
SELECT id, coalesce(company_name, '') AS company_name, coalesce(hr_email, '') AS hr_email,
       TIMESTAMP '2024-03-31 23:59:59' AS sent_timestamp
FROM sent_emails WHERE campaign_id IN (SELECT id FROM campaigns WHERE name = 'spring_drive_07')
"""


def percent_text(c: Column) -> Column:
    """A rate as text with exactly two decimals and a percent sign; NULL reads 0.00%."""
    return F.concat(F.call_function("format_number", F.coalesce(c, F.lit(0.0)).cast("double"), F.lit("0.00")), F.lit("%"))


def summary_report(campaigns: DataFrame, n: int = 5) -> DataFrame:
    """Recent completed campaigns formatted as text for the summary report."""
    recent = recent_campaigns(campaigns, n)
    return recent.select(
        F.coalesce("name", F.lit("Unknown")).alias("name"),
        F.coalesce(utc_text("date"), F.lit("Unknown")).alias("date"),
        F.coalesce("sent", F.lit(0).cast("long")).alias("sent"),
        percent_text(F.col("success_rate")).alias("success_rate"),
    )


def overall_summary(emails: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Overall line of the summary report: total attempts and their success rate as text."""
    stats = campaign_stats(emails, campaigns)
    return stats.select("total_sent", percent_text(F.col("success_rate")).alias("success_rate"))


SUMMARY_REPORT_SQL = """
SELECT coalesce(name, 'Unknown') AS name,
       coalesce(strftime(timezone('UTC', start_date), '%Y-%m-%d %H:%M:%S'), 'Unknown') AS date,
       coalesce(total_sent, 0) AS sent,
       printf('%.2f', coalesce(success_rate, 0.0)) || '%' AS success_rate
FROM campaigns WHERE status = 'completed'
ORDER BY start_date DESC NULLS LAST, id DESC LIMIT 5
"""


def export_attempts(emails: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Attempts dataset of the analytics export: every attempt column plus campaign name."""
    return with_campaign_name(emails, campaigns).select(*ATTEMPT_COLUMNS, "campaign_name")


EXPORT_ANALYTICS_SQL = """
SELECT e.id, e.campaign_id, e.company_id, e.company_name, e.hr_email, e.template_used,
       timezone('UTC', e.sent_date) AS sent_date, e.status, e.error_message, e.is_followup,
       c.name AS campaign_name
FROM sent_emails e JOIN campaigns c ON e.campaign_id = c.id
"""


def campaigns_newest_first(campaigns: DataFrame) -> DataFrame:
    return campaigns.select(*CAMPAIGN_COLUMNS).orderBy(F.col("start_date").desc_nulls_last(), F.col("id").desc())


__all__ = [
    "campaign_stats", "campaign_stats_by_campaign", "campaigns_summary", "recent_campaigns",
    "campaign_emails", "failed_emails", "complete_campaigns", "apply_retention", "retention_split",
    "run_progress", "track_emails", "campaign_report", "summary_report", "overall_summary",
    "export_attempts", "campaigns_newest_first",
]


def campaign_dossier(campaigns: DataFrame, emails: DataFrame, name: str) -> DataFrame:
    """The record of the campaign called exactly ``name``, with statistics from its attempts."""
    record = campaigns.where(F.col("name") == F.lit(name)).select("id", "name", "start_date", "end_date", "total_companies", "status")
    mine = emails.join(F.broadcast(record.select(F.col("id").alias("campaign_id"))), "campaign_id", "left_semi")
    stats = mine.groupBy(F.col("campaign_id").alias("id")).agg(
        *outcome_aggs("total_sent", "total_successful", "total_failed"), F.count_if("is_followup").alias("total_followups"),
        F.count_distinct("company_id").alias("contacts"), F.min("sent_date").alias("first_attempt"), F.max("sent_date").alias("last_attempt"))
    counts = ["total_sent", "total_successful", "total_failed", "total_followups", "contacts"]
    return record.join(stats, "id", "left").fillna(0, counts).withColumn("success_rate", rate(F.col("total_successful"), F.col("total_sent")))


CAMPAIGN_DOSSIER_SQL = """
SELECT c.id, c.name, timezone('UTC', c.start_date) AS start_date, timezone('UTC', c.end_date) AS end_date, c.total_companies, c.status,
       count(e.id) AS total_sent, count(e.id) FILTER (e.status = 'sent') AS total_successful, count(e.id) FILTER (e.status = 'failed') AS total_failed,
       count(e.id) FILTER (e.is_followup) AS total_followups, count(DISTINCT e.company_id) AS contacts,
       timezone('UTC', min(e.sent_date)) AS first_attempt, timezone('UTC', max(e.sent_date)) AS last_attempt,
       coalesce(count(e.id) FILTER (e.status = 'sent') * 100.0 / nullif(count(e.id), 0), 0.0) AS success_rate
FROM campaigns c LEFT JOIN sent_emails e ON e.campaign_id = c.id WHERE c.name = 'spring_drive_07'
GROUP BY c.id, c.name, c.start_date, c.end_date, c.total_companies, c.status
"""
