"""Analytics over the attempt log: daily trends, templates, campaigns per day, repeats.

All of these are one grouped aggregation each. Grouping keys include the day or the
template, and count-distinct columns are partially aggregated on their own key
first, so a hot campaign or a hot contact never lands whole in a single task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispatchlens.functions.text import address_domain, industry_key, normalize_key_nonempty
from dispatchlens.functions.time import as_utc, day_start, utc_date, utc_hour, utc_weekday, whole_seconds_between
from dispatchlens.operators.campaigns import outcome_aggs, rate


def daily_trends(emails: DataFrame, as_of: dt.datetime | None = None, days: int | None = 30) -> DataFrame:
    """Outcome counts and success rate per UTC date, newest first.

    Keeps rows from midnight UTC ``days`` dates before the as-of date, with no upper
    bound. ``days=None`` counts every row, and NULL dates form one row.
    """
    rows = emails
    if days is not None:
        cutoff = day_start(as_utc(as_of)) - dt.timedelta(days=days)
        rows = rows.where(F.col("sent_date") >= F.lit(cutoff))
    agg = rows.groupBy(utc_date("sent_date").alias("date")).agg(*outcome_aggs())
    return agg.select(
        "date", "total_sent", "successful", "failed",
        rate(F.col("successful"), F.col("total_sent")).alias("success_rate"),
    ).orderBy(F.col("date").desc_nulls_last())


DAILY_TRENDS_SQL = """
SELECT CAST(timezone('UTC', sent_date) AS DATE) AS date, CAST(count(*) AS BIGINT) AS total_sent,
       CAST(count_if(status = 'sent') AS BIGINT) AS successful, CAST(count_if(status = 'failed') AS BIGINT) AS failed,
       count_if(status = 'sent')::DOUBLE / count(*) * 100 AS success_rate
FROM sent_emails WHERE timezone('UTC', sent_date) >= TIMESTAMP '2024-03-01 00:00:00'
GROUP BY 1 ORDER BY 1 DESC
"""


# All-time form (days NULL): every row counts and NULL dates form their own row.
DAILY_TRENDS_ALL_SQL = """
SELECT CAST(timezone('UTC', sent_date) AS DATE) AS date, CAST(count(*) AS BIGINT) AS total_sent,
       CAST(count_if(status = 'sent') AS BIGINT) AS successful, CAST(count_if(status = 'failed') AS BIGINT) AS failed,
       count_if(status = 'sent')::DOUBLE / count(*) * 100 AS success_rate
FROM sent_emails GROUP BY 1
"""


def template_performance(emails: DataFrame) -> DataFrame:
    """Outcome counts and success rate per non-NULL template, busiest first."""
    agg = emails.where(F.col("template_used").isNotNull()).groupBy(F.col("template_used").alias("template")).agg(
        *outcome_aggs()
    )
    return agg.select(
        "template", "total_sent", "successful", "failed",
        rate(F.col("successful"), F.col("total_sent")).alias("success_rate"),
    ).orderBy(F.col("total_sent").desc(), F.col("template").asc())


TEMPLATE_PERFORMANCE_SQL = """
SELECT template_used AS template, CAST(count(*) AS BIGINT) AS total_sent,
       CAST(count_if(status = 'sent') AS BIGINT) AS successful, CAST(count_if(status = 'failed') AS BIGINT) AS failed,
       count_if(status = 'sent')::DOUBLE / count(*) * 100 AS success_rate
FROM sent_emails WHERE template_used IS NOT NULL GROUP BY 1 ORDER BY total_sent DESC, template
"""


def campaign_daily_outcomes(emails: DataFrame) -> DataFrame:
    """Outcome counts per (campaign, UTC date), NULL campaign and NULL date included."""
    status = F.col("status")
    agg = emails.groupBy("campaign_id", utc_date("sent_date").alias("date")).agg(
        *outcome_aggs(),
        F.count_if(~status.isin("sent", "failed") | status.isNull()).alias("other_status"),
        F.count_if(F.col("is_followup")).alias("followups"),
        F.count_distinct("company_id").alias("distinct_contacts"),
    )
    return agg.select(
        "campaign_id", "date", "total_sent", "successful", "failed", "other_status", "followups",
        "distinct_contacts", rate(F.col("successful"), F.col("total_sent")).alias("success_rate"),
    )


CAMPAIGN_DAILY_OUTCOMES_SQL = """
SELECT campaign_id, CAST(timezone('UTC', sent_date) AS DATE) AS date, CAST(count(*) AS BIGINT) AS total_sent,
       CAST(count_if(status = 'sent') AS BIGINT) AS successful, CAST(count_if(status = 'failed') AS BIGINT) AS failed,
       CAST(count_if(status IS NULL OR status NOT IN ('sent', 'failed')) AS BIGINT) AS other_status,
       CAST(count_if(coalesce(is_followup, false)) AS BIGINT) AS followups,
       CAST(count(DISTINCT company_id) AS BIGINT) AS distinct_contacts,
       count_if(status = 'sent')::DOUBLE / count(*) * 100 AS success_rate
FROM sent_emails GROUP BY 1, 2
"""


def repeat_contact_attempts(emails: DataFrame) -> DataFrame:
    """Contacts attempted at least twice with counts and first and last attempt time."""
    agg = emails.where(F.col("company_id").isNotNull()).groupBy("company_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("status") == "failed").alias("failed"),
        F.count_distinct("campaign_id").alias("campaigns"),
        F.min("sent_date").alias("first_attempt"),
        F.max("sent_date").alias("last_attempt"),
    )
    return agg.where(F.col("attempts") >= 2)


REPEAT_CONTACT_ATTEMPTS_SQL = """
SELECT company_id, CAST(count(*) AS BIGINT) AS attempts, CAST(count_if(status = 'failed') AS BIGINT) AS failed,
       CAST(count(DISTINCT campaign_id) AS BIGINT) AS campaigns,
       timezone('UTC', min(sent_date)) AS first_attempt, timezone('UTC', max(sent_date)) AS last_attempt
FROM sent_emails WHERE company_id IS NOT NULL GROUP BY company_id HAVING count(*) >= 2
"""


def approx_daily_recipients(emails: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Attempts and approximate distinct normalized recipients per UTC date.

    HyperLogLog++ sketches merge across partitions, so a busy day never needs its
    distinct addresses in one place; ``rsd`` 0.01 keeps values well inside 5%.
    """
    dated = emails.where(F.col("sent_date").isNotNull()).select(
        utc_date("sent_date").alias("date"), normalize_key_nonempty("hr_email").alias("_addr")
    )
    return dated.groupBy("date").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.approx_count_distinct("_addr", rsd).cast("double").alias("recipients"),
    )


def send_window_flags(emails: DataFrame) -> DataFrame:
    """Flags per attempt time: optimal hour, avoided hour and best weekday (UTC)."""
    ts = F.col("sent_date")
    hour, wd = utc_hour(ts), utc_weekday(ts)
    weekday_optimal = ((hour >= 9) & (hour < 11)) | ((hour >= 14) & (hour < 16))
    weekend_optimal = (hour >= 10) & (hour < 12)
    return emails.select(
        "id", "sent_date",
        F.when(ts.isNotNull(), F.when(wd < 5, weekday_optimal).otherwise(weekend_optimal)).alias("optimal_hour"),
        F.when(ts.isNotNull(), (hour < 9) | (hour >= 18) | (hour >= 23) | (hour < 6)).alias("avoided_hour"),
        F.when(ts.isNotNull(), wd.isin(1, 2, 3)).alias("best_day"),
    )


SEND_WINDOW_FLAGS_SQL = """
WITH t AS (SELECT id, timezone('UTC', sent_date) AS sent_date FROM sent_emails),
h AS (SELECT id, sent_date, hour(sent_date) AS h, isodow(sent_date) - 1 AS wd FROM t)
SELECT id, sent_date,
       CASE WHEN wd < 5 THEN (h >= 9 AND h < 11) OR (h >= 14 AND h < 16) ELSE h >= 10 AND h < 12 END AS optimal_hour,
       h < 9 OR h >= 18 OR h >= 23 OR h < 6 AS avoided_hour,
       wd IN (1, 2, 3) AS best_day
FROM h
"""


def recipient_domain_outcomes(emails: DataFrame) -> DataFrame:
    """Outcome counts per recipient mail domain, to spot providers that turn sends away.

    The domain is the lower-cased text after the last '@' of the stripped address;
    attempts whose address has no '@' are grouped under a NULL domain.
    """
    dom = address_domain(normalize_key_nonempty("hr_email"))
    agg = emails.groupBy(dom.alias("domain")).agg(
        *outcome_aggs(),
        F.count_distinct(normalize_key_nonempty("hr_email")).alias("recipients"),
    )
    return agg.select(
        "domain", "total_sent", "successful", "failed", "recipients",
        rate(F.col("successful"), F.col("total_sent")).alias("success_rate"),
    )


def _domain_sql() -> str:
    from dispatchlens.operators.contacts import strip_sql

    addr = f"nullif(lower({strip_sql('hr_email')}), '')"
    return f"""
WITH a AS (SELECT {addr} AS addr, status FROM sent_emails)
SELECT CASE WHEN contains(addr, '@') THEN split_part(addr, '@', -1) END AS domain,
       CAST(count(*) AS BIGINT) AS total_sent, CAST(count_if(status = 'sent') AS BIGINT) AS successful,
       CAST(count_if(status = 'failed') AS BIGINT) AS failed, CAST(count(DISTINCT addr) AS BIGINT) AS recipients,
       count_if(status = 'sent')::DOUBLE / count(*) * 100 AS success_rate
FROM a GROUP BY 1
"""


RECIPIENT_DOMAIN_OUTCOMES_SQL = _domain_sql()


def followup_attempts(emails: DataFrame, salts: int = 8) -> DataFrame:
    """Follow-ups after a contact's first successful send, by whole days since that send.

    A contact's follow-ups are dealt over ``salts`` parts, so one that is mailed very often
    does not end up in a single task.
    """
    dated = emails.where("company_id is not null and sent_date is not null")
    first = dated.where("status = 'sent'").groupBy("company_id").agg(F.min("sent_date").alias("first_sent"))
    first = first.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    later = dated.where("is_followup").select("company_id", "sent_date", "status", F.pmod(F.xxhash64("id"), F.lit(salts)).cast("int").alias("salt"))
    days = F.floor(whole_seconds_between("sent_date", "first_sent") / 86_400).cast("long")
    return (
        later.join(first, ["company_id", "salt"]).where("sent_date > first_sent")
        .groupBy("company_id", days.alias("days_since"))
        .agg(F.min("first_sent").alias("first_sent"), F.count(F.lit(1)).alias("attempts"),
             F.count_if(F.col("status") == "sent").alias("successful"), F.count_if(F.col("status") == "failed").alias("failed"))
    )


FOLLOWUP_ATTEMPTS_SQL = """
WITH f AS (SELECT company_id, min(sent_date) AS first_sent FROM sent_emails WHERE status = 'sent' GROUP BY company_id)
SELECT company_id, CAST(floor((epoch_us(sent_date) - epoch_us(first_sent)) / 86400000000) AS BIGINT) AS days_since,
       timezone('UTC', any_value(first_sent)) AS first_sent, count(*) AS attempts,
       count(*) FILTER (status = 'sent') AS successful, count(*) FILTER (status = 'failed') AS failed
FROM sent_emails JOIN f USING (company_id) WHERE is_followup AND sent_date > first_sent GROUP BY 1, 2
"""

# Words that suit a message to each industry.
INDUSTRY_KEYWORDS = {
    "technology": "innovation, digital transformation, software development, tech stack, scalability",
    "finance": "fintech, financial services, trading, investment, banking",
    "healthcare": "patient care, medical technology, healthcare innovation, health outcomes",
    "education": "learning, educational technology, student success, knowledge",
    "retail": "customer experience, e-commerce, retail technology, shopping",
    "manufacturing": "automation, efficiency, production, industrial",
    "consulting": "strategy, consulting, business solutions, expertise",
    "media": "content, digital media, entertainment, broadcasting",
    "automotive": "automotive innovation, transportation, mobility",
    "energy": "renewable energy, sustainability, clean tech, energy efficiency",
}


def industry_performance(contacts: DataFrame, emails: DataFrame) -> DataFrame:
    """Contacts, attempts and success rate per industry key, with that industry's keywords."""
    tried = emails.groupBy(F.col("company_id").alias("id")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("status") == "sent").alias("ok"), F.count_if(F.col("status") == "failed").alias("bad"))
    words = F.create_map(*[F.lit(x) for pair in INDUSTRY_KEYWORDS.items() for x in pair])
    totals = contacts.select("id", industry_key("industry").alias("industry_key")).join(tried, "id", "left").groupBy("industry_key").agg(
        F.count(F.lit(1)).alias("contacts"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(name) for c, name in (("n", "attempts"), ("ok", "successful"), ("bad", "failed"))])
    return totals.withColumn("success_rate", rate(F.col("successful"), F.col("attempts"))).withColumn("keywords", F.try_element_at(words, F.col("industry_key")))
