"""Contact table jobs: loading raw sheet rows, schema conformance, profiling and reports.

A contact is *attempted* once ``sent_timestamp`` is set, whether the attempt
succeeded or failed; *successful* means status exactly 'sent'. Quota and dashboard
figures count attempts; send summaries count successes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dispatchlens.functions.text import WHITESPACE_CLASS, industry_key, is_valid_email, normalize_key, strip_ws
from dispatchlens.functions.time import as_utc, day_start, on_utc_day, utc_date
from dispatchlens.operators.ordering import assign_dense_ids
from dispatchlens.schemas import COMPANY_COLUMNS

DEFAULT_POSITION = "Software Engineer"
REQUIRED_RAW_COLUMNS = ["company_name", "hr_email"]
OPTIONAL_TEXT_COLUMNS = ["website", "location", "industry", "company_size", "position"]


def require_columns(df: DataFrame, columns: list[str], what: str) -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required columns: {', '.join(missing)}")


def year_from_text(c: Column) -> Column:
    """A year cell as an integer: '1999' and '1999.0' give 1999; blank or text gives NULL."""
    number = F.when(c.rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)\s*\z"), c.try_cast("double"))
    finite = number.isNotNull() & ~F.isnan(number) & (F.abs(number) < F.lit(2.0**31))
    return F.when(finite, number.cast("int"))


def load_contacts(raw: DataFrame) -> DataFrame:
    """Clean, de-duplicate and number raw sheet rows into a fresh contacts table.

    Row order is (src_file, src_row). Rows without a name or address are dropped,
    the address is stripped and lower-cased, and the first row of each exact
    (company_name, hr_email) pair is kept. Keep-first is a ``min_by`` aggregate, so
    it is combined map-side before the shuffle; ids are then dense in row order.
    """
    require_columns(raw, REQUIRED_RAW_COLUMNS, "contact sheet")
    for c in OPTIONAL_TEXT_COLUMNS + ["founded_year"]:
        if c not in raw.columns:
            raw = raw.withColumn(c, F.lit(None).cast("string"))
    cleaned = raw.dropna(subset=REQUIRED_RAW_COLUMNS).select(
        "src_file", "src_row", "company_name",
        F.lower(strip_ws(F.col("hr_email").cast("string"))).alias("hr_email"),
        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in OPTIONAL_TEXT_COLUMNS],
        year_from_text(F.col("founded_year").cast("string")).alias("founded_year"),
    )
    row_order = F.struct("src_file", "src_row")
    payload = F.struct("src_file", "src_row", *OPTIONAL_TEXT_COLUMNS, "founded_year")
    firsts = cleaned.groupBy("company_name", "hr_email").agg(F.min_by(payload, row_order).alias("_first"))
    flat = firsts.select("company_name", "hr_email", "_first.*")
    numbered = assign_dense_ids(flat, ["src_file", "src_row"], "id")
    return numbered.select(
        "id", "company_name", "hr_email", "website", "location", "industry", "company_size", "founded_year",
        F.lit(0).alias("email_sent"),
        F.lit(None).cast("timestamp").alias("sent_timestamp"),
        F.lit("pending").alias("status"),
        F.lit(None).cast("string").alias("error_message"),
        "position",
    )


def strip_sql(x: str) -> str:
    """DuckDB text of the outer white-space strip used in reference SQL."""
    ws = "'" + WHITESPACE_CLASS + "'"
    return f"regexp_replace(regexp_replace({x}, '^' || {ws} || '+', ''), {ws} || '+$', '')"


LOAD_CONTACTS_SQL = f"""
WITH c AS (
  SELECT src_file, src_row, company_name, lower({strip_sql('hr_email')}) AS hr_email,
         coalesce(website, '') AS website, coalesce(location, '') AS location, coalesce(industry, '') AS industry,
         coalesce(company_size, '') AS company_size, coalesce(position, '') AS position,
         CASE WHEN isfinite(TRY_CAST(founded_year AS DOUBLE)) AND abs(TRY_CAST(founded_year AS DOUBLE)) < 2147483648
              THEN CAST(trunc(TRY_CAST(founded_year AS DOUBLE)) AS INTEGER) END AS founded_year
  FROM raw_contacts WHERE company_name IS NOT NULL AND hr_email IS NOT NULL),
f AS (
  SELECT *, row_number() OVER (PARTITION BY company_name, hr_email ORDER BY src_file, src_row) AS rn FROM c)
SELECT CAST(row_number() OVER (ORDER BY src_file, src_row) AS BIGINT) AS id, company_name, hr_email, website,
       location, industry, company_size, founded_year, 0 AS email_sent, CAST(NULL AS TIMESTAMP) AS sent_timestamp,
       'pending' AS status, CAST(NULL AS VARCHAR) AS error_message, position
FROM f WHERE rn = 1
"""


# Default of every optional contacts column: (value, type).
COLUMN_DEFAULTS: dict[str, tuple[object, str]] = {
    "hr_email": (None, "string"),
    "website": (None, "string"),
    "location": (None, "string"),
    "industry": (None, "string"),
    "company_size": (None, "string"),
    "founded_year": (None, "int"),
    "email_sent": (0, "int"),
    "sent_timestamp": (None, "timestamp"),
    "status": ("pending", "string"),
    "error_message": (None, "string"),
    "position": (DEFAULT_POSITION, "string"),
}


def conform_contacts(contacts: DataFrame) -> DataFrame:
    """Bring a contacts table to the current schema; idempotent.

    Fails when id or company_name is absent. Absent columns get their defaults and a
    NULL position becomes the default position ('' stays '').
    """
    require_columns(contacts, ["id", "company_name"], "contacts table")
    out = contacts
    for name, (value, kind) in COLUMN_DEFAULTS.items():
        if name not in out.columns:
            out = out.withColumn(name, F.lit(value).cast(kind))
    out = out.withColumn("position", F.coalesce(F.col("position"), F.lit(DEFAULT_POSITION)))
    return out.select(*COMPANY_COLUMNS)


CONFORM_CONTACTS_SQL = """
SELECT id, company_name, hr_email, website, location, industry, company_size, founded_year, email_sent,
       timezone('UTC', sent_timestamp) AS sent_timestamp, status, error_message,
       coalesce(position, 'Software Engineer') AS position
FROM companies
"""


def email_validity(raw: DataFrame) -> DataFrame:
    """Each raw address flagged against the address pattern, untrimmed."""
    return raw.select("src_file", "src_row", "hr_email", is_valid_email("hr_email").alias("is_valid"))


EMAIL_PATTERN_SQL = "'^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\\.[a-zA-Z]{2,}'"

EMAIL_VALIDITY_SQL = f"""
SELECT src_file, src_row, hr_email, regexp_matches(hr_email, {EMAIL_PATTERN_SQL}) AS is_valid FROM raw_contacts
"""


def profile_contacts(raw: DataFrame) -> DataFrame:
    """One-row quality profile of uncleaned contact rows."""
    name, email = F.col("company_name"), F.col("hr_email")
    prof = raw.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(name.isNull()).alias("empty_company_names"),
        F.count_if(email.isNull()).alias("empty_emails"),
        F.count_if(email.isNotNull() & ~F.coalesce(is_valid_email(email), F.lit(False))).alias("invalid_emails"),
        F.count(email).alias("_nonnull"),
        F.count_distinct(email).alias("unique_emails"),
        F.count_if(name.isNotNull() & email.isNotNull()).alias("valid_companies"),
    )
    return prof.select(
        "total_rows", "empty_company_names", "empty_emails", "invalid_emails",
        (F.col("_nonnull") - F.col("unique_emails")).alias("duplicate_emails"),
        "unique_emails", "valid_companies",
        F.when(F.col("total_rows") > 0, F.col("valid_companies").cast("double") / F.col("total_rows") * F.lit(100.0))
        .alias("completion_rate"),
    )


PROFILE_CONTACTS_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count_if(company_name IS NULL) AS BIGINT) AS empty_company_names,
       CAST(count_if(hr_email IS NULL) AS BIGINT) AS empty_emails,
       CAST(count_if(hr_email IS NOT NULL AND NOT regexp_matches(hr_email, {EMAIL_PATTERN_SQL})) AS BIGINT) AS invalid_emails,
       CAST(count(hr_email) - count(DISTINCT hr_email) AS BIGINT) AS duplicate_emails,
       CAST(count(DISTINCT hr_email) AS BIGINT) AS unique_emails,
       CAST(count_if(company_name IS NOT NULL AND hr_email IS NOT NULL) AS BIGINT) AS valid_companies,
       CASE WHEN count(*) > 0 THEN count_if(company_name IS NOT NULL AND hr_email IS NOT NULL)::DOUBLE / count(*) * 100 END
         AS completion_rate
FROM raw_contacts
"""


def pending_contacts(contacts: DataFrame, limit: int = 0) -> DataFrame:
    """Contacts never attempted, in send order (ascending id); ``limit`` 0 means all."""
    rows = contacts.where(F.col("sent_timestamp").isNull()).select(
        "id", "company_name", "hr_email", F.lit(DEFAULT_POSITION).alias("position")
    )
    rows = rows.orderBy("id")
    return rows.limit(limit) if limit and limit > 0 else rows


PENDING_CONTACTS_SQL = """
SELECT id, company_name, hr_email, 'Software Engineer' AS position FROM companies
WHERE sent_timestamp IS NULL ORDER BY id
"""


def dashboard_totals(contacts: DataFrame) -> DataFrame:
    """Attempted, pending and total contacts."""
    ts = F.col("sent_timestamp")
    return contacts.agg(
        F.count_if(ts.isNotNull()).alias("total_sent"),
        F.count_if(ts.isNull()).alias("total_pending"),
        F.count(F.lit(1)).alias("total_companies"),
    )


DASHBOARD_TOTALS_SQL = """
SELECT CAST(count_if(sent_timestamp IS NOT NULL) AS BIGINT) AS total_sent,
       CAST(count_if(sent_timestamp IS NULL) AS BIGINT) AS total_pending,
       CAST(count(*) AS BIGINT) AS total_companies
FROM companies
"""


def sent_today_count(contacts: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """One row, ``sent_today``: contacts stamped on the as-of UTC date, any status."""
    return contacts.where(on_utc_day("sent_timestamp", as_utc(as_of))).agg(F.count(F.lit(1)).alias("sent_today"))


def daily_quota(contacts: DataFrame, as_of: dt.datetime | None = None, daily_limit: int = 500) -> DataFrame:
    """Today's attempts, the allowance left (never below 0) and whether the limit is reached."""
    today = sent_today_count(contacts, as_of)
    return today.select(
        "sent_today",
        F.greatest(F.lit(daily_limit).cast("long") - F.col("sent_today"), F.lit(0).cast("long")).alias("remaining"),
        (F.col("sent_today") >= F.lit(daily_limit)).alias("limit_reached"),
    )


DAILY_QUOTA_SQL = """
WITH t AS (SELECT count_if(CAST(timezone('UTC', sent_timestamp) AS DATE) = DATE '2024-03-31') AS n FROM companies)
SELECT CAST(n AS BIGINT) AS sent_today, CAST(greatest(500 - n, 0) AS BIGINT) AS remaining, n >= 500 AS limit_reached
FROM t
"""


def industry_profile(contacts: DataFrame) -> DataFrame:
    """The industry key that picks each contact's tailored note and role wording."""
    return contacts.select("id", "industry", industry_key("industry").alias("industry_key"))


INDUSTRY_PROFILE_SQL = """
SELECT id, industry,
       CASE WHEN contains(lower(industry), 'technology') THEN 'technology'
            WHEN contains(lower(industry), 'finance') THEN 'finance'
            WHEN contains(lower(industry), 'healthcare') THEN 'healthcare'
            WHEN contains(lower(industry), 'education') THEN 'education'
            WHEN contains(lower(industry), 'retail') THEN 'retail'
            WHEN contains(lower(industry), 'manufacturing') THEN 'manufacturing'
            WHEN contains(lower(industry), 'consulting') THEN 'consulting'
            WHEN contains(lower(industry), 'media') THEN 'media'
            WHEN contains(lower(industry), 'automotive') THEN 'automotive'
            WHEN contains(lower(industry), 'energy') THEN 'energy'
            ELSE 'default' END AS industry_key
FROM companies
"""

# Tailored wording per industry key, in our own words: (note, role the sender is after).
INDUSTRY_WORDING = {
    "technology": ("your engineering work", "software development"),
    "finance": ("your work in financial services", "financial technology"),
    "healthcare": ("your work in health care", "health technology"),
    "education": ("your work in education", "learning platforms"),
    "retail": ("your retail operations", "commerce systems"),
    "manufacturing": ("your manufacturing operations", "industrial software"),
    "consulting": ("your consulting practice", "client solutions"),
    "media": ("your media work", "content platforms"),
    "automotive": ("your automotive work", "vehicle software"),
    "energy": ("your work in energy", "energy systems"),
    "default": ("your organisation", "software engineering"),
}


def industry_wording(key: Column) -> tuple[Column, Column]:
    """Note and role wording for an industry key column."""
    notes = F.create_map(*[x for k, (n, _) in INDUSTRY_WORDING.items() for x in (F.lit(k), F.lit(n))])
    roles = F.create_map(*[x for k, (_, r) in INDUSTRY_WORDING.items() for x in (F.lit(k), F.lit(r))])
    return F.try_element_at(notes, key), F.try_element_at(roles, key)


# Contact id the bulk repair marks through when no target is given: the resume
# position saved by the last recorded sending run.
DEFAULT_REPAIR_TARGET_ID = 1378


def mark_sent_through(contacts: DataFrame, target_id: int = DEFAULT_REPAIR_TARGET_ID, as_of: dt.datetime | None = None) -> DataFrame:
    """Bulk-mark contacts up to ``target_id`` as sent, as the repair tool does.

    A row changes when id <= target_id, email_sent = 0 and it is not stamped today.
    The error text is kept, so an earlier failure becomes 'sent' with its error: that
    is what the repair tool does, because a normal send never sets email_sent.
    """
    as_of = as_utc(as_of)
    change = (
        (F.col("id") <= F.lit(target_id))
        & (F.col("email_sent") == 0)
        & ~F.coalesce(on_utc_day("sent_timestamp", as_of), F.lit(False))
    )
    change = F.coalesce(change, F.lit(False))
    return contacts.select(
        *[
            F.when(change, F.lit(1)).otherwise(F.col(c)).alias(c) if c == "email_sent"
            else F.when(change, F.lit(as_of)).otherwise(F.col(c)).alias(c) if c == "sent_timestamp"
            else F.when(change, F.lit("sent")).otherwise(F.col(c)).alias(c) if c == "status"
            else F.col(c)
            for c in COMPANY_COLUMNS
        ]
    )


def mark_sent_through_sql(target_id: int = DEFAULT_REPAIR_TARGET_ID) -> str:
    return f"""
WITH c AS (SELECT *, coalesce(id <= {target_id} AND email_sent = 0
                  AND NOT coalesce(CAST(timezone('UTC', sent_timestamp) AS DATE) = DATE '2024-03-31', false), false) AS chg
           FROM companies)
SELECT id, company_name, hr_email, website, location, industry, company_size, founded_year,
       CASE WHEN chg THEN 1 ELSE email_sent END AS email_sent,
       CASE WHEN chg THEN TIMESTAMP '2024-03-31 23:59:59' ELSE timezone('UTC', sent_timestamp) END AS sent_timestamp,
       CASE WHEN chg THEN 'sent' ELSE status END AS status, error_message, position
FROM c
"""


def sent_summary(contacts: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Successful sends all-time and today, the last one, and all-time failures."""
    sent = F.col("status") == "sent"
    today = on_utc_day("sent_timestamp", as_utc(as_of))
    return contacts.agg(
        F.count_if(sent).alias("total_sent"),
        F.count_if(sent & today).alias("sent_today"),
        F.max(F.when(sent, F.col("sent_timestamp"))).alias("last_sent"),
        F.count_if(F.col("status") == "failed").alias("failed_count"),
    )


SENT_SUMMARY_SQL = """
SELECT CAST(count_if(status = 'sent') AS BIGINT) AS total_sent,
       CAST(count_if(status = 'sent' AND CAST(timezone('UTC', sent_timestamp) AS DATE) = DATE '2024-03-31') AS BIGINT) AS sent_today,
       timezone('UTC', max(CASE WHEN status = 'sent' THEN sent_timestamp END)) AS last_sent,
       CAST(count_if(status = 'failed') AS BIGINT) AS failed_count
FROM companies
"""


def attempted_report(contacts: DataFrame) -> DataFrame:
    """Every attempted contact, newest first."""
    return (
        contacts.where(F.col("sent_timestamp").isNotNull())
        .select("id", "company_name", "hr_email", F.col("sent_timestamp").alias("sent_at"), "status", "error_message")
        .orderBy(F.col("sent_at").desc(), F.col("id").asc())
    )


ATTEMPTED_REPORT_SQL = """
SELECT id, company_name, hr_email, timezone('UTC', sent_timestamp) AS sent_at, status, error_message
FROM companies WHERE sent_timestamp IS NOT NULL ORDER BY sent_at DESC, id
"""


def sent_report(contacts: DataFrame, date: dt.date | None = None) -> DataFrame:
    """Successfully sent contacts, optionally on one UTC date, newest first."""
    rows = contacts.where(F.col("status") == "sent")
    if date is not None:
        rows = rows.where(on_utc_day("sent_timestamp", date))
    return rows.select("id", "company_name", "hr_email", "sent_timestamp", "status", "error_message").orderBy(
        F.col("sent_timestamp").desc_nulls_last(), F.col("id").asc()
    )


SENT_REPORT_SQL = """
SELECT id, company_name, hr_email, timezone('UTC', sent_timestamp) AS sent_timestamp, status, error_message
FROM companies WHERE status = 'sent' ORDER BY sent_timestamp DESC NULLS LAST, id
"""


def daily_series(contacts: DataFrame, as_of: dt.datetime | None = None, days: int = 10) -> DataFrame:
    """Attempts per UTC date for the ``days`` dates ending on the as-of date, zero-filled."""
    spark = contacts.sparkSession
    end = day_start(as_utc(as_of))
    start = end - dt.timedelta(days=days - 1)
    window_rows = contacts.where(
        (F.col("sent_timestamp") >= F.lit(start)) & (F.col("sent_timestamp") < F.lit(end + dt.timedelta(days=1)))
    )
    counts = window_rows.groupBy(utc_date("sent_timestamp").alias("date")).agg(F.count(F.lit(1)).alias("n"))
    dates = spark.range(days).select(F.date_add(F.lit(start.date()), F.col("id").cast("int")).alias("date"))
    return (
        dates.join(F.broadcast(counts), "date", "left")
        .select("date", F.coalesce("n", F.lit(0).cast("long")).alias("count"))
        .orderBy("date")
    )


DAILY_SERIES_SQL = """
WITH d AS (SELECT CAST(DATE '2024-03-22' + CAST(i AS INTEGER) AS DATE) AS date FROM range(10) t(i)),
n AS (SELECT CAST(timezone('UTC', sent_timestamp) AS DATE) AS date, count(*) AS n FROM companies
      WHERE sent_timestamp IS NOT NULL GROUP BY 1)
SELECT d.date, CAST(coalesce(n.n, 0) AS BIGINT) AS count FROM d LEFT JOIN n USING (date) ORDER BY d.date
"""


def consistency_check(contacts: DataFrame, ledger: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Headline counts of contacts and ledger and whether they agree (counts only)."""
    as_of = as_utc(as_of)
    ts = F.col("sent_timestamp")
    c = contacts.agg(
        F.count(F.lit(1)).alias("total_companies"),
        F.count_if(ts.isNotNull()).alias("sent_companies"),
        F.count_if(ts.isNull()).alias("pending_companies"),
        F.count_if(on_utc_day(ts, as_of)).alias("sent_today"),
        F.count_if(F.col("status") == "failed").alias("failed_emails"),
    )
    t = ledger.agg(
        F.count(F.lit(1)).alias("tracking_records"),
        F.count_if(on_utc_day("sent_date", as_of)).alias("tracking_today"),
    )
    return c.crossJoin(t).select(
        "*",
        (F.col("sent_companies") == F.col("tracking_records")).alias("companies_tracking_match"),
        (F.col("sent_today") == F.col("tracking_today")).alias("today_match"),
    )


CONSISTENCY_CHECK_SQL = """
WITH c AS (
  SELECT CAST(count(*) AS BIGINT) AS total_companies,
         CAST(count_if(sent_timestamp IS NOT NULL) AS BIGINT) AS sent_companies,
         CAST(count_if(sent_timestamp IS NULL) AS BIGINT) AS pending_companies,
         CAST(count_if(CAST(timezone('UTC', sent_timestamp) AS DATE) = DATE '2024-03-31') AS BIGINT) AS sent_today,
         CAST(count_if(status = 'failed') AS BIGINT) AS failed_emails FROM companies),
t AS (
  SELECT CAST(count(*) AS BIGINT) AS tracking_records,
         CAST(count_if(CAST(timezone('UTC', sent_date) AS DATE) = DATE '2024-03-31') AS BIGINT) AS tracking_today
  FROM ledger)
SELECT *, sent_companies = tracking_records AS companies_tracking_match, sent_today = tracking_today AS today_match
FROM c, t
"""


MARK_SENT_THROUGH_SQL = mark_sent_through_sql()


def check_names(names: DataFrame, contacts: DataFrame) -> DataFrame:
    """Typed-in company names against the contacts: exact and close matches, and repeats.

    ``company_id`` is the lowest id among exact matches. A close match is equal only once outer
    white space and case are ignored. Every entry keeps its row; NULL matches nothing.
    """
    exact = contacts.groupBy(F.col("company_name").alias("name")).agg(F.count(F.lit(1)).alias("matches"), F.min("id").alias("company_id"))
    close = exact.groupBy(normalize_key("name").alias("name_key")).agg(F.sum("matches").alias("alike"))
    entries = names.groupBy("name").agg(F.min("pos").alias("first_pos")).where("name is not null")
    found = entries.join(exact, "name", "left").withColumn("name_key", normalize_key("name")).join(close, "name_key", "left")
    matches = F.coalesce("matches", F.lit(0))
    return names.join(found, "name", "left").select(
        "pos", "name", matches.alias("matches"), "company_id", (F.coalesce("alike", F.lit(0)) - matches).alias("close_matches"),
        F.coalesce("first_pos", "pos").alias("first_pos"))


CHECK_NAMES_SQL = f"""
WITH c AS (SELECT id, company_name, lower({strip_sql('company_name')}) AS k FROM companies),
n AS (SELECT pos, name, lower({strip_sql('name')}) AS k FROM names_to_mark),
e AS (SELECT company_name, count(*) AS matches, min(id) AS company_id FROM c GROUP BY 1),
l AS (SELECT k, count(*) AS alike FROM c GROUP BY 1)
SELECT pos, name, coalesce(matches, 0) AS matches, company_id, CAST(coalesce(alike, 0) - coalesce(matches, 0) AS BIGINT) AS close_matches,
       CASE WHEN name IS NULL THEN pos ELSE min(pos) OVER (PARTITION BY name) END AS first_pos
FROM n LEFT JOIN e ON name = company_name LEFT JOIN l USING (k)
"""


def known_rows(raw: DataFrame, contacts: DataFrame) -> DataFrame:
    """Sheet rows whose name and address belong to a contact already."""
    def keys() -> list:
        return [normalize_key("company_name").alias("name_key"), normalize_key("hr_email").alias("address_key")]

    return raw.select("*", *keys()).join(contacts.select(*keys()).distinct(), ["name_key", "address_key"], "left_semi").drop("name_key", "address_key")


def new_contacts(raw: DataFrame, contacts: DataFrame) -> DataFrame:
    """Cleaned sheet rows of contacts not known yet, numbered after the largest known id.

    Name and address decide, whatever their case and outer white space; of new rows that are
    the same, the first in sheet order counts.
    """
    keys = [normalize_key("company_name").alias("name_key"), normalize_key("hr_email").alias("address_key")]
    cleaned = load_contacts(raw)
    fresh = cleaned.select("*", *keys).join(contacts.select(*keys), ["name_key", "address_key"], "left_anti")
    firsts = fresh.groupBy("name_key", "address_key").agg(F.min_by(F.struct(*cleaned.columns), "id").alias("first")).select("first.*")
    numbered = assign_dense_ids(firsts.withColumnRenamed("id", "sheet_order"), ["sheet_order"], base=contacts.agg(F.max("id")))
    return numbered.select(cleaned.columns)
