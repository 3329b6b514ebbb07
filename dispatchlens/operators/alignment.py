"""Contacts and ledger brought to the latest known attempt where they disagree."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispatchlens.operators.ordering import assign_dense_ids
from dispatchlens.schemas import ATTEMPT_COLUMNS, COMPANY_COLUMNS


def disagreements(contacts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Contacts whose record and ledger rows aren't all their latest attempt, with that attempt.

    The latest attempt has the greatest time; of equal ones the contact's own record counts, then
    the greatest ledger id. The ledger is reduced to one row per contact before the join: all its
    rows agree if the least and the greatest (time, status, error) are the same.
    """
    values = F.struct(F.col("sent_date").alias("sent_at"), "status", "error_message")
    rows = ledger.where(F.col("company_id").isNotNull()).groupBy("company_id").agg(
        F.max(F.struct("sent_date", "id", "status", "error_message")).alias("newest"), F.min(values).alias("least"), F.max(values).alias("greatest"))
    own = F.struct(F.col("sent_timestamp").alias("sent_at"), "status", "error_message")
    both = contacts.select(F.col("id").alias("company_id"), own.alias("own")).join(rows, "company_id", "left")
    newer = F.col("newest.sent_date").isNotNull() & (F.col("own.sent_at").isNull() | (F.col("newest.sent_date") > F.col("own.sent_at")))
    listed = F.struct(F.col("newest.sent_date").alias("sent_at"), F.col("newest.status").alias("status"), F.col("newest.error_message").alias("error_message"))
    latest = both.withColumn("latest", F.when(newer, listed).otherwise(F.col("own"))).where(F.col("latest.sent_at").isNotNull())
    agree = F.col("greatest").isNotNull() & F.col("own").eqNullSafe(F.col("latest")) & F.col("least").eqNullSafe(F.col("latest")) & F.col("greatest").eqNullSafe(F.col("latest"))
    issue = F.when(F.col("greatest").isNull(), "not_in_ledger").when(F.col("own.sent_at").isNull(), "not_in_contacts").otherwise("differs")
    return latest.where(~agree).select("company_id", issue.alias("issue"), "latest.*")


def _replaced(table: DataFrame, key: str, found: DataFrame, columns: list[str], time: str) -> DataFrame:
    """The table with the latest attempt's time, status and error where ``found`` has its contact."""
    new = found.select(F.col("company_id").alias(key), F.struct(F.col("sent_at").alias(time), "status", "error_message").alias("latest"))
    return table.join(new, key, "left").select(
        *(F.when(F.col("latest").isNotNull(), F.col("latest")[c]).otherwise(F.col(c)).alias(c) if c in (time, "status", "error_message") else F.col(c) for c in columns))


def aligned_contacts(contacts: DataFrame, found: DataFrame) -> DataFrame:
    """The next contacts table."""
    return _replaced(contacts, "id", found, COMPANY_COLUMNS, "sent_timestamp")


def aligned_ledger(contacts: DataFrame, ledger: DataFrame, found: DataFrame) -> DataFrame:
    """The next ledger: rows take the latest attempt, and contacts without a row get one."""
    people = contacts.select(F.col("id").alias("company_id"), "company_name", "hr_email")
    missing = found.where("issue = 'not_in_ledger'").join(people, "company_id")
    added = assign_dense_ids(missing, ["company_id"], "id", ledger.agg(F.max("id").alias("base"))).select(
        "id", F.lit(None).cast("long").alias("campaign_id"), "company_id", "company_name", "hr_email", F.lit(None).cast("string").alias("template_used"),
        F.col("sent_at").alias("sent_date"), "status", "error_message", F.lit(False).alias("is_followup"))
    return _replaced(ledger, "company_id", found, ATTEMPT_COLUMNS, "sent_date").unionByName(added)


ALIGN_DATABASES_SQL = """
WITH all_attempts AS (
  SELECT id AS company_id, 1 AS own, 0 AS ledger_id, timezone('UTC', sent_timestamp) AS moment, status, error_message FROM companies
  UNION ALL SELECT company_id, 0, l.id, timezone('UTC', sent_date), l.status, l.error_message FROM ledger l JOIN companies c ON c.id = company_id),
latest AS (SELECT * FROM all_attempts WHERE moment IS NOT NULL QUALIFY row_number() OVER (PARTITION BY company_id ORDER BY moment DESC, own DESC, ledger_id DESC) = 1),
judged AS (SELECT l.company_id, l.moment AS sent_at, l.status, l.error_message, count(*) FILTER (WHERE a.own = 0) AS ledger_rows, count(*) FILTER (WHERE a.own = 1 AND a.moment IS NULL) AS untouched,
                  count(*) FILTER (WHERE a.moment IS DISTINCT FROM l.moment OR a.status IS DISTINCT FROM l.status OR a.error_message IS DISTINCT FROM l.error_message) AS different
           FROM latest l JOIN all_attempts a USING (company_id) GROUP BY ALL)
SELECT company_id, CASE WHEN ledger_rows = 0 THEN 'not_in_ledger' WHEN untouched > 0 THEN 'not_in_contacts' ELSE 'differs' END AS issue, sent_at, status, error_message
FROM judged WHERE ledger_rows = 0 OR different > 0
"""
