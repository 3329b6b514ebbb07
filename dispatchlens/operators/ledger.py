"""Applying delivery outcomes to the contacts table and the per-contact ledger.

Each operator takes a table of changes and returns the next version of a table
(or the rows to append); writing that version is the caller's job (see ``jobs``).
The deciding outcome of a contact is its non-exhausted outcome with the greatest
seq; quota-exhaustion outcomes never change anything.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispatchlens.functions.outcomes import attempt_error, attempt_status, is_exhausted
from dispatchlens.functions.text import normalize_key
from dispatchlens.functions.time import as_utc, utc_text
from dispatchlens.operators.ordering import assign_dense_ids
from dispatchlens.operators.outcomes import EXHAUSTED_SQL, deciding_outcomes, processed_outcomes
from dispatchlens.schemas import ATTEMPT_COLUMNS, COMPANY_COLUMNS


def apply_decisions_to_contacts(contacts: DataFrame, decisions: DataFrame) -> DataFrame:
    """Contacts with each deciding outcome applied (time, status, error; success clears the error)."""
    d = decisions.select(F.col("company_id").alias("id"), F.col("ts").alias("_ts"), F.col("success").alias("_ok"),
                         F.lit(True).alias("_hit"))
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    joined = contacts.join(d, "id", "left")
    return joined.select(
        *[
            F.when(hit, F.col("_ts")).otherwise(F.col(c)).alias(c) if c == "sent_timestamp"
            else F.when(hit, attempt_status("_ok")).otherwise(F.col(c)).alias(c) if c == "status"
            else F.when(hit, attempt_error("_ok")).otherwise(F.col(c)).alias(c) if c == "error_message"
            else F.col(c)
            for c in COMPANY_COLUMNS
        ]
    )


def record_outcomes(contacts: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The next contacts table after applying delivery outcomes."""
    return apply_decisions_to_contacts(contacts, deciding_outcomes(outcomes))


DECIDING_SQL = f"""
d AS (SELECT company_id, arg_max(timezone('UTC', ts), seq) AS dts, arg_max(success, seq) AS ok
      FROM (SELECT DISTINCT seq, ts, company_id, success FROM outcomes WHERE NOT {EXHAUSTED_SQL}) GROUP BY company_id)
"""

RECORD_OUTCOMES_SQL = f"""
WITH {DECIDING_SQL}
SELECT c.id, c.company_name, c.hr_email, c.website, c.location, c.industry, c.company_size, c.founded_year,
       c.email_sent,
       CASE WHEN d.company_id IS NOT NULL THEN d.dts ELSE timezone('UTC', c.sent_timestamp) END AS sent_timestamp,
       CASE WHEN d.company_id IS NOT NULL THEN (CASE WHEN d.ok THEN 'sent' ELSE 'failed' END) ELSE c.status END AS status,
       CASE WHEN d.company_id IS NOT NULL THEN (CASE WHEN d.ok THEN NULL ELSE 'Failed' END) ELSE c.error_message END
         AS error_message,
       c.position
FROM companies c LEFT JOIN d ON d.company_id = c.id
"""


def known_decisions(decisions: DataFrame, contacts: DataFrame) -> DataFrame:
    """Deciding outcomes of contacts that exist, with the contact's name and address."""
    return decisions.join(
        contacts.select(F.col("id").alias("company_id"), F.col("company_name").alias("_name"),
                        F.col("hr_email").alias("_email")),
        "company_id", "inner",
    ).select("company_id", "_name", "_email", F.col("ts").alias("_ts"), F.col("success").alias("_ok"))


def ledger_updates(ledger: DataFrame, known: DataFrame) -> DataFrame:
    """Every ledger row of a decided contact updated; other rows unchanged."""
    updated = ledger.join(known.withColumn("_hit", F.lit(True)), "company_id", "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    new_values = {
        "company_name": F.col("_name"),
        "hr_email": F.col("_email"),
        "sent_date": F.col("_ts"),
        "status": attempt_status("_ok"),
        "error_message": attempt_error("_ok"),
    }
    return updated.select(
        *[F.when(hit, new_values[c]).otherwise(F.col(c)).alias(c) if c in new_values else F.col(c)
          for c in ATTEMPT_COLUMNS]
    )


def ledger_inserts(fresh: DataFrame, base: DataFrame) -> DataFrame:
    """New ledger rows for decided contacts without one, numbered after ``base`` by company_id."""
    return assign_dense_ids(fresh, ["company_id"], "id", base).select(
        "id",
        F.lit(None).cast("long").alias("campaign_id"),
        "company_id",
        F.col("_name").alias("company_name"),
        F.col("_email").alias("hr_email"),
        F.lit(None).cast("string").alias("template_used"),
        F.col("_ts").alias("sent_date"),
        attempt_status("_ok").alias("status"),
        attempt_error("_ok").alias("error_message"),
        F.lit(False).alias("is_followup"),
    )


def apply_decisions_to_ledger(ledger: DataFrame, decisions: DataFrame, contacts: DataFrame) -> DataFrame:
    """The next ledger: every row of a decided contact updated, unseen contacts inserted."""
    known = known_decisions(decisions, contacts)
    fresh = known.join(ledger.select("company_id").where(F.col("company_id").isNotNull()).distinct(),
                       "company_id", "left_anti")
    base = ledger.agg(F.max("id").alias("base"))
    return ledger_updates(ledger, known).unionByName(ledger_inserts(fresh, base))


def upsert_ledger(ledger: DataFrame, outcomes: DataFrame, contacts: DataFrame) -> DataFrame:
    """Merge delivery outcomes into the per-contact ledger."""
    return apply_decisions_to_ledger(ledger, deciding_outcomes(outcomes), contacts)


UPSERT_LEDGER_SQL = f"""
WITH {DECIDING_SQL},
k AS (SELECT d.*, c.company_name AS nm, c.hr_email AS em FROM d JOIN companies c ON c.id = d.company_id),
upd AS (
  SELECT l.id, l.campaign_id, l.company_id,
         CASE WHEN k.company_id IS NOT NULL THEN k.nm ELSE l.company_name END AS company_name,
         CASE WHEN k.company_id IS NOT NULL THEN k.em ELSE l.hr_email END AS hr_email,
         l.template_used,
         CASE WHEN k.company_id IS NOT NULL THEN k.dts ELSE timezone('UTC', l.sent_date) END AS sent_date,
         CASE WHEN k.company_id IS NOT NULL THEN (CASE WHEN k.ok THEN 'sent' ELSE 'failed' END) ELSE l.status END AS status,
         CASE WHEN k.company_id IS NOT NULL THEN (CASE WHEN k.ok THEN NULL ELSE 'Failed' END) ELSE l.error_message END
           AS error_message,
         l.is_followup
  FROM ledger l LEFT JOIN k ON k.company_id = l.company_id),
ins AS (
  SELECT (SELECT coalesce(max(id), 0) FROM ledger) + row_number() OVER (ORDER BY k.company_id) AS id,
         CAST(NULL AS BIGINT) AS campaign_id, k.company_id, k.nm AS company_name, k.em AS hr_email,
         CAST(NULL AS VARCHAR) AS template_used, k.dts AS sent_date,
         CASE WHEN k.ok THEN 'sent' ELSE 'failed' END AS status,
         CASE WHEN k.ok THEN NULL ELSE 'Failed' END AS error_message, false AS is_followup
  FROM k WHERE k.company_id NOT IN (SELECT company_id FROM ledger WHERE company_id IS NOT NULL))
SELECT * FROM upd UNION ALL SELECT * FROM ins
"""


def send_log_rows(outcomes: DataFrame, contacts: DataFrame) -> DataFrame:
    """Send-log lines for processed outcomes of known contacts, keyed by seq."""
    rows = processed_outcomes(outcomes).join(
        contacts.select(F.col("id").alias("company_id"), "hr_email", "company_name"), "company_id", "inner"
    )
    return rows.select(
        "seq", "sender_email",
        F.col("hr_email").alias("recipient_email"),
        utc_text("ts").alias("date_sent"),
        F.when(F.col("success"), F.lit("success")).otherwise(F.lit("failed")).alias("status"),
        "company_name",
    )


APPEND_SEND_LOG_SQL = f"""
WITH o AS (SELECT DISTINCT seq, ts, company_id, sender_email, success FROM outcomes WHERE NOT {EXHAUSTED_SQL})
SELECT o.seq, o.sender_email, c.hr_email AS recipient_email,
       strftime(timezone('UTC', o.ts), '%Y-%m-%d %H:%M:%S') AS date_sent,
       CASE WHEN o.success THEN 'success' ELSE 'failed' END AS status, c.company_name
FROM o JOIN companies c ON c.id = o.company_id
"""


def verify_batch(outcomes: DataFrame, contacts: DataFrame, ledger: DataFrame) -> DataFrame:
    """For each processed contact: its status and time, its ledger rows, and whether they agree."""
    ids = outcomes.where(~is_exhausted()).select(F.col("company_id").alias("id")).distinct()
    processed = contacts.join(ids, "id", "left_semi").select(
        F.col("id").alias("company_id"), F.col("status").alias("contact_status"),
        F.col("sent_timestamp").alias("contact_ts"),
    )
    rows = ledger.join(processed, "company_id", "inner")
    agree = F.col("status").eqNullSafe(F.col("contact_status")) & F.col("sent_date").eqNullSafe(F.col("contact_ts"))
    per_id = rows.groupBy("company_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.count_if(~agree).alias("_bad")
    )
    out = processed.join(per_id, "company_id", "left")
    n = F.coalesce(F.col("_rows"), F.lit(0).cast("long"))
    return out.select(
        "company_id", "contact_status", "contact_ts", n.alias("ledger_rows"),
        ((n >= 1) & (F.coalesce(F.col("_bad"), F.lit(0)) == 0)).alias("match"),
    )


VERIFY_BATCH_SQL = f"""
WITH ids AS (SELECT DISTINCT company_id FROM outcomes WHERE NOT {EXHAUSTED_SQL}),
p AS (SELECT c.id AS company_id, c.status AS contact_status, timezone('UTC', c.sent_timestamp) AS contact_ts
      FROM companies c WHERE c.id IN (SELECT company_id FROM ids)),
r AS (SELECT p.company_id, count(*) AS n,
             count_if(NOT (l.status IS NOT DISTINCT FROM p.contact_status
                           AND timezone('UTC', l.sent_date) IS NOT DISTINCT FROM p.contact_ts)) AS bad
      FROM ledger l JOIN p ON l.company_id = p.company_id GROUP BY p.company_id)
SELECT p.company_id, p.contact_status, p.contact_ts, CAST(coalesce(r.n, 0) AS BIGINT) AS ledger_rows,
       coalesce(r.n, 0) >= 1 AND coalesce(r.bad, 0) = 0 AS match
FROM p LEFT JOIN r ON r.company_id = p.company_id
"""


def sync_candidates(contacts: DataFrame, min_id: int = 0) -> DataFrame:
    return contacts.where(F.col("sent_timestamp").isNotNull() & (F.col("id") >= F.lit(min_id)))


def missing_from_ledger(contacts: DataFrame, ledger: DataFrame, min_id: int = 0) -> DataFrame:
    """Attempted contacts (id >= min_id) with no ledger row on normalized name and address.

    The ledger side is reduced to its distinct keys first, so a repeated key adds no
    join skew; a NULL key on either side never matches.
    """
    keys = ledger.select(normalize_key("company_name").alias("_kn"), normalize_key("hr_email").alias("_ke")).where(
        F.col("_kn").isNotNull() & F.col("_ke").isNotNull()
    ).distinct()
    cand = sync_candidates(contacts, min_id).withColumn("_kn", normalize_key("company_name")).withColumn(
        "_ke", normalize_key("hr_email")
    )
    return cand.join(keys, ["_kn", "_ke"], "left_anti").drop("_kn", "_ke")


def sync_missing_ledger(contacts: DataFrame, ledger: DataFrame, min_id: int = 0) -> DataFrame:
    """New ledger rows for attempted contacts missing from it, with their original outcome."""
    missing = missing_from_ledger(contacts, ledger, min_id).select(
        F.col("id").alias("company_id"), "company_name", "hr_email", "sent_timestamp", "status", "error_message"
    )
    base = ledger.agg(F.max("id").alias("base"))
    return assign_dense_ids(missing, ["company_id"], "id", base).select(
        "id", F.lit(None).cast("long").alias("campaign_id"), "company_id", "company_name", "hr_email",
        F.lit(None).cast("string").alias("template_used"), F.col("sent_timestamp").alias("sent_date"),
        "status", "error_message", F.lit(False).alias("is_followup"),
    )


def _norm_sql(x: str) -> str:
    from dispatchlens.operators.contacts import strip_sql

    return f"lower({strip_sql(x)})"


SYNC_MISSING_CTE = f"""
lk AS (SELECT DISTINCT {_norm_sql('company_name')} AS kn, {_norm_sql('hr_email')} AS ke FROM ledger
       WHERE company_name IS NOT NULL AND hr_email IS NOT NULL),
cand AS (SELECT *, {_norm_sql('company_name')} AS kn, {_norm_sql('hr_email')} AS ke FROM companies
         WHERE sent_timestamp IS NOT NULL AND id >= 0),
miss AS (SELECT * FROM cand WHERE NOT EXISTS (SELECT 1 FROM lk WHERE lk.kn = cand.kn AND lk.ke = cand.ke))
"""

SYNC_MISSING_LEDGER_SQL = f"""
WITH {SYNC_MISSING_CTE}
SELECT (SELECT coalesce(max(id), 0) FROM ledger) + row_number() OVER (ORDER BY id) AS id,
       CAST(NULL AS BIGINT) AS campaign_id, id AS company_id, company_name, hr_email,
       CAST(NULL AS VARCHAR) AS template_used, timezone('UTC', sent_timestamp) AS sent_date, status, error_message,
       false AS is_followup
FROM miss
"""


def sync_summary(contacts: DataFrame, ledger: DataFrame, min_id: int = 0) -> DataFrame:
    """Processed, added and skipped counts of a ledger sync, and whether counts then agree."""
    processed = sync_candidates(contacts, min_id).agg(F.count(F.lit(1)).alias("processed"))
    added = missing_from_ledger(contacts, ledger, min_id).agg(F.count(F.lit(1)).alias("added"))
    attempted = contacts.agg(F.count_if(F.col("sent_timestamp").isNotNull()).alias("companies_count"))
    tracked = ledger.agg(F.count(F.lit(1)).alias("_ledger"))
    return (
        processed.crossJoin(added).crossJoin(attempted).crossJoin(tracked)
        .select(
            "processed", "added", (F.col("processed") - F.col("added")).alias("skipped"), "companies_count",
            (F.col("_ledger") + F.col("added")).alias("tracking_count"),
        )
        .withColumn("synchronized", F.col("companies_count") == F.col("tracking_count"))
    )


SYNC_SUMMARY_SQL = f"""
WITH {SYNC_MISSING_CTE}
SELECT CAST((SELECT count(*) FROM cand) AS BIGINT) AS processed, CAST((SELECT count(*) FROM miss) AS BIGINT) AS added,
       CAST((SELECT count(*) FROM cand) - (SELECT count(*) FROM miss) AS BIGINT) AS skipped,
       CAST((SELECT count(*) FROM companies WHERE sent_timestamp IS NOT NULL) AS BIGINT) AS companies_count,
       CAST((SELECT count(*) FROM ledger) + (SELECT count(*) FROM miss) AS BIGINT) AS tracking_count,
       (SELECT count(*) FROM companies WHERE sent_timestamp IS NOT NULL)
         = (SELECT count(*) FROM ledger) + (SELECT count(*) FROM miss) AS synchronized
"""


def mark_sent_by_name(contacts: DataFrame, ledger: DataFrame, names: list[str] | DataFrame | None = None,
                      as_of: dt.datetime | None = None) -> DataFrame:
    """New 'success' ledger rows for listed company names, by exact name and lowest id.

    ``names`` is a list (its order is the entry order) or a DataFrame with columns
    ``pos`` and ``name``. Unknown names are skipped; a repeated name adds a row each time.
    """
    spark = contacts.sparkSession
    as_of = as_utc(as_of)
    if names is None or isinstance(names, list):
        entries = spark.createDataFrame([(i, n) for i, n in enumerate(names or [])], "pos LONG, name STRING")
    else:
        entries = names.select(F.col("pos").cast("long"), F.col("name").cast("string"))
    first = contacts.join(entries.select("name").distinct(), contacts["company_name"] == F.col("name"), "left_semi")
    first = first.groupBy("company_name").agg(
        F.min_by(F.struct("id", "hr_email"), "id").alias("_c")
    ).select(F.col("company_name").alias("name"), F.col("_c.id").alias("company_id"), F.col("_c.hr_email").alias("hr_email"))
    found = entries.join(first, "name", "inner")
    base = ledger.agg(F.max("id").alias("base"))
    return assign_dense_ids(found, ["pos"], "id", base).select(
        "id", F.lit(None).cast("long").alias("campaign_id"), "company_id", F.col("name").alias("company_name"),
        "hr_email", F.lit(None).cast("string").alias("template_used"), F.lit(as_of).alias("sent_date"),
        F.lit("success").alias("status"), F.lit(None).cast("string").alias("error_message"),
        F.lit(False).alias("is_followup"),
    )


MARK_SENT_BY_NAME_SQL = """
WITH c AS (SELECT company_name, min(id) AS company_id FROM companies GROUP BY company_name),
f AS (SELECT n.pos, c.company_id, c.company_name, k.hr_email
      FROM names_to_mark n JOIN c ON n.name = c.company_name JOIN companies k ON k.id = c.company_id)
SELECT (SELECT coalesce(max(id), 0) FROM ledger) + row_number() OVER (ORDER BY pos) AS id, CAST(NULL AS BIGINT) AS campaign_id,
       company_id, company_name, hr_email, CAST(NULL AS VARCHAR) AS template_used, TIMESTAMP '2024-03-31 23:59:59' AS sent_date,
       'success' AS status, CAST(NULL AS VARCHAR) AS error_message, false AS is_followup
FROM f
"""
