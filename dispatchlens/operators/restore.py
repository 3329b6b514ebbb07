"""Send state restored from the send log after the contacts were loaded afresh."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispatchlens.functions.text import normalize_key
from dispatchlens.operators.contacts import strip_sql
from dispatchlens.operators.sendlog import ingest_send_log, send_log_rejects


def _keys(name: str, address: str) -> dict:
    return {"name_key": normalize_key(name), "address_key": normalize_key(address)}


def restored_contacts(contacts: DataFrame, send_log: DataFrame) -> DataFrame:
    """The contacts table in which everyone who was never attempted takes over the latest log line, if any.

    A line belongs to the contacts of the same name and address, whatever their case and outer
    white space. The log is reduced to one line per name and address before the join.
    """
    lines = ingest_send_log(send_log).withColumns(_keys("company_name", "recipient_email"))
    latest = lines.groupBy("name_key", "address_key").agg(F.max(F.struct("date_sent", "line_no", F.coalesce(F.lower("status") == "success", F.lit(False)).alias("ok"))).alias("line"))
    found = contacts.withColumns(_keys("company_name", "hr_email")).join(latest, ["name_key", "address_key"], "left")
    new = {"sent_timestamp": F.col("line.date_sent"), "status": F.when(F.col("line.ok"), "sent").otherwise("failed"), "error_message": F.when(~F.col("line.ok"), "Failed")}
    take = F.col("sent_timestamp").isNull() & F.col("line").isNotNull()
    return found.select(*(F.when(take, new[c]).otherwise(F.col(c)).alias(c) if c in new else F.col(c) for c in contacts.columns))


def unused_lines(contacts: DataFrame, send_log: DataFrame) -> DataFrame:
    """Log lines that say nothing about any contact: line_no, date_sent and the reason."""
    lines = send_log.withColumns(_keys("company_name", "recipient_email"))
    known = contacts.select(*(c.alias(k) for k, c in _keys("company_name", "hr_email").items())).distinct()
    invalid = send_log_rejects(send_log)
    strangers = lines.join(known, ["name_key", "address_key"], "left_anti").select("line_no", "date_sent", F.lit("no matching contact").alias("reason"))
    return invalid.unionByName(strangers.join(invalid.select("line_no"), "line_no", "left_anti"))


def _key_sql(column: str) -> str:
    return f"lower({strip_sql(column)})"


RESTORE_FROM_SEND_LOG_SQL = f"""
WITH l AS (SELECT {_key_sql('company_name')} AS nk, {_key_sql('recipient_email')} AS ak, line_no, lower(status) = 'success' AS ok, try_strptime(date_sent, '%Y-%m-%d %H:%M:%S') AS sent FROM send_log
           WHERE regexp_full_match(date_sent, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') AND try_strptime(date_sent, '%Y-%m-%d %H:%M:%S') IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY nk, ak ORDER BY sent DESC, line_no DESC) = 1),
c AS (SELECT c.*, l.sent, coalesce(l.ok, false) AS ok, c.sent_timestamp IS NULL AND l.sent IS NOT NULL AS take
      FROM companies c LEFT JOIN l ON l.nk = {_key_sql('c.company_name')} AND l.ak = {_key_sql('c.hr_email')})
SELECT id, company_name, hr_email, website, location, industry, company_size, founded_year, email_sent, CASE WHEN take THEN sent ELSE timezone('UTC', sent_timestamp) END AS sent_timestamp,
       CASE WHEN take THEN CASE WHEN ok THEN 'sent' ELSE 'failed' END ELSE status END AS status, CASE WHEN take THEN CASE WHEN NOT ok THEN 'Failed' END ELSE error_message END AS error_message, position
FROM c
"""
