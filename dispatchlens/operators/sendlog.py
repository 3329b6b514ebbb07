"""The send log: typed ingestion, tails, per-sender views and reconciliation with the ledger."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dispatchlens.functions.text import normalize_key_nonempty
from dispatchlens.functions.time import as_utc, parse_wall_time, utc_date
from dispatchlens.operators.outcomes import exhausted_senders

def typed_send_log(send_log: DataFrame) -> DataFrame:
    """Send-log lines with ``_ts`` parsed from date_sent (NULL when not a valid UTC time)."""
    return send_log.withColumn("_ts", parse_wall_time(F.col("date_sent"), "UTC"))


def ingest_send_log(send_log: DataFrame) -> DataFrame:
    """Lines whose date_sent is a valid 'yyyy-MM-dd HH:mm:ss' time, typed; text kept exactly."""
    return typed_send_log(send_log).where(F.col("_ts").isNotNull()).select(
        "line_no", "sender_email", "recipient_email", F.col("_ts").alias("date_sent"), "status", "company_name"
    )


def send_log_rejects(send_log: DataFrame) -> DataFrame:
    """Lines set aside by ``ingest_send_log``, with the reason."""
    d = F.col("date_sent")
    reason = (
        F.when(d.isNull() | (F.btrim(d) == ""), F.lit("empty date"))
        .when(~d.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"), F.lit("unexpected date format"))
        .otherwise(F.lit("impossible date"))
    )
    return typed_send_log(send_log).where(F.col("_ts").isNull()).select("line_no", "date_sent", reason.alias("reason"))


INGEST_SEND_LOG_SQL = """
SELECT line_no, sender_email, recipient_email, strptime(date_sent, '%Y-%m-%d %H:%M:%S') AS date_sent, status, company_name
FROM send_log
WHERE regexp_full_match(date_sent, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
  AND try_strptime(date_sent, '%Y-%m-%d %H:%M:%S') IS NOT NULL
"""


def tail_send_log(send_log: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` lines with the greatest line_no, oldest first, exactly as stored."""
    last = send_log.orderBy(F.col("line_no").desc()).limit(n)
    return last.orderBy("line_no")


TAIL_SEND_LOG_SQL = """
SELECT * FROM (SELECT * FROM send_log ORDER BY line_no DESC LIMIT 20) ORDER BY line_no
"""


def sender_status(accounts: DataFrame, send_log: DataFrame, outcomes: DataFrame,
                  as_of: dt.datetime | None = None) -> DataFrame:
    """Every sender account: exhausted or not at ``as_of``, and today's send-log lines."""
    as_of = as_utc(as_of)
    today = as_of.strftime("%Y-%m-%d")
    counts = send_log.where(F.col("date_sent").startswith(today)).groupBy("sender_email").agg(
        F.count(F.lit(1)).alias("_n")
    )
    tired = exhausted_senders(outcomes, as_of).withColumn("_x", F.lit(True))
    return (
        accounts.select("pos", "sender_email")
        .join(tired, "sender_email", "left")
        .join(counts, "sender_email", "left")
        .select(
            "pos", "sender_email",
            F.when(F.col("_x"), F.lit("Yes")).otherwise(F.lit("No")).alias("exhausted"),
            F.coalesce("_n", F.lit(0).cast("long")).alias("sent_today"),
        )
    )


def _sender_status_sql() -> str:
    from dispatchlens.operators.outcomes import SENDER_COOLDOWNS_SQL

    return f"""
WITH cd AS (SELECT * FROM ({SENDER_COOLDOWNS_SQL})),
op AS (SELECT DISTINCT sender_email FROM cd WHERE open_at_as_of),
n AS (SELECT sender_email, count(*) AS n FROM send_log WHERE starts_with(date_sent, '2024-03-31') GROUP BY 1)
SELECT a.pos, a.sender_email, CASE WHEN op.sender_email IS NOT NULL THEN 'Yes' ELSE 'No' END AS exhausted,
       CAST(coalesce(n.n, 0) AS BIGINT) AS sent_today
FROM sender_accounts a LEFT JOIN op ON op.sender_email = a.sender_email LEFT JOIN n ON n.sender_email = a.sender_email
"""


SENDER_STATUS_SQL = _sender_status_sql()


def sender_daily_mix(send_log: DataFrame) -> DataFrame:
    """Each sender's share of a day's valid send-log lines, with successes and failures."""
    valid = ingest_send_log(send_log)
    per = valid.groupBy(utc_date("date_sent").alias("date"), "sender_email").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("status") == "success").alias("successes"),
        F.count_if(F.col("status") == "failed").alias("failures"),
    )
    # The window runs over the per-(date, sender) table, a handful of rows per date.
    day_total = F.sum("lines").over(Window.partitionBy("date"))
    return per.withColumn("share", F.col("lines").cast("double") / day_total)


SENDER_DAILY_MIX_SQL = """
WITH v AS (SELECT CAST(strptime(date_sent, '%Y-%m-%d %H:%M:%S') AS DATE) AS date, sender_email, status FROM send_log
           WHERE regexp_full_match(date_sent, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
             AND try_strptime(date_sent, '%Y-%m-%d %H:%M:%S') IS NOT NULL),
p AS (SELECT date, sender_email, count(*) AS lines, count_if(status = 'success') AS successes,
             count_if(status = 'failed') AS failures FROM v GROUP BY 1, 2)
SELECT date, sender_email, CAST(lines AS BIGINT) AS lines, CAST(successes AS BIGINT) AS successes,
       CAST(failures AS BIGINT) AS failures, lines::DOUBLE / sum(lines) OVER (PARTITION BY date) AS share
FROM p
"""


def reconcile_send_log_ledger(send_log: DataFrame, ledger: DataFrame) -> DataFrame:
    """Normalized addresses present in only one of the send log and the ledger.

    Both sides are reduced to one row per address before the full outer join.
    """
    log = send_log.select(normalize_key_nonempty("recipient_email").alias("address")).where(
        F.col("address").isNotNull()
    ).groupBy("address").agg(F.count(F.lit(1)).alias("log_lines"))
    led = ledger.select(normalize_key_nonempty("hr_email").alias("address")).where(
        F.col("address").isNotNull()
    ).groupBy("address").agg(F.count(F.lit(1)).alias("ledger_rows"))
    both = log.join(led, "address", "full_outer")
    zero = F.lit(0).cast("long")
    return both.where(F.col("log_lines").isNull() | F.col("ledger_rows").isNull()).select(
        "address",
        F.coalesce("log_lines", zero).alias("log_lines"),
        F.coalesce("ledger_rows", zero).alias("ledger_rows"),
        F.when(F.col("ledger_rows").isNull(), F.lit("log_only")).otherwise(F.lit("ledger_only")).alias("side"),
    )


def _reconcile_sql() -> str:
    from dispatchlens.operators.contacts import strip_sql

    def norm(x: str) -> str:
        return f"nullif(lower({strip_sql(x)}), '')"

    return f"""
WITH lg AS (SELECT {norm('recipient_email')} AS address, count(*) AS n FROM send_log GROUP BY 1),
ld AS (SELECT {norm('hr_email')} AS address, count(*) AS n FROM ledger GROUP BY 1)
SELECT coalesce(lg.address, ld.address) AS address, CAST(coalesce(lg.n, 0) AS BIGINT) AS log_lines,
       CAST(coalesce(ld.n, 0) AS BIGINT) AS ledger_rows, CASE WHEN ld.n IS NULL THEN 'log_only' ELSE 'ledger_only' END AS side
FROM lg FULL OUTER JOIN ld ON lg.address = ld.address
WHERE coalesce(lg.address, ld.address) IS NOT NULL AND (lg.n IS NULL OR ld.n IS NULL)
"""


RECONCILE_SEND_LOG_LEDGER_SQL = _reconcile_sql()
