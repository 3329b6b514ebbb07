"""Every contact's status over time, from its delivery outcomes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dispatchlens.functions.outcomes import attempt_status, is_exhausted
from dispatchlens.functions.time import as_utc, utc_days
from dispatchlens.operators.outcomes import EXHAUSTED_SQL


def contact_history(outcomes: DataFrame, contacts: DataFrame) -> DataFrame:
    """The periods in which each contact had a status: company_id, valid_from, valid_to, status, seq.

    At any time the outcome delivered last (greatest seq) counts among those that happened by
    then. So an outcome counts from its time on, unless one with a greater seq happened no later.

    Order only matters within a contact's day: what earlier days pass on, and where the next period
    begins, comes from a table with one row per contact and day. So a contact with very many
    outcomes is spread over its days.
    """
    by_time = outcomes.where(~is_exhausted()).groupBy("company_id", "ts").agg(F.max(F.struct("seq", "success")).alias("last"))
    known = by_time.join(contacts.select(F.col("id").alias("company_id")), "company_id", "left_semi").select("company_id", "ts", "last.*", utc_days("ts").alias("day"))
    key, days = ["company_id", "day"], Window.partitionBy("company_id").orderBy("day")
    before = known.groupBy(*key).agg(F.max("seq").alias("day_seq")).select(*key, F.max("day_seq").over(days.rowsBetween(Window.unboundedPreceding, -1)).alias("before"))
    in_day = Window.partitionBy(*key).orderBy("ts")
    deciding = known.withColumn("so_far", F.max("seq").over(in_day)).join(before, key).where("seq = so_far and (before is null or seq > before)")
    following = deciding.groupBy(*key).agg(F.min("ts").alias("first")).select(*key, F.lead("first").over(days).alias("next_day"))
    return deciding.withColumn("next", F.lead("ts").over(in_day)).join(following, key).select(
        "company_id", F.col("ts").alias("valid_from"), F.coalesce("next", "next_day").alias("valid_to"), attempt_status("success").alias("status"), "seq")


def state_at(history: DataFrame, time: dt.datetime) -> DataFrame:
    """The period that each contact is in at ``time``; contacts without an outcome by then have none."""
    at = F.lit(as_utc(time))
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


CONTACT_STATE_SQL = f"""
WITH o AS (SELECT DISTINCT seq, timezone('UTC', ts) AS ts, company_id, success FROM outcomes WHERE NOT {EXHAUSTED_SQL} AND company_id IN (SELECT id FROM companies)),
d AS (SELECT *, max(seq) OVER (PARTITION BY company_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS latest FROM o)
SELECT company_id, ts AS valid_from, lead(ts) OVER (PARTITION BY company_id ORDER BY ts) AS valid_to, CASE WHEN success THEN 'sent' ELSE 'failed' END AS status, seq
FROM d WHERE seq = latest
"""
