"""The backlog dealt to sender accounts within each provider's daily cap."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dispatchlens.functions.text import address_domain, provider_daily_cap
from dispatchlens.functions.time import DEFAULT_AS_OF, as_utc
from dispatchlens.operators.ordering import assign_dense_ids
from dispatchlens.operators.schedules import next_run_at
from dispatchlens.operators.senders import enabled_accounts
from dispatchlens.plans.backlog import ZONE, later_run


def daily_turns(accounts: DataFrame) -> DataFrame:
    """The order in which accounts send on a day: turn (from 0), sender_email and turns (of the day).

    Accounts take one turn each, by position, then the next, until their caps are used. An address
    that is listed twice, in any case, counts once. The result has one row per message that the
    accounts may send in a day: some hundred for each row of a settings table.
    """
    listed = enabled_accounts(accounts).groupBy(F.lower("sender_email").alias("address")).agg(F.min_by("sender_email", "pos").alias("sender_email"), F.min("pos").alias("pos"))
    rounds = listed.select("sender_email", "pos", F.explode(F.sequence(F.lit(1), provider_daily_cap(address_domain("sender_email")))).alias("round"))
    return rounds.select("sender_email", (F.row_number().over(Window.orderBy("round", "pos")) - 1).cast("long").alias("turn"), F.count(F.lit(1)).over(Window.partitionBy()).alias("turns"))


def sender_capacity_plan(contacts: DataFrame, accounts: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """When, and from which account, every pending contact is mailed if no account exceeds its cap.

    Contacts are numbered in id order; a contact's number gives its day and its turn on that day.
    Without any account the day, time and sender are NULL.
    """
    turns = daily_turns(accounts)
    capacity = turns.agg(F.max("turns").alias("turns")).withColumn("first_run", next_run_at(F.lit(as_utc(as_of)), zone=ZONE))
    ranked = assign_dense_ids(contacts.where("sent_timestamp is null").select(F.col("id").alias("company_id")), ["company_id"], "rank").crossJoin(F.broadcast(capacity))
    placed = ranked.select("company_id", "first_run", F.expr("(rank - 1) div turns").alias("day"), F.expr("(rank - 1) % turns").alias("turn"))
    return placed.join(turns.select("turn", "sender_email"), "turn", "left").select(
        "company_id", (F.col("day") + 1).alias("day_no"), later_run(F.col("first_run"), F.col("day")).alias("send_at"), "sender_email")


SENDER_CAPACITY_PLAN_SQL = """
WITH a AS (SELECT sender_email, pos, lower(split_part(sender_email, '@', -1)) AS domain FROM sender_accounts WHERE coalesce(enabled, true)
           QUALIFY row_number() OVER (PARTITION BY lower(sender_email) ORDER BY pos) = 1),
r AS (SELECT sender_email, pos, unnest(range(CASE WHEN domain = 'gmail.com' THEN 500 WHEN domain IN ('outlook.com', 'hotmail.com') THEN 300 ELSE 100 END)) AS round FROM a),
t AS (SELECT sender_email, row_number() OVER (ORDER BY round, pos) - 1 AS turn, count(*) OVER () AS turns FROM r),
p AS (SELECT id, row_number() OVER (ORDER BY id) - 1 AS k FROM companies WHERE sent_timestamp IS NULL),
d AS (SELECT row_number() OVER (ORDER BY day) AS day_no, day FROM range(TIMESTAMP '2024-04-01 09:00:00', TIMESTAMP '2034-04-01', INTERVAL 1 DAY) x(day) WHERE isodow(day) < 6),
c AS (SELECT max(turns) AS turns FROM t)
SELECT id AS company_id, day_no, day AS send_at, sender_email
FROM p CROSS JOIN c LEFT JOIN t ON turn = k % c.turns LEFT JOIN d ON day_no = k // c.turns + 1
"""
