"""Calendar of the whole backlog: when, and from which account, each pending contact is mailed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dispatchlens.functions.time import DEFAULT_AS_OF, MICROS_PER_DAY, as_utc, from_wall_micros, wall_micros
from dispatchlens.operators.ordering import assign_dense_ids
from dispatchlens.operators.schedules import next_run_at
from dispatchlens.operators.senders import enabled_accounts

ZONE = "Asia/Kolkata"


def later_run(first: Column, runs: Column) -> Column:
    """Time of the weekday slot that is ``runs`` slots after the slot ``first``."""
    wall = wall_micros(first, ZONE)
    weekday = F.pmod(F.floor(wall / F.lit(float(MICROS_PER_DAY))).cast("long") + 3, F.lit(7))  # Monday is 0
    days = runs + F.floor((weekday + runs) / 5).cast("long") * 2
    return from_wall_micros(wall + days * MICROS_PER_DAY, ZONE)


def account_order(accounts: DataFrame) -> DataFrame:
    """One row with ``senders``: the enabled accounts in the order in which they take turns."""
    order = F.sort_array(F.collect_list(F.struct("pos", "sender_email")))  # a settings table of a few rows
    return enabled_accounts(accounts).agg(order["sender_email"].alias("senders"))


def account_at(place: str) -> Column:
    """The account in ``senders`` whose turn it is at a place from 0; NULL without any account."""
    return F.when(F.size("senders") > 0, F.get("senders", (F.col(place) % F.greatest(F.size("senders"), F.lit(1))).cast("int")))


def dealt_to_runs(ranked: DataFrame, accounts: DataFrame, as_of: dt.datetime, daily_limit: int) -> DataFrame:
    """Rows with a ``rank`` from 1 dealt to weekday runs of ``daily_limit``: run_no, run_at, place and sender_email replace it.

    Run 1 is at the first slot after ``as_of``. Enabled accounts take turns within a run;
    without any, the sender is NULL.
    """
    settings = account_order(accounts).withColumn("first_run", next_run_at(F.lit(as_utc(as_of)), zone=ZONE))
    placed = ranked.withColumns({"run": F.expr(f"(rank - 1) div {daily_limit}"), "place": (F.col("rank") - 1) % daily_limit}).crossJoin(F.broadcast(settings))
    return placed.select(*(c for c in ranked.columns if c != "rank"), (F.col("run") + 1).alias("run_no"), later_run(F.col("first_run"), F.col("run")).alias("run_at"), "place", account_at("place").alias("sender_email"))


def backlog_schedule(contacts: DataFrame, accounts: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, daily_limit: int = 500) -> DataFrame:
    """Pending contacts, in id order, dealt to weekday runs of ``daily_limit`` contacts."""
    ranked = assign_dense_ids(contacts.where("sent_timestamp is null").select(F.col("id").alias("company_id")), ["company_id"], "rank")
    return dealt_to_runs(ranked, accounts, as_of, daily_limit)


BACKLOG_SCHEDULE_SQL = """
WITH p AS (SELECT id, row_number() OVER (ORDER BY id) - 1 AS r FROM companies WHERE sent_timestamp IS NULL),
a AS (SELECT sender_email, row_number() OVER (ORDER BY pos) - 1 AS k, count(*) OVER () AS n FROM sender_accounts WHERE coalesce(enabled, true)),
d AS (SELECT row_number() OVER (ORDER BY day) AS run_no, day FROM range(TIMESTAMP '2024-04-01 09:00:00', TIMESTAMP '2034-04-01', INTERVAL 1 DAY) t(day)
      WHERE isodow(day) < 6)
SELECT id AS company_id, run_no, day AS run_at, r % 500 AS place, sender_email
FROM p JOIN d ON run_no = r // 500 + 1 LEFT JOIN a ON (r % 500) % n = k
"""
