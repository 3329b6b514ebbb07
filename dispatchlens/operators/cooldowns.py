"""Messages sent while their sender should have rested."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispatchlens.functions.time import MICROS_PER_SECOND
from dispatchlens.operators.outcomes import COOLDOWN, SENDER_COOLDOWNS_SQL, sender_cooldowns


def sends_during_cooldown(outcomes: DataFrame, hold: dt.timedelta = COOLDOWN) -> DataFrame:
    """Outcomes that fall inside a cooldown of their own sender, once each, with that cooldown.

    Time is cut into cells as long as a cooldown's least length. An interval is listed in every
    cell that it touches, so the join is by sender and cell: a busy sender is spread over its cells,
    and no outcome meets more than two intervals.
    """
    width = F.lit(float(hold.total_seconds()) * MICROS_PER_SECOND)

    def cell(time: str):
        return F.floor(F.unix_micros(time) / width).cast("long")

    rests = sender_cooldowns(outcomes, hold=hold).select(
        "sender_email", F.col("start_ts").alias("cooldown_start"), F.col("end_ts").alias("cooldown_end"), F.explode(F.sequence(cell("start_ts"), cell("end_ts"))).alias("cell"))
    sent = outcomes.select("seq", "ts", "sender_email", "company_id", "success", cell("ts").alias("cell"))
    inside = sent.join(rests, ["sender_email", "cell"]).where((F.col("ts") > F.col("cooldown_start")) & (F.col("ts") < F.col("cooldown_end")))
    return inside.dropDuplicates(["seq"]).select("seq", "ts", "sender_email", "company_id", "success", "cooldown_start", "cooldown_end")


SENDS_DURING_COOLDOWN_SQL = f"""
SELECT DISTINCT seq, timezone('UTC', ts) AS ts, o.sender_email, company_id, success, start_ts AS cooldown_start, end_ts AS cooldown_end
FROM outcomes o JOIN ({SENDER_COOLDOWNS_SQL}) c ON c.sender_email = o.sender_email AND timezone('UTC', ts) > start_ts AND timezone('UTC', ts) < end_ts
"""
