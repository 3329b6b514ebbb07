"""Attempts over time: a cube with all subtotals, lasting shifts in success, and distinct recipients."""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dispatchlens.functions.text import normalize_key_nonempty
from dispatchlens.functions.time import utc_date

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors don't need this package

TASK_ATTEMPTS = 100_000  # how many attempts a task sorts, about
SKETCH_BITS = 14  # a standard error of about 0.7 %


def attempt_cube(attempts: DataFrame) -> DataFrame:
    """Outcome counts for every combination of campaign, template and day, with all subtotals.

    A summed-over column is NULL and flagged; a NULL without a flag is a value of its own. The
    attempts are first reduced to one row per combination and contact. Of a contact's rows in a
    group, one is marked for each of the eight kinds of group, so distinct contacts are a sum of
    marks. Three sort orders of each contact's rows find them all. Larger logs are dealt to more
    tasks, so a task's memory doesn't grow with the log.
    """
    keys = ["campaign_id", "template", "date"]
    counts = [F.count(F.lit(1)).alias("total_sent"), F.count_if(F.coalesce(F.col("status") == "sent", F.lit(False))).alias("successful"),
              F.count_if(F.coalesce(F.col("status") == "failed", F.lit(False))).alias("failed")]
    sums = [F.sum(c).alias(c) for c in ("total_sent", "successful", "failed")]
    base = attempts.select("campaign_id", F.col("template_used").alias("template"), utc_date("sent_date").alias("date"), "company_id", "status").groupBy(*keys, "company_id").agg(*counts)
    marked, marks = base.repartition(attempts.count() // TASK_ATTEMPTS + 1, "company_id").withColumn("first_0", F.col("company_id").isNotNull().cast("long")), {0: "first_0"}
    for order, depths in ((keys, (0, 1, 2)), (["template", "date", "campaign_id"], (1, 2)), (["date", "campaign_id", "template"], (1, 2))):
        for depth in depths:
            summed_over = sum(4 >> keys.index(k) for k in order[depth:])  # as grouping_id() numbers the groups
            marks[summed_over] = f"first_{summed_over}"
            rows = Window.partitionBy("company_id", *order[:depth]).orderBy(*order[depth:])
            marked = marked.withColumn(marks[summed_over], (F.col("company_id").isNotNull() & (F.row_number().over(rows) == 1)).cast("long"))
    contacts = F.element_at(F.array(*(F.sum(marks[i]) for i in range(8))), (F.grouping_id() + 1).cast("int"))
    flags = {"all_campaigns": "campaign_id", "all_templates": "template", "all_dates": "date"}
    return marked.cube(*keys).agg(*(F.grouping(k).cast("boolean").alias(flag) for flag, k in flags.items()), *sums, contacts.alias("contacts")).select(
        *keys, *flags, "total_sent", "successful", "failed", "contacts", (F.col("successful") / F.col("total_sent") * 100).alias("success_rate"))


ATTEMPT_CUBE_SQL = """
WITH a AS (SELECT campaign_id, template_used AS template, CAST(timezone('UTC', sent_date) AS DATE) AS date, company_id, status FROM sent_emails)
SELECT campaign_id, template, date, GROUPING(campaign_id) = 1 AS all_campaigns, GROUPING(template) = 1 AS all_templates, GROUPING(date) = 1 AS all_dates,
       count(*) AS total_sent, count(*) FILTER (WHERE status = 'sent') AS successful, count(*) FILTER (WHERE status = 'failed') AS failed, count(DISTINCT company_id) AS contacts,
       count(*) FILTER (WHERE status = 'sent') / count(*) * 100 AS success_rate
FROM a GROUP BY CUBE (campaign_id, template, date)
"""


def _likelihood(total: int, successful: int) -> float:
    """Log-likelihood of the outcomes of one period at that period's own success rate."""
    return sum(n * math.log(n / total) for n in (successful, total - successful) if n)


def split_periods(totals: list[int], successes: list[int], min_score: float) -> list[tuple[int, int, float | None]]:
    """(first day, day after the last, score of the cut before it) of each period with a lasting rate."""
    before = [(0, 0)]
    for total, good in zip(totals, successes, strict=True):
        before.append((before[-1][0] + total, before[-1][1] + good))

    def likelihood(first: int, last: int) -> float:
        return _likelihood(before[last][0] - before[first][0], before[last][1] - before[first][1])

    waiting, done = [(0, len(totals), None)], []
    while waiting:
        first, last, score = waiting.pop()
        whole = likelihood(first, last)
        cuts = [2 * (likelihood(first, at) + likelihood(at, last) - whole) for at in range(first + 1, last)]
        best = max(cuts, default=-math.inf)
        if best < min_score:
            done.append((first, last, score))
        else:
            at = first + 1 + cuts.index(best)
            waiting += [(at, last, best), (first, at, score)]
    return done


def success_rate_shifts(attempts: DataFrame, min_score: float = 20) -> DataFrame:
    """The periods between days on which a campaign's success rate changed for good.

    A period is cut where two rates explain its outcomes best, if they do so much better than one:
    ``min_score`` is the least likelihood ratio. Attempts are counted by campaign and day first, so
    a task only holds one row for each day of a campaign.
    """
    daily = attempts.where("campaign_id is not null and sent_date is not null").groupBy("campaign_id", utc_date("sent_date").alias("date")).agg(
        F.count(F.lit(1)).alias("total"), F.count_if(F.coalesce(F.col("status") == "sent", F.lit(False))).alias("good"))
    days = daily.groupBy("campaign_id").agg(F.array_sort(F.collect_list(F.struct("date", "total", "good"))).alias("days"))

    def task(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for campaign, days in zip(frame["campaign_id"], frame["days"], strict=True):
                dates, totals, good = ([day[c] for day in days] for c in ("date", "total", "good"))
                for first, last, score in split_periods(totals, good, min_score):
                    n, s = int(sum(totals[first:last])), int(sum(good[first:last]))
                    rows.append((campaign, dates[first], dates[last - 1], n, s, s / n * 100, score))
            yield pd.DataFrame(rows, columns=["campaign_id", "first_date", "last_date", "total_sent", "successful", "success_rate", "score"])

    return days.mapInPandas(task, "campaign_id long, first_date date, last_date date, total_sent long, successful long, success_rate double, score double")


def recipient_sketches(attempts: DataFrame) -> DataFrame:
    """A mergeable sketch of each day's distinct recipients: date and sketch."""
    rows = attempts.where(F.col("sent_date").isNotNull()).select(utc_date("sent_date").alias("date"), normalize_key_nonempty("hr_email").alias("address"))
    return rows.groupBy("date").agg(F.hll_sketch_agg("address", F.lit(SKETCH_BITS)).alias("sketch"))


def rolling_recipients(sketches: DataFrame, short: int = 7, long: int = 30) -> DataFrame:
    """Distinct recipients over the last ``short`` and ``long`` days, for every day from the first to the last.

    Each day's sketch is passed on to the days whose windows it belongs to, and merged there.
    """
    span = sketches.agg(F.min("date").alias("first"), F.max("date").alias("final"))
    dates = span.where("first is not null").select(F.explode(F.sequence("first", "final")).alias("date"))
    passed = sketches.select("sketch", F.explode(F.sequence(F.lit(0), F.lit(long - 1))).alias("age"), F.col("date").alias("day")).select(F.expr("date_add(day, age)").alias("date"), "age", "sketch")

    def merged(days: int):
        return F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("age") < days, F.col("sketch")))), F.lit(0)).cast("double")

    return dates.join(passed, "date", "left").groupBy("date").agg(merged(short).alias(f"recipients_{short}d"), merged(long).alias(f"recipients_{long}d"))
