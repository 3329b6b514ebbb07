"""Delivery outcomes: classification, sender cooldowns and caps, pacing and arrival checks.

Outcomes arrive as a stream in ``seq`` order and may be replayed as exact copies with
the same ``seq``; every operator here counts a replay once. One sender may send a
third of all outcomes, so per-sender work is first reduced per (sender, time bucket)
and only the small bucket tables are ordered per sender.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dispatchlens.functions.outcomes import EXHAUSTION_PATTERN, error_label, is_exhausted
from dispatchlens.functions.text import WHITESPACE_CLASS, address_domain, normalize_key_nonempty, provider_daily_cap
from dispatchlens.functions.time import (
    MICROS_PER_SECOND, as_utc, utc_date, whole_seconds_between,
)
from dispatchlens.operators.ordering import running_aggregate

COOLDOWN = dt.timedelta(hours=24)


def distinct_outcomes(outcomes: DataFrame) -> DataFrame:
    """One row per ``seq``. Replays are exact copies, so any copy stands for all."""
    return outcomes.dropDuplicates(["seq"])


def classify_outcomes(outcomes: DataFrame) -> DataFrame:
    """Each outcome labelled success, exhausted sender, or plain failure."""
    return distinct_outcomes(outcomes).select(
        "seq", "ts", "company_id", "sender_email", "success",
        is_exhausted().alias("exhausted"),
    ).withColumn("error_label", error_label())


EXHAUSTED_SQL = f"(NOT success AND coalesce(regexp_matches(lower(raw_error), '{EXHAUSTION_PATTERN}'), false))"

CLASSIFY_OUTCOMES_SQL = f"""
SELECT DISTINCT seq, timezone('UTC', ts) AS ts, company_id, sender_email, success, {EXHAUSTED_SQL} AS exhausted,
       CASE WHEN success THEN NULL WHEN {EXHAUSTED_SQL} THEN 'Exhausted' ELSE 'Failed' END AS error_label
FROM outcomes
"""


def processed_outcomes(outcomes: DataFrame) -> DataFrame:
    """Distinct outcomes that were not quota exhaustion: the ones that touch contacts.

    The filter runs before de-duplication (copies are identical), so only the kept
    rows are shuffled.
    """
    return distinct_outcomes(outcomes.where(~is_exhausted()))


def resume_checkpoint(outcomes: DataFrame, finished_batch: DataFrame | None = None) -> DataFrame:
    """Contact id of the last recorded (non-exhausted) outcome by seq, or 0, and how many.

    Replays are identical copies, so ``max_by`` needs no de-duplication; only the
    count of distinct seqs does. When a run finished its planned batch
    (``finished_batch``, with ``company_id``) having recorded anything, the position
    moves to the batch's last contact.
    """
    point = outcomes.where(~is_exhausted()).agg(
        F.coalesce(F.max_by("company_id", "seq"), F.lit(0).cast("long")).alias("last_processed_id"),
        F.count_distinct("seq").alias("processed"),
    )
    if finished_batch is None:
        return point
    last = finished_batch.agg(F.max("company_id").alias("_batch_last"))
    moved = (F.col("processed") > 0) & F.col("_batch_last").isNotNull()
    return point.crossJoin(last).select(
        F.when(moved, F.col("_batch_last")).otherwise(F.col("last_processed_id")).alias("last_processed_id"),
        "processed",
    )


RESUME_CHECKPOINT_SQL = f"""
WITH d AS (SELECT DISTINCT seq, company_id FROM outcomes WHERE NOT {EXHAUSTED_SQL})
SELECT CAST(coalesce(arg_max(company_id, seq), 0) AS BIGINT) AS last_processed_id, CAST(count(*) AS BIGINT) AS processed FROM d
"""


def exhaustion_buckets(outcomes: DataFrame, hold: dt.timedelta = COOLDOWN) -> DataFrame:
    """Quota failures reduced to one row per sender and stretch of ``hold``: first, last and how many."""
    hold_us = int(hold.total_seconds()) * MICROS_PER_SECOND
    # A seq falls in exactly one bucket, so distinct counts per bucket add up per interval.
    ex = outcomes.where(is_exhausted()).select("sender_email", "seq", F.unix_micros("ts").alias("_us"))
    return ex.groupBy("sender_email", F.floor(F.col("_us") / F.lit(float(hold_us))).alias("_b")).agg(
        F.min("_us").alias("_first"), F.max("_us").alias("_last"), F.count_distinct("seq").alias("_n")
    )


def chained_intervals(buckets: DataFrame, hold: dt.timedelta = COOLDOWN) -> DataFrame:
    """Buckets joined to intervals where no gap exceeds ``hold``: sender_email, _start, _end (last event) and events."""
    w = Window.partitionBy("sender_email").orderBy("_b")
    chained = buckets.withColumn(
        "_new", F.coalesce(F.col("_first") - F.lag("_last").over(w) > F.lit(int(hold.total_seconds()) * MICROS_PER_SECOND), F.lit(True))
    ).withColumn("_iv", F.sum(F.col("_new").cast("long")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return chained.groupBy("sender_email", "_iv").agg(
        F.min("_first").alias("_start"), F.max("_last").alias("_end"), F.sum("_n").alias("events")
    )


def sender_cooldowns(outcomes: DataFrame, as_of: dt.datetime | None = None, hold: dt.timedelta = COOLDOWN) -> DataFrame:
    """Intervals in which each sender counts as exhausted.

    An interval starts at an exhausted outcome and lasts until ``hold`` after the
    last exhausted outcome that follows within ``hold`` of its predecessor (exactly
    ``hold`` apart stays in one interval). Gaps inside one bucket of width ``hold``
    are always shorter than ``hold``, so events are first reduced to one row per
    (sender, bucket) and intervals are chained over those bucket rows only.
    """
    as_of = as_utc(as_of)
    hold_us = int(hold.total_seconds()) * MICROS_PER_SECOND
    intervals = chained_intervals(exhaustion_buckets(outcomes, hold), hold)
    start = F.timestamp_micros(F.col("_start"))
    end = F.timestamp_micros(F.col("_end") + F.lit(hold_us))
    return intervals.select(
        "sender_email",
        start.alias("start_ts"),
        end.alias("end_ts"),
        F.col("events").cast("long").alias("events"),
        ((F.lit(as_of) >= start) & (F.lit(as_of) < end)).alias("open_at_as_of"),
    )


SENDER_COOLDOWNS_SQL = f"""
WITH e AS (SELECT DISTINCT seq, sender_email, timezone('UTC', ts) AS ts FROM outcomes WHERE {EXHAUSTED_SQL}),
g AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > INTERVAL 24 HOUR THEN 1 ELSE 0 END AS nw
      FROM e WINDOW w AS (PARTITION BY sender_email ORDER BY ts, seq)),
i AS (SELECT *, sum(nw) OVER (PARTITION BY sender_email ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS iv FROM g)
SELECT sender_email, min(ts) AS start_ts, max(ts) + INTERVAL 24 HOUR AS end_ts, CAST(count(*) AS BIGINT) AS events,
       TIMESTAMP '2024-03-31 23:59:59' >= min(ts) AND TIMESTAMP '2024-03-31 23:59:59' < max(ts) + INTERVAL 24 HOUR
         AS open_at_as_of
FROM i GROUP BY sender_email, iv
"""


def exhausted_senders(outcomes: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Senders with a cooldown interval open at ``as_of`` (one column, distinct).

    An interval is open exactly when the sender had an exhausted outcome in the hold time
    up to ``as_of``, so only that stretch of the outcomes is read.
    """
    as_of = as_utc(as_of)
    recent = (F.col("ts") > F.lit(as_of - COOLDOWN)) & (F.col("ts") <= F.lit(as_of))
    return outcomes.where(recent & is_exhausted()).select("sender_email").distinct()


def sender_cap_breaches(outcomes: DataFrame) -> DataFrame:
    """Sender-days whose distinct attempts exceed the provider's daily cap."""
    daily = outcomes.groupBy("sender_email", utc_date("ts").alias("day")).agg(
        F.count_distinct("seq").alias("attempts")
    )
    cap = provider_daily_cap(address_domain("sender_email"))
    return (
        daily.withColumn("daily_cap", cap)
        .where(F.col("attempts") > F.col("daily_cap"))
        .select("sender_email", "day", "attempts", "daily_cap", (F.col("attempts") - F.col("daily_cap")).alias("excess"))
    )


CAP_SQL = """CASE WHEN {d} = 'gmail.com' THEN 500 WHEN {d} IN ('outlook.com', 'hotmail.com') THEN 300 ELSE 100 END"""
DOMAIN_SQL = "CASE WHEN contains({e}, '@') THEN lower(split_part({e}, '@', -1)) END"

SENDER_CAP_BREACHES_SQL = f"""
WITH d AS (SELECT sender_email, CAST(timezone('UTC', ts) AS DATE) AS day, count(DISTINCT seq) AS attempts
           FROM outcomes GROUP BY 1, 2),
c AS (SELECT *, CAST({CAP_SQL.format(d=DOMAIN_SQL.format(e='sender_email'))} AS INTEGER) AS daily_cap FROM d)
SELECT sender_email, day, CAST(attempts AS BIGINT) AS attempts, daily_cap, CAST(attempts - daily_cap AS BIGINT) AS excess
FROM c WHERE attempts > daily_cap
"""


def send_gaps(outcomes: DataFrame, bucket: dt.timedelta = dt.timedelta(minutes=10)) -> DataFrame:
    """Seconds between consecutive distinct outcomes of each sender, by (ts, seq).

    Ordering happens inside (sender, ten-minute) buckets, so even the busiest sender
    is spread over many small window partitions; the first event of a bucket takes
    its predecessor from the last event of the sender's nearest earlier bucket, found
    on the much smaller per-bucket table.
    """
    width = int(bucket.total_seconds()) * MICROS_PER_SECOND
    ev = distinct_outcomes(outcomes).select(
        "sender_email", "seq", F.unix_micros("ts").alias("_us")
    ).withColumn("_b", F.floor(F.col("_us") / F.lit(float(width))))
    inner = Window.partitionBy("sender_email", "_b").orderBy("_us", "seq")
    ev = ev.withColumn("_prev", F.lag("_us").over(inner))
    last_of_bucket = ev.groupBy("sender_email", "_b").agg(F.max(F.struct("_us", "seq")).alias("_last"))
    prev_bucket = Window.partitionBy("sender_email").orderBy("_b")
    carry = last_of_bucket.select(
        "sender_email", "_b", F.lag(F.col("_last._us")).over(prev_bucket).alias("_carry")
    )
    joined = ev.join(carry, ["sender_email", "_b"], "left")
    prev = F.coalesce(F.col("_prev"), F.col("_carry"))
    return joined.where(prev.isNotNull()).select(
        "sender_email", (F.col("_us") - prev).alias("gap_us"),
        ((F.col("_us") - prev) / F.lit(float(MICROS_PER_SECOND))).alias("gap"),
    )


def send_gap_quantiles(outcomes: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Mean (exact), median and 90th percentile (sketch) of each sender's send gaps.

    Gaps are whole microseconds, so the mean sums them as integers and divides once:
    exact, and independent of the order partial sums are combined in.
    """
    gaps = send_gaps(outcomes)
    q = F.percentile_approx("gap_us", [0.5, 0.9], accuracy)
    us = F.lit(float(MICROS_PER_SECOND))
    return gaps.groupBy("sender_email").agg(
        F.count(F.lit(1)).alias("gaps"), F.sum("gap_us").alias("_sum"), q.alias("_q")
    ).select(
        "sender_email", "gaps",
        (F.col("_sum").cast("double") / F.col("gaps") / us).alias("mean_gap"),
        (F.col("_q")[0].cast("double") / us).alias("median_gap"),
        (F.col("_q")[1].cast("double") / us).alias("p90_gap"),
    )


SEND_GAP_QUANTILES_SQL = """
WITH d AS (SELECT DISTINCT seq, sender_email, ts FROM outcomes),
g AS (SELECT sender_email, epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY sender_email ORDER BY ts, seq)) AS gap_us
      FROM d),
v AS (SELECT sender_email, gap_us, row_number() OVER (PARTITION BY sender_email ORDER BY gap_us) AS rn,
             count(*) OVER (PARTITION BY sender_email) AS n FROM g WHERE gap_us IS NOT NULL)
SELECT sender_email, CAST(max(n) AS BIGINT) AS gaps,
       CAST(sum(gap_us) AS DOUBLE) / count(*) / 1000000.0 AS mean_gap,
       CAST(min(gap_us) FILTER (WHERE rn >= 0.5 * n) AS DOUBLE) / 1000000.0 AS median_gap,
       CAST(min(gap_us) FILTER (WHERE rn >= 0.9 * n) AS DOUBLE) / 1000000.0 AS p90_gap
FROM v GROUP BY sender_email
"""


def late_outcomes(outcomes: DataFrame) -> DataFrame:
    """Outcomes whose time is before the newest time already seen at lower seq."""
    ev = distinct_outcomes(outcomes).select("seq", "ts", "sender_email")
    with_prior = running_aggregate(ev, [], "seq", F.unix_micros("ts"), "max", "_prior", inclusive=False)
    late = with_prior.where(F.col("_prior") > F.unix_micros("ts"))
    prior = F.timestamp_micros(F.col("_prior"))
    return late.select("seq", "ts", "sender_email", prior.alias("prior_max_ts"),
                       whole_seconds_between(prior, F.col("ts")).alias("late_seconds"))


LATE_OUTCOMES_SQL = """
WITH d AS (SELECT DISTINCT seq, ts, sender_email FROM outcomes),
p AS (SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM d)
SELECT seq, timezone('UTC', ts) AS ts, sender_email, timezone('UTC', prior) AS prior_max_ts,
       CAST(trunc((epoch_us(prior) - epoch_us(ts)) / 1000000.0) AS BIGINT) AS late_seconds
FROM p WHERE ts < prior
"""


def outcome_replays(outcomes: DataFrame) -> DataFrame:
    """Seqs delivered more than once, with whether every copy is identical (NULL = NULL).

    A column agrees across copies when its min equals its max (null-safe) and it is
    either NULL in every copy or in none; all of that is partial-aggregatable.
    """
    cols = [c for c in outcomes.columns if c != "seq"]
    aggs = [F.count(F.lit(1)).alias("copies")]
    for c in cols:
        aggs += [F.min(c).alias(f"_mn_{c}"), F.max(c).alias(f"_mx_{c}"), F.count(c).alias(f"_n_{c}")]
    g = outcomes.groupBy("seq").agg(*aggs).where(F.col("copies") > 1)
    same = F.lit(True)
    for c in cols:
        same = same & F.col(f"_mn_{c}").eqNullSafe(F.col(f"_mx_{c}")) & (
            (F.col(f"_n_{c}") == 0) | (F.col(f"_n_{c}") == F.col("copies"))
        )
    return g.select("seq", "copies", same.alias("identical"))


OUTCOME_REPLAYS_SQL = """
SELECT seq, CAST(count(*) AS BIGINT) AS copies,
       count(DISTINCT (ts, company_id, sender_email, success, raw_error)) = 1
       AND (count(ts) IN (0, count(*))) AND (count(company_id) IN (0, count(*)))
       AND (count(sender_email) IN (0, count(*))) AND (count(success) IN (0, count(*)))
       AND (count(raw_error) IN (0, count(*))) AS identical
FROM outcomes GROUP BY seq HAVING count(*) > 1
"""


def sender_outcome_summary(outcomes: DataFrame) -> DataFrame:
    """Per sender: distinct outcomes, successes, plain failures, quota exhaustions and span.

    One grouped pass; the distinct count is partially aggregated per (sender, seq), so
    the busiest sender is spread over many tasks.
    """
    seen = outcomes.select(
        "sender_email", "seq", "ts", "success", is_exhausted().alias("_ex")
    ).dropDuplicates(["seq"])
    agg = seen.groupBy("sender_email").agg(
        F.count(F.lit(1)).alias("outcomes"),
        F.count_if(F.col("success")).alias("successes"),
        F.count_if(~F.col("success") & ~F.col("_ex")).alias("failures"),
        F.count_if(F.col("_ex")).alias("exhausted"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    return agg.withColumn(
        "success_rate", F.col("successes").cast("double") / F.col("outcomes") * F.lit(100.0)
    )


SENDER_OUTCOME_SUMMARY_SQL = f"""
WITH d AS (SELECT DISTINCT seq, sender_email, ts, success, {EXHAUSTED_SQL} AS ex FROM outcomes)
SELECT sender_email, CAST(count(*) AS BIGINT) AS outcomes, CAST(count_if(success) AS BIGINT) AS successes,
       CAST(count_if(NOT success AND NOT ex) AS BIGINT) AS failures, CAST(count_if(ex) AS BIGINT) AS exhausted,
       timezone('UTC', min(ts)) AS first_ts, timezone('UTC', max(ts)) AS last_ts,
       count_if(success)::DOUBLE / count(*) * 100 AS success_rate
FROM d GROUP BY sender_email
"""


def deciding_outcomes(outcomes: DataFrame) -> DataFrame:
    """Per contact, the non-exhausted outcome with the greatest seq (delivery order).

    ``max_by`` is partial-aggregated, so a contact with many outcomes is reduced
    map-side; replayed copies are identical, so they need no de-duplication first.
    Columns: company_id, seq, ts, success.
    """
    return outcomes.where(~is_exhausted()).groupBy("company_id").agg(
        F.max_by(F.struct("seq", "ts", "success"), "seq").alias("_d")
    ).select("company_id", "_d.seq", "_d.ts", "_d.success")


__all__ = [
    "classify_outcomes", "resume_checkpoint", "sender_cooldowns", "exhausted_senders",
    "sender_cap_breaches", "send_gap_quantiles", "late_outcomes", "outcome_replays",
    "deciding_outcomes", "processed_outcomes", "distinct_outcomes",
]


# Kinds of failure, first match wins, with the texts that mark them in a lower-cased error.
ERROR_CLASSES = {
    "quota": "user limit exceeded|quota|daily limit",
    "rate_limit": "rate limit",
    "suspicious_activity": "suspicious activity",
    "mailbox_unavailable": "550",
}


def error_class() -> Column:
    """The kind of failure that ``raw_error`` tells of; 'other' for the rest and for NULL."""
    error = F.lower("raw_error")
    return F.coalesce(*[F.when(error.rlike(pattern), F.lit(name)) for name, pattern in ERROR_CLASSES.items()], F.lit("other"))


def sender_error_classes(outcomes: DataFrame) -> DataFrame:
    """Failures per sender and UTC day by kind: account trouble against bad addresses."""
    failures = outcomes.where(~F.col("success")).select("seq", "sender_email", utc_date("ts").alias("day"), error_class().alias("kind")).distinct()
    return failures.groupBy("sender_email", "day").agg(
        F.count(F.lit(1)).alias("failures"), *[F.count_if(F.col("kind") == name).alias(name) for name in [*ERROR_CLASSES, "other"]])


SENDER_ERROR_CLASSES_SQL = """
WITH o AS (SELECT DISTINCT seq, sender_email, CAST(timezone('UTC', ts) AS DATE) AS day, coalesce(lower(raw_error), '') AS e FROM outcomes WHERE NOT success),
k AS (SELECT *, CASE WHEN contains(e, 'user limit exceeded') OR contains(e, 'quota') OR contains(e, 'daily limit') THEN 1
                     WHEN contains(e, 'rate limit') THEN 2 WHEN contains(e, 'suspicious activity') THEN 3 WHEN contains(e, '550') THEN 4 ELSE 5 END AS c FROM o)
SELECT sender_email, day, count(*) AS failures, count(*) FILTER (c = 1) AS quota, count(*) FILTER (c = 2) AS rate_limit,
       count(*) FILTER (c = 3) AS suspicious_activity, count(*) FILTER (c = 4) AS mailbox_unavailable, count(*) FILTER (c = 5) AS other
FROM k GROUP BY ALL
"""


def suppression_list(outcomes: DataFrame, contacts: DataFrame) -> DataFrame:
    """Addresses whose mailbox was refused and that no later message reached.

    Outcomes are reduced to one row per contact before they meet the contacts, and those to
    partial sums per address, so an address that many contacts share costs no more.
    """
    bounced = F.col("kind") == "mailbox_unavailable"
    known = outcomes.select("seq", "ts", "company_id", "success", F.when(~F.col("success"), error_class()).alias("kind")).where(F.col("success") | bounced).distinct()
    per_contact = known.groupBy(F.col("company_id").alias("id")).agg(
        F.count_if(bounced).alias("n"), F.max(F.when(bounced, F.col("seq"))).alias("refused"),
        F.max_by("ts", F.when(bounced, F.col("seq"))).alias("refused_at"), F.max(F.when(F.col("success"), F.col("seq"))).alias("reached"))
    listed = contacts.select("id", "sent_timestamp", normalize_key_nonempty("hr_email").alias("address")).where("address is not null")
    return (
        listed.join(per_contact, "id", "left").groupBy("address")
        .agg(F.sum("n").alias("bounces"), F.max_by("refused_at", "refused").alias("last_bounce"), F.count(F.lit(1)).alias("contacts"),
             F.count_if(F.col("sent_timestamp").isNull()).alias("pending_contacts"), F.max("refused").alias("refused"), F.max("reached").alias("reached"))
        .where("refused is not null and (reached is null or reached < refused)").drop("refused", "reached")
    )


SUPPRESSION_LIST_SQL = f"""
WITH c AS (SELECT id, sent_timestamp, lower(regexp_replace(regexp_replace(hr_email, '^{WHITESPACE_CLASS}+', ''), '{WHITESPACE_CLASS}+$', '')) AS address FROM companies),
o AS (SELECT DISTINCT seq, ts, success, address, NOT success AND contains(lower(raw_error), '550')
      AND NOT regexp_matches(lower(raw_error), 'user limit exceeded|quota|daily limit|rate limit|suspicious activity') AS bounce
      FROM outcomes JOIN c ON id = company_id WHERE address <> ''),
b AS (SELECT address, count(*) AS bounces, max(seq) AS last, arg_max(ts, seq) AS refused_at FROM o WHERE bounce GROUP BY address)
SELECT address, bounces, timezone('UTC', refused_at) AS last_bounce, (SELECT count(*) FROM c WHERE c.address = b.address) AS contacts,
       (SELECT count(*) FROM c WHERE c.address = b.address AND sent_timestamp IS NULL) AS pending_contacts
FROM b WHERE NOT EXISTS (SELECT 1 FROM o WHERE o.address = b.address AND o.success AND o.seq > b.last)
"""
