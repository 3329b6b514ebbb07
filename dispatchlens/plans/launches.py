"""Launching scheduled campaigns whose time has come, each with contacts of its own."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispatchlens.functions.time import DEFAULT_AS_OF, as_utc
from dispatchlens.operators.ordering import assign_dense_ids, running_aggregate
from dispatchlens.operators.schedules import REQUESTS_CTE, register_schedules, start_campaigns
from dispatchlens.plans.backlog import account_order, account_at
from dispatchlens.plans.batch import UnknownTemplateError, rendered_message

DEFAULT_LIMIT = 500
CELL = 4096  # contacts and the spans of campaigns meet in cells of so many contacts


def due_schedules(requests: DataFrame, campaigns: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Registered schedules that are due and not yet launched, with ``wanted``: how many contacts each asks for.

    A ``daily_limit`` that is not a whole number from 0 up counts as ``DEFAULT_LIMIT``.
    """
    limit = F.try_parse_json("config_json")
    value = F.try_variant_get(limit, "$.daily_limit", "double")
    is_number = F.schema_of_variant(F.try_variant_get(limit, "$.daily_limit", "variant")).rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)")
    wanted = F.when(is_number & (value >= 0) & (value == F.floor(value)), value).otherwise(F.lit(float(DEFAULT_LIMIT)))
    due = register_schedules(requests, as_of).where(F.col("scheduled_time") <= F.lit(as_utc(as_of)))
    return due.join(campaigns.select("name"), "name", "left_anti").withColumn("wanted", wanted)


def plan_launches(due: DataFrame, contacts: DataFrame, accounts: DataFrame, templates: DataFrame) -> DataFrame:
    """One message for every contact that a due schedule takes.

    By time, then id, each schedule takes the next pending contacts in id order, until none are left.
    Fails if any due schedule names a template that doesn't exist.
    """
    unknown = due.join(templates.select(F.col("name").alias("template_used")), "template_used", "left_anti").first()
    if unknown is not None:
        raise UnknownTemplateError(f"unknown template: {unknown['template_used']}")
    pending = assign_dense_ids(contacts.where("sent_timestamp is null").select("id", "company_name", "hr_email"), ["id"], "rank")
    # No schedule can take more than all contacts, so the sums stay small whatever was asked for.
    everyone = pending.agg(F.count(F.lit(1)).alias("everyone"))
    asked = assign_dense_ids(due, ["scheduled_time", "id"], "turn").crossJoin(F.broadcast(everyone)).withColumn("wanted", F.least("wanted", "everyone").cast("long"))
    spans = running_aggregate(asked, [], "turn", F.col("wanted"), "sum", "until").withColumn("since", F.col("until") - F.col("wanted"))
    spans = spans.withColumn("until", F.least("until", "everyone")).where("since < until")
    cells = spans.select(F.col("name").alias("campaign_name"), "scheduled_time", "template_used", "since", "until",
                         F.explode(F.expr(f"sequence(since div {CELL}, (until - 1) div {CELL})")).alias("cell"))
    place = F.col("rank") - 1
    taken = pending.withColumn("cell", F.expr(f"(rank - 1) div {CELL}")).join(cells, "cell").where((place >= F.col("since")) & (place < F.col("until")))
    texts = templates.select(F.col("name").alias("template_used"), F.col("subject"), F.col("body"))
    return taken.withColumn("place", place - F.col("since")).crossJoin(F.broadcast(account_order(accounts))).join(texts, "template_used").select(
        F.col("id").alias("company_id"), "campaign_name", "scheduled_time", "place", account_at("place").alias("sender_email"), F.col("hr_email").alias("to_email"),
        "template_used", *rendered_message())


def launched_campaigns(campaigns: DataFrame, due: DataFrame, plan: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The next campaigns table: all due schedules started, with the number of contacts each has taken."""
    requests = due.select(F.col("id").alias("request_id"), F.col("created_date").alias("requested_at"), "config_json")
    taken = plan.groupBy(F.col("campaign_name").alias("name")).agg(F.count(F.lit(1)).alias("taken"))
    after = start_campaigns(campaigns, requests, as_of)
    return after.join(taken, "name", "left").withColumn("total_companies", F.coalesce("taken", "total_companies")).select(after.columns)


LAUNCH_DUE_SCHEDULES_SQL = f"""
WITH {REQUESTS_CTE},
v AS (SELECT *, row_number() OVER (PARTITION BY name ORDER BY request_id) AS rn FROM pj WHERE named AND st IS NOT NULL),
d AS (SELECT name, st, request_id, coalesce(template, 'default') AS template,
             CASE WHEN json_type(config_json, '$.daily_limit') = 'UBIGINT' THEN CAST(json_extract_string(config_json, '$.daily_limit') AS HUGEINT) ELSE 500 END AS wanted
      FROM v WHERE rn = 1 AND st <= TIMESTAMP '2024-03-31 23:59:59' AND name NOT IN (SELECT name FROM campaigns)),
s AS (SELECT *, sum(wanted) OVER (ORDER BY st, request_id) - wanted AS since FROM d),
p AS (SELECT *, row_number() OVER (ORDER BY id) - 1 AS k FROM companies WHERE sent_timestamp IS NULL),
a AS (SELECT sender_email, row_number() OVER (ORDER BY pos) - 1 AS slot, count(*) OVER () AS n FROM sender_accounts WHERE coalesce(enabled, true))
SELECT p.id AS company_id, s.name AS campaign_name, st AS scheduled_time, CAST(k - since AS BIGINT) AS place, sender_email, hr_email AS to_email, template AS template_used,
       replace(replace(coalesce(subject, ''), '{{company_name}}', coalesce(company_name, '')), '{{position}}', 'Software Engineer') AS subject,
       replace(replace(replace(replace(coalesce(body, ''), '{{company_name}}', coalesce(company_name, '')), '{{hr_email}}', coalesce(hr_email, '')),
               '{{hr_name}}', 'HR Manager'), '{{position}}', 'Software Engineer') AS content
FROM p JOIN s ON k >= since AND k < since + wanted JOIN templates t ON t.name = template LEFT JOIN a ON slot = (k - since) % n
"""
