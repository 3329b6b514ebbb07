"""Planning today's messages: quota, contact selection, sender rotation and rendering.

The plan is a table of messages; nothing is sent. Steps:

1. ``sent_today`` from the contacts table (a range filter pushed to the scan).
2. The ``daily_limit`` lowest pending ids via a per-partition top-k; only that
   bounded set is numbered, and rows beyond ``daily_limit - sent_today`` drop out.
3. The checkpoint filter runs after the quota cut, and only when something was
   already sent today, so a batch can come out short.
4. Contact k (from 0, by id) gets available sender k mod n, where available
   senders are enabled accounts in rotation order minus those in a cooldown.
5. Subject and body are rendered from the template with literal replacements.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dispatchlens.functions.text import render
from dispatchlens.operators.contacts import DEFAULT_POSITION, sent_today_count
from dispatchlens.operators.outcomes import exhausted_senders
from dispatchlens.operators.senders import enabled_accounts

DEFAULT_HR_NAME = "HR Manager"


class UnknownTemplateError(ValueError):
    """Raised when the requested template is not in the templates table."""


def pick_batch(contacts: DataFrame, as_of: dt.datetime | None = None, daily_limit: int = 500,
               checkpoint: int = 0) -> DataFrame:
    """Pending contacts planned for today with ``seq_in_batch`` from 0, by id."""
    today = sent_today_count(contacts, as_of)
    top = (
        contacts.where(F.col("sent_timestamp").isNull())
        .select("id", "company_name", "hr_email")
        .orderBy("id")
        .limit(max(int(daily_limit), 0))
    )
    # ``top`` holds at most daily_limit rows, so one ordered window over it is cheap.
    ranked = top.withColumn("_rank", F.row_number().over(Window.orderBy("id"))).crossJoin(F.broadcast(today))
    allowed = ranked.where(F.col("_rank") <= F.lit(daily_limit) - F.col("sent_today"))
    allowed = allowed.where((F.col("sent_today") == 0) | (F.col("id") > F.lit(checkpoint)))
    return allowed.withColumn("seq_in_batch", (F.row_number().over(Window.orderBy("id")) - 1).cast("long")).drop(
        "_rank", "sent_today"
    )


def available_senders(accounts: DataFrame, outcomes: DataFrame, as_of: dt.datetime | None = None,
                      exhausted: DataFrame | None = None) -> DataFrame:
    """Enabled accounts not in a cooldown at ``as_of``, numbered from 0 in rotation order.

    ``exhausted`` optionally adds senders known to be exhausted from elsewhere (for
    example the exhausted-senders file), as a one-column ``sender_email`` DataFrame.
    """
    tired = exhausted_senders(outcomes, as_of)
    if exhausted is not None:
        tired = tired.unionByName(exhausted.select("sender_email"))
    free = enabled_accounts(accounts).select("pos", "sender_email").join(tired, "sender_email", "left_anti")
    # Sender accounts are a settings table of a few rows.
    return free.withColumn("_slot", (F.row_number().over(Window.orderBy("pos")) - 1).cast("long"))


def chosen_template(templates: DataFrame, name: str) -> DataFrame:
    """Subject and body of one template; fails if there is none of that name."""
    chosen = templates.where(F.col("name") == F.lit(name)).select("subject", "body")
    if chosen.isEmpty():
        raise UnknownTemplateError(f"unknown template: {name}")
    return chosen


def rendered_message() -> list[Column]:
    """subject and content of a message, for rows with the template and the contact's company_name and hr_email."""
    subject_values = [("company_name", F.col("company_name")), ("position", F.lit(DEFAULT_POSITION))]
    body_values = [
        ("company_name", F.col("company_name")),
        ("hr_email", F.col("hr_email")),
        ("hr_name", F.lit(DEFAULT_HR_NAME)),
        ("position", F.lit(DEFAULT_POSITION)),
    ]
    return [render(F.col("subject"), subject_values).alias("subject"), render(F.col("body"), body_values).alias("content")]


def plan_daily_batch(contacts: DataFrame, outcomes: DataFrame, accounts: DataFrame, templates: DataFrame,
                     as_of: dt.datetime | None = None, daily_limit: int = 500, checkpoint: int = 0,
                     template: str = "default", exhausted: DataFrame | None = None) -> DataFrame:
    """Today's planned messages: one row per planned contact."""
    chosen = chosen_template(templates, template)
    batch = pick_batch(contacts, as_of, daily_limit, checkpoint)
    senders = available_senders(accounts, outcomes, as_of, exhausted)
    n = senders.agg(F.count(F.lit(1)).alias("_n"))
    with_n = batch.crossJoin(F.broadcast(n)).withColumn(
        "_slot", F.when(F.col("_n") > 0, F.pmod(F.col("seq_in_batch"), F.col("_n")))
    )
    assigned = with_n.join(F.broadcast(senders.select("_slot", "sender_email")), "_slot", "left")
    rendered = assigned.crossJoin(F.broadcast(chosen))
    return rendered.select(
        F.col("id").alias("company_id"),
        "seq_in_batch",
        F.col("hr_email").alias("to_email"),
        "company_name",
        "sender_email",
        *rendered_message(),
    )


# Placeholders of the full personalisation: contact fields, sender profile fields and
# the two industry-derived phrases, each with the value used when it is absent.
CONTACT_FIELDS = {
    "company_name": "your company",
    "hr_email": "",
    "hr_name": DEFAULT_HR_NAME,
    "position": DEFAULT_POSITION,
    "industry": "your industry",
    "location": "your location",
}
SENDER_FIELDS = {
    "sender_name": "",
    "sender_email": "",
    "sender_phone": "",
    "sender_linkedin": "",
    "sender_portfolio": "",
}


def personalize(batch: DataFrame, template_body: DataFrame, sender_profile: dict[str, str] | None = None) -> DataFrame:
    """Render a body with contact, sender-profile and industry placeholders.

    ``batch`` holds contact columns; absent values (NULL) take their default, while
    '' stays ''. ``template_body`` is a one-row DataFrame with a ``body`` column.
    """
    from dispatchlens.functions.text import industry_key
    from dispatchlens.operators.contacts import industry_wording

    profile = {**SENDER_FIELDS, **(sender_profile or {})}
    note, role = industry_wording(industry_key(F.col("industry") if "industry" in batch.columns else F.lit(None)))
    values = []
    for key, default in CONTACT_FIELDS.items():
        col = F.col(key) if key in batch.columns else F.lit(None).cast("string")
        values.append((key, F.coalesce(col, F.lit(default))))
    # A sender column on the batch (such as the rotated sender_email) wins over the profile.
    values += [(k, F.coalesce(F.col(k), F.lit(v)) if k in batch.columns else F.lit(v)) for k, v in profile.items()]
    values += [("industry_note", note), ("role_interest", role)]
    return batch.crossJoin(F.broadcast(template_body.select("body"))).withColumn(
        "content", render(F.col("body"), values)
    ).drop("body")


def personalized_messages(contacts: DataFrame, outcomes: DataFrame, accounts: DataFrame, templates: DataFrame,
                          as_of: dt.datetime | None = None, daily_limit: int = 500, template: str = "default",
                          sender_profile: dict[str, str] | None = None) -> DataFrame:
    """Today's planned messages with the full personalisation of the template body.

    Beyond the plan's four placeholders, the body may use the contact's industry and
    location, sender profile fields (the rotated sender address among them) and two
    phrases chosen by the contact's industry key.
    """
    plan = plan_daily_batch(contacts, outcomes, accounts, templates, as_of, daily_limit, template=template)
    enriched = plan.join(
        contacts.select(F.col("id").alias("company_id"), "industry", "location",
                        F.col("hr_email").alias("_hr_email")), "company_id", "left"
    ).withColumnRenamed("_hr_email", "hr_email")
    body = templates.where(F.col("name") == F.lit(template)).select("body")
    out = personalize(enriched.drop("content"), body, sender_profile)
    return out.select("company_id", "seq_in_batch", "to_email", "sender_email", "subject", "content")


def _plan_sql() -> str:
    from dispatchlens.operators.outcomes import SENDER_COOLDOWNS_SQL

    return f"""
WITH t AS (SELECT count_if(CAST(timezone('UTC', sent_timestamp) AS DATE) = DATE '2024-03-31') AS st FROM companies),
p AS (SELECT id, company_name, hr_email, row_number() OVER (ORDER BY id) AS rk FROM companies WHERE sent_timestamp IS NULL),
q AS (SELECT p.* FROM p, t WHERE p.rk <= greatest(500 - t.st, 0) AND (t.st = 0 OR p.id > 0)),
b AS (SELECT *, row_number() OVER (ORDER BY id) - 1 AS k FROM q),
cd AS (SELECT * FROM ({SENDER_COOLDOWNS_SQL})),
ex AS (SELECT DISTINCT sender_email FROM cd WHERE open_at_as_of),
s AS (SELECT sender_email, row_number() OVER (ORDER BY pos) - 1 AS slot FROM sender_accounts
      WHERE coalesce(enabled, true) AND sender_email NOT IN (SELECT sender_email FROM ex)),
n AS (SELECT count(*) AS n FROM s),
tpl AS (SELECT subject, body FROM templates WHERE name = 'default')
SELECT b.id AS company_id, CAST(b.k AS BIGINT) AS seq_in_batch, b.hr_email AS to_email, b.company_name, s.sender_email,
       replace(replace(coalesce(tpl.subject, ''), '{{company_name}}', coalesce(b.company_name, '')),
               '{{position}}', 'Software Engineer') AS subject,
       replace(replace(replace(replace(coalesce(tpl.body, ''), '{{company_name}}', coalesce(b.company_name, '')),
               '{{hr_email}}', coalesce(b.hr_email, '')), '{{hr_name}}', 'HR Manager'),
               '{{position}}', 'Software Engineer') AS content
FROM b CROSS JOIN n CROSS JOIN tpl LEFT JOIN s ON n.n > 0 AND s.slot = b.k % n.n
"""


PLAN_DAILY_BATCH_SQL = _plan_sql()
