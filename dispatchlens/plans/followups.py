"""Follow-up messages to contacts that were mailed and have waited long enough."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispatchlens.functions.time import DEFAULT_AS_OF, as_utc
from dispatchlens.operators.ordering import assign_dense_ids
from dispatchlens.plans.backlog import dealt_to_runs
from dispatchlens.plans.batch import chosen_template, rendered_message


def plan_followups(contacts: DataFrame, attempts: DataFrame, accounts: DataFrame, templates: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                   wait_days: int = 7, daily_limit: int = 500, template: str = "follow_up") -> DataFrame:
    """One message for every contact that is due, those who wait longest first.

    A contact is due if a message got through, its last attempt is ``wait_days`` times 24 hours
    old, and it got no follow-up yet.
    """
    chosen = chosen_template(templates, template)
    tried = attempts.groupBy("company_id").agg(F.max("sent_date").alias("last_attempt"), F.max(F.col("status") == "sent").alias("reached"), F.max(F.coalesce("is_followup", F.lit(False))).alias("followed"))
    due = tried.where(F.col("reached") & ~F.col("followed") & (F.col("last_attempt") <= F.lit(as_utc(as_of) - dt.timedelta(days=wait_days)))).select("company_id", "last_attempt")
    people = due.join(contacts.select(F.col("id").alias("company_id"), "company_name", "hr_email"), "company_id")
    placed = dealt_to_runs(assign_dense_ids(people, ["last_attempt", "company_id"], "rank"), accounts, as_of, daily_limit)
    return placed.crossJoin(F.broadcast(chosen)).select("company_id", "last_attempt", "run_no", "run_at", "place", "sender_email", F.col("hr_email").alias("to_email"), *rendered_message())


PLAN_FOLLOWUPS_SQL = """
WITH t AS (SELECT company_id, max(timezone('UTC', sent_date)) AS last_attempt FROM sent_emails GROUP BY company_id
           HAVING count(*) FILTER (WHERE status = 'sent') > 0 AND count(*) FILTER (WHERE is_followup) = 0 AND last_attempt <= TIMESTAMP '2024-03-24 23:59:59'),
p AS (SELECT c.*, last_attempt, row_number() OVER (ORDER BY last_attempt, id) - 1 AS r FROM t JOIN companies c ON c.id = t.company_id),
a AS (SELECT sender_email, row_number() OVER (ORDER BY pos) - 1 AS k, count(*) OVER () AS n FROM sender_accounts WHERE coalesce(enabled, true)),
d AS (SELECT row_number() OVER (ORDER BY day) AS run_no, day FROM range(TIMESTAMP '2024-04-01 09:00:00', TIMESTAMP '2034-04-01', INTERVAL 1 DAY) x(day) WHERE isodow(day) < 6)
SELECT id AS company_id, last_attempt, run_no, day AS run_at, r % 500 AS place, sender_email, hr_email AS to_email,
       replace(replace(coalesce(subject, ''), '{company_name}', coalesce(company_name, '')), '{position}', 'Software Engineer') AS subject,
       replace(replace(replace(replace(coalesce(body, ''), '{company_name}', coalesce(company_name, '')), '{hr_email}', coalesce(hr_email, '')),
               '{hr_name}', 'HR Manager'), '{position}', 'Software Engineer') AS content
FROM p JOIN templates t ON t.name = 'follow_up' JOIN d ON run_no = r // 500 + 1 LEFT JOIN a ON (r % 500) % n = k
"""
