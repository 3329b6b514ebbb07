"""One full sending cycle on invented rows: plan, deliver, record, verify."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from dispatchlens import schemas
from dispatchlens.operators import contacts, ledger
from dispatchlens.plans import batch

UTC = dt.timezone.utc
AS_OF = dt.datetime(2024, 3, 31, 23, 59, 59, tzinfo=UTC)
YESTERDAY = dt.datetime(2024, 3, 30, 10, 0, tzinfo=UTC)


def test_plan_deliver_record_keeps_tables_consistent(spark):
    contact_rows, ledger_rows = [], []
    for i in range(1, 21):
        attempted = i <= 5
        contact_rows.append(tuple({
            "id": i, "company_name": f"Company {i}", "hr_email": f"hr{i}@example.com", "email_sent": 0,
            "sent_timestamp": YESTERDAY if attempted else None, "status": "sent" if attempted else "pending",
        }.get(c) for c in schemas.COMPANY_COLUMNS))
        if attempted:
            ledger_rows.append((100 + i, None, i, f"Company {i}", f"hr{i}@example.com", None, YESTERDAY, "sent",
                                None, False))
    cs = spark.createDataFrame(contact_rows, schemas.COMPANIES)
    led = spark.createDataFrame(ledger_rows, schemas.ATTEMPTS)
    start = contacts.consistency_check(cs, led, AS_OF).first()
    assert start.companies_tracking_match and start.today_match

    accounts = spark.createDataFrame([(0, "a", None, None, "s0@example.org", None, None, None, None, True),
                                      (1, "b", None, None, "s1@example.org", None, None, None, None, True)],
                                     schemas.SENDER_ACCOUNTS)
    templates = spark.createDataFrame([("default", "Hello {company_name}", "Dear {hr_name}", False, None)],
                                      schemas.TEMPLATES)
    no_outcomes = spark.createDataFrame([], schemas.OUTCOMES)
    plan = batch.plan_daily_batch(cs, no_outcomes, accounts, templates, AS_OF, daily_limit=8)
    planned = [r.company_id for r in plan.orderBy("seq_in_batch").collect()]
    assert planned == list(range(6, 14))

    # Delivery results made up for the test: alternate success and failure, plus a
    # quota failure for a contact outside the plan, which must change nothing.
    delivered = plan.select(
        (F.col("seq_in_batch") + 1).alias("seq"),
        (F.lit(AS_OF) - F.expr("INTERVAL 1 HOUR")).alias("ts"),
        F.col("company_id"),
        F.col("sender_email"),
        (F.col("seq_in_batch") % 2 == 0).alias("success"),
        F.when(F.col("seq_in_batch") % 2 == 0, F.lit(None)).otherwise(F.lit("mailbox full")).alias("raw_error"),
    )
    quota = spark.createDataFrame([(99, AS_OF - dt.timedelta(minutes=5), 15, "s0@example.org", False,
                                    "Daily limit exceeded")], schemas.OUTCOMES)
    outs = delivered.unionByName(quota)

    new_contacts = ledger.record_outcomes(cs, outs)
    new_ledger = ledger.upsert_ledger(led, outs, cs)
    after = contacts.consistency_check(new_contacts, new_ledger, AS_OF).first()
    assert after.sent_companies == 13 and after.tracking_records == 13
    assert after.sent_today == 8 and after.tracking_today == 8
    assert after.companies_tracking_match and after.today_match
    checks = ledger.verify_batch(outs, new_contacts, new_ledger).collect()
    assert sorted(r.company_id for r in checks) == planned
    assert all(r.match for r in checks)
    assert new_contacts.where(F.col("id") == 15).first().status == "pending"
