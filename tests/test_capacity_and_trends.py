"""Sender capacity, cooldown breaches, the attempt cube and rate shifts. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter

from dispatchlens import jobs, schemas
from dispatchlens.operators import attempts, campaigns, cooldowns, outcomes, trends
from dispatchlens.plans import capacity
from dispatchlens.sources.tables import Tables
from tests.helpers import norm_rows

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _accounts(spark, rows):
    return spark.createDataFrame([(pos, None, None, None, address, None, None, None, None, enabled) for pos, address, enabled in rows], schemas.SENDER_ACCOUNTS)


def test_no_sender_exceeds_its_cap(spark):
    people = spark.createDataFrame([(i, "a", "", "", "", None, "", None, 0, None, "failed", None, None) for i in range(3, 1503)], schemas.COMPANIES)
    accounts = _accounts(spark, [(2, "a@gmail.com", None), (1, "b@other.io", True), (0, "c@outlook.com", False), (5, "B@OTHER.io", True)])
    plan = capacity.sender_capacity_plan(people, accounts).collect()
    assert sorted(r.company_id for r in plan) == list(range(3, 1503))
    assert Counter((r.day_no, r.sender_email) for r in plan) == {(d, s): n for d in (1, 2) for s, n in (("a@gmail.com", 500), ("b@other.io", 100))} | {(3, "a@gmail.com"): 200, (3, "b@other.io"): 100}
    assert [r.sender_email[0] for r in sorted(plan, key=lambda r: r.company_id)[:4]] == ["b", "a", "b", "a"]
    assert {r.day_no: r.send_at for r in plan} == {n: dt.datetime(2024, 4, n, 9) for n in (1, 2, 3)}
    assert {(r.day_no, r.send_at, r.sender_email) for r in capacity.sender_capacity_plan(people, accounts.limit(0)).collect()} == {(None, None, None)}


def test_sends_during_cooldowns_equal_all_pairs(spark):
    pick = random.Random(2)
    rows = [(i, T0 + dt.timedelta(hours=pick.randint(0, 400)), i, pick.choice(["a", "A", "b"]), (ok := pick.random() < 0.9), None if ok else pick.choice(["quota", "x"])) for i in range(600)]
    events = spark.createDataFrame([*rows, *rows[:50]], schemas.OUTCOMES)
    rests = [(r.sender_email, r.start_ts, r.end_ts) for r in outcomes.sender_cooldowns(events).collect()]
    want = [(seq, ts, sender, contact, ok, start, end) for seq, ts, contact, sender, ok, _ in rows for s, start, end in rests if s == sender and start < ts.replace(tzinfo=None) < end]
    got = cooldowns.sends_during_cooldown(events).collect()
    assert norm_rows(got) == norm_rows(want) != []


def test_subtotals_equal_the_separate_reports(spark, sf0001):
    t = Tables(spark, sf0001)
    cube = jobs.attempt_cube(spark, sf0001).collect()
    total = [r for r in cube if r.all_campaigns and r.all_templates and r.all_dates]
    stats = campaigns.campaign_stats(t.sent_emails, t.campaigns).first()
    assert [(r.total_sent, r.successful, r.failed) for r in total] == [(stats.total_sent, stats.total_successful, stats.total_failed)]
    by_day = {(r.date, r.total_sent, r.successful) for r in cube if r.all_campaigns and r.all_templates and not r.all_dates}
    assert by_day >= {(r.date, r.total_sent, r.successful) for r in attempts.daily_trends(t.sent_emails, days=None).collect()}
    without = [r for r in cube if r.campaign_id is None and not r.all_campaigns and r.all_templates and r.all_dates]
    assert [r.total_sent for r in without] == [t.sent_emails.where("campaign_id is null").count()]


def test_cube_counts_contacts_without_a_row_for_each_subtotal(spark, monkeypatch):
    monkeypatch.setattr(trends, "TASK_ATTEMPTS", 50)
    pick = random.Random(5)
    rows = [(i, pick.choice([1, 2, None]), pick.choice([None, *range(9)]), "a", "a", pick.choice(["x", "y", None]), T0 + dt.timedelta(days=pick.randint(0, 2)), "sent", None, False) for i in range(300)]
    cube = trends.attempt_cube(spark.createDataFrame(rows, schemas.ATTEMPTS))
    want = {}
    for _, campaign, contact, _, _, template, sent, *_ in rows:
        for kept in range(8):
            group = tuple((v, False) if kept >> i & 1 else (None, True) for i, v in enumerate((campaign, template, sent.date())))
            want.setdefault(group, set()).update({contact} - {None})
    got = {((r.campaign_id, r.all_campaigns), (r.template, r.all_templates), (r.date, r.all_dates)): r.contacts for r in cube.collect()}
    assert got == {group: len(contacts) for group, contacts in want.items()}
    expanded = [line for line in cube._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Expand" in line]
    assert expanded and not any("company_id" in line for line in expanded)


def _periods(days: list[tuple[int, int]], least: float) -> list[tuple]:
    """Plain form of the cuts: every likelihood anew from all days."""
    def fit(part: list) -> float:
        n, s = (sum(x) for x in zip(*part))
        return (s * math.log(s / n) if s else 0) + ((n - s) * math.log((n - s) / n) if n > s else 0)

    scores = [2 * (fit(days[:i]) + fit(days[i:]) - fit(days)) for i in range(1, len(days))]
    if not scores or max(scores) < least:
        return [len(days)]
    at = scores.index(max(scores)) + 1
    return [*_periods(days[:at], least), *_periods(days[at:], least)]


def test_planted_shifts_are_found(spark):
    pick = random.Random(3)
    rates = {1: [0.9] * 20 + [0.5] * 15 + [0.8] * 10, 2: [0.7] * 40, 3: [1.0], 4: [0.0] * 3 + [1.0] * 3, None: [0.1, 0.9]}
    days = {c: [(40, sum(pick.random() < p for _ in range(40))) for p in rate] for c, rate in rates.items()}
    rows = [(0, c, 1, "a", "a", None, T0 + dt.timedelta(days=d), "sent" if k < good else "failed", None, False) for c, some in days.items() for d, (n, good) in enumerate(some) for k in range(n)]
    got = trends.success_rate_shifts(spark.createDataFrame(rows, schemas.ATTEMPTS)).orderBy("campaign_id", "first_date").collect()
    lengths = {c: [(r.last_date - r.first_date).days + 1 for r in got if r.campaign_id == c] for c in (1, 2, 3, 4)}
    assert lengths == {c: _periods(days[c], 20) for c in (1, 2, 3, 4)}
    assert [len(lengths[c]) for c in (1, 2, 3, 4)] == [3, 1, 1, 2]
    assert len(got) == 7 and all((r.score is None) == (r.first_date == T0.date()) for r in got)
