"""Physical plans: no Python evaluation in the jobs, and time filters reach the scan."""

from __future__ import annotations

import pytest

from dispatchlens import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

READ_ONLY_JOBS = [
    jobs.campaign_stats, jobs.campaign_stats_by_campaign, jobs.campaign_emails, jobs.failed_emails,
    jobs.profile_contacts, jobs.email_validity, jobs.pending_contacts, jobs.daily_quota, jobs.industry_profile,
    jobs.sender_status, jobs.run_history, jobs.tail_run_log, jobs.run_progress, jobs.sender_cap_breaches,
    jobs.sender_cooldowns, jobs.send_schedule, jobs.next_run_times, jobs.send_window_flags,
    jobs.validate_attachments, jobs.format_sizes, jobs.sanitize_filenames, jobs.reconcile_send_log_ledger,
    jobs.repeat_contact_attempts, jobs.outcome_replays, jobs.late_outcomes, jobs.approx_daily_recipients,
    jobs.send_gap_quantiles, jobs.sender_daily_mix, jobs.classify_outcomes, jobs.resume_checkpoint,
    jobs.verify_batch, jobs.consistency_check, jobs.sync_summary, jobs.daily_trends, jobs.template_performance,
    jobs.sent_summary, jobs.attempted_report, jobs.sent_report, jobs.daily_series, jobs.campaign_daily_outcomes,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", READ_ONLY_JOBS, ids=[j.__name__ for j in READ_ONLY_JOBS])
def test_no_python_evaluation(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert not [n for n in PYTHON_NODES if n in plan]


def test_time_filter_and_columns_reach_the_scan(spark, sf0001):
    plan = _plan(jobs.daily_trends(spark, sf0001))
    assert "GreaterThanOrEqual(sent_date" in plan
    assert "ReadSchema: struct<sent_date:timestamp,status:string>" in plan


def test_top_k_is_not_a_full_sort(spark, sf0001):
    assert "TakeOrderedAndProject" in _plan(jobs.campaign_emails(spark, sf0001))
