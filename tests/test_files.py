"""Side files round-trip exactly. All names and addresses here are made up for the tests."""

from __future__ import annotations

import json
import os
import uuid

from dispatchlens.session import shared_folder
from dispatchlens.sources.files import (
    read_exhausted_senders, read_send_log_csv, read_sender_accounts, read_text_log, write_send_log_csv,
)
from dispatchlens.sources.tables import Tables
from dispatchlens.operators import ledger


def _work(spark, name):
    path = f"{shared_folder(spark)}/tests/{name}-{uuid.uuid4().hex[:8]}"
    return path


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def test_send_log_csv_round_trip_keeps_text_exactly(spark):
    rows = [
        ("s@example.org", "a@example.com", "2024-01-01 00:00:01", "success", 'Comma, Quote " Inc'),
        ("s@example.org", " b@example.com ", "2024-01-01 00:00:02", "failed", "Line\nBreak\r\nCo"),
        ("s@example.org", "c@example.com", "2024-01-01 00:00:03", "Success", "  padded  "),
        ("s@example.org", "", "", "failed", ""),
    ]
    df = spark.createDataFrame(rows, "sender_email string, recipient_email string, date_sent string, status string, "
                                     "company_name string")
    path = _work(spark, "csv")
    write_send_log_csv(df, path)
    back = read_send_log_csv(spark, path)
    assert sorted(map(tuple, back.collect())) == sorted(rows)


def test_processed_outcomes_round_trip_through_csv(spark, sf0001):
    t = Tables(spark, sf0001)
    lines = ledger.send_log_rows(t.outcomes, t.companies)
    path = _work(spark, "csv2")
    write_send_log_csv(lines, path)
    back = read_send_log_csv(spark, path)
    cols = ["sender_email", "recipient_email", "date_sent", "status", "company_name"]
    assert sorted(map(tuple, back.select(cols).collect())) == sorted(map(tuple, lines.select(cols).collect()))


def test_accounts_file_keeps_order_and_never_reads_secrets(spark):
    folder = _local(_work(spark, "accounts"))
    os.makedirs(folder)
    accounts = {"email_accounts": [
        {"id": "a", "sender_email": "a@example.org", "password": "made-up-not-real", "enabled": True},
        {"id": "b", "sender_email": "b@example.org", "smtp_port": 465, "daily_limit_range": [1, 2]},
    ]}
    with open(os.path.join(folder, "accounts.json"), "w") as fh:
        json.dump(accounts, fh, indent=2)
    df = read_sender_accounts(spark, folder)
    assert "password" not in df.columns
    assert [(r.pos, r.sender_email, r.smtp_port) for r in df.orderBy("pos").collect()] == [
        (0, "a@example.org", None), (1, "b@example.org", 465)]


def test_exhausted_file_variants(spark):
    folder = _local(_work(spark, "exhausted"))
    os.makedirs(folder)
    good, bad = os.path.join(folder, "good.json"), os.path.join(folder, "bad.json")
    with open(good, "w") as fh:
        json.dump(["a@example.org", "a@example.org", "b@example.org"], fh)
    with open(bad, "w") as fh:
        fh.write('["a@example.org", ')
    assert sorted(r[0] for r in read_exhausted_senders(spark, good).collect()) == ["a@example.org", "b@example.org"]
    assert read_exhausted_senders(spark, bad).count() == 0
    assert read_exhausted_senders(spark, os.path.join(folder, "missing.json")).count() == 0


def test_text_log_numbers_lines_per_file(spark):
    folder = _local(_work(spark, "logs"))
    os.makedirs(folder)
    for name, n in (("x_scheduler_audit.log", 5), ("y_login_audit.log", 3)):
        with open(os.path.join(folder, name), "w") as fh:
            fh.write("\n".join(f"line {i}" for i in range(1, n + 1)) + "\n")
    df = read_text_log(spark, folder)
    got = sorted((os.path.basename(r.log_name), r.line_no, r.line) for r in df.collect())
    want = sorted([("x_scheduler_audit.log", i, f"line {i}") for i in range(1, 6)]
                  + [("y_login_audit.log", i, f"line {i}") for i in range(1, 4)])
    assert got == want


def test_csv_send_log_ingest_numbers_lines_in_file_order(spark, sf0001):
    from dispatchlens import jobs

    t = Tables(spark, sf0001)
    log = t.send_log.orderBy("line_no")
    path = _work(spark, "csvlog")
    # One file in line order, so line numbers from the file match the table's order.
    write_send_log_csv(log.coalesce(1), path)
    typed = jobs.ingest_send_log_csv(spark, path)
    want = jobs.ingest_send_log(spark, sf0001)
    n = t.send_log.count()
    got_lines = sorted(r.line_no for r in read_send_log_csv(spark, path, numbered=True).select("line_no").collect())
    assert got_lines == list(range(2, n + 2))
    cols = ["sender_email", "recipient_email", "date_sent", "status", "company_name"]
    assert sorted(map(tuple, typed.select(cols).collect())) == sorted(map(tuple, want.select(cols).collect()))


def test_run_history_straight_from_log_files(spark):
    from dispatchlens import jobs

    folder = _local(_work(spark, "runlogs"))
    os.makedirs(os.path.join(folder, "host1"))
    lines = ["2024-01-01 10:00:00 - Campaign STARTED", "", "2024-01-01 10:00:30 - Campaign ENDED",
             "2024-01-01 11:00:00 - Campaign STARTED"]
    with open(os.path.join(folder, "host1", "scheduler_audit.log"), "w") as fh:
        fh.write("\n".join(lines) + "\n")
    runs = sorted((r.start_line_no, r.duration_seconds) for r in jobs.run_history_from_files(
        spark, os.path.join(folder, "host1", "scheduler_audit.log")).collect())
    assert runs == [(1, 30), (4, None)]


def test_send_log_csv_keeps_null_apart_from_empty(spark):
    df = spark.createDataFrame([("s@example.org", None, "2024-01-01 00:00:01", "success", ""),
                                ("s@example.org", "", "", "failed", None)],
                               "sender_email string, recipient_email string, date_sent string, status string, "
                               "company_name string")
    path = _work(spark, "csvnull")
    write_send_log_csv(df, path)
    back = {r.status: (r.recipient_email, r.date_sent, r.company_name) for r in read_send_log_csv(spark, path).collect()}
    assert back == {"success": (None, "2024-01-01 00:00:01", ""), "failed": ("", "", None)}
