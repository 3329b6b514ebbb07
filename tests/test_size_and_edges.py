"""Results that must hold beyond small, clean inputs: numbering, empty tables, NULL keys, odd spellings."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from dispatchlens import schemas
from dispatchlens.functions.time import DEFAULT_AS_OF
from dispatchlens.operators import contacts, ledger
from dispatchlens.operators.ordering import assign_dense_ids
from dispatchlens.operators.outcomes import exhausted_senders, sender_cooldowns
from dispatchlens.session import shared_folder
from dispatchlens.sources.files import read_text_log
from dispatchlens.sources.tables import Tables
from dispatchlens.store import VersionedStore
from dispatchlens.streaming import jobs as streams
from tests.helpers import norm_rows


def _work(spark, name: str) -> str:
    return f"{shared_folder(spark)}/tests/{name}-{uuid.uuid4().hex[:8]}"


def test_ids_are_dense_and_ordered_on_many_rows_with_payload(spark):
    n = 200_000
    rows = spark.range(n).select(F.xxhash64("id").alias("k"), F.repeat(F.col("id").cast("string"), 5).alias("payload"), F.rand(3).alias("noise"))
    got = assign_dense_ids(rows, ["k"], "n", num_partitions=8).select("n", "k", "payload").toPandas().sort_values("n")
    assert got["n"].tolist() == list(range(1, n + 1))
    assert got["k"].is_monotonic_increasing and got["payload"].nunique() == n


def test_long_text_logs_keep_their_line_numbers(spark):
    folder = _work(spark, "logs")
    local = folder.removeprefix("file:")
    os.makedirs(local)
    for name in ("a", "b"):
        with open(f"{local}/{name}.log", "w", encoding="utf-8") as f:
            f.writelines(f"{name} {i}\n" for i in range(1, 60_001))
    lines = read_text_log(spark, [f"{folder}/a.log", f"{folder}/b.log"])
    assert lines.count() == 120_000
    assert lines.where(F.split("line", " ")[1].cast("long") != F.col("line_no")).count() == 0


def test_ledger_stream_starts_from_an_empty_ledger_and_keeps_unnamed_contacts(spark, sf0001):
    t = Tables(spark, sf0001)
    unnamed = t.companies.withColumn("company_name", F.when(F.col("id") % 3 != 0, F.col("company_name")))
    empty = spark.createDataFrame([], schemas.struct(schemas.TABLES["ledger"]))
    work = _work(spark, "empty_ledger")
    middle = t.outcomes.agg(F.percentile_approx("seq", 0.5)).first()[0]
    for part in (F.col("seq") <= middle, F.col("seq") > middle):
        t.outcomes.where(part).coalesce(1).write.mode("append").parquet(f"{work}/in")
    source = streams.table_stream(spark, f"{work}/in", "outcomes", files_per_trigger=1)
    got = streams.stream_ledger(source, unnamed, empty, VersionedStore(spark, f"{work}/out"), f"{work}/cp")
    want = ledger.upsert_ledger(empty, t.outcomes, unnamed)
    assert norm_rows(got.collect()) == norm_rows(want.collect())


def test_attempts_without_a_date_stay_one_row_over_micro_batches(spark, sf0001):
    undated = Tables(spark, sf0001).sent_emails.limit(4).withColumn("sent_date", F.lit(None).cast("timestamp"))
    work = _work(spark, "undated")
    for _ in range(3):
        undated.coalesce(1).write.mode("append").parquet(f"{work}/in")
    source = streams.table_stream(spark, f"{work}/in", "sent_emails", files_per_trigger=1)
    rows = streams.stream_daily_trends(source, VersionedStore(spark, f"{work}/out"), f"{work}/cp").collect()
    assert [(r.date, r.total_sent) for r in rows] == [(None, 12)]


def test_exhausted_senders_agree_with_cooldown_intervals_at_their_edges(spark):
    day, second = dt.timedelta(hours=24), dt.timedelta(seconds=1)
    at = DEFAULT_AS_OF
    times = {"now": [at], "just_over": [at - day], "just_inside": [at - day + second], "bridged": [at - day, at], "later": [at + second],
             "bridged_over_now": [at - day + second, at + second]}
    rows = [(i, t, 1, f"{name}@example.com", False, "quota exceeded") for i, (name, t) in enumerate((n, t) for n, ts in times.items() for t in ts)]
    outcomes = spark.createDataFrame(rows, "seq long, ts timestamp, company_id long, sender_email string, success boolean, raw_error string")
    want = {r.sender_email for r in sender_cooldowns(outcomes, at).where("open_at_as_of").collect()}
    assert {r.sender_email for r in exhausted_senders(outcomes, at).collect()} == want
    assert want == {f"{n}@example.com" for n in ("now", "just_inside", "bridged", "bridged_over_now")}


def test_a_sheet_without_a_required_column_stops_the_load(spark):
    from dispatchlens import jobs
    from tests.test_workbooks import _write_xlsx

    folder = _work(spark, "sheets")
    local = folder.removeprefix("file:")
    os.makedirs(local)

    def sheet(*cells: str) -> str:
        row = "".join(f'<c r="{c}1" t="inlineStr"><is><t>{v}</t></is></c>' for c, v in zip("AB", cells, strict=True))
        return f'<row r="1">{row}</row><row r="2">{row.replace("1&quot;", "2")}</row>'

    _write_xlsx(f"{local}/good.xlsx", [], sheet("company_name", "hr_email"))
    _write_xlsx(f"{local}/bad.xlsx", [], sheet("company_name", "address"))
    with pytest.raises(Exception, match=r"bad\.xlsx lacks required columns: hr_email"):
        jobs.load_contact_workbooks(spark, folder)
