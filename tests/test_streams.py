"""Streaming jobs equal their batch forms, across micro-batch boundaries and restarts."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from dispatchlens.operators import attempts, ledger
from dispatchlens.session import shared_folder
from dispatchlens.sources.tables import Tables
from dispatchlens.store import VersionedStore
from dispatchlens.streaming import jobs as streams
from tests.helpers import norm_rows


def _chunks(df, parts: int, order: str):
    """``df`` cut into ``parts`` consecutive ranges of ``order``."""
    lo, hi = df.agg(F.min(order), F.max(order)).first()
    step = (hi - lo) // parts + 1
    return [df.where((F.col(order) >= lo + i * step) & (F.col(order) < lo + (i + 1) * step)) for i in range(parts)]


def _chunked(spark, df, folder: str, parts: int, order: str) -> None:
    """Write ``df`` as ``parts`` files in ``order``, oldest first."""
    for chunk in _chunks(df, parts, order):
        chunk.coalesce(1).write.mode("append").parquet(folder)


def _work(spark, name: str) -> str:
    return f"{shared_folder(spark)}/tests/{name}-{uuid.uuid4().hex[:8]}"


def test_stream_ledger_equals_batch_after_restart(spark, sf0001):
    t = Tables(spark, sf0001)
    work = _work(spark, "stream_ledger")
    store = VersionedStore(spark, work + "/out")
    cp = work + "/cp"
    parts = _chunks(t.outcomes, 4, "seq")
    # The first run sees two files, one per micro-batch, then stops.
    for chunk in parts[:2]:
        chunk.coalesce(1).write.mode("append").parquet(work + "/in")
    src = streams.table_stream(spark, work + "/in", "outcomes", files_per_trigger=1)
    streams.stream_ledger(src, t.companies, t.ledger, store, cp)
    assert len(store.published_versions()) == 2
    # The restart resumes from the checkpoint and only processes the new files.
    for chunk in parts[2:]:
        chunk.coalesce(1).write.mode("append").parquet(work + "/in")
    src = streams.table_stream(spark, work + "/in", "outcomes", files_per_trigger=1)
    final = streams.stream_ledger(src, t.companies, t.ledger, store, cp)
    assert len(store.published_versions()) == 4
    want = ledger.upsert_ledger(t.ledger, t.outcomes, t.companies)
    assert norm_rows(final.collect()) == norm_rows(want.collect())
    contacts_now = streams.contacts_as_of(store, store.latest_version())
    assert norm_rows(contacts_now.collect()) == norm_rows(ledger.record_outcomes(t.companies, t.outcomes).collect())


def test_replayed_micro_batch_changes_nothing(spark, sf0001):
    t = Tables(spark, sf0001)
    work = _work(spark, "replay")
    store = VersionedStore(spark, work + "/out")
    t.outcomes.write.parquet(work + "/in")
    src = streams.table_stream(spark, work + "/in", "outcomes")
    streams.stream_ledger(src, t.companies, t.ledger, store, work + "/cp")
    before = store.published_versions()
    # A fresh checkpoint replays batch 0: it is already published and is skipped.
    src = streams.table_stream(spark, work + "/in", "outcomes")
    streams.stream_ledger(src, t.companies, t.ledger, store, work + "/cp-replay")
    assert store.published_versions() == before


def test_stream_daily_trends_equals_batch(spark, sf0001):
    t = Tables(spark, sf0001)
    work = _work(spark, "trends")
    _chunked(spark, t.sent_emails, work + "/in", 3, "id")
    src = streams.table_stream(spark, work + "/in", "sent_emails", files_per_trigger=1)
    got = streams.stream_daily_trends(src, VersionedStore(spark, work + "/out"), work + "/cp")
    want = attempts.daily_trends(t.sent_emails, days=None)
    assert norm_rows(got.collect()) == norm_rows(want.collect())


def test_stream_sender_counts_within_bounds(spark, sf0001):
    import datetime as dt

    import pandas as pd

    t = Tables(spark, sf0001)
    work = _work(spark, "counts")
    _chunked(spark, t.outcomes, work + "/in", 3, "seq")
    src = streams.table_stream(spark, work + "/in", "outcomes", files_per_trigger=1)
    got = {(r.sender_email, r.day): r.attempts
           for r in streams.stream_sender_counts(src, VersionedStore(spark, work + "/out"), work + "/cp").collect()}
    pdf = t.outcomes.select("seq", "ts", "sender_email").toPandas().drop_duplicates("seq").sort_values("seq")
    pdf["day"] = pd.to_datetime(pdf["ts"]).dt.date
    prior = pdf["ts"].cummax().shift(1)
    pdf["on_time"] = prior.isna() | (pdf["ts"] >= prior - dt.timedelta(days=1))
    full = pdf.groupby(["sender_email", "day"])["seq"].nunique().to_dict()
    on_time = pdf[pdf["on_time"]].groupby(["sender_email", "day"])["seq"].nunique().to_dict()
    assert got
    for key, n in full.items():
        assert on_time.get(key, 0) <= got.get(key, 0) <= n


def test_streamed_cooldowns_are_the_closed_batch_intervals(spark, sf0001):
    from dispatchlens.operators import outcomes

    t = Tables(spark, sf0001)
    work = _work(spark, "cooldowns")
    _chunked(spark, t.outcomes, work + "/in", 3, "seq")
    src = streams.table_stream(spark, work + "/in", "outcomes", files_per_trigger=1)
    got = streams.stream_closed_cooldowns(src, VersionedStore(spark, work + "/out"), work + "/cp", lateness="7 days")
    streamed = {(r.sender_email, r.start_ts): (r.end_ts, r.events) for r in got.collect()}
    batch = {(r.sender_email, r.start_ts): (r.end_ts, r.events) for r in outcomes.sender_cooldowns(t.outcomes).collect()}
    assert streamed
    assert all(batch.get(k) == v for k, v in streamed.items())


def test_stream_ledger_with_many_segments_equals_batch(spark, sf0001, monkeypatch):
    # Narrow segments so micro-batches touch different subsets of many segments.
    monkeypatch.setattr(streams, "SEGMENT_IDS", 8)
    t = Tables(spark, sf0001)
    work = _work(spark, "segments")
    store = VersionedStore(spark, work + "/out")
    for chunk in _chunks(t.outcomes, 5, "seq"):
        chunk.coalesce(1).write.mode("append").parquet(work + "/in")
    src = streams.table_stream(spark, work + "/in", "outcomes", files_per_trigger=1)
    final = streams.stream_ledger(src, t.companies, t.ledger, store, work + "/cp")
    assert len(store.published_versions()) == 5
    want = ledger.upsert_ledger(t.ledger, t.outcomes, t.companies)
    assert norm_rows(final.collect()) == norm_rows(want.collect())
    contacts_now = streams.contacts_as_of(store, store.latest_version())
    assert norm_rows(contacts_now.collect()) == norm_rows(ledger.record_outcomes(t.companies, t.outcomes).collect())
