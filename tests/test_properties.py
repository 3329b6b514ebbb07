"""Properties checked against brute-force Python on small made-up rows, and invariants of the jobs
(idempotent get-or-create and ledger sync, balanced sender rotation, sketch error bounds)."""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd
from pyspark.sql import functions as F

from dispatchlens import schemas
from dispatchlens.operators import contacts, identity, outcomes
from dispatchlens.operators.ordering import assign_dense_ids, running_aggregate
from dispatchlens.sources.tables import Tables
from tests.helpers import norm_rows

UTC = dt.timezone.utc


def test_dense_ids_follow_order_and_base(spark):
    rnd = random.Random(7)
    keys = rnd.sample(range(10_000), 500)
    df = spark.createDataFrame([(k, f"r{k}") for k in keys], "k long, v string").repartition(13)
    base = spark.createDataFrame([(41,)], "b long")
    got = {r.k: r.id for r in assign_dense_ids(df, ["k"], "id", base, num_partitions=5).collect()}
    want = {k: 41 + i + 1 for i, k in enumerate(sorted(keys))}
    assert got == want


def test_running_aggregate_matches_pandas(spark):
    rnd = random.Random(3)
    rows = [(g, i, rnd.randint(-50, 50)) for g in ("a", "b") for i in rnd.sample(range(200), 60)]
    df = spark.createDataFrame(rows, "g string, o long, v long")
    pdf = pd.DataFrame(rows, columns=["g", "o", "v"]).sort_values(["g", "o"])
    pdf["incl"] = pdf.groupby("g")["v"].cumsum()
    pdf["prev_max"] = pdf.groupby("g")["v"].transform(lambda s: s.cummax().shift(1))
    sums = running_aggregate(df, ["g"], "o", F.col("v"), "sum", "s", inclusive=True, block_size=8)
    maxes = running_aggregate(df, ["g"], "o", F.col("v"), "max", "m", inclusive=False, block_size=8)
    got_s = {(r.g, r.o): r.s for r in sums.collect()}
    got_m = {(r.g, r.o): r.m for r in maxes.collect()}
    for r in pdf.itertuples():
        assert got_s[(r.g, r.o)] == r.incl
        want = None if pd.isna(r.prev_max) else int(r.prev_max)
        assert got_m[(r.g, r.o)] == want


def _union_find(rows):
    parent = {i: i for i, _, _ in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for i, name, email in rows:
        for key in (("n", (name or "").strip().lower()), ("e", (email or "").strip().lower())):
            if key[1] == "":
                continue
            if key in owner:
                a, b = find(i), find(owner[key])
                parent[max(a, b)] = min(a, b)
            else:
                owner[key] = i
    comp = {i: find(i) for i in parent}
    sizes = pd.Series(list(comp.values())).value_counts().to_dict()
    return {i: (c, sizes[c]) for i, c in comp.items()}


def test_identity_clusters_match_union_find(spark):
    rnd = random.Random(11)
    rows = []
    for i in range(1, 301):
        name = rnd.choice([f"Co{i}", f"Co{rnd.randint(1, 40)}", f" co{rnd.randint(1, 40)} ", ""])
        email = rnd.choice([f"hr{i}@example.com", "jobs@example.org", f"HR{rnd.randint(1, 60)}@example.com ", None])
        rows.append((i, name, email))
    # A chain: each contact shares its address with the next and its name with the previous.
    rows += [(1000 + k, f"chain{k // 2}", f"link{(k + 1) // 2}@example.com") for k in range(30)]
    df = spark.createDataFrame([(i, n, e) for i, n, e in rows], "id long, company_name string, hr_email string")
    got = {r.id: (r.cluster_id, r.cluster_size) for r in identity.contact_identity_clusters(df).collect()}
    assert got == _union_find(rows)


def test_gaps_match_brute_force_across_buckets(spark):
    rnd = random.Random(5)
    base = dt.datetime(2024, 1, 1, tzinfo=UTC)
    rows = []
    for seq in range(400):
        t = base + dt.timedelta(seconds=rnd.randint(0, 7200))
        rows.append((seq, t, 1, rnd.choice(["a@example.org", "b@example.org"]), True, None))
    rows.append(rows[10])  # a replayed copy
    df = spark.createDataFrame(rows, schemas.OUTCOMES)
    got = outcomes.send_gaps(df, bucket=dt.timedelta(minutes=7))
    got = sorted((r.sender_email, round(r.gap, 6)) for r in got.collect())
    pdf = pd.DataFrame(rows[:-1], columns=["seq", "ts", "c", "s", "ok", "e"]).sort_values(["s", "ts", "seq"])
    pdf["gap"] = pdf.groupby("s")["ts"].diff().dt.total_seconds()
    want = sorted((s, round(g, 6)) for s, g in zip(pdf["s"], pdf["gap"]) if not pd.isna(g))
    assert got == want


def test_results_do_not_change_under_repartition(spark, sf0001):
    raw = Tables(spark, sf0001).raw_contacts
    a = contacts.load_contacts(raw).collect()
    b = contacts.load_contacts(raw.repartition(7)).collect()
    assert norm_rows(a) == norm_rows(b)


def test_load_contacts_is_idempotent_on_its_output_keys(spark, sf0001):
    raw = Tables(spark, sf0001).raw_contacts
    loaded = contacts.load_contacts(raw)
    assert loaded.count() == loaded.select("company_name", "hr_email").distinct().count()
    ids = [r.id for r in loaded.select("id").collect()]
    assert sorted(ids) == list(range(1, len(ids) + 1))


def test_ledger_sync_leaves_nothing_missing(spark, sf001):
    from dispatchlens.operators import ledger

    t = Tables(spark, sf001)
    added = ledger.sync_missing_ledger(t.companies, t.ledger)
    assert added.count() > 0
    synced = t.ledger.unionByName(spark.createDataFrame(added.collect(), added.schema))
    assert ledger.missing_from_ledger(t.companies, synced).count() == 0
    assert ledger.sync_missing_ledger(t.companies, synced).count() == 0


def test_sender_loads_differ_by_at_most_one(spark, sf001):
    from dispatchlens.plans import batch

    t = Tables(spark, sf001)
    plan = batch.plan_daily_batch(t.companies, t.outcomes, t.sender_accounts, t.templates)
    loads = [r["count"] for r in plan.groupBy("sender_email").count().collect()]
    assert loads and max(loads) - min(loads) <= 1


def test_approx_daily_recipients_within_five_percent(spark, sf001):
    from dispatchlens.functions.text import normalize_key_nonempty
    from dispatchlens.functions.time import utc_date
    from dispatchlens.operators import attempts

    emails = Tables(spark, sf001).sent_emails
    got = {r.date: (r.attempts, r.recipients) for r in attempts.approx_daily_recipients(emails).collect()}
    exact = {r.date: (r.n, r.d) for r in emails.where(F.col("sent_date").isNotNull()).groupBy(
        utc_date("sent_date").alias("date")).agg(F.count(F.lit(1)).alias("n"),
                                                  F.count_distinct(normalize_key_nonempty("hr_email")).alias("d")).collect()}
    assert set(got) == set(exact)
    for day, (n, d) in exact.items():
        assert got[day][0] == n
        assert abs(got[day][1] - d) <= 0.05 * d


def _python_label(n: int) -> str:
    # Divide by 1024 while at least 1024 and below GB; one decimal as Python prints it.
    if n == 0:
        return "0 B"
    value, units = float(n), ["B", "KB", "MB", "GB"]
    i = 0
    while value >= 1024 and i < len(units) - 1:
        value /= 1024
        i += 1
    return f"{value:.1f} {units[i]}"


def test_size_labels_round_like_python(spark):
    from dispatchlens.functions.text import format_size

    rnd = random.Random(13)
    sizes = [rnd.randint(0, 10 ** rnd.randint(1, 13)) for _ in range(3000)]
    sizes += [1023, 1024, 1075, 1126, 1177, 1024 ** 2 - 1, 1024 ** 3, 1024 ** 4, 5 * 1024 ** 5]
    df = spark.createDataFrame([(s,) for s in sizes], "n long")
    got = [r.s for r in df.select(format_size("n").alias("s")).collect()]
    assert got == [_python_label(s) for s in sizes]
