"""All stages of the corpus pipeline over made-up documents: what is kept, masked and packed.

The passwords in the texts are invented.
"""

from __future__ import annotations

import random

import corpus_pipeline
import pyarrow as pa
import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LANGS = {"aa": ["tona", "melo", "sari", "luna", "pado", "rimo"], "zz": ["krüz", "schtol", "wrnk", "pflog", "zwyx", "gröst"]}


def _stages(spark, texts: list[tuple], folder: str) -> dict:
    """What each stage leaves, by its name."""
    spark.createDataFrame([(1, " ".join(f"item{i}" for i in range(20))), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs, left = spark.createDataFrame([(i, t, lang, None, len(t or "")) for i, t, lang in texts], SCHEMA), {}
    for name, stage in corpus_pipeline.STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
        left[name] = docs.collect()
    return left


def test_every_stage_does_its_work(spark, tmp_path):
    pick = random.Random(6)

    def prose(lang: str, size: int = 40) -> str:
        return " ".join(pick.choice(LANGS[lang]) + pick.choice(["", "", "ta", "re"]) for _ in range(size))

    clean = [(i, prose(lang), lang) for i, lang in enumerate(["aa", "zz"] * 30)]
    copy, leak, secret = prose("aa", 100), " ".join(f"item{i}" for i in range(20)), "password = hunter2hunter2"
    odd = [(100, copy, "aa"), (101, copy + " luna", "aa"), (102, copy, None), (100, copy, "aa"),  # one of these stays
           (110, f"{prose('aa')} {leak} {prose('aa')}", "aa"), (111, f"{prose('zz')} {secret} {prose('zz')}", "zz"),
           (None, prose("aa"), "aa"), (None, prose("zz"), "zz"), (5, prose("aa"), "aa"),  # different texts without an id or with the same one
           (120, None, None), (121, "", None), (122, "12 34 --", "aa")]
    left = _stages(spark, [*clean, *odd], str(tmp_path))
    ids = {name: [r.doc_id for r in rows] for name, rows in left.items()}
    assert set(range(60)) < set(ids["language"]) and not {120, 121, 122} & set(ids["language"])
    assert len(ids["near duplicates"]) == len(clean) + 6 and sum(i in (100, 101, 102) for i in ids["near duplicates"]) == 1
    assert set(ids["near duplicates"]) - set(ids["benchmark leaks"]) == {110} and len(ids["benchmark leaks"]) == len(clean) + 5
    before, after = ({(r.doc_id, r.text) for r in left[name]} for name in ("benchmark leaks", "secrets"))
    (masked,) = after - before
    assert masked == (111, next(t for i, t, _ in odd if i == 111).replace(secret, "[REDACTED]"))
    assert all(r.n_chars == len(r.text) for r in left["secrets"])
    packed = left["packing"]
    assert sorted(r.doc_id or -1 for r in packed) == sorted(i or -1 for i in ids["secrets"])
    assert {r.sequence_id for r in packed if r.offset == 0} == {r.sequence_id for r in packed}


def test_no_documents_pass_every_stage(spark, tmp_path):
    assert set(map(len, _stages(spark, [], str(tmp_path)).values())) == {0}


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_stages_keep_the_columns(spark, tmp_path, name):
    docs = spark.createDataFrame([(1, "tona melo sari", "aa", "x", 14)], SCHEMA)
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert dict(corpus_pipeline.STAGES)[name](spark, docs, str(tmp_path)).columns == docs.columns


def test_languages_are_predicted_in_small_batches(spark, tmp_path, monkeypatch):
    """A stand-in for the prediction knows no language in batches over 5 MB; 3,000 texts of 10 kB would make one of 30 MB."""
    def predicted(docs, model, key):
        def task(batches):
            for batch in batches:
                score = 1.0 if batch.nbytes < 5_000_000 else 0.0
                yield pa.record_batch({key: batch[key], "lang_pred": pa.array(["aa"] * batch.num_rows), "score": pa.array([score] * batch.num_rows)})

        return docs.mapInArrow(task, f"{key} long, lang_pred string, score double")

    monkeypatch.setattr(corpus_pipeline, "train_language_model", lambda docs: None)
    monkeypatch.setattr(corpus_pipeline, "predict_languages", predicted)
    docs = spark.range(0, 3000, numPartitions=1).selectExpr("id AS doc_id", "repeat(cast(id % 10 as string), 10000) AS text")
    assert corpus_pipeline.keep_known_languages(spark, docs, str(tmp_path)).count() == 3000
