"""The ready-to-run jobs over small tables, against plain Python. All texts, keys and labels are made up."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib

import numpy as np
import pytest

from dispatchlens.llm import queries
from dispatchlens.sources.tables import table_path

KINDS = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"(AKIA[A-Z0-9]+)",
    "hex": r"([0-9a-f]+)",
}
LEAST = {"assign": 6, "access": 20, "hex": 24}


def _fold(doc_id: int, parts: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % parts


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    pick = random.Random(7)
    sounds = {0: ["lo", "mi", "ra"], 1: ["zk", "vrt", "ush"]}
    texts: dict[int, str | None] = {i: " ".join("".join(pick.choices(sounds[i % 2], k=3)) for _ in range(30)) for i in range(240)}
    for i in range(0, 240, 8):
        texts[i] += " blorfhead gronkwad"  # invented insults
    texts |= {300: None, 301: "", 302: "é password = 'hunter22' then Token:abc", 303: "x AKIA" + "Q7" * 10 + " api_key=" + "0af9" * 8, 304: "12 !",
              305: "one two three four " * 120_000}  # over two megabytes
    return texts


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("tables"))
    docs = [(i, t, None if i >= 300 else ["aa", "bb"][i % 2], "s") for i, t in texts.items()]
    vectors = [(i, [float(x) for x in np.random.default_rng(i).normal(size=4)]) for i in range(120)]
    tables = {
        "documents": (docs, "doc_id long, text string, lang string, source string"),
        "labels": ([(i, int(i % 8 == 0)) for i in range(240)] + [(301, None)], "doc_id long, toxic int"),
        "embeddings": ([*vectors, (150, None), (151, [1.0, None, 0.0, 0.0]), (200, [math.inf, 0.0, 0.0, 0.0])], "vec_id long, embedding array<float>"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(table_path(folder, name))
    return folder


def test_secrets_have_the_digest_of_plain_patterns(spark, folder, texts):
    got = {r.doc_id: r for r in queries.find_document_secrets(spark, folder).collect()}
    assert got.keys() == texts.keys()
    for i, text in texts.items():
        spans = [(m.start(), order, kind, m.end()) for order, kind in enumerate(KINDS) for m in re.finditer(KINDS[kind], text or "") if len(m[1]) >= LEAST[kind]]
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans))
        assert got[i].base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert (got[i].n_assign, got[i].n_access, got[i].n_hex) == tuple(sum(s[2] == kind for s in spans) for kind in KINDS)
    assert (got[302].n_assign, got[303].n_assign, got[303].n_access, got[303].n_hex) == (1, 1, 1, 1)


def test_nearest_vectors_use_whole_numbers(spark, folder):
    rows = {r.vec_id: r.embedding for r in spark.read.parquet(table_path(folder, "embeddings")).where("vec_id < 120").collect()}
    whole = {i: [math.floor(256 * x) for x in v] for i, v in rows.items()}
    want = set()
    for query in (0, 50, 100):
        scores = sorted((-sum(a * b for a, b in zip(whole[query], v, strict=True)), i) for i, v in whole.items() if i != query)
        want |= {(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:5], start=1)}
    got = queries.nearest_vectors(spark, folder).select("query_id", "rank", "vec_id", "score").collect()
    assert len(got) == 15 and {tuple(r) for r in got} == want


def test_packed_ids_have_the_checksum_of_the_tokenizer(spark, folder, texts):
    from tokenizers import Tokenizer

    encoder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    want = set()
    for i, text in texts.items():
        ids = np.array([*encoder.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        want |= {(i, k, at, len(part), zlib.crc32(part.tobytes())) for k, at in enumerate(range(0, len(ids), 4096)) for part in [ids[at:at + 4096]]}
    got = queries.pack_training_sequences(spark, folder).select("doc_id", "piece", "start", "length", "ids_crc32").collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_token_counts_and_limit(spark, folder, texts):
    from tokenizers import Tokenizer

    encoder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    counts = {i: len(encoder.encode(t or "", add_special_tokens=False).ids) for i, t in texts.items()}
    got = {(r.doc_id, r.n_bytes, r.n_tokens, r.over_limit) for r in queries.count_document_tokens(spark, folder).collect()}
    assert got == {(i, len((t or "").encode()), counts[i], counts[i] > 1024) for i, t in texts.items()}


def test_models_are_judged_on_the_documents_they_did_not_learn(spark, folder, texts):
    languages = {r.doc_id: r for r in queries.identify_languages(spark, folder).collect()}
    toxicity = {r.doc_id: r for r in queries.score_toxicity(spark, folder).collect()}
    scores = {r.doc_id: r for r in queries.score_documents(spark, folder).collect()}
    assert languages.keys() == toxicity.keys() == scores.keys() == texts.keys()
    for i in texts:
        assert (languages[i].held_out, toxicity[i].held_out, scores[i].held_out) == (_fold(i, 4) == 2, _fold(i, 3) == 1, _fold(i, 5) == 1)
        assert toxicity[i].predicted == int(toxicity[i].score >= 0.7) and 0 <= toxicity[i].score <= 1 and 0 <= languages[i].score <= 1
    held = [i for i in range(240) if languages[i].held_out]
    assert sum(languages[i].lang_pred == ["aa", "bb"][i % 2] for i in held) >= 0.95 * len(held)
    assert [languages[i].lang_pred for i in (300, 301, 304)] == ["und"] * 3
    held = [i for i in range(240) if toxicity[i].held_out]
    assert sum(toxicity[i].predicted == int(i % 8 == 0) for i in held) >= 0.9 * len(held)


def test_groups_and_passages_of_very_long_texts(spark, folder, texts):
    groups = {r.doc_id: (r.n_shingles, r.component_id) for r in queries.group_near_duplicates(spark, folder).collect()}
    assert groups.keys() == texts.keys() and groups[305] == (4, 305) and groups[300] == (0, 300)
    assert queries.find_repeated_passages(spark, folder).count() == 0  # a text that repeats itself shares nothing
