"""Source comparison, conversation repair and token counts against plain versions.

All texts, conversations and sources are made up for the tests.
"""

from __future__ import annotations

import os
import random
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import dispatchlens.llm.source_divergence as source_divergence_module
from dispatchlens.llm.conversation_repair import conversation_digests, repair_conversations
from dispatchlens.llm.source_divergence import SOURCE_DIVERGENCE_SQL, source_divergence
from dispatchlens.llm.token_counts import CACHE_SCHEMA, count_tokens
from tests.helpers import assert_matches_sql

SCHEMA = "doc_id long, text string, lang string, source string, n long, share long, term string"  # the last three clash with inner names


def _check_sources(spark, rows: list[tuple]) -> int:
    docs = spark.createDataFrame([(i, *row, 1, 2, "x") for i, row in enumerate(rows)], SCHEMA).repartition(3)
    con = duckdb.connect()
    con.register("documents", docs.toPandas())
    got = source_divergence(docs)
    assert_matches_sql(got, con, SOURCE_DIVERGENCE_SQL)
    return got.count()


def test_sources_compare_as_in_sql(spark):
    pick = random.Random(3)
    words = ["Der", "die", "éTÉ", "a_b", "it's", "x1y", "Ω", "NO", "no"] + [f"w{'abcdefgh'[i % 8]}{'xyz'[i % 3]}" for i in range(24)]
    rows = [(" ".join(pick.choices(words, k=pick.choice([0, 3, 30]))), pick.choice(["en", "de", None, ""]), pick.choice(["s1", "s2", "é", None])) for _ in range(300)]
    assert _check_sources(spark, [*rows, (None, "fr", "empty"), ("rare words only", "fr", "short"), *rows[:5]]) > 0


def test_more_sources_than_one_block_holds(spark):
    """70 sources make two blocks of groups and so three cells for each block of terms."""
    pick = random.Random(4)
    rows = [(" ".join(pick.choices(["one", "two", "three", "four", "five"], k=6)), "en", f"s{i % 70}") for i in range(210)]
    assert _check_sources(spark, rows) >= 70 * 69


def test_many_terms_are_counted_piece_by_piece(monkeypatch):
    """Whether a task keeps its counts or sends them on early, they add up, and none of its batches is large."""
    texts = [" ".join(f"w{'abcdefghij'[i % 10]}{chr(0x4E00 + i % 4001)}" for i in range(first, first + 4000)) for first in range(0, 80_000, 2000)]
    batch = pa.record_batch({"lang": ["en", "de"] * 20, "source": ["a", "b", "c", "d"] * 10, "text": texts})
    want: Counter = Counter()
    for lang, source, text in zip(*(batch[c].to_pylist() for c in ("lang", "source", "text")), strict=True):
        words = Counter(text.split())
        want.update({(lang, source, w, "n"): n for w, n in words.items()})
        want.update({(lang, source, w, "texts"): 1 for w in words})
    for most in (source_divergence_module._HELD_ROWS, 10_000):
        monkeypatch.setattr(source_divergence_module, "_HELD_ROWS", most)
        got: Counter = Counter()
        for part in source_divergence_module._count_terms(iter([batch, batch.slice(0, 0)])):
            assert part.num_rows <= 1 << 14
            for row in part.to_pylist():
                got.update({(row["lang"], row["source"], row["term"], c): row[c] for c in ("n", "texts")})
        assert got == want


def test_no_sources_give_no_rows(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).collect() == []


TURNS = "conv_id long, turn long, role string, text string, at long, pos long"


def _repaired(turns, part_turns: int) -> tuple:
    report, repaired = repair_conversations(turns, part_turns=part_turns)
    return sorted(map(tuple, report.collect())), sorted(map(tuple, conversation_digests(repaired).collect()))


def test_long_conversations_are_repaired_in_parts(spark):
    pick = random.Random(5)
    rows = [(conv, turn, pick.choice(["user", "assistant", "assistant", "system", "tool", None]), f"{pick.choice(['', ' ', 'same.', f'own {turn}.', f'cut {turn}'])}", 0, 0)
            for conv, size in enumerate([1, 2, 3, 7, 40, 400]) for turn in range(size)]
    turns = spark.createDataFrame(rows, TURNS).repartition(3)
    whole = _repaired(turns, 1 << 16)
    assert _repaired(turns, 5) == whole
    assert len(whole[0]) == 6


def test_a_repair_by_hand(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "user", "Hello?"), (1, 5, "assistant", "Well"), (1, 5, "assistant", "Well"), (1, None, "user", " \n"),
            (2, 0, "assistant", "Yes."), (3, None, None, None)]
    report, repaired = repair_conversations(spark.createDataFrame([(*r, 0, 0) for r in rows], TURNS))
    got = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for r in report.collect()}
    # The first user turn is answered by an empty one: as cheap as a new role, and before it in the alphabet.
    assert got == {1: (2, 1, 1, 1, 3, 14, "DKKIKKD"), 2: (0, 0, 0, 0, 0, 3, "IK"), 3: (0, 1, 0, 0, 0, 4, "D")}
    turns = sorted((r.conv_id, r["at"], r.place, r.role, r.text) for r in repaired.collect())
    assert [t[3:] for t in turns if t[0] == 1] == [("system", "Be kind."), ("user", "Hi."), ("assistant", ""), ("user", "Hello?"), ("assistant", "Well")]
    assert [t[3:] for t in turns if t[0] == 2] == [("user", ""), ("assistant", "Yes.")]


def test_no_conversations_need_no_repair(spark):
    assert _repaired(spark.createDataFrame([], TURNS), 1 << 16) == ([], [])


ODD_TEXTS = ["", None, "one", "one", "ONE", "a  b\n\n c\t", "no\xa0 break", "x\x1c y", "<|endoftext|> and <|endoftext|>.", "it's 12.5 é 日本 \r\n", "word " * 50_000, "z" * 300_000]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_token_counts_equal_the_library(spark, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    encoder = SentencePieceProcessor(model_file=path) if name.endswith(".model") else Tokenizer.from_file(path)

    def count(text: str) -> int:
        return len(encoder.encode(text) if name.endswith(".model") else encoder.encode(text, add_special_tokens=False).ids)

    texts = ODD_TEXTS if name.startswith("byte") else ODD_TEXTS[:-2]
    docs = spark.createDataFrame([*enumerate(texts), (0, "")], "doc_id long, text string").repartition(3)
    got = sorted(map(tuple, count_tokens(docs, path).collect()))
    assert got == sorted((i, len((t or "").encode()), count(t or "")) for i, t in [*enumerate(texts), (0, "")])


def test_only_new_texts_are_encoded(spark, tmp_path):
    path, cache = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), str(tmp_path / "cache")
    first = spark.createDataFrame([(1, "some words"), (2, "some words"), (3, "others")], "doc_id long, text string")

    def stored() -> list[int]:
        return sorted(pq.read_table(cache)["n_tokens"].to_pylist())

    counts = sorted(map(tuple, count_tokens(first, path, cache).collect()))
    assert len(stored()) == 2
    # A wrong count put in by hand shows that stored counts are used and not made again.
    digest = spark.sql("SELECT unhex(sha2('planted', 256)) AS digest, 77L AS n_tokens").crossJoin(spark.read.schema(CACHE_SCHEMA).parquet(cache).select("tokenizer").distinct())
    digest.write.mode("append").partitionBy("tokenizer").parquet(cache)
    more = first.union(spark.createDataFrame([(4, "planted"), (5, "new")], first.schema))
    again = sorted(map(tuple, count_tokens(more, path, cache).collect()))
    assert again == [*counts, (4, 7, 77), (5, 3, 1)]
    assert len(stored()) == 4


def test_no_texts_have_no_counts(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert count_tokens(spark.createDataFrame([], "doc_id long, text string"), path).collect() == []
