"""Fast text helpers against plain versions of what they compute; all texts are made up."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from dispatchlens.llm import jaccard_join, packing
from dispatchlens.llm.backoff_model import _count, _packed, _unpacked
from dispatchlens.llm.benchmark_leaks import WINDOW, Item, ItemIndex, WindowIndex, fingerprints
from dispatchlens.llm.jaccard_join import id_filter
from dispatchlens.llm.packing import WordTokenizer
from dispatchlens.llm.spark_io import free_memory, tidy, written
from dispatchlens.llm.tokens import Words, shingles


def _most_alike(item: list[int], text: list[int], width: int) -> float:
    """Best weighted Jaccard similarity of the item and any passage of its size, cut at the text's ends."""
    def bag(words: list[int]) -> Counter:
        return Counter(tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1)))

    best, own = 0.0, bag(item)
    for start in range(1 - len(item), len(text)):
        other = bag(text[max(0, start):start + len(item)])
        best = max(best, (own & other).total() / (own | other).total())
    return best


@pytest.mark.parametrize("period", [7, 1000])  # a short one repeats shingles
def test_every_similar_passage_is_found(period):
    random, hits, kinds = np.random.default_rng(period), 0, 1000
    hash_of = random.integers(0, 1 << 64, kinds, dtype=np.uint64)
    for size in [1, 3, 5, 12, 50, 60] * 12:
        item = np.resize(random.integers(0, kinds, period), size)
        copy, cut = item.copy(), int(random.integers(0, size))
        copy[cut:cut + int(random.integers(0, 1 + size // 8))] = 0  # neighbouring words replaced
        copy = copy[int(random.integers(0, 1 + size // 8)):size - int(random.integers(0, 1 + size // 8))]
        text = np.concatenate([random.integers(0, kinds, random.choice([0, 30])), copy, random.integers(0, kinds, random.choice([0, 30]))])
        known, none = Item(hash_of[item], 5), np.zeros(0, np.int64)
        index = ItemIndex([known], known.width, 0.8)
        hashes = shingles(Words(0, np.array([0, len(text)]), hash_of[text], none, none, none, none), known.width)[0]
        got = known.best_passage(hashes, 0.8) if len(index.find(hashes)[0]) else None
        if size >= WINDOW and got:
            assert len(WindowIndex({0: hash_of[item]}).find(hash_of[text])[0])
        want = _most_alike(item.tolist(), text.tolist(), 5)
        assert (got[0] if got else 0.0) == (pytest.approx(want) if want >= 0.8 else 0.0)
        hits += got is not None
    assert 10 < hits < 72


def test_word_by_word_encoding_equals_whole_texts():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer = WordTokenizer(file.read())
    texts = ["", "One two, TWO! two?", "don't. it's; a.b, c?! ...", "Ünï\tcafé\n\nİstanbul, 12.5 x2", "<|endoftext|> end.", "long" * 40 + "!", None]
    for text, ids in zip(texts, tokenizer.encode(pa.array(texts, pa.large_string())), strict=True):
        assert ids.tolist() == tokenizer.encoder.encode(text or "", add_special_tokens=False).ids


def test_added_tokens_respect_case_whatever_came_before():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    for texts in (["a <|ENDOFTEXT|> b", "<|endoftext|>"], ["<|endoftext|>", "a <|ENDOFTEXT|> b", "plain"]):
        tokenizer = WordTokenizer(definition)
        for text, ids in zip(texts, tokenizer.encode(pa.array(texts)), strict=True):
            assert ids.tolist() == tokenizer.encoder.encode(text, add_special_tokens=False).ids


def test_counts_of_very_frequent_words_do_not_wrap():
    gram, count = _packed(np.array([5], np.uint64)), _packed(np.array([3_000_000_000], np.uint32))
    rows = pa.table({"block": [0, 1], "part": [0, 0], "order": [1, 1], "size": [1, 1], "grams": [gram, gram], "counts": [count, count]})
    out = _count(rows)
    assert [_unpacked(v.as_py(), 1, np.uint64).tolist() for v in out["totals"]] == [[6_000_000_000]] * 2
    assert out["tokens"].to_pylist() == [6_000_000_000, 0]


def test_fingerprints_have_the_bits_of_most_words():
    words = np.random.default_rng(1).integers(0, 1 << 63, 50, dtype=np.uint64)
    want = [sum(1 << b for b in range(64) if sum(int(w) >> b & 1 for w in words[i:i + 8]) > 4) for i in range(43)]
    assert fingerprints(words).tolist() == want


def test_windows_within_the_radius_are_found():
    random = np.random.default_rng(2)
    item = random.integers(0, 1 << 63, 8, dtype=np.uint64)
    index = WindowIndex({7: item, 8: item[:3]})
    assert index.left_out == [8]
    for bit in range(64):
        index.prints = fingerprints(item) ^ np.uint64(1 << bit)
        index.blocks = WindowIndex.blocks_of(index.prints)
        assert index.find(item)[1].tolist().count(7) == 1


def test_large_rows_reach_python_a_few_at_a_time(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows])], names=["size"])

    rows = written(spark.range(0, 100, 1, 1).selectExpr("id", "repeat('x', 1000) text"), "rows")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    taken = [r["size"] for r in written(rows.mapInArrow(sizes, "size long"), "sizes", 8).collect()]
    assert sum(taken) == 100 and max(taken) == 8
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == before


def test_id_filter_sets_one_place_for_each_id(spark):
    ids = spark.range(0, 5000, 1, 4).selectExpr("if(id = 7, null, id * 1000003) id")
    once = np.bitwise_count(id_filter(ids, "id")).sum()
    assert 4990 <= once <= 5000
    assert np.bitwise_count(id_filter(ids.union(ids), "id")).sum() == once
    assert not id_filter(ids.limit(0), "id").any()


def test_texts_reach_python_in_small_batches(spark):
    """3,000 texts of 10 kB, which would fit one batch by their number."""
    def sizes(batches):
        for batch in batches:
            yield pa.record_batch({"size": pa.array([batch.nbytes])})

    texts = spark.range(0, 3000, numPartitions=1).selectExpr("repeat(cast(id % 10 as string), 10000) AS text")
    before = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    got = [r["size"] for r in written(texts.mapInArrow(sizes, "size long"), "sizes").collect()]
    assert sum(got) > 30_000_000 and max(got) < 5_000_000
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == before


def test_a_task_leaves_no_memory_behind():
    """100 MB in small pieces, of which the last stays in use: the C library alone would keep all of it."""
    def held():
        with open("/proc/self/statm", encoding="ascii") as file:
            return int(file.read().split()[1]) * os.sysconf("SC_PAGE_SIZE")

    last = []

    def task(batches):
        pieces = [bytearray(2000) for _ in range(50_000)]
        last.append(pieces[-1])
        used.append(held())
        yield from batches

    free_memory()  # of earlier tests
    used = []
    batch = pa.record_batch({"id": pa.array([1])})
    assert list(tidy(task)(iter([batch]))) == [batch]
    assert used[0] - held() > 80_000_000


def test_packing_and_grouping_tasks_free_their_memory(spark, monkeypatch, tmp_path):
    ended = []
    for module in (jaccard_join, packing):
        monkeypatch.setattr(module, "tidy", lambda task, module=module: ended.append(module) or tidy(task))
    docs = spark.createDataFrame([(1, "tona melo sari")], "id long, text string")
    (tmp_path / "tokenizer.json").write_text("{}")
    packing.pack_documents(docs, str(tmp_path / "tokenizer.json"), id_col="id")
    jaccard_join._sets(docs, 5)
    jaccard_join.shared_blocks(docs, 5, 80)
    assert ended == [packing, jaccard_join, jaccard_join]
