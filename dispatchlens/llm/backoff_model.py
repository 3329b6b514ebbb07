"""Language-model scores from a weighted backoff automaton over words.

The model is a trigram automaton. Its states are the pairs of neighbouring words in the training
texts, the single words, and a root. From each state, an arc for every word that followed there in
training carries that word's smoothed probability. A failure arc leads to the state of one word
less, and carries the weight left for all other words: the more often a state was seen, the less.
The root knows every single word, with a share for unknown ones. A text is read from left to right:
each word takes an arc, or failure arcs until a state has one, adds the logarithms of their weights,
and the state moves on to the last two words.

The automaton grows with the corpus, so no task holds all of it. Texts are packed into blocks.
Each block sends its distinct words, pairs and triples, with their training counts, to counting
groups, and gets back their counts over the whole corpus: the part of the automaton that its
texts can reach. Both ways, a block's n-grams travel as packed arrays. A block is a row of
megabytes, so every step that reads blocks takes only a few at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispatchlens.llm.spark_io import written
from dispatchlens.llm.tokens import mix, word_slices

BLOCK_BYTES, GROUP_GRAMS = 2 << 20, 2_000_000
BLOCKS_AT_ONCE = 8
ORDERS = 3
_END = np.uint64(0x5851F42D4C957F2D)  # the token after a text's last word, and before its first
_FACTORS = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0xD6E8FEB86659FD93))
_BITS = (48, 40, 40)  # of a hash that travel, by order, after those that give the group; groups have a bounded size


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of the texts, an end token after each, and where each text begins."""
    parts, sizes = [], []
    for words in word_slices(texts):
        parts.append(np.insert(words.hashes, words.first[1:], _END))
        sizes.append(np.diff(words.first) + 1)
    return np.concatenate([np.zeros(0, np.uint64), *parts]), np.concatenate([[0], np.cumsum(np.concatenate([np.zeros(0, np.int64), *sizes]))])


def _grams(tokens: np.ndarray, first: np.ndarray) -> list[np.ndarray]:
    """Hashes of each token, of it with the one before, and with the two before; end tokens come before a text."""
    before = np.concatenate([[_END], tokens[:-1]])
    earlier = np.concatenate([[_END], before[:-1]])
    earlier[first[:-1]] = _END
    return [tokens, mix(before * _FACTORS[0] + tokens * _FACTORS[1]), mix(mix(earlier * _FACTORS[2] + before * _FACTORS[0]) + tokens * _FACTORS[1])]


def _packed(values: np.ndarray) -> bytes:
    """Numbers compressed by planes: all first bytes, then all second ones, and so on."""
    return pa.compress(values.view(np.uint8).reshape(len(values), -1).T.tobytes(), "zstd", asbytes=True)


def _unpacked(data: bytes, size: int, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data, size * width, "zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, size).T).view(kind).ravel()


def _blocks(rows: DataFrame) -> DataFrame:
    """Texts in blocks of about ``BLOCK_BYTES``; written, so a block keeps its number."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        number = TaskContext.get().partitionId() << 33
        for batch in batches:
            sizes = np.cumsum(np.array([len(t.as_buffer() or b"") if t.is_valid else 0 for t in batch["text"]]) + 16)
            cuts = np.flatnonzero(np.diff(sizes // BLOCK_BYTES)) + 1
            for first, last in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows], strict=True):
                if last > first:
                    part = batch.slice(first, last - first)
                    yield pa.RecordBatch.from_arrays([pa.array([number]), *(pa.array([part[c].to_pylist()], pa.list_(t)) for c, t in (("id", pa.int64()), ("learn", pa.bool_()), ("text", pa.string())))],
                                                     names=["block", "ids", "learn", "texts"])
                    number += 1

    return written(rows.mapInArrow(task, "block long, ids array<long>, learn array<boolean>, texts array<string>"), "text_blocks")


def _requests(blocks: DataFrame, group_bits: int) -> DataFrame:
    """Each block's distinct n-grams of each order, ascending, dealt to 2 ** ``group_bits`` groups by hash range.

    They travel as the differences between neighbours, which are small.
    """
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                tokens, first = _tokens(batch["texts"][row].values)
                learned = np.repeat(np.array(batch["learn"][row].as_py(), dtype=bool), np.diff(first))
                for order, grams in enumerate(_grams(tokens, first), start=1):
                    distinct, which = np.unique(grams, return_inverse=True)
                    counts = np.bincount(which[learned], minlength=len(distinct)).astype(np.uint32)
                    group = (distinct >> np.uint64(32) >> np.uint64(32 - group_bits)).astype(np.int64)
                    cuts = np.searchsorted(group, np.arange((1 << group_bits) + 1))
                    places = distinct << np.uint64(group_bits) >> np.uint64(64 - _BITS[order - 1])
                    used = np.flatnonzero(np.diff(cuts))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array((used * ORDERS + order - 1).astype(np.int32)), pa.array([order] * len(used), pa.int32()), pa.array([batch["block"][row].as_py()] * len(used), pa.int64()),
                         pa.array(np.diff(cuts)[used].astype(np.int32)), pa.array([_packed(np.diff(places[cuts[g]:cuts[g + 1]], prepend=np.uint64(0))) for g in used], pa.binary()),
                         pa.array([_packed(counts[cuts[g]:cuts[g + 1]]) for g in used], pa.binary())],
                        names=["part", "order", "block", "size", "grams", "counts"])

    return blocks.select("block", "learn", "texts").mapInArrow(task, "part int, order int, block long, size int, grams binary, counts binary")


def _count(table: pa.Table) -> pa.Table:
    """Corpus counts for the n-grams of every block in one part, and the part's own totals."""
    sizes = table["size"].to_pylist()
    grams = np.concatenate([np.cumsum(_unpacked(v.as_py(), n, np.uint64)) for v, n in zip(table["grams"], sizes, strict=True)])
    distinct, which = np.unique(grams, return_inverse=True)
    del grams  # a part fills much of a worker's memory
    counts = np.concatenate([_unpacked(v.as_py(), n, np.uint32) for v, n in zip(table["counts"], sizes, strict=True)])
    totals = np.bincount(which, counts, minlength=len(distinct)).astype(np.uint64)
    back, cuts = totals[which], np.concatenate([[0], np.cumsum(sizes)])
    facts = [int(totals.sum()), int((totals > 0).sum()), int((totals == 1).sum()), int((totals == 2).sum())]
    n = len(table)
    return pa.Table.from_arrays(
        [table["block"], table["part"], table["order"], table["size"], pa.array([_packed(back[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary()),
         *(pa.array([f] + [0] * (n - 1), pa.int64()) for f in facts)], names=["block", "part", "order", "size", "totals", "tokens", "types", "once", "twice"])


def score_texts(docs: DataFrame, learn, id_col: str = "doc_id", text_col: str = "text", trust_after: tuple[float, float] = (100.0, 10.0)) -> DataFrame:
    """Score whole texts by a model learned from the rows where ``learn`` holds.

    Returns one row per input row: id, n_tokens (words and one end), n_known (tokens that occur
    in training), train_tokens, base_score (log10 probability under single words with half a
    count added) and score (log10 probability under the backoff automaton). ``trust_after`` says how
    often a word and a pair must have been seen until half of their state's weight is on its own arcs.

    NULL and empty texts are one end token. Without any training text every token is unknown.
    A NULL ``learn`` counts as false. Repeated rows are learned and scored as often as they occur.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(learn, F.lit(False)).alias("learn"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    blocks = _blocks(rows)
    size = blocks.select(F.sum(F.aggregate("texts", F.lit(0).cast("long"), lambda a, t: a + F.octet_length(t)))).first()[0] or 0
    group_bits = (size // 6 // GROUP_GRAMS).bit_length()
    counted = written(_requests(blocks, group_bits).groupBy("part").applyInArrow(
        _count, "block long, part int, order int, size int, totals binary, tokens long, types long, once long, twice long"), "corpus_counts", BLOCKS_AT_ONCE)
    facts = {r["order"]: r for r in counted.groupBy("order").agg(*(F.sum(c).alias(c) for c in ("tokens", "types", "once", "twice"))).collect()}
    if not facts:
        return rows.select(F.col("id").alias(id_col), *(F.lit(0).cast("long").alias(c) for c in ("n_tokens", "n_known", "train_tokens")), *(F.lit(0.0).alias(c) for c in ("base_score", "score")))
    tokens, types = facts[1]["tokens"], facts[1]["types"]
    discount = facts[1]["once"] / max(1, facts[1]["once"] + 2 * facts[1]["twice"]) or 0.5

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                words, first = _tokens(batch["texts"][row].values)
                parts = sorted(batch["counts"][row].as_py(), key=lambda p: p["part"])
                seen = []
                for order, grams in enumerate(_grams(words, first), start=1):
                    totals = np.concatenate([np.zeros(0, np.uint64), *(_unpacked(p["totals"], p["size"], np.uint64) for p in parts if p["order"] == order)])
                    seen.append(totals[np.unique(grams, return_inverse=True)[1]].astype(np.float64))
                word, pair, triple = seen
                ends = word[first[1:] - 1].max(initial=0.0)  # every text begins in the state after two end tokens
                one, two = np.concatenate([[ends], word[:-1]]), np.concatenate([[ends], pair[:-1]])
                two[first[:-1]] = ends
                arc = np.where(word > 0, word - discount, discount * types if types else 1.0) / max(1, tokens)
                for state, taken, half in ((one, pair, trust_after[0]), (two, triple, trust_after[1])):
                    arc = (taken + half * arc) / (state + half)  # half / (state + half) is the weight of the failure arc
                base = np.log10((word + 0.5) / (tokens + 0.5 * (types + 1)))
                sums = [np.add.reduceat(x, first[:-1]) for x in ((word > 0).astype(np.int64), base, np.log10(arc))]
                yield pa.RecordBatch.from_arrays([batch["ids"][row].values, pa.array(np.diff(first)), pa.array(sums[0]), pa.array(np.full(len(first) - 1, tokens)), pa.array(sums[1]), pa.array(sums[2])],
                                                 names=[id_col, "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    replies = counted.groupBy("block").agg(F.collect_list(F.struct("part", "order", "size", "totals")).alias("counts"))
    scores = blocks.select("block", "ids", "texts").join(replies, "block").select("ids", "texts", "counts").mapInArrow(
        task, f"`{id_col}` long, n_tokens long, n_known long, train_tokens long, base_score double, score double")
    return written(scores, "text_scores", BLOCKS_AT_ONCE)
