"""Long passages that occur in several texts, found with a sparse suffix array.

A suffix is a text from one of its words on. Keeping all of them would move far more data than the
texts, so only those at positions that the content itself selects are kept: in each window of the
least passage length, where the hash of the next ``min_words - SPAN + 1`` words is smallest. Texts that
share a window select the same place in it.

1. The kept suffixes are sorted, so that those which begin alike become neighbours. Each is
   compared with the one before and after it. A match is two neighbours from different texts
   that begin with the same words.
2. Matches are extended to the left and right: every window round a matched place is kept if
   another text has the same whole window there, and kept windows that touch are one passage.

Suffixes travel as two hashes: of their first words, which two texts must share to match, and of
their first ``min_words``. Ties are sorted by text, so a passage that most texts have is spread over
as many tasks as its size needs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dispatchlens.llm.spark_io import written
from dispatchlens.llm.tokens import Words, as_long, mix, word_slices

SPAN = 16
_BASE = 0xA0761D6478BD642F | 1


def seed_hashes(words: Words, seed: int) -> np.ndarray:
    """Hash of the ``seed`` words from each word on; the largest value where the text ends before."""
    n = len(words.hashes)
    out = np.full(n, np.iinfo(np.uint64).max)
    if n >= seed:
        up = np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(n - 1, _BASE, np.uint64)]))
        down = np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(n - 1, pow(_BASE, -1, 1 << 64), np.uint64)]))
        sums = np.concatenate([[np.uint64(0)], np.cumsum(words.hashes * up)])
        out[:n - seed + 1] = mix((sums[seed:] - sums[:-seed]) * down[:n - seed + 1]) >> np.uint64(1)
        ends = np.repeat(words.first[1:], np.diff(words.first))
        out[np.arange(n) + seed > ends] = np.iinfo(np.uint64).max
    return out


def hashed_windows(words: Words, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of each run of ``min_words`` words within a text: first word, selected place, and the hashes of the suffix there.

    The suffix has a hash of its first ``min_words - SPAN + 1`` words and one of its first ``min_words``.
    """
    whole, heads = seed_hashes(words, min_words), seed_hashes(words, min_words - SPAN + 1)
    at = np.flatnonzero(whole != np.iinfo(np.uint64).max)
    places, step = np.arange(len(heads)), 1
    while step < SPAN and len(at):
        left, right = places[:-step], places[step:]
        places, step = np.where(heads[left] <= heads[right], left, right), 2 * step
    places = places[at]
    return at, as_long(heads[places]), as_long(whole[places]), as_long(whole[at])


def _suffixes(docs: DataFrame, min_words: int) -> DataFrame:
    """head, whole and id of every text's suffixes at selected places; a head is not repeated for neighbours."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["id"].to_numpy()
            for words in word_slices(batch["text"]):
                at, heads, wholes, _ = hashed_windows(words, min_words)
                row = np.searchsorted(words.first, at, "right") - 1
                new = np.ones(len(at), dtype=bool)
                new[1:] = (heads[1:] != heads[:-1]) | (row[1:] != row[:-1])
                yield pa.RecordBatch.from_arrays([pa.array(heads[new]), pa.array(wholes[new]), pa.array(ids[words.row + row[new]])], names=["head", "whole", "id"])

    return docs.mapInArrow(task, "head long, whole long, id long")


def _matches(suffixes: DataFrame) -> DataFrame:
    """head and id of the suffixes that begin like a neighbour from another text.

    The first and last suffix of a task have a neighbour that the task doesn't see. They count as
    matches; extending them shows whether they are.
    """
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heads, ids, matched = np.zeros(0, np.int64), np.zeros(0, np.int64), True
        for batch in batches:
            if batch.num_rows:
                heads, ids = np.append(heads, batch["head"].to_numpy()), np.append(ids, batch["id"].to_numpy())
                alike = (heads[1:] == heads[:-1]) & (ids[1:] != ids[:-1])
                kept = np.append(matched, alike)
                kept[:-1] |= alike
                yield pa.RecordBatch.from_arrays([pa.array(heads[:-1][kept[:-1]]), pa.array(ids[:-1][kept[:-1]])], names=["head", "id"])
                heads, ids, matched = heads[-1:], ids[-1:], kept[-1]  # its right neighbour comes with the next batch
        yield pa.RecordBatch.from_arrays([pa.array(heads), pa.array(ids)], names=["head", "id"])

    order = ["head", "whole", "id"]
    return suffixes.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(task, "head long, id long")


def _candidates(docs: DataFrame, min_words: int) -> DataFrame:
    """hash, id and start of the windows round the matched places of their text, whose ``heads`` are listed."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, wanted = batch["id"].to_numpy(), batch["heads"]
            for words in word_slices(batch["text"]):
                at, heads, _, hashes = hashed_windows(words, min_words)
                first = np.searchsorted(at, words.first)
                kept = np.zeros(len(at), dtype=bool)
                for row, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist(), strict=True)):
                    if a < b:
                        listed = np.sort(wanted[words.row + row].values.to_numpy())
                        kept[a:b] = listed[np.minimum(np.searchsorted(listed, heads[a:b]), len(listed) - 1)] == heads[a:b]
                row = np.searchsorted(words.first, at[kept], "right") - 1
                yield pa.RecordBatch.from_arrays([pa.array(hashes[kept]), pa.array(ids[words.row + row]), pa.array((at[kept] - words.first[row]).astype(np.int64))], names=["hash", "id", "start"])

    return docs.select("id", "text", "heads").mapInArrow(task, "hash long, id long, start long")


def _in_several_texts(windows: DataFrame) -> DataFrame:
    """The windows whose hash occurs with more than one id.

    The hashes are written first: Spark splits a frequent one over several tasks only if it
    shuffles both sides for the join alone.
    """
    spread = windows.groupBy("hash").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low <> high")
    return windows.join(written(spread.select("hash"), "shared_hashes"), "hash", "left_semi")


def repeated_passages(docs: DataFrame, min_words: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Passages of at least ``min_words`` words that also occur in other texts.

    Returns id, start_word, end_word (exclusive) and n_words, one row a passage. Every run of
    ``min_words`` words that two texts share is found, and nothing else. Runs that touch or
    overlap are one passage, so its parts may come from different texts. A text that has a copy
    is one passage as a whole. NULL and shorter texts have none; rows with a NULL id are left
    out; rows that share an id are one text.
    """
    if min_words < SPAN:
        raise ValueError(f"min_words must be {SPAN} or more")
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).where("id is not null")
    matched = _matches(written(_suffixes(docs, min_words), "sparse_suffixes")).groupBy("id").agg(F.collect_set("head").alias("heads"))
    windows = _in_several_texts(written(_candidates(docs.join(matched, "id"), min_words), "extended_matches"))

    by_start = Window.partitionBy("id").orderBy("start")
    passages = (windows.select("id", "start").distinct()
                .withColumn("fresh", F.coalesce(F.col("start") > F.lag("start").over(by_start) + min_words, F.lit(True)).cast("int"))
                .withColumn("passage", F.sum("fresh").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
                .groupBy("id", "passage").agg(F.min("start").alias("start_word"), (F.max("start") + min_words).alias("end_word")))
    return passages.select(F.col("id").alias(id_col), "start_word", "end_word", (F.col("end_word") - F.col("start_word")).alias("n_words"))
