"""Pack tokenized texts into training sequences of one length, with best-two-fit.

Texts are dealt evenly to groups of about ``GROUP_BYTES`` of text, and a task tokenizes and
packs one group, so no token moves twice. A group fills some thousand sequences and leaves at
most a few of them with room, so packing groups apart costs next to nothing.

A sequence is first filled greedily, always with the longest piece that fits. If room is left,
its shortest piece makes way for the two waiting pieces that fill the wider gap best.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispatchlens.llm.spark_io import tidy
from dispatchlens.llm.tokens import word_slices

GROUP_BYTES = 24 << 20
_KEPT_WORDS = 400_000
_MARKS = ".,;:!?"


def best_two_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Positions of ``lengths`` (each from 1 to ``capacity``) dealt into few bins."""
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]
    for i, n in enumerate(lengths.tolist()):
        waiting[n].append(i)
    here = sum(1 << n for n in range(1, capacity + 1) if waiting[n])  # bit n: a piece of n tokens waits
    mirror = sum(1 << capacity - n for n in range(1, capacity + 1) if waiting[n])

    def take(n: int) -> int:
        nonlocal here, mirror
        piece = waiting[n].pop()
        if not waiting[n]:
            here ^= 1 << n
            mirror ^= 1 << capacity - n
        return piece

    def best_pair(room: int, least: int) -> tuple[int, int] | None:
        """Two waiting lengths whose sum is as close to ``room`` as can be, and over ``least``."""
        for total in range(room, least, -1):
            pairs = here & mirror >> capacity - total  # bit n: pieces of n and total - n tokens wait
            if total % 2 == 0 and pairs >> total // 2 & 1 and len(waiting[total // 2]) < 2:
                pairs ^= 1 << total // 2
            if pairs:
                longer = pairs.bit_length() - 1
                return longer, total - longer
        return None

    bins = []
    while here:
        room, filled = capacity, []
        while room and (fits := here & (1 << room + 1) - 1):
            n = fits.bit_length() - 1
            filled.append((n, take(n)))
            room -= n
        if room and here and (pair := best_pair(room + filled[-1][0], filled[-1][0])):
            n, piece = filled.pop()  # the last one in is the shortest
            two = [(m, take(m)) for m in pair]
            if not waiting[n]:
                here |= 1 << n
                mirror |= 1 << capacity - n
            waiting[n].append(piece)
            filled += two
        bins.append([piece for _, piece in filled])
    return bins


class WordTokenizer:
    """Token ids of texts, encoding each distinct word once.

    Right for tokenizers that treat white space as nothing but a border between words and
    ignore the case of ASCII letters. If they mark where a run of letters ends, they must also
    split it from the ``_MARKS`` behind it.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.encoder = Tokenizer.from_str(definition)
        suffix = json.loads(definition)["model"].get("end_of_word_suffix")
        vocabulary = self.encoder.get_vocab()
        self.closing = np.zeros(max(vocabulary.values(), default=0) + 1, dtype=bool)  # tokens that end a run of letters
        self.closing[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        added = self.encoder.get_added_tokens_decoder()
        self.border = next(((i, t.content) for i, t in added.items() if t.special), None)
        self.marks = [t.content for t in added.values()]
        self._forget()

    def _forget(self) -> None:
        self.slots: dict[int, int] = {}
        self.begins, self.sizes, self.pool, self.used = np.zeros(1 << 12, np.int64), np.zeros(1 << 12, np.int64), np.zeros(1 << 14, np.uint32), 0

    def _lettered(self, words: list[str]) -> tuple[np.ndarray, np.ndarray] | None:
        """As ``_encoded``, for words of letters only; None if their ends can't be told apart."""
        runs = [" ".join(words[i:i + 2000]) for i in range(0, len(words), 2000)]
        ids = np.concatenate([np.array(e.ids, np.uint32) for e in self.encoder.encode_batch_fast(runs, add_special_tokens=False)])
        ends = np.flatnonzero(self.closing[ids])
        return (ids, np.diff(ends, prepend=-1)) if len(ends) == len(words) and ends[-1] == len(ids) - 1 else None

    def _encoded(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words in a row, and how many each has.

        A special token between words keeps them apart, which is faster than a call for each.
        """
        if self.border and not any(self.border[1] in w for w in words):
            mark, text = self.border
            runs = [text.join([*words[i:i + 2000], ""]) for i in range(0, len(words), 2000)]
            ids = np.concatenate([np.array(e.ids, np.uint32) for e in self.encoder.encode_batch_fast(runs, add_special_tokens=False)])
            marks = np.flatnonzero(ids == mark)
            return ids[ids != mark], np.diff(marks, prepend=-1) - 1
        encoded = [e.ids for e in self.encoder.encode_batch_fast(words, add_special_tokens=False)]
        return np.array([i for e in encoded for i in e], np.uint32), np.array([len(e) for e in encoded], np.int64)

    def _learn(self, hashes: list[int], words: list[str]) -> None:
        """Encode new words: runs of letters once each, whatever marks follow them, then the others."""
        stems = [w.rstrip(_MARKS) for w in words]
        plain = list(map(str.isalpha, stems))
        runs: dict[str, int] = {}
        tails = {"": 0}
        places = [runs.setdefault(stem, len(runs)) for stem in compress(stems, plain)]
        if runs and (found := self._lettered(list(runs))):
            ends = [tails.setdefault(w[len(stem):], len(tails)) for w, stem in compress(zip(words, stems, strict=True), plain)]
            parts = np.column_stack([places, np.array(ends) + len(runs)]).ravel()
            marks = [self.encoder.encode(tail, add_special_tokens=False).ids for tail in tails]
            pool = np.concatenate([found[0], np.array([i for ids in marks for i in ids], np.uint32)])
            sizes = np.concatenate([found[1], [len(ids) for ids in marks]])
            self._store(list(compress(hashes, plain)), _joined(pool, (np.cumsum(sizes) - sizes)[parts], sizes[parts]), sizes[parts].reshape(-1, 2).sum(axis=1))
            others = [not p for p in plain]
            hashes, words = list(compress(hashes, others)), list(compress(words, others))
        if words:
            self._store(hashes, *self._encoded(words))

    def _store(self, hashes: list[int], ids: np.ndarray, sizes: np.ndarray) -> None:
        known, first = len(self.slots), self.used
        self.slots.update(zip(hashes, range(known, known + len(hashes)), strict=True))
        self.begins = _with_room(self.begins, known + len(hashes))
        self.sizes = _with_room(self.sizes, known + len(hashes))
        self.pool = _with_room(self.pool, first + len(ids))
        self.begins[known:known + len(hashes)] = first + np.cumsum(sizes) - sizes
        self.sizes[known:known + len(hashes)] = sizes
        self.pool[first:first + len(ids)] = ids
        self.used += len(ids)

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Token ids of each text. Added tokens respect case, so texts that may hold one are encoded whole."""
        whole = np.zeros(len(texts), dtype=bool)
        for mark in self.marks:
            whole |= pc.match_substring(texts, mark, ignore_case=True).fill_null(False).to_numpy(zero_copy_only=False)
        for row, ids in enumerate(self._encode_by_words(texts)):
            yield np.array(self.encoder.encode(texts[row].as_py(), add_special_tokens=False).ids, np.uint32) if whole[row] else ids

    def _encode_by_words(self, texts: pa.Array) -> Iterator[np.ndarray]:
        for words in word_slices(texts):
            if len(self.slots) > _KEPT_WORDS:
                self._forget()
            distinct, at, which = np.unique(words.hashes, return_index=True, return_inverse=True)
            keys = distinct.tolist()
            new = [i for i, h in enumerate(keys) if h not in self.slots]
            if new:
                data, first = words.data.tobytes(), at[new]
                self._learn([keys[i] for i in new], [data[a:b].decode() for a, b in zip(words.starts[first].tolist(), words.ends[first].tolist(), strict=True)])
            slots = np.fromiter(map(self.slots.__getitem__, keys), np.int64, len(keys))[which]
            sizes = self.sizes[slots]
            ids = _joined(self.pool, self.begins[slots], sizes)
            edges = np.concatenate([[0], np.cumsum(sizes)])[words.first]
            yield from (ids[a:b] for a, b in zip(edges[:-1], edges[1:], strict=True))


def _joined(pool: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The stretches of ``pool`` that begin at ``begins``, one after another."""
    return pool[np.repeat(begins - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]


def _with_room(array: np.ndarray, size: int) -> np.ndarray:
    return array if size <= len(array) else np.concatenate([array, np.zeros(max(size, 2 * len(array)) - len(array), array.dtype)])


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1, id_col: str = "doc_id",
                   text_col: str = "text", group_bytes: int = GROUP_BYTES) -> DataFrame:
    """Tokenize texts, add ``end_id`` to each, and pack them into sequences of ``capacity`` tokens.

    Returns one row per piece: id, piece, start (tokens of its text before it), length, ids
    (little-endian unsigned 32-bit token ids), sequence_id and offset (its place there). Only
    texts longer than ``capacity`` are cut. NULL and empty texts are just their end token.
    Repeated rows are packed as often as they occur. ``tokenizer_path`` is read on the driver.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    groups = 1 + (rows.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0) // group_bytes

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = WordTokenizer(definition)
        owners, places, texts = [], [], []
        end = np.array([end_id], dtype=np.uint32)
        for batch in batches:
            for doc, ids in zip(batch["id"].to_pylist(), tokenizer.encode(batch["text"]), strict=True):
                ids = np.concatenate([ids, end])
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    owners.append(doc)
                    places.append((piece, start))
                    texts.append(ids[start:start + capacity].astype(np.uint16 if ids.max() < 1 << 16 else np.uint32))
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        first = TaskContext.get().partitionId() << 33
        out: list[tuple] = []
        for number, pieces in enumerate(best_two_fit(lengths, capacity)):
            offset = 0
            for i in pieces:
                out.append((owners[i], *places[i], int(lengths[i]), texts[i].astype("<u4").tobytes(), first + number, offset))
                offset += int(lengths[i])
            if len(out) >= 1000:
                yield _batch(out)
                out = []
        yield _batch(out)

    def _batch(out: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*out, strict=True)) or [()] * 7
        return pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if i == 4 else pa.int32() if i == 1 else pa.int64()) for i, c in enumerate(columns)],
                                          names=[id_col, "piece", "start", "length", "ids", "sequence_id", "offset"])

    return rows.repartition(groups).mapInArrow(tidy(task), f"`{id_col}` long, piece int, start long, length long, ids binary, sequence_id long, offset long")
