"""Benchmark items that leaked into training texts, as copies or near copies.

A passage is as many words of a text as the item has, or fewer where the text begins or ends.
It is compared with the item on five-word shingles, weighted by how often they occur.

Candidates come from SimHash fingerprints. Windows of an item's whole size would lose a copy with
one replaced sentence, so each item is cut into overlapping windows of ``WINDOW`` words. Edits
that leave an item similar enough always leave one such window whole. Every window of every text
gets a fingerprint too, and two that differ in at most ``RADIUS`` bits agree in one of
``RADIUS + 1`` blocks of bits, so a look-up for each block finds all of them. Each text and item
that meet are then compared exactly.

Items shorter than a window, and those with a window that over ``SHARED`` items have, are found by
their rarest shingles instead. A similar passage lacks only a few of the item's shingles, so it
holds at least one of any larger choice of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispatchlens.llm.tokens import Words, mix, shingles, word_slices

ITEMS_A_PASS = 20_000
SLICE_BYTES = 1 << 17
_SLOTS = 20  # bits of a hash that the quick test looks at
WINDOW, STEP, RADIUS, SHARED = 8, 4, 1, 50
_BLOCK_BITS = 64 // (RADIUS + 1)


def fingerprints(words: np.ndarray) -> np.ndarray:
    """SimHash of every ``WINDOW`` words in a row: the bits that most of their hashes have.

    Counters of all 64 bits are added at once: plane ``i`` holds bit ``i`` of every counter.
    """
    if len(words) < WINDOW:
        return np.zeros(0, np.uint64)
    planes = [words]
    for apart in (1, 2, 4):
        carry, added = np.uint64(0), []
        for plane in planes:
            x, y = plane[:-apart], plane[apart:]
            half = x ^ y
            added.append(half ^ carry)
            carry = x & y | half & carry
        planes = [*added, carry]
    ones, twos, fours, eights = planes
    return eights | fours & (twos | ones)


class WindowIndex:
    """Finds the items that a text may hold by fingerprints of their windows."""

    def __init__(self, items: dict[int, np.ndarray]):
        """``items`` has the hashed words of each item; ``left_out`` gets those that this index can't find."""
        prints, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for i, words in items.items():
            if len(words) >= WINDOW:
                starts = np.unique(np.append(np.arange(0, len(words) - WINDOW, STEP), len(words) - WINDOW))
                prints.append(np.unique(fingerprints(words)[starts]))
                owners.append(np.full(len(prints[-1]), i))
        self.prints, self.owners = np.concatenate(prints), np.concatenate(owners)
        _, which, items_with = np.unique(self.prints, return_inverse=True, return_counts=True)
        common = np.isin(self.owners, self.owners[items_with[which] > SHARED])
        self.prints, self.owners = self.prints[~common], self.owners[~common]
        self.left_out = sorted(set(items) - set(self.owners.tolist()))
        self.blocks = self.blocks_of(self.prints)

    @classmethod
    def blocks_of(cls, prints: np.ndarray) -> list[tuple]:
        """For each block of bits: its values in order, whose they are, and which may occur at all."""
        blocks = []
        for block in range(RADIUS + 1):
            keys = cls._keys(prints, block)
            order = np.argsort(keys, kind="stable")
            used = np.zeros(1 << _SLOTS, dtype=bool)
            used[cls._slots(keys)] = True
            blocks.append((keys[order], order, used))
        return blocks

    @staticmethod
    def _keys(prints: np.ndarray, block: int) -> np.ndarray:
        return prints >> np.uint64(block * _BLOCK_BITS) & np.uint64((1 << _BLOCK_BITS) - 1)

    @staticmethod
    def _slots(keys: np.ndarray) -> np.ndarray:
        return (mix(keys) >> np.uint64(64 - _SLOTS)).astype(np.intp)

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(position, item) of every window within ``RADIUS`` bits of one of the item's."""
        prints, places, items = fingerprints(words), [], []
        for block, (keys, order, used) in enumerate(self.blocks):
            own = self._keys(prints, block)
            at = np.flatnonzero(used.take(self._slots(own)))
            low, high = (np.searchsorted(keys, own[at], side) for side in ("left", "right"))
            size = high - low
            at, member = np.repeat(at, size), order[np.repeat(low - np.cumsum(size) + size, size) + np.arange(size.sum())]
            near = np.bitwise_count(prints[at] ^ self.prints[member]) <= RADIUS
            places.append(at[near])
            items.append(self.owners[member[near]])
        return np.concatenate(places), np.concatenate(items)


class Item:
    """The distinct shingles of an item, ascending, and how often each occurs."""

    def __init__(self, hashes: np.ndarray, width: int):
        none = np.zeros(0, np.int64)
        self.words, self.width = len(hashes), min(width, len(hashes))
        self.values, self.counts = np.unique(shingles(Words(0, np.array([0, len(hashes)]), hashes, none, none, none, none), width)[0], return_counts=True)
        self.total = int(self.counts.sum())

    def best_passage(self, text: np.ndarray, threshold: float) -> tuple[float, int, int] | None:
        """Similarity, first word and end of the most similar passage, from the text's shingles."""
        slot = np.minimum(np.searchsorted(self.values, text), len(self.values) - 1)
        at = np.flatnonzero(self.values[slot] == text)
        if not len(at) or len(at) < threshold * self.total - 1e-6:
            return None
        # Of equal shingles, a passage counts as many as the item has: one leaves a place to the next.
        order = np.argsort(slot[at], kind="stable")
        kind, place = slot[at][order], at[order]
        earlier = np.arange(len(place)) - self.counts[kind]
        taken = (earlier >= 0) & (kind[earlier] == kind)
        since = np.maximum(np.where(taken, place[earlier], -self.total), place - self.total) + 1
        lowest = int(at[0]) - self.total + 1
        starts = np.arange(lowest, int(at[-1]) + 1)
        change = np.bincount(since - lowest, minlength=len(starts) + 1) - np.bincount(place + 1 - lowest, minlength=len(starts) + 1)
        common = np.cumsum(change)[:-1]
        own = np.minimum(starts + self.total, len(text)) - np.maximum(starts, 0)
        alike = common / (self.total + own - common)
        best = int(alike.argmax())
        start = int(starts[best])
        return (float(alike[best]), max(start, 0), start + self.words) if alike[best] >= threshold else None


class ItemIndex:
    """Finds the items that a text may hold by their rarest shingles of ``width`` words."""

    def __init__(self, items: list[Item], width: int, threshold: float, members: list[int] | None = None):
        self.width, self.members = width, [i for i in (range(len(items)) if members is None else members) if items[i].width == width]
        mine = [items[i] for i in self.members]
        values, spread = np.unique(np.concatenate([item.values for item in mine]), return_counts=True)
        keys, owners = [], []
        for i, item in zip(self.members, mine, strict=True):
            order = np.argsort(spread[np.searchsorted(values, item.values)], kind="stable")
            may_lack = item.total - threshold * item.total + 1e-6
            enough = int(np.searchsorted(np.cumsum(item.counts[order]), may_lack, "right")) + 1
            keys.append(item.values[order[:enough]])
            owners.append(np.full(len(keys[-1]), i))
        order = np.argsort(np.concatenate(keys), kind="stable")
        self.keys, self.owners = np.concatenate(keys)[order], np.concatenate(owners)[order]
        self.used = np.zeros(1 << _SLOTS, dtype=bool)
        self.used[self._slots(self.keys)] = True

    @staticmethod
    def _slots(values: np.ndarray) -> np.ndarray:
        return (values >> np.uint64(64 - _SLOTS)).astype(np.intp)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(position, item) of every listed shingle."""
        at = np.flatnonzero(self.used.take(self._slots(hashes)))
        low, high = (np.searchsorted(self.keys, hashes[at], side) for side in ("left", "right"))
        size = high - low
        return np.repeat(at, size), self.owners[np.repeat(low - np.cumsum(size) + size, size) + np.arange(size.sum())]


def find_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8, width: int = 5, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Texts that hold a benchmark item: id, item, similarity, and the passage's start and end.

    One row for each pair of a text and an item in it, with its most similar passage, the
    first of equals; positions count characters, and the end is exclusive. Every passage that
    reaches the threshold is found. Whole texts are searched. NULL and empty texts or
    items match nothing; repeated rows repeat their finds. The benchmark is searched for in
    passes of about ``ITEMS_A_PASS`` items, so a task never holds more of them.
    """
    benchmark = benchmark.select(F.col(item_col).cast("long").alias("item"), F.col(item_text_col).cast("string").alias("text")).where("text is not null")
    passes = 1 + benchmark.count() // ITEMS_A_PASS
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    found = [_search(rows, benchmark.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == i).collect(), threshold, width) for i in range(passes)]
    return reduce(DataFrame.unionByName, found).withColumnsRenamed({"id": id_col, "item": item_col})


def _search(rows: DataFrame, items: list, threshold: float, width: int) -> DataFrame:
    hashes = [w.hashes[a:b] for w in word_slices(pa.array([r["text"] for r in items], pa.large_string())) for a, b in zip(w.first[:-1], w.first[1:], strict=True)]
    names = [r["item"] for r, h in zip(items, hashes, strict=True) if len(h)]
    known = [Item(h, width) for h in hashes if len(h)]
    windows = WindowIndex(dict(enumerate(h for h in hashes if len(h))))
    indexes = [ItemIndex(known, w, threshold, windows.left_out) for w in sorted({known[i].width for i in windows.left_out})]

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for words in word_slices(batch["text"], SLICE_BYTES):
                spread = {w: shingles(words, w) for w in {width, *(index.width for index in indexes)}}
                found = [(words.first, *windows.find(words.hashes)), *((spread[index.width][1], *index.find(spread[index.width][0])) for index in indexes)]
                pairs = np.unique(np.concatenate([(np.searchsorted(first, at, "right") - 1) * len(known) + members for first, at, members in found]))
                for doc, member in zip((pairs // len(known)).tolist(), (pairs % len(known)).tolist(), strict=True):
                    text, first = spread[known[member].width]
                    best = known[member].best_passage(text[first[doc]:first[doc + 1]], threshold)
                    if best is None:
                        continue
                    alike, start, end = best
                    start, end, origin = words.first[doc] + start, min(words.first[doc] + end, words.first[doc + 1]), int(words.offsets[doc])
                    opens, closes = (len(words.data[origin:p].tobytes().decode()) for p in (words.starts[start], words.ends[end - 1]))
                    out.append({"id": batch["id"][words.row + doc].as_py(), "item": names[member], "similarity": alike, "start": opens, "end": closes})
            yield pa.RecordBatch.from_pylist(out, schema=pa.schema([("id", pa.int64()), ("item", pa.int64()), ("similarity", pa.float64()), ("start", pa.int64()), ("end", pa.int64())]))

    return rows.mapInArrow(task, "id long, item long, similarity double, start long, end long")
