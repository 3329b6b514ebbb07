"""Near-duplicate texts: an exact Jaccard join of word-shingle sets by parity sketches.

Hashing every shingle of a set to a position of a bit sketch and XOR-ing gives a *parity
sketch*: one differing shingle flips one bit, so the Hamming distance of two sketches never
exceeds the size of the sets' symmetric difference. Sets that are similar enough differ in
at most ``d`` shingles, where ``d`` follows from the larger set's size band. Cut into
``d + 1`` blocks, their sketches therefore agree in one block at least, and an equi-join on
(band, block, block value) finds every link.

1. Texts with equal sets become one node, so copies cost nothing further.
2. Blocks that two or more nodes share are kept (``shared_blocks``).
3. Every node is checked against the best-connected node that it shares a block with. This
   joins a group of near copies through its centre rather than through all its pairs.
4. Only pairs that share a block, are still apart and pass the sketch distance are left;
   each of them is checked on the exact sets.
5. Connected components of the confirmed links give the result.

A block without shingles says nothing. Where the only equal blocks could be such ones
(small ``d``), the set is dealt out again by another hash, up to ``DEALS`` times; sets that
still have an empty block share one last key. For ``d`` of ``SURE`` or more the odds of such
a pair are below 1e-9.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dispatchlens.llm.components import connected_components
from dispatchlens.llm.spark_io import tidy, written
from dispatchlens.llm.tokens import as_long, mix, shingle_sets, word_slices

BAND_RATIO, DEALS, SURE = 1.4, 6, 24
SKETCH_BITS = 512
_SKETCH = [f"s{i}" for i in range(SKETCH_BITS // 64)]
_ODD = np.uint64(0x9E3779B97F4A7C15)
FILTER_BITS, _PART_BITS = 1 << 25, 1 << 15  # of the filter for texts to read again, and of Spark's bitmaps


def _bands(largest: int) -> np.ndarray:
    """Smallest set size of each band, up to beyond ``largest``."""
    sizes = [1]
    while sizes[-1] <= largest:
        sizes.append(max(sizes[-1] + 1, int(sizes[-1] * BAND_RATIO)))
    return np.array([*sizes, int(sizes[-1] * BAND_RATIO) + 1])


def _set_ids(sets: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A 64-bit id of each row's set; 0 for an empty one."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(sets + _ODD))])
    return np.where(np.diff(first) > 0, mix(sums[first[1:]] - sums[first[:-1]] + np.diff(first).astype(np.uint64) * _ODD) | np.uint64(1), np.uint64(0))


def _block_keys(sets: np.ndarray, first: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row, key) of every block that has shingles, in every band where a partner can be."""
    sizes = np.diff(first)
    if not sizes.any():
        return
    bands = _bands(int(sizes.max() * 100 / percent) + 1)
    own = np.searchsorted(bands, sizes, "right") - 1
    for up in range(len(bands)):
        band = own + up
        rows = np.flatnonzero((sizes > 0) & (band < len(bands) - 1) & (sizes * 100 >= bands[np.minimum(band, len(bands) - 1)] * (percent if up else 0)))
        if not len(rows):
            return
        most = 2 * (bands[band[rows] + 1] - 1)
        blocks = (100 - percent) * most // (100 + percent) + 1
        rows, band, blocks = rows[blocks > 1], band[rows][blocks > 1], blocks[blocks > 1]  # else only equal sets link
        for deal in range(DEALS):
            if not len(rows):
                break
            n = sizes[rows]
            starts = np.cumsum(n) - n
            at = np.arange(n.sum()) + np.repeat(first[rows] - starts, n)
            which, value = np.repeat(np.arange(len(rows)), n), sets[at]
            if deal:
                value = mix(value + np.uint64(deal * int(_ODD) & (1 << 64) - 1)) >> np.uint64(11)
            block = ((value >> np.uint64(23)) * np.repeat(blocks, n).astype(np.uint64) >> np.uint64(30)).astype(np.int64)
            slot = np.repeat(np.cumsum(blocks) - blocks, n) + block
            if deal:
                order = np.argsort(slot, kind="stable")
                which, value, block, slot = which[order], value[order], block[order], slot[order]
            runs = np.flatnonzero(np.concatenate([[True], slot[1:] != slot[:-1]]))
            owner = which[runs]
            place = (band[owner] * DEALS + deal).astype(np.uint64) << np.uint64(40) | block[runs].astype(np.uint64)
            yield rows[owner], mix(np.bitwise_xor.reduceat(mix(value), runs) + mix(place))
            sparse = (np.bincount(owner, minlength=len(rows)) < blocks) & (blocks <= SURE)
            rows, band, blocks = rows[sparse], band[sparse], blocks[sparse]
        if len(rows):
            yield rows, mix(mix(band.astype(np.uint64) + _ODD) * _ODD)


def _sets(docs: DataFrame, width: int) -> DataFrame:
    """id, n, set_id and sketch of each text's shingle set."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_slices(batch["text"]):
                sets, first = shingle_sets(words, width)
                rows = len(words)
                bits = np.repeat(np.arange(rows), np.diff(first)) * SKETCH_BITS + (sets % np.uint64(SKETCH_BITS)).astype(np.int64)
                parity = (np.bincount(bits, minlength=rows * SKETCH_BITS) & 1).astype(np.uint8)
                sketch = np.packbits(parity.reshape(rows, SKETCH_BITS), axis=1).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].slice(words.row, rows), pa.array(np.diff(first)), pa.array(as_long(_set_ids(sets, first))), *(pa.array(np.ascontiguousarray(c)) for c in sketch.T)],
                    names=["id", "n", "set_id", *_SKETCH])

    return docs.mapInArrow(tidy(task), "id long, n long, set_id long, " + ", ".join(f"{c} long" for c in _SKETCH))


def shared_blocks(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """key, set_id and group size of every block that different sets share."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # copies within one input split
        for batch in batches:
            for words in word_slices(batch["text"]):
                sets, first = shingle_sets(words, width)
                ids = as_long(_set_ids(sets, first))
                fresh = np.zeros(len(ids), dtype=bool)
                for row, set_id in enumerate(ids.tolist()):
                    if set_id not in seen:
                        seen.add(set_id)
                        fresh[row] = True
                for rows, keys in _block_keys(sets, first, percent):
                    keep = fresh[rows]
                    yield pa.RecordBatch.from_arrays([pa.array(as_long(keys[keep])), pa.array(ids[rows[keep]])], names=["key", "set_id"])

    by_key = Window.partitionBy("key")
    return (
        docs.mapInArrow(tidy(task), "key long, set_id long")
        .withColumn("before", F.lag("set_id").over(by_key.orderBy("set_id")))
        .withColumn("least", F.min("set_id").over(by_key)).withColumn("most", F.max("set_id").over(by_key))
        .withColumn("members", F.count(F.lit(1)).over(by_key))
        .where("least <> most and (before is null or before <> set_id)")
        .select("key", "set_id", "members")
    )


def _id_bit(column: str) -> Column:
    """An id's place in the filter; NULL has one too."""
    return F.pmod(F.xxhash64(column), F.lit(FILTER_BITS))


def id_filter(ids: DataFrame, column: str) -> np.ndarray:
    """A bitmap of fixed size in which every id's place is set."""
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    places = ids.select(_id_bit(column).alias("bit")).groupBy(F.floor(F.col("bit") / _PART_BITS).alias("part"))
    for row in places.agg(F.bitmap_construct_agg(F.col("bit") % _PART_BITS).alias("bits")).toLocalIterator():
        bits[row["part"] * _PART_BITS // 8:][:_PART_BITS // 8] = np.frombuffer(row["bits"], np.uint8)
    return bits


def _shingle_bytes(docs: DataFrame, named: DataFrame, width: int) -> DataFrame:
    """set_id, a wide sketch and the set itself, for the sets of ``named`` (set_id, named: the id of a text that has it).

    Texts stay where they are: a small filter of ids goes to them, and only the sets of those that
    pass are joined to ``named``. That join also drops the few that pass by chance.
    """
    wanted = id_filter(named, "named")

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bit = batch["bit"].to_numpy()
            some = batch.filter(pa.array((wanted[bit >> 3] >> (bit & 7) & 1).astype(bool)))
            for words in word_slices(some["text"]):
                sets, first = shingle_sets(words, width)
                rows = [sets[a:b] for a, b in zip(first[:-1], first[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [some["id"].slice(words.row, len(rows)), pa.array(as_long(_set_ids(sets, first))), pa.array([_wide_sketch(r) for r in rows], pa.binary()), pa.array([r.tobytes() for r in rows], pa.binary())],
                    names=["id", "found", "sketch", "shingles"])

    found = docs.select("id", "text", _id_bit("id").alias("bit")).mapInArrow(tidy(task), "id long, found long, sketch binary, shingles binary")
    return found.join(named, F.col("id").eqNullSafe(F.col("named")) & (F.col("found") == F.col("set_id"))).select("set_id", "sketch", "shingles")


def _distance(x: str, y: str) -> Column:
    """Bits in which the sketches of two rows differ."""
    return sum((F.bit_count(F.col(f"{x}.{c}").bitwiseXOR(F.col(f"{y}.{c}"))) for c in _SKETCH), F.lit(0))


def _may_link(x: str, y: str, percent: int) -> Column:
    """Whether two sets can be similar enough: they differ in no fewer shingles than their sketches do in bits."""
    return _distance(x, y) * (100 + percent) <= (F.col(f"{x}.n") + F.col(f"{y}.n")) * (100 - percent)


def _passing(pairs: DataFrame, known: DataFrame, column: str, test: Callable[[pa.Buffer, pa.Buffer], bool], purpose: str) -> DataFrame:
    """The pairs (a, b) for whose values in ``column`` the test holds."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [test(x.as_buffer(), y.as_buffer()) for x, y in zip(batch["left"], batch["right"], strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    left, right = (known.select(F.col("set_id").alias(key), F.col(column).alias(side)) for key, side in (("a", "left"), ("b", "right")))
    return written(pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInArrow(tidy(task), "a long, b long"), purpose)


def _wide_sketch(shingles: np.ndarray) -> bytes:
    """A set's size and its parity sketch with at least as many bits as it has shingles."""
    bits = max(SKETCH_BITS, 1 << int(len(shingles) - 1).bit_length())
    parity = np.bincount((shingles % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return len(shingles).to_bytes(8, "little") + np.packbits(parity.astype(np.uint8)).tobytes()


def _confirmed(pairs: DataFrame, docs: DataFrame, profiles: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose exact sets are similar enough.

    Only sets that occur in a pair are read. The short sketches say little about large sets, so
    wide ones are compared before any set is sent to another.
    """

    def may_link(left: pa.Buffer, right: pa.Buffer) -> bool:
        x, y = (np.frombuffer(v, dtype=np.uint8, offset=8) for v in (left, right))
        sizes = sum(int.from_bytes(v[:8], "little") for v in (left.to_pybytes(), right.to_pybytes()))
        while len(x) != len(y):  # the wider one is folded
            x, y = (x, y) if len(x) > len(y) else (y, x)
            x = x[:len(x) // 2] ^ x[len(x) // 2:]
        return int(np.bitwise_count(x ^ y).sum(dtype=np.int64)) * (100 + percent) <= sizes * (100 - percent)

    def links(left: pa.Buffer, right: pa.Buffer) -> bool:
        both = np.concatenate([np.frombuffer(v, dtype=np.uint64) for v in (left, right)])
        both.sort()
        common = int(np.count_nonzero(both[1:] == both[:-1]))
        return 100 * common >= percent * (len(both) - common)

    pairs = written(pairs, "possible_links")
    named = profiles.select("set_id", "named").join(pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct(), "set_id")
    known = written(_shingle_bytes(docs, written(named, "named_sets"), width), "shingle_bytes")
    return _passing(_passing(pairs, known, "sketch", may_link, "likely_links"), known, "shingles", links, "jaccard_links")


def _hubs(blocks: DataFrame) -> DataFrame:
    """Each set (a) with the best-connected other set (b) among those it shares a block with."""
    weight = blocks.groupBy("set_id").agg(F.sum("members").alias("weight"))
    members = blocks.select("key", "set_id").join(weight, "set_id")
    best = members.groupBy("key").agg(F.max(F.struct("weight", "set_id")).alias("hub"))
    own = F.struct("weight", "set_id")
    return (members.join(best, "key").where(F.col("hub") > own).groupBy("set_id").agg(F.max("hub.set_id").alias("any"), F.max("hub").alias("hub"))
            .select(F.col("set_id").alias("a"), F.col("hub.set_id").alias("b")))


def jaccard_components(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group texts whose sets of ``width``-word shingles are similar, through any chain of links.

    Two texts link when ``100 * |A & B| >= percent * |A | B|``. Returns one row per input
    row: id, n_shingles (size of its set) and component_id, the smallest id in its group.

    A text with fewer than ``width`` words is one shingle. A NULL text or one without words
    has an empty set and is a group of its own, also if its id repeats. Repeated rows link.
    Rows with a NULL id take part, but no group is named after them unless it has no other.
    """
    if not 50 <= percent < 100:
        raise ValueError("percent must be from 50 to 99")
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    sets = written(_sets(docs, width), "shingle_sets")
    blocks = written(shared_blocks(docs, width, percent), "shared_blocks")
    profiles = sets.groupBy("set_id").agg(F.min("id").alias("named"), *(F.max(c).alias(c) for c in ("n", *_SKETCH)))
    profiles = written(profiles.join(blocks.select("set_id").distinct(), "set_id"), "set_profiles")

    x, y = profiles.alias("x"), profiles.alias("y")
    hubs = _hubs(blocks).join(x, F.col("a") == F.col("x.set_id")).join(y, F.col("b") == F.col("y.set_id")).where(_may_link("x", "y", percent)).select("a", "b")
    first = _confirmed(hubs, docs, profiles, width, percent)
    up = first.select(F.col("a").alias("hub"), F.col("b").alias("top"))
    group = first.join(up, first.b == up.hub, "left").select(F.col("a").alias("set_id"), F.coalesce("top", "b").alias("in_group"))
    apart = blocks.select("key", "set_id").join(group, "set_id", "left").withColumn("in_group", F.coalesce("in_group", "set_id"))
    split = apart.groupBy("key").agg(F.min("in_group").alias("low"), F.max("in_group").alias("high")).where("low <> high").select("key")
    apart = written(apart.join(split, "key", "left_semi").join(profiles, "set_id"), "blocks_apart")
    x, y = apart.alias("x"), apart.alias("y")
    near = (F.col("x.set_id") < F.col("y.set_id")) & (F.col("x.in_group") != F.col("y.in_group")) & _may_link("x", "y", percent)
    pairs = x.join(y, (F.col("x.key") == F.col("y.key")) & near).select(F.col("x.set_id").alias("a"), F.col("y.set_id").alias("b")).distinct()
    links = first.unionByName(_confirmed(pairs, docs, profiles, width, percent)).distinct()

    labels = connected_components(links)
    labelled = sets.select("id", "n", "set_id").join(labels.withColumnRenamed("id", "set_id"), "set_id", "left").withColumn("label", F.coalesce("label", "set_id"))
    smallest = labelled.where("n > 0").groupBy("label").agg(F.min("id").alias("component_id"))
    return labelled.join(smallest, "label", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))
