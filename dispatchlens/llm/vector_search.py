"""Exact top-k inner products over integer vectors, pruned by vector length and direction.

Candidates are sorted by length and packed into buckets of similar length. For a query, the
k-th best product found so far, divided by the query's and the bucket's length, is the cosine
that a bucket's vector must reach. Above 1 the bucket is skipped. A high cosine confines the
query's strongest coordinate to a narrow range (coordinate pruning); a low one still rules out
shorter vectors (length pruning). What remains is multiplied out exactly.

Queries travel in blocks too. Blocks meet buckets by an equi-join on a lane number, so neither
side has to fit into one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dispatchlens.llm.spark_io import written

BUCKET_ROWS, QUERY_ROWS, LANES = 1024, 256, 16
COORDINATE_COSINE = 0.6
_LARGEST = (1 << 63) - 1


def _packed(vectors: DataFrame, rows: int, purpose: str) -> DataFrame:
    """Blocks of ``rows`` vectors, by descending length: size, longest, ids, values, norms."""

    def block(ids: list[int], values: list[list[int]]) -> tuple:
        matrix = np.array(values, dtype=np.int64)
        norms = np.sqrt((matrix.astype(np.float64) ** 2).sum(axis=1))
        order = np.lexsort((ids, -norms))
        return matrix.shape[1], float(norms.max()), np.array(ids, np.int64)[order].tobytes(), matrix[order].tobytes(), norms[order].tobytes()

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, tuple[list[int], list[list[int]]]] = {}
        for batch in batches:
            for key, vector in zip(batch["id"].to_pylist(), batch["vector"].to_pylist(), strict=True):
                ids, values = held.setdefault(len(vector), ([], []))
                ids.append(key)
                values.append(vector)
                if len(ids) == rows:
                    yield _rows([block(*held.pop(len(vector)))])
        for group in held.values():
            yield _rows([block(*group)])

    def _rows(blocks: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip(("size", "longest", "ids", "matrix", "norms"), b, strict=True)) for b in blocks],
                                          schema=pa.schema([("size", pa.int32()), ("longest", pa.float64()), ("ids", pa.binary()), ("matrix", pa.binary()), ("norms", pa.binary())]))

    length = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double"))
    ordered = vectors.withColumn("length", length).repartitionByRange(F.desc("length"), "id").sortWithinPartitions(F.desc("length"), "id")
    return written(ordered.select("id", "vector").mapInArrow(task, "size int, longest double, ids binary, matrix binary, norms binary"), purpose)


def _unpacked(row: dict, side: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids = np.frombuffer(row[f"{side}_ids"], np.int64)
    return ids, np.frombuffer(row[f"{side}_matrix"], np.int64).reshape(len(ids), -1), np.frombuffer(row[f"{side}_norms"], np.float64)


def _products(matrix: np.ndarray, query: np.ndarray, bound: float) -> np.ndarray:
    """Exact products; those beyond 64 bits become the nearest 64-bit value."""
    if bound < 2**52:
        return (matrix.astype(np.float64) @ query.astype(np.float64)).astype(np.int64)
    exact = matrix.astype(object) @ query.astype(object)
    return np.array([max(-_LARGEST, min(_LARGEST, int(x))) for x in exact], dtype=np.int64)


def _survivors(query: np.ndarray, length: float, matrix: np.ndarray, norms: np.ndarray, threshold: float) -> np.ndarray | slice | None:
    """Rows of a bucket that can still reach ``threshold``; None if there are none."""
    if threshold <= 0 or length == 0:
        return slice(None)
    least = threshold / length * (1 - 1e-9)  # a vector must be this long at least
    if norms[0] < least:
        return None
    long_enough = int(np.searchsorted(-norms, -least, "right"))
    cosine = least / norms[0]
    if cosine < COORDINATE_COSINE:
        return slice(0, long_enough)
    focus = int(np.argmax(np.abs(query)))
    share = query[focus] / length
    spread = np.sqrt(max(0.0, 1 - cosine * cosine) * max(0.0, 1 - share * share)) + 1e-9
    direction = matrix[:long_enough, focus] / norms[:long_enough]
    low, high = share * cosine - spread, share * cosine + spread
    if share > 0:  # a vector closer to the query than the threshold may lie beyond the far end
        high = 1.0 + 1e-9 if cosine <= share else high
    else:
        low = -1.0 - 1e-9 if cosine <= -share else low
    return np.flatnonzero((direction >= low) & (direction <= high))


def _best(k: int, only_threshold: bool):
    """Task: the k best candidates of each query in each joined pair of blocks."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch[name][i].as_py() for name in batch.schema.names}
                query_ids, queries, lengths = _unpacked(row, "q")
                ids, matrix, norms = _unpacked(row, "c")
                thresholds = np.frombuffer(row["thresholds"], np.float64) if row.get("thresholds") else np.full(len(query_ids), -np.inf)
                found: list[tuple[int, int, int]] = []
                reached = np.full(len(query_ids), -np.inf)
                for j, query_id in enumerate(query_ids.tolist()):
                    rows = _survivors(queries[j], lengths[j], matrix, norms, thresholds[j])
                    if rows is None:
                        continue
                    near = ids[rows]
                    scores = _products(matrix[rows], queries[j], lengths[j] * norms[0])
                    near, scores = near[near != query_id], scores[near != query_id]
                    top = np.lexsort((near, -scores))[:k]
                    if len(top) == k:
                        reached[j] = scores[top[-1]]
                    found += [(query_id, int(near[t]), int(scores[t])) for t in top if scores[t] >= thresholds[j]]
                if only_threshold:
                    least = np.where(lengths > 0, reached / np.maximum(lengths, 1e-300), -np.inf).min() * (1 - 1e-9)
                    yield pa.RecordBatch.from_pydict({"size": pa.array([row["size"]], pa.int32()), "q_ids": [row["q_ids"]], "q_matrix": [row["q_matrix"]], "q_norms": [row["q_norms"]],
                                                      "thresholds": [reached.tobytes()], "least": [float(least) if least > 0 else 0.0]})
                elif found:
                    a, b, c = zip(*found, strict=True)
                    yield pa.RecordBatch.from_pydict({"query_id": pa.array(a, pa.int64()), "id": pa.array(b, pa.int64()), "score": pa.array(c, pa.int64())})

    return task


def top_products(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """The ``k`` candidates with the largest inner product for each query.

    Both inputs have id (long) and vector (array of long). Returns query_id, rank (from 1), id
    and score; ties go to the smaller id. A candidate with the query's id is left out. Vectors
    of different sizes are never compared. A query without candidates has no rows. NULL
    vectors and vectors with NULL or no elements take no part.
    """
    whole = F.col("id").isNotNull() & (F.size("vector") > 0) & ~F.exists("vector", F.isnull)
    buckets = _packed(candidates.where(whole), BUCKET_ROWS, "vector_buckets").select("size", "longest", *(F.col(c).alias(f"c_{c}") for c in ("ids", "matrix", "norms")))
    blocks = _packed(queries.where(whole), QUERY_ROWS, "query_blocks").select("size", *(F.col(c).alias(f"q_{c}") for c in ("ids", "matrix", "norms")))
    # The longest bucket of each vector size gives every query a first threshold: one row a size.
    longest = buckets.groupBy("size").agg(F.max_by(F.struct("c_ids", "c_matrix", "c_norms"), "longest").alias("c")).select("size", "c.*")
    start = written(blocks.join(longest, "size").mapInArrow(
        _best(k, only_threshold=True), "size int, q_ids binary, q_matrix binary, q_norms binary, thresholds binary, least double"), "query_thresholds")
    lanes = start.withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(LANES - 1))))
    dealt = buckets.withColumn("lane", F.pmod(F.xxhash64("c_ids"), F.lit(LANES)).cast("int"))
    found = dealt.join(lanes, (dealt["size"] == lanes["size"]) & (dealt["lane"] == lanes["lane"]) & (F.col("longest") >= F.col("least"))).select(
        "q_ids", "q_matrix", "q_norms", "thresholds", "c_ids", "c_matrix", "c_norms").mapInArrow(_best(k, only_threshold=False), "query_id long, id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
