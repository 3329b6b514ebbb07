"""Bounded samples of labelled texts in which every label has its share."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _hashed(rows: DataFrame) -> DataFrame:
    """Rows with a ``hash`` of their text, unless they have it already."""
    return rows if "hash" in rows.columns else rows.withColumn("hash", F.xxhash64("text"))


def distinct_texts(rows: DataFrame, label: str) -> dict:
    """How many distinct texts each label has. Rows have a text or its hash."""
    texts = _hashed(rows).select(label, "hash").distinct()
    return {r[label]: r["texts"] for r in texts.groupBy(label).agg(F.count(F.lit(1)).alias("texts")).collect()}


def equal_shares(sizes: dict, most: int, least: int = 20) -> dict:
    """Deal ``most`` places equally; what small labels leave goes to the others.

    A label gets ``least`` places even if that makes more than ``most`` in all.
    """
    shares, room = {}, most
    for i, (label, size) in enumerate(sorted(sizes.items(), key=lambda s: (s[1], s[0]))):
        shares[label] = min(size, max(least, room // (len(sizes) - i)))
        room -= shares[label]
    return shares


def sample_texts(rows: DataFrame, label: str, sizes: dict, shares: dict) -> DataFrame:
    """Of each label, one row for each of the distinct texts with the smallest hashes, with its rank from 1."""
    kind = rows.schema[label].dataType.simpleString()
    # Hashes are spread evenly, so a limit with ample room leaves few rows to rank.
    limits = [(k, n, int(min(1.0, (n + 8 * n**0.5 + 20) / sizes[k]) * (2**64 - 2**12)) - 2**63 + 2**12 - 1) for k, n in shares.items()]
    limits = rows.sparkSession.createDataFrame(limits, f"`{label}` {kind}, share long, highest long")
    near = _hashed(rows).join(F.broadcast(limits), label).where("hash <= highest")
    ranked = near.dropDuplicates([label, "hash"]).withColumn("rank", F.row_number().over(Window.partitionBy(label).orderBy("hash")))
    return ranked.where("rank <= share").drop("share", "highest")
