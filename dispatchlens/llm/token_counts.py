"""Token counts of texts, kept in a cache of digests so that no text is encoded twice.

The cache is a Parquet table of (tokenizer, text digest, count). The tokenizer's digest covers its
whole file, so another version of a vocabulary never sees the counts of the last one. A run joins
the digests of its texts to the cache, encodes one text for each digest that is missing, appends
those counts, and joins again. Texts only move between machines if they have to be encoded.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispatchlens.llm.spark_io import written
from dispatchlens.session import fresh_folder

CACHE_SCHEMA = "digest binary, n_tokens long, tokenizer string"
_CALL_CHARS, _KEPT_WORDS = 1 << 18, 400_000
_SPACE, _RARE_SPACE = re.compile(r"\s"), re.compile(r"[^\S\t-\r ]")
_WORD = re.compile(r"[\t-\r ]*[^\t-\r ]+|[\t-\r ]+")


def _counter(definition: bytes, kind: str) -> Callable[[list[str]], list[int]]:
    """A function that counts the tokens of texts: no begin or end marks, nothing cut off."""
    if kind == ".model":
        from sentencepiece import SentencePieceProcessor

        pieces = SentencePieceProcessor(model_proto=definition)
        return lambda texts: [len(ids) for ids in pieces.encode(texts, num_threads=1)]
    from tokenizers import Tokenizer

    encoder = Tokenizer.from_str(definition.decode())
    encoder.no_truncation()
    encoder.no_padding()

    def whole(texts: list[str]) -> list[int]:
        return [len(e) for e in encoder.encode_batch_fast(texts, add_special_tokens=False)]

    settings = json.loads(definition)
    marks = [t for t in settings.get("added_tokens", []) if t["special"]]
    if not marks or not _cuts_at_spaces(settings):
        return whole
    number, mark = marks[0]["id"], marks[0]["content"]

    def each(words: list[str]) -> list[int]:
        """As ``whole``, for words: a special token keeps them apart, which is faster than a call for each."""
        if any(mark in word for word in words):
            return whole(words)
        ids = np.array(encoder.encode_batch_fast([mark.join([*words, ""])], add_special_tokens=False)[0].ids)
        return (np.diff(np.flatnonzero(ids == number), prepend=-1) - 1).tolist()

    return _by_words(lambda words: [n for i in range(0, len(words), 1000) for n in each(words[i:i + 1000])])


def _cuts_at_spaces(settings: dict) -> bool:
    """Whether no token ever spans the border between a word and the white space after it.

    Byte-level tokenizers join a word to the space before it, but to nothing behind it.
    """
    before = settings.get("pre_tokenizer") or {}
    plain = before.get("type") == "ByteLevel" and before.get("use_regex", True) and not before.get("add_prefix_space") and not settings.get("normalizer")
    return bool(plain) and not any(t["lstrip"] or t["rstrip"] or _SPACE.search(t["content"]) for t in settings.get("added_tokens", []))


def _by_words(whole: Callable[[list[str]], list[int]]) -> Callable[[list[str]], list[int]]:
    """Count word by word, encoding each distinct word with the white space before it once."""
    known: dict[str, int] = {}

    def count(texts: list[str]) -> list[int]:
        if len(known) > _KEPT_WORDS:
            known.clear()
        # Rare white space such as no-break spaces can run on into common spaces: such texts stay whole.
        words = [[t] if _RARE_SPACE.search(t) else _WORD.findall(t) for t in texts]
        new = list(set(chain.from_iterable(words)).difference(known))
        known.update(zip(new, whole(new), strict=True))
        return [sum(map(known.__getitem__, w)) for w in words]

    return count


def _encode(texts: DataFrame, definition: bytes, kind: str) -> DataFrame:
    """digest and n_tokens for rows of (digest, text)."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        count = _counter(definition, kind)
        for batch in batches:
            counts: list[int] = []
            some: list[str] = []
            size = 0
            for text in batch["text"]:  # a few texts at a time: encodings take many times their text's room
                some.append(text.as_py())
                size += len(some[-1])
                if size > _CALL_CHARS:
                    counts += count(some)
                    some, size = [], 0
            counts += count(some)
            yield pa.RecordBatch.from_arrays([batch["digest"], pa.array(counts, pa.int64())], names=["digest", "n_tokens"])

    return texts.select("digest", "text").mapInArrow(task, "digest binary, n_tokens long")


def count_tokens(docs: DataFrame, tokenizer_path: str, cache: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Count the bytes and tokens of whole texts: id, n_bytes and n_tokens, one row per input row.

    ``tokenizer_path`` names a ``.json`` file of the tokenizers library or a ``.model`` file of
    sentencepiece; the file is read where the job is started. ``cache`` names the folder of the
    cache, which is made if it doesn't exist. Without it the run starts with an empty cache of its own.

    NULL counts as an empty text, which has no tokens. Otherwise texts are counted as they are:
    case, white space and the form of accents all change the tokens. Copies are encoded once.
    Runs that share a cache may encode the same new text at the same time; either count is right.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, "rb") as file:
        definition = file.read()
    version, kind = hashlib.sha256(definition).hexdigest(), os.path.splitext(tokenizer_path)[1]
    cache = cache or fresh_folder(spark, "token_counts")
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("ignore").partitionBy("tokenizer").parquet(cache)

    def stored() -> DataFrame:
        return spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer") == version).select("digest", "n_tokens")

    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), text.alias("text"), F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"))
    digests = written(rows.select("id", "digest", F.octet_length("text").cast("long").alias("n_bytes")), "text_digests")
    # One text stands for all of a digest, so a text with very many copies moves once.
    distinct = written(digests.groupBy("digest").agg(F.min("id").alias("id")), "distinct_digests")
    missing = written(distinct.join(stored(), "digest", "left_anti"), "missing_digests")
    if not missing.isEmpty():
        wanted = missing.withColumnsRenamed({"id": "wanted_id", "digest": "wanted"})
        texts = rows.join(wanted, rows["id"].eqNullSafe(wanted["wanted_id"]) & (rows["digest"] == wanted["wanted"]), "left_semi")
        _encode(texts, definition, kind).withColumn("tokenizer", F.lit(version)).write.mode("append").partitionBy("tokenizer").parquet(cache)
    # Written, so that the join below is between plain tables: then a digest with many rows is split.
    counts = written(stored().groupBy("digest").agg(F.min("n_tokens").alias("n_tokens")).join(distinct.select("digest"), "digest", "left_semi"), "token_counts_used")
    return digests.join(counts, "digest").select(F.col("id").alias(id_col), "n_bytes", "n_tokens")
