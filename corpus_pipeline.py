"""From raw documents to packed training sequences, one written stage after another.

Each stage works on all documents that its predecessor kept. All but the last return the
columns of ``documents``. Clean documents pass every stage unchanged. Rows that are equal in id
and text are copies of each other, of which the second stage keeps one. Documents without an id,
and different ones that share an id, are each judged by their own text. An empty table stays empty.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchlens.llm.benchmark_leaks import find_leaks
from dispatchlens.llm.credential_links import redacted, scan_documents
from dispatchlens.llm.jaccard_join import jaccard_components
from dispatchlens.llm.language_id import UNKNOWN, predict_languages, train_language_model
from dispatchlens.llm.packing import pack_documents
from dispatchlens.llm.spark_io import written
from dispatchlens.sources.tables import table_path

LEAST_LANGUAGE_SCORE = 0.4
KEY = "_row_key"


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a letter and those whose language stays unclear."""
    known = predict_languages(_keyed(docs), train_language_model(docs), KEY).where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE))
    return _keyed(docs).join(written(known.select(KEY), "known_languages"), KEY, "left_semi").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    kept = jaccard_components(_keyed(docs), id_col=KEY).where(F.col(KEY) == F.col("component_id"))
    return _keyed(docs).join(kept.select(KEY), KEY, "left_semi").dropDuplicates([KEY]).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    leaks = find_leaks(_keyed(docs), spark.read.parquet(table_path(tables_dir, "benchmark")), id_col=KEY)
    return _keyed(docs).join(leaks.select(KEY).distinct(), KEY, "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace every secret by a mark; ``n_chars`` follows the new text."""
    masked = scan_documents(_keyed(docs), KEY).where(F.size("spans") > 0).select(KEY, redacted(F.col("text"), F.col("spans")).alias("_masked")).dropDuplicates([KEY])
    values = {"text": F.coalesce("_masked", "text"), "n_chars": F.coalesce(F.length("_masked").cast("long"), "n_chars")}
    return _keyed(docs).join(masked, KEY, "left").select(*(values.get(c, F.col(c)).alias(c) for c in docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 4096 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def _keyed(docs: DataFrame) -> DataFrame:
    """Documents with a key made of id and text, so that a missing or repeated id joins no strangers."""
    return docs.withColumn(KEY, F.xxhash64("doc_id", "text"))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all stages over the documents of a folder of tables."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), f"corpus_{name.replace(' ', '_')}")
    return docs
