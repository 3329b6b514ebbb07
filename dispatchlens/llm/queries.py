"""Ready-to-run jobs of the training-data operators over a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchlens.llm import backoff_model
from dispatchlens.llm.benchmark_leaks import find_leaks
from dispatchlens.llm.credential_links import scan_documents
from dispatchlens.llm.jaccard_join import jaccard_components
from dispatchlens.llm.language_id import predict_languages, train_language_model
from dispatchlens.llm.packing import pack_documents
from dispatchlens.llm.repeated_passages import repeated_passages
from dispatchlens.llm.source_divergence import source_divergence
from dispatchlens.llm.spark_io import fold
from dispatchlens.llm.token_counts import count_tokens
from dispatchlens.llm.toxicity import score_texts, train_toxicity_model
from dispatchlens.llm.url_filter import HostRule, filter_urls
from dispatchlens.llm.vector_search import top_products
from dispatchlens.sources.tables import table_path

URL_RULES = (HostRule("net/", "block"), HostRule("example.net/en/", "allow"), HostRule("example.com/de/", "block"), HostRule("org/fr/", "allow"))


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def filter_page_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its URL: page_id, host, path, rule, verdict, category."""
    return filter_urls(_read(spark, tables_dir, "pages"), URL_RULES)


def find_document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts by certain kind, a digest of those, and all spans."""
    found = scan_documents(_read(spark, tables_dir, "documents"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def counted(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    certain = F.filter("spans", lambda s: s["certain"])
    counts = [counted(kind) for kind in ("assign", "access", "hex")]
    return found.select("doc_id", *counts, F.sha2(listed(certain), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share most of their four-word shingles: one row per document."""
    return jaccard_components(_read(spark, tables_dir, "documents"), width=4, percent=85)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others, by integer inner product."""
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    vectors = _read(spark, tables_dir, "embeddings").where(finite).select(F.col("vec_id").alias("id"), scaled.alias("vector"))
    return top_products(vectors.where("id % 50 = 0"), vectors, k=5).withColumnRenamed("id", "vec_id")


def pack_training_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's place in sequences of 4096 tokens, with a checksum of its token ids.

    ``tokenizer_dir`` defaults to the folder that TOKENIZER_DIR names.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = pack_documents(_read(spark, tables_dir, "documents"), path)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = _read(spark, tables_dir, "documents")
    held_out = fold(parts=4) == 2
    model = train_language_model(docs.where(~held_out))
    return predict_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How toxic every document is, learned from two thirds of the labelled ones."""
    docs, labels = _read(spark, tables_dir, "documents"), _read(spark, tables_dir, "labels")
    held_out = fold(parts=3) == 1
    labels = labels.where(~held_out & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    model = train_toxicity_model(docs.select("doc_id", "text"), labels=labels)
    return score_texts(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document under a word model learned from four fifths of them."""
    held_out = fold(parts=5) == 1
    docs = _read(spark, tables_dir, "documents")
    scores = backoff_model.score_texts(docs, ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the passage and its similarity."""
    return find_leaks(_read(spark, tables_dir, "documents"), _read(spark, tables_dir, "benchmark"))


def find_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words or more that several documents share."""
    return repeated_passages(_read(spark, tables_dir, "documents"))


def compare_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the words that stand out."""
    return source_divergence(_read(spark, tables_dir, "documents"))


def count_document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None, cache: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 1024 tokens.

    ``tokenizer_dir`` defaults to the folder that TOKENIZER_DIR names. ``cache`` names a folder of
    counts that later runs can use again.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = count_tokens(_read(spark, tables_dir, "documents"), path, cache)
    return counts.withColumn("over_limit", F.col("n_tokens") > 1024)
