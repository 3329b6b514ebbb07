"""Language identification: sparse multinomial logistic regression on character n-grams.

Texts become TF-IDF vectors of hashed n-grams of 1 to 3 characters. Document frequencies come
from all training texts; the weights are fitted to a bounded sample of them by
follow-the-regularised-leader (FTRL-proximal), whose L1 penalty leaves most weights at zero and
whose L2 penalty keeps the rest small. A temperature, fitted to sample rows that the weights
have not seen, then makes the probabilities honest.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispatchlens.llm.label_samples import distinct_texts, equal_shares, sample_texts
from dispatchlens.llm.spark_io import small_batches

FEATURES, ORDERS = 1 << 14, 3
UNKNOWN = "und"


def gram_counts(text: str) -> np.ndarray:
    """How often each hashed character n-gram of the whole text occurs."""
    chars = np.frombuffer(" ".join(["", *text.lower().split(), ""]).encode("utf-32-le", "replace"), dtype=np.uint32)
    counts = np.zeros(FEATURES, dtype=np.int64)
    value = np.zeros(len(chars), dtype=np.uint32)
    for order in range(1, min(ORDERS, len(chars)) + 1):
        value = value[:len(chars) - order + 1] * np.uint32(0x01000193) ^ chars[order - 1:]
        mixed = (value ^ np.uint32(order)) * np.uint32(0x9E3779B1)
        counts += np.bincount(mixed >> np.uint32(18), minlength=FEATURES)
    return counts


@dataclass
class LanguageModel:
    """``weights`` (features by languages) apply to term frequencies that ``idf`` scales."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def probabilities(self, counts: np.ndarray) -> np.ndarray:
        """One row a text: the probability of each language."""
        total = np.maximum(counts.sum(axis=1, keepdims=True), 1)
        logits = ((counts.astype(np.float32) @ (self.weights * self.idf[:, None])) * (SCALE / total) + self.bias) / self.temperature
        logits -= logits.max(axis=1, keepdims=True)
        odds = np.exp(logits)
        return odds / odds.sum(axis=1, keepdims=True)


SCALE = 20.0  # of the term frequencies, so that penalties mean the same for every text length


def document_frequencies(docs: DataFrame) -> tuple[np.ndarray, int]:
    """In how many of all texts each n-gram occurs, and how many texts there are."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, texts = np.zeros(FEATURES, dtype=np.int64), 0
        for batch in batches:
            for text in batch["text"]:
                seen += gram_counts(text.as_py()) > 0
                texts += 1
        yield pa.RecordBatch.from_pydict({"gram": pa.array(np.arange(-1, FEATURES)), "texts": pa.array(np.concatenate([[texts], seen]))})

    with small_batches(docs.sparkSession):
        rows = docs.select("text").mapInArrow(task, "gram long, texts long").groupBy("gram").agg(F.sum("texts").alias("texts")).collect()
    out = np.zeros(FEATURES + 1, dtype=np.int64)
    for row in rows:  # one row a feature, however many texts
        out[row["gram"] + 1] = row["texts"]
    return out[1:], int(out[0])


def fit_ftrl(counts: np.ndarray, labels: np.ndarray, classes: int, idf: np.ndarray, epochs: int = 3, rate: float = 0.5,
             smooth: float = 1.0, l1: float = 0.02, l2: float = 0.05, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Weights and bias from one pass of updates a text and epoch."""
    drift, energy = np.zeros((FEATURES + 1, classes)), np.zeros((FEATURES + 1, classes))

    def current(rows: np.ndarray) -> np.ndarray:
        z, n = drift[rows], energy[rows]
        penalty = np.where(rows == FEATURES, 0.0, l1)[:, None]
        return np.where(np.abs(z) <= penalty, 0.0, -(z - np.sign(z) * penalty) / ((smooth + np.sqrt(n)) / rate + l2))

    random = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in random.permutation(len(counts)):
            used = np.flatnonzero(counts[i])
            x = np.append(counts[i][used] * idf[used] * (SCALE / max(1, counts[i].sum())), 1.0)
            rows = np.append(used, FEATURES)
            w = current(rows)
            logits = x @ w
            p = np.exp(logits - logits.max())
            p /= p.sum()
            p[labels[i]] -= 1
            slope = x[:, None] * p
            step = (np.sqrt(energy[rows] + slope**2) - np.sqrt(energy[rows])) / rate
            drift[rows] += slope - step * w
            energy[rows] += slope**2
    weights = current(np.arange(FEATURES + 1))
    return weights[:-1].astype(np.float32), weights[-1].astype(np.float32)


def fit_temperature(model: LanguageModel, counts: np.ndarray, labels: np.ndarray) -> float:
    """The temperature under which the true languages are most probable."""
    def loss(temperature: float) -> float:
        model.temperature = temperature
        return -float(np.log(model.probabilities(counts)[np.arange(len(labels)), labels] + 1e-12).mean())

    return min(np.geomspace(0.2, 20, 60).tolist(), key=loss)


def train_language_model(labelled: DataFrame, sample_rows: int = 3000) -> LanguageModel:
    """Fit a model to rows of text and lang; NULLs in either are left out.

    Frequencies cover all rows, the weights about ``sample_rows`` distinct texts: an equal share
    for each language, at least 20 texts or all it has, picked by a hash of the text. Without any row the model knows no language and answers ``und``.
    """
    rows = labelled.where("text is not null and lang is not null").select("text", "lang")

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [zlib.compress(gram_counts(t.as_py()).astype(np.uint32).tobytes(), 1) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([pa.array(counts, pa.binary()), batch["lang"], batch["rank"]], names=["counts", "lang", "rank"])

    frequency, texts = document_frequencies(rows)
    idf = (np.log((1 + texts) / (1 + frequency)) + 1).astype(np.float32)
    sizes = distinct_texts(rows, "lang")
    picked = sample_texts(rows, "lang", sizes, equal_shares(sizes, sample_rows))
    sample = sorted(picked.mapInArrow(featurize, "counts binary, lang string, rank int").collect(), key=lambda r: (r["lang"], r["rank"]))
    languages = sorted({r["lang"] for r in sample})
    if not languages:
        return LanguageModel([UNKNOWN], idf, np.zeros((FEATURES, 1), np.float32), np.zeros(1, np.float32))

    def unpacked(rows: list) -> tuple[np.ndarray, np.ndarray]:
        return np.stack([np.frombuffer(zlib.decompress(r["counts"]), np.uint32) for r in rows]), np.array([languages.index(r["lang"]) for r in rows])

    model = LanguageModel(languages, idf, *fit_ftrl(*unpacked([r for r in sample if r["rank"] % 5]), len(languages), idf))
    if held := [r for r in sample if r["rank"] % 5 == 0]:
        model.temperature = fit_temperature(model, *unpacked(held))
    return model


def predict_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's id, lang_pred and score, the probability of that language.

    A text that is NULL or has no letter gets ``und`` and 0. Ties go to the language that sorts
    first. Whole texts count, however long.
    """
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages, scores = [], []
            for first in range(0, batch.num_rows, 64):
                part = batch.slice(first, 64)
                odds = model.probabilities(np.stack([gram_counts(t.as_py() or "") for t in part["text"]]))
                best = odds.argmax(axis=1)
                for row, lettered in enumerate(part["lettered"].to_pylist()):
                    languages.append(model.languages[best[row]] if lettered else UNKNOWN)
                    scores.append(float(odds[row, best[row]]) if lettered else 0.0)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(languages, pa.string()), pa.array(scores, pa.float64())], names=[id_col, "lang_pred", "score"])

    text = F.col(text_col).cast("string")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), text.alias("text"), F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("lettered"))
    return rows.mapInArrow(task, f"`{id_col}` long, lang_pred string, score double")
