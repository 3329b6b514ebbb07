"""Toxicity scores from subword-bag embeddings and a linear softmax, trained jointly.

A word is the mean embedding of its byte n-grams, border marks included, so a spelling never
seen before still shares most of its vector with the word it disguises. A bag is the mean of
``BAG_WORDS`` words in a row and a linear softmax scores it. A text is as toxic as its worst
bag: a few insults must not drown in a long text. Labels are known for texts only, so training
starts with all bags of a text and moves, step by step, to the worst ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispatchlens.llm.label_samples import distinct_texts, sample_texts
from dispatchlens.llm.tokens import Words, word_slices

BUCKETS, GRAMS, BAG_WORDS = 1 << 16, (3, 4, 5), 8


def subwords(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of every word, and the word that each belongs to."""
    sizes = words.ends - words.starts + 2
    upto = np.cumsum(sizes)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    at = np.arange(len(owner)) - np.repeat(upto - sizes, sizes)  # 0 and the last place are border marks
    inside = (at > 0) & (at < sizes[owner] - 1)
    chars = np.ones(len(owner), dtype=np.uint32)
    letters = words.data[(words.starts[owner] + at - 1)[inside]]
    chars[inside] = np.where((letters >= 65) & (letters <= 90), letters + 32, letters)
    grams, owners = [], []
    value = np.zeros(len(chars), dtype=np.uint32)
    room = sizes[owner] - at  # characters from here to the word's end
    for n in range(1, max(GRAMS) + 1):
        if len(chars) < n:
            break
        value = value[:len(chars) - n + 1] * np.uint32(0x01000193) ^ chars[n - 1:]
        if n in GRAMS:
            fits = room[:len(value)] >= n
            grams.append(((value[fits] ^ np.uint32(n)) * np.uint32(0x9E3779B1)) >> np.uint32(16))
            owners.append(owner[:len(value)][fits])
    if not grams:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(grams).astype(np.int64), np.concatenate(owners)


def bag_means(values: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Means over each run of ``BAG_WORDS`` words within a text, and each text's first bag.

    A text with fewer words is one bag, and an empty text has none.
    """
    counts = np.diff(first)
    bags = np.where(counts > BAG_WORDS, counts - BAG_WORDS + 1, np.minimum(counts, 1))
    first_bag = np.concatenate([[0], np.cumsum(bags)])
    begin = np.arange(first_bag[-1]) + np.repeat(first[:-1] - first_bag[:-1], bags)
    size = np.repeat(np.minimum(counts, BAG_WORDS), bags)
    sums = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    return (sums[begin + size] - sums[begin]) / np.maximum(size, 1), first_bag


@dataclass
class ToxicityModel:
    """``grams`` is each n-gram's share of the toxic logit: its embedding times the softmax weights."""

    grams: np.ndarray
    bias: float

    def scores(self, words: Words) -> np.ndarray:
        grams, owner = subwords(words)
        n = len(words.starts)
        word = np.bincount(owner, self.grams[grams], minlength=n) / np.maximum(np.bincount(owner, minlength=n), 1)
        bags, first = bag_means(word, words.first)
        worst = np.full(len(words), -np.inf)
        some = np.flatnonzero(np.diff(first))
        if len(some):
            worst[some] = np.maximum.reduceat(bags, first[some])
        logit = np.where(np.isfinite(worst), worst, 0.0) + self.bias
        return 1 / (1 + np.exp(-np.clip(logit, -50, 50)))


def fit_toxicity(texts: list[str], labels: np.ndarray, size: int = 6, steps: int = 60, rate: float = 0.3, decay: float = 1e-6, seed: int = 1) -> ToxicityModel:
    """Train embeddings and softmax weights together by full-batch Adam."""
    slices = list(word_slices(pa.array(texts, pa.large_string())))
    hashes = np.concatenate([s.hashes for s in slices])
    first = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(s.first) for s in slices]))])
    distinct, at, which = np.unique(hashes, return_index=True, return_inverse=True)
    grams, owner, base = [], [], 0
    for s in slices:  # n-grams of each distinct word, once
        mine = np.flatnonzero((at >= base) & (at < base + len(s.hashes)))
        place = at[mine] - base
        one = Words(0, np.array([0, len(place)]), s.hashes[place], s.starts[place], s.ends[place], s.data, s.offsets)
        g, o = subwords(one)
        grams.append(g)
        owner.append(mine[o])
        base += len(s.hashes)
    grams, owner = np.concatenate(grams), np.concatenate(owner)
    per_word = np.maximum(np.bincount(owner, minlength=len(distinct)), 1)

    random = np.random.default_rng(seed)
    embedding, softmax, bias = random.normal(0, 0.1, (BUCKETS, size)), random.normal(0, 0.5, size), np.zeros(1)
    parts = [embedding, softmax, bias]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parts]
    counts, texts_n = np.diff(first), len(labels)
    balance = np.where(labels == 1, 0.5 / max(1, (labels == 1).sum()), 0.5 / max(1, (labels == 0).sum()))
    for step in range(1, steps + 1):
        gram_logit = embedding @ softmax
        word_logit = np.bincount(owner, gram_logit[grams], minlength=len(distinct)) / per_word
        bags, first_bag = bag_means(word_logit[which], first)
        owners = np.repeat(np.arange(texts_n), np.diff(first_bag))
        top = np.full(texts_n, -np.inf)
        np.maximum.at(top, owners, bags)
        focus = np.exp((bags - top[owners]) * (8.0 * step / steps))  # all bags at first, the worst ones later
        focus /= np.bincount(owners, focus, minlength=texts_n)[owners]
        logit = np.bincount(owners, focus * bags, minlength=texts_n) + bias[0]
        error = (1 / (1 + np.exp(-np.clip(logit, -50, 50))) - labels) * balance
        # Spread each bag's slope over its words: running sums of what begins and ends at a word.
        slope = focus * error[owners]
        begin = np.arange(len(bags)) + np.repeat(first[:-1] - first_bag[:-1], np.diff(first_bag))
        width = np.minimum(counts, BAG_WORDS)[owners]
        change = np.bincount(begin, slope / width, minlength=len(which) + 1) - np.bincount(begin + width, slope / width, minlength=len(which) + 1)
        word_slope = np.bincount(which, np.cumsum(change)[:-1], minlength=len(distinct)) / per_word
        gram_slope = np.bincount(grams, word_slope[owner], minlength=BUCKETS)
        slopes = [gram_slope[:, None] * softmax + decay * embedding, gram_slope @ embedding, np.array([error.sum()])]
        for part, g, (mean, square) in zip(parts, slopes, moments, strict=True):
            mean += 0.1 * (g - mean)
            square += 0.01 * (g * g - square)
            part -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return ToxicityModel((embedding @ softmax).astype(np.float32), float(bias[0]))


def train_toxicity_model(labelled: DataFrame, sample_rows: int = 1500, sample_chars: int = 20_000, labels: DataFrame | None = None, id_col: str = "doc_id") -> ToxicityModel:
    """Fit a model to rows of text and toxic (0 or 1); NULLs in either are left out.

    ``toxic`` may instead be in a table of its own, ``labels``, with the same ``id_col``. Then only hashes of the
    texts are joined to it, and whole texts are read for the sample alone.

    At most ``sample_rows`` distinct texts of each label are used, picked by a hash of the text, so
    a text with many copies counts once. Texts of more than ``sample_chars`` characters are
    not learned from, which bounds what the sample takes. With only one label the model gives every text the same score.
    """
    texts = labelled.where("text is not null").where(F.length("text") <= sample_chars).withColumn("hash", F.xxhash64("text"))
    toxic = F.col("toxic").cast("int").alias("toxic")
    rows = texts.select("hash", "text", toxic) if labels is None else texts.select(id_col, "hash").join(labels.where("toxic in (0, 1)").select(id_col, toxic), id_col)
    rows = rows.where("toxic in (0, 1)")
    sizes = distinct_texts(rows, "toxic")
    if len(sizes) < 2:
        return ToxicityModel(np.zeros(BUCKETS, np.float32), 5.0 if sizes.get(1) else -5.0)
    picked = sample_texts(rows, "toxic", sizes, {label: min(n, sample_rows) for label, n in sizes.items()})
    if labels is not None:
        picked = texts.select(id_col, "hash", "text").join(F.broadcast(picked), [id_col, "hash"]).dropDuplicates(["toxic", "rank"])
    sample = sorted(picked.select("toxic", "rank", "text").collect(), key=lambda r: (r["toxic"], r["rank"]))
    return fit_toxicity([r["text"] for r in sample], np.array([r["toxic"] for r in sample], dtype=np.float64))


def score_texts(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's id and score from 0 to 1. NULL and empty texts get the score of an empty bag."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.scores(words) for words in word_slices(batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(np.concatenate([np.zeros(0), *scores]))], names=[id_col, "score"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(task, f"`{id_col}` long, score double")
