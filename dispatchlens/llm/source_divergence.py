"""How far the sources of each language differ in the words they use.

A source's word shares are compared with every other source of its language, and with the
language as a whole. The comparisons fill a cube: group by group by term. A task owns one cell
of it: a block of groups, another block of groups (or the same one) and a block of terms. It
gets both blocks' slices of the shares, computes its part of every divergence between them, and
the parts are summed along the term axis. So a task holds at most ``2 * GROUP_BLOCK`` groups
of about ``TERM_BLOCK`` terms, however many sources or words there are.

Shares are whole billionths and divergences whole numbers, so no result depends on the order of
the sums.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dispatchlens.llm.spark_io import written
from dispatchlens.llm.tokens import text_slices

GROUP_BLOCK, TERM_BLOCK = 64, 4096
SCALE = 1_000_000_000
_HELD_ROWS, _SENT_ROWS = 1 << 19, 1 << 14  # counts that a task holds, and sends at once

_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def terms_of(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Every run of letters, A-Z in lower case, and the text that it belongs to.

    Bytes of characters outside ASCII count as letters.
    """
    letter = np.concatenate([[False], _LETTER[data], [False]])
    opens = letter[1:-1] & ~letter[:-2]
    closes = letter[1:-1] & ~letter[2:]
    borders = offsets[(offsets > 0) & (offsets < len(data))]
    opens[borders] = letter[1:-1][borders]
    closes[borders - 1] = letter[1:-1][borders - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    places = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
    letters = _LOWER[data[letter[1:-1]]]
    terms = pa.StringArray.from_buffers(len(starts), pa.py_buffer(places), pa.py_buffer(letters))
    return terms, np.searchsorted(offsets, starts, "right") - 1


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term in a task's texts, and how many texts have it, by lang and source.

    Terms and groups are numbers while they are counted. Once a task holds many counts it sends
    them on and starts again, so its memory does not grow with the texts; a term can then come
    more than once.
    """
    groups: dict[tuple[bytes, bytes], int] = {}
    terms: dict[bytes, int] = {}
    held: list[np.ndarray] = []

    def summed() -> np.ndarray:
        keys, *counts = np.concatenate(held, axis=1)
        order = np.argsort(keys)
        keys = keys[order]
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        return np.stack([keys[first], *(np.add.reduceat(c[order], first) for c in counts)])

    def named(counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        lang, source, term = (pa.array(names, pa.binary()).view(pa.string()) for names in (*zip(*groups, strict=True), list(terms)))
        for at in range(0, counts.shape[1], _SENT_ROWS):
            keys, n, texts = counts[:, at:at + _SENT_ROWS]
            group = pa.array(keys >> 32)
            yield pa.RecordBatch.from_arrays([lang.take(group), source.take(group), term.take(pa.array(keys & 0xFFFFFFFF)), pa.array(n), pa.array(texts)],
                                             names=["lang", "source", "term", "n", "texts"])

    for batch in batches:
        for row, data, offsets in text_slices(batch["text"]):
            found, owner = terms_of(data, offsets)
            if not len(found):
                continue
            names = zip(*(batch[c].slice(row, len(offsets) - 1).cast(pa.binary()).to_pylist() for c in ("lang", "source")), strict=True)
            group = np.array([groups.setdefault(name, len(groups)) for name in names], np.int64)
            coded = found.cast(pa.binary()).dictionary_encode()
            kinds = len(coded.dictionary)
            pairs, n = np.unique(owner * kinds + coded.indices.to_numpy(), return_counts=True)
            numbers = np.array([terms.setdefault(term, len(terms)) for term in coded.dictionary.to_pylist()], np.int64)
            held.append(np.stack([group[pairs // kinds] << 32 | numbers[pairs % kinds], n, np.ones_like(n)]))
            if sum(h.shape[1] for h in held) > _HELD_ROWS:
                held = [summed()]
                if held[0].shape[1] > _HELD_ROWS // 2:
                    yield from named(held.pop())
                    groups.clear()
                    terms.clear()
    if held:
        yield from named(summed())


def share(count: Column, total: Column, terms: Column) -> Column:
    """A term's smoothed share of a group's words in billionths, plus 1; 1 if there are no terms."""
    size = (total + 2 * terms).cast("decimal(20,0)")
    part = F.call_function("div", (count + 2).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)"), size)
    return F.when(size > 0, part + 1).otherwise(F.lit(1).cast("long"))


def divergence(p: Column, q: Column) -> Column:
    """(p - q)^2 / (p + q), rounded down."""
    return F.call_function("div", (p - q) * (p - q), p + q)


def _cell(key: tuple, rows: pa.Table) -> pa.Table:
    """One cell's part of the divergence of each pair of groups from its two blocks.

    Rows without a term name a group and give its share of a term that it lacks.
    """
    low, high = key[1].as_py(), key[2].as_py()
    is_group = pc.is_null(rows["term"]).to_numpy()
    places, shares = rows["place"].to_numpy(), rows["share"].to_numpy()
    order = np.argsort(places[is_group])
    groups, absent = places[is_group][order], shares[is_group][order]
    coded = rows["term"].combine_chunks().filter(pa.array(~is_group)).dictionary_encode()
    table = np.repeat(absent[:, None], len(coded.dictionary), axis=1)
    table[np.searchsorted(groups, places[~is_group]), coded.indices.to_numpy()] = shares[~is_group]
    left, right = (np.flatnonzero(groups // GROUP_BLOCK == block) for block in (low, high))
    parts = []
    for i in left:
        others = right[right > i]
        gap, both = table[others] - table[i], table[others] + table[i]
        lacking = (absent[others] - absent[i]) ** 2 // (absent[others] + absent[i])
        parts.append((np.full(len(others), groups[i]), groups[others], (gap * gap // both).sum(axis=1), lacking))
    columns = [np.concatenate(c) if parts else np.zeros(0, np.int64) for c in (zip(*parts, strict=True) if parts else [()] * 4)]
    n = len(columns[0])
    return pa.table({"lang": pa.array([key[0].as_py()] * n, pa.string()), "a": columns[0], "b": columns[1], "value": columns[2], "lacking": columns[3],
                     "seen": pa.array(np.full(n, len(coded.dictionary), np.int64))})


def source_divergence(docs: DataFrame, least_texts: int = 10, top_terms: int = 10, lang_col: str = "lang", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """Compare the word use of every source with the others of its language: lang, source, part, item, value, rank.

    Only terms that at least ``least_texts`` texts of a language have count there. Part
    ``pair`` has one row per other source, the most different first; part ``term`` has the
    source's ``top_terms`` terms that stand out most against the language.

    NULL texts, languages and sources count as ''. A source without terms is compared as well.
    Repeated rows count as often as they occur. A language with one source has no pairs, and an
    empty table gives no rows.
    """
    rows = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))))
    counts = rows.mapInArrow(_count_terms, "lang string, source string, term string, n long, texts long").groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("texts").alias("texts"))
    by_term = Window.partitionBy("lang", "term")
    kept = written(counts.withColumns({"texts": F.sum("texts").over(by_term), "lang_n": F.sum("n").over(by_term), "first": F.min("source").over(by_term)})
                   .where(F.col("texts") >= least_texts).select("lang", "source", "term", "n", "lang_n", (F.col("source") == F.col("first")).alias("first")), "source_terms")
    langs = kept.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count_if("first").alias("terms"))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    zero = F.lit(0).cast("long")
    groups = written(
        rows.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
        .select("lang", "source", (F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1).cast("long").alias("place"), F.count(F.lit(1)).over(Window.partitionBy("lang")).alias("groups"),
                *(F.coalesce(c, zero).alias(c) for c in ("total", "lang_total", "terms"))), "source_groups")
    shares = kept.join(groups, ["lang", "source"]).select("lang", "source", "place", "groups", "terms", "term", share(F.col("n"), F.col("total"), F.col("terms")).alias("share"),
                                                          share(F.col("lang_n"), F.col("lang_total"), F.col("terms")).alias("lang_share"))

    ranked = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    telling = (shares.where(F.col("share") > F.col("lang_share")).select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), divergence(F.col("share"), F.col("lang_share")).alias("value"))
               .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= top_terms))

    blocks = F.expr(f"terms div {TERM_BLOCK} + 1")
    block = F.floor(F.col("place") / GROUP_BLOCK)
    names = groups.select("lang", "place", "groups", F.lit(None).cast("string").alias("term"), share(zero, F.col("total"), F.col("terms")).alias("share"), F.explode(F.sequence(zero, blocks - 1)).alias("term_block"))
    slices = shares.select("lang", "place", "groups", "term", "share", F.pmod(F.xxhash64("term"), blocks).alias("term_block")).unionByName(names)
    slices = slices.withColumn("other", F.explode(F.sequence(zero, F.floor((F.col("groups") - 1) / GROUP_BLOCK))))
    cells = slices.select("lang", F.least(block, "other").alias("low"), F.greatest(block, "other").alias("high"), "term_block", "place", "term", "share")
    parts = cells.groupBy("lang", "low", "high", "term_block").applyInArrow(_cell, "lang string, a long, b long, value long, lacking long, seen long")
    summed = parts.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"), F.sum("seen").alias("seen"), F.max("lacking").alias("lacking"))
    # Terms that neither block has are in no cell; each adds the same amount.
    here = groups.select("lang", F.col("place").alias("a"), "source", "terms")
    there = groups.select("lang", F.col("place").alias("b"), F.col("source").alias("item"))
    whole = summed.join(here, ["lang", "a"]).join(there, ["lang", "b"]).withColumn("value", F.col("value") + (F.col("terms") - F.col("seen")) * F.col("lacking"))
    both_ways = whole.select("lang", "value", F.explode(F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item")))).alias("pair"))
    pairs = both_ways.select("lang", "pair.source", F.lit("pair").alias("part"), "pair.item", "value").withColumn("rank", F.row_number().over(ranked))
    return pairs.unionByName(telling)


SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (SELECT coalesce(lang, '') AS lang, coalesce(source, '') AS source, row_number() OVER () AS doc,
                     regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms FROM documents),
words AS (SELECT lang, source, doc, unnest(terms) AS term FROM docs),
kept AS (SELECT lang, term, CAST(count(*) AS HUGEINT) AS n FROM words GROUP BY ALL HAVING count(DISTINCT doc) >= 10),
langs AS (SELECT lang, sum(n) AS total, count(*) AS v FROM kept GROUP BY lang),
counts AS (SELECT lang, source, term, count(*) AS n FROM words JOIN kept USING (lang, term) GROUP BY ALL),
groups AS (SELECT g.lang, g.source, coalesce(sum(n), 0) AS total FROM (SELECT DISTINCT lang, source FROM docs) g LEFT JOIN counts USING (lang, source) GROUP BY ALL),
p AS (SELECT g.lang, g.source, k.term, coalesce(c.n, 0) AS n, 1 + 1000000000 * (coalesce(c.n, 0) + 2) // (g.total + 2 * l.v) AS p, 1 + 1000000000 * (k.n + 2) // (l.total + 2 * l.v) AS q
      FROM groups g JOIN langs l USING (lang) JOIN kept k USING (lang) LEFT JOIN counts c ON c.lang = g.lang AND c.source = g.source AND c.term = k.term),
sums AS (SELECT a.lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)) AS value FROM p a JOIN p b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY ALL),
pairs AS (SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(s.value, 0) AS value
          FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source LEFT JOIN sums s ON s.lang = a.lang AND s.source = a.source AND s.item = b.source),
telling AS (SELECT lang, source, 'term' AS part, term AS item, (p - q) * (p - q) // (p + q) AS value FROM p WHERE n > 0 AND p > q),
ranked AS (SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS rank FROM (SELECT * FROM pairs UNION ALL SELECT * FROM telling))
SELECT lang, source, part, item, CAST(value AS BIGINT) AS value, CAST(rank AS INTEGER) AS rank FROM ranked WHERE part = 'pair' OR rank <= 10
"""
