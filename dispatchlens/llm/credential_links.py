"""Secrets in text: certain ones by pattern, weak ones only beside a complementary part.

A credential has three parts: an identifier (who), a secret (proof) and an endpoint (where).
Key assignments, cloud access keys and long hexadecimal runs are reported wherever they
stand. User names, bare base64 runs and endpoint addresses are far too common for that: they
are reported only when an interval join finds a complementary part within ``SCOPE``
characters that doesn't overlap them, so an address is no partner of its own path. All of it runs as DataFrame expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dispatchlens.llm.spark_io import written

SCOPE = 160

#: Certain findings: kind, part, pattern, group whose length counts, least length.
CERTAIN = (
    ("assign", "secret", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    ("access", "identifier", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", "secret", r"[0-9a-f]{24,}", 0, 24),
)
#: Weak candidates: kind, part and pattern, as above. Random keys of 40 characters have digits and letters in both cases; paths hardly do.
WEAK = (
    ("user", "identifier", r"""(?i:user_?name|user|login|client_?id|account_?id)["']?\x20*[:=]\x20*["']?([A-Za-z0-9@._-]+)""", 1, 3),
    ("blob", "secret", r"(?<![A-Za-z0-9+/])(?=[A-Za-z+/]*[0-9])(?=[a-z0-9+/]*[A-Z])(?=[A-Z0-9+/]*[a-z])[A-Za-z0-9+/]{39,}[A-Za-z0-9+/=](?![A-Za-z0-9+/])", 0, 40),
    ("endpoint", "endpoint", r"""(?:https?|s3|ftp|jdbc:[a-z]+|postgres|mysql|redis|amqp)://[^\s"'<>]+""", 0, 8),
)
#: A text can only hold a finding if it has one of these in lower case, or a run of key characters.
_HINTS = ("passw", "secret", "token", "api", "user", "login", "client", "account", "akia", "://")
_RUNS = (r"[0-9a-f]{24}", r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{39}")
_KINDS = [k[0] for k in (*CERTAIN, *WEAK)]


def _matches(text: Column, order: int, kind: str, part: str, pattern: str, group: int, least: int) -> Column:
    """The pattern's matches: characters before each since the last one, its length, and whether it counts."""
    found, regex = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.lit(pattern)
    counted = F.transform(F.regexp_extract_all(text, regex, F.lit(group)), lambda x: F.length(x) >= least)
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    rows = F.transform(F.arrays_zip(gaps.alias("gap"), F.transform(found, F.length).alias("size"), counted.alias("counts")),
                       lambda x, i: F.struct(F.lit(order).alias("kind"), F.lit(part).alias("part"), i.alias("nth"), x["gap"].alias("gap"), x["size"].alias("size"), x["counts"].alias("counts")))
    empty = F.filter(rows, lambda x: F.lit(False))
    return F.when(text.rlike(pattern), F.filter(rows, lambda x: x["size"].isNotNull())).otherwise(empty)


def _key(id_col: str, text_col: str) -> list[Column]:
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    return [F.col(id_col).cast("long").alias("id"), F.xxhash64(text).alias("text_hash"), text.alias("text")]


def credential_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", scope: int = SCOPE) -> DataFrame:
    """Every reported span: id, text_hash, kind, start, end (characters, end exclusive) and certain.

    Within a kind, matches are the leftmost ones that do not overlap; kinds may overlap. NULL
    and empty texts have none. Repeated rows give their spans once; rows that share an id but
    not a text are told apart by ``text_hash``.
    """
    kinds = [(i, *k) for i, k in enumerate((*CERTAIN, *WEAK))]
    text = F.col("text")
    low = F.lower("text")
    likely = reduce(Column.__or__, [*(low.contains(hint) for hint in _HINTS), *(text.rlike(run) for run in _RUNS)])
    found = docs.select(*_key(id_col, text_col)).where(likely).select("id", "text_hash", F.explode(F.concat(*(_matches(text, *k) for k in kinds))).alias("m")).select("id", "text_hash", "m.*").distinct()
    found = written(found, "credential_matches")  # used three times below
    until = Window.partitionBy("id", "text_hash", "kind").orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
    spans = (found.withColumn("end", F.sum(F.col("gap") + F.col("size")).over(until).cast("long")).where("counts")
             .select("id", "text_hash", "kind", "part", (F.col("end") - F.col("size")).alias("start"), "end", (F.col("kind") < len(CERTAIN)).alias("certain")))

    # Each part of a pair starts within ``scope`` of the other, so their cells touch.
    cell = F.floor(F.col("start") / F.lit(scope))
    parts = spans.select("id", "text_hash", F.col("part").alias("other_part"), F.col("start").alias("other_start"), F.col("end").alias("other_end"), cell.alias("cell"))
    weak = spans.where("not certain").withColumn("cell", F.explode(F.array(cell - 1, cell, cell + 1)))
    linked = weak.join(parts, weak["id"].eqNullSafe(parts["id"]) & (weak["text_hash"] == parts["text_hash"]) & (weak["cell"] == parts["cell"])
                       & (F.col("part") != F.col("other_part")) & ((F.col("part") == "secret") | (F.col("other_part") == "secret"))
                       & (F.abs(F.col("start") - F.col("other_start")) <= scope)
                       & ((F.col("other_end") <= F.col("start")) | (F.col("other_start") >= F.col("end"))), "left_semi").drop("cell").distinct()
    return spans.where("certain").unionByName(linked).select("id", "text_hash", F.element_at(F.array(*map(F.lit, _KINDS)), F.col("kind") + 1).alias("kind"),
                                                              F.col("kind").alias("kind_order"), "start", "end", "certain")


def scan_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", scope: int = SCOPE) -> DataFrame:
    """One row per input row: id, its text and ``spans``, an array of structs in text order.

    A text without findings has an empty array.
    """
    spans = credential_spans(docs, id_col, text_col, scope).groupBy("id", "text_hash").agg(
        F.array_sort(F.collect_list(F.struct("start", "kind_order", "end", "kind", "certain"))).alias("spans"))
    spans = spans.select(F.col("id").alias("span_id"), F.col("text_hash").alias("span_hash"), "spans")
    rows = docs.select(*_key(id_col, text_col))
    none = F.array().cast("array<struct<start:bigint,kind_order:int,end:bigint,kind:string,certain:boolean>>")
    return rows.join(spans, F.col("id").eqNullSafe(F.col("span_id")) & (F.col("text_hash") == F.col("span_hash")), "left").select(
        F.col("id").alias(id_col), "text", F.coalesce("spans", none).alias("spans"))


def redacted(text: Column, spans: Column, mask: str = "[REDACTED]") -> Column:
    """The text with every span, overlapping ones together, replaced by ``mask``."""
    start = F.struct(F.lit("").alias("out"), F.lit(0).cast("long").alias("upto"))

    def step(done: Column, span: Column) -> Column:
        gap = F.substring(text, (done["upto"] + 1).cast("int"), F.greatest(span["start"] - done["upto"], F.lit(0)).cast("int"))
        fresh = span["start"] >= done["upto"]
        return F.struct(F.when(fresh, F.concat(done["out"], gap, F.lit(mask))).otherwise(done["out"]).alias("out"),
                        F.greatest(done["upto"], span["end"]).alias("upto"))

    return F.aggregate(spans, start, step, lambda done: F.concat(done["out"], F.substring(text, (done["upto"] + 1).cast("int"), F.length(text))))
