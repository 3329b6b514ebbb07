"""URL filter lists: all glob rules matched at once by a bit-parallel automaton.

Every character of every rule is one bit of a state word that spans several 64-bit integers.
A step of the Shift-And automaton shifts the state, keeps the bits whose character matches,
and lets ``*`` hold its place. One step costs the same for one rule or thousands, and numpy
takes it for all URLs of a batch together. What a rule says of the host is only sought in the
host: paths often carry other addresses, as those of archives and redirects do.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words that say what a host is for. Short ones count only as a whole piece of its name.
CATEGORY_WORDS = {
    "adverts": "ad ads adserver adservice banner banners doubleclick popads popunder",
    "tracking": "track tracker tracking telemetry clickstream",
    "adult": "adult porn sex xxx escort escorts hentai camgirls",
    "gambling": "bet bets betting casino gambling jackpot lottery poker roulette slots",
    "spam": "pills spam viagra cialis payday replica",
}
MOST_RULES = 100_000
_LETTERS = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@dataclass(frozen=True)
class HostRule:
    """``rule`` is a host and the start of a path, like ``example.com/de/``; it covers subdomains."""

    rule: str
    verdict: str

    def globs(self) -> tuple[str, str]:
        return f"{self.rule}*", f"*.{self.rule}*"


@dataclass(frozen=True)
class ListRule:
    """A glob of a filter list and the category of what it finds."""

    glob: str
    category: str


def word_rules(words: dict[str, str]) -> list[ListRule]:
    """Rules for hosts with one of the words, given by category and separated by spaces."""
    return [ListRule(glob, category) for category, listed in words.items() for word in listed.split()
            for glob in ([f"*{word}*"] if len(word) > 6 else [f"{word}^*", f"*^{word}^*"])]


def rules_from_table(table: DataFrame, most: int = MOST_RULES) -> list[ListRule]:
    """Filter-list rules from the columns glob and category; rows without a glob are left out.

    Every task holds all rules, so a table with more than ``most`` is refused.
    """
    rows = table.where("glob is not null").select("glob", F.coalesce("category", F.lit("listed")).alias("category")).distinct().orderBy("category", "glob").limit(most + 1).collect()
    if len(rows) > most:
        raise ValueError(f"more than {most} filter rules")
    return [ListRule(r["glob"], r["category"]) for r in rows]


class GlobSet:
    """Glob patterns (``*`` any run, ``?`` one byte, ``^`` a dot or hyphen) over a host and its path, packed into one state.

    Up to a pattern's first ``/``, ``*`` and ``?`` do not match ``/``, so that part fits the host
    alone. A ``*`` at the end of a pattern takes all that follows.
    """

    def __init__(self, globs: Sequence[str]):
        places: list[bytes | None] = []  # the bytes that each bit accepts; None for ?
        starts, floating, held, host_held, host_any, self.last = [], [], [], [], [], []
        for glob in globs:
            body = glob.encode().lstrip(b"*")
            if not body:
                raise ValueError("a pattern needs a character other than *")
            starts.append(len(places))
            if glob.startswith("*"):
                floating.append(len(places))
            for i, byte in enumerate(body):
                in_host = b"/" not in body[:i]
                if byte == ord("*"):
                    held.append(len(places) - 1)
                    if in_host and body[i:].strip(b"*"):
                        host_held.append(len(places) - 1)
                else:
                    if in_host and byte == ord("?"):
                        host_any.append(len(places))
                    places.append(None if byte == ord("?") else b".-" if byte == ord("^") else bytes([byte]))
            self.last.append(len(places) - 1)
        self.width = max(1, -(-len(places) // 64))
        self.starts, self.floating = self._bits(starts), self._bits(floating)
        self.held = np.tile(self._bits(held), (256, 1))
        self.held[ord("/")] &= ~self._bits(host_held)
        self.masks = np.zeros((256, self.width), dtype=np.uint64)
        for byte in range(256):
            self.masks[byte] = self._bits([i for i, b in enumerate(places) if b is None or byte in b])
        self.masks[ord("/")] &= ~self._bits(host_any)

    def _bits(self, places: list[int]) -> np.ndarray:
        words = np.zeros(self.width, dtype=np.uint64)
        for p in places:
            words[p // 64] |= np.uint64(1 << p % 64)
        return words

    def match(self, texts: list[bytes]) -> np.ndarray:
        """One row a text and one column a pattern: True where the pattern fits the whole text."""
        order = np.argsort([-len(t) for t in texts], kind="stable")
        lengths = np.array([len(texts[i]) for i in order], dtype=np.int64)
        data = np.frombuffer(b"".join(texts[i] for i in order), dtype=np.uint8)
        begins = np.cumsum(lengths) - lengths
        state = np.zeros((len(texts), self.width), dtype=np.uint64)
        in_host = np.ones((len(texts), 1), dtype=bool)
        for step in range(int(lengths.max(initial=0))):
            active = int(np.searchsorted(-lengths, -step, "left"))  # longer texts come first
            now = state[:active]
            shifted = now << np.uint64(1)
            shifted[:, 1:] |= now[:, :-1] >> np.uint64(63)
            shifted = (shifted & ~self.starts) | (np.where(in_host[:active], self.floating, np.uint64(0)) if step else self.starts)
            read = data[begins[:active] + step]
            state[:active] = (shifted & self.masks[read]) | (now & self.held[read])
            in_host[:active, 0] &= read != ord("/")
        out = np.empty((len(texts), len(self.last)), dtype=bool)
        for column, place in enumerate(self.last):
            out[order, column] = (state[:, place // 64] >> np.uint64(place % 64) & np.uint64(1)).astype(bool)
        return out


def filter_urls(pages: DataFrame, rules: Sequence[HostRule], blocked: Sequence[ListRule] = tuple(word_rules(CATEGORY_WORDS)),
                id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Judge every URL: id, host, path, rule, verdict (``allow`` or ``block``) and category.

    Rules see the canonical URL: the host in lower case, then the path, without scheme, query
    and fragment. The longest fitting host rule decides. Where none fits, ``rule`` is NULL and
    the URL is blocked if the glob of a ``blocked`` rule fits it; ``category`` is that of the first
    which does, and otherwise NULL. A NULL URL or one without ``://`` has an
    empty host and path and is allowed. Rows are neither dropped nor merged.
    """
    rules = sorted(rules, key=lambda r: -len(r.rule))
    globs = GlobSet([g for r in rules for g in r.globs()] + [r.glob for r in blocked])
    categories = np.array([r.category for r in blocked] + [None], dtype=object)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            urls = [h.encode() + p.encode() for h, p in zip(batch["host"].to_pylist(), batch["path"].to_pylist(), strict=True)]
            fits = globs.match(urls)
            by_rule = fits[:, :2 * len(rules)].reshape(len(urls), len(rules), 2).any(axis=2)
            first = np.where((listed := fits[:, 2 * len(rules):]).any(axis=1), listed.argmax(axis=1), len(blocked)) if blocked else np.zeros(len(urls), np.int64)
            found = [int(np.argmax(row)) if row.any() else None for row in by_rule] if rules else [None] * len(urls)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["host"], batch["path"], pa.array([None if f is None else rules[f].rule for f in found], pa.string()),
                 pa.array([rules[f].verdict if f is not None else "block" if hit else "allow" for f, hit in zip(found, first < len(blocked), strict=True)], pa.string()),
                 pa.array([None if f is not None else c for f, c in zip(found, categories[first], strict=True)], pa.string())],
                names=[id_col, "host", "path", "rule", "verdict", "category"])

    url, pattern = F.coalesce(F.col(url_col).cast("string"), F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)"
    parts = pages.select(F.col(id_col).cast("long").alias("id"), F.translate(F.regexp_extract(url, pattern, 1), *_LETTERS).alias("host"),
                         F.regexp_extract(url, pattern, 2).alias("path"))
    return parts.mapInArrow(task, f"`{id_col}` long, host string, path string, rule string, verdict string, category string")
