"""Column functions for contact text: cleaning, address checks, labels and file names."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's str.strip() removes; derived from the Unicode tables.
WHITESPACE = "".join(chr(c) for c in range(sys.maxunicode + 1) if chr(c).isspace())


def _ranges(chars: str) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for code in sorted(map(ord, chars)):
        if out and code == out[-1][1] + 1:
            out[-1] = (out[-1][0], code)
        else:
            out.append((code, code))
    return out


# The same set as a regex class in the \x{..} syntax that Java and RE2 both read.
WHITESPACE_CLASS = "[" + "".join(
    f"\\x{{{a:x}}}" if a == b else f"\\x{{{a:x}}}-\\x{{{b:x}}}" for a, b in _ranges(WHITESPACE)
) + "]"

# The address pattern of the contact sheet check: local part, '@', domain, a dot and
# a top-level domain of two or more letters. Anchored at the start only.
EMAIL_PATTERN = r"^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}"

# Industry keys in priority order; the first one contained in the industry wins.
INDUSTRY_KEYS = [
    "technology", "finance", "healthcare", "education", "retail",
    "manufacturing", "consulting", "media", "automotive", "energy",
]

# Characters that are not allowed in a file name and become '_'.
UNSAFE_FILENAME_CHARS = '<>:"/\\|?*'

# Allowed attachment suffixes, compared lower-cased.
ALLOWED_SUFFIXES = ["pdf", "doc", "docx", "txt", "jpg", "png"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Strip outer white space as Python's ``str.strip()`` does."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def normalize_key(c: Column | str) -> Column:
    """Match key for names and addresses: outer white space stripped, lower-cased."""
    return F.lower(strip_ws(c))


def normalize_key_nonempty(c: Column | str) -> Column:
    """``normalize_key`` with '' turned into NULL so it never matches."""
    k = normalize_key(c)
    return F.when(k != F.lit(""), k)


def is_valid_email(c: Column | str) -> Column:
    """True when the address begins with a well-formed address; NULL stays NULL."""
    return _col(c).rlike(EMAIL_PATTERN)


def industry_key(c: Column | str) -> Column:
    """First industry key contained in the lower-cased industry, else 'default'."""
    low = F.lower(_col(c))
    first, *rest = INDUSTRY_KEYS
    expr = F.when(low.contains(first), F.lit(first))
    for key in rest:
        expr = expr.when(low.contains(key), F.lit(key))
    return F.coalesce(expr, F.lit("default"))


def address_domain(c: Column | str) -> Column:
    """Lower-cased part after the last '@'; NULL without an '@'."""
    col = _col(c)
    return F.when(col.contains("@"), F.lower(F.substring_index(col, "@", -1)))


def provider_daily_cap(domain: Column) -> Column:
    """Daily send cap of a mail provider: gmail.com 500, outlook/hotmail 300, else 100."""
    return (
        F.when(domain == "gmail.com", F.lit(500))
        .when(domain.isin("outlook.com", "hotmail.com"), F.lit(300))
        .otherwise(F.lit(100))
        .cast("int")
    )


def format_size(c: Column | str) -> Column:
    """Human-readable size: base 1024, one decimal, B to GB; 0 is '0 B'."""
    n = _col(c).cast("double")
    kb, mb, gb = 1024.0, 1024.0**2, 1024.0**3
    value = F.when(n < kb, n).when(n < mb, n / kb).when(n < gb, n / mb).otherwise(n / gb)
    unit = (
        F.when(n < kb, F.lit("B"))
        .when(n < mb, F.lit("KB"))
        .when(n < gb, F.lit("MB"))
        .otherwise(F.lit("GB"))
    )
    return F.when(n.isNull(), F.lit(None)).when(n == 0, F.lit("0 B")).otherwise(
        F.concat(F.call_function("format_number", value, F.lit("0.0")), F.lit(" "), unit)
    )


def sanitize_filename(c: Column | str) -> Column:
    """Replace unsafe characters with '_', strip outer spaces and dots; '' becomes 'untitled'."""
    replaced = F.translate(_col(c), UNSAFE_FILENAME_CHARS, "_" * len(UNSAFE_FILENAME_CHARS))
    stripped = F.btrim(replaced, F.lit(" ."))
    return F.when(stripped == "", F.lit("untitled")).otherwise(stripped)


def file_suffix(path: Column | str) -> Column:
    """Lower-cased text after the last '.' of the file name; NULL without one."""
    name = F.substring_index(_col(path), "/", -1)
    return F.when(name.contains("."), F.lower(F.substring_index(name, ".", -1)))


def render(template: Column, values: list[tuple[str, Column]]) -> Column:
    """Replace each ``{key}`` literally, in the given order; NULL values render ''."""
    out = F.coalesce(template, F.lit(""))
    for key, value in values:
        out = F.replace(out, F.lit("{" + key + "}"), F.coalesce(value.cast("string"), F.lit("")))
    return out
