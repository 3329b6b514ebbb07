"""Column functions for delivery outcomes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Error phrases that mean the sending account hit a provider limit, not that the
# recipient failed. Matched against the lower-cased error text.
EXHAUSTION_PHRASES = [
    "user limit exceeded",
    "quota",
    "daily limit",
    "550",
    "rate limit",
    "suspicious activity",
]
EXHAUSTION_PATTERN = "|".join(EXHAUSTION_PHRASES)


def is_exhausted(success: Column | str = "success", raw_error: Column | str = "raw_error") -> Column:
    """A failure whose error says the sender is out of quota. NULL error is not exhausted."""
    s = F.col(success) if isinstance(success, str) else success
    e = F.col(raw_error) if isinstance(raw_error, str) else raw_error
    return (~s) & F.coalesce(F.lower(e).rlike(EXHAUSTION_PATTERN), F.lit(False))


def error_label(success: Column | str = "success", exhausted: Column | str = "exhausted") -> Column:
    """NULL on success, 'Exhausted' for a quota failure, else 'Failed'."""
    s = F.col(success) if isinstance(success, str) else success
    x = F.col(exhausted) if isinstance(exhausted, str) else exhausted
    return F.when(s, F.lit(None).cast("string")).when(x, F.lit("Exhausted")).otherwise(F.lit("Failed"))


def attempt_status(success: Column | str = "success") -> Column:
    """Contact status an outcome leaves behind: 'sent' or 'failed'."""
    s = F.col(success) if isinstance(success, str) else success
    return F.when(s, F.lit("sent")).otherwise(F.lit("failed"))


def attempt_error(success: Column | str = "success") -> Column:
    """Error text an outcome leaves behind: NULL on success, else 'Failed'."""
    s = F.col(success) if isinstance(success, str) else success
    return F.when(s, F.lit(None).cast("string")).otherwise(F.lit("Failed"))
