"""Time helpers that give the same answer whatever the session time zone is.

Spark's ``to_date``, ``hour`` and ``date_format`` read timestamps in the session
time zone. Campaign data is defined in UTC, so these helpers work on the epoch
value instead; they stay inside whole-stage codegen like any built-in function.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

# The moment all reports are taken at unless a caller passes another one.
DEFAULT_AS_OF = dt.datetime(2024, 3, 31, 23, 59, 59, tzinfo=dt.timezone.utc)

STRICT_DATETIME = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})\z"


def as_utc(value: dt.datetime | None) -> dt.datetime:
    """Return ``value`` as an aware UTC datetime (naive values are taken as UTC)."""
    value = value or DEFAULT_AS_OF
    if value.tzinfo is None:
        return value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def day_start(value: dt.datetime | dt.date) -> dt.datetime:
    """Midnight UTC starting the UTC date of ``value``."""
    if isinstance(value, dt.datetime):
        value = as_utc(value).date()
    return dt.datetime(value.year, value.month, value.day, tzinfo=dt.timezone.utc)


def on_utc_day(col: Column | str, day: dt.datetime | dt.date) -> Column:
    """True when ``col`` falls on the UTC date of ``day``.

    Written as a range so the predicate reaches the Parquet scan as pushed filters.
    """
    start = day_start(day)
    c = F.col(col) if isinstance(col, str) else col
    return (c >= F.lit(start)) & (c < F.lit(start + dt.timedelta(days=1)))


def utc_days(col: Column | str) -> Column:
    """Days since 1970-01-01 of the UTC date of a timestamp."""
    return F.floor(F.unix_micros(col) / F.lit(float(MICROS_PER_DAY))).cast("long")


def utc_date(col: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(utc_days(col).cast("int"))


def utc_hour(col: Column | str) -> Column:
    """UTC hour of day, 0-23."""
    return F.pmod(F.floor(F.unix_micros(col) / F.lit(float(MICROS_PER_HOUR))), F.lit(24)).cast("int")


def utc_weekday(col: Column | str) -> Column:
    """UTC weekday numbered Monday=0 .. Sunday=6 (1970-01-01 was a Thursday)."""
    return F.pmod(utc_days(col) + F.lit(3), F.lit(7)).cast("int")


def whole_seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in whole seconds, cut toward zero."""
    diff = F.unix_micros(later) - F.unix_micros(earlier)
    return (diff / F.lit(float(MICROS_PER_SECOND))).cast("long")


def utc_text(col: Column | str) -> Column:
    """Render a timestamp as 'yyyy-MM-dd HH:mm:ss' in UTC."""
    micros = F.unix_micros(col)
    secs_of_day = F.pmod(F.floor(micros / F.lit(float(MICROS_PER_SECOND))), F.lit(86_400))
    return F.when(
        micros.isNotNull(),
        F.concat(
            F.date_format(utc_date(col), "yyyy-MM-dd"),
            F.lit(" "),
            F.format_string(
                "%02d:%02d:%02d",
                (secs_of_day / 3600).cast("int"),
                F.pmod(secs_of_day / 60, F.lit(60)).cast("int"),
                F.pmod(secs_of_day, F.lit(60)).cast("int"),
            ),
        ),
    )


def parse_wall_time(text: Column | str, zone: str = "UTC") -> Column:
    """Parse exactly 'yyyy-MM-dd HH:mm:ss' read as wall time in ``zone``.

    Anything else, and impossible dates such as February 30, give NULL. One regex
    validates the shape; the fields then sit at fixed positions.
    """
    t = F.col(text) if isinstance(text, str) else text

    def field(pos: int, length: int) -> Column:
        return F.substring(t, pos, length).try_cast("int")

    hour, minute, second = field(12, 2), field(15, 2), field(18, 2)
    # make_timestamp rolls second 60 over to the next minute; a log line cannot say that.
    valid = t.rlike(STRICT_DATETIME) & (hour < 24) & (minute < 60) & (second < 60)
    return F.when(
        valid,
        F.try_make_timestamp(field(1, 4), field(6, 2), field(9, 2), hour, minute, second.cast("decimal(8,6)"),
                             F.lit(zone)),
    )


def wall_micros(col: Column | str, zone: str) -> Column:
    """Epoch micros of the wall-clock reading of ``col`` in ``zone``."""
    return F.unix_micros(F.from_utc_timestamp(col, zone))


def from_wall_micros(micros: Column, zone: str) -> Column:
    """The UTC instant whose wall-clock reading in ``zone`` is ``micros``."""
    return F.to_utc_timestamp(F.timestamp_micros(micros), zone)
