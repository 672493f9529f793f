"""Timestamp parsing and bucketing.

Exports carry timestamps as text in several spellings: ``2023-05-01 10:00:00
UTC``, ``2023-05-01 10:00:00+00:00``, ``2023-05-01T10:00:00.123456`` or bare.
All zones are UTC, so a suffix is dropped without shifting. Anything else,
including impossible calendar dates, becomes NULL rather than failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bazaar.functions._col import as_col

# Accepted timestamp text: date, space or T, time, optional 1-6 digit fraction,
# optional " UTC" or "+HH:MM" / "-HH:MM" suffix.
TIMESTAMP_PATTERN = r"^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)(?: UTC|[+-]\d{2}:\d{2})?$"



def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def parse_timestamp(text: Column | str) -> Column:
    """Parse export timestamp text into ``TIMESTAMP_NTZ``; NULL when invalid."""
    t = as_col(text)
    canonical = F.concat(
        F.regexp_extract(t, TIMESTAMP_PATTERN, 1), F.lit(" "), F.regexp_extract(t, TIMESTAMP_PATTERN, 2)
    )
    return F.when(t.rlike(TIMESTAMP_PATTERN), canonical.try_cast("timestamp_ntz"))


def is_bad_timestamp(text: Column | str) -> Column:
    """True for present text that does not parse as an export timestamp."""
    t = as_col(text)
    return t.isNotNull() & parse_timestamp(t).isNull()


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 for a ``TIMESTAMP_NTZ`` (zone independent)."""
    return F.timestamp_diff("MICROSECOND", _epoch(), as_col(ts))


def epoch_seconds_floor(ts: Column | str) -> Column:
    """Whole seconds since the epoch, rounded down (the second a time lies in)."""
    return F.floor(epoch_micros(ts) / F.lit(1_000_000)).cast("bigint")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Second boundaries crossed from ``start`` to ``end``.

    Both sides are truncated to whole seconds first, so 00:00:00.9 to 00:30:01.1
    counts 1801 although less than 1801 s elapse.
    """
    return epoch_seconds_floor(end) - epoch_seconds_floor(start)


def day_bucket(ts: Column | str) -> Column:
    """Midnight of the timestamp's day, still a ``TIMESTAMP_NTZ``."""
    return as_col(ts).cast("date").cast("timestamp_ntz")


def month_bucket(ts: Column | str) -> Column:
    """First day of the timestamp's month at midnight, as ``TIMESTAMP_NTZ``."""
    return F.trunc(as_col(ts).cast("date"), "month").cast("timestamp_ntz")


def hour_number(ts: Column | str) -> Column:
    """Hours since the epoch (a monotone bucket of the wall-clock time)."""
    t = as_col(ts)
    return F.datediff(t.cast("date"), F.lit("1970-01-01").cast("date")).cast("bigint") * 24 + F.hour(t)


def hours_before(as_of: Column | None = None, hours: int = 1) -> Column:
    """Look-back bound ``as_of - hours``; ``as_of`` defaults to now (UTC wall clock)."""
    base = F.localtimestamp() if as_of is None else as_col(as_of)
    return F.timestamp_add("HOUR", F.lit(-hours), base)


def duckdb_timestamp(expr: str) -> str:
    """The same parsing rule as DuckDB SQL text, for cross-checking queries."""
    pattern = TIMESTAMP_PATTERN
    return (
        f"(CASE WHEN regexp_matches({expr}, '{pattern}') THEN TRY_CAST("
        f"regexp_extract({expr}, '{pattern}', 1) || ' ' || regexp_extract({expr}, '{pattern}', 2)"
        " AS TIMESTAMP) END)"
    )
