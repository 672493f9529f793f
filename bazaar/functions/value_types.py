"""Labelling text cells with a value type, and merging labels per column.

Labels, tried in order on the trimmed text: null, boolean, integer, float,
datetime, date, string. Merging treats null as neutral, keeps equal labels,
widens integer with float to float and date with datetime to datetime; any
other mix is string. Each label is one bit, so a column's merged label follows
from the OR of its cells' bits, which Spark combines map-side.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bazaar.functions._col import as_col

# Tokens read as a missing value (compared after trimming, any case).
NULL_TOKENS = ("", "null", "none", "na", "n/a", "nan")

# All characters that Unicode counts as white space, and the four ASCII separators.
WHITE_SPACE = "".join(map(chr, [*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))

LABEL_BITS = {"boolean": 1, "integer": 2, "float": 4, "date": 8, "datetime": 16, "string": 32}

_DIGITS = r"\d+(?:_\d+)*"
_INTEGER = rf"^[+-]?{_DIGITS}$"
_FLOAT = rf"^[+-]?(?:{_DIGITS}(?:\.(?:{_DIGITS})?)?|\.{_DIGITS})(?:[eE][+-]?{_DIGITS})?$"
_INFINITY = r"(?i)^[+-]?(?:inf|infinity)$"

# Date and time parts: years have four digits, other parts one or two.
_Y = r"(\d{4})"
_MO = r"(1[0-2]|0[1-9]|[1-9])"
_D = r"(3[01]|[12]\d|0[1-9]|[1-9])"
_H = r"(2[0-3]|[01]\d|\d)"
_MI = r"([0-5]\d|\d)"
_S = r"(6[01]|[0-5]\d|\d)"
_DATETIME = rf"^{_Y}-{_MO}-{_D}[ T]{_H}:{_MI}:{_S}(?:\.(\d{{1,6}}))?$"
_DATE_YMD = rf"^{_Y}-{_MO}-{_D}$"
_DATE_DMY = rf"^{_D}/{_MO}/{_Y}$"
_DATE_MDY = rf"^{_MO}/{_D}/{_Y}$"


def _p2(c: Column) -> Column:
    return F.lpad(c, 2, "0")


def _valid_date(y: Column, m: Column, d: Column) -> Column:
    return F.concat(y, F.lit("-"), _p2(m), F.lit("-"), _p2(d)).try_cast("date").isNotNull()


def _is_datetime(t: Column) -> Column:
    g = [F.regexp_extract(t, _DATETIME, i) for i in range(1, 8)]
    frac = F.when(g[6] == "", F.lit("")).otherwise(F.concat(F.lit("."), g[6]))
    text = F.concat(
        g[0], F.lit("-"), _p2(g[1]), F.lit("-"), _p2(g[2]), F.lit(" "), _p2(g[3]), F.lit(":"), _p2(g[4]),
        F.lit(":"), _p2(g[5]), frac,
    )
    return t.rlike(_DATETIME) & text.try_cast("timestamp_ntz").isNotNull()


def _is_date(t: Column) -> Column:
    ymd = t.rlike(_DATE_YMD) & _valid_date(*[F.regexp_extract(t, _DATE_YMD, i) for i in (1, 2, 3)])
    dmy = t.rlike(_DATE_DMY) & _valid_date(
        F.regexp_extract(t, _DATE_DMY, 3), F.regexp_extract(t, _DATE_DMY, 2), F.regexp_extract(t, _DATE_DMY, 1)
    )
    mdy = t.rlike(_DATE_MDY) & _valid_date(
        F.regexp_extract(t, _DATE_MDY, 3), F.regexp_extract(t, _DATE_MDY, 1), F.regexp_extract(t, _DATE_MDY, 2)
    )
    return ymd | dmy | mdy


def value_type(text: Column | str) -> Column:
    """The type label of one cell (``'null'`` for a missing value)."""
    t = F.trim(as_col(text), F.lit(WHITE_SPACE))
    low = F.lower(t)
    return (
        F.when(t.isNull() | low.isin(*NULL_TOKENS), F.lit("null"))
        .when(low.isin("true", "false"), F.lit("boolean"))
        .when(t.rlike(_INTEGER), F.lit("integer"))
        .when(t.rlike(_FLOAT) | t.rlike(_INFINITY), F.lit("float"))
        .when(_is_datetime(t), F.lit("datetime"))
        .when(_is_date(t), F.lit("date"))
        .otherwise(F.lit("string"))
    )


def label_bit(label: Column) -> Column:
    """The label's bit; 0 for null (the neutral label)."""
    expr = F.lit(0)
    for name, bit in LABEL_BITS.items():
        expr = F.when(label == name, F.lit(bit)).otherwise(expr)
    return expr


def merged_type(bits: Column) -> Column:
    """The merged label of a column from the OR of its cells' bits."""
    b = as_col(bits)
    numeric = LABEL_BITS["integer"] | LABEL_BITS["float"]
    temporal = LABEL_BITS["date"] | LABEL_BITS["datetime"]
    expr = F.when(b == 0, F.lit("null"))
    for name, bit in LABEL_BITS.items():
        expr = expr.when(b == bit, F.lit(name))
    return (
        expr.when(b.bitwiseAND(F.lit(~numeric)) == 0, F.lit("float"))
        .when(b.bitwiseAND(F.lit(~temporal)) == 0, F.lit("datetime"))
        .otherwise(F.lit("string"))
    )
