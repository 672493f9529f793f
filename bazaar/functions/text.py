"""Text expressions: strict concatenation and safe file keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bazaar.functions._col import as_col


def concat_strict(*cols: Column | str) -> Column:
    """Concatenate; any NULL part gives NULL (``concat``, not ``concat_ws``)."""
    return F.concat(*[as_col(c) for c in cols])


def full_name(first: Column | str, last: Column | str) -> Column:
    """``first + ' ' + last`` with blanks kept; NULL when either part is NULL."""
    return concat_strict(first, F.lit(" "), last)


def safe_session_key(session_id: Column | str, fallback_id: Column | str) -> Column:
    """File-name-safe session key.

    NULL or white-space-only ids become ``unknown_<fallback_id>``; then every
    character other than a Unicode letter or digit, ``-`` or ``_`` becomes ``_``.
    """
    s = as_col(session_id)
    blank = s.isNull() | s.rlike(r"(?U)^\s*$")
    key = F.when(blank, F.concat(F.lit("unknown_"), as_col(fallback_id).cast("string"))).otherwise(s)
    return F.regexp_replace(key, r"[^\p{L}\p{N}_-]", "_")
