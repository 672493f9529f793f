"""Reading top-level members of landed JSON event documents.

Documents come from a pandas export, so numbers may be floats (``123.0``) and
missing values may be a bare ``NaN``, which is not valid JSON. Parsing every
member as text with ``from_json`` survives that: a bare ``NaN`` member comes
back as the text ``"NaN"`` (quotes included) while the other members stay
intact. Lines that are not exactly one JSON object give NULL in every member.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.functions._col import as_col

# The 13 members of an event document, in export order.
EVENT_MEMBERS = [
    "id", "user_id", "sequence_number", "session_id", "created_at", "ip_address", "city",
    "state", "postal_code", "browser", "traffic_source", "uri", "event_type",
]

_WHOLE = r"^(-?\d+)(\.0*)?$"
_SCALED = r"^-?\d\.\d{1,17}E([7-9]|[1-9]\d)$"
_END = "end of document"


def parse_members(doc: Column | str, members: list[str]) -> Column:
    """Parse a document once into a struct of text members.

    The parser ignores what follows a complete value. So the line is read as the
    first element of an array whose second one marks the end: only if both are
    found is the line one object, without text or another object after it.
    """
    schema = T.ArrayType(T.StructType([T.StructField(m, T.StringType(), True) for m in [*members, _END]]))
    text = F.concat(F.lit("["), as_col(doc), F.lit(f',{{"{_END}":"1"}}]'))
    parsed = F.from_json(text, schema, {"mode": "PERMISSIVE", "allowSingleQuotes": "false"})
    only = lambda found: F.when((F.size(found) == 2) & (F.element_at(found, -1)[_END] == "1"), found[0])
    return F.transform(F.array(parsed), only)[0]  # within the lambda, the parsed line is a value and not parsed again


def member(parsed: Column, name: str) -> Column:
    """A text member; a bare ``NaN`` reads as NULL like a missing or null one."""
    v = parsed.getField(name)
    return F.when(v == F.lit('"NaN"'), F.lit(None).cast("string")).otherwise(v)


def whole_number_text(text: Column | str) -> Column:
    """Decimal digits of a whole number written as ``123``, ``123.0`` or ``1.23E7``; NULL for other text.

    The parser hands floats from ten million on in the last form, and only those.
    """
    t = as_col(text)
    scaled = F.when(t.rlike(_SCALED), t.try_cast("decimal(38,18)"))
    return F.coalesce(
        F.when(t.rlike(_WHOLE), F.regexp_extract(t, _WHOLE, 1).try_cast("decimal(38,0)").cast("string")),
        F.when(scaled == F.floor(scaled), scaled.cast("decimal(38,0)").cast("string")),
    )


def visitor_id(text: Column | str) -> Column:
    """Staged visitor id: whole numbers as digits, other text unchanged, NULL as 'anonymous'."""
    t = as_col(text)
    return F.when(t.isNull(), F.lit("anonymous")).otherwise(F.coalesce(whole_number_text(t), t))


def integer_member(text: Column | str) -> Column:
    """A whole-number member as BIGINT; NULL otherwise."""
    return whole_number_text(text).try_cast("bigint")
