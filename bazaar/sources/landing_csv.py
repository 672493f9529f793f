"""Parsing landed CSV files that arrive as a table of text lines.

Dialect: comma-separated; a field that begins with a double quote is enclosed up
to the next single one, and inside commas are literal and ``""`` stands for one
quote. Any other quote is ordinary text, and so is text after the closing one. A
quote that is never closed encloses the rest of the line. An unquoted empty
field or an unquoted ``NULL``/``null`` is NULL, while a quoted empty field is
an empty string. Nothing is trimmed. Columns are matched by position; line 1
of each file is its header.

Parsing is one expression per row, with no shuffle. Its patterns read a line once
from left to right and never step back, so long lines cost no more per character.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.schemas import CSV_TARGETS
from bazaar.sources.clickstream_files import numbered_lines, qualified_path, relative_path

_ENCLOSED = r'"[^"]*+(?:""[^"]*+)*+'
_FIELD = rf',({_ENCLOSED}(?:"[^,]*+|$)|[^,]*+)'
_QUOTED = r'(?s)^"([^"]*+(?:""[^"]*+)*+)"?(.*)$'
_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

REASON_FIELD_COUNT = "field_count"
REASON_CAST = "cast"


def strip_cr(line: Column | str) -> Column:
    """The line without a trailing carriage return."""
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(c, "\r$", "")


def raw_fields(text: Column) -> Column:
    """Array of raw (still quoted) fields of a line."""
    return F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_FIELD), F.lit(1))


def field_value(raw: Column) -> Column:
    """Unquote one raw field; unquoted empty, NULL or null is NULL."""
    inside = raw.substr(F.lit(2), F.length(raw) - 2)
    plain = (F.length(raw) > 1) & raw.endswith('"') & ~inside.contains('"')  # most quoted fields need no pattern
    inner = F.replace(F.regexp_extract(raw, _QUOTED, 1), F.lit('""'), F.lit('"'))
    quoted = F.when(plain, inside).otherwise(F.concat(inner, F.regexp_extract(raw, _QUOTED, 2)))
    return F.when(raw.startswith('"'), quoted).when(raw.isin("", "NULL", "null"), F.lit(None)).otherwise(raw)


def field_values(text: Column) -> Column:
    """Array of the unquoted fields of a line."""
    return F.transform(raw_fields(text), field_value)


def _type_code(dtype: T.DataType) -> str:
    if isinstance(dtype, T.LongType):
        return "i"
    if isinstance(dtype, T.DoubleType):
        return "d"
    return "s"


def _field_ok(value: Column, code: Column) -> Column:
    """Whether one field is NULL or a valid value of its column type."""
    integer = value.rlike(_INTEGER) & value.try_cast("bigint").isNotNull()
    return value.isNull() | (code == "s") | ((code == "i") & integer) | ((code == "d") & value.rlike(_DECIMAL))


def _type_codes(schema: T.StructType) -> Column:
    return F.array(*[F.lit(_type_code(f.dataType)) for f in schema.fields])


def _reason(values: Column, codes: Column) -> Column:
    """Why a line with these fields does not load; NULL if it does."""
    # one pass over the fields, so a filter on the reason that the optimizer
    # pushes below a projection splits the line only twice
    all_ok = F.forall(F.zip_with(values, codes, _field_ok), lambda ok: ok)
    return F.when(F.size(values) != F.size(codes), F.lit(REASON_FIELD_COUNT)).when(~all_ok, F.lit(REASON_CAST))


def _typed(value: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.LongType, T.DoubleType)):
        return value.try_cast(dtype)
    return value


def parse_lines(lines: DataFrame, schema: T.StructType) -> DataFrame:
    """Parse data lines positionally into ``schema``.

    Adds ``_text`` (the line without trailing CR) and ``_reason``: NULL for a
    line that loads, ``'field_count'`` when the number of fields differs
    (checked first, blank lines included), else ``'cast'`` when a non-NULL
    numeric field is not a number of its type.
    """
    text = strip_cr("line")
    df = lines.withColumn("_text", text).withColumn("_values", field_values(F.col("_text")))
    reason = _reason(F.col("_values"), _type_codes(schema))
    typed = [_typed(F.get(F.col("_values"), i), f.dataType).alias(f.name) for i, f in enumerate(schema.fields)]
    return df.select(*lines.columns, "_text", reason.alias("_reason"), *typed)


def data_lines(landing: DataFrame, folder: str) -> DataFrame:
    """Lines of the files under ``folder`` other than each file's header."""
    return landing.filter(F.col("file_name").startswith(folder) & (F.col("line_number") > 1))


def load_folder(landing: DataFrame, folder: str) -> DataFrame:
    """Typed rows of every loadable data line under ``folder`` (repeats kept)."""
    _, schema = CSV_TARGETS[folder]
    parsed = parse_lines(data_lines(landing, folder), schema)
    return parsed.filter(F.col("_reason").isNull()).select(*[f.name for f in schema.fields])


def load_with_rejects(landing: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Typed rows and rejected lines (with reason) of one landing folder.

    The lines are parsed once and checkpointed, so the two results share one
    parse and neither recomputes it.
    """
    _, schema = CSV_TARGETS[folder]
    parsed = parse_lines(data_lines(landing, folder), schema).checkpoint()
    good = parsed.filter(F.col("_reason").isNull()).select(*[f.name for f in schema.fields])
    bad = parsed.filter(F.col("_reason").isNotNull()).select(
        "file_name", "line_number", F.col("_text").alias("line"), F.col("_reason").alias("reason")
    )
    return good, bad


def rejected_lines(landing: DataFrame) -> DataFrame:
    """Every data line of the known folders that does not load, with its reason.

    One pass: each line is checked against the column types of its folder.
    """
    codes = F.lit(None).cast("array<string>")
    for folder, (_, schema) in CSV_TARGETS.items():
        codes = F.when(F.col("file_name").startswith(folder), _type_codes(schema)).otherwise(codes)
    lines = landing.filter(F.col("line_number") > 1).withColumn("_codes", codes).filter(F.col("_codes").isNotNull())
    checked = lines.withColumn("line", strip_cr("line")).withColumn("reason", _reason(field_values(F.col("line")), F.col("_codes")))
    return checked.filter(F.col("reason").isNotNull()).select("file_name", "line_number", "line", "reason")


def target_of(file_name: Column) -> Column:
    """The raw table a landed file feeds ('users', 'orders', 'order_items'), else NULL."""
    expr = F.lit(None).cast("string")
    for folder, (target, _) in reversed(list(CSV_TARGETS.items())):
        expr = F.when(file_name.startswith(folder), F.lit(target)).otherwise(expr)
    return expr


def landed_csv_names(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The ``file_name`` of every CSV file below ``landing_dir`` that is not empty; no file is read."""
    files = spark.read.format("binaryFile").options(recursiveFileLookup="true", pathGlobFilter="*.csv").load(landing_dir)
    return files.filter("length > 0").select(relative_path(F.col("_metadata.file_path"), qualified_path(spark, landing_dir)).alias("file_name"))


def landed_csv_lines(spark: SparkSession, landing_dir: str, wanted: Callable[[Column], Column] | None = None) -> DataFrame:
    """Read every CSV file below ``landing_dir`` as numbered text lines.

    Produces the same ``file_name, line_number, line`` table the loaders take,
    with ``file_name`` relative to ``landing_dir`` (so ``raw/users/...`` routes
    to the users table). Files are read splittably (see
    :func:`bazaar.sources.clickstream_files.numbered_lines`), those with a ``wanted`` name only.
    """
    lines = numbered_lines(spark, landing_dir, "*.csv", wanted)
    return lines.select(
        F.col("metadata_filename").alias("file_name"), F.col("metadata_file_row_number").alias("line_number"),
        F.col("text").alias("line"),
    )
