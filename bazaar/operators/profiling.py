"""Column-type profiling of landed CSV files, scanning every row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.functions.value_types import label_bit, merged_type, value_type
from bazaar.schemas import CSV_TARGETS
from bazaar.sources.landing_csv import field_value, raw_fields, strip_cr


def infer_column_types(landing: DataFrame, sample_rows: int = 0) -> DataFrame:
    """Per landing folder and header column: the merged type of all its cells.

    Header names come from line 1 of the folder's files (BOM removed). Data
    lines with as many fields as the header are profiled; others are skipped.
    Cells are exploded to (folder, position, label bit) and OR-ed per column,
    so the work is one narrow pass plus a tiny aggregate. ``sample_rows > 0``
    profiles only the first that many data lines of each file; the default 0
    scans every row.
    """
    folder = F.lit(None).cast("string")
    for prefix, (target, _) in CSV_TARGETS.items():
        folder = F.when(F.col("file_name").startswith(prefix), F.lit(target)).otherwise(folder)
    lines = landing.withColumn("table_name", folder).filter(F.col("table_name").isNotNull())
    lines = lines.withColumn("_fields", F.transform(raw_fields(strip_cr("line")), field_value))

    headers = (
        lines.filter(F.col("line_number") == 1)
        .withColumn("_fields", F.transform("_fields", lambda c: F.regexp_replace(c, "^\\ufeff", "")))
        .groupBy("table_name")
        .agg(F.min(F.struct("file_name", "_fields")).alias("_h"))
        .select("table_name", F.col("_h._fields").alias("_header"))
    )
    data = lines.filter(F.col("line_number") > 1)
    if sample_rows > 0:
        data = data.filter(F.col("line_number") <= sample_rows + 1)
    data = data.select("table_name", "_fields")
    width = headers.select("table_name", F.size("_header").alias("_width"))
    cells = (
        data.join(F.broadcast(width), "table_name")
        .filter(F.size("_fields") == F.col("_width"))
        .select("table_name", F.posexplode("_fields").alias("pos", "value"))
        .withColumn("_bit", label_bit(value_type(F.col("value"))))
    )
    merged = cells.groupBy("table_name", "pos").agg(F.bit_or("_bit").alias("_bits"))
    columns = headers.select("table_name", F.posexplode("_header").alias("pos", "column_name"))
    out = columns.join(merged, ["table_name", "pos"], "left")
    return out.select(
        "table_name", "column_name", merged_type(F.coalesce("_bits", F.lit(0))).alias("inferred_type")
    )
