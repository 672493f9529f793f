"""Batch load of a landed CSV drop into the raw tables.

State lives in three places under ``state_dir``:

* ``appended/<table>``: loaded rows, partitioned by source file. Writing a
  file's partition with dynamic overwrite makes a repeated load of the same
  file replace, not duplicate, its rows, even after a crash mid-run.
* ``quarantine``: rejected lines with their reason, partitioned the same way. All
  lines of a file in an unknown folder are rejected.
* ``ledger``: one row per loaded file with its counts, written last. Files in
  the ledger are skipped on later runs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.functions.frames import union_all
from bazaar.schemas import CSV_TARGETS, RAW_SCHEMAS
from bazaar.sources.landing_csv import data_lines, landed_csv_lines, landed_csv_names, parse_lines, strip_cr, target_of
from bazaar.sources.tables import path_exists

LEDGER_COLUMNS = ["file_name", "target_table", "data_lines", "loaded_rows", "rejected_rows"]

# Raw table that each CSV target appends to.
RAW_TABLE_OF_TARGET = {
    "users": "shop_users", "orders": "shop_orders", "order_items": "order_lines", "distribution_centers": "depots",
    "products": "catalog_products", "inventory_items": "stock_units", "events": "web_events",
}


def read_ledger(spark: SparkSession, state_dir: str) -> DataFrame | None:
    path = f"{state_dir}/ledger"
    return spark.read.parquet(path) if path_exists(spark, path) else None


def appended_rows(spark: SparkSession, state_dir: str, raw_table: str) -> DataFrame | None:
    """Rows appended to ``raw_table`` by earlier loads (without the file column).

    Files without a loadable line leave a folder without data, so the columns come
    from the table's schema.
    """
    target = {v: k for k, v in RAW_TABLE_OF_TARGET.items()}[raw_table]
    path = f"{state_dir}/appended/{target}"
    if not path_exists(spark, path):
        return None
    schema = RAW_SCHEMAS[raw_table]
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def ingest_csv_drop(spark: SparkSession, landing: DataFrame, state_dir: str) -> DataFrame:
    """Load every file of a table of landed lines not loaded before; return the per-file ledger."""
    return _ingest(spark, landing.select("file_name").distinct(), lambda wanted: landing.filter(wanted(F.col("file_name"))), state_dir)


def _ingest(spark: SparkSession, files: DataFrame, read: Callable[[Callable[[Column], Column]], DataFrame], state_dir: str) -> DataFrame:
    """Load those of ``files`` that were not loaded before; ``read`` returns the lines of the files with a wanted name.

    Each folder's lines are read and parsed once; loaded rows and rejects are written
    per source file, and the ledger row of a file is added only after both.
    """
    ledger = read_ledger(spark, state_dir)
    new_files = (files if ledger is None else files.join(ledger.select("file_name"), "file_name", "left_anti")).checkpoint()

    def todo(wanted: Callable[[Column], Column]) -> DataFrame:
        # names are few and short next to lines; a shuffle by name would bring all lines of a file to one task
        return read(wanted).join(F.broadcast(new_files.filter(wanted(F.col("file_name")))), "file_name", "left_semi")

    arrived = {row[0] for row in new_files.select(target_of(F.col("file_name"))).distinct().collect()}

    def quarantine(lines: DataFrame) -> None:
        lines.select("file_name", "line_number", "line", "reason", F.col("file_name").alias("source_file")).write.mode(
            "overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("source_file").parquet(f"{state_dir}/quarantine")

    counts = [new_files.limit(0).select("file_name", *[F.lit(0).cast("bigint").alias(c) for c in LEDGER_COLUMNS[2:]])]
    if None in arrived:
        unknown = todo(lambda name: target_of(name).isNull()).filter("line_number > 1")
        quarantine(unknown.withColumn("line", strip_cr("line")).withColumn("reason", F.lit("unknown_folder")))
        lines = F.count(F.lit(1))
        counts.append(unknown.groupBy("file_name").agg(lines.alias("data_lines"), F.lit(0).cast("bigint").alias("loaded_rows"), lines.alias("rejected_rows")))
    for folder, (target, schema) in CSV_TARGETS.items():
        if target not in arrived:
            continue
        parsed = parse_lines(data_lines(todo(lambda name, folder=folder: name.startswith(folder)), folder), schema).withColumn("source_file", F.col("file_name"))
        parsed = parsed.checkpoint()
        (
            parsed.filter(F.col("_reason").isNull())
            .select(*[f.name for f in schema.fields], "source_file")
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("source_file").parquet(f"{state_dir}/appended/{target}")
        )
        rejects = parsed.filter(F.col("_reason").isNotNull())
        quarantine(rejects.select("file_name", "line_number", F.col("_text").alias("line"), F.col("_reason").alias("reason")))
        counts.append(
            parsed.groupBy("file_name").agg(
                F.count(F.lit(1)).alias("data_lines"),
                F.count(F.when(F.col("_reason").isNull(), True)).alias("loaded_rows"),
                F.count(F.when(F.col("_reason").isNotNull(), True)).alias("rejected_rows"),
            )
        )
    per_file = union_all(*counts)
    # files holding only a header have no data lines but still count as loaded
    new_ledger = (
        new_files.join(per_file, "file_name", "left")
        .select(
            "file_name", target_of(F.col("file_name")).alias("target_table"),
            *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ["data_lines", "loaded_rows", "rejected_rows"]],
        )
    )
    new_ledger.write.mode("append").parquet(f"{state_dir}/ledger")
    return spark.read.parquet(f"{state_dir}/ledger").select(*LEDGER_COLUMNS)


def ingest_csv_files(spark: SparkSession, landing_dir: str, state_dir: str) -> DataFrame:
    """Load the CSV files below ``landing_dir`` that were not loaded before; return the ledger."""
    return _ingest(spark, landed_csv_names(spark, landing_dir), lambda wanted: landed_csv_lines(spark, landing_dir, wanted), state_dir)


def reconcile_landing(spark: SparkSession, state_dir: str) -> DataFrame:
    """Per raw table, lines of its files against rows in the table, with NULL fields and characters of text.

    All seven tables have a row, with files or not. Files of unknown folders, if any,
    are counted in a further row ``'unknown'``.
    """
    number = lambda value: F.coalesce(value, F.lit(0)).cast("bigint")
    parts = []
    for target, schema in CSV_TARGETS.values():
        rows = appended_rows(spark, state_dir, RAW_TABLE_OF_TARGET[target])
        rows = spark.createDataFrame([], schema) if rows is None else rows
        nulls = sum((F.col(f.name).isNull().cast("int") for f in schema.fields), F.lit(0))
        text = sum((F.coalesce(F.length(f.name), F.lit(0)) for f in schema.fields if f.dataType.simpleString() == "string"), F.lit(0))
        parts.append(rows.agg(F.count("*").alias("loaded_rows"), number(F.sum(nulls)).alias("null_values"), number(F.sum(text)).alias("text_characters")).withColumn("target_table", F.lit(target)))
    files = read_ledger(spark, state_dir).groupBy(F.coalesce("target_table", F.lit("unknown")).alias("target_table")).agg(
        F.sum("data_lines").alias("data_lines"), F.sum("rejected_rows").alias("rejected_rows"))
    return union_all(*parts).join(files, "target_table", "full").select(
        "target_table", *[number(F.col(name)).alias(name) for name in ("data_lines", "loaded_rows", "rejected_rows", "null_values", "text_characters")])


def load_landing_zone(spark: SparkSession, landing_dir: str, state_dir: str) -> DataFrame:
    """Load all new CSV files below ``landing_dir`` into the typed raw tables and reconcile the tables with their files."""
    ingest_csv_files(spark, landing_dir, state_dir)
    return reconcile_landing(spark, state_dir)
