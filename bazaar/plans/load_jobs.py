"""CSV landing jobs over a raw data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bazaar.operators.profiling import infer_column_types
from bazaar.plans.csv_ingest import ingest_csv_drop
from bazaar.plans.graph import ShopModels
from bazaar.plans.outputs import output_path
from bazaar.sources.landing_csv import load_folder, rejected_lines


def run_csv_load_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_folder(ShopModels(spark, source_dir).table("landing_csv"), "raw/users/")


def run_csv_load_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_folder(ShopModels(spark, source_dir).table("landing_csv"), "raw/orders/")


def run_csv_load_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_folder(ShopModels(spark, source_dir).table("landing_csv"), "raw/order_items/")


def run_csv_rejected_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return rejected_lines(ShopModels(spark, source_dir).table("landing_csv"))


def run_infer_column_types(spark: SparkSession, source_dir: str) -> DataFrame:
    return infer_column_types(ShopModels(spark, source_dir).table("landing_csv"))


def run_raw_csv_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the CSV drop into this folder's appended raw tables; files already
    loaded in this work area are skipped."""
    landing = ShopModels(spark, source_dir).table("landing_csv")
    return ingest_csv_drop(spark, landing, output_path(spark, source_dir, "csv_ingest"))
