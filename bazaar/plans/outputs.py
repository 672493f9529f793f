"""Where jobs write their tables: below the shared work folder, one area per
input folder, so runs over different data never overwrite each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bazaar.session import dataset_tag, work_path
from bazaar.sources.tables import materialize_table


def output_path(spark: SparkSession, source_dir: str, name: str) -> str:
    return work_path(spark, "warehouse", dataset_tag(source_dir), name)


def write_model(spark: SparkSession, source_dir: str, name: str, df: DataFrame) -> DataFrame:
    """Replace the named table of this input folder with ``df``; return the stored table."""
    return materialize_table(df, output_path(spark, source_dir, name))
