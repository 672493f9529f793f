"""Intermediate tables that outlive the executors that made them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from bazaar.session import work_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared work folder and return the table as read back.

    Later steps then neither repeat the work nor depend on any one executor.
    """
    spark = df.sparkSession
    path = work_path(spark, "llm", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
