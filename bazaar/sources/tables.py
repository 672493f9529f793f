"""Raw tables by logical name, and table/view publishing.

A raw layer is a folder holding one Parquet dataset per table
(``<root>/<name>.parquet``). Models are published either as views (recomputed
on read) or as Parquet tables with a new version for every run.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.schemas import RAW_SCHEMAS


# Raw tables whose rows are text parsed per row (JSON documents, CSV lines).
PARSED_TEXT_TABLES = frozenset({"raw_clickstream", "landing_csv"})


class RawTables:
    """Scan raw tables of one data folder by name.

    A scan of a parsed-text table that yields fewer input partitions than the
    cluster has task slots (a small table stored in a few row groups) is
    spread round-robin over the slots, so parsing does not run on a couple of
    cores. Large tables have far more splits than slots and are read as they
    are; typed tables are cheap per row and never spread.
    """

    def __init__(self, spark: SparkSession, root: str, spread_small_scans: bool = True):
        self.spark = spark
        self.root = root.rstrip("/")
        self.spread_small_scans = spread_small_scans

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        df = self.spark.read.parquet(self.path(name))
        schema = RAW_SCHEMAS.get(name)
        if schema is not None:
            df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
        if self.spread_small_scans and name in PARSED_TEXT_TABLES:
            slots = self.spark.sparkContext.defaultParallelism
            if df.rdd.getNumPartitions() < slots:
                df = df.repartition(slots)
        return df

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_SCHEMAS:
            return self.read(name)
        raise AttributeError(name)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system its path names."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()).exists(found)


def source_scan(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one raw table by logical name."""
    return RawTables(spark, root).read(name)


def materialize_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as the new version of the table at ``path`` and return it as written.

    Each version has a folder of its own below ``path``. It counts once Spark has
    marked it complete, so a failed or running write leaves the version before it in
    place. :func:`current_table` reads the newest complete one. Reading the table back
    cuts the lineage, so later models start from the stored files.
    """
    path = f"{path}/v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def table_versions(spark: SparkSession, path: str) -> list[str]:
    """Folders of the complete versions of a table written by :func:`materialize_table`, oldest first."""
    done = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/v*/_SUCCESS")
    found = done.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(done) or []
    return sorted(status.getPath().getParent().toString() for status in found)


def current_table(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete version of a table written by :func:`materialize_table`."""
    versions = table_versions(spark, path)
    if not versions:
        raise FileNotFoundError(f"no complete version of a table at {path}")
    return spark.read.parquet(versions[-1])


def prepare_change(spark: SparkSession, path: str, change_id: int, build: Callable[[], DataFrame | None], partitions: list[str]) -> DataFrame | None:
    """Store the new rows of all partitions that a change touches, before they replace the old ones.

    A change that failed half-way is finished from here: if ``path`` already holds the
    complete rows of ``change_id``, they are returned and ``build`` is not called. Otherwise
    no partition has been replaced yet. ``build`` may return None for nothing to change.
    """
    if not path_exists(spark, f"{path}/_SUCCESS") or spark.read.parquet(path).select("for_change").first()[0] != change_id:
        rows = build()
        if rows is None:
            return None
        rows.withColumn("for_change", F.lit(change_id).cast("bigint")).write.mode("overwrite").partitionBy(*partitions).parquet(path)
    return spark.read.parquet(path).drop("for_change")


def replace_partitions(rows: DataFrame, path: str, partitions: list[str]) -> None:
    """Put ``rows`` in the place of the partitions that they belong to; others stay untouched."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partitions).parquet(path)


def materialize_view(df: DataFrame, name: str) -> DataFrame:
    """Publish ``df`` under ``name`` for other models and ad-hoc SQL."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
