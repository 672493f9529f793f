"""Building small raw tables for tests, with missing columns as NULL."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from bazaar.schemas import RAW_SCHEMAS


def raw(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    schema = RAW_SCHEMAS[table]

    def value(f, v):
        return float(v) if isinstance(f.dataType, T.DoubleType) and isinstance(v, int) else v

    data = [tuple(value(f, r.get(f.name)) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)
