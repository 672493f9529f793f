"""Small DataFrame combinators used across the models."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame


def union_all(*dfs: DataFrame) -> DataFrame:
    """Bag union of frames with the same columns, matched by name."""
    if not dfs:
        raise ValueError("union_all needs at least one frame")
    return reduce(DataFrame.unionByName, dfs)


def preview(df: DataFrame, n: int, order_by: list[Column] | None = None) -> DataFrame:
    """The first ``n`` rows; with ``order_by`` a top-n (planned as one
    take-ordered step, each task keeping only its own best ``n``)."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)
