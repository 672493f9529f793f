"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _large_star(links: DataFrame) -> DataFrame:
    """Move every node's larger neighbours to the smallest node it knows."""
    both = links.unionByName(links.select(F.col("low").alias("node"), F.col("node").alias("low")))
    least = both.groupBy("node").agg(F.least(F.min("low"), F.col("node")).alias("least"))
    return both.filter("low > node").join(least, "node").select(F.col("low").alias("node"), F.col("least").alias("low")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Move a node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("node").agg(F.min("low").alias("least"))
    moved = links.join(least, "node").filter("low > least").select(F.col("low").alias("node"), F.col("least").alias("low"))
    return moved.unionByName(least.select("node", F.col("least").alias("low"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Label linked nodes with the smallest node of their component.

    ``links`` has two columns of one orderable type; direction, repeats, nulls
    and links of a node to itself do not matter. Returns ``node, component`` for
    every node with a link to another one, the smallest included.

    Stars around small nodes are merged until none changes, which takes a few
    rounds even for long chains. Only minima travel per node, so a node with
    very many links is combined before the shuffle.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).filter("node > low").distinct().checkpoint()
    seen = None
    while True:
        mark = links.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if mark == seen or mark[0] == 0:
            break
        seen = mark
        links = _small_star(_large_star(links)).checkpoint()
    labels = links.select("node", F.col("low").alias("component"))
    return labels.unionByName(links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
