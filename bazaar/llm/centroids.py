"""Group vectors around centroids, with vectors and centroids split by dimension.

Lloyd's rounds over whole numbers, so results do not depend on how the work is dealt.
Vectors are stored as blocks of columns. A task works out how far the vectors of a block
are from its slice of the centroids; these parts are added up per vector, and the nearest
centroid wins. The choice then goes back to the column blocks, and each block moves its
own slice of the centroids. No task needs whole vectors or whole centroids at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.storage import stored

CLUSTERS = 16
ROUNDS = 3
DIMENSIONS = 64
SCALE = 64
#: Columns per block, and vectors whose blocks are handled together.
BLOCK_COLUMNS = 16
BLOCK_ROWS = 4096
#: Largest whole number of a component; distances of 64 components then fit 64 bits.
LARGEST = 1 << 27

COLUMN_BLOCKS = "part long, block int, ids array<long>, cells binary"
RESULT = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"


def has_dimensions(vector: Column, dimensions: int) -> Column:
    """Whether a vector has exactly so many components, none null, NaN or infinite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) == dimensions) & finite, F.lit(False))


def whole_numbers(vectors: np.ndarray) -> np.ndarray:
    """Components times ``SCALE``, rounded down and held within ``LARGEST`` either way."""
    return np.clip(np.floor(vectors.astype(np.float64) * SCALE), -LARGEST, LARGEST).astype(np.int64)


def _column_blocks(dimensions: int) -> Callable:
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() << 40
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                rows = batch.slice(start, BLOCK_ROWS)
                cells = whole_numbers(rows["vector"].flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)).astype(np.int32)
                blocks = [np.ascontiguousarray(cells[:, first:first + BLOCK_COLUMNS]).tobytes() for first in range(0, dimensions, BLOCK_COLUMNS)]
                ids = [rows["vec_id"].to_pylist() if block == 0 else None for block in range(len(blocks))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part] * len(blocks), pa.int64()), pa.array(range(len(blocks)), pa.int32()), pa.array(ids, pa.list_(pa.int64())), pa.array(blocks, pa.binary())],
                    ["part", "block", "ids", "cells"])
                part += 1

    return split


def _cells(packed: bytes, block: int, dimensions: int) -> np.ndarray:
    return np.frombuffer(packed, np.int32).reshape(-1, min(BLOCK_COLUMNS, dimensions - block * BLOCK_COLUMNS)).astype(np.int64)


def _nearest(blocks: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Per part the nearest centroid of each vector, ties to the smaller number, and the squared distance."""
    clusters, dimensions = centroids.shape

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                cells = _cells(row["cells"], row["block"], dimensions)
                own = centroids[:, row["block"] * BLOCK_COLUMNS:][:, :BLOCK_COLUMNS]
                away = np.stack([((cells - centroid) ** 2).sum(axis=1) for centroid in own], axis=1)
                yield pa.RecordBatch.from_pylist([{"part": row["part"], "away": away.tobytes()}])

    def nearest(table: pa.Table) -> pa.Table:
        away = np.sum([np.frombuffer(part, np.int64).reshape(-1, clusters) for part in table["away"].to_pylist()], axis=0)
        return pa.table({
            "part": table["part"][:1],
            "clusters": pa.array([away.argmin(axis=1).astype(np.int32)], pa.list_(pa.int32())),
            "distances": pa.array([away.min(axis=1)], pa.list_(pa.int64())),
        })

    parts = blocks.select("part", "block", "cells").mapInArrow(partial, "part long, away binary")
    return parts.groupBy("part").applyInArrow(nearest, "part long, clusters array<int>, distances array<long>")


def _moved(blocks: DataFrame, nearest: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid as the mean of its vectors, rounded down; one without vectors stays."""
    clusters, dimensions = centroids.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, counts = np.zeros((clusters, dimensions), np.int64), np.zeros((clusters, dimensions), np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                cells, choice = _cells(row["cells"], row["block"], dimensions), np.array(row["clusters"])
                first = row["block"] * BLOCK_COLUMNS
                np.add.at(totals[:, first:first + BLOCK_COLUMNS], choice, cells)
                counts[:, first:first + BLOCK_COLUMNS] += np.bincount(choice, minlength=clusters)[:, None]
        cluster, column = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(values, pa.int64()) for values in (cluster, column, totals[cluster, column], counts[cluster, column])], ["cluster", "column", "total", "members"])

    own = blocks.select("part", "block", "cells").join(nearest.select("part", "clusters"), "part")
    per_column = own.mapInArrow(sums, "cluster long, column long, total long, members long").groupBy("cluster", "column").agg(
        F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("members").alias("members"))
    moved = centroids.copy()
    for row in per_column.collect():  # one number per centroid and dimension
        moved[row["cluster"], row["column"]] = int(row["total"]) // row["members"]
    return moved


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, dimensions: int = DIMENSIONS, seed: int = 1) -> DataFrame:
    """The cluster of each vector (``vec_id, embedding``), with distances and the final centroids' digests.

    Vectors with another number of components, or with null, NaN or infinite ones, are
    left out. Centroids start as the vectors with the smallest digests of seed and id (null
    ids last; of rows with equal ids, the one with the smallest components). With
    fewer vectors than clusters, each starts one. An empty table gives an empty result.
    Squared distances are of components times 64, rounded down; very large components count as 2^27.
    """
    spark = vectors.sparkSession
    kept = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").alias("vector")).filter(has_dimensions(F.col("vector"), dimensions))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = kept.orderBy(digest.asc_nulls_last(), "vector").limit(clusters).collect()
    if not first:
        return spark.createDataFrame([], RESULT)
    centroids = whole_numbers(np.array([row["vector"] for row in first], np.float64))
    blocks = stored(kept.mapInArrow(_column_blocks(dimensions), COLUMN_BLOCKS), "vector-columns")
    for _ in range(rounds):
        centroids = _moved(blocks, stored(_nearest(blocks, centroids), "nearest-centroids"), centroids)
    members = blocks.filter("block = 0").select("part", "ids").join(_nearest(blocks, centroids), "part")
    rows = stored(members.select(F.inline(F.arrays_zip(F.col("ids").alias("vec_id"), F.col("clusters").alias("cluster"), F.col("distances").alias("distance")))), "clustered-vectors")
    total = lambda column: F.sum(F.col(column).cast("decimal(38,0)"))
    per_cluster = rows.groupBy("cluster").agg(total("distance").alias("sum")).collect()  # one row per cluster
    whole = sum(row["sum"] for row in per_cluster)
    digests = [hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in centroids.tolist()]
    facts = spark.createDataFrame([(row["cluster"], int(row["sum"]), int(whole), digests[row["cluster"]]) for row in per_cluster], "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return rows.join(F.broadcast(facts), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def run_cluster_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sixteen clusters of all embeddings."""
    return cluster_vectors(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
