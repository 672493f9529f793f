"""Nearest embeddings by shifted space-filling curves.

Vectors are projected to their leading principal axes, and a Hilbert curve through that
space puts them in an order in which neighbours are mostly close. One curve separates
some near vectors, so there are several, each over a shifted and turned grid. Spark
range-partitions every order; a query's own window of ``WINDOW`` rows and the windows on
both sides are merged and ranked by cosine. That gives each query ``k`` vectors and a
score to beat.

Where vectors have little structure, as random ones do, near vectors are near in no
projection, and windows alone find few of them. So an exact check follows: the queries
pass over all vectors, stored in blocks in the order of the first curve. A block is
skipped for a query if the angle to its centre, less its radius, proves that it holds
nothing better. The result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaar.llm.storage import stored
from bazaar.llm.vectors import pack_blocks, principal_axes, project, unit_rows, unpack, usable

AXES = 6
BITS = 10
CURVES = 4
WINDOW = 256
BLOCK = 2048
QUERY_BLOCK = 1024
DIGITS = 12
SEED = 20_240_229


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of grid cells on the Hilbert curve; neighbours on the curve are neighbours in the grid.

    From the coarsest bit on, the lower bits of the axes are mirrored or swapped as the
    curve turns; the Gray code of what results, read across the axes, is the place.
    """
    x = cells.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for axis in range(len(x)):
            turned = (x[axis] >> bit & 1).astype(bool)
            swap = np.where(turned, 0, (x[0] ^ x[axis]) & low)
            x[0] ^= np.where(turned, low, swap)
            x[axis] ^= swap
    for axis in range(1, len(x)):
        x[axis] ^= x[axis - 1]
    flips = np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= flips
    keys = np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            keys = keys << 1 | (axis >> bit & 1)
    return keys


def curve_keys(vector: Column, axes: np.ndarray) -> Column:
    """``array<long>``: the place of a vector on each curve."""
    draw = np.random.default_rng(SEED)
    turns = [np.linalg.qr(draw.normal(size=(AXES, AXES)))[0] if curve else np.eye(AXES) for curve in range(CURVES)]
    shifts = draw.random((CURVES, AXES))

    @F.arrow_udf("array<long>")
    def keys(vectors: pa.Array) -> pa.Array:
        places = np.array([project(unit_rows(np.array([row])), axes)[0] for row in vectors.to_pylist()]).reshape(-1, AXES)
        most = (1 << BITS) - 1
        grids = [np.clip((places @ turn + 1 + shift) / 3 * most, 0, most).astype(np.int64) for turn, shift in zip(turns, shifts)]
        return pa.array(np.stack([hilbert_keys(grid, BITS) for grid in grids], axis=1).tolist(), pa.list_(pa.int64()))

    return keys(vector)


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple[int, int, float]]:
    """Row, id and score of the ``k`` best of each row; smaller ids first among scores equal to ``DIGITS`` digits."""
    rounded = np.round(scores, DIGITS)
    least = np.partition(rounded, -k, axis=1)[:, -k] if rounded.shape[1] > k else np.full(len(rounded), -np.inf)
    for row in range(len(scores)):
        at = np.flatnonzero((rounded[row] >= least[row]) & np.isfinite(rounded[row]))
        for i in at[np.lexsort((ids[at], -rounded[row][at]))[:k]]:
            yield row, int(ids[i]), float(scores[row, i])


FOUND = "query_id long, vec_id long, score double"


def _found(rows: list[tuple[int, int, float]]) -> pa.RecordBatch:
    queries, ids, scores = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(queries, pa.int64()), pa.array(ids, pa.int64()), pa.array(scores, pa.float64())], ["query_id", "vec_id", "score"])


def _search_windows(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Rank each query among the rows of its window and of the two beside it."""
    def windows() -> Iterator[list[tuple]]:
        held: list[tuple] = []
        for batch in batches:
            for row in zip(*[column.to_pylist() for column in batch.columns]):
                if held and (len(held) == WINDOW or row[:2] != held[0][:2]):
                    yield held
                    held = []
                held.append(row)
        yield held

    def search(before: list[tuple], own: list[tuple], after: list[tuple]) -> pa.RecordBatch:
        asked = [i for i, row in enumerate(own) if row[4]]
        if not asked:
            return _found([])
        near = [row for part in (own, before, after) if part and part[0][:2] == own[0][:2] for row in part]
        units, ids = unit_rows(np.array([row[3] for row in near], np.float64)), np.array([row[2] for row in near])
        scores = units[asked] @ units.T
        scores[ids[asked][:, None] == ids] = -np.inf
        return _found([(int(ids[asked[row]]), vec_id, score) for row, vec_id, score in best(scores, ids, k)])

    before, own = [], []
    for after in windows():
        if own:
            yield search(before, own, after)
        before, own = own, after
    if own:
        yield search(before, own, [])


def _search_block(queries: pa.StructArray, ids: np.ndarray, units: np.ndarray, k: int) -> list[tuple[int, int, float]]:
    """Vectors of a block that reach a query's score to beat."""
    vectors = queries.field("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, units.shape[1])
    asked, beat, asked_ids = unit_rows(vectors), queries.field("beat").to_numpy(), queries.field("id").to_numpy()
    centre = units.mean(axis=0)
    centre = centre / (np.linalg.norm(centre) or 1.0)
    angle = lambda cosine: np.arccos(np.clip(cosine, -1, 1))
    hopeful = np.flatnonzero(angle(asked @ centre) - angle(units @ centre).max() <= angle(beat) + 1e-7)
    if not len(hopeful):
        return []
    own = asked_ids[hopeful]
    scores = asked[hopeful] @ units.T
    scores[(own[:, None] == ids) | (scores < beat[hopeful, None] - 10.0 ** -DIGITS)] = -np.inf
    reached = np.isfinite(scores).any(axis=1)
    own, scores = own[reached], scores[reached]
    return [(int(own[row]), vec_id, score) for row, vec_id, score in best(scores, ids, k)]


def nearest(embeddings: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the largest cosine to each query among ``vec_id, embedding``.

    Returns ``query_id, rank, vec_id, score``, ranks from 1; equal scores go by the smaller
    id. A query is no neighbour of itself. Vectors without a direction and rows without an
    id take no part. Only vectors of equal length are compared. Repeated rows count once; of
    different vectors with one id, the nearest one counts, on either side.
    """
    spark = embeddings.sparkSession
    rows = embeddings.filter(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asked"), F.size("embedding").alias("length"))
    rows = stored(rows.withColumn("keys", curve_keys(F.col("vector"), principal_axes(rows, AXES))), "curve-keys")

    placed = rows.select(F.posexplode("keys").alias("curve", "key"), "length", "id", "vector", "asked")
    order = ["curve", "length", "key", "id"]
    near = stored(placed.repartitionByRange(*order).sortWithinPartitions(*order).select("curve", "length", "id", "vector", "asked")
                  .mapInArrow(lambda batches: _search_windows(batches, k), FOUND), "near-in-order")

    ranked = Window.partitionBy("query_id").orderBy(F.round("score", DIGITS).desc(), "vec_id")
    top = lambda found: found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")).withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= k)
    beat = top(near).filter(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("beat"))

    queries = rows.filter("asked").select("id", "vector", "length").dropDuplicates(["id", "vector"])
    groups = max(1, -(-queries.count() // QUERY_BLOCK))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    asked = queries.join(beat, "id", "left").select("length", F.pmod(F.xxhash64("id"), F.lit(groups)).alias("group"), F.struct("id", F.coalesce("beat", F.lit(-1.0)).alias("beat"), "vector").alias("query"))
    asked = asked.groupBy("length", "group").agg(F.collect_list("query").alias("queries")).withColumn("part_of", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    first = [F.col("length"), F.col("keys")[0], F.col("id")]
    in_order = rows.repartitionByRange(*first).sortWithinPartitions(*first)
    blocks = pack_blocks(in_order.select(F.col("length").cast("string").alias("part"), "id", F.lit(1).cast("long").alias("times"), "vector"), BLOCK)
    blocks = blocks.withColumn("part_of", F.pmod(F.xxhash64("block"), F.lit(parts)).cast("int")).withColumnRenamed("size", "length")

    def checked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                units = unpack(batch["vectors"][row].as_py(), batch["length"][row].as_py())
                yield _found(_search_block(batch["queries"][row].values, batch["ids"][row].values.to_numpy(), units, k))

    # Every part of the blocks gets a copy of the queries. Together the copies are too large to broadcast, though
    # the queries alone may seem small enough.
    better = blocks.join(asked.hint("merge"), ["length", "part_of"]).select("queries", "ids", "length", "vectors").mapInArrow(checked, FOUND)
    return top(near.unionByName(better)).select("query_id", "rank", "vec_id", "score")


def run_nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 5 nearest embeddings of every vector whose id is divisible by 50."""
    return nearest(spark.read.parquet(f"{source_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
