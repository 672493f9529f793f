"""Near-duplicate embeddings by an epsilon grid order join.

Unit vectors with a cosine of at least ``t`` lie at most ``eps = sqrt(2 - 2t)`` apart,
along any axis too. So vectors are sorted by grid cells of that width on their leading
principal axes, and the sorted sequence is cut into blocks. Two blocks meet only if they
have vectors in neighbouring cells, and are joined only if their boxes lie within
``eps``. Within two blocks, the sequences are halved and joined
recursively; halves that are provably too far apart are skipped, and the rest is
compared in full. No link is lost, and none below the threshold is reported.

Vectors link only within their label. Equal vectors are joined once and counted. A pair
of blocks returns its links as sums and as a spanning forest, never as all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.components import connected_components
from bazaar.llm.storage import stored
from bazaar.llm.vectors import pack_blocks, principal_axes, project, unit_rows, unpack, usable

THRESHOLD = 0.98
AXES = 6
KEY_AXES = 3  # blocks are matched by their cells on these; each cell has 27 neighbours, itself included
BLOCK = 512
LEAF = 64


def reach(threshold: float) -> float:
    """Largest distance of unit vectors with a cosine of at least ``threshold``, rounding included."""
    return sqrt(max(0.0, 2 - 2 * threshold)) + 1e-7


def neighbouring_cells(cells: np.ndarray) -> np.ndarray:
    """The distinct grid cells that touch one of ``cells``, and these themselves."""
    steps = np.array(list(product((-1, 0, 1), repeat=cells.shape[1])))
    return np.unique((cells[:, None] + steps).reshape(-1, cells.shape[1]), axis=0)


def _apart(a: np.ndarray, b: np.ndarray) -> float:
    """Smallest possible distance of two sets of points, by their boxes."""
    gap = np.maximum(0.0, np.maximum(a.min(axis=0) - b.max(axis=0), b.min(axis=0) - a.max(axis=0)))
    return float(np.linalg.norm(gap))


def join_sequences(a: np.ndarray, b: np.ndarray, places_a: np.ndarray, places_b: np.ndarray, threshold: float) -> np.ndarray:
    """Which rows of ``a`` and ``b`` have a cosine of at least ``threshold``, as a matrix."""
    near, most = np.zeros((len(a), len(b)), bool), reach(threshold)
    todo = [(0, len(a), 0, len(b))]
    while todo:
        a0, a1, b0, b1 = todo.pop()
        if _apart(places_a[a0:a1], places_b[b0:b1]) > most:
            continue
        if max(a1 - a0, b1 - b0) <= LEAF:
            near[a0:a1, b0:b1] = a[a0:a1] @ b[b0:b1].T >= threshold
        elif a1 - a0 >= b1 - b0:
            middle = (a0 + a1) // 2
            todo += [(a0, middle, b0, b1), (middle, a1, b0, b1)]
        else:
            middle = (b0 + b1) // 2
            todo += [(a0, a1, b0, middle), (a0, a1, middle, b1)]
    return near


def spanning_links(near: np.ndarray) -> list[tuple[int, int]]:
    """Few links that connect the same rows and columns as the whole matrix."""
    links, left = [], near.any(axis=1)
    seen = np.zeros(near.shape[1], bool)
    while left.any():
        first = int(left.argmax())
        rows = np.array([first])
        left[first] = False
        while len(rows):
            columns = near[rows].any(axis=0) & ~seen
            seen |= columns
            links += [(first, int(column)) for column in np.flatnonzero(columns)]
            new = near[:, columns].any(axis=1) & left
            left &= ~new
            rows = np.flatnonzero(new)
            if len(rows):
                known = near[rows] & seen
                links += [(int(row), int(column)) for row, column in zip(rows, known.argmax(axis=1))]
    return links


def link_vectors(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Links among distinct vectors ``part, id, times, vector`` with an equal ``part``. Ids are unique.

    Returns rows ``id, linked, other``: ``linked`` sums up to the ``times`` of all
    vectors that ``id`` links to, and the pairs ``id, other`` connect its component.
    """
    spark = vectors.sparkSession
    axes = spark.sparkContext.broadcast(principal_axes(vectors, AXES))
    width = reach(threshold)

    @F.arrow_udf("array<int>")
    def cells(column: pa.Array) -> pa.Array:
        out = []
        for vector in column.to_pylist():
            place = project(unit_rows(np.array([vector])), axes.value)[0]
            out.append(np.floor(place / width).astype(np.int32))
        return pa.array(out, pa.list_(pa.int32()))

    order = ["part", "cells", "id"]
    ordered = vectors.withColumn("cells", cells(F.col("vector"))).repartitionByRange(*order).sortWithinPartitions(*order)
    blocks = stored(pack_blocks(ordered, BLOCK), "vector-blocks")

    limits, cell_list = pa.list_(pa.struct([("low", pa.float64()), ("high", pa.float64())])), pa.list_(pa.list_(pa.int32()))

    @F.arrow_udf("struct<box:array<struct<low:double,high:double>>,own:array<array<int>>,near:array<array<int>>>")
    def extent(column: pa.Array, sizes: pa.Array) -> pa.Array:
        out = []
        for data, size in zip(column.to_pylist(), sizes.to_pylist()):
            places = project(unpack(data, size), axes.value)
            own = np.unique(np.floor(places[:, :KEY_AXES] / width).astype(np.int32), axis=0)
            box = [{"low": low, "high": high} for low, high in zip(places.min(axis=0).tolist(), places.max(axis=0).tolist())]
            out.append({"box": box, "own": own.tolist(), "near": neighbouring_cells(own).tolist()})
        return pa.array(out, pa.struct([("box", limits), ("own", cell_list), ("near", cell_list)]))

    extents = stored(blocks.select("part", "size", "block", extent("vectors", "size").alias("extent")), "vector-extents")
    a = extents.select("part", "size", F.col("block").alias("a"), F.col("extent.box").alias("box_a"), F.explode("extent.own").alias("cell"))
    b = extents.select("part", "size", F.col("block").alias("b"), F.col("extent.box").alias("box_b"), F.explode("extent.near").alias("cell"))
    gaps = F.zip_with("box_a", "box_b", lambda x, y: F.greatest(F.lit(0.0), x["low"] - y["high"], y["low"] - x["high"]))
    apart = F.aggregate(gaps, F.lit(0.0), lambda total, gap: total + gap * gap)
    pairs = a.join(b, ["part", "size", "cell"]).filter((F.col("a") <= F.col("b")) & (apart <= width * width)).select("a", "b").distinct()

    side = lambda name: blocks.select(F.col("block").alias(name), F.struct("ids", "times", "size", "vectors").alias(f"block_{name}"))
    joined = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "block_a", "block_b")

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                own, other = batch["block_a"][row].as_py(), batch["block_b"][row].as_py()
                units = [unpack(block["vectors"], block["size"]) for block in (own, other)]
                near = join_sequences(*units, *[project(unit, axes.value) for unit in units], threshold)
                same = batch["a"][row].as_py() == batch["b"][row].as_py()
                if same:
                    np.fill_diagonal(near, False)
                ids, others = np.array(own["ids"]), np.array(other["ids"])
                sums = [(ids, near @ np.array(other["times"], np.int64))] + ([] if same else [(others, np.array(own["times"], np.int64) @ near)])
                links = np.array(spanning_links(near), np.int64).reshape(-1, 2)
                found = np.concatenate([ids[links[:, 0]], *[of[n > 0] for of, n in sums]])
                n = np.concatenate([np.zeros(len(links), np.int64), *[n[n > 0] for _, n in sums]])
                to = pa.array([*others[links[:, 1]].tolist(), *[None] * (len(found) - len(links))], pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n), to], ["id", "linked", "other"])

    return joined.mapInArrow(linked, "id long, linked long, other long")


def near_duplicate_vectors(embeddings: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Groups of near-duplicates among ``vec_id, embedding, label``.

    Returns one row per input row: ``vec_id, n_links, component_id, kept``. Vectors
    without a label or a direction link with nothing; their group is themselves.
    Groups keep the vector with the smallest id. Rows with equal ids and different
    vectors are rows of their own.
    """
    rows = embeddings.select(F.col("vec_id").cast("long"), F.col("label").cast("string").alias("part"), F.col("embedding").alias("vector"))
    fit = F.coalesce(usable(F.col("vector")) & F.col("part").isNotNull() & F.col("vec_id").isNotNull(), F.lit(False))
    marked = rows.withColumn("fit", fit)
    distinct = marked.filter("fit").groupBy("part", "vector").agg(F.min("vec_id").alias("least"), F.count("*").alias("times"))
    distinct = stored(distinct.withColumn("id", F.monotonically_increasing_id()), "distinct-vectors")  # vec_id may repeat
    links = stored(link_vectors(distinct, threshold), "vector-links")
    labels = connected_components(links.filter("other is not null").select("id", "other")).withColumnRenamed("node", "id")
    smallest = labels.join(distinct.select("id", "least"), "id").groupBy("component").agg(F.min("least").alias("component_id"))
    sums = links.groupBy("id").agg(F.sum("linked").alias("linked"))
    groups = distinct.join(sums, "id", "left").join(labels.join(smallest, "component"), "id", "left").select(
        "part", "vector", (F.coalesce("linked", F.lit(0)) + F.col("times") - 1).alias("n_links"), F.coalesce("component_id", "least").alias("component_id"))
    found = marked.filter("fit").join(groups, ["part", "vector"]).select("vec_id", "n_links", "component_id")
    alone = marked.filter("not fit").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return found.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def run_near_duplicate_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return near_duplicate_vectors(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
