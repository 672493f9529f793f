"""Embedding vectors in blocks, for work on many vectors at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE = 20_000
BLOCK_SCHEMA = "part string, block long, ids array<long>, times array<long>, size int, vectors binary"


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, no null, NaN or infinite component, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)  # keeps very large and small components in range
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def principal_axes(vectors: DataFrame, axes: int) -> np.ndarray:
    """Orthonormal directions of the most variance, as columns, of unit vectors.

    Fitted on at most ``SAMPLE`` vectors, chosen by a hash. They only guide the order
    in which vectors are stored and compared, so results do not depend on them. With
    vectors of several lengths, the most frequent one counts.
    """
    rows = vectors.select("vector").orderBy(F.xxhash64("vector")).limit(SAMPLE).toArrow()["vector"].to_pylist()
    if not rows:
        return np.zeros((0, axes))
    lengths = [len(row) for row in rows]
    common = max(set(lengths), key=lengths.count)
    units = unit_rows(np.array([row for row in rows if len(row) == common]))
    _, found = np.linalg.eigh(np.cov(units, rowvar=False).reshape(common, common) if len(units) > 1 else np.eye(common))
    wide = np.zeros((common, axes))
    wide[:, : min(axes, common)] = found[:, ::-1][:, :axes]
    return wide


def project(units: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Places along the axes; vectors of another length lie at the origin."""
    return units @ axes if units.shape[1] == len(axes) else np.zeros((len(units), axes.shape[1]))


def pack_blocks(rows: DataFrame, most: int) -> DataFrame:
    """Cut sorted rows ``part, id, times, vector`` into blocks of at most ``most`` vectors.

    Blocks keep the order of each partition and hold one ``part`` and one vector length.
    """
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block(held: list[tuple]) -> dict:
            array = np.array([vector for *_, vector in held], np.float64)
            ids = [row[1] for row in held]
            # A block is known by its smallest id: no id is in two blocks.
            return {"part": held[0][0], "block": min(ids), "ids": ids, "times": [row[2] for row in held], "size": array.shape[1], "vectors": array.tobytes()}

        schema = pa.schema([("part", pa.string()), ("block", pa.int64()), ("ids", pa.list_(pa.int64())), ("times", pa.list_(pa.int64())), ("size", pa.int32()), ("vectors", pa.binary())])
        held: list[tuple] = []
        for batch in batches:
            for row in zip(*[column.to_pylist() for column in batch.columns]):
                if held and (len(held) == most or row[0] != held[0][0] or len(row[3]) != len(held[0][3])):
                    yield pa.RecordBatch.from_pylist([block(held)], schema)
                    held = []
                held.append(row)
        if held:
            yield pa.RecordBatch.from_pylist([block(held)], schema)

    return rows.select("part", "id", "times", "vector").mapInArrow(packed, BLOCK_SCHEMA)


def unpack(vectors: bytes, size: int) -> np.ndarray:
    """Unit vectors of a block."""
    return unit_rows(np.frombuffer(vectors, np.float64).reshape(-1, size))
