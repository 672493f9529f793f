"""Centroid clustering against Lloyd's rounds in plain Python."""

import hashlib
import math
import random

import pytest

from bazaar.llm import centroids

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def table(spark, rows):
    return spark.createDataFrame([(vec_id, vector, "x") for vec_id, vector in rows], SCHEMA)


def expected(rows, clusters, rounds):
    """``rows`` hold usable vectors with distinct ids."""
    whole = [[math.floor(64 * x) for x in vector] for _, vector in rows]
    order = sorted(range(len(rows)), key=lambda i: hashlib.sha256(f"1:{rows[i][0]}".encode()).hexdigest())
    centres = [whole[i] for i in order[:clusters]]
    away = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    for step in range(rounds + 1):
        nearest = [min((away(vector, centre), k) for k, centre in enumerate(centres)) for vector in whole]
        if step < rounds:
            for k in range(len(centres)):
                own = [vector for vector, (_, cluster) in zip(whole, nearest) if cluster == k]
                if own:
                    centres[k] = [sum(column) // len(own) for column in zip(*own)]
    total = lambda k: sum(distance for distance, cluster in nearest if k in (None, cluster))
    digest = lambda k: hashlib.sha256(",".join(map(str, centres[k])).encode()).hexdigest()
    return [(rows[i][0], k, distance, total(k), total(None), digest(k)) for i, (distance, k) in enumerate(nearest)]


@pytest.mark.parametrize("dimensions, clusters", [(64, 16), (20, 3)])
def test_equals_plain_rounds(spark, monkeypatch, dimensions, clusters):
    monkeypatch.setattr(centroids, "BLOCK_ROWS", 7)
    draw = random.Random(dimensions)
    rows = [(i, [draw.randint(-128, 128) / 64 + draw.choice([0, 1 / 256]) for _ in range(dimensions)]) for i in range(90)]
    rows += [(100 + i, vector) for i, (_, vector) in enumerate(rows[:10])]  # equal vectors tie
    found = centroids.cluster_vectors(table(spark, rows).repartition(4), clusters, 3, dimensions)
    assert sorted(map(tuple, found.collect())) == sorted(expected(rows, clusters, 3))


def test_odd_rows(spark):
    good = [(1, [0.5, 1.0]), (2, [0.0, -3.0])]
    rows = [*good, (3, None), (4, []), (5, [1.0]), (6, [1.0, None]), (7, [float("nan"), 1.0]), (8, [float("inf"), 1.0])]
    assert sorted(map(tuple, centroids.cluster_vectors(table(spark, rows), 16, 3, 2).collect())) == expected(good, 16, 3)
    assert centroids.cluster_vectors(table(spark, rows[2:]), 16, 3, 2).collect() == []
    repeated = [(1, [0.5, 1.0]), (1, [0.5, 1.0]), (1, [2.0, 1.0]), (None, [3e38, -3e38]), (None, [0.0, 0.0])]
    found = centroids.cluster_vectors(table(spark, repeated), 2, 3, 2).collect()
    assert len(found) == 5 and all(row["distance"] >= 0 for row in found)
