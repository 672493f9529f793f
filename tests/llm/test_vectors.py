"""Embedding operators against brute-force versions."""

import itertools

import numpy as np
from pyspark.sql import functions as F

from bazaar.llm import epsilon_join, nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


def _vectors():
    """Clusters of near vectors, exact copies, and vectors without a direction or label."""
    draw = np.random.default_rng(7)
    centres = draw.normal(size=(30, 12))
    rows = [centres[i % 30] + draw.normal(size=12) * [0.02, 0.08, 0.5][i % 3] for i in range(900)]
    out = [(i, [float(np.float32(x)) for x in row], i % 30 % 4) for i, row in enumerate(rows)]
    out += [(1000 + i, out[5][1], out[5][2]) for i in range(40)]
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0.0] * 12, [nan] + [1.0] * 11, [inf] + [1.0] * 11, [None] + [1.0] * 11, [1.0, 2.0]]
    return out + [(2000 + i, vector, 1) for i, vector in enumerate(odd)] + [(3000, out[5][1], None)]


def _units(rows):
    usable = [i for i, (_, v, _) in enumerate(rows) if v and len(v) == 12 and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    units = np.array([rows[i][1] for i in usable])
    return usable, units / np.linalg.norm(units, axis=1, keepdims=True)


def test_near_duplicates_equal_brute_force(spark):
    rows = _vectors()
    rows += [(row[0] + 30 * 7, row[1], row[2]) for row in rows[:60]] + [(3, rows[40][1], rows[40][2]), (3, rows[41][1], rows[41][2])]  # ids that repeat
    usable, units = _units(rows)
    links, group = [0] * len(rows), [row[0] for row in rows]
    near = [(usable[a], usable[b]) for a, b in zip(*np.nonzero(np.triu(units @ units.T >= 0.98, 1))) if rows[usable[a]][2] == rows[usable[b]][2] is not None]
    for a, b in near:
        links[a] += 1
        links[b] += 1
    changed = True
    while changed:
        changed = False
        for a, b in near:
            if group[a] != group[b]:
                group[a] = group[b] = min(group[a], group[b])
                changed = True
    got = epsilon_join.near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, got)) == sorted((row[0], n, g, row[0] == g) for row, n, g in zip(rows, links, group))


def test_spanning_links_keep_connections():
    draw = np.random.default_rng(2)
    for density in (0.02, 0.1, 0.6):
        near = draw.random((30, 40)) < density

        def groups(links):
            label = {**{("r", i): ("r", i) for i in range(30)}, **{("c", i): ("c", i) for i in range(40)}}
            for _, (row, column) in itertools.product(range(70), links):
                label["r", row] = label["c", column] = min(label["r", row], label["c", column])
            return label

        few = epsilon_join.spanning_links(near)
        assert groups(few) == groups(list(zip(*np.nonzero(near)))) and len(few) <= 70


def test_curve_visits_neighbours():
    for axes, bits in ((2, 4), (3, 3), (6, 1)):
        cells = np.array(list(itertools.product(range(1 << bits), repeat=axes)))
        keys = nearest_vectors.hilbert_keys(cells, bits)
        assert sorted(keys) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_nearest_equal_brute_force(spark):
    rows = [row for row in _vectors() if row[0] != 3000]
    usable, units = _units(rows)
    ids = np.array([rows[i][0] for i in usable])
    want = set()
    for at in np.flatnonzero(ids % 50 == 0):
        scores = np.round(units @ units[at], 12)
        scores[at] = -np.inf
        want |= {(int(ids[at]), rank, int(ids[i])) for rank, i in enumerate(np.lexsort((ids, -scores))[:5], 1)}
    got = nearest_vectors.nearest(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 50 == 0).collect()
    assert {(row.query_id, row["rank"], row.vec_id) for row in got} == want


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(50, [1.0, 0.0], 1), (51, [1.0, 1.0], 1), (52, [2.0, 0.0], 2)], SCHEMA)
    got = nearest_vectors.nearest(few, F.col("vec_id") == 50).collect()
    assert [(row["rank"], row.vec_id, round(row.score, 6)) for row in sorted(got, key=lambda row: row["rank"])] == [(1, 52, 1.0), (2, 51, 0.707107)]
    none = spark.createDataFrame([], SCHEMA)
    assert nearest_vectors.nearest(none, F.col("vec_id") == 50).collect() == []
    assert epsilon_join.near_duplicate_vectors(none).collect() == []


def test_vectors_that_share_an_id(spark):
    rows = [(50, [1.0, 0.0], 1), (50, [0.0, 1.0], 1), (51, [1.0, 0.1], 1), (52, [0.2, 1.0], 1), (53, [1.0, 1.0], 1), (53, [0.0, 2.0], 1)]
    got = nearest_vectors.nearest(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 50, 2).collect()
    assert sorted((row["rank"], row.vec_id, round(row.score, 3)) for row in got) == [(1, 53, 1.0), (2, 51, 0.995)]


def test_neighbouring_cells():
    cells = epsilon_join.neighbouring_cells(np.array([[0, 0, 0], [0, 0, 1]]))
    assert sorted(map(tuple, cells)) == sorted(itertools.product((-1, 0, 1), (-1, 0, 1), (-1, 0, 1, 2)))


def test_copies_of_the_queries_are_not_broadcast(spark):
    found = nearest_vectors.nearest(spark.createDataFrame(_vectors(), SCHEMA), F.col("vec_id") % 50 == 0)
    assert found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "isFinalPlan=true" in plan and "SortMergeJoin [length" in plan
    assert not [line for line in plan.splitlines() if "BroadcastHashJoin" in line and "part_of" in line]
