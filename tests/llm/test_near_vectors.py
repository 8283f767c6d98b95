"""Near-duplicate embeddings against comparing every pair."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from tallyworks.llm.components import connected_components
from tallyworks.llm.near_vectors import group_near_vectors


@pytest.mark.parametrize("tile", [7, 1_000])
def test_groups_equal_all_pairs(spark, tile):
    random = np.random.default_rng(1)
    centres = random.normal(size=(12, 40))
    vectors = [(c + random.normal(scale=0.25, size=40)).tolist() for c in centres for _ in range(9)]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)]
    rows += [(500, vectors[0], 0), (0, vectors[0], 0), (None, vectors[0], 0), (501, vectors[0], None), (502, None, 0)]
    rows += [(503, [0.0] * 40, 0), (504, [None] + [1.0] * 39, 0), (505, [float("nan")] * 40, 0), (506, [], 0), (507, [1.0, 0.0], 0)]
    usable = lambda v, label: label is not None and v and all(x is not None and np.isfinite(x) for x in v) and any(v)
    unit = [np.float32(v).astype(float) / np.linalg.norm(np.float32(v).astype(float)) if usable(v, label) else None for _, v, label in rows]
    linked = [
        [j for j, b in enumerate(unit) if j != i and a is not None and b is not None and len(a) == len(b) and rows[i][2] == rows[j][2] and a @ b >= 0.93]
        for i, a in enumerate(unit)
    ]
    expected = Counter()
    for i, (key, _, _) in enumerate(rows):
        reached, todo = {i}, [i]
        while todo:
            new = set(linked[todo.pop()]) - reached
            reached |= new
            todo += new
        lowest = min((rows[j][0] for j in reached if rows[j][0] is not None), default=None)
        expected[key, len(linked[i]), lowest, key == lowest] += 1
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    assert Counter(map(tuple, group_near_vectors(table, tile=tile).collect())) == expected
    assert group_near_vectors(table.limit(0)).count() == 0


def test_text_labels_and_very_small_or_large_entries(spark):
    rows = [(1, [1e-200, 2e-200], "a"), (2, [1e200, 2e200], "a"), (3, [1.0, 2.0], "b"), (4, [5e-324, 0.0], "b"), (5, [3.0, 0.0], "b")]
    found = group_near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string"))
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found.collect()} == {1: (1, 1), 2: (1, 1), 3: (0, 3), 4: (1, 4), 5: (1, 4)}


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(60)]
    star = [(100, i) for i in range(101, 160)]
    links = spark.createDataFrame(chain + star + [(7, 6), (200, 200)], "a long, b long")
    found = {row["node"]: row["component"] for row in connected_components(links).collect()}
    assert found == {i: 0 for i in range(61)} | {i: 100 for i in range(100, 160)}
