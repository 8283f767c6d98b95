"""Hard negatives against sorting all rows for each anchor."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyworks.llm.hard_negatives import inner_products, mine_hard_negatives


def plain_negatives(rows, is_anchor, positives, negatives, percent):
    usable = [
        (i, np.floor(256 * np.array(v, dtype=np.float32).astype(float)).astype(int), label)
        for i, v, label in rows
        if i is not None and label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)
    ]
    found = Counter()
    for anchor, a, own in filter(lambda row: is_anchor(row[0]), usable):
        scored = sorted((-int(a @ x), i, label) for i, x, label in usable if i != anchor and len(x) == len(a))
        for high, positive, _ in [s for s in scored if s[2] == own][:positives]:
            inside = [s for s in scored if s[2] != own and percent * -high <= 100 * -s[0] <= 100 * -high]
            for rank, (low, negative, _) in enumerate(inside[:negatives], 1):
                found[anchor, positive, rank, negative, -high, -low] += 1
    return found


@pytest.mark.parametrize("block_bytes", [300, 1 << 20])
@pytest.mark.parametrize(("positives", "negatives", "percent"), [(5, 5, 80), (3, 2, 50), (4, 1, 0)])
def test_negatives_equal_sorting_all_rows(spark, block_bytes, positives, negatives, percent):
    random = np.random.default_rng(positives)
    # Coarse entries give many equal scores; positives below zero and a lone label occur too.
    vectors = (random.integers(-2, 4, size=(300, 5)) / 8).tolist()
    rows = [(i, v, "abc"[i % 3] if i else "lone") for i, v in enumerate(vectors)]
    rows += [(None, vectors[0], "a"), (400, None, "a"), (410, vectors[1], None), (420, [None] * 5, "b"), (430, [float("nan")] * 5, "b")]
    rows += [(450, vectors[2], "b"), (450, vectors[2], "b"), (460, [], "a"), (470, [1.0], "c"), (480, [0.5], "a"), (490, [0.75], "c")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label string").withColumn("anchor", F.lit(1))
    is_anchor = F.col("vec_id") % 10 == 0
    found = mine_hard_negatives(table.repartition(4), is_anchor, positives, negatives, percent, block_bytes=block_bytes)
    expected = plain_negatives(rows, lambda i: i % 10 == 0, positives, negatives, percent)
    assert len(expected) > 100 and Counter(map(tuple, found.collect())) == expected


def test_a_table_without_anchors(spark):
    table = spark.createDataFrame([(1, [1.0], 2), (3, [1e200], 2)], "vec_id long, embedding array<double>, label int")
    assert mine_hard_negatives(table, F.col("vec_id") == 2).count() == 0
    assert mine_hard_negatives(table.limit(0), F.col("vec_id") > 0).count() == 0
    assert mine_hard_negatives(table, F.col("vec_id") > 0).count() == 0


def test_large_products_are_exact():
    a = np.array([[(1 << 26) + 1, 3], [5, -7]])
    assert inner_products(a, a).tolist() == [[((1 << 26) + 1) ** 2 + 9, 5 * ((1 << 26) + 1) - 21], [5 * ((1 << 26) + 1) - 21, 74]]
