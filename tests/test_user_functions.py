"""Callers' vectorised functions: map, filter and per-key mergeable folds."""

from __future__ import annotations

import pandas as pd
import pytest

from tallyworks.jobs import all_jobs
from tallyworks.operators.aggregates import AVERAGE_OF_LONGS
from tallyworks.operators.user_functions import filter_rows, map_records, map_values, merge_by_key, reduce_by_key


def test_map_and_filter(spark):
    df = spark.createDataFrame([(1,), (2,), (None,), (4,)], "v long")
    plus_one = map_values(lambda s: s + 1, "long")
    assert sorted(r[0] for r in df.select(plus_one("v")).where("1=1").collect() if r[0] is not None) == [2, 3, 5]
    even = filter_rows(df, lambda s: s % 2 == 0, "v")
    assert sorted(r[0] for r in even.collect()) == [2, 4]
    doubled = map_records(df, lambda b: pd.DataFrame({"w": b["v"] * 2}), "w double")
    assert sorted(r[0] for r in doubled.collect() if r[0] is not None and r[0] == r[0]) == [2.0, 4.0, 8.0]


@pytest.mark.parametrize("partitions", [1, 4, 9])
def test_reduce_by_key_independent_of_split(spark, partitions):
    rows = [("a", 10), ("a", 20), ("b", None), ("b", 6), ("a", None), (None, 3)] * 3
    df = spark.createDataFrame(rows, "k string, salary long").repartition(partitions)
    got = {r["k"]: r["average_salary"] for r in reduce_by_key(df, ["k"], AVERAGE_OF_LONGS).collect()}
    assert got == {"a": 15.0, "b": 6.0, None: 3.0}


def test_cli_catalog_lists_table_jobs():
    jobs = all_jobs()
    assert "top_words" in jobs and "top_uris" in jobs and "interest_scores" in jobs
    assert "views_for_day" not in jobs


@pytest.mark.parametrize("partitions", [1, 4, 9])
def test_merge_by_key_equals_a_plain_loop(spark, partitions):
    rows = [(None if i % 11 == 0 else "hot" if i % 3 else f"k{i % 40}", i % 7, f"{i:04d}") for i in range(2_000)]
    df = spark.createDataFrame(rows, "k string, n long, t string").repartition(partitions)
    expected = {}
    for key, n, text in rows:
        if n != 2:
            total, last, longest = expected.get(key, (0, "", 0))
            expected[key] = total + n, max(last, text), max(longest, n)

    def merge(a, b):
        assert len(a) == len(b)
        return pd.DataFrame({"n": a["n"] + b["n"], "t": a["t"].where(a["t"] > b["t"], b["t"]), "m": a["m"].combine(b["m"], max)})

    merged = merge_by_key(
        df, lambda b: b["n"] != 2, lambda b: b.assign(m=b["n"]), merge, "k string, n long, t string, m long", ["k"], 3, held_keys=5
    )
    found = merged.collect()
    assert len(found) == len(expected) and {r["k"]: tuple(r)[1:] for r in found} == expected
    nothing = merge_by_key(df, lambda b: b["n"] > 9, lambda b: b.assign(m=b["n"]), merge, "k string, n long, t string, m long", ["k"])
    assert nothing.count() == 0
