"""Completion times from tables stored by order."""

from __future__ import annotations

import math
import random

import pytest

from tallyworks.plans import completion as C
from tests.helpers import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_times_equal_the_statement(spark, data_root, folder):
    assert_same_rows(C.order_completion_times(spark, f"{data_root}/{folder}"), f"{data_root}/{folder}", C.COMPLETION_TIMES)


def test_orders_meet_their_records_without_a_shuffle(spark, sf001):
    joined = C.completion_of_orders(spark, *C.store_by_order(spark, sf001))
    size = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = joined.select("*")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", size)
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_percentiles_equal_sorting_all_values(spark):
    pick = random.Random(2)
    rows = [(pick.choice([None, 1, 2]), pick.choice([None, pick.randint(-40, 40), 3])) for _ in range(500)] + [(9, 5), (8, None)]
    shares = {"low": 0.1, "half": 0.5, "all": 1.0}
    found = C.exact_percentiles(spark.createDataFrame(rows, "k int, v int"), "k", "v", shares, 7).collect()
    expected = {}
    for key in {k for k, v in rows if v is not None}:
        values = sorted(v for k, v in rows if k == key and v is not None)
        expected[key] = tuple(values[math.ceil(len(values) * share) - 1] for share in shares.values())
    assert {r["key"]["k"]: tuple(r)[1:] for r in found} == expected
