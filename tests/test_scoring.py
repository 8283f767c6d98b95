"""Scoring jobs against the join-and-greatest form in DuckDB, plus hand-made edge cases."""

from __future__ import annotations

import datetime as dt

import pytest

from tallyworks.plans import scoring as S
from tallyworks.plans import scoring_sql as Q
from tests.helpers import assert_same_rows, duckdb_rows, norm_rows

CASES = [
    ("ordered_pairs", Q.ORDERED_PAIRS),
    ("viewed_pairs_for_day", Q.VIEWED_PAIRS),
    ("candidate_pairs", Q.CANDIDATE_PAIRS),
    ("late_page_views", Q.LATE_PAGE_VIEWS),
    ("product_funnel", Q.PRODUCT_FUNNEL),
    ("product_status_conflicts", Q.PRODUCT_STATUS_CONFLICTS),
    ("merge_order_status", Q.CURRENT_ORDER_STATUS),
    ("status_changes_per_day", Q.STATUS_CHANGES_PER_DAY),
    ("orders_without_status", Q.ORDERS_WITHOUT_STATUS),
    ("orphan_status_records", Q.ORPHAN_STATUS_RECORDS),
    ("orders_for_unlisted_products", Q.ORDERS_FOR_UNLISTED_PRODUCTS),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_duckdb(spark, request, name, sql, which):
    root = request.getfixturevalue(which)
    assert_same_rows(getattr(S, name)(spark, root), root, sql)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_interest_scores_match_join_form(spark, request, which):
    root = request.getfixturevalue(which)
    run_time = dt.datetime(2024, 3, 7, 1, 2, 3)
    result = S.interest_scores(spark, root, run_time=run_time)
    assert {r[0] for r in result.select("update_time").distinct().collect()} <= {"2024-03-07 01:02:03"}
    assert_same_rows(result.drop("update_time"), root, Q.INTEREST_SCORES)


def test_daily_upsert_equals_union_of_days(spark, sf001, tmp_path):
    table = str(tmp_path / "scores")
    result = S.interest_scores_daily_upsert(spark, sf001, table_dir=table)
    days = sorted({r[0] for r in result.select("stat_date").distinct().collect()})
    assert len(days) >= 14
    expected = []
    for day in days:
        sql = Q.INTEREST_SCORES.replace("20240306", day.strftime("%Y%m%d")).replace("2024-03-06", day.isoformat())
        expected += duckdb_rows(sf001, sql)[1]
    from collections import Counter

    assert Counter(norm_rows(result.drop("update_time").collect())) == Counter(norm_rows(expected))
    times = {r["stat_date"]: r["update_time"] for r in result.select("stat_date", "update_time").distinct().collect()}
    assert times[days[0]] >= times[days[5]]


def test_status_changes_of_one_order(spark, tmp_path):
    # Made-up records for the test: placed, completed twice, refunded at the same moment as cancelled.
    at = lambda hour: dt.datetime(2024, 5, 1, hour, tzinfo=dt.timezone.utc)
    records = spark.createDataFrame(
        [(1, 1, at(1)), (1, 2, at(2)), (1, 2, at(3)), (1, 3, at(4)), (1, 4, at(4)), (1, None, at(5)), (2, 1, at(1))],
        "ord_id long, ord_status int, updated_at timestamp",
    )
    changes = S.status_changes(records.unionByName(records)).select("ord_id", "old_status", "new_status")
    assert sorted(map(tuple, changes.collect())) == [(1, 1, 2), (1, 2, 4)]
    for name in ("order_details", "later_order_status"):
        records.write.parquet(f"{tmp_path}/{name}.parquet")
    table_dir = str(tmp_path / "status")
    assert S.status_changes_per_day(spark, str(tmp_path), table_dir).agg({"orders": "sum"}).first()[0] == 2
    assert sorted(tuple(r)[:2] for r in S.read_status_table(spark, table_dir).collect()) == [(1, 4), (2, 1)]


def test_scoring_edge_cases(spark, tmp_path):
    # Made-up rows for the test: ordered only, viewed only, both, viewed another day,
    # NULL customer, NULL product, an inactive and an unlisted product, a product listed active twice.
    orders = spark.createDataFrame(
        [(1, 10, 100), (2, 11, 100), (3, None, 100), (4, 12, None), (5, 13, 300), (6, 14, 400), (7, 15, 500)],
        "ord_id long, cust_id long, free_prd_id long",
    )
    details = spark.createDataFrame([(i, 2) for i in range(1, 8)], "ord_id long, ord_status int")
    views = spark.createDataFrame(
        [(11, 100, "20240306"), (20, 100, "20240306"), (21, 100, "20240305"), (None, 100, "20240306")],
        "cust_id long, free_prd_id long, dt string",
    )
    products = spark.createDataFrame([(100, 1), (300, 0), (500, 1), (500, 1)], "free_prd_id long, status int")
    scored = S.score_candidates(orders, details, views, "20240306")
    from pyspark.sql import functions as F

    got = sorted(
        map(tuple, S.finish_scores(scored, products, F.lit(None), "t").select("cust_id", "free_prd_id", "score").collect()),
        key=str,
    )
    assert got == sorted([(10, 100, 5), (11, 100, 5), (None, 100, None), (20, 100, 2), (15, 500, 5), (15, 500, 5)], key=str)


def test_status_merge_replay_changes_nothing(spark, tmp_path):
    table = str(tmp_path / "status")
    t = dt.datetime(2024, 3, 1)
    batch1 = spark.createDataFrame(
        [(1, 1, t), (1, 2, t + dt.timedelta(hours=1)), (2, None, t), (3, 1, t), (3, 4, t)],
        "ord_id long, ord_status int, updated_at timestamp",
    )
    batch2 = spark.createDataFrame([(1, 3, t), (2, 2, t)], "ord_id long, ord_status int, updated_at timestamp")
    S.merge_status_batch(spark, table, batch2)
    S.merge_status_batch(spark, table, batch1)
    first = sorted(map(tuple, S.read_status_table(spark, table).collect()))
    S.merge_status_batch(spark, table, batch1)
    assert sorted(map(tuple, S.read_status_table(spark, table).collect())) == first
    assert first == [(1, 2, t + dt.timedelta(hours=1)), (2, 2, t), (3, 4, t)]


def test_status_parts_are_merged_without_change(spark, tmp_path):
    table, t = str(tmp_path / "status"), dt.datetime(2024, 3, 1)
    batch = lambda *rows: spark.createDataFrame(list(rows), "ord_id long, ord_status int, updated_at timestamp")
    read = lambda: sorted(map(tuple, S.read_status_table(spark, table).collect()))
    expected = {}
    for i in range(7):
        row = (i % 3, 1 + i % 4, t + dt.timedelta(hours=i % 5))
        S.merge_status_batch(spark, table, batch(row), most_parts=2)
        expected[row[0]] = max(expected.get(row[0], row), row, key=lambda r: (r[2], r[1]))
        assert read() == sorted(expected.values())
    parts = S._status_parts(table).read(spark).select("part").distinct().count()
    assert parts <= 2
    S.merge_status_batch(spark, table, batch())
    assert read() == sorted(expected.values())


def test_scores_read_only_the_day_folder_of_partitioned_views(spark, sf001, tmp_path):
    root = tmp_path / "lake"
    for name in ("free_orders", "order_details", "product_status"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(str(root / f"{name}.parquet"))
    views = spark.read.parquet(f"{sf001}/detail_page_views.parquet")
    views.write.partitionBy("dt").parquet(str(root / "detail_page_views.parquet"))
    spark.conf.set("spark.sql.sources.partitionColumnTypeInference.enabled", "false")
    try:
        run_time = dt.datetime(2024, 3, 7)
        result = S.interest_scores(spark, str(root), run_time=run_time)
        plan = result._jdf.queryExecution().executedPlan().toString()
        assert "PartitionFilters: [isnotnull(dt" in plan
        expected = S.interest_scores(spark, sf001, run_time=run_time)
        assert sorted(map(tuple, result.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)
    finally:
        spark.conf.set("spark.sql.sources.partitionColumnTypeInference.enabled", "true")
