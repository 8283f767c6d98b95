"""Erasing customers from stored tables. All rows are made up for the test."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tallyworks.plans import erasure
from tallyworks.session import unique_name

ORDERS = [(1, 7), (1, 7), (2, 8), (3, None), (4, 9), (5, 7)]
STATUS = [(1, 1), (1, 2), (2, 1), (2, 1), (3, 1), (99, 1), (5, 4)]
VIEWS = [(7, "20240301"), (8, "20240301"), (8, "20240301"), (None, "20240302"), (8, "20240302"), (7, "20240303")]


@pytest.fixture
def tables(spark, tmp_path):
    rows = {
        "free_orders": spark.createDataFrame(ORDERS, "ord_id long, cust_id long"),
        "order_details": spark.createDataFrame(STATUS, "ord_id long, ord_status int"),
        "later_order_status": spark.createDataFrame(STATUS[2:4], "ord_id long, ord_status int"),
        "detail_page_views": spark.createDataFrame(VIEWS, "cust_id long, dt string"),
    }
    names = {name: unique_name(name) for name in rows}
    for name, df in rows.items():
        writer = df.coalesce(1).write.option("path", str(tmp_path / name))
        (writer.partitionBy("dt") if "dt" in df.columns else writer).saveAsTable(names[name])
    return names


def content(spark, tables):
    return {name: sorted(map(tuple, spark.table(table).collect()), key=str) for name, table in tables.items()}


LEFT = {
    "free_orders": sorted([(2, 8), (3, None), (4, 9)], key=str),
    "order_details": sorted([(2, 1), (2, 1), (3, 1), (99, 1)], key=str),
    "later_order_status": [(2, 1), (2, 1)],
    "detail_page_views": sorted([v for v in VIEWS if v[0] != 7], key=str),
}


def listed(spark, *customers):
    return spark.createDataFrame([(c,) for c in customers], "cust_id long")


def test_erases_only_listed_customers(spark, tables, tmp_path):
    untouched = spark.table(tables["detail_page_views"]).where("dt = '20240302'").select("_metadata.file_path").distinct()
    files = untouched.collect()
    report = erasure.erase_customers(spark, tables, listed(spark, 7, 7, None, 1234), str(tmp_path / "first"))
    assert sorted(map(tuple, report.collect()), key=str) == sorted(
        [
            ("free_orders", 7, 3, 0), ("free_orders", 8, 0, 1), ("free_orders", 9, 0, 1), ("free_orders", None, 0, 1),
            ("order_details", 7, 3, 0), ("order_details", 8, 0, 2), ("order_details", None, 0, 2), ("later_order_status", 8, 0, 2),
            ("detail_page_views", 7, 2, 0), ("detail_page_views", 8, 0, 3), ("detail_page_views", None, 0, 1),
        ],
        key=str,
    )
    assert content(spark, tables) == LEFT
    assert spark.table(tables["detail_page_views"]).where("dt = '20240302'").select("_metadata.file_path").distinct().collect() == files
    # What is left to delete: every file that held a listed customer's rows, and none of those in use.
    replaced = {r["value"] for r in spark.read.text(str(tmp_path / "first" / "*_replaced")).collect()}
    in_use = {r[0] for t in tables.values() for r in spark.table(t).select(F.col("_metadata.file_path")).distinct().collect()}
    assert len(replaced) == 4 and not replaced & in_use

    again = erasure.erase_customers(spark, tables, listed(spark, 7), str(tmp_path / "second"))
    assert again.agg(F.sum("erased")).first()[0] == 0 and content(spark, tables) == LEFT
    assert os.listdir(tmp_path / "second") == ["before"]


@pytest.mark.parametrize("step", [0, 2, 3])
def test_failed_run_loses_nothing_and_can_be_run_again(spark, tables, tmp_path, monkeypatch, step):
    run, calls = type(spark).sql, []

    def fail_at_step(session, statement, *args, **kwargs):
        if statement.startswith("ALTER TABLE"):
            calls.append(statement)
            if len(calls) == step + 1:
                raise RuntimeError("lost")
        return run(session, statement, *args, **kwargs)

    monkeypatch.setattr(type(spark), "sql", fail_at_step)
    with pytest.raises(RuntimeError, match="lost"):
        erasure.erase_customers(spark, tables, listed(spark, 7), str(tmp_path / "lost"))
    for name, rows in content(spark, tables).items():
        assert all(rows.count(row) >= LEFT[name].count(row) for row in LEFT[name])
    erasure.erase_customers(spark, tables, listed(spark, 7), str(tmp_path / "again"))
    assert content(spark, tables) == LEFT
