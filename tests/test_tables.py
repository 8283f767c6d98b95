"""Warehouse table and file layouts: round trips, file layout and partition pruning."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tallyworks.plans import layouts as L
from tallyworks.plans import layouts_sql as LQ
from tallyworks.plans import warehouse as W
from tallyworks.plans import warehouse_sql as WQ
from tallyworks.sinks import arrange_by_size
from tallyworks.sources.tables import read_table
from tests.helpers import assert_same_rows

CASES = [
    (W, "warehouse_lookup", WQ.WAREHOUSE_LOOKUP, False),
    (W, "warehouse_row_count", WQ.WAREHOUSE_ROW_COUNT, False),
    (W, "low_key_labels", WQ.LOW_KEY_LABELS, False),
    (L, "write_bucketed_orders", LQ.ORDERS, False),
    (L, "write_partitioned_bucketed_views", LQ.VIEWS, False),
    (L, "write_partitioned_views", LQ.VIEWS, False),
]


@pytest.mark.parametrize("module,name,sql,ordered", CASES, ids=[c[1] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_duckdb(spark, request, module, name, sql, ordered, which):
    root = request.getfixturevalue(which)
    assert_same_rows(getattr(module, name)(spark, root), root, sql, ordered)


def test_low_key_labels_in_key_order(spark, odd):
    rows = W.low_key_labels(spark, odd).collect()
    keys = [int(r[0].split(",")[0].removeprefix("Key: ")) for r in rows]
    assert keys == sorted(keys)


def test_loading_twice_doubles_and_create_is_idempotent(spark, sf001, tmp_path):
    location = str(tmp_path / "src")
    first = W.load_warehouse(spark, sf001, table="src_twice", location=location)
    n = first.row_count().first()[0]
    W.load_warehouse(spark, sf001, table="src_twice", location=location)
    assert first.row_count().first()[0] == 2 * n


def test_bucketed_files(spark, sf001, tmp_path):
    L.write_bucketed_orders(spark, sf001, table="orders_b")
    location = spark.sql("DESCRIBE TABLE EXTENDED orders_b").where("col_name = 'Location'").first()[1]
    files = [f for f in os.listdir(location.removeprefix("file:")) if f.endswith(".parquet")]
    assert len(files) <= 42
    assert len({f.split("_")[-1].split(".")[0] for f in files}) == len(files)
    detail = {r[0]: r[1] for r in spark.sql("DESCRIBE TABLE EXTENDED orders_b").collect()}
    assert detail["Num Buckets"] == "42"
    table = spark.table("orders_b")
    plan = table.groupBy("cust_id").count()._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_partitioned_views_layout_and_pruning(spark, sf001, tmp_path):
    root = str(tmp_path / "views")
    L.write_views_by_day(read_table(spark, sf001, "detail_page_views"), root)
    folders = sorted(os.listdir(root))
    assert "dt=20240306" in folders
    day = L.views_for_day(spark, root)
    assert_same_rows(day, sf001, LQ.VIEWS_OF_DAY)
    plan = day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(dt" in plan and "20240306" in plan
    with pytest.raises(Exception):
        L.write_views_by_day(read_table(spark, sf001, "detail_page_views"), root)


def test_merged_schema(spark, sf001, tmp_path):
    orders = read_table(spark, sf001, "free_orders")
    early = F.col("ord_time") < F.lit("2024-03-08 00:00:00").cast("timestamp")
    orders.where(early).select("ord_id", "cust_id").write.parquet(str(tmp_path / "m" / "batch=1"))
    orders.where(~early).select("ord_id", "free_prd_id").write.parquet(str(tmp_path / "m" / "batch=2"))
    assert_same_rows(L.merged_schema_read(spark, str(tmp_path / "m")), sf001, LQ.MERGED_ORDER_BATCHES)


def test_landed_folder_reads_completed_files_of_the_day(spark, tmp_path):
    from tallyworks.sources.access_logs import read_landed_folder
    from tallyworks.sources.text import read_text_lines

    day = tmp_path / "landing" / "20240306"
    day.mkdir(parents=True)
    (day / "2024-03-06-10.1.log").write_text('{"request_uri": "/a"}\n\n')
    (day / "2024-03-06-11.2.log.tmp").write_text('{"request_uri": "/open"}\n')
    (tmp_path / "landing" / "20240307").mkdir()
    (tmp_path / "landing" / "20240307" / "x.log").write_text('{"request_uri": "/b"}\n')
    landed = read_landed_folder(spark, str(tmp_path / "landing"), "20240306")
    got = sorted((r["file_name"], r["line"]) for r in landed.collect())
    assert got == [("2024-03-06-10.1.log", ""), ("2024-03-06-10.1.log", '{"request_uri": "/a"}')]
    from tallyworks.sources.access_logs import bad_lines, good_lines

    assert [r["request_uri"] for r in good_lines(landed, ["request_uri"]).collect()] == ["/a"]
    assert [r["reason"] for r in bad_lines(landed).collect()] == ["empty"]
    assert read_text_lines(spark, str(day / "*.log")).count() == 2
    with pytest.raises(Exception):
        read_landed_folder(spark, str(tmp_path / "landing"), "20240308").collect()


def test_hot_customer_spread_over_writers(spark, tmp_path):
    # Made-up orders for the test: one customer holds a third of the rows.
    rows = [(i, 7 if i % 3 == 0 else i, i % 11, None) for i in range(3000)]
    orders = spark.createDataFrame(rows, "ord_id long, cust_id long, free_prd_id long, ord_time timestamp")
    arranged = L.bucket_writers(orders, 42, "cust_id", files_per_bucket=4)
    sizes = arranged.groupBy(F.spark_partition_id().alias("p")).count().collect()
    assert max(r["count"] for r in sizes) < 1000
    L.write_bucketed(orders, "hot_orders", str(tmp_path / "hot"), 42, "cust_id", "ord_id", files_per_bucket=4)
    assert spark.table("hot_orders").count() == 3000
    hot_bucket = spark.createDataFrame([(7,)], "c long").select(F.pmod(F.hash("c"), F.lit(42))).first()[0]
    files = [f for f in os.listdir(tmp_path / "hot") if f.endswith(".parquet") and f"_{hot_bucket:05d}." in f]
    assert 1 < len(files) <= 4


def test_writers_follow_the_size_of_each_key(spark, tmp_path):
    # One key holds nearly all rows: it is split over tasks, while the small keys share one file each.
    rows = spark.range(0, 400_000, numPartitions=8).selectExpr("id", "xxhash64(id) AS noise", "IF(id % 1000 = 0, id % 7, 9) AS k")
    before = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "512k")
    try:
        arrange_by_size(rows, F.col("k")).write.partitionBy("k").parquet(str(tmp_path / "keys"))
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", before)
    files = {k: len([f for f in os.listdir(tmp_path / "keys" / f"k={k}") if f.endswith(".parquet")]) for k in (0, 3, 9)}
    assert files[9] > 3 and files[0] <= 2 and files[3] <= 2
    assert spark.read.parquet(str(tmp_path / "keys")).count() == 400_000


def test_views_bucketed_inside_day_folders(spark, sf001):
    L.write_partitioned_bucketed_views(spark, sf001, table="views_pb")
    location = spark.sql("DESCRIBE TABLE EXTENDED views_pb").where("col_name = 'Location'").first()[1]
    root = location.removeprefix("file:")
    days = sorted(d for d in os.listdir(root) if d.startswith("dt="))
    assert "dt=20240306" in days
    for day in days:
        buckets = {f.split("_")[-1].split(".")[0] for f in os.listdir(os.path.join(root, day)) if f.endswith(".parquet")}
        assert 0 < len(buckets) <= 42
    detail = {r[0]: r[1] for r in spark.sql("DESCRIBE TABLE EXTENDED views_pb").collect()}
    assert detail["Num Buckets"] == "42"


def test_bucketed_table_is_replaced_when_written_again(spark, sf001, odd):
    L.write_bucketed_orders(spark, odd, table="orders_again")
    again = L.write_bucketed_orders(spark, sf001, table="orders_again")
    assert again.count() == spark.read.parquet(f"{sf001}/free_orders.parquet").count()
