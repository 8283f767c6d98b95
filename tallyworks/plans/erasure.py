"""Erasing customers who ask for it from the stored tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.session import new_run_dir
from tallyworks.sinks import arrange_by_size

# Orders tell whose the status records are, so they go last: a run that fails half way can then be run again.
STATUS_TABLES = ("order_details", "later_order_status")
CUSTOMER_TABLES = ("detail_page_views", "free_orders")


def remove_rows(spark: SparkSession, table: str, keys: DataFrame, folder: str) -> None:
    """Remove the rows of a catalog table whose key is in ``keys``, a one-column table named like the key.

    The rows to keep are written to ``folder``, which must be new. The table is then
    pointed there, each partition at once or not at all, so a run that fails leaves it with
    all other rows. Partitions without such rows stay as they are. ``table`` is stored
    as Parquet, without buckets, whole or in partitions by one text column; nothing else may
    write to it meanwhile.

    The files replaced may still be read by running queries, so they are not deleted here.
    ``<folder>_replaced`` lists them: delete them to finish the erasure.
    """
    stored, key = spark.table(table), keys.columns[0]
    keys = keys.where(F.col(key).isNotNull()).distinct()
    found = stored.join(keys, key, "left_semi")
    partition = next((c.name for c in spark.catalog.listColumns(table) if c.isPartition), None)
    if partition is None:
        if found.isEmpty():
            return
    else:
        values = [row[0] for row in found.select(partition).distinct().collect()]
        if not values:
            return
        stored = stored.where(F.col(partition).isin(values))
    stored.select(F.col("_metadata.file_path").alias("value")).distinct().write.text(f"{folder}_replaced")
    kept = stored.join(keys, key, "left_anti").select(stored.columns)
    if partition is None:
        kept.write.parquet(folder)
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
    else:
        arrange_by_size(kept, F.col(partition)).write.partitionBy(partition).parquet(folder)
        for value in values:
            spark.sql(f"ALTER TABLE {table} PARTITION ({partition} = '{value}') SET LOCATION '{folder}/{partition}={value}'")
    spark.catalog.refreshTable(table)


def rows_per_customer(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """``table_name``, ``cust_id`` and number of ``rows``; a status record belongs to its order's customer."""
    owners = spark.table(tables["free_orders"]).groupBy("ord_id").agg(F.max("cust_id").alias("cust_id"))
    counts = []
    for name in (*STATUS_TABLES, *CUSTOMER_TABLES):
        rows = spark.table(tables[name])
        if name in STATUS_TABLES:
            rows = rows.groupBy("ord_id").agg(F.count(F.lit(1)).alias("n")).join(owners, "ord_id", "left")
        else:
            rows = rows.select("cust_id", F.lit(1).alias("n"))
        counts.append(rows.groupBy("cust_id").agg(F.sum("n").alias("rows")).select(F.lit(name).alias("table_name"), "cust_id", "rows"))
    return reduce(DataFrame.unionByName, counts)


def erase_customers(spark: SparkSession, tables: dict[str, str], customers: DataFrame, work_dir: str | None = None) -> DataFrame:
    """Erase ``customers`` (``cust_id``) from orders, their status records and page views.

    ``tables`` maps ``free_orders``, ``order_details``, ``later_order_status`` and
    ``detail_page_views`` to the names of the catalog tables that hold them. Returns how many rows
    of each table and customer were ``erased`` and how many are ``kept``, counted in the
    tables before and after. If a run fails, run it again; see :func:`remove_rows`, also for
    the files that are left to delete.
    """
    work_dir = work_dir or new_run_dir(spark, "erasure")
    rows_per_customer(spark, tables).write.parquet(f"{work_dir}/before")
    customers = customers.select("cust_id")
    orders = spark.table(tables["free_orders"]).join(customers, "cust_id", "left_semi").select("ord_id")
    for name in STATUS_TABLES:
        remove_rows(spark, tables[name], orders, f"{work_dir}/{name}")
    for name in CUSTOMER_TABLES:
        remove_rows(spark, tables[name], customers, f"{work_dir}/{name}")
    before = spark.read.parquet(f"{work_dir}/before").withColumn("kept", F.lit(0))
    after = rows_per_customer(spark, tables).select("table_name", "cust_id", F.lit(0).alias("rows"), F.col("rows").alias("kept"))
    both = before.unionByName(after).groupBy("table_name", "cust_id").agg(F.sum("rows").alias("rows"), F.sum("kept").alias("kept"))
    return both.select("table_name", "cust_id", (F.col("rows") - F.col("kept")).alias("erased"), "kept")
