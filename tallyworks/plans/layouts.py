"""Table layouts: bucketed catalog tables, day-partitioned folders and merged schemas.

Bucketing and partitioning let later jobs skip work: a join or aggregation on
the bucket column needs no shuffle, and a filter on the partition column reads
only the matching folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.session import new_run_dir, unique_name
from tallyworks.sinks import arrange_by_size
from tallyworks.sources.files import day_equals, read_merged_schema, read_partitioned
from tallyworks.sources.tables import read_table

DEFAULT_DAY = "20240306"
VIEW_SCHEMA = "cust_id BIGINT, free_prd_id BIGINT, view_time TIMESTAMP, dt STRING"


def bucket_writers(df: DataFrame, buckets: int, bucket_col: str, files_per_bucket: int | None = None) -> DataFrame:
    """Arrange rows so that each bucket is written by few tasks: by default as many as its size needs.

    With ``files_per_bucket``, each bucket is written by at most that many tasks.

    Rows go to a writer chosen by (bucket id, salt), where the bucket id is the
    one Spark's bucketed writer computes and the salt is a hash of the whole row.
    A bucket therefore becomes a bounded number of files, and a customer with a
    third of all rows is still spread over ``files_per_bucket`` tasks. The salt is
    deterministic, so a retried task writes the same rows.
    """
    bucket_id = F.pmod(F.hash(F.col(bucket_col)), F.lit(buckets))
    if files_per_bucket is None:
        return arrange_by_size(df, bucket_id)
    salt = F.pmod(F.xxhash64(*df.columns), F.lit(files_per_bucket))
    writer = bucket_id * F.lit(files_per_bucket) + salt
    return df.repartition(buckets * files_per_bucket, writer)


def write_bucketed(
    df: DataFrame,
    table: str,
    location: str,
    buckets: int,
    bucket_col: str,
    sort_col: str,
    files_per_bucket: int | None = None,
) -> None:
    """Replace ``table`` with ``df`` hashed into ``buckets`` by ``bucket_col``, sorted by ``sort_col``.

    Each bucket is written by a bounded number of tasks (see :func:`bucket_writers`),
    so the table has a bounded number of sorted files per bucket rather than one
    file per bucket per input task.
    """
    spark = df.sparkSession
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    (
        bucket_writers(df, buckets, bucket_col, files_per_bucket)
        .write.bucketBy(buckets, bucket_col)
        .sortBy(sort_col)
        .option("path", location)
        .mode("errorifexists")
        .saveAsTable(table)
    )


def write_bucketed_orders(
    spark: SparkSession,
    root: str,
    table: str | None = None,
    buckets: int = 42,
    bucket_col: str = "cust_id",
    sort_col: str = "ord_id",
) -> DataFrame:
    """Store free-product orders as a table in ``buckets`` hash buckets, sorted within buckets; read it back."""
    table = table or unique_name("orders_bucketed")
    orders = read_table(spark, root, "free_orders")
    write_bucketed(orders, table, new_run_dir(spark, table), buckets, bucket_col, sort_col)
    return spark.table(table).select("ord_id", "cust_id", "free_prd_id", "ord_time")


def write_partitioned_bucketed_views(
    spark: SparkSession,
    root: str,
    table: str | None = None,
    partition_col: str = "dt",
    buckets: int = 42,
    bucket_col: str = "cust_id",
) -> DataFrame:
    """Store page views with one folder per day and hash buckets by customer inside each; read back.

    Rows are arranged by day and bucket, each written by as many tasks as its size
    needs, so a large day or a hot customer is spread over several of them.
    """
    table = table or unique_name("views_bucketed")
    views = read_table(spark, root, "detail_page_views")
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    bucket_id = F.pmod(F.hash(F.col(bucket_col)), F.lit(buckets))
    (
        arrange_by_size(views, F.col(partition_col), bucket_id)
        .write.partitionBy(partition_col)
        .bucketBy(buckets, bucket_col)
        .option("path", new_run_dir(spark, table))
        .saveAsTable(table)
    )
    return spark.table(table).select("cust_id", "free_prd_id", "dt", "view_time")


def write_views_by_day(views: DataFrame, root: str) -> None:
    """Write page views in one ``dt=<day>`` folder per day; fails if ``root`` exists.

    A day is written by as many tasks, and so files, as its size needs.
    """
    arrange_by_size(views, F.col("dt")).write.partitionBy("dt").mode("errorifexists").parquet(root)


def write_partitioned_views(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write page views to ``dt=<day>`` folders and read the tree back with ``dt`` as text."""
    out_root = out_root or new_run_dir(spark, "views_by_day")
    write_views_by_day(read_table(spark, root, "detail_page_views"), out_root)
    return read_partitioned(spark, out_root, VIEW_SCHEMA).select("cust_id", "free_prd_id", "dt", "view_time")


def views_for_day(spark: SparkSession, views_root: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Page views logged on ``day``, read from a ``dt=<day>`` folder tree touching only that folder."""
    views = read_partitioned(spark, views_root, VIEW_SCHEMA)
    return views.where(day_equals("dt", day)).select("cust_id", "free_prd_id", "dt", "view_time")


def merged_schema_read(spark: SparkSession, batches_root: str) -> DataFrame:
    """Read ``batch=<n>`` folders of order files with different columns as one table."""
    merged = read_merged_schema(spark, batches_root)
    return merged.select(
        F.col("ord_id").cast("bigint"),
        F.col("cust_id").cast("bigint"),
        F.col("free_prd_id").cast("bigint"),
        F.col("batch").cast("int"),
    )
