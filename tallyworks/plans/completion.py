"""How long orders take, from order and status tables that are stored to be joined by order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyworks.plans.layouts import write_bucketed
from tallyworks.plans.scoring import COMPLETED
from tallyworks.session import new_run_dir, unique_name
from tallyworks.sources.tables import read_table

BUCKETS = 42
HOUR_MICROS = 3_600_000_000


def store_by_order(spark: SparkSession, root: str, buckets: int = BUCKETS) -> tuple[str, str]:
    """Store orders and all their status records as two catalog tables in equal buckets by ``ord_id``; returns their names."""
    orders, records = unique_name("orders_by_order"), unique_name("status_by_order")
    write_bucketed(read_table(spark, root, "free_orders"), orders, new_run_dir(spark, orders), buckets, "ord_id", "ord_id")
    both = read_table(spark, root, "order_details").unionByName(read_table(spark, root, "later_order_status"))
    write_bucketed(both, records, new_run_dir(spark, records), buckets, "ord_id", "ord_id")
    return orders, records


def completion_of_orders(spark: SparkSession, orders: str, records: str) -> DataFrame:
    """``free_prd_id`` of each order and the ``micros`` until it was first completed, NULL if it was not.

    Both tables are in the same buckets, so a task joins a pair of them without a shuffle.
    """
    order = F.struct("free_prd_id", "ord_time")
    each = spark.table(orders).groupBy("ord_id").agg(F.min(order).alias("order"))
    done = spark.table(records).where(F.col("ord_status") == COMPLETED).groupBy("ord_id").agg(F.min("updated_at").alias("done_at"))
    micros = F.unix_micros("done_at") - F.unix_micros("order.ord_time")
    return each.join(done, "ord_id", "left").select("order.free_prd_id", micros.alias("micros"))


def exact_percentiles(rows: DataFrame, key: str, value: str, shares: dict[str, float], width: int) -> DataFrame:
    """Per ``key``, the smallest ``value`` that at least a share of the values do not exceed, for each of ``shares``.

    Values are first counted in ranges of ``width``. The counts tell which range holds the
    wanted value and which place it has there, so only the rows of these ranges are put in
    order, each range in a task of its own. NULL is a key like any other.
    """
    known = rows.where(F.col(value).isNotNull()).select(F.struct(key).alias("key"), value, F.floor(F.col(value) / width).alias("part"))
    counts = known.groupBy("key", "part").agg(F.count(F.lit(1)).alias("rows"))
    upto = Window.partitionBy("key").orderBy("part")
    counts = counts.withColumn("upto", F.sum("rows").over(upto)).withColumn("all", F.sum("rows").over(Window.partitionBy("key")))
    wanted = F.explode(F.array(*[F.struct(F.lit(name).alias("name"), F.ceil(F.col("all") * share).alias("place")) for name, share in shares.items()]))
    places = counts.withColumn("wanted", wanted).select("key", "part", "upto", "rows", "wanted.*")
    places = places.where((F.col("place") <= F.col("upto")) & (F.col("place") > F.col("upto") - F.col("rows")))
    places = places.groupBy("key", "part").agg(F.collect_list(F.struct("name", (F.col("place") - F.col("upto") + F.col("rows")).alias("place"))).alias("places"))
    ordered = known.join(places, ["key", "part"]).withColumn("at", F.row_number().over(Window.partitionBy("key", "part").orderBy(value)))
    found = ordered.select("key", value, "at", F.inline("places")).where("at = place")
    return found.groupBy("key").agg(*[F.max(F.when(F.col("name") == name, F.col(value))).alias(name) for name in shares])


def order_completion_times(spark: SparkSession, root: str) -> DataFrame:
    """Per free product: ``orders``, how many are ``completed``, and the median and 90th percentile of the seconds it took."""
    times = completion_of_orders(spark, *store_by_order(spark, root))
    counts = times.groupBy("free_prd_id").agg(F.count(F.lit(1)).alias("orders"), F.count("micros").alias("completed"))
    percentiles = exact_percentiles(times, "free_prd_id", "micros", {"median": 0.5, "p90": 0.9}, HOUR_MICROS)
    joined = counts.join(percentiles, counts["free_prd_id"].eqNullSafe(percentiles["key.free_prd_id"]), "left")
    seconds = [(F.col(name) / 1e6).alias(f"{name}_seconds") for name in ("median", "p90")]
    return joined.select("free_prd_id", "orders", "completed", *seconds)


COMPLETION_TIMES = """
WITH orders AS (SELECT ord_id, any_value(free_prd_id) AS free_prd_id, any_value(ord_time) AS ord_time FROM free_orders GROUP BY ord_id),
done AS (
    SELECT ord_id, min(updated_at) AS done_at FROM (FROM order_details UNION ALL BY NAME FROM later_order_status)
    WHERE ord_status = 2 GROUP BY ord_id
),
times AS (SELECT free_prd_id, epoch_us(done_at) - epoch_us(ord_time) AS micros FROM orders LEFT JOIN done USING (ord_id))
SELECT free_prd_id, count(*) AS orders, count(micros) AS completed,
    quantile_disc(micros, 0.5) / 1e6 AS median_seconds, quantile_disc(micros, 0.9) / 1e6 AS p90_seconds
FROM times GROUP BY free_prd_id
"""
