"""What customers do over time: pages viewed on several days, returns by day of first view, and views before an order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyworks.plans.scoring import PAIR, ordered_pairs_of
from tallyworks.sources.tables import read_table

SECONDS_PER_DAY = 86_400


def utc_date(instant: Column) -> Column:
    """The UTC day of an instant, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / F.lit(SECONDS_PER_DAY)).cast("int"))


def viewers_without_orders(spark: SparkSession, root: str, min_days: int = 2) -> DataFrame:
    """Customers who viewed a product on at least ``min_days`` days but never completed an order for it.

    One row per customer and product, with the number of days and the first and
    last view: a list of whom to remind of what.
    """
    views = read_table(spark, root, "detail_page_views").where("cust_id IS NOT NULL AND free_prd_id IS NOT NULL")
    # One row per pair and day first, so a page viewed very often is combined inside each task.
    daily = views.groupBy(*PAIR, utc_date(F.col("view_time")).alias("day")).agg(
        F.min("view_time").alias("first_view"), F.max("view_time").alias("last_view")
    )
    pairs = daily.groupBy(*PAIR).agg(
        F.count("day").alias("view_days"),
        F.min("first_view").alias("first_view"),
        F.max("last_view").alias("last_view"),
    )
    ordered = ordered_pairs_of(read_table(spark, root, "free_orders"), read_table(spark, root, "order_details"))
    return pairs.where(F.col("view_days") >= min_days).join(ordered, PAIR, "left_anti")


def customer_retention(spark: SparkSession, root: str) -> DataFrame:
    """Of the customers who first viewed a product on a day, how many viewed one on each later day.

    Has a row for every day from ``first_day`` to the latest view, also where nobody returned.
    """
    views = read_table(spark, root, "detail_page_views").where("cust_id IS NOT NULL AND view_time IS NOT NULL")
    # A customer's days are at most those of the calendar, however many views there are.
    days = views.groupBy("cust_id").agg(F.collect_set(utc_date(F.col("view_time"))).alias("days"))
    returns = days.select(F.array_min("days").alias("first_day"), F.explode("days").alias("return_day"))
    counted = returns.groupBy("first_day", "return_day").agg(F.count(F.lit(1)).alias("returned"))
    latest = counted.agg(F.max("return_day")).scalar()
    first_days = counted.where("first_day = return_day").select("first_day", F.col("returned").alias("customers"))
    grid = first_days.select("*", F.explode(F.sequence("first_day", latest)).alias("return_day"))
    return grid.join(counted, ["first_day", "return_day"], "left").select(
        "first_day",
        F.date_diff("return_day", "first_day").alias("days_later"),
        "return_day",
        "customers",
        F.coalesce("returned", F.lit(0)).cast("bigint").alias("returned"),
    )


def views_leading_to_orders(spark: SparkSession, root: str) -> DataFrame:
    """For each order, how often the customer looked at the product before ordering it, and when first and last.

    A view leads to the next order that the customer places for the product, at the same
    moment or later; of several orders placed at once, to the one with the smallest
    ``ord_id``. Views of one moment count once. An order without views has 0 and no times.

    Every customer and product is searched day by day, so a pair with very many views is
    spread over tasks. Views after a day's last order go on to the next day that has one.
    """
    orders = read_table(spark, root, "free_orders").select("ord_id", *PAIR, "ord_time")
    views = read_table(spark, root, "detail_page_views")
    moments = orders.select(*PAIR, F.col("ord_time").alias("at"), "ord_id", F.lit(False).alias("viewed")).unionByName(
        views.select(*PAIR, F.col("view_time").alias("at"), F.lit(None).cast("bigint").alias("ord_id"), F.lit(True).alias("viewed"))
    )
    moments = moments.where("cust_id IS NOT NULL AND free_prd_id IS NOT NULL AND at IS NOT NULL")
    moments = moments.groupBy(*PAIR, "at").agg(F.min("ord_id").alias("ord_id"), F.max("viewed").alias("viewed"))

    order = F.when(F.col("ord_id").isNotNull(), F.struct("at", "ord_id"))
    from_now_on = Window.partitionBy(*PAIR, "day").orderBy(F.desc("at"))
    placed = moments.withColumn("day", utc_date(F.col("at"))).withColumn("next_order", F.min(order).over(from_now_on))
    seen = F.when(F.col("viewed"), F.col("at"))
    parts = placed.groupBy(*PAIR, "day", "next_order").agg(
        F.count(seen).alias("views"), F.min(seen).alias("first_view"), F.max(seen).alias("last_view")
    )
    # A day has one row here, however many orders and views it holds.
    rest = [F.max(F.when(F.col("next_order").isNull(), F.col(name))).alias(name) for name in ("views", "first_view", "last_view")]
    days = parts.groupBy(*PAIR, "day").agg(F.min("next_order").alias("next_order"), *rest)
    later_days = Window.partitionBy(*PAIR).orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    carried = days.withColumn("next_order", F.min("next_order").over(later_days))
    led = parts.unionByName(carried).where("next_order IS NOT NULL").select("next_order.ord_id", "views", "first_view", "last_view")

    all_orders = orders.select("ord_id", F.struct(*PAIR, "ord_time").alias("order"))
    return (
        all_orders.unionByName(led, allowMissingColumns=True)
        .groupBy("ord_id")
        .agg(
            F.max("order").alias("order"),
            F.coalesce(F.sum("views"), F.lit(0)).alias("views"),
            F.min("first_view").alias("first_view"),
            F.max("last_view").alias("last_view"),
        )
        .select("ord_id", "order.*", "views", "first_view", "last_view")
    )
