"""Free-product interest scoring and the order, view and catalog jobs around it.

Inputs: ``free_orders`` (order, customer, product), ``order_details`` (status
records per order; 2 = completed), ``detail_page_views`` (customer, product,
logged day ``dt``) and ``product_status`` (catalog status; 1 = on sale).

A customer-product pair scores 5 when the customer has a completed order for the
product (at any time) and otherwise 2 when they viewed it on the scored day. The
plan tags each signal with its weight, unions the tagged pairs and keeps the
largest weight per pair, so every input is scanned once and the pairs are
de-duplicated in one aggregation (combined inside each task before the shuffle).
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyworks.functions.timefmt import day_to_date, run_time_text, utc_day_text
from tallyworks.session import new_run_dir, unique_name
from tallyworks.sinks import RunTable
from tallyworks.sources.tables import read_table

DEFAULT_DAY = "20240306"
COMPLETED = 2
ACTIVE = 1
ORDERED_SCORE = 5
VIEWED_SCORE = 2
# Constant tag carried in the ``other`` column of every score row.
OTHER_TAG = 912580553

PAIR = ["cust_id", "free_prd_id"]
SCORING_TABLES = ("free_orders", "order_details", "detail_page_views", "product_status")


# Building blocks ---------------------------------------------------------------------


def completed_orders(orders: DataFrame, details: DataFrame) -> DataFrame:
    """Orders with at least one completed status record (a semi join on ``ord_id``).

    The completed order ids are de-duplicated first (combined inside each task), so
    an order with very many status records is one row on the join's build side.
    """
    done = details.where(F.col("ord_status") == F.lit(COMPLETED)).select("ord_id").distinct()
    return orders.join(done, "ord_id", "left_semi")


def ordered_pairs_of(orders: DataFrame, details: DataFrame) -> DataFrame:
    """Distinct (customer, product) pairs with a completed order; NULLs group together."""
    return completed_orders(orders, details).select(*PAIR).distinct()


def viewed_pairs_of(views: DataFrame, day: str) -> DataFrame:
    """Distinct (customer, product) pairs viewed on logged day ``day``."""
    return views.where(F.col("dt") == F.lit(day)).select(*PAIR).distinct()


def score_candidates(orders: DataFrame, details: DataFrame, views: DataFrame, day: str) -> DataFrame:
    """Every candidate pair with its score (NULL for a NULL customer)."""
    ordered = completed_orders(orders, details).select(*PAIR, F.lit(ORDERED_SCORE).alias("w"))
    viewed = views.where(F.col("dt") == F.lit(day)).select(*PAIR, F.lit(VIEWED_SCORE).alias("w"))
    best = ordered.unionByName(viewed).groupBy(*PAIR).agg(F.max("w").alias("w"))
    return best.select(*PAIR, F.when(F.col("cust_id").isNotNull(), F.col("w")).cast("int").alias("score"))


def active_products(products: DataFrame) -> DataFrame:
    """One row per active status row of a product (a product listed active twice gives two)."""
    return products.where(F.col("status") == F.lit(ACTIVE)).select("free_prd_id")


def finish_scores(scored: DataFrame, products: DataFrame, stat_date, update_time: str) -> DataFrame:
    """Join scored pairs to active catalog rows and add the constant columns."""
    catalog = active_products(products)
    joined = scored.join(catalog, "free_prd_id", "inner")
    return joined.select(
        "cust_id",
        "free_prd_id",
        "score",
        F.lit(OTHER_TAG).cast("int").alias("other"),
        stat_date.alias("stat_date"),
        F.lit(update_time).alias("update_time"),
    )


def register_tables(spark: SparkSession, root: str, names: Sequence[str] = SCORING_TABLES) -> None:
    """Register the stored tables under their names in the session catalog."""
    for name in names:
        read_table(spark, root, name).createOrReplaceTempView(name)


# Jobs ------------------------------------------------------------------------------


def ordered_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Distinct customer and product pairs with a completed free-product order."""
    return ordered_pairs_of(read_table(spark, root, "free_orders"), read_table(spark, root, "order_details"))


def viewed_pairs_for_day(spark: SparkSession, root: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Distinct customer and product pairs with a detail-page view logged on ``day``."""
    return viewed_pairs_of(read_table(spark, root, "detail_page_views"), day)


def candidate_pairs(spark: SparkSession, root: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Distinct union of completed-order pairs and the day's viewed pairs."""
    scored = score_candidates(
        read_table(spark, root, "free_orders"),
        read_table(spark, root, "order_details"),
        read_table(spark, root, "detail_page_views"),
        day,
    )
    return scored.select(*PAIR)


def interest_scores(
    spark: SparkSession,
    root: str,
    day: str = DEFAULT_DAY,
    run_time: datetime | None = None,
) -> DataFrame:
    """Scores of one day, read from the four catalog tables.

    The day filter on the page views reaches the scan (and prunes partition folders
    when the table is partitioned by ``dt``). Columns: ``cust_id``, ``free_prd_id``,
    ``score``, ``other``, ``stat_date``, ``update_time``.
    """
    register_tables(spark, root)
    run_time = run_time or datetime.now(timezone.utc)
    scored = score_candidates(
        spark.table("free_orders"), spark.table("order_details"), spark.table("detail_page_views"), day
    )
    return finish_scores(scored, spark.table("product_status"), day_to_date(day), run_time_text(run_time))


def scores_for_days(
    orders: DataFrame,
    details: DataFrame,
    views: DataFrame,
    products: DataFrame,
    days: Sequence[str],
    run_time: datetime,
) -> DataFrame:
    """Scores of several days in one plan.

    Completed-order pairs hold on every day, so each is repeated once per day
    (``explode`` of the day list, no join); viewed pairs keep their own day.
    """
    days = list(days)
    day_list = F.array(*[F.lit(d) for d in days])
    ordered = completed_orders(orders, details).select(
        *PAIR, F.explode(day_list).alias("day"), F.lit(ORDERED_SCORE).alias("w")
    )
    viewed = views.where(F.col("dt").isin(days)).select(*PAIR, F.col("dt").alias("day"), F.lit(VIEWED_SCORE).alias("w"))
    best = ordered.unionByName(viewed).groupBy("day", *PAIR).agg(F.max("w").alias("w"))
    scored = best.select(
        "day", *PAIR, F.when(F.col("cust_id").isNotNull(), F.col("w")).cast("int").alias("score")
    )
    catalog = active_products(products)
    return scored.join(catalog, "free_prd_id", "inner").select(
        "cust_id",
        "free_prd_id",
        "score",
        F.lit(OTHER_TAG).cast("int").alias("other"),
        F.to_date("day", "yyyyMMdd").alias("stat_date"),
        F.lit(run_time_text(run_time)).alias("update_time"),
    )


def upsert_daily_scores(
    spark: SparkSession,
    root: str,
    table_dir: str,
    days: Sequence[str],
    run_time: datetime | None = None,
) -> None:
    """Replace the ``stat_date`` partitions of ``days`` in the score table; others stay untouched.

    The new partitions become visible together once all are written, so a failed
    run leaves every day as it was.
    """
    run_time = run_time or datetime.now(timezone.utc)
    scores = scores_for_days(
        read_table(spark, root, "free_orders"),
        read_table(spark, root, "order_details"),
        read_table(spark, root, "detail_page_views"),
        read_table(spark, root, "product_status"),
        days,
        run_time,
    )
    _score_table(table_dir).replace(scores, [datetime.strptime(day, "%Y%m%d").date() for day in days])


def _score_table(table_dir: str) -> RunTable:
    columns = "cust_id BIGINT, free_prd_id BIGINT, score INT, other INT, update_time STRING"
    return RunTable(table_dir, columns, "stat_date", "date")


def read_score_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The daily score table as stored."""
    return _score_table(table_dir).read(spark).select("cust_id", "free_prd_id", "score", "other", "stat_date", "update_time")


def interest_scores_daily_upsert(
    spark: SparkSession,
    root: str,
    days: Sequence[str] | None = None,
    reruns: Sequence[str] | None = None,
    table_dir: str | None = None,
) -> DataFrame:
    """Maintain the daily score table: score ``days``, then rescore ``reruns``; return the table.

    By default every logged page-view day is scored, and then the first and last
    day are scored again by a later run, which replaces just those partitions.
    """
    table_dir = table_dir or new_run_dir(spark, "interest_scores")
    if days is None:
        views = read_table(spark, root, "detail_page_views")
        days = sorted(r[0] for r in views.select("dt").distinct().collect())
    upsert_daily_scores(spark, root, table_dir, days)
    if reruns is None:
        reruns = [days[-1], days[0]] if days else []
    if reruns:
        upsert_daily_scores(spark, root, table_dir, reruns)
    return read_score_table(spark, table_dir)


# Current order status ------------------------------------------------------------------

def latest_status(records: DataFrame) -> DataFrame:
    """Newest non-NULL status per order; at equal times the larger status wins.

    ``max`` over (updated_at, ord_status) is associative, commutative and
    idempotent, so merging batches in any order, or twice, gives the same table.
    """
    rows = records.where(F.col("ord_status").isNotNull())
    best = rows.groupBy("ord_id").agg(F.max(F.struct("updated_at", "ord_status")).alias("m"))
    return best.select("ord_id", F.col("m.ord_status").alias("ord_status"), F.col("m.updated_at").alias("updated_at"))


def _status_parts(table_dir: str) -> RunTable:
    return RunTable(table_dir, "ord_id BIGINT, ord_status INT, updated_at TIMESTAMP", "part")


def merge_status_batch(spark: SparkSession, table_dir: str, batch: DataFrame, most_parts: int = 16) -> None:
    """Upsert a batch of status records into the current-status table at ``table_dir``.

    The batch is stored as a part of its own, with one row per order, so it writes no more
    than its own size. Reading takes each order's newest row over all parts. When there
    are more than ``most_parts``, they are merged into one. Each step takes effect at once
    or not at all, so a run that is lost at any point changes nothing.
    """
    table, part = _status_parts(table_dir), unique_name("part")
    table.replace(latest_status(batch).withColumn("part", F.lit(part)), [part])
    # A part is written once, and named a second time by the run that merges it into another.
    parts = [row["part"] for row in table.runs(spark).groupBy("part").count().where("count = 1").collect()]
    if len(parts) > most_parts:
        merge_status_parts(spark, table_dir, parts)


def merge_status_parts(spark: SparkSession, table_dir: str, parts: Sequence[str]) -> None:
    """Replace ``parts`` of the current-status table by one with the newest row of each order."""
    table, part = _status_parts(table_dir), unique_name("part")
    merged = latest_status(table.read(spark).where(F.col("part").isin(list(parts))))
    table.replace(merged.withColumn("part", F.lit(part)), [part, *parts])


def read_status_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current-status table: ``ord_id``, ``ord_status``, ``updated_at``."""
    return latest_status(_status_parts(table_dir).read(spark))


def merge_order_status(
    spark: SparkSession, root: str, table_dir: str | None = None, batch_days: int = 7
) -> DataFrame:
    """Merge the status records into a current-status table in periods of ``batch_days``.

    Each batch holds the records whose ``updated_at`` falls in one period of
    ``batch_days`` UTC days; batches are merged newest first (order does not
    matter) and the newest batch is then merged again, which changes nothing.
    """
    table_dir = table_dir or new_run_dir(spark, "order_status")
    seconds = 86400 * batch_days
    details = read_table(spark, root, "order_details")
    found = details.select(F.floor(F.unix_seconds("updated_at") / F.lit(seconds))).distinct().collect()
    periods = sorted((r[0] for r in found if r[0] is not None), reverse=True)
    for p in [*periods, *periods[:1]]:
        # A range of the stored column, which the scan can use to skip row groups.
        start, end = (F.timestamp_seconds(F.lit(n * seconds)) for n in (p, p + 1))
        merge_status_batch(spark, table_dir, details.where((F.col("updated_at") >= start) & (F.col("updated_at") < end)))
    return read_status_table(spark, table_dir) if periods else latest_status(details)


def status_changes(records: DataFrame) -> DataFrame:
    """Each moment at which an order's current status becomes another one: ``ord_id``, ``old_status``, ``new_status``, ``updated_at``.

    Of several records of one moment the larger status counts, so repeats and the
    order of arrival do not matter. An order's first status is no change.
    """
    known = records.where("ord_status IS NOT NULL AND updated_at IS NOT NULL")
    moments = known.groupBy("ord_id", "updated_at").agg(F.max("ord_status").alias("new_status"))
    before = F.lag("new_status").over(Window.partitionBy("ord_id").orderBy("updated_at"))
    return moments.withColumn("old_status", before).where("old_status != new_status")


def status_changes_per_day(spark: SparkSession, root: str, table_dir: str | None = None) -> DataFrame:
    """Orders per UTC day whose current status changed, by old and new status.

    Takes the records of the shop and of after-sales together, and merges both into
    the current-status table at ``table_dir``, by default a new one. Merging them
    again changes neither the table nor this report.
    """
    table_dir = table_dir or new_run_dir(spark, "order_status")
    columns = ["ord_id", "ord_status", "updated_at"]
    tables = [read_table(spark, root, name).select(*columns) for name in ("order_details", "later_order_status")]
    for batch in tables:
        merge_status_batch(spark, table_dir, batch)
    day = F.date_from_unix_date(F.floor(F.unix_seconds("updated_at") / 86400).cast("int")).alias("day")
    changes = status_changes(tables[0].unionByName(tables[1])).select(day, "old_status", "new_status", "ord_id").distinct()
    return changes.groupBy("day", "old_status", "new_status").agg(F.count(F.lit(1)).alias("orders"))


# Catalog and view reports -------------------------------------------------------------


def late_page_views(spark: SparkSession, root: str) -> DataFrame:
    """Per logged day: page views, and those viewed on an earlier UTC day."""
    views = read_table(spark, root, "detail_page_views")
    late = utc_day_text(F.col("view_time")) < F.col("dt")
    return views.groupBy("dt").agg(F.count(F.lit(1)).alias("views"), F.count_if(late).alias("late"))


def product_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per product: distinct viewers, distinct buyers (completed orders) and customers who did both.

    Tagged (product, customer) rows from both sources are reduced per pair and
    then per product: two aggregations and no join.
    """
    views = read_table(spark, root, "detail_page_views").select(
        *PAIR[::-1], F.lit(1).alias("viewed"), F.lit(0).alias("bought")
    )
    bought = completed_orders(read_table(spark, root, "free_orders"), read_table(spark, root, "order_details")).select(
        *PAIR[::-1], F.lit(0).alias("viewed"), F.lit(1).alias("bought")
    )
    known = F.col("cust_id").isNotNull() & F.col("free_prd_id").isNotNull()
    per_pair = (
        views.unionByName(bought)
        .where(known)
        .groupBy("free_prd_id", "cust_id")
        .agg(F.max("viewed").alias("viewed"), F.max("bought").alias("bought"))
    )
    return per_pair.groupBy("free_prd_id").agg(
        F.sum("viewed").cast("bigint").alias("viewers"),
        F.sum("bought").cast("bigint").alias("buyers"),
        F.sum(F.col("viewed") * F.col("bought")).cast("bigint").alias("both"),
    )


def product_status_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Products listed more than once in the status table, with their active rows and distinct statuses."""
    status = read_table(spark, root, "product_status")
    per_product = status.groupBy("free_prd_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("status") == F.lit(ACTIVE)).alias("active_rows"),
        F.count_distinct("status").alias("statuses"),
    )
    return per_product.where(F.col("rows") > 1)


# Data quality --------------------------------------------------------------------------


def orders_without_status(spark: SparkSession, root: str) -> DataFrame:
    """Free-product orders that have no status record at all (one row per order)."""
    orders = read_table(spark, root, "free_orders").dropDuplicates(["ord_id"])
    details = read_table(spark, root, "order_details").select("ord_id").distinct()
    return orders.join(details, "ord_id", "left_anti").select("ord_id", "cust_id", "free_prd_id", "ord_time")


def orphan_status_records(spark: SparkSession, root: str) -> DataFrame:
    """Status records naming an order that the order table lacks (every such record)."""
    details = read_table(spark, root, "order_details")
    orders = read_table(spark, root, "free_orders").select("ord_id").distinct()
    return details.join(orders, "ord_id", "left_anti").select("ord_id", "ord_status", "updated_at")


def orders_for_unlisted_products(spark: SparkSession, root: str) -> DataFrame:
    """Products ordered but absent from the status catalog, with their number of distinct orders."""
    orders = read_table(spark, root, "free_orders").where(F.col("free_prd_id").isNotNull())
    catalog = read_table(spark, root, "product_status").select("free_prd_id").distinct()
    unlisted = orders.join(catalog, "free_prd_id", "left_anti")
    return unlisted.groupBy("free_prd_id").agg(F.count_distinct("ord_id").alias("orders"))
