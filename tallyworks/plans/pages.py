"""Which pages of the site matter most, by the links that visitors follow between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.session import new_run_dir
from tallyworks.sources import access_logs as logs
from tallyworks.sources.tables import read_table

SITE = "https://www.shop.example"


def followed_links(lines: DataFrame, site: str) -> DataFrame:
    """Each pair of ``source`` and ``target`` once; requests that no page of ``site`` led to have no source.

    Repeated lines change nothing here, so they are not looked for.
    """
    parsed = logs.parse_lines(logs.completed_lines(lines), ["request_uri", "http_referer"], strings=["http_referer"])
    referer = F.col("http_referer")
    source = F.when(referer.startswith(f"{site}/"), F.substr(referer, F.lit(len(site) + 1)))
    return parsed.where(F.col("reason").isNull()).select(source.alias("source"), F.col("request_uri").alias("target")).distinct()


def rank_by_links(pairs: DataFrame, work_dir: str, damping: float = 0.85, tolerance: float = 1e-12) -> DataFrame:
    """PageRank over pairs of ``source`` and ``target``: ``page``, ``links_in``, ``links_out``, ``importance``.

    A visitor follows one of a page's links with probability ``damping``, and else, or where
    there is none, goes on to any page. Importance is the share of time spent on a page.

    Each page starts with the amount 1, of which each step passes ``damping`` on along the
    links. What has arrived at a page over all steps is in proportion to its importance:
    jumps to any page, also from pages without links, only change the common factor. Steps
    end when the part still moving is below ``tolerance`` of the whole. Each one is written
    to ``work_dir``, so a lost executor costs no more than the step at hand.
    """
    spark = pairs.sparkSession
    is_link = F.coalesce(F.col("source") != F.col("target"), F.lit(False)).cast("long")
    ends = F.array(
        F.struct(F.col("target").alias("page"), is_link.alias("links_in"), F.lit(0).cast("long").alias("links_out")),
        F.struct(F.col("source").alias("page"), F.lit(0).cast("long").alias("links_in"), is_link.alias("links_out")),
    )
    pages = pairs.select(F.inline(ends)).where("page IS NOT NULL").groupBy("page").agg(
        F.sum("links_in").alias("links_in"), F.sum("links_out").alias("links_out")
    )
    steps, links = f"{work_dir}/steps", f"{work_dir}/links"
    pages.withColumn("amount", F.lit(1.0)).write.parquet(f"{steps}/step=0")
    linking = spark.read.parquet(f"{steps}/step=0").where("links_out > 0")
    weight = (F.lit(damping) / F.col("links_out")).alias("weight")
    pairs.where("source != target").join(linking.select(F.col("page").alias("source"), weight), "source").write.parquet(links)

    whole = moving = spark.read.parquet(f"{steps}/step=0").count()
    step = 0
    while moving > tolerance * whole:
        passed = spark.read.parquet(f"{steps}/step={step}").select(F.col("page").alias("source"), "amount")
        arrived = passed.join(spark.read.parquet(links), "source").groupBy(F.col("target").alias("page"))
        step += 1
        arrived.agg(F.sum(F.col("amount") * F.col("weight")).alias("amount")).write.parquet(f"{steps}/step={step}")
        moving = spark.read.parquet(f"{steps}/step={step}").agg(F.sum("amount")).first()[0] or 0.0
        whole += moving

    every_step = spark.read.schema("page string, links_in long, links_out long, amount double").parquet(steps)
    return every_step.groupBy("page").agg(
        F.sum("links_in").alias("links_in"), F.sum("links_out").alias("links_out"), (F.sum("amount") / F.lit(float(whole))).alias("importance")
    )


def page_importance(
    spark: SparkSession, root: str, site: str = SITE, damping: float = 0.85, work_dir: str | None = None
) -> DataFrame:
    """Every page of the site with its links from and to other pages, and its importance by :func:`rank_by_links`.

    A page links to another when a request for the other names it as the referer.
    """
    work_dir = work_dir or new_run_dir(spark, "page_importance")
    followed_links(read_table(spark, root, "access_lines"), site).write.parquet(f"{work_dir}/pairs")
    return rank_by_links(spark.read.parquet(f"{work_dir}/pairs"), work_dir, damping)


# DuckDB statement of page_importance with 40 steps: at most 0.2% of the whole can still move then, and nearly nothing where few pages have links.
PAGE_IMPORTANCE = """
WITH RECURSIVE usable AS (SELECT CASE WHEN json_valid(line) THEN line END AS line FROM access_lines WHERE file_name LIKE '%.log'),
pairs AS (
    SELECT DISTINCT line ->> '$.request_uri' AS target,
        CASE WHEN json_type(line -> '$.http_referer') = 'VARCHAR' AND starts_with(line ->> '$.http_referer', 'https://www.shop.example/')
            THEN substr(line ->> '$.http_referer', 25) END AS source
    FROM usable WHERE json_type(line) = 'OBJECT' AND json_type(line -> '$.request_uri') = 'VARCHAR'
),
links AS (SELECT source, target, count(*) OVER (PARTITION BY source) AS links_out FROM pairs WHERE source <> target),
pages AS (SELECT source AS page FROM pairs WHERE source IS NOT NULL UNION SELECT target FROM pairs),
moves AS (
    SELECT page, 1.0::DOUBLE AS amount, 0 AS step FROM pages
    UNION ALL
    SELECT target, sum(0.85 * amount / links_out), step + 1 FROM moves JOIN links ON source = page WHERE step < 40 GROUP BY target, step
),
totals AS (SELECT page, sum(amount) AS amount FROM moves GROUP BY page)
SELECT page, CAST((SELECT count(*) FROM links WHERE target = page) AS BIGINT) AS links_in,
    CAST((SELECT count(*) FROM links WHERE source = page) AS BIGINT) AS links_out,
    amount / (SELECT sum(amount) FROM totals) AS importance
FROM totals
"""
