"""Approximate aggregates with bounded memory per group.

Distinct counts use Apache DataSketches HLL sketches (``hll_sketch_agg``). A
sketch holds an exact list of hashes while a group is small and switches to a
fixed-size register array when it grows, so memory per group stays bounded and
partial sketches merge across tasks before the shuffle. Heavy hitters use a
frequent-items sketch (``approx_top_k``) the same way.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# log2 of the HLL register count. 14 gives about 0.8% relative standard error,
# 16 about 0.4%.
LG_K_GROUPED = 14
LG_K_GLOBAL = 16


def approx_distinct(col: Column, lg_k: int = LG_K_GROUPED) -> Column:
    """Estimated number of distinct non-NULL values (0 when there are none).

    The sketch skips empty text, so every value gets a character in front.
    """
    marked = F.concat(F.lit("="), col.cast("string"))
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(marked, lg_k)), F.lit(0)).cast("bigint")


def approx_quantiles(col: Column, probabilities: list[float], accuracy: int = 10000) -> Column:
    """Approximate quantiles, each an actual value of the group (rank error about n/accuracy)."""
    return F.percentile_approx(col, probabilities, accuracy)


# Items a frequent-items sketch tracks; its count error is at most about
# 3.5 / SKETCH_ITEMS of the rows (about 0.005% here).
SKETCH_ITEMS = 65536
FREQUENT_ITEMS_ERROR = 3.5 / SKETCH_ITEMS


def heavy_hitters(df: DataFrame, col: str, share: float, estimate: str = "total_est") -> DataFrame:
    """Every value of ``col`` holding at least ``share`` of the rows, with its estimated count.

    One aggregation computes the row count and a mergeable frequent-items sketch
    (``approx_top_k``): each task sends one bounded sketch, whatever the number
    of distinct values. With count error e (at most FREQUENT_ITEMS_ERROR of the
    rows), values whose estimate reaches ``share - e`` are reported, so every value
    at ``share`` is kept and none below ``share - 2e`` appears.
    """
    slack = FREQUENT_ITEMS_ERROR
    if share <= 3 * slack:
        raise ValueError(f"a sketch of {SKETCH_ITEMS} items cannot tell which values hold a share of {share}")
    k = math.ceil(1.0 / (share - 2 * slack)) + 1
    summary = df.agg(
        F.count(F.lit(1)).alias("_n"),
        F.call_function("approx_top_k", F.col(col), F.lit(k), F.lit(SKETCH_ITEMS)).alias("_top"),
    )
    items = summary.select("_n", F.explode("_top").alias("_t"))
    threshold = (F.lit(share) - F.lit(slack)) * F.col("_n")
    return items.where(F.col("_t.count") >= threshold).select(
        F.col("_t.item").alias(col), F.col("_t.count").cast("bigint").alias(estimate)
    )
