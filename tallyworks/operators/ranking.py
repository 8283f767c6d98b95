"""Counting and top-k rankings.

A ranking counts rows per key with a partial (map-side) and a final hash
aggregate, then keeps the k best rows with ``orderBy(...).limit(k)``, which Spark
plans as ``TakeOrderedAndProject``: every task keeps only its k best rows, so the
final merge sees at most k rows per partition however large the input is. Ties
are broken by the key, ascending by code point, so the cut at k is deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_by(df: DataFrame, keys: Sequence[str], total: str = "total") -> DataFrame:
    """Rows per key combination; NULL keys form their own group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(total))


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``."""
    return df.orderBy(*order).limit(k)


def top_k_frequent(df: DataFrame, key: str, k: int, total: str = "total") -> DataFrame:
    """The ``k`` most frequent values of ``key``: ``total`` descending, then key ascending, NULL last."""
    counts = count_by(df, [key], total)
    return top_k(counts, [F.col(total).desc(), F.col(key).asc_nulls_last()], k).select(total, key)


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of every group in ``order``, numbered 1 to k.

    The ``row_number() <= k`` filter lets Spark insert a per-task group limit
    before the shuffle, so a very large group sends at most k rows per task.
    """
    window = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(window)).where(F.col(rank) <= k)


def ranked_json(df: DataFrame, sort_keys: Sequence[Column], members: Sequence[str], name: str) -> DataFrame:
    """One row holding the rows of a small ranking as a JSON array, in rank order.

    ``sort_keys`` are ascending expressions that reproduce the rank order; the rows
    are sorted inside the array, so the order does not depend on how the rows were
    collected. Use on rankings already cut to k rows.
    """
    keyed = df.select(F.struct(*[key.alias(f"_k{i}") for i, key in enumerate(sort_keys)], *members).alias("_r"))
    ordered = F.sort_array(F.collect_list("_r"))
    as_members = F.transform(ordered, lambda r: F.struct(*[r[m].alias(m) for m in members]))
    return keyed.agg(F.to_json(as_members).alias(name))
