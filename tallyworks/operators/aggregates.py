"""Aggregates: means, scaled hit rates and user-defined mergeable aggregates.

A user-defined aggregate is a buffer with four functions, like a typed
``Aggregator``: ``zero`` (empty buffer), ``reduce`` (fold a batch of input rows
into a buffer), ``merge`` (combine two buffers) and ``finish`` (buffer to
result). It runs in two phases so that raw rows never cross the network:
``mapInPandas`` folds every input partition into one buffer row, then the
buffers (one per partition) are merged, first in groups keyed by a hash of the
partition so that no single task sees them all, then once more into the result.
The result does not depend on how the input is split, provided ``merge`` is
associative and commutative.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.session import ship_code_by_value


def average(col: Column) -> Column:
    """Mean of the non-NULL values as a double; NULL when there are none."""
    return F.avg(col).cast("double")


def hit_rate(predicate: Column, scale: float = 1.0) -> Column:
    """``scale`` times the share of rows where ``predicate`` holds; NULL for no rows."""
    return (F.lit(scale) * F.try_divide(F.count_if(predicate), F.count(F.lit(1)))).cast("double")


@dataclass(frozen=True)
class MergeableAggregate:
    """A user-defined aggregate with a mergeable buffer.

    ``buffer_schema`` is a DDL string of the buffer columns; ``reduce`` takes a
    buffer (dict) and a pandas DataFrame of input rows; ``merge`` takes two
    buffers; ``finish`` turns a buffer into a dict matching ``result_schema``.
    """

    buffer_schema: str
    result_schema: str
    zero: Callable[[], dict]
    reduce: Callable[[dict, pd.DataFrame], dict]
    merge: Callable[[dict, dict], dict]
    finish: Callable[[dict], dict]


def run_aggregate(df: DataFrame, agg: MergeableAggregate, fan_in: int = 64) -> DataFrame:
    """Apply ``agg`` to all rows of ``df``; one result row."""
    ship_code_by_value()
    zero, reduce_, merge, finish = agg.zero, agg.reduce, agg.merge, agg.finish
    buffer_cols = [part.strip().split()[0] for part in agg.buffer_schema.split(",")]

    def fold_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buffer = zero()
        for batch in batches:
            buffer = reduce_(buffer, batch)
        yield pd.DataFrame([buffer], columns=buffer_cols)

    def merge_buffers(frame: pd.DataFrame) -> pd.DataFrame:
        buffer = zero()
        for row in frame[buffer_cols].to_dict("records"):
            buffer = merge(buffer, row)
        return pd.DataFrame([buffer], columns=buffer_cols)

    def merge_and_finish(frame: pd.DataFrame) -> pd.DataFrame:
        buffer = zero()
        for row in frame[buffer_cols].to_dict("records"):
            buffer = merge(buffer, row)
        return pd.DataFrame([finish(buffer)])

    # One empty buffer joins the partial buffers, so an input without partitions
    # still yields exactly one result row.
    empty = df.sparkSession.createDataFrame([tuple(zero()[c] for c in buffer_cols)], agg.buffer_schema)
    partials = df.mapInPandas(fold_partition, agg.buffer_schema).unionByName(empty)
    grouped = partials.withColumn("_slot", F.spark_partition_id() % F.lit(fan_in))
    merged = grouped.groupBy("_slot").applyInPandas(lambda f: merge_buffers(f), agg.buffer_schema)
    return merged.groupBy().applyInPandas(merge_and_finish, agg.result_schema)


def _sum_count_zero() -> dict:
    return {"total": 0, "count": 0}


def _sum_count_reduce(buffer: dict, batch: pd.DataFrame) -> dict:
    values = batch.iloc[:, 0].dropna()
    return {"total": int(buffer["total"]) + int(values.astype("int64").sum()), "count": int(buffer["count"]) + len(values)}


def _sum_count_merge(a: dict, b: dict) -> dict:
    return {"total": int(a["total"]) + int(b["total"]), "count": int(a["count"]) + int(b["count"])}


def _mean_finish(buffer: dict) -> dict:
    count = int(buffer["count"])
    return {"average_salary": (int(buffer["total"]) / count) if count else None}


# Mean of one whole-number column, kept as an exact integer sum and a count.
AVERAGE_OF_LONGS = MergeableAggregate(
    buffer_schema="total long, count long",
    result_schema="average_salary double",
    zero=_sum_count_zero,
    reduce=_sum_count_reduce,
    merge=_sum_count_merge,
    finish=_mean_finish,
)
