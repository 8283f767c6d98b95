"""Applying callers' own Python functions, vectorised with Arrow.

Built-in column expressions are preferred everywhere in the library; these
helpers are for logic only the caller has. Functions receive pandas Series or
DataFrames of a whole Arrow batch, never one row at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.aggregates import MergeableAggregate
from tallyworks.session import ship_code_by_value, unique_name

# Merges two equally long tables of values row by row.
Merge = Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]


def map_values(fn: Callable[[pd.Series], pd.Series], return_type: str) -> Callable[..., Column]:
    """A column function applying ``fn`` to batches of values (a scalar pandas UDF)."""

    ship_code_by_value()

    @F.pandas_udf(return_type)
    def apply(values: pd.Series) -> pd.Series:
        return fn(values)

    return apply


def map_records(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Turn every batch of rows into rows of ``schema`` with ``fn`` (one record in, one out)."""

    ship_code_by_value()

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield fn(batch)

    return df.mapInPandas(apply, schema)


def filter_rows(df: DataFrame, predicate: Callable[[pd.Series], pd.Series], column: str) -> DataFrame:
    """Keep the rows for which ``predicate`` returns True on ``column``."""
    keep = map_values(lambda s: predicate(s).fillna(False).astype(bool), "boolean")
    return df.where(keep(F.col(column)))


def reduce_by_key(df: DataFrame, keys: Sequence[str], agg: MergeableAggregate) -> DataFrame:
    """Apply a mergeable aggregate per key.

    Each task folds its rows into one buffer per key (``mapInPandas``); only those
    buffers are shuffled, and each key's buffers (at most one per input
    partition, however hot the key) are merged and finished in one group.
    """
    ship_code_by_value()
    keys = list(keys)
    buffer_cols = [part.strip().split()[0] for part in agg.buffer_schema.split(",")]
    key_fields = [f for f in df.schema.fields if f.name in keys]
    key_ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in key_fields)
    partial_schema = f"{key_ddl}, {agg.buffer_schema}"
    result_schema = f"{key_ddl}, {agg.result_schema}"
    zero, reduce_, merge, finish = agg.zero, agg.reduce, agg.merge, agg.finish
    value_cols = [c for c in df.columns if c not in keys]

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buffers: dict[tuple, dict] = {}
        for batch in batches:
            for key, group in batch.groupby(keys, dropna=False, sort=False):
                key = key if isinstance(key, tuple) else (key,)
                # pandas reports a NULL key as NaN; keep it NULL.
                key = tuple(None if pd.isna(v) else v for v in key)
                buffers[key] = reduce_(buffers.get(key, zero()), group[value_cols])
        if buffers:
            rows = [dict(zip(keys, key), **buf) for key, buf in buffers.items()]
            yield pd.DataFrame(rows, columns=keys + buffer_cols)

    def merge_group(frame: pd.DataFrame) -> pd.DataFrame:
        buffer = zero()
        for row in frame[buffer_cols].to_dict("records"):
            buffer = merge(buffer, row)
        out = {k: frame[k].iloc[0] for k in keys}
        out.update(finish(buffer))
        return pd.DataFrame([out])

    partials = df.mapInPandas(fold, partial_schema)
    return partials.groupBy(*keys).applyInPandas(merge_group, result_schema)


def merge_equal_keys(pairs: pd.DataFrame, keys: Sequence[str], merge: Merge) -> pd.DataFrame:
    """One row per key of ``pairs``: neighbours are merged two by two, all keys at once, until none has two."""
    values = [c for c in pairs.columns if c not in keys]
    group = pairs.groupby(list(keys), dropna=False, sort=False).ngroup().to_numpy()
    order = np.argsort(group, kind="stable")
    group, pairs = group[order], pairs.iloc[order]
    while len(group) > 1 and (group[1:] == group[:-1]).any():
        first = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
        rank = np.arange(len(group)) - np.repeat(first, np.diff([*first, len(group)]))
        right = np.flatnonzero(rank % 2 == 1)
        left, alone = right - 1, np.setdiff1d(np.flatnonzero(rank % 2 == 0), right - 1)
        merged = merge(*(pairs[values].iloc[side].reset_index(drop=True) for side in (left, right)))
        merged = pd.concat([pairs[list(keys)].iloc[left].reset_index(drop=True), merged], axis=1)
        order = np.argsort(np.concatenate([left, alone]))
        pairs = pd.concat([merged, pairs.iloc[alone]], ignore_index=True).iloc[order]
        group = np.concatenate([group[left], group[alone]])[order]
    return pairs

def merge_by_key(
    df: DataFrame,
    accept: Callable[[pd.DataFrame], pd.Series],
    key_and_value: Callable[[pd.DataFrame], pd.DataFrame],
    merge: Merge,
    schema: str,
    keys: Sequence[str],
    fan_in: int = 32,
    held_keys: int = 100_000,
) -> DataFrame:
    """Filter rows, turn each into a key and a value, and merge the values of equal keys, by a caller's functions.

    ``accept`` says which rows of a batch to take, ``key_and_value`` gives the columns of
    ``schema`` for each of them, of which ``keys`` form the key, and ``merge`` takes two
    equally long tables of values and merges them row by row. It must not matter in which
    order and grouping values are merged. Returns one row per key; NULL is a key like any other.

    Tasks merge what they read before anything is sent, and pass on what they hold once it
    exceeds ``held_keys`` keys. The values of a key are then merged in up to ``fan_in``
    tasks, and their results in one, so a key that every task has met stays small.
    """
    ship_code_by_value()
    keys = list(keys)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            pairs = key_and_value(batch[accept(batch).fillna(False).astype(bool)].reset_index(drop=True))
            held = merge_equal_keys(pairs if held is None else pd.concat([held, pairs]), keys, merge)
            if len(held) > held_keys:
                yield held
                held = None
        if held is not None:
            yield held

    def merge_sorted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            merged = merge_equal_keys(batch if held is None else pd.concat([held, batch]), keys, merge)
            # Rows come sorted by key, so only the last key can go on in the next batch.
            yield merged.iloc[:-1]
            held = merged.iloc[-1:]
        if held is not None:
            yield held

    slot = unique_name("slot")
    partial = df.mapInPandas(read, schema).withColumn(slot, F.spark_partition_id() % fan_in)
    partial = partial.repartition(*keys, slot).drop(slot).sortWithinPartitions(*keys).mapInPandas(merge_sorted, schema)
    return partial.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(merge_sorted, schema)


def generate_rows(df: DataFrame, generator: Callable[..., Iterable[tuple]], schema: str, columns: Sequence[str]) -> DataFrame:
    """Turn each row into any number of rows with a caller's generator, run as a table function.

    ``generator`` gets the values of ``columns`` and yields tuples of ``schema``. Each of
    them is returned with all columns of the row it came from.
    """
    ship_code_by_value()

    class Rows:
        def eval(self, *values):
            yield from generator(*values)

    table = F.udtf(Rows, returnType=schema, useArrow=True)
    return df.lateralJoin(table(*[F.col(column).outer() for column in columns]))
