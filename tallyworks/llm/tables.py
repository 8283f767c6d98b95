"""What the corpus jobs share: reading their columns, hash folds, and results kept in the shared folder."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.session import new_run_dir, ship_code_by_value
from tallyworks.sources.tables import read_table


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ``documents`` table under ``root``."""
    return read_table(spark, root, "documents")


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document, from 0 to ``folds - 1``: the CRC-32 of its id as text. A null id is in fold 0."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(0))


def keep(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    Later steps then start from files that outlive any executor, and work that
    several of them need is done once.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_batches(df: DataFrame, function, schema: str) -> DataFrame:
    """``df.mapInArrow`` with this library's code sent along, so that executors need no copy of it."""
    ship_code_by_value()
    return df.mapInArrow(function, schema)


def spread_sample(df: DataFrame, rows: int) -> DataFrame:
    """At most ``rows`` rows from all over the table, chosen by a hash of ``doc_id``."""
    count = max(1, df.select("doc_id").count())
    slots = 1_000_000
    return df.where(F.pmod(F.xxhash64("doc_id"), F.lit(slots)) <= 1.5 * slots * rows / count).limit(rows)


def finite_vector(embedding: str) -> Column:
    """Whether a vector holds neither null nor NaN nor infinite entries. For a null vector the answer is null."""
    return F.forall(embedding, lambda entry: entry.isNotNull() & ~F.isnan(entry) & (F.abs(entry) < float("inf")))


def whole_numbers(embedding: str, scale: int) -> Column:
    """The entries of a vector times ``scale``, rounded down."""
    return F.transform(embedding, lambda entry: F.floor(entry.cast("double") * scale))


def matrix_of(column: pa.Array) -> np.ndarray:
    """Arrays of one length as the rows of a matrix."""
    return column.flatten().to_numpy().reshape(len(column), -1)
