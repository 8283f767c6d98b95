"""File layouts: partitioned and bucketed tables, merged Parquet schemas, key/value files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.text import strict_int

# Field separator of warehouse key/value data files (U+0001, the classic Hive default).
KV_SEPARATOR = "\u0001"


def parse_kv_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Key/value lines as ``key`` (32-bit integer or NULL) and ``value`` (text, NULL without a separator).

    Every line gives one row; fields after the second are ignored.
    """
    parts = F.split(F.col(line_col), KV_SEPARATOR, -1)
    return lines.select(strict_int(F.get(parts, 0)).alias("key"), F.get(parts, 1).alias("value"))


def read_partitioned(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """Read a ``key=value`` folder tree with a declared schema.

    Partition columns named in ``schema`` keep their declared type, so a day such
    as ``20240301`` stays text instead of being inferred as a number.
    """
    return spark.read.schema(schema).parquet(root)


def read_merged_schema(spark: SparkSession, root: str) -> DataFrame:
    """Read Parquet files with different columns as one table; absent columns are NULL."""
    return spark.read.option("mergeSchema", "true").parquet(root)


def day_equals(column: str, day: str) -> Column:
    """Predicate on a partition column, pruned to one folder at planning time."""
    return F.col(column) == F.lit(day)
