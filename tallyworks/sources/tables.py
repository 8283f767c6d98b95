"""Reading the stored input tables of the shop's data lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    """Path of the Parquet table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``root``.

    Parquet keeps its schema in the file footers, so there is no inference pass;
    later filters and projections reach the scan as pushed filters and a pruned
    read schema.
    """
    return spark.read.parquet(table_path(root, name))
