"""Sinks: partition replacement is all-or-nothing and leaves other partitions alone."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyworks.sinks import replace_partitions, write_parquet_new


def read(spark, path):
    return sorted(map(tuple, spark.read.parquet(path).select("day", "v").collect()))


def test_replace_only_given_partitions(spark, tmp_path):
    path = str(tmp_path / "t")
    first = spark.createDataFrame([("d1", 1), ("d2", 2), ("d3", 3)], "day string, v long")
    replace_partitions(first, path, ["day"])
    replace_partitions(spark.createDataFrame([("d2", 20), ("d2", 21)], "day string, v long"), path, ["day"])
    assert read(spark, path) == [("d1", 1), ("d2", 20), ("d2", 21), ("d3", 3)]


def test_failed_replacement_leaves_table_as_it_was(spark, tmp_path):
    path = str(tmp_path / "t")
    replace_partitions(spark.createDataFrame([("d1", 1), ("d2", 2)], "day string, v long"), path, ["day"])
    before = read(spark, path)
    # A made-up failing job: some rows of the new day-2 data raise an error mid-write.
    rows = spark.range(0, 2000, numPartitions=4).select(F.lit("d2").alias("day"), F.col("id").alias("v"))
    failing = rows.withColumn("v", F.when(F.col("v") == 1500, F.raise_error(F.lit("boom")).cast("long")).otherwise(F.col("v")))
    with pytest.raises(Exception):
        replace_partitions(failing, path, ["day"])
    assert read(spark, path) == before


def test_new_parquet_refuses_existing_path(spark, tmp_path):
    path = str(tmp_path / "p")
    df = spark.createDataFrame([(1,)], "v long")
    write_parquet_new(df, path)
    with pytest.raises(Exception):
        write_parquet_new(df, path)
