"""Writers: Parquet and text outputs, run-stamped folders, partition replacement."""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.session import unique_name


def arrange_by_size(df: DataFrame, *keys: Column) -> DataFrame:
    """Bring rows of equal ``keys`` together for writing, in tasks of about equal size.

    Adaptive execution measures the shuffled bytes: it splits a large key over
    several tasks and gives several small ones to one, aiming at
    ``spark.sql.adaptive.advisoryPartitionSizeInBytes`` each.
    """
    names = [unique_name("writer_key") for _ in keys]
    keyed = df.withColumns(dict(zip(names, keys, strict=True)))
    return keyed.hint("rebalance", *names).drop(*names)


def write_parquet_new(df: DataFrame, path: str) -> str:
    """Write ``df`` as Parquet to ``path``; fails without change if the path exists."""
    df.write.mode("errorifexists").parquet(path)
    return path


def write_single_text_file(df: DataFrame, path: str) -> str:
    """Write a one-string-column result as one text file, keeping row order.

    Use on small, already ranked results: all rows go to one task, which writes
    them in the order given. Fails if ``path`` exists.
    """
    df.coalesce(1).write.mode("errorifexists").text(path)
    return path


def replace_partitions(df: DataFrame, path: str, partition_cols: list[str], fmt: str = "parquet") -> str:
    """Replace exactly the partitions present in ``df``; other partitions stay untouched.

    Dynamic partition overwrite stages the new files and swaps partition folders,
    one after another, when the job commits. A run that fails before that leaves
    every partition as it was; use :class:`RunTable` where a crash during the
    swap, or a partition that has become empty, matters.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .format(fmt)
        .save(path)
    )
    return path


@dataclass(frozen=True)
class RunTable:
    """A table whose partitions are replaced as a whole, also by nothing.

    Every run writes its rows to a folder of its own, and then one small file that
    names the partitions it covers. A partition's content is what the newest run
    that names it wrote. Until that file stands, readers see the earlier state, so
    a run that fails at any point changes nothing. ``schema`` holds the columns
    besides ``column``, whose type is ``kind``. Old runs are never deleted here.
    """

    path: str
    schema: str
    column: str
    kind: str = "string"

    def replace(self, df: DataFrame, partitions: Sequence) -> None:
        """Replace exactly ``partitions`` by the rows of ``df``, which has none of others."""
        run = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        df.write.partitionBy(self.column).parquet(f"{self.path}/rows/run={run}")
        covered = df.sparkSession.createDataFrame([(p,) for p in partitions], f"{self.column} {self.kind}")
        covered.coalesce(1).write.parquet(f"{self.path}/runs/run={run}")

    def runs(self, spark: SparkSession) -> DataFrame:
        """Every partition that some finished ``run`` has replaced, one row for each time."""
        return spark.read.schema(f"{self.column} {self.kind}, run string").parquet(f"{self.path}/runs")

    def read(self, spark: SparkSession) -> DataFrame:
        """The current rows of all partitions."""
        newest = self.runs(spark).groupBy(self.column).agg(F.max("run").alias("run"))
        rows = spark.read.schema(f"{self.schema}, run string, {self.column} {self.kind}").parquet(f"{self.path}/rows")
        return rows.join(newest, [self.column, "run"]).drop("run")
