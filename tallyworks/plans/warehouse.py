"""Key/value warehouse table ``src``: create, load, count, label and join.

The table is a Parquet catalog table created only if absent, so the job works
with or without Hive support. Loading parses the key/value lines of the data
file (``key<U+0001>value``) and appends one row per line.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.text import null_as_text
from tallyworks.session import new_run_dir, unique_name
from tallyworks.sources.files import parse_kv_lines
from tallyworks.sources.tables import read_table
from tallyworks.sources.text import read_text_lines

LOG = logging.getLogger(__name__)

# The generated records joined with the table: keys 1 to 99.
FIRST_RECORD_KEY = 1
LAST_RECORD_KEY = 99


def create_kv_table(spark: SparkSession, table: str, location: str) -> None:
    """Create the key/value table unless it exists."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} (key INT, value STRING) USING parquet LOCATION '{location}'")


def load_kv_lines(spark: SparkSession, table: str, lines: DataFrame) -> None:
    """Append every key/value line to ``table`` as one row."""
    parse_kv_lines(lines).write.insertInto(table)


@dataclass
class Warehouse:
    """A freshly created and loaded key/value table."""

    spark: SparkSession
    table: str

    def row_count(self) -> DataFrame:
        """Number of table rows."""
        return self.spark.table(self.table).agg(F.count(F.lit(1)).alias("count"))

    def low_key_labels(self, limit: int = 10) -> DataFrame:
        """``Key: k, Value: v`` labels of rows with a key below ``limit``, in key order."""
        rows = self.spark.table(self.table).where(F.col("key") < F.lit(limit)).orderBy("key")
        label = F.concat(F.lit("Key: "), F.col("key").cast("string"), F.lit(", Value: "), null_as_text(F.col("value")))
        return rows.select(label.alias("value"))

    def join_records(self) -> DataFrame:
        """Generated records (keys 1 to 99, value ``val_<key>``) joined to the table by key."""
        records = self.spark.range(FIRST_RECORD_KEY, LAST_RECORD_KEY + 1).select(
            F.col("id").cast("int").alias("key"), F.concat(F.lit("val_"), F.col("id").cast("string")).alias("value")
        )
        src = self.spark.table(self.table).select(F.col("key").alias("src_key"), F.col("value").alias("src_value"))
        # The generated side has exactly 99 rows, a proven bound, so it is broadcast.
        return src.join(F.broadcast(records), F.col("src_key") == F.col("key"), "inner").select(
            "key", "value", "src_key", "src_value"
        )


def load_warehouse(spark: SparkSession, root: str, table: str | None = None, location: str | None = None) -> Warehouse:
    """Create the table if absent and load the ``kv_lines`` data file into it."""
    table = table or unique_name("src")
    create_kv_table(spark, table, location or new_run_dir(spark, table))
    load_kv_lines(spark, table, read_table(spark, root, "kv_lines"))
    return Warehouse(spark, table)


def load_warehouse_file(spark: SparkSession, path: str, table: str, location: str | None = None) -> Warehouse:
    """Create the table if absent and load a key/value data file (``key<U+0001>value`` lines) into it."""
    create_kv_table(spark, table, location or new_run_dir(spark, table))
    load_kv_lines(spark, table, read_text_lines(spark, path, line_sep="\n"))
    return Warehouse(spark, table)


def warehouse_lookup(spark: SparkSession, root: str, label_limit: int = 10) -> DataFrame:
    """Create and load the table, count it, label low keys, and join it with records keyed 1 to 99.

    The row count and the number of labelled rows are logged; the join is returned.
    """
    warehouse = load_warehouse(spark, root)
    rows = warehouse.row_count().first()[0]
    labelled = warehouse.low_key_labels(label_limit).count()
    LOG.info("table %s holds %d rows, %d with a key below %d", warehouse.table, rows, labelled, label_limit)
    return warehouse.join_records()


def warehouse_row_count(spark: SparkSession, root: str) -> DataFrame:
    """Rows in the freshly loaded key/value table (one per data-file line)."""
    return load_warehouse(spark, root).row_count()


def low_key_labels(spark: SparkSession, root: str, limit: int = 10) -> DataFrame:
    """Labels of the loaded table's rows with a key below ``limit``, ordered by key."""
    return load_warehouse(spark, root).low_key_labels(limit)
