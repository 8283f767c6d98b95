"""Plain text and JSON Lines files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_text_lines(spark: SparkSession, path: str, line_sep: str | None = None) -> DataFrame:
    """One row per line of the text files at ``path`` (a file, folder or glob).

    Columns: ``file_name``, ``line_no`` and ``line``. ``line_no`` is a position id,
    unique within the read and increasing in file order within each split (not a
    1-based line number, which would need one task per file). By default ``\n``,
    ``\r\n`` and ``\r`` all end a line; with ``line_sep="\n"`` only line feeds do,
    and a carriage return stays inside the line.
    """
    reader = spark.read if line_sep is None else spark.read.option("lineSep", line_sep)
    return reader.text(path).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.monotonically_increasing_id().alias("line_no"),
        F.col("value").alias("line"),
    )


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """JSON Lines files as columns; missing members are NULL.

    Give ``schema`` whenever it is known: inference costs a full extra pass over
    the files.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)
