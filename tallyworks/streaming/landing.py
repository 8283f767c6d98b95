"""Continuous landing of incoming access-log lines into day and hour folders.

Lines are written unchanged, as UTF-8 text, under ``dt=<yyyyMMdd>/hr=<HH>`` of
their UTC arrival time. A file ends before it would pass its cap of lines or bytes;
the next one goes to the folder ``roll=<n>`` inside the hour's. Lines of files still
open (``.log.tmp``) are not taken. The file sink records every committed file in its
own log, so after a stop and restart from the checkpoint no line is lost or written twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyworks.functions.timefmt import utc_day_text, utc_hour_text
from tallyworks.session import ship_code_by_value
from tallyworks.streaming.sources import start_with_state_partitions, without_redeliveries

OPEN_FILE_SUFFIX = ".log.tmp"
MAX_LINES_PER_FILE = 10_000
MAX_BYTES_PER_FILE = 1_000_000
LANDED = "value STRING, dt STRING, hr STRING, roll STRING"


def landing_rows(stream: DataFrame) -> DataFrame:
    """Completed-file lines, once each, with their UTC arrival day and hour."""
    completed = stream.where(~F.col("file_name").endswith(OPEN_FILE_SUFFIX))
    unique = without_redeliveries(completed)
    return unique.select(
        F.col("line").alias("value"),
        utc_day_text(F.col("arrived_at")).alias("dt"),
        utc_hour_text(F.col("arrived_at")).alias("hr"),
    )


def roll_files(rows: DataFrame, max_lines: int, max_bytes: int) -> DataFrame:
    """Add ``roll``, the number of the file that a task writes a line to within the line's hour.

    Running totals decide where a file ends: with its line feed, a line that would take
    it past ``max_bytes``, or past ``max_lines``, starts the next one. A single line that
    is longer than the cap has a file of its own.
    """
    ship_code_by_value()

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files: dict[tuple[str, str], tuple[int, int, int]] = {}
        for batch in batches:
            sizes = pc.binary_length(batch.column("value")).fill_null(0).to_pylist()
            rolls = []
            for hour, size in zip(zip(*(batch.column(c).to_pylist() for c in ("dt", "hr")), strict=True), sizes, strict=True):
                roll, lines, filled = files.get(hour, (0, 0, 0))
                if lines and (lines == max_lines or filled + size + 1 > max_bytes):
                    roll, lines, filled = roll + 1, 0, 0
                files[hour] = roll, lines + 1, filled + size + 1
                rolls.append(str(roll))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rolls, pa.string())], [*batch.schema.names, "roll"])

    return rows.mapInArrow(number, LANDED)


def land_access_lines(
    stream: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    processing_time: str = "1 minute",
    max_lines_per_file: int = MAX_LINES_PER_FILE,
    max_bytes_per_file: int = MAX_BYTES_PER_FILE,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start landing the stream under ``out_dir``; returns the running query.

    ``state_partitions`` sets the partitions of the de-duplication state (by
    default the number of cores); it is fixed by the first start of a checkpoint.
    """
    writer = (
        roll_files(landing_rows(stream), max_lines_per_file, max_bytes_per_file)
        .writeStream.format("text")
        .partitionBy("dt", "hr", "roll")
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return start_with_state_partitions(stream.sparkSession, lambda: writer.start(out_dir), state_partitions)


def read_landed(spark: SparkSession, out_dir: str) -> DataFrame:
    """The landed lines with their folders: ``dt``, ``hr`` (both text) and ``line``.

    Only files the sink committed are read, through the sink's own log. Lines are
    split on line feeds only, as the sink writes them, so a carriage return inside
    a line stays part of it.
    """
    landed = spark.read.schema(LANDED).option("lineSep", "\n").text(out_dir)
    return landed.select("dt", "hr", F.col("value").alias("line"))


def landed_as_lines(spark: SparkSession, out_dir: str, day: str | None = None) -> DataFrame:
    """The landed lines in the shape the access-log reports read (``log_day``, ``file_name``,
    ``line_no``, ``arrived_at``, ``line``), optionally of one arrival day.

    The day filter prunes the ``dt=`` folders. Every landed line is its own line
    (copies were dropped while landing), so ``line_no`` is a position id unique
    within the read; ``file_name`` is ``<hr>/<roll>/<landed file>`` so it ends in ``.log``
    like a completed collector file.
    """
    landed = spark.read.schema(LANDED).option("lineSep", "\n").text(out_dir)
    if day is not None:
        landed = landed.where(F.col("dt") == F.lit(day))
    return landed.select(
        F.col("dt").alias("log_day"),
        F.concat_ws("/", "hr", "roll", F.concat(F.col("_metadata.file_name"), F.lit(".log"))).alias("file_name"),
        F.monotonically_increasing_id().alias("line_no"),
        F.lit(None).cast("timestamp").alias("arrived_at"),
        F.col("value").alias("line"),
    )


def compact_landed_hours(
    spark: SparkSession,
    out_dir: str,
    compacted_dir: str,
    day: str,
    max_lines_per_file: int = MAX_LINES_PER_FILE,
) -> int:
    """Rewrite one closed landing day into files near the line cap, under ``compacted_dir``.

    The stream writes small files (one per state partition, hour folder and
    micro-batch); this batch job reads the day's committed lines once, spreads them
    over just enough tasks for files of about ``max_lines_per_file`` lines per hour
    folder, and replaces that day's folders in the compacted tree atomically.
    The landed files are left as they are. Returns the number of lines written.
    """
    landed = read_landed(spark, out_dir).where(F.col("dt") == F.lit(day))
    per_hour = landed.groupBy("hr").count().collect()
    lines = sum(r["count"] for r in per_hour)
    if not lines:
        return 0
    files = max(-(-r["count"] // max_lines_per_file) for r in per_hour)
    salt = F.pmod(F.xxhash64("line", "hr"), F.lit(files))
    arranged = landed.select(F.col("line").alias("value"), "dt", "hr").repartition(len(per_hour) * files, "hr", salt)
    (
        arranged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", max_lines_per_file)
        .option("lineSep", "\n")
        .partitionBy("dt", "hr")
        .text(compacted_dir)
    )
    return lines
