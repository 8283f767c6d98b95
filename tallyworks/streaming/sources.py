"""Streaming sources and sinks shared by the access-log streams."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyworks.functions.timefmt import utc_day_text
from tallyworks.session import checkpoint_ready
from tallyworks.sources.access_logs import COMPLETED_SUFFIX, LANDED_SCHEMA

# How far a line may arrive behind the newest one and still be taken.
ORDER_DELAY = "30 days"


def access_line_stream(spark: SparkSession, incoming_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Incoming access-log line files (Parquet) under ``incoming_dir`` as a stream."""
    reader = spark.readStream.schema(LANDED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{incoming_dir.rstrip('/')}/*")


def log_file_stream(spark: SparkSession, log_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of rotated log files under ``log_dir/<folder>/`` as a stream, in the columns of :func:`access_line_stream`.

    Each file is taken once, when it appears; files still open (``.log.tmp``) are left
    out. A file is read whole, which its size cap allows, so ``line_no`` is the true place
    of a line: a file that is delivered again elsewhere gives the same positions. The hour
    of arrival comes from the file's name. Files may be compressed since (``.log.gz``); this
    does not change their lines' positions.
    """
    reader = spark.readStream.option("pathGlobFilter", f"*{COMPLETED_SUFFIX}{{,.gz}}")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.text(f"{log_dir.rstrip('/')}/*", wholetext=True)
    name = F.regexp_replace("_metadata.file_name", r"\.gz$", "")
    hour = F.try_to_timestamp(F.concat(F.substring(name, 1, 13), F.lit(" +0000")), F.lit("yyyy-MM-dd-HH Z"))
    text = F.regexp_replace("value", r"\n\z", "")
    lines = files.select(name.alias("file_name"), hour.alias("arrived_at"), F.posexplode(F.split(text, "\n", -1)).alias("at", "line"))
    return lines.select(
        utc_day_text(F.col("arrived_at")).alias("log_day"),
        "file_name",
        (F.col("at") + 1).cast("long").alias("line_no"),
        "arrived_at",
        "line",
    )


def without_redeliveries(stream: DataFrame, delay: str = ORDER_DELAY) -> DataFrame:
    """Drop re-delivered copies of a line (same file and line number), however late they come.

    A copy has the arrival time of the first delivery. While that is within ``delay`` of
    the newest arrival time, the line's position is remembered. After that, every line of
    its age is dropped as a copy, so the memory needed does not grow with the stream's
    life. Times of requests, which clients set, play no part.
    """
    timed = stream.withWatermark("arrived_at", delay)
    return timed.dropDuplicates(["file_name", "line_no", "arrived_at"])


def start_with_state_partitions(
    spark: SparkSession, start: Callable[[], StreamingQuery], state_partitions: int | None = None
) -> StreamingQuery:
    """Start a query whose stateful operators use ``state_partitions`` partitions.

    A streaming query fixes the partition count of its state when it first
    starts (and keeps it in the checkpoint), taking it from
    ``spark.sql.shuffle.partitions``. That setting is applied only while the
    query starts; by default it is the number of cores, so state partitions
    follow the cluster rather than a batch-job default.
    """
    key = "spark.sql.shuffle.partitions"
    wanted = state_partitions or spark.sparkContext.defaultParallelism
    previous = spark.conf.get(key)
    spark.conf.set(key, str(wanted))
    try:
        return start()
    finally:
        spark.conf.set(key, previous)


def run_to_end(query: StreamingQuery | list[StreamingQuery]) -> StreamingQuery | list[StreamingQuery]:
    """Wait for ``availableNow`` queries to take everything available and stop."""
    for q in query if isinstance(query, list) else [query]:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
    return query


class CountLog:
    """A table of counts kept as a log of additions, one folder per micro-batch.

    Every micro-batch writes what it adds to each key into ``batch_id=<n>``,
    overwriting that folder, so a micro-batch that is run again after a failure
    writes the same files. The current count of a key is the sum over all
    micro-batches, so the stream itself remembers no counts.

    :meth:`compact` writes the current table as a snapshot under
    ``_snapshots/upto=<n>``; later reads take the newest snapshot plus only the
    micro-batch folders after it (pruned by ``batch_id``), so reading stays
    proportional to the table, not to its whole history. Nothing is deleted.
    """

    SNAPSHOTS = "_snapshots"

    def __init__(self, table_dir: str, key: str, kind: str, total: str):
        self.table_dir = table_dir.rstrip("/")
        self.key, self.total = key, total
        self.schema = f"{key} {kind}, {total} BIGINT"

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Add the rows of a micro-batch, each one to the count of its key."""
        counts = batch.groupBy(self.key).agg(F.count(F.lit(1)).alias(self.total))
        counts.write.mode("overwrite").parquet(f"{self.table_dir}/batch_id={batch_id}")

    def _latest_snapshot(self, spark: SparkSession) -> tuple[DataFrame | None, int]:
        root = f"{self.table_dir}/{self.SNAPSHOTS}"
        try:
            snapshots = spark.read.schema(f"{self.schema}, upto BIGINT").parquet(root)
            upto = snapshots.select("upto").agg(F.max("upto")).first()[0]
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None, -1
        if upto is None:
            return None, -1
        return snapshots.where(F.col("upto") == F.lit(upto)).drop("upto"), int(upto)

    def read(self, spark: SparkSession) -> DataFrame:
        """The current count of every key."""
        base, upto = self._latest_snapshot(spark)
        log = spark.read.schema(f"{self.schema}, batch_id BIGINT").parquet(self.table_dir)
        rows = log.where(F.col("batch_id") > F.lit(upto)).select(self.key, self.total)
        if base is not None:
            rows = base.unionByName(rows)
        return rows.groupBy(self.key).agg(F.sum(self.total).alias(self.total))

    def compact(self, spark: SparkSession) -> int:
        """Write the current table as a snapshot up to the newest micro-batch; returns that batch id.

        Run it between micro-batches (for example from the job that reads the
        table); a snapshot that already exists for the same batch is rewritten
        with the same rows.
        """
        log = spark.read.schema(f"{self.schema}, batch_id BIGINT").parquet(self.table_dir)
        newest = log.select("batch_id").agg(F.max("batch_id")).first()[0]
        if newest is None:
            return -1
        # The snapshot is computed once into the checkpoint folder, so writing it
        # never reads from the folder it replaces.
        checkpoint_ready(spark)
        current = self.read(spark).checkpoint(eager=True)
        current.write.mode("overwrite").parquet(f"{self.table_dir}/{self.SNAPSHOTS}/upto={newest}")
        return int(newest)
