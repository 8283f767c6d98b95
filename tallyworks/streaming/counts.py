"""Running counts over the incoming access-log stream.

Both jobs write what each micro-batch adds into a :class:`CountLog`, so the table
read back after any number of stops and restarts equals a batch count over every
line taken so far, and the streams keep no counts in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyworks.functions.timefmt import parse_access_time, utc_hour
from tallyworks.sources.access_logs import parse_lines, status_is
from tallyworks.streaming.landing import OPEN_FILE_SUFFIX
from tallyworks.streaming.sources import CountLog, start_with_state_partitions, without_redeliveries

NOT_FOUND = 404
# Lines arriving more than this long after their request are not counted.
LATENESS_LIMIT_HOURS = 48


def _start(
    frame: DataFrame, log: CountLog, checkpoint_dir: str, available_now: bool, state_partitions: int | None
) -> StreamingQuery:
    writer = frame.writeStream.outputMode("append").foreachBatch(log.write_batch).option(
        "checkpointLocation", checkpoint_dir
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return start_with_state_partitions(frame.sparkSession, writer.start, state_partitions)


def uri_counts_log(table_dir: str) -> CountLog:
    return CountLog(table_dir, "request_uri", "STRING", "total")


def set_aside_bad_lines(
    stream: DataFrame,
    quarantine_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start writing the unusable lines of files no longer open, once each, with their reason."""
    completed = stream.where(~F.col("file_name").endswith(OPEN_FILE_SUFFIX))
    bad = parse_lines(completed, ()).where(F.col("reason").isNotNull())
    unique = without_redeliveries(bad).select("log_day", "file_name", "line_no", "arrived_at", "line", "reason")
    writer = unique.writeStream.format("parquet").option("checkpointLocation", checkpoint_dir).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return start_with_state_partitions(stream.sparkSession, lambda: writer.start(quarantine_dir), state_partitions)


def count_uris(
    stream: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    quarantine_dir: str | None = None,
    state_partitions: int | None = None,
) -> list[StreamingQuery]:
    """Start the running request count per URI (good lines of files no longer open, once each).

    A second query sets the unusable lines aside in ``quarantine_dir`` (by default
    next to the table), with its own checkpoint. Returns both queries.
    """
    completed = stream.where(~F.col("file_name").endswith(OPEN_FILE_SUFFIX))
    good = parse_lines(completed, ["request_uri"]).where(F.col("reason").isNull())
    counted = without_redeliveries(good).select("request_uri")
    quarantine_dir = quarantine_dir or f"{table_dir.rstrip('/')}_bad"
    return [
        _start(counted, uri_counts_log(table_dir), checkpoint_dir, available_now, state_partitions),
        set_aside_bad_lines(
            stream, quarantine_dir, f"{checkpoint_dir.rstrip('/')}_bad", available_now, state_partitions
        ),
    ]


def read_uri_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    return uri_counts_log(table_dir).read(spark)


def not_found_log(table_dir: str) -> CountLog:
    return CountLog(table_dir, "hour", "TIMESTAMP", "not_found")


def count_not_found_by_hour(
    stream: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start the running count of 404 answers per UTC request hour.

    A line is dropped when it arrived more than 48 hours after its request, judged
    by that line alone: a client's wrong clock drops nothing else. Positions of lines
    are remembered for the same 48 hours of arrival time.
    """
    completed = stream.where(~F.col("file_name").endswith(OPEN_FILE_SUFFIX))
    good = parse_lines(completed, ["time_local", "status"]).where(F.col("reason").isNull())
    timed = good.withColumn("requested_at", parse_access_time(F.col("time_local")))
    on_time = timed.where(
        F.col("requested_at").isNotNull()
        & (F.col("arrived_at") <= F.col("requested_at") + F.expr(f"INTERVAL {LATENESS_LIMIT_HOURS} HOURS"))
        & status_is(NOT_FOUND)
    )
    unique = without_redeliveries(on_time, f"{LATENESS_LIMIT_HOURS} hours")
    hours = unique.select(utc_hour(F.col("requested_at")).alias("hour"))
    return _start(hours, not_found_log(table_dir), checkpoint_dir, available_now, state_partitions)


def read_not_found_by_hour(spark: SparkSession, table_dir: str) -> DataFrame:
    return not_found_log(table_dir).read(spark)
