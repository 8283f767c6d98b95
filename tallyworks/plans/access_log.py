"""Access-log reports over the landed ``access_lines`` table.

Every report reads only completed ``.log`` files (the day filter and the file
suffix reach the Parquet scan as pushed filters), parses each line once with a
declared schema, and counts a re-delivered line once by its (file, line number)
position. Unusable lines are left out of every report; the rankings of a day and
the typed tables also write them, with their reason, to a quarantine folder, and
:func:`quarantine_bad_log_lines` lists them for all days.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyworks.functions.timefmt import parse_access_time, utc_day_text, utc_hour
from tallyworks.operators.aggregates import hit_rate
from tallyworks.operators.ranking import count_by, ranked_json, top_k, top_k_frequent, top_k_per_group
from tallyworks.operators.sketches import LG_K_GROUPED, approx_distinct, approx_quantiles, heavy_hitters
from tallyworks.operators.user_functions import merge_by_key
from tallyworks.session import new_run_dir
from tallyworks.sinks import RunTable, write_parquet_new
from tallyworks.sources import access_logs as logs
from tallyworks.sources.tables import read_table

DEFAULT_DAY = "20240306"
NOT_FOUND = 404


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "access_lines")


def _set_aside(spark: SparkSession, lines: DataFrame, day: str | None, quarantine_dir: str | None) -> str:
    """Write the unusable lines of the day (or all days) with file, line number and reason.

    Without ``quarantine_dir`` they go to a fresh folder under the shared work folder.
    """
    quarantine_dir = quarantine_dir or new_run_dir(spark, f"access_log_bad_{day or 'all'}")
    write_parquet_new(logs.bad_lines(lines, day), quarantine_dir)
    return quarantine_dir


def _set_aside_day(spark: SparkSession, lines: DataFrame, day: str, quarantine_dir: str | None) -> None:
    """Set the day's unusable lines aside, failing when nothing was landed for the day.

    Finding out reads no more than the first row group that holds the day.
    """
    if lines.where(F.col("log_day") == F.lit(day)).isEmpty():
        raise FileNotFoundError(f"no landed access-log folder for day {day}")
    _set_aside(spark, lines, day, quarantine_dir)


# Rankings of one day -------------------------------------------------------------


def top_uris(
    spark: SparkSession,
    root: str,
    day: str = DEFAULT_DAY,
    k: int = 10,
    quarantine_dir: str | None = None,
) -> DataFrame:
    """The k most requested URIs of one landing day: ``total``, ``request_uri``.

    The URI is taken exactly as written (case, query string, percent-encoding).
    Fails when nothing was landed for the day. Unusable lines of the day are
    written to ``quarantine_dir`` (a fresh folder by default).
    """
    lines = _lines(spark, root)
    _set_aside_day(spark, lines, day, quarantine_dir)
    good = logs.good_lines(lines, ["request_uri"], day, keep=())
    return top_k_frequent(good, "request_uri", k)


def top_404_uris(
    spark: SparkSession,
    root: str,
    day: str = DEFAULT_DAY,
    status: int = NOT_FOUND,
    k: int = 10,
    quarantine_dir: str | None = None,
) -> DataFrame:
    """The k URIs most often answered with ``status`` on one landing day.

    The status matches whether written as a number or as digit text. Unusable
    lines of the day are written to ``quarantine_dir`` (a fresh folder by default).
    """
    lines = _lines(spark, root)
    _set_aside_day(spark, lines, day, quarantine_dir)
    good = logs.good_lines(lines, ["request_uri", "status"], day, keep=())
    return top_k_frequent(good.where(logs.status_is(status)), "request_uri", k)


def top_clients(spark: SparkSession, root: str, day: str = DEFAULT_DAY, k: int = 10) -> DataFrame:
    """The k client addresses with the most requests on one landing day (NULL address last)."""
    good = logs.good_lines(_lines(spark, root), ["remote_addr"], day, keep=())
    return top_k_frequent(good, "remote_addr", k)


def top_referers(spark: SparkSession, root: str, day: str = DEFAULT_DAY, k: int = 10) -> DataFrame:
    """The k referring pages sending the most requests on one day; no-referer lines left out."""
    good = logs.good_lines(_lines(spark, root), ["http_referer"], day, keep=())
    referred = good.where(F.col("http_referer").isNotNull() & ~F.col("http_referer").isin("-", ""))
    return top_k_frequent(referred, "http_referer", k)


def top_user_agents(spark: SparkSession, root: str, day: str = DEFAULT_DAY, k: int = 10) -> DataFrame:
    """The k user agents sending the most requests on one landing day (NULL agent last)."""
    good = logs.good_lines(_lines(spark, root), ["http_user_agent"], day, keep=())
    return top_k_frequent(good, "http_user_agent", k)


# Typed table and report -------------------------------------------------------------


def typed_log_table(lines: DataFrame, day: str | None) -> DataFrame:
    """Good lines of a day as the typed camel-case table (``remote_user`` dropped)."""
    good = logs.good_lines(lines, logs.typed_field_names(), day, keep=("log_day",))
    return good.select("log_day", *logs.typed_log_columns())


def normalize_access_log(
    spark: SparkSession,
    root: str,
    day: str = DEFAULT_DAY,
    out_dir: str | None = None,
    quarantine_dir: str | None = None,
) -> DataFrame:
    """Write one day's typed log table and return it as read back from the files.

    Bad lines of the day go to ``quarantine_dir`` (a fresh folder by default).
    """
    lines = _lines(spark, root)
    out_dir = out_dir or new_run_dir(spark, f"access_log_{day}")
    write_parquet_new(typed_log_table(lines, day).drop("log_day"), out_dir)
    _set_aside(spark, lines, day, quarantine_dir)
    return spark.read.parquet(out_dir)


def access_log_report(
    spark: SparkSession,
    root: str,
    day: str = DEFAULT_DAY,
    k: int = 10,
    out_dir: str | None = None,
    quarantine_dir: str | None = None,
) -> DataFrame:
    """One day's report: the typed table is written out, the top k URIs come back as one JSON array.

    The ranking is computed from the written typed table rather than by parsing
    the day's lines again.
    """
    typed = normalize_access_log(spark, root, day, out_dir, quarantine_dir)
    ranking = top_k_frequent(typed.select(F.col("requestUri").alias("request_uri")), "request_uri", k)
    return ranked_json(ranking, [-F.col("total"), F.col("request_uri")], ["total", "request_uri"], "report")


def compact_logs_to_table(
    spark: SparkSession,
    root: str,
    days: list[str] | None = None,
    table_dir: str | None = None,
    quarantine_dir: str | None = None,
) -> DataFrame:
    """Daily compaction of landed lines into a typed table partitioned by ``log_day``.

    Each processed day is replaced as a whole, so rerunning a day, or running it
    after a failed attempt, leaves the same table, even if the day has no good or
    no bad lines any more; other days are untouched. ``days=None`` processes every
    day present, and the newest a second time, as a repeated daily run does. Bad
    lines are kept per day in ``quarantine_dir`` the same way. Returns the whole table.
    """
    lines = _lines(spark, root)
    if days is None:
        found = sorted(row[0] for row in lines.select("log_day").distinct().collect() if row[0] is not None)
        runs = [found, found[-1:]]
    else:
        runs = [list(days)]
    table_dir = table_dir or new_run_dir(spark, "access_log_table")
    quarantine_dir = quarantine_dir or f"{table_dir}_bad"
    for run in runs:
        selected = lines.where(F.col("log_day").isin(run))
        _compacted(table_dir).replace(typed_log_table(selected, None), run)
        _bad_line_table(quarantine_dir).replace(logs.bad_lines(selected), run)
    return read_compacted(spark, table_dir)


def _compacted(table_dir: str) -> RunTable:
    columns = ", ".join(
        f"{logs.camel_case(n)} {'BIGINT' if n in logs.NUMERIC_FIELDS else 'STRING'}" for n in logs.typed_field_names()
    )
    return RunTable(table_dir, columns, "log_day")


def _bad_line_table(quarantine_dir: str) -> RunTable:
    return RunTable(quarantine_dir, "file_name STRING, line_no BIGINT, line STRING, reason STRING", "log_day")


def read_set_aside(spark: SparkSession, quarantine_dir: str) -> DataFrame:
    """The bad lines that compaction set aside, with ``log_day`` and the reason."""
    return _bad_line_table(quarantine_dir).read(spark)


def read_compacted(spark: SparkSession, table_dir: str) -> DataFrame:
    """The compacted table with ``log_day`` kept as text."""
    return _compacted(table_dir).read(spark).select("log_day", *[logs.camel_case(n) for n in logs.typed_field_names()])


def quarantine_bad_log_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every unusable landed line of every day with its reason (``empty``, ``not_json``, ``no_uri``)."""
    return logs.bad_lines(_lines(spark, root))


# Whole-history summaries ---------------------------------------------------------------


def share_404(spark: SparkSession, root: str, status: int = NOT_FOUND, scale: float = 1.0) -> DataFrame:
    """``scale`` times the share of good lines answered ``status``; NULL without good lines."""
    good = logs.good_lines(_lines(spark, root), ["status"], keep=())
    return good.agg(hit_rate(logs.status_is(status), scale).alias("share"))


def sampled_share_404(
    spark: SparkSession,
    root: str,
    fraction: float = 0.1,
    seed: int = 42,
    status: int = NOT_FOUND,
    scale: float = 1.0,
) -> DataFrame:
    """Estimate of :func:`share_404` from a Bernoulli sample of the good lines.

    A line is sampled when a seeded hash of its (file, line number) position falls
    below ``fraction``: every line is drawn independently, copies of a line get
    the same draw, and the same seed gives the same sample whatever the
    partitioning. The draw is taken right after the scan, so only sampled lines
    are parsed and shuffled.
    """
    lines = _lines(spark, root)
    draw = F.abs(F.xxhash64(F.col("file_name"), F.col("line_no"), F.lit(seed)) % F.lit(1 << 40)) / F.lit(float(1 << 40))
    sampled = logs.good_lines(lines.where(draw < F.lit(fraction)), ["status"], keep=())
    return sampled.agg(F.count(F.lit(1)).alias("sampled"), hit_rate(logs.status_is(status), scale).alias("share"))


def daily_status_summary(spark: SparkSession, root: str) -> DataFrame:
    """Requests and bytes sent per landing day and status (NULL status is its own group)."""
    good = logs.good_lines(_lines(spark, root), ["status", "body_bytes_sent"])
    return good.groupBy("log_day", "status").agg(
        F.count(F.lit(1)).alias("requests"),
        F.coalesce(F.sum("body_bytes_sent"), F.lit(0)).cast("bigint").alias("bytes"),
    )


def uri_daily_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Per landing day and URI: requests, 404 answers, bytes sent, exact distinct clients."""
    good = logs.good_lines(_lines(spark, root), ["request_uri", "status", "body_bytes_sent", "remote_addr"])
    return good.groupBy("log_day", "request_uri").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(logs.status_is(NOT_FOUND)).alias("not_found"),
        F.coalesce(F.sum("body_bytes_sent"), F.lit(0)).cast("bigint").alias("bytes"),
        F.count_distinct("remote_addr").alias("clients"),
    )


def daily_distinct_clients(spark: SparkSession, root: str) -> DataFrame:
    """Per landing day: good lines and the exact number of distinct client addresses."""
    good = logs.good_lines(_lines(spark, root), ["remote_addr"])
    return good.groupBy("log_day").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("remote_addr").alias("clients"),
    )


def uri_404_share(spark: SparkSession, root: str, min_requests: int = 100, k: int = 20) -> DataFrame:
    """URIs with the highest share of 404 answers among those with at least ``min_requests``."""
    good = logs.good_lines(_lines(spark, root), ["request_uri", "status"], keep=())
    per_uri = good.groupBy("request_uri").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(logs.status_is(NOT_FOUND)).alias("not_found"),
    )
    shares = per_uri.where(F.col("requests") >= min_requests).withColumn(
        "share", (F.col("not_found") / F.col("requests")).cast("double")
    )
    order = [F.col("share").desc(), F.col("requests").desc(), F.col("request_uri").asc()]
    return top_k(shares, order, k).select("request_uri", "requests", "not_found", "share")


def _timed_good_lines(spark: SparkSession, root: str, fields: list[str]) -> DataFrame:
    """Good lines whose ``time_local`` parses, with the request instant as ``requested_at``."""
    good = logs.good_lines(_lines(spark, root), ["time_local", *fields])
    return good.withColumn("requested_at", parse_access_time(F.col("time_local"))).where(
        F.col("requested_at").isNotNull()
    )


def landing_delay_report(spark: SparkSession, root: str) -> DataFrame:
    """Lines per landing day and UTC request day; a later landing day means the line landed late."""
    timed = _timed_good_lines(spark, root, [])
    return count_by(timed.withColumn("request_day", utc_day_text(F.col("requested_at"))), ["log_day", "request_day"], "lines")


def hourly_request_counts(spark: SparkSession, root: str) -> DataFrame:
    """Requests and 404 answers per UTC hour of request time; late lines count in their own hour."""
    timed = _timed_good_lines(spark, root, ["status"])
    return timed.groupBy(utc_hour(F.col("requested_at")).alias("hour")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(logs.status_is(NOT_FOUND)).alias("not_found"),
    )


# Approximate summaries -----------------------------------------------------------------


def approx_distinct_clients_per_uri(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct client addresses per URI, from mergeable HLL sketches.

    Repeated lines do not change a distinct count, so no de-duplication shuffle is
    needed: the sketches are built per task and merged per URI.
    """
    lines = logs.completed_lines(_lines(spark, root))
    parsed = logs.parse_lines(lines, ["remote_addr", "request_uri"]).where(F.col("reason").isNull())
    return parsed.groupBy("request_uri").agg(approx_distinct(F.col("remote_addr"), LG_K_GROUPED).alias("clients_est"))


def approx_top_uris(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Heavy-hitter URIs: every URI with at least ``share`` of the good lines, with an estimated count.

    After the per-position de-duplication, one aggregation yields the number of
    good lines and a frequent-items sketch per task, merged into one: no shuffle
    of every distinct URI. Counts are within about 0.005% of the lines.
    """
    good = logs.good_lines(_lines(spark, root), ["request_uri"], keep=())
    return heavy_hitters(good, "request_uri", share)


def request_time_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 95th percentile of request time per landing day and URI.

    Each percentile is an actual request time of the group, with a rank error of
    at most n/1000; the per-group summary stays small even for very busy URIs.
    """
    good = logs.good_lines(_lines(spark, root), ["request_uri", "request_time"])
    timed = good.where(F.col("request_time").rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$")).withColumn(
        "seconds", F.col("request_time").cast("double")
    )
    quantiles = approx_quantiles(F.col("seconds"), [0.5, 0.95], accuracy=1000)
    return (
        timed.groupBy("log_day", "request_uri")
        .agg(F.count(F.lit(1)).alias("n"), quantiles.alias("_q"))
        .select("log_day", "request_uri", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))
    )


# Collector health ------------------------------------------------------------------------


def bad_line_summary(spark: SparkSession, root: str) -> DataFrame:
    """Unusable lines per landing day and reason, with the number of files they came from."""
    bad = logs.bad_lines(_lines(spark, root))
    return bad.groupBy("log_day", "reason").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("file_name").alias("files"),
    )


def redelivery_report(spark: SparkSession, root: str) -> DataFrame:
    """Per landing day: rows landed in completed files, distinct lines, and re-delivered copies.

    One aggregation per (file, line number) position, then one per day; only
    three narrow columns are shuffled.
    """
    landed = logs.completed_lines(_lines(spark, root)).select("log_day", "file_name", "line_no")
    per_line = landed.groupBy("log_day", "file_name", "line_no").agg(F.count(F.lit(1)).alias("copies"))
    return per_line.groupBy("log_day").agg(
        F.sum("copies").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("lines"),
        (F.sum("copies") - F.count(F.lit(1))).cast("bigint").alias("redelivered"),
    )


def daily_new_clients(spark: SparkSession, root: str) -> DataFrame:
    """Per landing day, the client addresses seen for the first time that day.

    Each address's first day is a minimum per address (combined inside each task
    before the shuffle, so a very busy client is one row), then first days are
    counted per day.
    """
    # Copies of a line cannot change a minimum, so they are left in.
    parsed = logs.parse_lines(logs.completed_lines(_lines(spark, root)), ["remote_addr"])
    first = parsed.where(F.col("reason").isNull() & F.col("remote_addr").isNotNull()).groupBy("remote_addr").agg(F.min("log_day").alias("log_day"))
    return count_by(first, ["log_day"], "new_clients")


# Straight from landed files --------------------------------------------------------------


def broken_links(spark: SparkSession, root: str) -> DataFrame:
    """Every page that links to a missing one: referring page, missing URI, how often, for how many clients, and when last."""
    fields = ["remote_addr", "request_uri", "status", "http_referer"]
    good = logs.good_lines(_lines(spark, root), fields, strings=["http_referer"])
    followed = good.where(logs.status_is(404) & F.col("http_referer").isNotNull() & ~F.col("http_referer").isin("-", ""))
    # One row per client first, so that a link followed very often is combined inside each task.
    per_client = followed.groupBy("http_referer", "request_uri", "remote_addr").agg(
        F.count(F.lit(1)).alias("requests"), F.max("log_day").alias("last_day")
    )
    return per_client.groupBy("http_referer", "request_uri").agg(
        F.sum("requests").alias("not_found"), F.count("remote_addr").alias("clients"), F.max("last_day").alias("last_day")
    )


def landed_file_sizes(spark: SparkSession, root: str, cap: int = 10_000) -> DataFrame:
    """Lines and bytes per landed file and hour of arrival, and whether the file has more than ``cap`` lines.

    An hour in which nothing landed, between the first and the last, has one row
    without a file name.
    """
    landed = logs.completed_lines(_lines(spark, root)).select(
        "file_name",
        "line_no",
        utc_hour(F.col("arrived_at")).alias("hour"),
        (F.coalesce(F.octet_length("line"), F.lit(0)) + 1).alias("size"),
    )
    sizes = landed.distinct().groupBy("hour", "file_name").agg(F.count(F.lit(1)).alias("lines"), F.sum("size").alias("bytes"))
    whole_file = F.sum("lines").over(Window.partitionBy("file_name"))
    files = sizes.select("hour", "file_name", "lines", "bytes", (whole_file > cap).alias("over_cap"))
    span = sizes.agg(F.min("hour").alias("first"), F.max("hour").alias("last")).where("first IS NOT NULL")
    hours = span.select(F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    missing = hours.join(sizes.select("hour").distinct(), "hour", "left_anti").select(
        "hour",
        F.lit(None).cast("string").alias("file_name"),
        F.lit(0).cast("bigint").alias("lines"),
        F.lit(0).cast("bigint").alias("bytes"),
        F.lit(False).alias("over_cap"),
    )
    return files.unionByName(missing)


def top_uris_of_landed_files(
    spark: SparkSession, landing_root: str, day: str, k: int = 10, status: int | None = None
) -> DataFrame:
    """The k most requested URIs (or, with ``status``, those most often answered it) of a day,
    read straight from the landed files ``landing_root/<day>/*.log``.

    A missing day folder fails the job, as the file listing finds no path.
    """
    lines = logs.read_landed_folder(spark, landing_root, day)
    fields = ["request_uri"] if status is None else ["request_uri", "status"]
    good = logs.good_lines(lines, fields, day, keep=())
    if status is not None:
        good = good.where(logs.status_is(status))
    return top_k_frequent(good, "request_uri", k)


def log_rankings_from_files(
    spark: SparkSession, landing_root: str, day: str = DEFAULT_DAY, k: int = 10, out_dir: str | None = None
) -> DataFrame:
    """The URIs requested most and those answered 404 most on one day, from its folder of landed files.

    Returns ``ranking`` (``all`` or ``404``), ``rank`` from 1 to ``k``, ``total`` and
    ``request_uri``. The files are read and parsed once: what the rankings need and the
    unusable lines, with their reason, are written to the folders ``bad=false`` and
    ``bad=true`` of ``out_dir``. One count over the former then serves both rankings.
    """
    out_dir = out_dir or new_run_dir(spark, f"access_log_rankings_{day}")
    parsed = logs.parse_lines(logs.read_landed_folder(spark, landing_root, day), ["request_uri", "status"])
    bad = F.col("reason").isNotNull()
    narrow = parsed.select("request_uri", "status", "file_name", F.when(bad, F.col("line")).alias("line"), "reason", bad.alias("bad"))
    narrow.write.partitionBy("bad").parquet(out_dir)
    good = spark.read.schema(narrow.schema).parquet(out_dir).where(~F.col("bad"))
    totals = good.groupBy("request_uri").agg(F.count(F.lit(1)).alias("all"), F.count_if(logs.status_is(NOT_FOUND)).alias("404"))
    both = F.array(*[F.struct(F.lit(name).alias("ranking"), F.col(f"`{name}`").alias("total")) for name in ("all", "404")])
    ranked = totals.select("request_uri", F.inline(both)).where("total > 0")
    ranked = top_k_per_group(ranked, ["ranking"], [F.desc("total"), F.asc("request_uri")], k)
    return ranked.select("ranking", "rank", "total", "request_uri")


# By functions of the caller ---------------------------------------------------------------


def is_server_error(lines: pd.DataFrame) -> pd.Series:
    """Lines answered with a status from 500 to 599."""
    return lines["status"].between(500, 599)


def error_of_path(lines: pd.DataFrame) -> pd.DataFrame:
    """The page path of each line, one error, and the second of the request."""
    path = lines["request_uri"].str.split("?", n=1).str[0]
    return pd.DataFrame({"path": path, "errors": 1, "last_second": lines["second"].astype("float64")})


def add_errors(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
    """Two numbers of errors added up, with the later of their times."""
    return pd.DataFrame({"errors": a["errors"] + b["errors"], "last_second": np.fmax(a["last_second"], b["last_second"])})


def merge_lines(
    spark: SparkSession,
    root: str,
    accept: Callable[[pd.DataFrame], pd.Series],
    key_and_value: Callable[[pd.DataFrame], pd.DataFrame],
    merge: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
    schema: str,
    keys: Sequence[str],
    fields: Sequence[str] = logs.LOG_FIELDS,
    quarantine_dir: str | None = None,
) -> DataFrame:
    """A report on all good lines by a caller's functions: see :func:`merge_by_key`.

    The functions see the parsed ``fields`` and ``second``, the time of the request in
    seconds since 1970, if ``time_local`` is among them. Unusable lines are set aside in
    ``quarantine_dir``.
    """
    lines = _lines(spark, root)
    _set_aside(spark, lines, None, quarantine_dir)
    good = logs.good_lines(lines, fields, keep=())
    if "time_local" in fields:
        good = good.withColumn("second", F.unix_seconds(parse_access_time(F.col("time_local"))))
    return merge_by_key(good.drop("file_name", "line_no"), accept, key_and_value, merge, schema, keys)


def server_errors_by_path(spark: SparkSession, root: str, quarantine_dir: str | None = None) -> DataFrame:
    """Server errors per page path, and the time of the last one, to see which pages fail and whether they still do."""
    schema = "path string, errors long, last_second double"
    fields = ["request_uri", "status", "time_local"]
    errors = merge_lines(
        spark, root, is_server_error, error_of_path, add_errors, schema, ["path"], fields, quarantine_dir
    )
    return errors.select("path", "errors", F.timestamp_seconds(F.col("last_second").cast("long")).alias("last_error"))
