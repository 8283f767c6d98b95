"""Landed web-server access logs.

The collector lands every line it receives in a file named
``yyyy-MM-dd-HH.<counter>.log`` inside a folder per arrival day (``log_day``);
the file of the current hour is still open and ends in ``.log.tmp``. The
``access_lines`` table holds one row per landed line: ``log_day``, ``file_name``,
``line_no``, ``arrived_at`` and the raw ``line``. A re-delivered line repeats
its row exactly, so (``file_name``, ``line_no``) identifies a line.

Each line is one JSON object written by the web server. A line is *good* when it
is a complete JSON object whose ``request_uri`` is a JSON string; other lines are
set aside with a reason (``empty``, ``not_json``, ``no_uri``). Status codes may be
written as a number (404) or as digit text ("404"); both mean the same.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyworks.functions.text import is_wrapped_object, json_objects, json_text, json_whole_number

# The fields the web server writes on every access-log line, in line order.
LOG_FIELDS = (
    "remote_addr",
    "http_x_forwarded_for",
    "remote_user",
    "time_local",
    "server_protocol",
    "request_time",
    "request_method",
    "request_uri",
    "status",
    "body_bytes_sent",
    "http_token",
    "http_referer",
    "http_user_agent",
    "request_body",
)

# Fields read as whole numbers (a JSON number or a digit string).
NUMERIC_FIELDS = ("status", "body_bytes_sent")

# The field the typed log table leaves out.
DROPPED_FIELD = "remote_user"

COMPLETED_SUFFIX = ".log"

# Reasons a landed line cannot be used, in the order they are tested.
REASON_EMPTY = "empty"
REASON_NOT_JSON = "not_json"
REASON_NO_URI = "no_uri"

LANDED_SCHEMA = T.StructType(
    [
        T.StructField("log_day", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)


def camel_case(name: str) -> str:
    """``http_x_forwarded_for`` -> ``httpXForwardedFor``."""
    head, *rest = name.split("_")
    return head + "".join(part[:1].upper() + part[1:] for part in rest)


def line_schema(fields: Iterable[str] = LOG_FIELDS, strings: Iterable[str] = ()) -> T.StructType:
    """Declared schema of one line, so reading needs no inference pass.

    Fields are read as text. ``request_uri``, the numeric fields and those in
    ``strings`` are read as VARIANT, which tells a JSON string from a number or object.
    """
    kinds = {"request_uri", *NUMERIC_FIELDS, *strings}
    wanted = {"request_uri", *fields, *strings}
    declared = [
        T.StructField(name, T.VariantType() if name in kinds else T.StringType()) for name in LOG_FIELDS if name in wanted
    ]
    return T.StructType(declared)


def completed_lines(lines: DataFrame, day: str | None = None) -> DataFrame:
    """Rows of completed ``.log`` files, optionally of one landing day.

    Both predicates reach the Parquet scan as pushed filters, so row groups of
    other days and of still-open files are skipped.
    """
    selected = lines.where(F.col("file_name").endswith(COMPLETED_SUFFIX))
    return selected if day is None else selected.where(F.col("log_day") == F.lit(day))


def parse_lines(
    lines: DataFrame, fields: Iterable[str] = LOG_FIELDS, line_col: str = "line", strings: Iterable[str] = ()
) -> DataFrame:
    """Add the parsed fields (snake-case names) and ``reason`` (NULL for good lines).

    Text fields keep their JSON-decoded text; those in ``strings`` are NULL unless
    they are JSON strings. ``status`` and ``body_bytes_sent`` become BIGINT when
    written as an integer number or digit string, else NULL.

    The JSON is parsed once per line: the parsed struct comes out of a generator
    (``inline``), which the optimizer does not inline into the later filter and
    projection, so the filter on ``reason`` and the field extraction share one
    parse. Only ``fields`` are declared, so the parser skips the values of the
    others; ``request_uri`` is always read because it decides whether a line is good.
    """
    strings = {"request_uri", *strings}
    fields = [name for name in LOG_FIELDS if name in set(fields)]
    raw = F.col(line_col)
    objects = json_objects(raw, line_schema(fields, strings))
    frame = lines.select("*", F.inline(F.array(F.struct(objects.alias("_objects")))))
    frame = frame.withColumn("_json", F.get("_objects", F.lit(0)))
    uri_kind = F.schema_of_variant(F.col("_json.request_uri"))
    reason = (
        F.when(raw.rlike(r"(?U)^\s*$"), F.lit(REASON_EMPTY))
        .when(~is_wrapped_object(raw, F.col("_objects")), F.lit(REASON_NOT_JSON))
        .when(F.coalesce(uri_kind, F.lit("")) != F.lit("STRING"), F.lit(REASON_NO_URI))
    )
    columns = []
    for name in fields:
        value = F.col(f"_json.{name}")
        if name in strings:
            value = json_text(value)
        elif name in NUMERIC_FIELDS:
            value = json_whole_number(value)
        columns.append(value.alias(name))
    return frame.select(*lines.columns, *columns, reason.alias("reason"))


def good_lines(
    lines: DataFrame,
    fields: Iterable[str],
    day: str | None = None,
    keep: Iterable[str] = ("log_day",),
    strings: Iterable[str] = (),
) -> DataFrame:
    """Good lines of completed files, one row per (file_name, line_no).

    Only ``fields`` (parsed, snake-case) and ``keep`` (landed columns) are carried
    into the de-duplicating shuffle, which keeps it narrow. Of the fields, those in
    ``strings`` are NULL unless they are JSON strings.
    """
    fields = list(fields)
    parsed = parse_lines(completed_lines(lines, day), fields, strings=strings)
    cols = list(dict.fromkeys(["file_name", "line_no", *keep, *fields]))
    # Copies of a line are equal in every column, and are combined inside each task before the shuffle.
    return parsed.where(F.col("reason").isNull()).select(*cols).distinct()


def bad_lines(lines: DataFrame, day: str | None = None) -> DataFrame:
    """Lines of completed files that cannot be used, one per position, with the reason."""
    parsed = parse_lines(completed_lines(lines, day), ())
    return parsed.where(F.col("reason").isNotNull()).select("log_day", "file_name", "line_no", "line", "reason").distinct()


def status_is(code: int) -> Column:
    """True for lines whose status equals ``code`` (number or digit text)."""
    return F.coalesce(F.col("status") == F.lit(code), F.lit(False))


def typed_log_columns() -> list[Column]:
    """The typed log table's columns: camel-case names, ``remote_user`` left out."""
    return [F.col(name).alias(camel_case(name)) for name in LOG_FIELDS if name != DROPPED_FIELD]


def typed_field_names() -> list[str]:
    """Snake-case fields that the typed log table keeps."""
    return [name for name in LOG_FIELDS if name != DROPPED_FIELD]


def read_landed_folder(spark: SparkSession, root: str, day: str) -> DataFrame:
    """Landed lines of one day read from a folder tree ``root/<day>/*.log``.

    Only completed ``.log`` files are read, not those still open (``.log.tmp``). A
    missing folder fails the job; one without completed files has no lines. Every physical line is its own line: ``line_no`` is a position
    id unique within the read (increasing in file order within each split), so
    the per-position de-duplication of the reports keeps every line.
    """
    reader = spark.read.option("lineSep", "\n").option("pathGlobFilter", f"*{COMPLETED_SUFFIX}")
    text = reader.text(f"{root.rstrip('/')}/{day}")
    return text.select(
        F.lit(day).alias("log_day"),
        F.col("_metadata.file_name").alias("file_name"),
        F.monotonically_increasing_id().alias("line_no"),
        F.lit(None).cast("timestamp").alias("arrived_at"),
        F.col("value").alias("line"),
    )
