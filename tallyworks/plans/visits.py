"""What single visitors do: their visits, their densest bursts of requests, and what they put into their carts."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyworks.functions.timefmt import parse_access_time
from tallyworks.operators.user_functions import generate_rows
from tallyworks.session import new_run_dir
from tallyworks.sinks import write_parquet_new
from tallyworks.sources import access_logs as logs
from tallyworks.sources.tables import read_table

HOUR = 3_600

# Stretches of time in which bursts are searched apart. Longer ones copy fewer requests, shorter ones part a busy client's more finely.
WINDOWS_IN_STRETCH = 4


def timed_requests(spark: SparkSession, root: str) -> DataFrame:
    """``client``, ``second`` (since 1970) and ``request_uri`` of every good line that has all three."""
    fields = ["remote_addr", "time_local", "request_uri"]
    good = logs.good_lines(read_table(spark, root, "access_lines"), fields, keep=(), strings=fields)
    timed = good.select(F.col("remote_addr").alias("client"), F.unix_seconds(parse_access_time(F.col("time_local"))).alias("second"), "request_uri")
    return timed.where(F.col("client").isNotNull() & F.col("second").isNotNull())


def client_visits(spark: SparkSession, root: str, pause_minutes: int = 30) -> DataFrame:
    """Each client's visits: requests of which none comes more than ``pause_minutes`` after the one before.

    One row per visit: ``client``, ``started_at``, ``ended_at``, ``requests`` and
    ``entry_uri``, the page requested first (of several in that second, the smallest).

    Requests are grouped hour by hour first, so those of a very busy client are put in
    order by many tasks. What is left of each hour is then joined across its borders.
    """
    hour, pause = F.floor(F.col("second") / HOUR), pause_minutes * 60
    requests = timed_requests(spark, root).select(
        "client", hour.alias("hour"), "second", F.col("second").alias("last"), F.lit(1).alias("requests"), F.struct("second", "request_uri").alias("entry")
    )
    parts = join_close(requests, ["client", "hour"], pause)
    visits = join_close(parts, ["client"], pause)
    return visits.select(
        "client",
        F.timestamp_seconds("second").alias("started_at"),
        F.timestamp_seconds("last").alias("ended_at"),
        "requests",
        F.col("entry.request_uri").alias("entry_uri"),
    )


def join_close(spans: DataFrame, keys: list[str], pause: int) -> DataFrame:
    """Join spans of equal ``keys``, from ``second`` to ``last``, that are at most ``pause`` seconds apart."""
    in_order = Window.partitionBy(*keys).orderBy("second", "last")
    starts = F.coalesce(F.col("second") - F.lag("last").over(in_order) > pause, F.lit(False))
    numbered = spans.withColumn("starts", starts.cast("int")).withColumn("number", F.sum("starts").over(in_order))
    joined = numbered.groupBy(*keys, "number").agg(
        F.min("second").alias("second"), F.max("last").alias("last"), F.sum("requests").alias("requests"), F.min("entry").alias("entry")
    )
    return joined.drop("number")


def stretches(second: Column, width: int) -> Column:
    """The stretches of time that need to see a request: its own and, within ``width`` seconds of its start, the one before."""
    length = WINDOWS_IN_STRETCH * width
    return F.array_distinct(F.array(F.floor(second / length), F.floor((second - width) / length)))


def request_bursts(spark: SparkSession, root: str, window_minutes: int = 10) -> DataFrame:
    """Each client's densest burst: the most requests that any ``window_minutes`` hold, and when they first do.

    One row per client: ``requests`` (all of them), ``peak`` and ``peak_start``. A request
    exactly one window after the first is outside. Time is cut into stretches of a few windows,
    each of which also sees the first window of the next, so a busy client is searched by many tasks.
    """
    width = window_minutes * 60
    seconds = timed_requests(spark, root).groupBy("client", "second").agg(F.count(F.lit(1)).alias("requests"))
    seen_by = stretches(F.col("second"), width)
    placed = seconds.withColumn("own", F.get(seen_by, F.lit(0))).withColumn("stretch", F.explode(seen_by))
    ahead = Window.partitionBy("client", "stretch").orderBy("second").rangeBetween(0, width - 1)
    counted = placed.withColumn("held", F.sum("requests").over(ahead)).where("own = stretch")
    best = F.max(F.struct("held", (-F.col("second")).alias("earliest"))).alias("best")
    clients = counted.groupBy("client").agg(F.sum("requests").alias("requests"), best)
    return clients.select(
        "client", "requests", F.col("best.held").alias("peak"), F.timestamp_seconds(-F.col("best.earliest")).alias("peak_start")
    )


def cart_items(body: str | None) -> Iterator[tuple[int, int]]:
    """``sku`` and ``qty`` of the items in a posted cart, such as ``{"cart": [{"sku": 7, "qty": 2}]}``.

    Both have to be whole numbers of 32 bits. Anything else in the cart is passed over, and
    so is a body that is not one JSON object.
    """

    def refuse(text: str) -> None:
        raise ValueError(text)

    try:
        posted = json.loads(body or "", parse_constant=refuse)
    except (ValueError, RecursionError):
        return
    cart = posted.get("cart") if isinstance(posted, dict) else None
    for item in cart if isinstance(cart, list) else []:
        numbers = (item.get("sku"), item.get("qty")) if isinstance(item, dict) else ()
        if numbers and all(type(n) is int and -(1 << 31) <= n < 1 << 31 for n in numbers):
            yield numbers


def cart_items_from_requests(
    spark: SparkSession,
    root: str,
    items: Callable[[str | None], Iterable[tuple[int, int]]] = cart_items,
    quarantine_dir: str | None = None,
) -> DataFrame:
    """Which items visitors put into their carts: per ``sku``, the ``requests`` with it and their ``quantity``.

    ``items`` turns the text of a request's body into any number of rows. Unusable log
    lines are set aside in ``quarantine_dir``.
    """
    lines = read_table(spark, root, "access_lines")
    write_parquet_new(logs.bad_lines(lines), quarantine_dir or new_run_dir(spark, "access_log_bad_carts"))
    posted = logs.good_lines(lines, ["request_body"], keep=(), strings=["request_body"]).where("request_body IS NOT NULL")
    found = generate_rows(posted, items, "sku long, qty long", ["request_body"])
    per_request = found.groupBy("sku", "file_name", "line_no").agg(F.sum("qty").alias("qty"))
    return per_request.groupBy("sku").agg(F.count(F.lit(1)).alias("requests"), F.sum("qty").alias("quantity"))
