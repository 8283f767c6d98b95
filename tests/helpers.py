"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

PROJECT_TABLES = (
    "access_lines",
    "text_lines",
    "person_lines",
    "people_json",
    "employees",
    "kv_lines",
    "free_orders",
    "order_details",
    "later_order_status",
    "detail_page_views",
    "product_status",
)


def norm_value(value):
    """Make Spark and DuckDB values comparable."""
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dict):
        return tuple(norm_value(v) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(norm_value(v) for v in value)
    if isinstance(value, (list, tuple)):
        return tuple(norm_value(v) for v in value)
    return value


def norm_rows(rows) -> list[tuple]:
    return [tuple(norm_value(v) for v in row) for row in rows]


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with the project tables under ``root`` registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_same_rows(df, root: str, sql: str, ordered: bool = False) -> None:
    """The Spark result equals the DuckDB statement: same columns, same rows (as multisets unless ordered)."""
    cols, expected = duckdb_rows(root, sql)
    assert df.columns == cols, (df.columns, cols)
    actual = norm_rows(df.collect())
    expected = norm_rows(expected)
    if ordered:
        assert actual == expected
    else:
        assert Counter(actual) == Counter(expected), (
            list((Counter(actual) - Counter(expected)).items())[:5],
            list((Counter(expected) - Counter(actual)).items())[:5],
        )
