"""Visits, bursts and carts of single visitors. The log lines are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tallyworks.functions.tokens import split_tokens
from tallyworks.operators.user_functions import generate_rows
from tallyworks.plans import visits
from tallyworks.plans import visits_sql as Q
from tests.helpers import assert_same_rows

START = dt.datetime(2023, 5, 17, 9, tzinfo=dt.timezone.utc)
LOG = "log_day string, file_name string, line_no long, arrived_at timestamp, line string"


def store_lines(spark, root, lines):
    rows = [("20230517", "a.log", i, None, json.dumps(line) if isinstance(line, dict) else line) for i, line in enumerate(lines)]
    spark.createDataFrame(rows + rows[:3], LOG).write.parquet(str(root / "access_lines.parquet"))
    return str(root)


@pytest.fixture(scope="module")
def busy(spark, tmp_path_factory):
    """One client with a request every few minutes over days, others now and then; pauses of exactly 30 minutes occur."""
    pick, requests = random.Random(4), []
    for client in ("busy", "a", "b"):
        second = 0
        for _ in range(700 if client == "busy" else 60):
            second += pick.choice([0, 1, 60, 599, 600, 601, 1_799, 1_800, 1_801, 5_000])
            requests.append((client, second, f"/{pick.randint(0, 9)}"))
    line = lambda client, second, uri: {
        "remote_addr": client,
        "time_local": f"{START + dt.timedelta(seconds=second):%d/%b/%Y:%H:%M:%S +0000}",
        "request_uri": uri,
    }
    odd = [line(5, 0, "/x"), line(None, 0, "/x"), line("c", 0, "/x") | {"time_local": "today"}, "broken"]
    lines = [line(*r) for r in requests] + odd
    pick.shuffle(lines)
    return requests, store_lines(spark, tmp_path_factory.mktemp("busy"), lines)


def moment(second):
    return START.replace(tzinfo=None) + dt.timedelta(seconds=second)


def test_visits_equal_walking_through_the_requests(spark, busy):
    requests, root = busy
    expected, by_client = Counter(), defaultdict(list)
    for client, second, uri in requests:
        by_client[client].append((second, uri))
    for client, seen in by_client.items():
        visit = []
        for second, uri in [*sorted(seen), (10**9, "")]:
            if visit and second - visit[-1][0] > 1_800:
                expected[client, moment(visit[0][0]), moment(visit[-1][0]), len(visit), visit[0][1]] += 1
                visit = []
            visit.append((second, uri))
    assert Counter(map(tuple, visits.client_visits(spark, root).collect())) == expected


def test_bursts_equal_counting_from_every_request(spark, busy):
    requests, root = busy
    expected = {}
    for client in ("busy", "a", "b"):
        seconds = sorted(s for c, s, _ in requests if c == client)
        held = {s: sum(s <= t < s + 600 for t in seconds) for s in seconds}
        peak = max(held.values())
        expected[client] = len(seconds), peak, moment(min(s for s in held if held[s] == peak))
    assert {r["client"]: tuple(r)[1:] for r in visits.request_bursts(spark, root).collect()} == expected


def test_few_requests_are_searched_twice(spark):
    length = visits.WINDOWS_IN_STRETCH * 600
    found = spark.range(-length, 2 * length).select("id", visits.stretches(F.col("id"), 600).alias("seen")).collect()
    assert all(r["seen"] == ([r["id"] // length, r["id"] // length - 1] if r["id"] % length < 600 else [r["id"] // length]) for r in found)


def test_bursts_across_stretches(spark, tmp_path):
    length = visits.WINDOWS_IN_STRETCH * 600
    near = [-length - 1, -length, -600, -599, -1, 0, 1, 598, 599, 600, length - 600, length - 1, length, length + 598, length + 599]
    for name, seconds in {"some": near, "twice": near * 2}.items():
        (root := tmp_path / name).mkdir()
        epoch = dt.datetime(1970, 1, 1)
        time = lambda second: f"{epoch + dt.timedelta(seconds=second):%d/%b/%Y:%H:%M:%S +0000}"
        store_lines(spark, root, [{"remote_addr": "", "time_local": time(s), "request_uri": ""} for s in seconds])
        held = {s: sum(s <= t < s + 600 for t in seconds) for s in seconds}
        start = min(s for s in held if held[s] == max(held.values()))
        expected = ("", len(seconds), max(held.values()), epoch + dt.timedelta(seconds=start))
        assert [tuple(r) for r in visits.request_bursts(spark, str(root)).collect()] == [expected]


def test_cart_items():
    items = lambda body: list(visits.cart_items(body))
    assert items('{"cart":[{"sku":7,"qty":2},{"sku":7,"qty":1},{"qty":-3,"sku":0,"x":[]}]}') == [(7, 2), (7, 1), (0, -3)]
    assert items('{"cart":[1],"cart":[{"sku":1,"sku":2,"qty":3}]}') == [(2, 3)]
    passed = ['"7"', "7.0", "7e0", "true", "null", "2147483648", "[7]"]
    assert items('{"cart":[' + ",".join(f'{{"sku":{n},"qty":1}},{{"sku":1,"qty":{n}}}' for n in passed) + ',5,null,{"sku":1}]}') == []
    for body in [None, "", "-", "[]", '{"cart":{"sku":1,"qty":1}}', '{"cart":[{"sku":1,"qty":1}]', '{"cart":[{"sku":1,"qty":1}],"x":NaN}', "[" * 9_999]:
        assert items(body) == []


def test_own_generator_of_items(spark, tmp_path):
    bodies = ["a=1&b=2", "a=1&a=3", "-", 5, None]
    root = store_lines(spark, tmp_path, [{"request_uri": "/", "request_body": b} for b in bodies] + ["broken"])
    fields = lambda body: [(ord(part[0]), int(part[2:])) for part in body.split("&") if "=" in part]
    found = visits.cart_items_from_requests(spark, root, fields, str(tmp_path / "bad"))
    assert sorted(map(tuple, found.collect())) == [(97, 2, 5), (98, 1, 2)]
    assert [r["line"] for r in spark.read.parquet(str(tmp_path / "bad")).collect()] == ["broken"]


def test_generated_rows_equal_exploded_tokens(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/text_lines.parquet")
    generated = generate_rows(lines, lambda line: enumerate(line.split(" ")), "pos int, token string", ["line"])
    exploded = lines.select("*", split_tokens("line").alias("tokens")).selectExpr("file_name", "line_no", "line", "posexplode(tokens) AS (pos, token)")
    same = ["file_name", "line_no", "token"]
    a, b = (df.where("token != ''").select(same) for df in (generated, exploded))
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (visits.client_visits, Q.CLIENT_VISITS),
        (visits.request_bursts, Q.REQUEST_BURSTS),
        (visits.cart_items_from_requests, Q.CART_ITEMS),
    ],
)
def test_jobs_equal_their_statements(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)
