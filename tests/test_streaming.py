"""Stream jobs on small incoming files built by the test, run across a restart."""

from __future__ import annotations

import datetime as dt
import gzip
import json
from collections import Counter

import pytest

from tallyworks.sources.access_logs import LANDED_SCHEMA
from tallyworks.streaming import counts, landing
from tallyworks.streaming.sources import CountLog, access_line_stream, log_file_stream, run_to_end

T0 = dt.datetime(2024, 3, 1, 22, 30)


def log_line(uri, status, requested: dt.datetime, offset="+0000"):
    return json.dumps(
        {
            "remote_addr": "10.0.0.1",
            "time_local": requested.strftime("%d/%b/%Y:%H:%M:%S ") + offset,
            "request_uri": uri,
            "status": status,
        }
    )


def incoming_rows():
    """Made-up landed lines for the test, in arrival order, in two deliveries."""
    first = [
        ("20240301", "a.log", 1, T0, log_line("/x", 404, T0)),
        ("20240301", "a.log", 2, T0 + dt.timedelta(minutes=1), log_line("/y", "404", T0)),
        ("20240301", "a.log", 2, T0 + dt.timedelta(minutes=1), log_line("/y", "404", T0)),
        ("20240301", "a.log", 3, T0 + dt.timedelta(minutes=2), '{"remote_addr": "cut'),
        ("20240301", "a.log", 4, T0 + dt.timedelta(minutes=3), ""),
        ("20240301", "b.log.tmp", 1, T0 + dt.timedelta(minutes=4), log_line("/x", 404, T0)),
    ]
    second = [
        ("20240302", "c.log", 1, T0 + dt.timedelta(hours=2), log_line("/x", 200, T0 + dt.timedelta(hours=2))),
        ("20240302", "c.log", 2, T0 + dt.timedelta(hours=3), log_line("/x", 404, T0 + dt.timedelta(hours=1), "-0400")),
        ("20240302", "c.log", 3, T0 + dt.timedelta(hours=60), log_line("/z", 404, T0 + dt.timedelta(hours=3))),
        ("20240302", "c.log", 4, T0 + dt.timedelta(hours=61), log_line("/y", 404, T0 + dt.timedelta(hours=60))),
    ]
    return first, second


def run_twice(spark, tmp_path, start):
    first, second = incoming_rows()
    incoming = str(tmp_path / "incoming")
    spark.createDataFrame(first, LANDED_SCHEMA).coalesce(1).write.parquet(f"{incoming}/batch-0")
    run_to_end(start(access_line_stream(spark, incoming)))
    spark.createDataFrame(second, LANDED_SCHEMA).coalesce(1).write.parquet(f"{incoming}/batch-1")
    run_to_end(start(access_line_stream(spark, incoming)))
    run_to_end(start(access_line_stream(spark, incoming)))


def test_landing_every_line_once(spark, tmp_path):
    out, cp = str(tmp_path / "landed"), str(tmp_path / "cp")
    run_twice(spark, tmp_path, lambda s: landing.land_access_lines(s, out, cp))
    got = Counter(tuple(r) for r in landing.read_landed(spark, out).collect())
    first, second = incoming_rows()
    expected = Counter()
    seen = set()
    for _, name, no, arrived, line in first + second:
        if name.endswith(".log.tmp") or (name, no) in seen:
            continue
        seen.add((name, no))
        expected[(arrived.strftime("%Y%m%d"), arrived.strftime("%H"), line)] += 1
    assert got == expected


def test_landing_rolls_files(spark, tmp_path):
    sizes = [5, 90, 300, 5, 5, 40, 99, 100, 101, *[7] * 30]
    rows = [("20240301", "a.log", i, T0, "é" * (n // 2) + "x" * (n % 2)) for i, n in enumerate(sizes)]
    incoming = str(tmp_path / "in")
    spark.createDataFrame(rows, LANDED_SCHEMA).coalesce(1).write.parquet(f"{incoming}/batch-0")
    out = str(tmp_path / "out")
    run_to_end(
        landing.land_access_lines(
            access_line_stream(spark, incoming),
            out,
            str(tmp_path / "cp"),
            max_lines_per_file=10,
            max_bytes_per_file=100,
            state_partitions=1,
        )
    )
    files = [f.read_bytes() for f in (tmp_path / "out" / "dt=20240301" / "hr=22").rglob("*.txt")]
    assert sorted(len(line) for f in files for line in f.splitlines()) == sorted(sizes)
    assert all(len(f) <= 100 and f.count(b"\n") <= 10 or f.count(b"\n") == 1 for f in files)
    assert len(files) <= 14


def test_uri_counts_equal_batch_count(spark, tmp_path):
    table, cp = str(tmp_path / "t"), str(tmp_path / "cp")
    run_twice(spark, tmp_path, lambda s: counts.count_uris(s, table, cp))
    got = {r[0]: r[1] for r in counts.read_uri_counts(spark, table).collect()}
    assert got == {"/x": 3, "/y": 2, "/z": 1}
    bad = sorted((r["file_name"], r["line_no"], r["reason"]) for r in spark.read.parquet(f"{table}_bad").collect())
    assert bad == [("a.log", 3, "not_json"), ("a.log", 4, "empty")]


def test_not_found_by_hour_drops_only_too_late_lines(spark, tmp_path):
    table, cp = str(tmp_path / "t"), str(tmp_path / "cp")
    run_twice(spark, tmp_path, lambda s: counts.count_not_found_by_hour(s, table, cp))
    got = {r[0]: r[1] for r in counts.read_not_found_by_hour(spark, table).collect()}
    hour = dt.datetime(2024, 3, 1, 22)
    assert got == {hour: 2, dt.datetime(2024, 3, 2, 3): 1, dt.datetime(2024, 3, 4, 10): 1}


@pytest.mark.parametrize("restarts", [1])
def test_restart_without_new_files_adds_nothing(spark, tmp_path, restarts):
    table, cp = str(tmp_path / "t"), str(tmp_path / "cp")
    run_twice(spark, tmp_path, lambda s: counts.count_uris(s, table, cp))
    before = sorted(map(tuple, counts.read_uri_counts(spark, table).collect()))
    for _ in range(restarts):
        run_to_end(counts.count_uris(access_line_stream(spark, str(tmp_path / "incoming")), table, cp))
    assert sorted(map(tuple, counts.read_uri_counts(spark, table).collect())) == before


def test_landing_from_log_files_delivered_again(spark, tmp_path):
    logs, out, cp = tmp_path / "logs", str(tmp_path / "out"), str(tmp_path / "cp")

    def deliver(folder, name, text):
        (logs / folder).mkdir(parents=True, exist_ok=True)
        (logs / folder / name).write_text(text)

    run = lambda: run_to_end(landing.land_access_lines(log_file_stream(spark, str(logs)), out, cp))
    deliver("one", "2023-05-17-09.1.log", "l1\n\nl1\n")
    deliver("one", "2023-05-17-10.1.log.tmp", "open\n")
    run()
    deliver("two", "2023-05-17-09.1.log", "l1\n\nl1\n")
    deliver("two", "2023-05-17-10.1.log", "l1\rx\nend")
    run()
    run()
    found = sorted(map(tuple, landing.read_landed(spark, out).collect()))
    assert found == [("20230517", "09", ""), ("20230517", "09", "l1"), ("20230517", "09", "l1"), ("20230517", "10", "end"), ("20230517", "10", "l1\rx")]


def test_landing_from_compressed_log_files(spark, tmp_path):
    logs, out, cp = tmp_path / "logs", str(tmp_path / "out"), str(tmp_path / "cp")
    run = lambda: run_to_end(landing.land_access_lines(log_file_stream(spark, str(logs)), out, cp))
    (logs / "one").mkdir(parents=True)
    (logs / "one" / "2023-05-17-09.1.log").write_text("l1\nl1\n")
    run()
    (logs / "one" / "2023-05-17-09.1.log.gz").write_bytes(gzip.compress(b"l1\nl1\n"))
    (logs / "one" / "2023-05-17-10.1.log.gz").write_bytes(gzip.compress(b"l2\n\nl3"))
    (logs / "one" / "2023-05-17-11.1.log.tmp.gz").write_bytes(gzip.compress(b"open\n"))
    run()
    found = sorted(map(tuple, landing.read_landed(spark, out).collect()))
    assert found == [("20230517", "09", "l1"), ("20230517", "09", "l1"), ("20230517", "10", ""), ("20230517", "10", "l2"), ("20230517", "10", "l3")]


def test_a_copy_delivered_after_weeks_lands_once(spark, tmp_path):
    incoming, out, cp = (str(tmp_path / name) for name in ("in", "out", "cp"))
    old = ("20240301", "a.log", 1, T0, "old")
    later = [("20240401", "b.log", i, T0 + dt.timedelta(days=31 + i), f"new {i}") for i in range(3)]
    for i, rows in enumerate([[old], later[:1], later[1:], [old, later[2]], [old]]):
        spark.createDataFrame(rows, LANDED_SCHEMA).write.parquet(f"{incoming}/batch-{i}")
        run_to_end(landing.land_access_lines(access_line_stream(spark, incoming), out, cp))
    assert sorted(r["line"] for r in landing.read_landed(spark, out).collect()) == ["new 0", "new 1", "new 2", "old"]


def test_landing_keeps_carriage_returns_inside_lines(spark, tmp_path):
    rows = [("20240301", "a.log", 1, T0, "x\ry"), ("20240301", "a.log", 2, T0, "z")]
    incoming = str(tmp_path / "in")
    spark.createDataFrame(rows, LANDED_SCHEMA).coalesce(1).write.parquet(f"{incoming}/batch-0")
    out = str(tmp_path / "out")
    run_to_end(landing.land_access_lines(access_line_stream(spark, incoming), out, str(tmp_path / "cp")))
    assert sorted(r["line"] for r in landing.read_landed(spark, out).collect()) == ["x\ry", "z"]


@pytest.mark.parametrize(
    "start,read,sql",
    [
        ("land", "landed", "LANDED_BY_ARRIVAL_HOUR"),
        ("uris", "uri_counts", "URI_TOTALS"),
        ("not_found", "not_found", "NOT_FOUND_BY_HOUR_WITHIN_48H"),
    ],
)
def test_streams_over_whole_table_equal_batch_statement(spark, odd, tmp_path, start, read, sql):
    from tallyworks.plans import access_log_sql as Q
    from tests.helpers import assert_same_rows

    incoming = str(tmp_path / "in")
    lines = spark.read.parquet(f"{odd}/access_lines.parquet")
    lines.write.parquet(f"{incoming}/batch-0")
    out, cp = str(tmp_path / "out"), str(tmp_path / "cp")
    stream = access_line_stream(spark, incoming)
    if start == "land":
        run_to_end(landing.land_access_lines(stream, out, cp))
        result = landing.read_landed(spark, out)
    elif start == "uris":
        run_to_end(counts.count_uris(stream, out, cp))
        result = counts.read_uri_counts(spark, out)
    else:
        run_to_end(counts.count_not_found_by_hour(stream, out, cp))
        result = counts.read_not_found_by_hour(spark, out)
    assert_same_rows(result, odd, getattr(Q, sql))


def test_compacted_count_log_reads_the_same(spark, tmp_path):
    log = CountLog(str(tmp_path / "t"), "k", "STRING", "n")
    rows = lambda text: spark.createDataFrame([(k,) for k in text], "k string")
    read = lambda: sorted(map(tuple, log.read(spark).collect()))
    log.write_batch(rows("aab"), 0)
    log.write_batch(rows("a"), 1)
    log.write_batch(rows("a"), 1)  # run again after a failure
    assert read() == [("a", 3), ("b", 1)]
    assert log.compact(spark) == 1
    assert read() == [("a", 3), ("b", 1)]
    log.write_batch(rows("bc"), 2)
    assert read() == [("a", 3), ("b", 2), ("c", 1)]
    assert "PartitionFilters" in log.read(spark)._jdf.queryExecution().executedPlan().toString()


def test_reports_run_on_landed_output(spark, odd, tmp_path):
    from tallyworks.operators.ranking import top_k_frequent
    from tallyworks.sources.access_logs import good_lines

    incoming = str(tmp_path / "in")
    lines = spark.read.parquet(f"{odd}/access_lines.parquet")
    lines.write.parquet(f"{incoming}/batch-0")
    out = str(tmp_path / "out")
    run_to_end(landing.land_access_lines(access_line_stream(spark, incoming), out, str(tmp_path / "cp")))
    landed = landing.landed_as_lines(spark, out, day="20240306")
    plan = landed._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan
    from_landing = top_k_frequent(good_lines(landed, ["request_uri"], keep=()), "request_uri", 1000)
    arrived_that_day = lines.where("date_format(arrived_at, 'yyyyMMdd') = '20240306'")
    from_table = top_k_frequent(good_lines(arrived_that_day, ["request_uri"], keep=()), "request_uri", 1000)
    assert sorted(map(tuple, from_landing.collect())) == sorted(map(tuple, from_table.collect()))


def test_compacting_a_landed_day_keeps_every_line(spark, tmp_path):
    import os

    rows = [("20240301", "a.log", i, T0 + dt.timedelta(minutes=i), f"line {i}") for i in range(1, 121)]
    incoming = str(tmp_path / "in")
    for part in range(4):
        spark.createDataFrame(rows[part * 30:(part + 1) * 30], LANDED_SCHEMA).coalesce(1).write.parquet(
            f"{incoming}/batch-{part}"
        )
    out = str(tmp_path / "out")
    run_to_end(landing.land_access_lines(access_line_stream(spark, incoming, max_files_per_trigger=1), out,
                                         str(tmp_path / "cp")))
    compacted = str(tmp_path / "compacted")
    before = sorted(map(tuple, landing.read_landed(spark, out).where("dt = '20240301'").collect()))
    assert landing.compact_landed_hours(spark, out, compacted, "20240301", max_lines_per_file=50) == len(before) == 89
    after = spark.read.schema("value STRING, dt STRING, hr STRING").option("lineSep", "\n").text(compacted)
    assert sorted((r["dt"], r["hr"], r["value"]) for r in after.collect()) == before
    for hour in os.listdir(os.path.join(compacted, "dt=20240301")):
        folder = os.path.join(compacted, "dt=20240301", hour)
        sizes = [len(open(os.path.join(folder, f)).read().splitlines()) for f in os.listdir(folder) if f.endswith(".txt")]
        assert max(sizes) <= 50 and len(sizes) <= 2


def test_compacting_an_empty_log_does_nothing(spark, tmp_path):
    log = CountLog(str(tmp_path / "t"), "k", "STRING", "n")
    log.write_batch(spark.createDataFrame([], "k string"), 0)
    assert log.compact(spark) in (-1, 0)
    assert log.read(spark).count() == 0
