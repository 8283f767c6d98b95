"""Lines and reruns that are easily misjudged. All inputs are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tallyworks.operators.sketches import approx_distinct, heavy_hitters
from tallyworks.plans import access_log, salaries
from tallyworks.sinks import RunTable
from tallyworks.sources.access_logs import parse_lines
from tallyworks.sources.people_json import parse_people
from tallyworks.streaming import counts, landing
from tallyworks.streaming.sources import access_line_stream, run_to_end

LOG = "log_day string, file_name string, line_no long, arrived_at timestamp, line string"
OBJECTS = {
    '{"request_uri":"/a","name":"x"}': True,
    '{"request_uri":"/a","name":"x"}\r': True,
    '\t{"request_uri":"/a","name":"x"} \t': True,
    '{"request_uri":"/a"} {"x":1}': False,
    '{"request_uri":"/a"},{"x":1}': False,
    '{"request_uri":"/a"}}': False,
    '{"request_uri":"/a"}]': False,
    '{"request_uri":"/a"}] [{"x":1}': False,
    "{'request_uri':'/a'}": False,
    '{"request_uri":"/a"': False,
    '[{"request_uri":"/a"}]': False,
    '{"request_uri":"/a","x":NaN}': False,
    '{"request_uri":"/a","x":[-Infinity]}': False,
    '{"request_uri":"/a","x":-1.5e3}': True,
    '"text"': False,
    "12": False,
}


def test_only_one_complete_object_is_good(spark):
    lines = spark.createDataFrame([(line,) for line in OBJECTS], "line string")
    logs = {r["line"]: r["reason"] for r in parse_lines(lines, ["request_uri"]).collect()}
    assert logs == {line: None if good else "not_json" for line, good in OBJECTS.items()}
    persons = {r["line"]: not r["bad"] for r in parse_people(lines).collect()}
    assert persons == OBJECTS


def test_blanks_around_an_object_are_no_part_of_it(spark, capsys):
    good = ['{"request_uri":"/"}', ' \t{"request_uri":"/"}\r\n', '{"request_uri":"/"} ', '\r{"request_uri":"/"}']
    bad = ["{", "}", "{}}", '\u00a0{"request_uri":"/"}', '{"request_uri":"/"}\f', '[{"request_uri":"/"}]', None]
    parsed = parse_lines(spark.createDataFrame([(line,) for line in good + bad], "line string"), ["request_uri"])
    assert [r["reason"] for r in parsed.collect()] == [None] * len(good) + ["not_json"] * len(bad)
    parsed.explain()
    assert "StartsWith(line#" in capsys.readouterr().out  # the line as it is comes before the trimmed one


def test_status_is_a_number_or_digits(spark):
    values = {"404": 404, '"404"': 404, "-7": -7, '"-7"': None, "404.0": None, "4e2": None, "[404]": None, "true": None, '"+404"': None, '"404\\n"': None, '"404 "': None, "null": None}
    lines = spark.createDataFrame([(f'{{"request_uri":"/a","status":{v}}}',) for v in values], "line string")
    assert [r["status"] for r in parse_lines(lines, ["status"]).collect()] == list(values.values())


def test_a_link_needs_a_referer_that_is_a_string(spark, tmp_path):
    referers = ['"/from"', '"5"', "5", '{"a":1}', "null", '"-"', '""', "true"]
    lines = [f'{{"request_uri":"/gone","status":404,"http_referer":{r},"remote_addr":"x"}}' for r in referers]
    rows = [("20230517", "a.log", i, None, line) for i, line in enumerate(lines)]
    spark.createDataFrame(rows, LOG).write.parquet(str(tmp_path / "access_lines.parquet"))
    links = access_log.broken_links(spark, str(tmp_path)).collect()
    assert sorted(r["http_referer"] for r in links) == ["/from", "5"]


def test_csv_keeps_names_as_they_are(spark, tmp_path):
    names = [" Ann ", "two\nlines", 'say "hi"', "back\\slash", "a;b", "", None, "\ttab"]
    spark.createDataFrame([(n, i) for i, n in enumerate(names)], "name string, salary long").write.parquet(
        str(tmp_path / "employees.parquet")
    )
    back = salaries.csv_round_trip(spark, str(tmp_path), str(tmp_path / "csv")).collect()
    assert [r["name"] for r in sorted(back, key=lambda r: r["salary"])] == names


def test_distinct_estimate_counts_empty_text(spark):
    df = spark.createDataFrame([("",), ("a",), (None,)], "v string")
    assert df.agg(approx_distinct(F.col("v"))).first()[0] == 2
    assert df.where("v = ''").agg(approx_distinct(F.col("v"))).first()[0] == 1


def test_heavy_hitters_refuse_a_share_they_cannot_serve(spark):
    with pytest.raises(ValueError):
        heavy_hitters(spark.createDataFrame([("a",)], "v string"), "v", 1e-6)


def test_compacting_a_day_again_leaves_nothing_old(spark, tmp_path):
    good, bad = '{"request_uri":"/a"}', "broken"
    table = str(tmp_path / "table")
    for run, (first, second) in enumerate([(good, bad), (bad, good)]):
        root = tmp_path / f"run{run}"
        rows = [("20230517", "a.log", 1, None, first), ("20230518", "b.log", 1, None, second)]
        spark.createDataFrame(rows, LOG).write.parquet(str(root / "access_lines.parquet"))
        days = ["20230517"] if run else None
        days_of = lambda df: sorted(r["log_day"] for r in df.collect())
        found = days_of(access_log.compact_logs_to_table(spark, str(root), days, table))
        aside = days_of(access_log.read_set_aside(spark, f"{table}_bad"))
        assert (found, aside) == ((["20230517"], ["20230518"]), ([], ["20230517", "20230518"]))[run]


def test_unfinished_run_is_not_seen(spark, tmp_path):
    table = RunTable(str(tmp_path / "t"), "v long", "day")
    rows = lambda *r: spark.createDataFrame(list(r), "day string, v long")
    table.replace(rows(("a", 1), ("b", 2)), ["a", "b"])
    # What a run leaves that is lost before it names its partitions.
    rows(("a", 9)).write.partitionBy("day").parquet(str(tmp_path / "t/rows/run=99999999999999999999-lost"))
    assert sorted(map(tuple, table.read(spark).select("day", "v").collect())) == [("a", 1), ("b", 2)]
    table.replace(rows().where("false"), ["a"])
    assert [tuple(r) for r in table.read(spark).select("day", "v").collect()] == [("b", 2)]


def test_streams_lose_no_late_or_misdated_line(spark, tmp_path):
    noon = dt.datetime(2023, 5, 17, 12, tzinfo=dt.timezone.utc)
    line = lambda time: f'{{"request_uri":"/a","status":404,"time_local":"{time:%d/%b/%Y:%H:%M:%S} +0000"}}'
    ahead, behind = noon + dt.timedelta(days=30), noon - dt.timedelta(hours=2)
    batches = [
        [("20230517", "a.log", 1, noon, line(ahead)), ("20230517", "a.log", 1, noon, line(ahead))],
        [("20230517", "b.log", 1, behind, line(behind)), ("20230517", "a.log", 1, noon, line(ahead))],
    ]
    incoming, out, table = (str(tmp_path / name) for name in ("incoming", "landed", "hours"))
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, LOG).write.parquet(f"{incoming}/batch-{i}")
        run_to_end(landing.land_access_lines(access_line_stream(spark, incoming), out, f"{out}_state"))
        run_to_end(counts.count_not_found_by_hour(access_line_stream(spark, incoming), table, f"{table}_state"))
    assert sorted(r["hr"] for r in landing.read_landed(spark, out).collect()) == ["10", "12"]
    assert sorted(r["not_found"] for r in counts.read_not_found_by_hour(spark, table).collect()) == [1, 1]
