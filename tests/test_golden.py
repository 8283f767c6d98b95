"""Small inputs made up for these tests, with results worked out by hand."""

from __future__ import annotations

import json

import pytest

from tallyworks.plans import access_log, people, salaries, warehouse

# Requests of one day in two files: how often each page was asked for, and answered with 404.
HITS = {"/shop/lamps?page=2": (5, 0), "/shop/rugs": (3, 3), "/img/logo.svg": (3, 1), "/cart": (1, 0), "/retired": (0, 4)}


def log_line(uri: str, status: object) -> str:
    fields = {"remote_addr": "198.51.100.7", "remote_user": "-", "request_uri": uri, "status": status}
    return json.dumps(fields | {"http_referer": "-", "http_user_agent": "test client, v1", "body_bytes_sent": "52"})


@pytest.fixture(scope="module")
def log_root(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("small_logs")
    lines = [log_line(uri, 200) for uri, (found, _) in HITS.items() for _ in range(found)]
    lines += [log_line(uri, "404") for uri, (_, missing) in HITS.items() for _ in range(missing)]
    rows = [("20230517", f"2023-05-17-09.{i % 2}.log", i, None, line) for i, line in enumerate(lines)]
    schema = "log_day string, file_name string, line_no long, arrived_at timestamp, line string"
    spark.createDataFrame(rows, schema).write.parquet(str(root / "access_lines.parquet"))
    return str(root)


def test_top_uris_rank_by_count_then_name(spark, log_root):
    got = [tuple(r) for r in access_log.top_uris(spark, log_root, day="20230517").collect()]
    assert got == [(6, "/shop/rugs"), (5, "/shop/lamps?page=2"), (4, "/img/logo.svg"), (4, "/retired"), (1, "/cart")]


def test_top_404_uris_cut_off_after_k(spark, log_root):
    got = [tuple(r) for r in access_log.top_404_uris(spark, log_root, day="20230517", k=2).collect()]
    assert got == [(4, "/retired"), (3, "/shop/rugs")]


def test_dash_stays_text(spark, log_root, tmp_path):
    typed = access_log.normalize_access_log(spark, log_root, day="20230517", out_dir=str(tmp_path / "t"))
    row = typed.first()
    assert row["httpReferer"] == "-" and row["bodyBytesSent"] == 52 and "remoteUser" not in typed.columns


@pytest.fixture(scope="module")
def people_root(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("small_people")

    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(str(root / f"{name}.parquet"))

    persons = ["41,Oona,24", "17,Ravi,25", "88,Mete,31", "5,Ilse,36", "62,Juno,35,Lund"]
    write("person_lines", [("staff.csv", i, line) for i, line in enumerate(persons, 1)], "file_name string, line_no long, line string")
    records = ['{"name":"Tove","age":13}', '{"name":"Emeka","age":21}', '{"name":"Priya","age":"58"}', '{"name":"Lou"}', '{"age":13}']
    write("people_json", [(line,) for line in records], "line string")
    write("employees", [("Tove", 2100), ("Emeka", None), ("Lou", 2500), (None, 3200)], "name string, salary long")
    write("kv_lines", [(f"{key}\u0001val_{key}",) for key in (1, 120, 1, 99, 7, 300)], "line string")
    return str(root)


def test_age_range_includes_both_ends(spark, people_root):
    assert sorted(r[0] for r in people.people_in_age_range(spark, people_root).collect()) == ["Juno", "Mete", "Ravi"]


def test_json_people(spark, people_root):
    older = {tuple(r) for r in people.people_age_plus_one(spark, people_root).collect()}
    assert older == {("Tove", 14), ("Emeka", 22), ("Priya", 59), ("Lou", None), (None, 14)}
    assert [tuple(r) for r in people.people_older_than(spark, people_root).collect()] == [("Priya", 58)]
    assert sorted(r[1] for r in people.people_count_by_age(spark, people_root).collect()) == [1, 1, 1, 2]


def test_average_salary_skips_unknown_ones(spark, people_root):
    assert salaries.average_salary(spark, people_root).first()[0] == 2600.0
    assert salaries.salary_average_custom_aggregate(spark, people_root).first()[0] == 2600.0


def test_warehouse_joins_each_repeat_of_a_key(spark, people_root):
    joined = sorted(row[0] for row in warehouse.warehouse_lookup(spark, people_root).collect())
    assert joined == [1, 1, 7, 99]
    assert warehouse.warehouse_row_count(spark, people_root).first()[0] == 6
