"""Jobs run straight from raw files, as written by web servers, editors and exports."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from tallyworks.plans import access_log, people, warehouse, words


def test_rankings_from_landed_files(spark, tmp_path):
    day = tmp_path / "landing" / "20240306"
    day.mkdir(parents=True)
    # Made-up access-log lines for the test.
    lines = [json.dumps({"request_uri": u, "status": s}) for u, s in
             [("/a", 200), ("/a", 404), ("/b", "404"), ("/a", 200), ("/c", 404), ("/b", 404)]]
    (day / "2024-03-06-10.1.log").write_text("\n".join(lines[:4]) + "\n{broken\n")
    (day / "2024-03-06-11.2.log").write_text("\n".join(lines[4:]) + "\n")
    (day / "2024-03-06-12.3.log.tmp").write_text(json.dumps({"request_uri": "/open"}) + "\n")
    root = str(tmp_path / "landing")
    assert [tuple(r) for r in access_log.top_uris_of_landed_files(spark, root, "20240306").collect()] == [
        (3, "/a"), (2, "/b"), (1, "/c")]
    assert [tuple(r) for r in access_log.top_uris_of_landed_files(spark, root, "20240306", status=404).collect()] == [
        (2, "/b"), (1, "/a"), (1, "/c")]
    with pytest.raises(Exception):
        access_log.top_uris_of_landed_files(spark, root, "20240307").collect()


def test_words_from_text_files(spark, tmp_path):
    (tmp_path / "a.txt").write_text("b a  a\nb\n\n")
    (tmp_path / "b.txt").write_text("a c\n")
    got = words.top_words_in_files(spark, str(tmp_path / "*.txt"), k=3, run_time=dt.datetime(2024, 1, 1),
                                   out_root=str(tmp_path / "out"))
    assert [tuple(r) for r in got.collect()] == [(3, "a"), (2, ""), (2, "b")]


def test_people_from_files(spark, tmp_path):
    # Made-up person records for the test.
    (tmp_path / "person.txt").write_text("1,Ann,20\n2,Bo,29\n3, Cy ,25\nbad line\n6,Flo,40")
    assert sorted(r[0] for r in people.people_in_age_range_in_files(spark, str(tmp_path / "person.txt")).collect()) == [
        "Bo", "Cy"]
    assert people.person_records_in_files(spark, str(tmp_path / "person.txt")).count() == 4
    (tmp_path / "people.json").write_text('{"name":"Michael"}\n{"name":"Andy", "age":30}\n{"name":"Justin", "age":19}\n')
    assert sorted(r["age"] or 0 for r in people.people_in_json_files(spark, str(tmp_path / "people.json")).collect()) == [
        0, 19, 30]


def test_warehouse_from_data_file(spark, tmp_path):
    (tmp_path / "kv1.txt").write_text("".join(f"{k}\u0001val_{k}\n" for k in (238, 86, 5, 5, 0)))
    w = warehouse.load_warehouse_file(spark, str(tmp_path / "kv1.txt"), "src_file", str(tmp_path / "src"))
    assert w.row_count().first()[0] == 5
    assert [r[0] for r in w.low_key_labels().collect()] == ["Key: 0, Value: val_0", "Key: 5, Value: val_5",
                                                            "Key: 5, Value: val_5"]


def test_json_lines_reader_with_and_without_schema(spark, tmp_path):
    from tallyworks.sources.text import read_json_lines

    (tmp_path / "p.json").write_text('{"name":"Michael"}\n{"name":"Andy", "age":30}\n{"name":"Justin", "age":19}\n')
    inferred = read_json_lines(spark, str(tmp_path / "p.json"))
    assert sorted(inferred.columns) == ["age", "name"]
    declared = read_json_lines(spark, str(tmp_path / "p.json"), "name STRING, age BIGINT")
    assert declared.columns == ["name", "age"]
    assert sorted((r["name"], r["age"]) for r in declared.collect()) == [("Andy", 30), ("Justin", 19), ("Michael", None)]
