"""Rankings from a folder of landed log files. The lines are made up for the tests."""

from __future__ import annotations

import pytest

from tallyworks.plans import access_log

DAY = "20230517"


def write_files(root):
    """Two completed files, one that is still open, and one of another day."""
    line = lambda uri, status: f'{{"request_uri":"{uri}","status":{status}}}'
    files = {
        f"{DAY}/2023-05-17-01.1.log": [line("/a", 200), line("/b", 404), "", "broken", line("/a?x", '"404"')],
        f"{DAY}/2023-05-17-02.1.log": [line("/b", 200), line("/é", 404), line("/a", 200), '{"status":404}', line("/b", 404)],
        f"{DAY}/2023-05-17-03.1.log.tmp": [line("/open", 404)] * 9,
        "20230518/2023-05-18-01.1.log": [line("/other", 404)] * 9,
    }
    for name, lines in files.items():
        path = root / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("\n".join(lines) + "\n")


def test_rankings_of_a_folder(spark, tmp_path):
    write_files(tmp_path / "landed")
    out = str(tmp_path / "out")
    found = access_log.log_rankings_from_files(spark, str(tmp_path / "landed"), DAY, 3, out)
    assert sorted(map(tuple, found.collect())) == [
        ("404", 1, 2, "/b"), ("404", 2, 1, "/a?x"), ("404", 3, 1, "/é"),
        ("all", 1, 3, "/b"), ("all", 2, 2, "/a"), ("all", 3, 1, "/a?x"),
    ]
    aside = spark.read.parquet(f"{out}/bad=true").select("file_name", "line", "reason").collect()
    assert sorted(map(tuple, aside)) == [
        ("2023-05-17-01.1.log", "", "empty"),
        ("2023-05-17-01.1.log", "broken", "not_json"),
        ("2023-05-17-02.1.log", '{"status":404}', "no_uri"),
    ]
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        access_log.log_rankings_from_files(spark, str(tmp_path / "landed"), "20230519")


def test_both_rankings_come_from_one_scan(spark, tmp_path):
    write_files(tmp_path)
    found = access_log.log_rankings_from_files(spark, str(tmp_path), DAY)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.split("== Initial Plan ==")[0].count("FileScan") == 1
