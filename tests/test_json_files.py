"""The members of JSON objects of unknown layout. The lines are made up for the tests."""

from __future__ import annotations

import json
from collections import Counter

from tallyworks.plans.json_files import json_files_field_report

LINES = [
    r'{"name":"Ann","a":{"b":{"c":{"d":1}}},"list":[{"x":1},[2]]}',
    r'{"name":null,"a":5,"list":[]}',
    r'{"name":true,"Name":1.5,"a":{"b":[]}}',
    r'{"name":1,"name":"last","a":{"b":1,"b":{"c":"x"}}}',
    r'{"a b":1e400,"x/y~z":{"":-0},"`q`":"","p<q>, r: s":{"t":[">"]},"é":123456789012345678901234567890123456789012}',
    r"{}",
    r'{"name":"Ann"}',
    r'{"name":"Ann"}',
]
BROKEN = ["", "[1]", '"x"', '{"name":"Ann"', '{"a":1} {"b":2}', '{"a":1}] [{"b":2}', '{"a":NaN}', "{'a':1}", "null"]


def plain_members(value, path=""):
    for name, inner in value.items():
        pointer = f"{path}/{name.replace('~', '~0').replace('/', '~1')}"
        kinds = {str: "string", bool: "boolean", int: "number", float: "number", type(None): "null", dict: "object", list: "array"}
        yield pointer, kinds[type(inner)]
        if isinstance(inner, dict):
            yield from plain_members(inner, pointer)


def test_report_equals_walking_every_object(spark, tmp_path):
    folder, out = tmp_path / "files", str(tmp_path / "out")
    folder.mkdir()
    (folder / "one.json").write_text("\n".join([*LINES[:4], *BROKEN[:4]]))
    (folder / "two.json").write_text("\n".join([*BROKEN[4:], *LINES[4:]]) + "\n")
    found = {(r["path"], r["type"]): r["lines"] for r in json_files_field_report(spark, str(folder), out).collect()}
    assert found == Counter(member for line in LINES for member in plain_members(json.loads(line)))
    assert sorted(r["line"] for r in spark.read.parquet(f"{out}/bad=true").collect()) == sorted(BROKEN)
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"


def test_a_folder_without_objects(spark, tmp_path):
    (tmp_path / "empty.json").write_text("\n[]\n")
    assert json_files_field_report(spark, str(tmp_path)).count() == 0
