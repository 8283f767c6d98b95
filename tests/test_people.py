"""Person jobs against DuckDB statements, plus parsing edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyworks.plans import people as P
from tallyworks.plans import people_sql as Q
from tallyworks.sources.people_json import parse_people
from tests.helpers import assert_same_rows

CASES = [
    ("parse_people_json", Q.PARSED_PEOPLE),
    ("people_age_plus_one", Q.AGE_PLUS_ONE),
    ("people_older_than", Q.OLDER_THAN_21),
    ("people_count_by_age", Q.COUNT_BY_AGE),
    ("teenager_labels", Q.TEENAGER_LABELS),
    ("people_json_to_parquet", Q.PEOPLE_PARQUET),
    ("parse_person_records", Q.PERSON_RECORDS),
    ("quarantine_person_lines", Q.BAD_PERSON_LINES),
    ("people_in_age_range", Q.PEOPLE_AGED_25_TO_35),
    ("person_fields_as_text", Q.PERSON_FIELDS_AS_TEXT),
    ("people_global_view", Q.PEOPLE_VIEW),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_duckdb(spark, request, name, sql, which):
    root = request.getfixturevalue(which)
    assert_same_rows(getattr(P, name)(spark, root), root, sql)


def test_strict_mode_fails_on_bad_line(spark, sf001):
    with pytest.raises(Exception):
        P.parse_person_records(spark, sf001, strict=True).collect()


def test_people_json_edge_cases(spark):
    lines = [
        '{"name": "A\\u00e9", "age": "17"}',
        '{"name": "Aé", "age": 17, "address": {"city": "X"}}',
        '{"name": null, "age": null, "address": null}',
        '{"age": 1.5}',
        '{"name": "cut", "age": 3',
        "",
    ]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = parse_people(df).collect()
    assert [r["bad"] for r in got] == [False, False, False, False, True, True]
    assert got[0]["name"] == got[1]["name"] == "Aé" and got[0]["age"] == got[1]["age"] == 17
    assert got[1]["address"]["city"] == "X" and got[1]["address"]["state"] is None
    assert got[2]["address"] is None and got[3]["age"] is None


def test_teenager_label_of_null_name(spark):
    df = spark.createDataFrame([('{"age": 15}',)], "line string")
    df.createOrReplaceTempView("t")
    from tallyworks.functions.text import null_as_text

    label = parse_people(df).select(F.concat(F.lit("Name: "), null_as_text(F.col("name")))).first()[0]
    assert label == "Name: null"


def test_bad_lines_set_aside_with_reason(spark, sf001, tmp_path):
    q = str(tmp_path / "bad")
    good = P.parse_person_records(spark, sf001, quarantine_dir=q)
    bad = spark.read.parquet(q)
    assert bad.columns == ["file_name", "line_no", "line", "reason"]
    assert good.count() + bad.count() == spark.read.parquet(f"{sf001}/person_lines.parquet").count()
    jq = str(tmp_path / "bad_json")
    P.parse_people_json(spark, sf001, quarantine_dir=jq).collect()
    assert spark.read.parquet(jq).count() >= 1


def test_global_view_is_replaced(spark, sf001, odd):
    first = P.people_global_view(spark, odd, view="people_twice").count()
    second = P.people_global_view(spark, sf001, view="people_twice")
    assert second.count() == spark.newSession().table("global_temp.people_twice").count()
    assert first != second.count() or first > 0


def test_people_parquet_refuses_existing_target(spark, sf001, tmp_path):
    target = str(tmp_path / "people")
    first = P.people_json_to_parquet(spark, sf001, target=target, columns=("name",))
    assert first.columns == ["name"]
    with pytest.raises(Exception):
        P.people_json_to_parquet(spark, sf001, target=target)
