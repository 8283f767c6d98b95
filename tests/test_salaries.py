"""Salary jobs: averages, the mergeable aggregate, record binding and file round trips."""

from __future__ import annotations

import pytest

from tallyworks.operators.aggregates import AVERAGE_OF_LONGS, run_aggregate
from tallyworks.plans import salaries as S
from tallyworks.plans import salaries_sql as Q
from tests.helpers import assert_same_rows

CASES = [
    ("average_salary", Q.AVERAGE_SALARY),
    ("salary_average_custom_aggregate", Q.AVERAGE_SALARY),
    ("employees_as_records", Q.EMPLOYEE_RECORDS),
    ("csv_round_trip", Q.EMPLOYEE_RECORDS),
    ("sql_on_files", Q.SALARIES_ABOVE_5000),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_duckdb(spark, request, name, sql, which):
    root = request.getfixturevalue(which)
    assert_same_rows(getattr(S, name)(spark, root), root, sql)


@pytest.mark.parametrize("partitions", [1, 3, 17])
def test_custom_aggregate_independent_of_split(spark, partitions):
    rows = [(3000,), (4500,), (None,), (3500,), (4000,)]
    df = spark.createDataFrame(rows, "salary long").repartition(partitions)
    assert run_aggregate(df, AVERAGE_OF_LONGS).first()[0] == 3750.0


def test_averages_of_no_salary_are_null(spark):
    df = spark.createDataFrame([(None,)], "salary long")
    assert run_aggregate(df, AVERAGE_OF_LONGS).first()[0] is None
    assert run_aggregate(df.where("false"), AVERAGE_OF_LONGS).first()[0] is None


def test_conform_fails_on_missing_or_bad_column(spark):
    with pytest.raises(Exception):
        S.conform(spark.createDataFrame([("a",)], "name string"), S.EMPLOYEE).collect()
    with pytest.raises(Exception):
        S.conform(spark.createDataFrame([("a", "x")], "name string, salary string"), S.EMPLOYEE).collect()


def test_conform_matches_by_name_not_position(spark):
    df = spark.createDataFrame([(10, "b")], "salary long, name string")
    assert tuple(S.conform(df, S.EMPLOYEE).first()) == ("b", 10)


def test_average_of_no_rows_is_null(spark):
    from pyspark.sql import functions as F

    from tallyworks.operators.aggregates import average

    empty = spark.createDataFrame([], "salary long")
    assert empty.agg(average(F.col("salary"))).first()[0] is None
    nulls = spark.createDataFrame([(None,), (None,)], "salary long")
    assert nulls.agg(average(F.col("salary"))).first()[0] is None


def test_csv_round_trip_keeps_odd_names(spark, tmp_path):
    # Made-up salary rows for the test, with separators, quotes, an empty name and NULLs.
    rows = [("a;b", 1), ('say "hi"', 2), ("", 3), (None, 4), ("plain", None), ("ünï", 5)]
    root = tmp_path / "emp"
    spark.createDataFrame(rows, "name string, salary long").write.parquet(str(root / "employees.parquet"))
    back = S.csv_round_trip(spark, str(root), out_dir=str(tmp_path / "csv"))
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)
    header = next(p for p in (tmp_path / "csv").iterdir() if p.name.startswith("part-")).read_text().splitlines()[0]
    assert header == "name;salary"
