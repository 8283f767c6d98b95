"""Physical plans: rankings keep k rows per task, filters reach the scan, Python stays out of core jobs."""

from __future__ import annotations

import pytest

from tallyworks.plans import access_log, people, scoring, words

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


@pytest.fixture(autouse=True)
def full_metadata(spark):
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    yield
    spark.conf.set("spark.sql.maxMetadataStringLength", old)


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_ranking_is_take_ordered_with_pushed_day_filter(spark, sf001):
    plan = plan_of(access_log.top_uris(spark, sf001))
    assert "TakeOrderedAndProject" in plan
    assert "EqualTo(log_day,20240306)" in plan and "StringEndsWith(file_name,.log)" in plan
    assert "ReadSchema: struct<log_day:string,file_name:string,line_no:bigint,line:string>" in plan


def test_json_parsed_once_and_schema_narrowed(spark, sf001):
    plan = plan_of(access_log.top_uris(spark, sf001))
    assert plan.count("from_json(") == 1
    assert "StructField(http_user_agent" not in plan


def test_day_of_page_views_pushed_to_scan(spark, sf001):
    plan = plan_of(scoring.interest_scores(spark, sf001))
    assert "EqualTo(dt,20240306)" in plan


@pytest.mark.parametrize(
    "job",
    [
        access_log.top_uris,
        access_log.uri_daily_traffic,
        access_log.approx_distinct_clients_per_uri,
        words.word_counts,
        words.top_words_per_file,
        people.parse_person_records,
        people.parse_people_json,
        scoring.interest_scores,
        scoring.product_funnel,
    ],
)
def test_core_jobs_run_no_python(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_per_file_ranking_limits_before_shuffle(spark, sf001):
    df = words.top_words_per_file(spark, sf001)
    df.collect()
    assert "WindowGroupLimit" in plan_of(df) and "Partial" in plan_of(df)


def test_hot_copies_combined_before_shuffle(spark, tmp_path):
    # Made-up landed lines for the test: a third of all rows are copies of one line.
    hot = ("20240306", "a.log", 1, None, '{"request_uri": "/hot", "status": 404}')
    rows = [hot] * 3000 + [("20240306", "b.log", i, None, '{"request_uri": "/u%d"}' % (i % 7)) for i in range(6000)]
    root = tmp_path / "lake"
    spark.createDataFrame(rows, "log_day string, file_name string, line_no long, arrived_at timestamp, line string") \
        .repartition(8).write.parquet(str(root / "access_lines.parquet"))
    ranking = access_log.top_uris(spark, str(root), quarantine_dir=str(tmp_path / "bad"))
    got = {r["request_uri"]: r["total"] for r in ranking.collect()}
    assert got["/hot"] == 1 and sum(got.values()) == 6001
    plan = plan_of(access_log.uri_daily_traffic(spark, str(root)))
    dedup_side = plan.rsplit("Exchange hashpartitioning(", 1)[1]
    assert "HashAggregate" in dedup_side and "SortAggregate" not in plan
