"""Access-log reports against independent DuckDB statements, plus edge cases."""

from __future__ import annotations

import json

import pytest

from tallyworks.plans import access_log as A
from tallyworks.plans import access_log_sql as Q
from tests.helpers import assert_same_rows, duckdb_rows

EXACT = [
    ("top_uris", Q.TOP_URIS, True),
    ("top_404_uris", Q.TOP_404_URIS, True),
    ("top_clients", Q.TOP_CLIENTS, True),
    ("top_referers", Q.TOP_REFERERS, True),
    ("top_user_agents", Q.TOP_USER_AGENTS, True),
    ("quarantine_bad_log_lines", Q.BAD_LINES, False),
    ("share_404", Q.SHARE_404, False),
    ("daily_status_summary", Q.DAILY_STATUS_SUMMARY, False),
    ("uri_daily_traffic", Q.URI_DAILY_TRAFFIC, False),
    ("daily_distinct_clients", Q.DAILY_DISTINCT_CLIENTS, False),
    ("uri_404_share", Q.URI_404_SHARE, True),
    ("landing_delay_report", Q.LANDING_DELAY_REPORT, False),
    ("hourly_request_counts", Q.HOURLY_REQUEST_COUNTS, False),
    ("normalize_access_log", Q.NORMALIZED_DAY, False),
    ("compact_logs_to_table", Q.COMPACTED_TABLE, False),
    ("bad_line_summary", Q.BAD_LINE_SUMMARY, False),
    ("redelivery_report", Q.REDELIVERY_REPORT, False),
    ("daily_new_clients", Q.DAILY_NEW_CLIENTS, False),
    ("broken_links", Q.BROKEN_LINKS, False),
    ("landed_file_sizes", Q.LANDED_FILE_SIZES, False),
]


@pytest.mark.parametrize("name,sql,ordered", EXACT, ids=[e[0] for e in EXACT])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_duckdb(spark, request, name, sql, ordered, which):
    root = request.getfixturevalue(which)
    assert_same_rows(getattr(A, name)(spark, root), root, sql, ordered)


def test_report_is_ranking_as_json(spark, sf001):
    report = A.access_log_report(spark, sf001).collect()
    assert len(report) == 1
    parsed = json.loads(report[0]["report"])
    _, expected = duckdb_rows(sf001, Q.TOP_URIS)
    assert [(e["total"], e["request_uri"]) for e in parsed] == expected
    assert all(set(e) == {"total", "request_uri"} for e in parsed)


def test_report_of_day_without_good_lines_is_empty_array(spark, sf001):
    report = A.access_log_report(spark, sf001, day="19990101").collect()
    assert json.loads(report[0]["report"]) == []


def test_missing_day_fails(spark, sf001):
    with pytest.raises(FileNotFoundError):
        A.top_uris(spark, sf001, day="19990101")


def test_every_line_is_good_or_quarantined(spark, sf001):
    good = A.top_uris(spark, sf001, k=100_000).groupBy().sum("total").first()[0]
    bad = A.quarantine_bad_log_lines(spark, sf001).where("log_day = '20240306'").count()
    _, lines = duckdb_rows(
        sf001,
        "SELECT count(DISTINCT (file_name, line_no)) FROM access_lines "
        "WHERE log_day = '20240306' AND file_name LIKE '%.log'",
    )
    assert good + bad == lines[0][0]


def test_approx_distinct_clients_within_bound(spark, sf001):
    est = {r[0]: r[1] for r in A.approx_distinct_clients_per_uri(spark, sf001).collect()}
    _, exact = duckdb_rows(sf001, Q.GOOD_LINES + "SELECT request_uri, count(DISTINCT remote_addr) FROM good GROUP BY 1")
    assert len(est) == len(exact)
    for uri, clients in exact:
        assert abs(est[uri] - clients) <= 0.05 * clients
        assert (est[uri] == 0) == (clients == 0)


def test_approx_top_uris_bounds(spark, sf001):
    _, exact = duckdb_rows(sf001, Q.GOOD_LINES + "SELECT request_uri, count(*) FROM good GROUP BY 1")
    n = sum(c for _, c in exact)
    got = {r[0]: r[1] for r in A.approx_top_uris(spark, sf001).collect()}
    counts = dict(exact)
    for uri, c in counts.items():
        if c >= 0.01 * n:
            assert uri in got
    for uri, est in got.items():
        assert counts[uri] >= 0.005 * n
        assert abs(est - counts[uri]) <= 0.001 * n


def test_request_time_percentiles_ranks(spark, sf001):
    import math

    _, rows = duckdb_rows(
        sf001,
        Q.GOOD_LINES + "SELECT log_day, request_uri, list(CAST(request_time AS DOUBLE) ORDER BY CAST(request_time AS DOUBLE)) "
        "FROM good GROUP BY 1, 2",
    )
    values = {(d, u): v for d, u, v in rows}
    got = A.request_time_percentiles(spark, sf001).collect()
    assert len(got) == len(values)
    for row in got:
        vals = values[(row["log_day"], row["request_uri"])]
        n = len(vals)
        assert row["n"] == n
        for p, q in ((0.5, row["p50"]), (0.95, row["p95"])):
            target = math.ceil(p * n)
            slack = max(1, 0.01 * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == q]
            assert ranks and min(abs(r - target) for r in ranks) <= slack


def test_sampled_share_within_bound_and_repeatable(spark, sf001):
    import math

    p = A.share_404(spark, sf001).first()["share"]
    first = A.sampled_share_404(spark, sf001, fraction=0.2, seed=7).first()
    again = A.sampled_share_404(spark, sf001, fraction=0.2, seed=7).first()
    assert tuple(first) == tuple(again)
    n = first["sampled"]
    assert abs(first["share"] - p) <= 4 * math.sqrt(p * (1 - p) / n) + 1 / n


def test_compaction_rerun_is_idempotent(spark, sf001, tmp_path):
    table = str(tmp_path / "table")
    once = A.compact_logs_to_table(spark, sf001, table_dir=table)
    before = sorted(map(tuple, once.collect()))
    again = A.compact_logs_to_table(spark, sf001, days=["20240301", "20240306"], table_dir=table)
    assert sorted(map(tuple, again.collect())) == before


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Kolkata"])
def test_time_jobs_do_not_depend_on_session_zone(spark, sf001, zone):
    from tallyworks.plans import scoring

    jobs = [A.hourly_request_counts, A.landing_delay_report, scoring.late_page_views]
    in_utc = [sorted(map(tuple, job(spark, sf001).collect())) for job in jobs]
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        elsewhere = [sorted(map(tuple, job(spark, sf001).collect())) for job in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert elsewhere == in_utc


def test_heavy_hitters_with_a_third_of_rows_on_one_value(spark):
    from tallyworks.operators.sketches import heavy_hitters

    # Made-up values for the test: one value holds a third of the rows, a long tail the rest.
    rows = [("hot",)] * 30000 + [(f"v{i % 20000}",) for i in range(60000)] + [("warm",)] * 1500
    df = spark.createDataFrame(rows, "u string").repartition(8)
    got = {r[0]: r[1] for r in heavy_hitters(df, "u", 0.01).collect()}
    n = len(rows)
    assert set(got) == {"hot", "warm"}
    assert abs(got["hot"] - 30000) <= 0.001 * n and abs(got["warm"] - 1500) <= 0.001 * n
