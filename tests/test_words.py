"""Word jobs: tokenizer edge cases, DuckDB comparisons and the ranking file."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyworks.functions.tokens import split_tokens
from tallyworks.plans import words as W
from tallyworks.plans import words_sql as Q
from tests.helpers import assert_same_rows, duckdb_rows


def java_split(line: str) -> list[str]:
    """Plain statement of the rule: split on every space, drop trailing empty tokens."""
    parts = line.split(" ")
    if line == "":
        return [""]
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@pytest.mark.parametrize(
    "line,expected",
    [
        ("a  b", ["a", "", "b"]),
        (" a", ["", "a"]),
        ("a  ", ["a"]),
        ("", [""]),
        ("   ", []),
        ("a\tb", ["a\tb"]),
        ("Zovo, zovo\r", ["Zovo,", "zovo\r"]),
        ("　a b", ["　a", "b"]),
    ],
)
def test_split_edge_cases(spark, line, expected):
    got = spark.createDataFrame([(line,)], "line string").select(split_tokens(F.col("line"))).first()[0]
    assert got == expected == java_split(line)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=" ab\t,　", max_size=12), min_size=1, max_size=8))
def test_split_matches_plain_rule(spark, lines):
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    got = [r[0] for r in df.select(split_tokens(F.col("line"))).collect()]
    assert got == [java_split(line) for line in lines]


@pytest.mark.parametrize(
    "name,sql,ordered",
    [
        ("word_counts", Q.WORD_COUNTS, False),
        ("explode_tokens", Q.TOKENS, False),
        ("top_words_per_file", Q.TOP_WORDS_PER_FILE, False),
        ("word_document_frequency", Q.WORD_DOCUMENT_FREQUENCY, False),
        ("word_relevance", Q.WORD_RELEVANCE, False),
    ],
)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_duckdb(spark, request, name, sql, ordered, which):
    root = request.getfixturevalue(which)
    assert_same_rows(getattr(W, name)(spark, root), root, sql, ordered)


def test_top_words_writes_ranking_file(spark, sf001, tmp_path):
    run_time = dt.datetime(2024, 3, 6, 13, 5, 9)
    result = W.top_words(spark, sf001, run_time=run_time, out_root=str(tmp_path))
    assert_same_rows(result, sf001, Q.TOP_WORDS, ordered=True)
    folder = tmp_path / "20240306_130509"
    parts = [p for p in os.listdir(folder) if p.startswith("part-")]
    assert len(parts) == 1
    text = (folder / parts[0]).read_text(encoding="utf-8")
    _, expected = duckdb_rows(sf001, Q.TOP_WORDS)
    assert text == "".join(f"({total},{word})\n" for total, word in expected)
    with pytest.raises(Exception):
        W.top_words(spark, sf001, run_time=run_time, out_root=str(tmp_path))


def test_tsv_export_in_rank_order(spark, sf001, tmp_path):
    out = str(tmp_path / "tsv")
    result = W.export_word_ranking_tsv(spark, sf001, out_dir=out)
    assert_same_rows(result, sf001, Q.WORD_RANKING_TSV, ordered=True)
    parts = [p for p in os.listdir(out) if p.startswith("part-")]
    _, expected = duckdb_rows(sf001, Q.WORD_RANKING_TSV)
    assert (tmp_path / "tsv" / parts[0]).read_text(encoding="utf-8") == "".join(v + "\n" for (v,) in expected)


def test_approx_distinct_words_within_two_percent(spark, sf001):
    est = W.approx_distinct_words(spark, sf001).first()[0]
    _, exact = duckdb_rows(sf001, f"SELECT count(DISTINCT token) FROM ({Q.TOKENS})")
    assert abs(est - exact[0][0]) <= 0.02 * exact[0][0]


def test_ranking_file_lines_keep_carriage_returns(spark, tmp_path):
    from tallyworks.sources.text import read_text_lines

    root = tmp_path / "t"
    rows = [("f", 1, "zovo\r zovo\r a"), ("f", 2, "zovo\r b")]
    spark.createDataFrame(rows, "file_name string, line_no long, line string").write.parquet(str(root / "text_lines.parquet"))
    run_time = dt.datetime(2024, 1, 2, 3, 4, 5)
    W.top_words(spark, str(root), k=2, run_time=run_time, out_root=str(tmp_path / "out"))
    lines = [r["line"] for r in read_text_lines(spark, str(tmp_path / "out" / "20240102_030405"), line_sep="\n").collect()]
    assert lines == ["(3,zovo\r)", "(1,a)"]
