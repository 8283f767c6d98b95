"""Word frequency jobs over the ``text_lines`` table (one row per line of a text file).

Words are the tokens of :func:`tallyworks.functions.tokens.split_tokens`: split on
single spaces, case and punctuation kept. Counting is a partial-and-final hash
aggregate, so frequent words are combined inside each task before the shuffle.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.timefmt import run_stamp
from tallyworks.functions.tokens import split_tokens
from tallyworks.operators.ranking import count_by, top_k, top_k_per_group
from tallyworks.operators.sketches import LG_K_GLOBAL, approx_distinct
from tallyworks.session import new_run_dir
from tallyworks.sinks import write_single_text_file
from tallyworks.sources.tables import read_table
from tallyworks.sources.text import read_text_lines


def explode_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One row per token: ``file_name``, ``line_no``, ``pos`` (0-based) and ``token``."""
    return lines.select(
        "file_name", "line_no", F.posexplode(split_tokens(F.col(line_col))).alias("pos", "token")
    )


def count_words(lines: DataFrame) -> DataFrame:
    """Occurrences of every token: ``word``, ``total``."""
    words = lines.select(F.explode(split_tokens(F.col("line"))).alias("word"))
    return count_by(words, ["word"])


def rank_words(counts: DataFrame, k: int) -> DataFrame:
    """The k most frequent words: ``total`` descending, then ``word`` ascending."""
    return top_k(counts, [F.col("total").desc(), F.col("word").asc()], k).select("total", "word")


def _collect_ranking(spark: SparkSession, ranking: DataFrame) -> DataFrame:
    """Materialise a k-row ranking once, so that writing and returning it do not recount."""
    rows = ranking.collect()
    return spark.createDataFrame(rows, ranking.schema)


def explode_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Every token of every text line with its position, as input for text jobs."""
    return explode_lines(read_table(spark, root, "text_lines"))


def word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of every space-separated word across all text lines."""
    return count_words(read_table(spark, root, "text_lines")).select("word", "total")


def top_words(
    spark: SparkSession,
    root: str,
    k: int = 10,
    run_time: datetime | None = None,
    out_root: str | None = None,
) -> DataFrame:
    """The k most frequent words, also saved as ``(count,word)`` lines in rank order.

    The ranking file goes to a new folder ``out_root/yyyyMMdd_HHmmss`` named by
    ``run_time``; the job fails if that folder exists. Returns ``total``, ``word``.
    """
    run_time = run_time or datetime.now(timezone.utc)
    out_root = out_root or new_run_dir(spark, "word_ranking")
    ranking = _collect_ranking(spark, rank_words(count_words(read_table(spark, root, "text_lines")), k))
    lines = ranking.select(F.format_string("(%d,%s)", "total", "word").alias("value"))
    write_single_text_file(lines, f"{out_root.rstrip('/')}/{run_stamp(run_time)}")
    return ranking


def export_word_ranking_tsv(spark: SparkSession, root: str, k: int = 10, out_dir: str | None = None) -> DataFrame:
    """The top-k ranking as ``word<TAB>total`` lines in rank order, written as one text file."""
    ranking = _collect_ranking(spark, rank_words(count_words(read_table(spark, root, "text_lines")), k))
    lines = ranking.select(F.concat("word", F.lit("\t"), F.col("total").cast("string")).alias("value"))
    write_single_text_file(lines, out_dir or new_run_dir(spark, "word_ranking_tsv"))
    return lines


def top_words_per_file(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The k most frequent words of each text file: ``file_name``, ``rank``, ``word``, ``total``."""
    tokens = explode_lines(read_table(spark, root, "text_lines")).select("file_name", F.col("token").alias("word"))
    counts = count_by(tokens, ["file_name", "word"])
    ranked = top_k_per_group(counts, ["file_name"], [F.col("total").desc(), F.col("word").asc()], k)
    return ranked.select("file_name", "rank", "word", "total")


def approx_distinct_words(spark: SparkSession, root: str) -> DataFrame:
    """Estimated number of distinct words (HLL sketch, about 0.4% relative error)."""
    words = read_table(spark, root, "text_lines").select(
        F.explode(split_tokens(F.col("line"))).alias("word")
    )
    return words.agg(approx_distinct(F.col("word"), LG_K_GLOBAL).alias("words_est"))


def word_document_frequency(spark: SparkSession, root: str) -> DataFrame:
    """For every word, the number of text files that contain it and its total occurrences."""
    tokens = explode_lines(read_table(spark, root, "text_lines")).select("file_name", F.col("token").alias("word"))
    per_file = count_by(tokens, ["word", "file_name"])
    return per_file.groupBy("word").agg(
        F.count(F.lit(1)).alias("files"), F.sum("total").cast("bigint").alias("total")
    )


def word_relevance(spark: SparkSession, root: str) -> DataFrame:
    """How characteristic each word is of each text file: its share of the file, weighed by how few files have it.

    ``relevance`` is 0 for a word that every file contains.
    """
    tokens = explode_lines(read_table(spark, root, "text_lines")).select("file_name", F.col("token").alias("word"))
    counted = count_by(tokens.where("word <> ''"), ["file_name", "word"])
    in_file = counted.groupBy("file_name").agg(F.sum("total").alias("words"))
    spread = counted.groupBy("word").agg(F.count(F.lit(1)).alias("files"))
    all_files = in_file.agg(F.count(F.lit(1))).scalar()
    relevance = F.col("total") / F.col("words") * F.ln(all_files / F.col("files"))
    scored = counted.join(spread, "word").join(in_file, "file_name")
    return scored.select("file_name", "word", F.col("total").cast("bigint").alias("total"), "files", relevance.alias("relevance"))


def top_words_in_files(
    spark: SparkSession,
    path: str,
    k: int = 10,
    run_time: datetime | None = None,
    out_root: str | None = None,
    line_sep: str | None = None,
) -> DataFrame:
    """:func:`top_words` over plain text files at ``path`` (a file, folder or glob)."""
    run_time = run_time or datetime.now(timezone.utc)
    out_root = out_root or new_run_dir(spark, "word_ranking")
    ranking = _collect_ranking(spark, rank_words(count_words(read_text_lines(spark, path, line_sep)), k))
    lines = ranking.select(F.format_string("(%d,%s)", "total", "word").alias("value"))
    write_single_text_file(lines, f"{out_root.rstrip('/')}/{run_stamp(run_time)}")
    return ranking
