"""Person jobs: JSON Lines records and comma-separated person lines.

Every job parses with column expressions (no Python per row) and sets unusable
lines aside with a reason instead of failing, unless strict parsing is asked for.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.text import null_as_text
from tallyworks.session import new_run_dir, unique_name
from tallyworks.sinks import write_parquet_new
from tallyworks.sources.delimited import bad_person_lines, named_text_fields, person_records, short_lines
from tallyworks.sources.people_json import parse_people, readable_people
from tallyworks.sources.tables import read_table
from tallyworks.sources.text import read_text_lines

# JSON Lines people ----------------------------------------------------------------


def _people(spark: SparkSession, root: str) -> DataFrame:
    return readable_people(read_table(spark, root, "people_json"))


def parse_people_json(spark: SparkSession, root: str, quarantine_dir: str | None = None) -> DataFrame:
    """Readable JSON person lines as ``name``, ``age``, ``address`` (city, state).

    Unreadable lines (empty, cut off, not one JSON object) are written to
    ``quarantine_dir`` (a fresh folder by default).
    """
    lines = read_table(spark, root, "people_json")
    bad = parse_people(lines).where(F.col("bad")).select("line")
    write_parquet_new(bad, quarantine_dir or new_run_dir(spark, "people_json_bad"))
    return readable_people(lines)


def people_age_plus_one(spark: SparkSession, root: str) -> DataFrame:
    """Each person's name with the age one year on (NULL stays NULL)."""
    return _people(spark, root).select("name", F.try_add(F.col("age"), F.lit(1)).alias("age_plus_one"))


def people_older_than(spark: SparkSession, root: str, age: int = 21) -> DataFrame:
    """People strictly older than ``age``; unknown ages never qualify."""
    return _people(spark, root).where(F.col("age") > F.lit(age)).select("name", "age")


def people_count_by_age(spark: SparkSession, root: str) -> DataFrame:
    """Number of people of each age; unknown ages form one group."""
    return _people(spark, root).groupBy("age").agg(F.count(F.lit(1)).alias("count"))


def teenager_labels(spark: SparkSession, root: str, lo: int = 13, hi: int = 19) -> DataFrame:
    """Labels ``Name: <name>`` (``Name: null`` without a name) for ages ``lo`` to ``hi``."""
    teens = _people(spark, root).where(F.col("age").between(lo, hi))
    return teens.select(F.concat(F.lit("Name: "), null_as_text(F.col("name"))).alias("value"))


def people_json_to_parquet(
    spark: SparkSession,
    root: str,
    target: str | None = None,
    columns: Sequence[str] = ("name", "age"),
) -> DataFrame:
    """Write the chosen columns of the readable people as Parquet; fails if ``target`` exists."""
    target = target or new_run_dir(spark, "people_parquet")
    write_parquet_new(_people(spark, root).select(*columns), target)
    return spark.read.parquet(target)


# Comma-separated person lines ------------------------------------------------------


def _person_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "person_lines")


def parse_person_records(
    spark: SparkSession, root: str, strict: bool = False, quarantine_dir: str | None = None
) -> DataFrame:
    """Good person lines as typed records.

    In set-aside mode (the default) unusable lines are written with their reason
    to ``quarantine_dir``; with ``strict`` the job fails on the first bad line.
    """
    lines = _person_lines(spark, root)
    if not strict:
        set_aside_person_lines(spark, lines, quarantine_dir)
    return person_records(lines, strict)


def quarantine_person_lines(spark: SparkSession, root: str) -> DataFrame:
    """Person lines that cannot be parsed, with the reason."""
    return bad_person_lines(_person_lines(spark, root))


def set_aside_person_lines(spark: SparkSession, lines: DataFrame, quarantine_dir: str | None = None) -> str:
    """Write the unusable person lines with their reason (to a fresh folder by default)."""
    quarantine_dir = quarantine_dir or new_run_dir(spark, "person_lines_bad")
    write_parquet_new(bad_person_lines(lines), quarantine_dir)
    return quarantine_dir


def people_in_age_range(
    spark: SparkSession, root: str, lo: int = 25, hi: int = 35, quarantine_dir: str | None = None
) -> DataFrame:
    """Names of people aged ``lo`` to ``hi`` inclusive, queried in SQL over a named view.

    Unusable lines are set aside in ``quarantine_dir`` with their reason.
    """
    view = unique_name("person")
    lines = _person_lines(spark, root)
    set_aside_person_lines(spark, lines, quarantine_dir)
    person_records(lines).createOrReplaceTempView(view)
    return spark.sql(f"SELECT name FROM {view} WHERE age BETWEEN :lo AND :hi", args={"lo": lo, "hi": hi})


def person_fields_as_text(
    spark: SparkSession, root: str, names: str = "id name age", quarantine_dir: str | None = None
) -> DataFrame:
    """Person fields as text columns whose names are given at run time.

    Lines with fewer fields than names are written to ``quarantine_dir`` (a fresh folder by default).
    """
    lines = _person_lines(spark, root)
    short = short_lines(lines, len(names.split()))
    write_parquet_new(short, quarantine_dir or new_run_dir(spark, "person_lines_short"))
    return named_text_fields(lines, names.split())


def people_global_view(spark: SparkSession, root: str, view: str = "people") -> DataFrame:
    """Publish the person records as an application-wide view, read back from a new session.

    An earlier view of the same name is replaced.
    """
    person_records(_person_lines(spark, root)).select("id", "name", "age").createOrReplaceGlobalTempView(view)
    database = spark.conf.get("spark.sql.globalTempDatabase", "global_temp")
    return spark.newSession().table(f"{database}.{view}")


# Straight from files ---------------------------------------------------------------------


def person_records_in_files(spark: SparkSession, path: str, strict: bool = False) -> DataFrame:
    """Typed person records (``id``, ``name``, ``age``) from comma-separated text files at ``path``."""
    return person_records(read_text_lines(spark, path), strict).select("id", "name", "age")


def people_in_age_range_in_files(spark: SparkSession, path: str, lo: int = 25, hi: int = 35) -> DataFrame:
    """Names of people aged ``lo`` to ``hi`` from comma-separated text files, queried over a view."""
    view = unique_name("person")
    person_records(read_text_lines(spark, path)).createOrReplaceTempView(view)
    return spark.sql(f"SELECT name FROM {view} WHERE age BETWEEN :lo AND :hi", args={"lo": lo, "hi": hi})


def people_in_json_files(spark: SparkSession, path: str) -> DataFrame:
    """Readable person records (``name``, ``age``, ``address``) from JSON Lines files at ``path``."""
    return readable_people(read_text_lines(spark, path, line_sep="\n"))
