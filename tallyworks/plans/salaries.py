"""Salary jobs over the ``employees`` table (``name``, ``salary``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyworks.operators.aggregates import AVERAGE_OF_LONGS, average, run_aggregate
from tallyworks.session import new_run_dir
from tallyworks.sources.tables import read_table, table_path

# Text that never occurs in a field, so that only unquoted empty fields read as NULL.
NO_NULL_TEXT = "\u0000"

# The declared salary record: both fields nullable, in this order.
EMPLOYEE = T.StructType([T.StructField("name", T.StringType()), T.StructField("salary", T.LongType())])


def conform(df: DataFrame, record: T.StructType) -> DataFrame:
    """Bind columns to a record type by name, in the record's order.

    A missing column fails analysis, and a value that cannot be read as its
    declared type fails the job (ANSI casts), instead of turning into NULL.
    """
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in record.fields])


def average_salary(spark: SparkSession, root: str) -> DataFrame:
    """Average of the non-NULL salaries; NULL when there are none."""
    return read_table(spark, root, "employees").agg(average(F.col("salary")).alias("average_salary"))


def salary_average_custom_aggregate(spark: SparkSession, root: str) -> DataFrame:
    """The average salary through a user-defined mergeable aggregate (sum and count buffer)."""
    return run_aggregate(read_table(spark, root, "employees").select("salary"), AVERAGE_OF_LONGS)


def employees_as_records(spark: SparkSession, root: str) -> DataFrame:
    """Salary rows bound to the declared record type by column name."""
    return conform(read_table(spark, root, "employees"), EMPLOYEE)


def csv_round_trip(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write salary records as ``;``-separated CSV with a header line and read them back typed.

    The header names the columns on reading; the declared record type gives the
    types, so there is no inference pass over the files. NULL is written as an
    empty field and an empty text as ``""``; reading keeps the two apart. Names keep
    their white space and line breaks, so a file is read as a whole, not in splits;
    at most a million records go into one file.
    """
    out_dir = out_dir or new_run_dir(spark, "employees_csv")
    employees = conform(read_table(spark, root, "employees"), EMPLOYEE)
    writer = employees.write.mode("errorifexists").option("maxRecordsPerFile", 1_000_000)
    writer.csv(
        out_dir, sep=";", header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )
    return spark.read.csv(
        out_dir,
        sep=";",
        header=True,
        schema=EMPLOYEE,
        enforceSchema=False,
        multiLine=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        # An unquoted empty field is NULL; a quoted empty field ("") is empty text.
        nullValue=NO_NULL_TEXT,
        emptyValue="",
    )


def sql_on_files(spark: SparkSession, root: str, min_salary: int = 5000) -> DataFrame:
    """Employees earning more than ``min_salary``, queried in SQL straight from the Parquet path."""
    path = table_path(root, "employees").replace("`", "``")
    return spark.sql(
        f"SELECT name, salary FROM parquet.`{path}` WHERE salary > :min_salary", args={"min_salary": min_salary}
    )
