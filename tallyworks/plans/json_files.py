"""Reports on JSON Lines files whose layout is not known beforehand."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.text import is_wrapped_object, wrap_object
from tallyworks.session import new_run_dir, ship_code_by_value
from tallyworks.sources.text import read_text_lines

# JSON types by the names that Spark gives the values of a VARIANT.
JSON_TYPES = {
    "STRING": "string",
    "BIGINT": "number",
    "DECIMAL": "number",
    "DOUBLE": "number",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "OBJECT": "object",
    "ARRAY": "array",
}
MEMBER = re.compile(r"(?:`((?:[^`]|``)*)`|(\w+)): ([A-Z]+)(?:\([^)]*\))?")
BRACKET = re.compile(r"`(?:[^`]|``)*`|[<>]")


def members(layout: str) -> Iterator[tuple[str, str]]:
    """JSON Pointer and type of every member of an object, given its layout as ``schema_of_variant`` writes it.

    For example ``OBJECT<address: OBJECT<city: STRING>, age: BIGINT>``. Objects within
    objects are followed, arrays are not entered.
    """
    at, parents = len("OBJECT<"), [""]
    while at < len(layout):
        if layout[at] == ">":
            parents.pop()
            at += 1
        elif layout.startswith(", ", at):
            at += 2
        else:
            member = MEMBER.match(layout, at)
            quoted, bare, kind = member.groups()
            name = bare if quoted is None else quoted.replace("``", "`")
            path = f"{parents[-1]}/{name.replace('~', '~0').replace('/', '~1')}"
            yield path, JSON_TYPES[kind]
            at = member.end()
            if kind == "OBJECT":
                parents.append(path)
                at += 1
            elif kind == "ARRAY":
                depth = 0
                while True:
                    bracket = BRACKET.search(layout, at)
                    depth += {"<": 1, ">": -1}.get(bracket.group(), 0)
                    at = bracket.end()
                    if not depth:
                        break


@contextmanager
def repeated_names_allowed(spark: SparkSession) -> Iterator[None]:
    """While this lasts, the last of a repeated name counts when JSON is read as VARIANT; else that is an error."""
    setting = "spark.sql.variant.allowDuplicateKeys"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def line_layouts(lines: DataFrame) -> DataFrame:
    """The layout of the JSON object on each line, or the line itself if it is ``bad``."""
    whole = F.try_parse_json(wrap_object(F.col("line")))
    # Out of a generator, the parsed line is computed once, however often it is used.
    parsed = lines.select("file_name", "line", F.inline(F.array(F.struct(whole.alias("whole")))))
    good = is_wrapped_object(F.col("line"), F.try_variant_get("whole", "$", "array<variant>"))
    layout = F.when(good, F.schema_of_variant(F.try_variant_get("whole", "$[0]", "variant")))
    bad = F.col("layout").isNull()
    layouts = parsed.select("file_name", "line", layout.alias("layout"))
    return layouts.select("file_name", F.when(bad, F.col("line")).alias("line"), "layout", bad.alias("bad"))


def json_files_field_report(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Which members occur in the objects of a folder of JSON Lines files, with which types, and in how many lines.

    ``path`` is a member's JSON Pointer, ``type`` its JSON type. Members of objects
    within objects are listed to any depth; arrays are not entered. Each line's layout is
    read from its VARIANT, so no schema is needed and lines need not agree.

    The files are read once. The layouts are written to ``out_dir`` under ``bad=false``,
    and lines that are not one complete JSON object under ``bad=true``. Only the different
    layouts are taken apart, however many lines share one.
    """
    ship_code_by_value()
    out_dir = out_dir or new_run_dir(spark, "json_layouts")
    with repeated_names_allowed(spark):  # read when the columns are made as well as when they are computed
        layouts = line_layouts(read_text_lines(spark, folder, line_sep="\n"))
        layouts.write.partitionBy("bad").parquet(out_dir)

    def take_apart(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(*member, lines) for layout, lines in zip(batch["layout"], batch["lines"], strict=True) for member in members(layout)]
            yield pd.DataFrame(found, columns=["path", "type", "lines"])

    counted = spark.read.schema(layouts.schema).parquet(out_dir).where(~F.col("bad"))
    counted = counted.groupBy("layout").agg(F.count(F.lit(1)).alias("lines"))
    fields = counted.mapInPandas(take_apart, "path string, type string, lines long")
    return fields.groupBy("path", "type").agg(F.sum("lines").alias("lines"))
