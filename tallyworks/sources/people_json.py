"""JSON Lines person records (``people_json``: one line per row)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyworks.functions.text import is_wrapped_object, json_objects, strict_int

# name and age are read as text, address as a VARIANT, so any JSON value is accepted
# and only broken JSON marks a line unreadable.
PERSON_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("age", T.StringType()),
        T.StructField("address", T.VariantType()),
    ]
)

ADDRESS_TYPE = "struct<city: string, state: string>"


def parse_people(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``name``, ``age`` (BIGINT), ``address`` (city, state) and ``bad`` (TRUE for unreadable lines).

    A line is readable when it is one complete JSON object. ``age`` is a JSON
    integer or a string of decimal digits (optional sign), else NULL. ``address``
    is NULL unless it is a JSON object. ``\\u`` escapes are decoded.
    """
    raw = F.col(line_col)
    frame = lines.select("*", F.inline(F.array(F.struct(json_objects(raw, PERSON_SCHEMA).alias("_objects")))))
    frame = frame.withColumn("_p", F.get("_objects", F.lit(0)))
    bad = ~is_wrapped_object(raw, F.col("_objects"))
    address = F.col("_p.address")
    is_object = F.coalesce(F.schema_of_variant(address).startswith("OBJECT"), F.lit(False))
    return frame.select(
        *lines.columns,
        F.col("_p.name").alias("name"),
        strict_int(F.col("_p.age"), "bigint").alias("age"),
        F.when(
            is_object,
            F.struct(
                F.try_variant_get(address, "$.city", "string").alias("city"),
                F.try_variant_get(address, "$.state", "string").alias("state"),
            ),
        )
        .cast(ADDRESS_TYPE)
        .alias("address"),
        bad.alias("bad"),
    )


def readable_people(lines: DataFrame) -> DataFrame:
    """Readable person lines: ``name``, ``age``, ``address``; repeated lines each give a row."""
    return parse_people(lines).where(~F.col("bad")).select("name", "age", "address")
