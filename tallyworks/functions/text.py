"""Text cleaning and strict number parsing as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

# The characters U+0000 to U+0020 that a classic string trim removes from both ends
# (space, tab, carriage return, line feed and the other control characters).
CONTROL_AND_SPACE = "".join(chr(code) for code in range(0x21))

# A decimal integer and nothing else, not even a line feed after it.
DECIMAL_INTEGER = r"^[+-]?[0-9]+\z"
DIGITS = r"^[0-9]+\z"


def wrap_object(line: Column) -> Column:
    """A line as the first entry of a JSON array that has an empty object as its second.

    A JSON parser stops after the first value. In the array it has to go on to the end
    of the line, so a second object, a stray bracket or cut-off text is noticed.
    """
    return F.concat(F.lit("["), line, F.lit("\n,{}]"))


def is_wrapped_object(line: Column, entries: Column) -> Column:
    """Whether ``line`` is one complete JSON object, given the entries read from :func:`wrap_object`."""

    def in_braces(text: Column) -> Column:
        return text.startswith("{") & text.endswith("}")

    # Trimming goes through the whole line, so only lines that don't have their braces at the ends are trimmed.
    braces = in_braces(line) | in_braces(F.btrim(line, F.lit(" \t\r\n")))
    one = (F.size(entries) == 2) & F.get(entries, 0).isNotNull() & braces
    return F.coalesce(one, F.lit(False))


def json_objects(line: Column, schema: StructType) -> Column:
    """The JSON object that a line consists of, as the first entry of an array; see :func:`is_wrapped_object`.

    Only double quotes count, and ``NaN`` and ``Infinity`` are no numbers.
    """
    options = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    return F.from_json(wrap_object(line), ArrayType(schema), options)


def trim_control(col: Column) -> Column:
    """Strip characters U+0000 to U+0020 from both ends (``F.trim`` keeps tabs)."""
    return F.btrim(col, F.lit(CONTROL_AND_SPACE))


def strict_int(col: Column, type_name: str = "int", signed: bool = True) -> Column:
    """Parse text as a decimal integer of ``type_name``; NULL when it is not one.

    Only digits and, if ``signed``, a sign before them are accepted, so ``1.0``, ``x``, empty text
    and values outside the type's range give NULL rather than failing the job.
    """
    return F.when(col.rlike(DECIMAL_INTEGER if signed else DIGITS), col.try_cast(type_name))


def json_text(value: Column) -> Column:
    """The text of a VARIANT that is a JSON string; NULL for any other."""
    return F.when(F.schema_of_variant(value) == "STRING", F.variant_get(value, "$", "string"))


def json_whole_number(value: Column) -> Column:
    """A VARIANT that is a whole JSON number, or a JSON string of digits only, as BIGINT; NULL for any other."""
    number = F.when(F.schema_of_variant(value) == "BIGINT", F.variant_get(value, "$", "bigint"))
    return F.coalesce(number, strict_int(json_text(value), "bigint", signed=False))


def null_as_text(col: Column) -> Column:
    """The value as text, or the text ``null`` when it is NULL."""
    return F.coalesce(col.cast("string"), F.lit("null"))
