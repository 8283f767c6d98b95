"""Splitting lines into space-separated tokens.

A line splits on every single space (U+0020). Leading and inner empty tokens are
kept, trailing empty tokens are dropped, an empty line gives one empty token and
a line of only spaces gives none. Tabs, carriage returns, other white space,
punctuation and case stay inside tokens. This is the classic ``String.split(" ")``
rule used by word-count jobs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_tokens(line: Column) -> Column:
    """Array of the line's tokens under the space-split rule above."""
    stripped = F.rtrim(line, F.lit(" "))
    only_spaces = (stripped == F.lit("")) & (line != F.lit(""))
    return F.when(only_spaces, F.array().cast("array<string>")).otherwise(F.split(stripped, " ", -1))
