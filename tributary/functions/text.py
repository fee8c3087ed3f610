"""Splitting comma-separated text lines into tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_tokens(line: Column, delimiter: str = ",") -> Column:
    """Tokens of a line, with the usual "split" semantics of text tools.

    Every delimiter splits; trailing empty tokens are dropped and inner ones kept;
    an empty line gives one empty token; a line of only delimiters and a NULL line
    give none.  Tokens are not trimmed or re-cased.
    """
    pattern = "\\" + delimiter if delimiter in ".[]{}()\\*+?^$|" else delimiter
    stripped = F.regexp_replace(line, f"({pattern})+\\z", "")
    return (F.when(line.isNull(), F.array().cast("array<string>"))
            .when(line == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, pattern, -1)))
