"""Positions of regular expression matches, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pieces(text: Column, pattern: str | Column, group: int = 0) -> tuple[Column, Column]:
    """The matches of ``pattern`` in a text and the text before each, as two arrays.

    Matches are leftmost and do not overlap. ``group`` picks a group of the
    pattern instead of the match. ``\\G`` ties every match to the end of the one
    before, so a text is gone through once.
    """
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    whole = F.concat(F.lit(r"\G((?s:.*?))("), pattern, F.lit(")"))
    return F.regexp_extract_all(text, whole, F.lit(2 + group)), F.regexp_extract_all(text, whole, F.lit(1))


def starts(found: Column, gaps: Column) -> Column:
    """Where each match begins, in code points, from what ``pieces`` returns."""
    length = F.zip_with(gaps, found, lambda g, f: F.struct(F.length(g).alias("gap"), F.length(f).alias("size")))
    state = F.struct(F.lit(0).alias("end"), F.array().cast("array<int>").alias("starts"))
    return F.aggregate(
        length,
        state,
        lambda s, x: F.struct(
            (s["end"] + x["gap"] + x["size"]).alias("end"),
            F.concat(s["starts"], F.array(s["end"] + x["gap"])).alias("starts"),
        ),
    )["starts"]
