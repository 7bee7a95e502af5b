"""Finding and replacing character ranges of a text with column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def match_spans(text: Column, pattern: str | Column) -> Column:
    """(start, end, value) of all leftmost non-overlapping matches, in code points.

    The pattern may not match the empty string.  Positions follow from the
    lengths of the matches and of the pieces between them.
    """
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    empty = F.expr("CAST(array() AS array<struct<start: int, end: int, value: string>>)")
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                          F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"))
    found = F.aggregate(
        pieces, F.struct(F.lit(0).alias("at"), empty.alias("out")),
        lambda a, p: F.when(p["match"].isNull(), a).otherwise(F.struct(
            (a["at"] + F.length(p["gap"]) + F.length(p["match"])).alias("at"),
            F.concat(a["out"], F.array(F.struct(
                (a["at"] + F.length(p["gap"])).alias("start"),
                (a["at"] + F.length(p["gap"]) + F.length(p["match"])).alias("end"),
                p["match"].alias("value")))).alias("out"))),
        lambda a: a["out"])
    return F.when(F.rlike(text, pattern), found).otherwise(empty)


def replace_spans(text: Column, spans: Column, mask: Callable[[Column], Column]) -> Column:
    """Put ``mask(span)`` in place of every range; ``spans`` are sorted by start.

    A range that begins inside an earlier one only extends it.
    """
    replaced = F.aggregate(
        spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        lambda a, s: F.struct(
            F.greatest(a["at"], s["end"]).alias("at"),
            F.when(s["start"] < a["at"], a["out"]).otherwise(F.concat(
                a["out"], F.substring(text, a["at"] + 1, s["start"] - a["at"]), mask(s))).alias("out")),
        lambda a: F.concat(a["out"], F.substring(text, a["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, replaced).otherwise(text)
