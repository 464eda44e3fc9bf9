"""Column expressions shared by the text operators. White space means space and \\t \\n \\v \\f \\r."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def as_text(column: str) -> Column:
    """The text, with null as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def without_space(text: Column) -> Column:
    """The text with every white-space character deleted."""
    return F.regexp_replace(text, WHITE_SPACE, "")


def words(text: Column) -> Column:
    """The array of runs of characters that are not white space."""
    return F.array_remove(F.split(text, WHITE_SPACE), "")


def sums_before(numbers: Column) -> Column:
    """For each number of an array, the sum of those before it.

    Works in runs of 256, as arrays can only be extended by copying them.
    """
    run = 256
    zero = F.array(F.lit(0).cast("long"))

    def extend(sums: Column, add: Column) -> Column:
        return F.concat(sums, F.array(F.element_at(sums, -1) + add))

    runs = F.transform(F.sequence(F.lit(0), F.floor(F.size(numbers) / run).cast("int")),
                       lambda r: F.aggregate(F.slice(numbers, r * run + 1, F.lit(run)), zero, extend))
    before = F.aggregate(runs, zero, lambda sums, r: extend(sums, F.element_at(r, -1)))
    return F.flatten(F.zip_with(F.slice(before, F.lit(1), F.size(runs)), runs, lambda base, sums: F.transform(
        F.slice(sums, F.lit(1), F.size(sums) - 1), lambda v: v + base)))


def spans_as_text(spans: Column) -> Column:
    """Spans (kind, start, end) as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
