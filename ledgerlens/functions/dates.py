"""Calendar arithmetic that counts boundaries, not elapsed time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def year_difference(start: Column | str, end: Column | str) -> Column:
    """Number of calendar-year boundaries from ``start`` to ``end``; days ignored."""
    return F.year(_c(end)) - F.year(_c(start))


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Calendar months from ``start`` to ``end``: 12 x years + month numbers.

    Days are ignored, so 2000-12-31 to 2001-01-01 is one month, and the value
    is negative when ``end`` lies in an earlier month.
    """
    s, e = _c(start), _c(end)
    return (F.year(e) - F.year(s)) * 12 + (F.month(e) - F.month(s))
