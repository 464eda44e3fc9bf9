"""Text cleaning rules for labels and city names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_CITY = "Unknown"


def trim_spaces(col: Column | str) -> Column:
    """Remove ASCII spaces at both ends; tabs and other white space stay.

    Spark's ``trim`` removes only the space character, which is the rule the
    bank's cleaning applies to every label.
    """
    return F.trim(F.col(col) if isinstance(col, str) else col)


def city_clean(col: Column | str) -> Column:
    """Normalise a city: ``Unknown`` when null or blank, else sentence case.

    The trimmed value keeps its first character upper-cased and every other
    character lower-cased by Unicode rules, so ``' dOLNA sKAŁA '`` becomes
    ``'Dolna skała'`` (not title case).
    """
    c = F.col(col) if isinstance(col, str) else col
    t = trim_spaces(c)
    return (
        F.when(c.isNull() | (t == F.lit("")), F.lit(UNKNOWN_CITY))
        .otherwise(F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substr(t, F.lit(2)))))
    )
