"""Money flow rules: which transactions are inflows and outflows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.functions.text import trim_spaces


def _zero() -> Column:
    return F.lit(0).cast("decimal(12,2)")


def direction_is(direction: Column | str, word: str) -> Column:
    """True when the space-trimmed direction equals ``word`` ignoring case."""
    d = F.col(direction) if isinstance(direction, str) else direction
    return F.lower(trim_spaces(d)) == F.lit(word.lower())


def inflow_amount(direction: Column | str = "Direction", amount: Column | str = "Amount_Abs") -> Column:
    """The amount on an ``in`` row, 0 on every other row (null direction too)."""
    a = F.col(amount) if isinstance(amount, str) else amount
    return F.when(direction_is(direction, "in"), a).otherwise(_zero())


def outflow_amount(direction: Column | str = "Direction", amount: Column | str = "Amount_Abs") -> Column:
    """The amount on an ``out`` row, 0 on every other row."""
    a = F.col(amount) if isinstance(amount, str) else amount
    return F.when(direction_is(direction, "out"), a).otherwise(_zero())


def signed_amount(direction: Column | str = "Direction", amount: Column | str = "Amount") -> Column:
    """``-Amount`` on ``out`` rows, else ``Amount``.

    It negates the raw amount, so a negative outflow becomes positive.
    """
    a = F.col(amount) if isinstance(amount, str) else amount
    return F.when(direction_is(direction, "out"), -a).otherwise(a)
