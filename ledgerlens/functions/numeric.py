"""Exact decimal rounding for means and percentages.

Averages and rates are rounded half up (away from zero) to a fixed number of
places. They are computed from integral numerators and denominators with
integer division, so the result is exact whatever the magnitude, and the same
whether the sums were pre-aggregated or not.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def half_up_ratio(numerator: Column, denominator: Column, scale: int, precision: int) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``scale`` places.

    Both inputs must be integral (longs or decimals without fraction). Null when
    either is null or the denominator is 0.
    """
    n = numerator.cast(_WIDE)
    d = denominator.cast(_WIDE)
    factor = 10 ** scale
    magnitude = F.call_function(
        "div",
        F.abs(n) * F.lit(2 * factor).cast(_WIDE) + F.abs(d),
        F.abs(d) * F.lit(2).cast(_WIDE),
    )
    signed = F.when((n < 0) != (d < 0), -magnitude).otherwise(magnitude)
    value = signed.cast("decimal(20,0)") / F.lit(factor).cast(f"decimal({scale + 1},0)")
    return F.when(d != 0, value.cast(f"decimal({precision},{scale})"))


def half_up_mean(total: Column, count: Column, scale: int = 6, precision: int = 16,
                 input_scale: int = 2) -> Column:
    """Mean of a decimal column from its sum and non-null count.

    ``total`` has ``input_scale`` decimal places; the mean is rounded half up to
    ``scale`` places. Null when ``count`` is 0 or null.
    """
    unit = 10 ** input_scale
    return half_up_ratio(total * F.lit(unit), count.cast(_WIDE) * F.lit(unit), scale, precision)
