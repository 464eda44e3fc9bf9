"""Column expressions shared by the bank jobs (all JVM-side, codegen friendly)."""

from ledgerlens.functions.dates import calendar_months_between, year_difference
from ledgerlens.functions.flows import (
    direction_is,
    inflow_amount,
    outflow_amount,
    signed_amount,
)
from ledgerlens.functions.numeric import half_up_mean, half_up_ratio
from ledgerlens.functions.text import city_clean, trim_spaces

__all__ = [
    "calendar_months_between",
    "city_clean",
    "direction_is",
    "half_up_mean",
    "half_up_ratio",
    "inflow_amount",
    "outflow_amount",
    "signed_amount",
    "trim_spaces",
    "year_difference",
]
