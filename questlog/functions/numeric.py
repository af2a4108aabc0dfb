"""Exact integer rounding, so results never depend on binary floating point."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def div_round_half_even(num: Column, den: Column) -> Column:
    """``num / den`` rounded half to even, for non-negative integers; NULL when ``den`` is 0.

    Works on the integer quotient and remainder, so 5 / 2 gives 2 and 15 / 2
    gives 8 exactly, where a float division could land either side of .5.
    """
    num, den = num.cast("long"), den.cast("long")
    rem = F.pmod(num, den)
    quo = ((num - rem) / den).cast("long")
    bump = F.when(rem * 2 > den, 1).when((rem * 2 == den) & (F.pmod(quo, F.lit(2)) == 1), 1).otherwise(0)
    return F.when(den > 0, quo + bump)


def percent_one_decimal(part: Column, whole: Column) -> Column:
    """``part / whole * 100`` rounded half-even to one decimal (1 of 16 gives 6.2)."""
    return div_round_half_even(part.cast("long") * 1000, whole) / 10.0
