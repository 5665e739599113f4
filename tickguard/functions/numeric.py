"""Rounding and number formatting that match the marts' published values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(col: Column, places: int) -> Column:
    """x times 10^places, rounded half away from zero, divided by 10^places.

    Scaling first keeps the result identical to the same formula in SQL engines
    that round binary doubles, which plain ``round(x, places)`` does not.
    """
    scale = float(10**places)
    return F.round(col * F.lit(scale), 0) / F.lit(scale)


def fixed(col: Column, decimals: int, signed: bool = False) -> Column:
    """Decimal text with a fixed number of places, e.g. 0.220 or +0.200."""
    sign = "+" if signed else ""
    return F.format_string(f"%{sign}.{decimals}f", col)
