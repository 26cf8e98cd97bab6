"""Exact money and mean arithmetic.

Amounts stay decimals end to end: a double sum depends on the order rows arrive in, an
exact decimal sum does not.  Means of whole numbers are rounded from exact integers, so
there is no double rounding at the cut-off.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE = "decimal(12,2)"
AMOUNT = "decimal(38,2)"
FINE_AMOUNT = "decimal(38,4)"


def dec(value: str) -> Column:
    """A decimal literal; a Python float would turn the arithmetic into doubles."""
    return F.lit(Decimal(value))


def round_half_up_mean(total: Column, count: Column, places: int = 2) -> Column:
    """round(total / count, places), half away from zero, from integer total and count.

    ``sign * floor((2 * 10^p * |total| + count) / (2 * count)) / 10^p`` is exact for whole
    numbers, where rounding a double or a fixed-scale decimal quotient can be off by one
    unit in the last place.
    """
    scale = 10 ** places
    numerator = F.abs(total).cast("decimal(38,0)") * F.lit(2 * scale) + count.cast("decimal(38,0)")
    denominator = (count * 2).cast("decimal(38,0)")
    # integer division done exactly: (n - n mod d) / d has no fractional part to round
    magnitude = (numerator - F.pmod(numerator, denominator)) / denominator
    return F.when(count > 0, F.signum(total) * magnitude.cast("double") / F.lit(float(scale)))
