"""Exact rounding and guarded ratios.

Rounded values serve as group keys in the price-symmetry detectors, so they
are computed in decimal (half away from zero), never on binary doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(38,10)"


def round_half_up(col: Column, places: int) -> Column:
    """Round half away from zero in decimal arithmetic."""
    return F.round(col, places)


def exact_difference(a: Column, b: Column, places: int) -> Column:
    """``round(a - b, places)`` computed in decimal, returned as double."""
    return round_half_up(a.cast(MONEY) - b.cast(MONEY), places).cast("double")


def exact_ratio(a: Column, b: Column, places: int) -> Column:
    """``round(a / b, places)``; null when ``b`` is 0.

    The quotient of the two doubles is fixed to 10 decimal places first and
    then rounded half away from zero as a decimal, so a ratio that prints as
    ``1.15`` always rounds to ``1.2``.
    """
    return round_half_up(F.try_divide(a, b).cast(MONEY), places).cast("double")


def decimal_share(part: Column, whole: Column, places: int) -> Column:
    """``round(part / whole, places)`` of two counts in decimal; null on a zero ``whole``."""
    return round_half_up(
        F.try_divide(part.cast("decimal(20,0)"), whole.cast("decimal(20,0)")), places
    ).cast("double")


def ratio(a: Column, b: Column) -> Column:
    """``a / b`` as double, null when ``b`` is 0 or null."""
    return F.try_divide(a.cast("double"), b.cast("double"))


def count_true(col: Column) -> Column:
    """Rows where ``col`` is true; null counts as not true; 0 over no rows."""
    return F.count_if(F.coalesce(col, F.lit(False)))


def sum_or_zero(col: Column) -> Column:
    """``sum`` that gives 0 rather than null over no (non-null) values."""
    return F.coalesce(F.sum(col), F.lit(0).cast("double"))
