"""Sum and two-decimal rounding helpers that follow the report definitions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, floor, lit, nullifzero

# Larger than the floating-point error accumulated in a score, but smaller than any meaningful difference.
_TIE_TOLERANCE = 1e-9


def round_hundredths(value: Column) -> Column:
    """Round a non-negative double to two decimals using half-up rounding.

    Ties round up even when floating-point error leaves the value just below the midpoint.
    """
    return floor(value * 100 + (0.5 + _TIE_TOLERANCE)) / 100


def percentage(numerator: Column, denominator: Column) -> Column:
    """Return the ratio of two counts as a percentage, or null if ``denominator`` is 0.

    The result is rounded half-up to two decimals using integer arithmetic, so the rounding is exact.
    """
    return (
        call_function(
            "div", numerator * 20_000 + denominator, nullifzero(denominator) * 2
        )
        / 100
    )


def total(count_col: Column | str) -> Column:
    """Sum a count column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(count_col), lit(0))
