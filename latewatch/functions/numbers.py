"""Rates, clipping and the half-up rounding that the reports use."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Relative tolerance: well above floating-point error, well below any meaningful difference.
_ROUNDING_EPSILON = 1e-12


def round_half_up(value: str, digits: int) -> Column:
    """Round a computed double half away from zero, even if floating-point error left it just short of the tie.

    ``50 * (3 / 80)`` is exactly 1.875 but may evaluate one ULP lower, and the direction of a sum's error
    depends on row order. The result is never negative zero.
    """
    scale = 10.0**digits
    return F.expr(
        f"rint(({value}) * {scale * (1 + _ROUNDING_EPSILON)!r}D) / {scale!r}D + 0D"
    )


def percent(numerator: str, denominator: str, digits: int | None = None) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if ``denominator`` is 0."""
    pct_sql = f"try_divide(({numerator}) * 100D, {denominator})"
    return F.expr(pct_sql) if digits is None else round_half_up(pct_sql, digits)


def flag_rate(flag: str, digits: int | None = None) -> Column:
    """Aggregate a 0/1 flag into the percentage of non-null values that equal 1."""
    return percent(f"sum({flag})", f"count({flag})", digits)


def clip(value: str, lower: float, upper: float) -> Column:
    """Clip a value to the given bounds. Null becomes the lower bound."""
    return F.expr(
        f"least(greatest(double({value}), {float(lower)!r}D), {float(upper)!r}D)"
    )
