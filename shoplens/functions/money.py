"""Exact money arithmetic and rounding half away from zero."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Exact type of one line's revenue: quantity x price(2 places) x (100 - discount(1 place)) / 100.
REVENUE_TYPE = "decimal(32,5)"
#: Exact type of a sum of revenues.
REVENUE_SUM_TYPE = "decimal(38,5)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_revenue(quantity: Column | str = "quantity", unit_price: Column | str = "unit_price",
                 discount_percent: Column | str = "discount_percent") -> Column:
    """Quantity times unit price less the percentage discount, as an exact decimal.

    Zero quantity gives 0, a return (negative quantity) gives negative revenue and a
    discount above 100 flips the sign; nothing is rounded.
    """
    q = _col(quantity).cast("decimal(10,0)")
    keep = F.lit(Decimal("100.0")).cast("decimal(4,1)") - _col(discount_percent)
    return (q * _col(unit_price) * keep * F.lit(Decimal("0.01"))).cast(REVENUE_TYPE)


def money(c: Column | str, places: int = 2) -> Column:
    """Round an exact decimal half away from zero and hand it out as a double."""
    return F.round(_col(c), places).cast("double")


def _as_integer_units(c: Column, scale: int) -> Column:
    """Exact value times 10^scale as an integral decimal."""
    return (c.cast(f"decimal(38,{scale})") * F.lit(10 ** scale)).cast("decimal(38,0)")


def rounded_ratio(numerator: Column | str, denominator: Column | str, places: int,
                  scale: int = 5) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``places``, as a double.

    Both sides are exact (integers or decimals with at most ``scale`` places); the
    quotient is formed with integer division so no intermediate rounding can move
    a half.  NULL when the denominator is zero or NULL.
    """
    n = _as_integer_units(_col(numerator), scale)
    d = _as_integer_units(_col(denominator), scale)
    unit = F.lit(10 ** places).cast("decimal(38,0)")
    two = F.lit(2).cast("decimal(38,0)")
    # floor((2|n| * 10^places + |d|) / (2|d|)) with an exact integer quotient
    magnitude = (two * F.abs(n) * unit + F.abs(d)).cast("decimal(38,0)")
    divisor = (two * F.abs(d)).cast("decimal(38,0)")
    steps = ((magnitude - magnitude % divisor) / divisor).cast("decimal(38,0)")
    signed = F.when((n < 0) != (d < 0), -steps).otherwise(steps)
    return F.when(d != 0, (signed / unit).cast("double"))


def percent_change(current: Column | str, previous: Column | str, places: int = 2) -> Column:
    """``(current - previous) * 100 / previous`` rounded; NULL when previous is 0 or NULL."""
    cur, prev = _col(current), _col(previous)
    return rounded_ratio((cur - prev) * F.lit(100), prev, places)


def percent_of(part: Column | str, whole: Column | str, places: int = 2) -> Column:
    """``part * 100 / whole`` rounded; NULL when whole is 0."""
    return rounded_ratio(_col(part) * F.lit(100), _col(whole), places)
