"""Exact rounding.

Money and percentages are reported rounded, and a value that sits exactly on
a rounding boundary must land on the same side every time, whatever the row
order or the number of partitions.  Ratios of counts are therefore rounded with
integer arithmetic on ``bigint`` columns instead of through doubles, and money
stays in decimals.  Two modes exist: half away from zero (SQL ``ROUND``) and
half to even (used for the 1-100 risk score and the LTV:CAC ratio).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _idiv(a: Column, b: Column) -> Column:
    """Integer division truncating toward zero (SQL ``div``)."""
    return F.call_function("div", a, b)


def div_half_up(num, den) -> Column:
    """``num / den`` rounded half away from zero, for integer columns; NULL when ``den`` is 0."""
    num, den = _col(num).cast("long"), _col(den).cast("long")
    a, b = F.abs(num), F.abs(den)
    mag = _idiv(a * 2 + b, b * 2)
    neg = (num < 0) != (den < 0)
    return F.when(den == 0, F.lit(None).cast("long")).when(neg, -mag).otherwise(mag)


def div_half_even(num, den) -> Column:
    """``num / den`` rounded half to even, for integer columns with ``den > 0``."""
    num, den = _col(num).cast("long"), _col(den).cast("long")
    r = F.pmod(num, den)
    q = _idiv(num - r, den)
    twice = r * 2
    up = (twice > den) | ((twice == den) & (F.pmod(q, F.lit(2)) == 1))
    return F.when(up, q + 1).otherwise(q)


def ratio_rounded(num, den, digits: int) -> Column:
    """``num / den`` as a double rounded half away from zero to ``digits`` places, exactly."""
    scale = 10 ** digits
    return (div_half_up(_col(num).cast("long") * scale, den) / F.lit(scale)).cast("double")


def percent_rounded(num, den, digits: int) -> Column:
    """``100 * num / den`` rounded half away from zero to ``digits`` places; NULL when ``den`` is 0."""
    scale = 10 ** digits
    return (div_half_up(_col(num).cast("long") * (100 * scale), den) / F.lit(scale)).cast("double")


def units_to_decimal(units, scale: int, precision: int = 18) -> Column:
    """Turn an integer count of ``10**-scale`` units into ``decimal(precision, scale)`` exactly."""
    step = Decimal(1).scaleb(-scale)
    return (_col(units).cast("decimal(38,0)") * F.lit(step)).cast("decimal({},{})".format(precision, scale))


def decimal_units(c, scale: int) -> Column:
    """Unscaled integer value of a decimal column at ``scale`` places (exact while it fits a long)."""
    return (_col(c) * F.lit(10 ** scale)).cast("long")


def mean_half_up(total, count, in_scale: int, out_scale: int, precision: int = 20) -> Column:
    """Mean of a decimal column from its exact sum, rounded half up to ``out_scale`` places."""
    units = decimal_units(total, in_scale)
    return units_to_decimal(div_half_up(units, _col(count) * (10 ** (in_scale - out_scale))),
                            out_scale, precision)


def thirty_day_value(paid, days, period_days: int = 30) -> Column:
    """``paid / days * period_days`` rounded half away from zero to 4 places, as ``decimal(18,4)``.

    Computed in ten-thousandths with integer division, so every row rounds
    exactly as an unbounded decimal would.  NULL when paid or days is NULL.
    """
    units = div_half_up(_col(paid).cast("long") * (period_days * 10000), _col(days))
    return units_to_decimal(units, 4, 18)
