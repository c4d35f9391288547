"""Exact ratios, percentages and means, rounded once, half up.

Rates are shown to four places and amounts to two.  Dividing first and then
rounding a long decimal quotient can round twice, so these expressions work
on whole numbers: a ratio ``n / d`` of non-negative integers rounded to ``k``
places is ``(2 * n * 10^k + d) div (2 * d)`` units of ``10^-k``.  Negative
numerators round away from zero, like SQL ``ROUND``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHOLE = "decimal(38,0)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_div(a: Column, b: Column) -> Column:
    """Exact ``floor(a / b)`` for non-negative whole-number decimals.

    ``a - pmod(a, b)`` is a multiple of ``b``, so the decimal division below
    is exact and never rounds.
    """
    a = a.cast(_WHOLE)
    b = b.cast(_WHOLE)
    return ((a - F.pmod(a, b)) / b).cast(_WHOLE)


def rounded_ratio(
    numerator: Column | str, denominator: Column | str, places: int = 4, scale: int = 1
) -> Column:
    """``round(scale * numerator / denominator, places)`` half up, as a double.

    Both inputs are whole numbers (counts, or rates already scaled to whole
    units).  NULL when the denominator is 0 or NULL.
    """
    n = _col(numerator).cast(_WHOLE)
    d = _col(denominator).cast(_WHOLE)
    factor = F.lit(2 * scale * 10**places).cast(_WHOLE)
    units = whole_div(F.abs(n) * factor + d, d * 2)
    signed = F.when(n < 0, -units).otherwise(units)
    value = signed.cast(f"decimal(38,{places})") / F.lit(10**places)
    return F.when((d == 0) | d.isNull(), F.lit(None).cast("double")).otherwise(value.cast("double"))


def percent(numerator: Column | str, denominator: Column | str, places: int = 4) -> Column:
    """``100 * numerator / denominator`` rounded once, half up, to ``places``."""
    return rounded_ratio(numerator, denominator, places=places, scale=100)


def rounded_mean(total: Column | str, count: Column | str, places: int = 2) -> Column:
    """Exact ``total / count`` for a decimal total, rounded half up to ``places``.

    The whole part comes from an exact decimal remainder and only the
    remainder is divided, in whole smallest units, so nothing is rounded
    twice.  NULL when the count is 0 or the total is NULL.
    """
    t = _col(total)
    c = _col(count).cast(_WHOLE)
    step = 10**places
    magnitude = F.abs(t).cast(f"decimal(38,{places})")
    remainder = F.pmod(magnitude, c)
    whole = ((magnitude - remainder) / c).cast(_WHOLE)
    rem_units = (remainder * F.lit(step)).cast(_WHOLE)
    frac_units = whole_div(rem_units * 2 + c, c * 2)
    value = (whole * F.lit(step) + frac_units).cast(_WHOLE)
    signed = F.when(t < 0, -value).otherwise(value)
    result = (signed / F.lit(step)).cast(f"decimal(38,{places})")
    return F.when((c == 0) | t.isNull(), F.lit(None).cast(f"decimal(38,{places})")).otherwise(result)


def scaled_units(rate: Column | str, places: int = 4) -> Column:
    """A printed rate with at most ``places`` decimals as a whole number of units."""
    return F.round(_col(rate).cast("decimal(20,6)") * F.lit(10**places)).cast(_WHOLE)


def rounded_lift(top_rate: Column | str, base_rate: Column | str, places: int = 2) -> Column:
    """Top rate over baseline rate as printed, rounded half up; NULL on a 0 or NULL base."""
    top = scaled_units(top_rate)
    base = scaled_units(base_rate)
    return F.when((base == 0) | base.isNull() | top.isNull(), F.lit(None).cast("double")).otherwise(
        rounded_ratio(top, base, places=places)
    )
