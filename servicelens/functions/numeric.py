"""Numeric column helpers.

ANSI mode is on in Spark 4, so every division goes through ``try_divide``
and every lenient cast through ``try_cast``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(c, digits: int) -> Column:
    """Round to ``digits`` decimals, ties upward: floor(c * 10^d + 0.5) / 10^d."""
    scale = float(10**digits)
    return F.floor(_col(c) * F.lit(scale) + F.lit(0.5)) / F.lit(scale)


def ratio(n, d) -> Column:
    """n / d, null when d is 0 or null."""
    return F.try_divide(_col(n), _col(d))


def ratio_or(n, d, on_zero) -> Column:
    """n / d, with ``on_zero`` when d is 0 (null d stays null)."""
    d = _col(d)
    return F.when(d == 0, F.lit(on_zero)).otherwise(F.try_divide(_col(n), d))


def prefer(a, b) -> Column:
    """a when a > 0, otherwise b (not coalesce: zero and negative fall back)."""
    a = _col(a)
    return F.when(a > 0, a).otherwise(_col(b))


def clamp(c, lo: float, hi: float) -> Column:
    c = _col(c)
    return F.when(c.isNull(), F.lit(None)).otherwise(F.least(F.greatest(c, F.lit(lo)), F.lit(hi)))


def to_number(c, default=None) -> Column:
    """Lenient numeric cast of text or numbers; unparsable values become ``default``."""
    v = _col(c).try_cast("double")
    return v if default is None else F.coalesce(v, F.lit(default))


def to_currency(cents) -> Column:
    """Cents to currency units; null stays null."""
    return _col(cents) / F.lit(100.0)


def minutes_to_hours(minutes) -> Column:
    return _col(minutes) / F.lit(60.0)


def fsum(c) -> Column:
    """Order-independent sum of a fractional column (null when all inputs are null)."""
    return F.sum(_col(c).cast("decimal(30,12)")).cast("double")


def to_percent(c) -> Column:
    """Plan percentages: a non-zero value below 1 is a fraction and is scaled by 100; r1."""
    c = _col(c)
    scaled = F.when((c < 1) & (c != 0), c * F.lit(100.0)).otherwise(c)
    return round_half_up(scaled, 1)
