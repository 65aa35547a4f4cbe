"""Date and period helpers. Months travel as ``yyyy-MM`` text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_key(d) -> Column:
    """A date's month as ``yyyy-MM``; null stays null."""
    return F.date_format(_col(d), "yyyy-MM")


def parse_period(p) -> Column:
    """Ledger period ``YYYY/Mnn`` to ``YYYY-nn``; periods without ``/M`` become null."""
    p = _col(p)
    return F.when(p.contains("/M"), F.replace(p, F.lit("/M"), F.lit("-")))


def month_no(m) -> Column:
    """Month number 1-12 of a ``yyyy-MM`` key."""
    return F.substring(_col(m), 6, 2).cast("int")


def month_year(m) -> Column:
    """Year of a ``yyyy-MM`` key."""
    return F.substring(_col(m), 1, 4).cast("int")
