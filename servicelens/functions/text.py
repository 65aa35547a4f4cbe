"""String column helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_text(c) -> Column:
    """True when the value holds a non-whitespace character (Unicode-aware); false on null.

    ``trim`` only strips spaces, so tabs and newlines need the regex.
    """
    return F.coalesce(_col(c).rlike(r"(?U)\S"), F.lit(False))


def contains_any(c, words: Sequence[str]) -> Column:
    """Case-insensitive plain-substring test against any of ``words``; false on null."""
    low = F.lower(_col(c))
    cond = F.lit(False)
    for w in words:
        cond = cond | low.contains(w.lower())
    return F.coalesce(cond, F.lit(False))


def norm_name(c) -> Column:
    """Trimmed, lower-cased text used to compare names."""
    return F.lower(F.trim(_col(c)))


def display_name(first, last) -> Column:
    """Trimmed first and last name joined by a space, nulls skipped; null when there is no name."""
    joined = F.trim(F.concat_ws(" ", F.trim(_col(first)), F.trim(_col(last))))
    return F.when(joined != "", joined)


def parse_amount(c) -> Column:
    """Clean a typed amount: keep digits, dot and minus; empty gives null."""
    cleaned = F.regexp_replace(_col(c).cast("string"), r"[^0-9.\-]", "")
    return F.when(cleaned == "", F.lit(None)).otherwise(cleaned.try_cast("double"))


def band(c, good: float, warn: float, labels=("good", "warning", "bad"), higher_is_better=True) -> Column:
    """Status band of a metric: ``good`` and ``warn`` are the two cut points."""
    c = _col(c)
    if higher_is_better:
        return (
            F.when(c.isNull(), F.lit(None))
            .when(c >= good, labels[0])
            .when(c >= warn, labels[1])
            .otherwise(labels[2])
        )
    return (
        F.when(c.isNull(), F.lit(None))
        .when(c <= good, labels[0])
        .when(c <= warn, labels[1])
        .otherwise(labels[2])
    )
