"""Several business units in one set of tables, each with its own figures.

A table may carry partition keys, such as an agency or organisation: columns whose name
begins with ``in_``. Operators group, join and rank within these keys through the helpers
here, so that units never mix, although they may use the same ids. Tables without such
columns hold a single unit and get the plain plans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F

PREFIX = "in_"


def keys(*tables: DataFrame) -> list[str]:
    """The partition keys that all the given tables carry."""
    first, *rest = (t.columns for t in tables)
    return [c for c in first if c.startswith(PREFIX) and all(c in r for r in rest)]


def group(df: DataFrame, *by: Column | str) -> GroupedData:
    """Groups by the given columns within each unit; without columns, one group for each unit."""
    return df.groupBy(*keys(df), *by)


def rollup(df: DataFrame, *by: str) -> GroupedData:
    """Groups by the given columns and by fewer and fewer of them, down to the whole of each unit."""
    within = keys(df)
    if not within:
        return df.rollup(*by)
    return df.groupingSets([[*within, *by[:i]] for i in range(len(by), -1, -1)], *within, *by)


def pick(df: DataFrame, *columns: Column | str) -> DataFrame:
    """The given columns, and the partition keys."""
    return df.select(*keys(df), *columns)


def join(left: DataFrame, right: DataFrame, on: str | list[str] | Column, how: str = "inner") -> DataFrame:
    """Joins rows of the same unit. ``on`` names shared columns or is a condition between the two tables."""
    both = keys(left, right)
    if not isinstance(on, Column):
        return left.join(right, [*both, *([on] if isinstance(on, str) else on)], how)
    right = right.withColumnsRenamed({k: f"_{k}" for k in both})
    for k in both:
        on = on & (F.col(k) == F.col(f"_{k}"))
    joined = left.join(right, on, how)
    if how in ("full", "full_outer", "outer", "right"):
        joined = joined.withColumns({k: F.coalesce(k, f"_{k}") for k in both})
    return joined.drop(*(f"_{k}" for k in both))


def window(df: DataFrame, *by: str) -> WindowSpec:
    """A window over the given columns within each unit."""
    return Window.partitionBy(*keys(df), *by)


def beside(rows: DataFrame, totals: DataFrame) -> DataFrame:
    """Adds to each row the figures of its unit from ``totals``, which has one row for each unit."""
    if keys(rows, totals):
        return rows.join(totals, keys(rows, totals), "left")
    return rows.withColumns({c: totals.select(c).scalar() for c in totals.columns})
