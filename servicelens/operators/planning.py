"""Capacity questions: booked hours beside logged ones, and how long open budgets last.

Entries and bookings are summed per service or person before any join, so a busy
service or person costs one partial row per task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _dated() -> Column:
    """Whether a booking has both dates, the end not before the start."""
    return F.coalesce(F.col("ended_on") >= F.col("started_on"), F.lit(False))


def _days(start, end) -> Column:
    return F.datediff(end, start) + 1


def _exact_sum(c: Column) -> Column:
    """Sum of shares of hours, independent of row order."""
    return F.sum(c.cast("decimal(28,10)")).cast("double")


def booking_outlook(bookings: DataFrame, clean: DataFrame, names: DataFrame) -> DataFrame:
    """Planned and logged hours per person and month, null persons and months included.

    A booking's hours are spread evenly over its calendar days; one without usable
    dates falls whole into the null month. ``clean`` holds the cleaned time entries,
    ``names`` one ``person_name`` per ``person_id``.
    """
    first = F.explode_outer(F.when(_dated(), F.sequence(F.trunc("started_on", "month"), F.trunc("ended_on", "month"), F.expr("interval 1 month"))))
    b = bookings.select("person_id", "started_on", "ended_on", "total_hours", first.alias("_first"))
    inside = _days(F.greatest("started_on", "_first"), F.least("ended_on", F.last_day("_first")))
    share = F.when(F.col("_first").isNull(), F.lit(1.0)).otherwise(inside / _days(F.col("started_on"), F.col("ended_on")))
    planned = b.groupBy("person_id", F.date_format("_first", "yyyy-MM").alias("month")).agg(
        F.count("*").alias("bookings"), _exact_sum(F.col("total_hours") * share).alias("planned_hours")
    )
    logged = clean.groupBy("person_id", "month").agg((F.sum("minutes") / F.lit(60.0)).alias("logged_hours"))
    both = planned.unionByName(logged, allowMissingColumns=True).groupBy("person_id", "month").agg(
        F.coalesce(F.max("bookings"), F.lit(0)).alias("bookings"),
        F.coalesce(F.max("planned_hours"), F.lit(0.0)).alias("planned_hours"),
        F.coalesce(F.max("logged_hours"), F.lit(0.0)).alias("logged_hours"),
    )
    return both.join(names, "person_id", "left").select(
        "person_id", "person_name", "month", "bookings", "planned_hours", "logged_hours",
        (F.col("planned_hours") - F.col("logged_hours")).alias("difference"),
        F.when(F.col("planned_hours") > 0, F.col("logged_hours") / F.col("planned_hours") * 100.0).alias("logged_pct"),
    )


def budget_runway(current: DataFrame, service_dim: DataFrame, clean: DataFrame, bookings: DataFrame, as_of: dt.date) -> DataFrame:
    """Per open client budget: hours left, the pace of the last three complete months, and
    whether hours booked after ``as_of`` exceed what is left."""
    this_month = F.trunc(F.lit(as_of), "month")
    recent = clean.where((F.col("entry_date") >= F.add_months(this_month, -3)) & (F.col("entry_date") < this_month))
    worked = recent.groupBy("service_id").agg(F.sum("minutes").alias("_minutes"))
    after = _days(F.greatest(F.col("started_on"), F.date_add(F.lit(as_of), 1)), F.col("ended_on"))
    share = after / _days(F.col("started_on"), F.col("ended_on"))
    booked = bookings.where(_dated() & (F.col("ended_on") > F.lit(as_of))).groupBy("service_id").agg(
        _exact_sum(F.col("total_hours") * share).alias("_booked")
    )
    deals = service_dim.where(F.col("deal_id").isNotNull()).select("service_id", "deal_id")
    per_deal = (
        deals.join(worked.unionByName(booked, allowMissingColumns=True), "service_id")
        .groupBy("deal_id")
        .agg(F.sum("_minutes").alias("_minutes"), _exact_sum(F.col("_booked")).alias("_booked"))
    )
    rows = current.where(F.col("is_client_budget") & F.col("is_open") & (F.col("budgeted_hours") > 0))
    rows = rows.join(per_deal, "deal_id", "left").select(
        "deal_id", F.col("name").alias("deal_name"), "budgeted_hours",
        (F.col("budgeted_hours") - F.coalesce("worked_hours", F.lit(0.0))).alias("hours_left"),
        (F.coalesce("_minutes", F.lit(0)) / F.lit(180.0)).alias("pace"),
        F.coalesce("_booked", F.lit(0.0)).alias("booked_hours"),
    )
    months = F.when(F.col("hours_left") <= 0, F.lit(0.0)).when(F.col("pace") > 0, F.try_divide("hours_left", "pace"))
    return rows.select(
        "deal_id", "deal_name", "budgeted_hours", "hours_left", "pace", months.alias("months_left"), "booked_hours",
        (F.col("booked_hours") > F.col("hours_left")).alias("will_overrun"),
    )
