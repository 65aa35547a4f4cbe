"""Intake check of fetched time entries: which are good, and what is wrong with the others."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


ROWS_PER_TASK = 500_000


def unknown_ids(entries: DataFrame, known: DataFrame, column: str) -> DataFrame:
    """The values of ``column`` in ``entries`` that ``known`` lacks; null is not among them."""
    used = entries.select(column).where(F.col(column).isNotNull()).distinct()
    return used.join(known.select(column), column, "left_anti")


def judge_versions(
    entries: DataFrame, no_people: DataFrame, no_services: DataFrame, first_day: dt.date, last_day: dt.date, rows: int
) -> DataFrame:
    """The distinct rows of ``entries``, each with the verdict on its ``entry_id``.

    ``fetched_rows`` tells how often the version was fetched, ``all_fetched`` and ``versions`` how often the
    entry was and in how many versions, and ``problems`` what is wrong with any of them. An exact repeat is no
    problem. Of conflicting versions none is accepted, since nothing says which is right.

    ``no_people`` and ``no_services`` hold the unknown ids (see ``unknown_ids``). Entries meet by ``entry_id``
    once, in tasks of about ``ROWS_PER_TASK`` of the ``rows`` entries.
    """
    marked = entries.join(no_people.withColumn("_no_person", F.lit(True)), "person_id", "left")
    marked = marked.join(no_services.withColumn("_no_service", F.lit(True)), "service_id", "left")
    marked = marked.repartition(max(1, -(-rows // ROWS_PER_TASK)), "entry_id")
    # Repeats lie together in the order that the verdicts need too, so one sort of whole entries serves both.
    others = [c for c in entries.columns if c not in ("entry_id", "created_at")]
    repeats = Window.partitionBy("entry_id", "created_at", *others).orderBy("created_at")
    fetched = F.count("*").over(repeats.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    versions = marked.select("*", fetched.alias("fetched_rows"), F.row_number().over(repeats).alias("_copy")).where("_copy = 1")
    holds = {
        "bad_date": ~F.coalesce(F.col("entry_date").between(F.lit(first_day), F.lit(last_day)), F.lit(False)),
        "unknown_person": F.col("person_id").isNull() | F.col("_no_person").isNotNull(),
        "unknown_service": F.col("service_id").isNull() | F.col("_no_service").isNotNull(),
        "bad_time": ~F.coalesce(F.col("time") >= 0, F.lit(False)),
        "no_billable_time": F.col("billable_time").isNull(),
    }
    in_order = Window.partitionBy("entry_id").orderBy("created_at")
    whole = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    found = versions.select(
        *entries.columns, "fetched_rows", F.row_number().over(in_order).alias("version"),
        F.sum("fetched_rows").over(whole).alias("all_fetched"), F.count("*").over(whole).alias("versions"),
        *[F.bool_or(c).over(whole).alias(f"_{name}") for name, c in holds.items()],
    )
    problems = F.concat_ws(
        ", ", F.when(F.col("versions") > 1, F.lit("conflicting_versions")), *[F.when(F.col(f"_{name}"), F.lit(name)) for name in holds]
    )
    return found.withColumn("problems", problems).drop(*[f"_{name}" for name in holds])


def warn_problems(verdicts: DataFrame) -> None:
    """Logs how many entries have each problem; there are at most six kinds."""
    kinds = verdicts.where("NOT accepted").select(F.explode(F.split("problems", ", ")).alias("problem"))
    for r in kinds.groupBy("problem").count().orderBy("problem").collect():
        log.warning("time entries set aside: %s has %d", r["problem"], r["count"])
