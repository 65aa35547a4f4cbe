"""History of deals over their stored snapshots, one row per version.

The history can be rebuilt from all snapshots or extended by newer ones; both give
the same table, because a version's first and last day say all that its snapshots do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TRACKED = ("name", "company_id", "budget_total", "revenue", "cost", "invoiced", "budgeted_time", "worked_time", "delivered_on", "closed_date")


def deal_states(deals: DataFrame) -> DataFrame:
    """The tracked values of each deal on each snapshot date; the lowest ``pos`` wins."""
    w = Window.partitionBy("deal_id", "snapshot_date").orderBy(
        F.col("pos").asc(), F.col("revenue").asc_nulls_last(), F.col("name").asc_nulls_last()
    )
    rows = deals.withColumn("closed_date", F.to_date("closed_at")).withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
    return rows.select("deal_id", "snapshot_date", *TRACKED)


def _versions(states: DataFrame) -> DataFrame:
    by_date = Window.partitionBy("deal_id").orderBy("snapshot_date")
    before = F.lag(F.struct(*TRACKED)).over(by_date)
    rows = states.withColumn("_before", before)
    changes = F.concat_ws(", ", *[F.when(~F.col(c).eqNullSafe(F.col(f"_before.{c}")), F.lit(c)) for c in TRACKED])
    first = F.col("_before").isNull()
    rows = rows.withColumn("changed", F.when(first, F.lit("")).otherwise(changes))
    starts = F.when(first | (F.col("changed") != ""), F.lit(1)).otherwise(F.lit(0))
    rows = rows.withColumn("version", F.sum(starts).over(by_date))
    found = rows.groupBy("deal_id", "version").agg(
        F.min("snapshot_date").alias("valid_from"), F.max("snapshot_date").alias("last_seen"),
        F.min_by(F.struct("changed", *TRACKED), "snapshot_date").alias("_v"),
    )
    newest = states.select(F.max("snapshot_date")).scalar()
    return found.select(
        "deal_id", "version", "valid_from",
        F.lead("valid_from").over(Window.partitionBy("deal_id").orderBy("version")).alias("valid_to"),
        "last_seen", (F.col("last_seen") == newest).alias("is_current"), "_v.*",
    )


def deal_history(deals: DataFrame) -> DataFrame:
    """Every version of every deal, from all snapshots in ``deals``."""
    return _versions(deal_states(deals))


def extend_history(history: DataFrame, newer: DataFrame) -> DataFrame:
    """``history`` with the snapshots in ``newer``, all of which are later than those it covers."""
    day = F.explode(F.array_distinct(F.array("valid_from", "last_seen"))).alias("snapshot_date")
    return _versions(history.select("deal_id", day, *TRACKED).unionByName(deal_states(newer)))
