"""Monthly figures of people, kept current as time entries arrive.

Two tables are stored: the effort of each batch of arrivals, by month and batch, and the
figures of people by month. A batch replaces only what it wrote itself before and the months
that it has entries for, so a batch can be run again after a stop, or twice, without harm.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servicelens.operators.entries import monthly_effort
from servicelens.operators.marts import people_monthly


def _replace(df: DataFrame, path: str, *by: str) -> None:
    """Writes ``df`` in place of the partitions it has rows for; all others stay."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(path)


def add_arrivals(arrivals: DataFrame, batch: str, store: str, run: str, label: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Adds a batch of raw time entries to the tables in ``store`` and returns all figures with what changed.

    ``batch`` names the arrivals, ``run`` is a fresh folder for the result, and ``label`` adds
    deals, people and costs to monthly sums (see ``entries.label_effort``). Beside the figures
    of ``people_monthly`` each row has ``entries_added``, ``hours_before`` and ``status``.
    """
    spark = arrivals.sparkSession
    sums = monthly_effort(arrivals).where("month IS NOT NULL").withColumn("batch", F.lit(batch))
    _replace(sums, f"{store}/effort", "month", "batch")
    effort = spark.read.schema(sums.schema).parquet(f"{store}/effort")
    own = effort.where(F.col("batch") == batch)
    months = [r["month"] for r in own.select("month").distinct().collect()]  # a partition for each
    fresh = people_monthly(label(effort.where(F.col("month").isin(months)).drop("batch")))
    try:
        stored = spark.read.schema(fresh.schema).parquet(f"{store}/people")
    except AnalysisException:  # the first batch
        stored = spark.createDataFrame([], fresh.schema)
    key = ["person_id", "team", "month"]
    added = own.groupBy("person_id", "month").agg(F.sum("entries").alias("entries_added"))
    before = stored.select(*key, F.col("hours").alias("hours_before"))
    rows = fresh.unionByName(stored.where(~F.col("month").isin(months)))
    rows = rows.join(added, ["person_id", "month"], "left").join(before, key, "left").fillna(0, ["entries_added"])
    status = F.when(F.col("hours_before").isNull(), "new").when(F.col("entries_added") > 0, "changed").otherwise("unchanged")
    changes = rows.select(*fresh.columns, "entries_added", "hours_before", status.alias("status"))
    changes.write.parquet(run)
    written = spark.read.schema(changes.schema).parquet(run)
    _replace(written.where(F.col("month").isin(months)).select(*fresh.columns), f"{store}/people", "month")
    return written
