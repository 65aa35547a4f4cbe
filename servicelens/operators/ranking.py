"""Global ranks and running totals without a single-task window.

A window with ``orderBy`` but no ``partitionBy`` moves every row into one task.
Here the rows are range-partitioned on the sort key instead; each task ranks
and accumulates its own slice, and a table with one row per slice supplies the
offsets (counts, sums, maxima of all earlier slices). The offset table has as
many rows as there are partitions, so it is broadcast by construction.

Running sums are taken in decimals, so they do not depend on how the rows were sliced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from servicelens.functions import units
from servicelens.session import run_dir


def _exact(c: Column) -> Column:
    return c.cast("decimal(28,6)")


def ordered_scan(
    df: DataFrame,
    order: list[Column],
    sum_col: str | None = None,
    max_col: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Adds ``rank`` (1-based, in ``order``), and optionally ``running_sum`` of ``sum_col``
    (inclusive) and ``prior_max`` of ``max_col`` (over strictly earlier rows).

    ``order`` must end with a unique tie-breaker so the ranking is total. Business units are
    ranked apart; each fills a few neighbouring slices.
    """
    within = units.keys(df)
    spark = df.sparkSession
    n = partitions or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    # Slices are cut at sampled keys, which differ from run to run: store them, so that
    # the rows and the offsets come from the same slices.
    sliced = df.repartitionByRange(n, *within, *order).withColumn("_pid", F.spark_partition_id())
    path = run_dir(spark, "ranking")
    sliced.write.parquet(path)
    r = spark.read.schema(sliced.schema).parquet(path)
    w = units.window(r, "_pid").orderBy(*order)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    r = r.withColumn("_lrank", F.row_number().over(w))
    stats_cols = [F.count("*").alias("_n")]
    if sum_col:
        r = r.withColumn("_lsum", F.sum(_exact(F.col(sum_col))).over(upto))
        stats_cols.append(F.sum(_exact(F.col(sum_col))).alias("_s"))
    if max_col:
        before = w.rowsBetween(Window.unboundedPreceding, -1)
        r = r.withColumn("_lmax", F.max(max_col).over(before))
        stats_cols.append(F.max(max_col).alias("_m"))
    stats = units.group(r, "_pid").agg(*stats_cols)
    earlier = units.window(r).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    off_cols = [*within, F.col("_pid"), F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off_n")]
    if sum_col:
        off_cols.append(F.coalesce(F.sum("_s").over(earlier), F.lit(0)).alias("_off_s"))
    if max_col:
        off_cols.append(F.max("_m").over(earlier).alias("_off_m"))
    offsets = stats.select(*off_cols)
    r = r.join(F.broadcast(offsets), [*within, "_pid"], "inner")
    r = r.withColumn("rank", (F.col("_off_n") + F.col("_lrank")).cast("int"))
    drop = ["_pid", "_lrank", "_off_n"]
    if sum_col:
        r = r.withColumn("running_sum", (F.col("_off_s") + F.col("_lsum")).cast("double"))
        drop += ["_lsum", "_off_s"]
    if max_col:
        r = r.withColumn("prior_max", F.greatest(F.col("_off_m"), F.col("_lmax")))
        drop += ["_lmax", "_off_m"]
    return r.drop(*drop)


def top_k(df: DataFrame, k: int, *order) -> DataFrame:
    """First ``k`` rows in ``order`` with a 1-based ``rank``.

    Spark plans ``orderBy().limit(k)`` as a per-partition top-k merged once, so
    only ``k`` rows per task move; the rank is then numbered over those ``k`` rows.
    With several business units, each has its own ``k`` rows.
    """
    if units.keys(df):
        return df.withColumn("rank", F.row_number().over(units.window(df).orderBy(*order))).where(F.col("rank") <= k)
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def upper_medians(rows: DataFrame, by: list[str], value: str) -> DataFrame:
    """For each group the value at place floor(n / 2), from 0, of its values in ascending order.

    The rows are ranked in slices, so no task holds a whole group.
    """
    ranked = ordered_scan(rows.select(*by, value), [*map(F.asc, by), F.asc(value)])
    groups = ranked.groupBy(*by).agg(F.min("rank").alias("_first"), F.count("*").alias("_n"))
    return ranked.join(groups, by).where(F.col("rank") == F.col("_first") + F.floor(F.col("_n") / 2)).select(*by, value)
