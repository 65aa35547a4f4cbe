"""Landing and publishing: the dated snapshot store, CSV report exports and mart publishing."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


# Quotes are doubled, and white space around a value belongs to it. An empty text is written as two quotes.
_CSV = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
CSV_OPTIONS = _CSV | {"emptyValue": '""'}
CSV_READ_OPTIONS = _CSV | {"emptyValue": "", "nullValue": "\0", "multiLine": True}


def write_snapshot(df: DataFrame, store: str, endpoint: str, snapshot_date=None) -> None:
    """Append one endpoint's rows to ``store``, partitioned by endpoint and snapshot date.

    ``snapshot_date`` is a date for the whole batch, or None when the rows carry
    a ``snapshot_date`` column. Partitions being written are replaced and all
    other days are kept (dynamic partition overwrite), so rerunning a day, or
    rerunning after a stop midway, leaves the same store.
    """
    if snapshot_date is not None:
        if isinstance(snapshot_date, (dt.date, str)):
            snapshot_date = F.lit(str(snapshot_date)).cast("date")
        df = df.withColumn("snapshot_date", snapshot_date)
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("snapshot_date")
        .parquet(f"{store}/endpoint={endpoint}")
    )


def read_snapshot(spark: SparkSession, store: str, endpoint: str, snapshot_date=None) -> DataFrame:
    """Rows of one endpoint: the given day, else the newest day present."""
    df = spark.read.option("basePath", f"{store}/endpoint={endpoint}").parquet(f"{store}/endpoint={endpoint}")
    if snapshot_date is None:
        return df.where(F.col("snapshot_date") == df.select(F.max("snapshot_date")).scalar())
    return df.where(F.col("snapshot_date") == F.lit(str(snapshot_date)).cast("date"))


def store_inventory(spark: SparkSession, store: str, endpoints: list[str]) -> DataFrame:
    """(endpoint, snapshot_date, rows) for every stored partition."""
    out = None
    for ep in endpoints:
        df = spark.read.parquet(f"{store}/endpoint={ep}").groupBy("snapshot_date").agg(
            F.count("*").alias("rows")
        ).select(F.lit(ep).alias("endpoint"), "snapshot_date", "rows")
        out = df if out is None else out.unionByName(df)
    return out


def _write_all(writes: dict[str, callable], parallel: int) -> None:
    """Run independent write jobs, ``parallel`` at a time (Spark schedules jobs from several threads)."""
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        for f in [pool.submit(w) for w in writes.values()]:
            f.result()


def write_csv_reports(reports: dict[str, DataFrame], out_dir: str, parallel: int = 4) -> DataFrame:
    """Write each report as headed CSV under ``out_dir/<name>`` and list what was written.

    Read with ``CSV_READ_OPTIONS``, values keep their spaces, commas, quotes and line breaks,
    and an empty text differs from a null. Rows are counted as they are written.
    """
    counts = {name: Observation() for name in reports}
    writes = {
        name: (
            lambda df=df.observe(counts[name], F.count("*").alias("rows")), path=f"{out_dir}/{name}":
            df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)
        )
        for name, df in reports.items()
    }
    _write_all(writes, parallel)
    listing = [(name, f"{out_dir}/{name}", len(df.columns), counts[name].get.get("rows", 0)) for name, df in reports.items()]
    spark = next(iter(reports.values())).sparkSession
    return spark.createDataFrame(listing, "report string, path string, columns int, rows long")


def publish_marts(marts: dict[str, DataFrame], out_dir: str, parallel: int = 4) -> DataFrame:
    """Store every mart as Parquet under ``out_dir/<mart>`` and list them with row counts.

    The marts are independent, so up to ``parallel`` writes run at once.
    """
    writes = {
        name: (lambda df=df, path=f"{out_dir}/{name}": df.write.mode("errorifexists").parquet(path))
        for name, df in marts.items()
    }
    _write_all(writes, parallel)
    listing = None
    for name, df in marts.items():
        path = f"{out_dir}/{name}"
        back = df.sparkSession.read.parquet(path).agg(F.count("*").alias("rows")).select(
            F.lit(name).alias("mart"), F.lit(path).alias("path"), "rows"
        )
        listing = back if listing is None else listing.unionByName(back)
    return listing
