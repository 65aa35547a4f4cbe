"""Streaming monthly effort: hours and staff cost per entry month, kept current as entries arrive.

Entries arrive as files of time entries in arrival order. Each is counted in
the month it belongs to (its entry date), however late it arrives: there is no
watermark, because late entries must still update their month, and the state
is one row per month, so it stays small however long the stream runs. The
result is rewritten in full for every micro-batch under ``output/batch=<id>``;
a restart from the checkpoint resumes after the last committed batch and a
replayed batch rewrites only its own folder, so nothing is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from servicelens.functions import month_key

ENTRY_SCHEMA = T.StructType(
    [
        T.StructField("entry_id", T.LongType()),
        T.StructField("person_id", T.LongType()),
        T.StructField("service_id", T.LongType()),
        T.StructField("entry_date", T.DateType()),
        T.StructField("time", T.LongType()),
        T.StructField("billable_time", T.LongType()),
        T.StructField("cost", T.LongType()),
        T.StructField("work_cost", T.LongType()),
        T.StructField("overhead_cost", T.LongType()),
        T.StructField("note", T.StringType()),
        T.StructField("approved", T.BooleanType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)


def monthly_effort(entries: DataFrame) -> DataFrame:
    """Per entry month: entries, hours, billable hours and staff cost (batch or streaming input)."""
    return entries.groupBy(month_key("entry_date").alias("month")).agg(
        F.count("*").alias("entries"),
        F.sum(F.coalesce("time", F.lit(0))).alias("_minutes"),
        F.sum(F.coalesce("billable_time", F.lit(0))).alias("_billable"),
        F.sum("work_cost").alias("_work_cents"),
    )


def _finish(df: DataFrame) -> DataFrame:
    return df.select(
        "month",
        "entries",
        (F.col("_minutes") / F.lit(60.0)).alias("hours"),
        (F.col("_billable") / F.lit(60.0)).alias("billable_hours"),
        (F.col("_work_cents") / F.lit(100.0)).alias("work_cost"),
    )


def start_monthly_effort(
    spark: SparkSession,
    source_dir: str,
    checkpoint_dir: str,
    output_dir: str,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream over entry files landing in ``source_dir``."""
    stream = (
        spark.readStream.schema(ENTRY_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )
    counts = monthly_effort(stream)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        _finish(batch).write.mode("overwrite").parquet(f"{output_dir}/batch={batch_id}")

    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(write_batch)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def latest_result(spark: SparkSession, output_dir: str) -> DataFrame:
    """The result of the newest committed micro-batch."""
    df = spark.read.parquet(output_dir)
    newest = df.select(F.max("batch")).scalar()
    return df.where(F.col("batch") == newest).drop("batch")


def monthly_effort_at_rest(entries: DataFrame) -> DataFrame:
    """The same totals computed over the table at rest, for reconciliation."""
    return _finish(monthly_effort(entries))
