"""Time entries stored for extracts: sorted by day, with the project and company of each entry.

A date range then reads only the row groups of its days, and Parquet's bloom filters on the
ids skip those without the wanted person, project or company.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from servicelens.operators.dims import latest_snapshot
from servicelens.sources.jsonapi import filter_extract

ROWS_PER_FILE = 500_000
IDS = ("person_id", "project_id", "company_id")


def with_project(entries: DataFrame, services: DataFrame, deals: DataFrame) -> DataFrame:
    """Adds ``project_id`` and ``company_id`` of the deal that the entry's service belongs to; null without one."""
    deal = latest_snapshot(deals).select("deal_id", "project_id", "company_id")
    owner = services.select("service_id", "deal_id").join(deal, "deal_id").drop("deal_id")
    return entries.join(owner.hint("shuffle_hash"), "service_id", "left")


def store_entries(entries: DataFrame, store: str, rows: int | None = None) -> None:
    """Writes entries (see ``with_project``) to the new folder ``store``; ``rows`` is their number, if known.

    A task sorts about ``ROWS_PER_FILE`` entries however many there are, and a busy day is split.
    """
    files = max(1, -(-(entries.count() if rows is None else rows) // ROWS_PER_FILE))
    writer = entries.repartitionByRange(files, "entry_date", "company_id", "entry_id").sortWithinPartitions("entry_date", "company_id").write
    for c in IDS:
        writer = writer.option(f"parquet.bloom.filter.enabled#{c}", "true")
    writer.parquet(store)


def extract(spark: SparkSession, store: str, out_dir: str, **filters) -> DataFrame:
    """Writes the stored entries that pass all filters, and returns them.

    ``filters``: ``after`` and ``before`` (days, both included), ``person_id``, ``project_id``
    and ``company_id``, each optional. ``out_dir`` gets the rows in ``entries``, and in
    ``about`` one row with the filters and the number of records.
    """
    found = filter_extract(spark.read.parquet(store), **filters, date_col="entry_date")
    found.write.parquet(f"{out_dir}/entries")
    rows = spark.read.schema(found.schema).parquet(f"{out_dir}/entries")
    named = F.to_json(F.create_map(*(F.lit(str(x)) for f in filters.items() if f[1] is not None for x in f)))
    rows.agg(F.count("*").alias("record_count")).select(named.alias("filters"), "record_count").write.json(f"{out_dir}/about")
    return rows
