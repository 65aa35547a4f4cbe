"""Exact duplicates by sorting the documents' content.

Texts are compared without white space. Rows are range-partitioned at sampled
splitters (the start of the content and a hash that tells apart texts which open
alike), sorted outside memory within each partition so that equal contents are
neighbours, and compared in full there; of each run one row stays.

A text with very many copies would fill one partition. A frequent-items sketch,
whose size does not depend on the data, names such texts beforehand; their rows are
dealt over ``SLOTS`` runs each, and the runs' winners are compared once more.

Cases: a null text counts as empty, and all empty texts are one group; of copies the
longest original text stays, then the smallest ``doc_id`` (nulls last), and of rows equal in
both exactly one; an empty table gives no rows; other columns are ignored by
``find_copies`` and kept by ``drop_copies``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows of a text with more copies than this are sorted in several runs.
MANY_COPIES = 500
SLOTS = 256
# The sketch lists at most so many texts; one outside the list has under a thousandth of all rows.
LISTED, TRACKED = 5_000, 100_000


def find_copies(docs: DataFrame) -> DataFrame:
    """For each row: the row that stays for its text, the number of copies, and whether it stays itself."""
    return _compared(docs.select("doc_id", "text")).drop("record")


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each text."""
    return _compared(docs).where("kept").select("record.*")


def _compared(docs: DataFrame) -> DataFrame:
    content = F.regexp_replace(F.coalesce(F.col("record.text"), F.lit("")), r"[\x20\x09-\x0D]+", "")
    rows = docs.select(F.struct("*").alias("record")).select(
        "record", F.xxhash64(content).alias("mark"), F.substring(content, 1, 24).alias("opening")
    )
    listed = rows.agg(F.expr(f"approx_top_k(mark, {LISTED}, {TRACKED})").alias("top"))
    many = (
        listed.select(F.explode("top").alias("t"))
        .where(F.col("t.count") > MANY_COPIES)
        .select(F.col("t.item").alias("mark"), F.lit(True).alias("many"))
    )
    dealt = (
        rows.join(F.broadcast(many), "mark", "left")
        .withColumn("slot", F.when(F.col("many"), F.pmod(F.xxhash64("record"), F.lit(SLOTS))).otherwise(F.lit(-1)))
        .repartitionByRange("opening", "mark", "slot")
    )
    run = Window.partitionBy("opening", "mark", "slot", "content")
    first = run.orderBy(F.desc("n"), F.asc_nulls_last("doc_id"))
    runs = dealt.select(
        "record", "opening", "mark", "slot", content.alias("content"),
        F.col("record.doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.length("record.text"), F.lit(0)).alias("n"),
    ).select(
        "record", "doc_id", "n", "slot",
        F.sha2("content", 256).alias("text_sha256"),
        F.row_number().over(first).alias("place"),
        F.first("doc_id").over(first).alias("best_id"),
        F.count("*").over(run).alias("copies"),
    )
    # The runs of a listed text agree on one winner: a row for each of at most LISTED texts.
    order = F.struct(-F.col("n"), F.col("doc_id").isNull(), "doc_id", "slot").alias("best")
    winners = (
        runs.where("slot >= 0 AND place = 1")
        .select("text_sha256", order, "copies")
        .groupBy("text_sha256")
        .agg(F.min("best").alias("best"), F.sum("copies").alias("all_copies"))
    )
    split = F.col("slot") >= 0
    return runs.join(F.broadcast(winners), "text_sha256", "left").select(
        "record", "doc_id",
        F.when(split, F.col("best.doc_id")).otherwise(F.col("best_id")).alias("keep_id"),
        F.when(split, F.col("all_copies")).otherwise(F.col("copies")).alias("group_size"),
        ((F.col("place") == 1) & (~split | (F.col("slot") == F.col("best.slot")))).alias("kept"),
        "text_sha256",
    )
