"""From raw documents to packed training sequences.

The stages drop toxic documents, exact copies and near copies, mask personal data in
what is left, and pack it. Every stage but the last returns the columns of ``documents``;
each result is stored before the next stage reads it, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from servicelens.llm import exact_dedup, near_dup, packing, pii, toxicity
from servicelens.llm.queries import WORD_VOCABULARY, toxicity_model
from servicelens.llm.tables import read_documents, stored
from servicelens.llm.tokens import tokenizer_file


def without_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return toxicity.drop_toxic(docs, toxicity_model(spark, root))


def without_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return exact_dedup.drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return near_dup.drop_near_duplicates(docs)


def without_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return pii.mask(docs, pii.fit(docs)).withColumn("n_chars", F.length("text").cast("long"))


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return packing.pack(docs, tokenizer_file(WORD_VOCABULARY), end_id=2)


STAGES = [
    ("toxicity", without_toxic),
    ("exact_copies", without_copies),
    ("near_copies", without_near_copies),
    ("personal_data", without_personal_data),
    ("packing", packed),
]


def cleaning_report(spark: SparkSession, root: str) -> DataFrame:
    """What each cleaning stage does to the documents of each source, to find sources that need attention.

    One row for each stage and source with documents left: how many came in, were dropped,
    were changed and stay. A document is changed if it stays with another text. Documents
    without a source are counted under null. Packing neither drops nor changes any and is left out.
    """
    docs, report = read_documents(spark, root), None
    for place, (name, stage) in enumerate(STAGES[:-1], 1):
        left = stored(stage(spark, docs, root), f"cleaning-{name}")
        both = _marked(docs, 1, 0).unionByName(_marked(left, 0, 1))
        texts = both.groupBy("source", "doc_id", "text").agg(F.sum("before").alias("before"), F.sum("after").alias("after"))
        counts = texts.groupBy("source").agg(
            F.sum("before").alias("documents"),
            (F.sum("before") - F.sum("after")).alias("dropped"),
            F.sum(F.greatest(F.col("after") - F.col("before"), F.lit(0))).alias("changed"),
            F.sum("after").alias("kept"),
        )
        rows = counts.select(F.lit(place).alias("position"), F.lit(name).alias("stage"), "*")
        docs, report = left, rows if report is None else report.unionByName(rows)
    return report


def _marked(docs: DataFrame, before: int, after: int) -> DataFrame:
    text = F.md5(F.coalesce("text", F.lit(""))).alias("text")
    return docs.select("source", "doc_id", text, F.lit(before).alias("before"), F.lit(after).alias("after"))


def run(spark: SparkSession, root: str) -> DataFrame:
    """The packed sequences of all documents that stay."""
    docs = read_documents(spark, root)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), f"corpus-{name}")
    return docs
