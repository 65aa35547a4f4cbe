"""The corpus jobs over a folder of tables: each takes (spark, root) and covers every document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from servicelens.llm import bpe, credentials, exact_dedup, fingerprints, language, near_dup, packing, pii, quality, spelling, target_sampling, toxicity, training_order
from servicelens.llm.tables import read_documents, stored
from servicelens.llm.tokens import tokenizer_file
from servicelens.session import run_dir

WORD_VOCABULARY = "word_bpe_49k.json"
RANKS, TEXT_END = "byte_bpe_50k.tiktoken", 50256
BYTE_VOCABULARY = "byte_bpe_50k.json"


def content_copies(spark: SparkSession, root: str) -> DataFrame:
    """Exact copies: for each document the one that stays for its text."""
    return exact_dedup.find_copies(read_documents(spark, root))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near copies: for each document its class and its number of links."""
    return near_dup.near_duplicates(read_documents(spark, root))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Unpadded training sequences of power-of-two length, with a checksum of their ids."""
    packed = packing.pack(read_documents(spark, root), tokenizer_file(WORD_VOCABULARY), end_id=2, with_ids=False)
    return packed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def training_shards(spark: SparkSession, root: str) -> DataFrame:
    """Writes all documents as shards in training order and tells where each part of each document lies."""
    return training_order.write_in_training_order(
        read_documents(spark, root), run_dir(spark, "training-shards"), tokenizer_file(RANKS), TEXT_END
    )


def language_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document, learnt from three quarters of those that name theirs."""
    docs = read_documents(spark, root)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.fit(docs.where(~held_out))
    return language.predict(docs, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score"
    )


def toxicity_model(spark: SparkSession, root: str) -> toxicity.ToxicityModel:
    """Learnt from the labels of two thirds of the documents; the rest is left for measuring it."""
    labels = spark.read.parquet(f"{root}/labels.parquet").where(F.crc32(F.col("doc_id").cast("string")) % 3 != 1)
    return toxicity.fit(read_documents(spark, root), labels)


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity score of each document."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    return toxicity.score(read_documents(spark, root), toxicity_model(spark, root)).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of each document and the text they decode to, as checksums."""
    tokenizer = tokenizer_file(BYTE_VOCABULARY)
    decoded = bpe.decode(bpe.encode(read_documents(spark, root), tokenizer), tokenizer)
    return decoded.select(
        "doc_id", F.floor(F.length("ids") / 4).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"),
    )


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _counted(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in each document."""
    docs = read_documents(spark, root)
    found = pii.find(docs, pii.fit(docs))
    base = F.filter("spans", lambda s: s["pattern"])
    place = F.array(*map(F.lit, pii.KINDS))
    ordered = F.array_sort(F.transform("spans", lambda s: F.struct(F.array_position(place, s["kind"]).alias("place"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return found.select(
        "doc_id", *[_counted(base, k) for k in pii.KINDS],
        F.sha2(_joined(base), 256).alias("base_sha256"), _joined(ordered).alias("spans"),
    )


def leaked_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in each document; a document is its own repository, and its source owns it."""
    found = credentials.find(read_documents(spark, root), F.col("doc_id"), F.col("source"))
    base = F.filter("spans", lambda s: s["kind"] != "opaque")
    return found.select(
        "doc_id", *[_counted(base, k) for k in credentials.KINDS[:3]],
        F.sha2(_joined(base), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"),
    )


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of each document and of an edited copy, whose last quarter is the next document's start."""
    docs = read_documents(spark, root)
    known = stored(fingerprints.lexicon(docs), "lexicon")
    blocks = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = fingerprints.with_next(fingerprints.fingerprints(docs, known), ["text", "hashes"], blocks)
    n, cut = F.length("text"), F.floor(F.length("text") / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - cut), F.substring("next.text", F.lit(1), cut))
    rows = rows.select("doc_id", "hashes", n.cast("long").alias("n_chars"), edited.alias("edited"), F.col("next.hashes").alias("next_hashes"))
    rows = fingerprints.add_hashes(rows, known, "edited", "edited_hashes")
    return rows.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        fingerprints.as_text(F.col("hashes")).alias("fingerprint"), fingerprints.as_text(F.col("edited_hashes")).alias("edited_fingerprint"),
        fingerprints.likeness(F.col("hashes"), F.col("edited_hashes")).alias("near_edited"),
        fingerprints.likeness(F.col("hashes"), F.col("next_hashes")).alias("near_next"),
    )


def drawn_documents(spark: SparkSession, root: str) -> DataFrame:
    """A quarter of the documents, drawn by how much they resemble the benchmark's passages."""
    return target_sampling.resample(read_documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))


def word_variants(spark: SparkSession, root: str) -> DataFrame:
    """The corpus's words with their near words, after dealt typing errors."""
    return spelling.spelling_variants(read_documents(spark, root))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of each document, learnt from the labels of four fifths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    stats = stored(quality.statistics(read_documents(spark, root)), "statistics")
    model = quality.fit(stats, spark.read.parquet(f"{root}/labels.parquet").where(~held_out))
    return quality.predict(stats, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )
