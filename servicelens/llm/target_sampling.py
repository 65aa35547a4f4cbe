"""Drawing documents that resemble a target collection.

Words and pairs of neighbouring words are hashed into buckets. A bucket's gain is the
logarithm of how much commoner it is in the target than in the documents, and a
document's weight is the mean gain of its features. Adding Gumbel noise to the weights
and taking the highest sums draws without replacement in proportion to their exponentials.

Hashing works on columns: the distinct features of a block of texts are grouped by
length into byte matrices, all checksums of a matrix advance by one column at a time, and
the buckets are scattered back to where the features stand. Each text is read once; what
is kept of it are two bytes for each feature.

Cases: a null or empty text has no features and weight 0; repeated rows get equal
scores and ranks of their own; a null ``doc_id`` counts as the empty text in the noise and
comes last among ties; no documents give no rows; without target texts all gains stem
from the documents alone. Other columns are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from math import floor, log

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from servicelens.llm.byte_words import binary_column, blocks, flat, split_words
from servicelens.llm.tables import stored

BUCKETS = 10_000
# Features longer than this are too rare to fill a matrix; each is hashed by itself.
LONG_FEATURE = 256


def _letters() -> np.ndarray:
    """Digits, ASCII letters in lower case, and all bytes of other characters; the rest parts words."""
    table = np.arange(256, dtype=np.uint8)
    table[:128] = 0
    for c in b"0123456789abcdefghijklmnopqrstuvwxyz":
        table[c] = table[bytes([c]).upper()[0]] = c
    return table


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


LETTERS, CRC_TABLE = _letters(), _crc_table()


def checksums(values: pa.Array) -> np.ndarray:
    """The crc32 of each value of a binary column."""
    data, offsets = flat(values)
    lengths = np.diff(offsets)
    out = np.zeros(len(lengths), np.uint32)
    order = np.argsort(lengths, kind="stable")
    sizes, first = np.unique(lengths[order], return_index=True)
    for size, rows in zip(sizes.tolist(), np.split(order, first[1:])):
        if size > LONG_FEATURE:
            out[rows] = [zlib.crc32(data[offsets[r] : offsets[r + 1]]) for r in rows]
            continue
        columns = data[offsets[rows] + np.arange(size)[:, None]]
        crc = np.full(len(rows), 0xFFFFFFFF, np.uint32)
        for column in columns:
            crc = CRC_TABLE[(crc ^ column) & 0xFF] ^ (crc >> 8)
        out[rows] = ~crc
    return out


def _buckets(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """For each text the buckets of its words, and of its pairs of neighbouring words, as 16-bit numbers."""
    ids, distinct, bounds = split_words(texts, LETTERS)
    of_word = (checksums(distinct) % BUCKETS).astype(np.uint16)
    paired = np.ones(len(ids) + 1, bool)
    paired[bounds] = False
    last = np.flatnonzero(paired[: len(ids)])
    pairs = ids[last - 1].astype(np.int64) * max(1, len(distinct)) + ids[last]
    codes, unique = pd.factorize(pairs)
    left, right = np.divmod(unique, max(1, len(distinct)))
    joined = pc.binary_join_element_wise(distinct.take(pa.array(left)), distinct.take(pa.array(right)), pa.scalar(b" ", distinct.type))
    of_pair = (checksums(joined) % BUCKETS).astype(np.uint16)
    pair_bounds = np.concatenate([[0], np.cumsum(np.maximum(np.diff(bounds) - 1, 0))])
    return binary_column(of_word[ids], bounds), binary_column(of_pair[codes], pair_bounds)


def hashed_features(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the buckets of each text's words and word pairs (``words``, ``pairs``)."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch):
                found = [c.cast(pa.binary()) for c in _buckets(block.column(1))]
                yield pa.RecordBatch.from_arrays([block.column(0), *found], names=["doc_id", "words", "pairs"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return rows.mapInArrow(hashed, "doc_id long, words binary, pairs binary")


def bucket_counts(hashed: DataFrame) -> np.ndarray:
    """How many features each bucket holds."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for column in batch.columns:
                n += np.bincount(flat(column)[0].view(np.uint16), minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(n)], names=["bucket", "n"])

    rows = hashed.select("words", "pairs").mapInArrow(counted, "bucket long, n long")
    n = np.zeros(BUCKETS, np.int64)
    for r in rows.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # a row for each bucket
        n[r["bucket"]] = r["n"]
    return n


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Each bucket's gain in thousandths, with one feature more in every bucket of both sides."""
    s_all, t_all = float(source.sum()) + BUCKETS, float(target.sum()) + BUCKETS
    return np.array([floor(1000 * log((t + 1.0) * s_all / ((s + 1.0) * t_all))) for s, t in zip(source.tolist(), target.tolist())], np.int64)


def weigh(hashed: DataFrame, gain: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight``, the floored mean gain, for each row."""

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, sizes = np.zeros(batch.num_rows, np.int64), []
            for column in batch.columns[1:]:
                data, offsets = flat(column)
                upto = np.concatenate([[0], np.cumsum(gain[data.view(np.uint16)])])
                total += upto[offsets[1:] // 2] - upto[offsets[:-1] // 2]
                sizes.append(np.diff(offsets) // 2)
            n = sizes[0] + sizes[1]
            columns = [batch.column(0), pa.array(sizes[0]), pa.array(n), pa.array(total // np.maximum(n, 1))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "n_features", "weight"])

    return hashed.select("doc_id", "words", "pairs").mapInArrow(weighed, "doc_id long, n_words long, n_features long, weight long")


def draw(weights: DataFrame, percent: int, least_words: int, seed: int) -> DataFrame:
    """Adds ``score`` and, for the drawn rows, ``rank``: ``percent`` of those with ``least_words`` words or more.

    Scores are whole numbers of a narrow range, so a small table of how many rows have each
    score gives every score its first rank; rows are only numbered among their equals.
    """
    noise = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    gumbel = -F.log(-F.log((noise.cast("double") + 0.5) / 4294967296.0))
    scored = weights.withColumn("score", F.col("weight") + F.floor(1000 * gumbel)).withColumn("enough", F.col("n_words") >= least_words)
    scored = stored(scored, "scores")
    sizes = scored.where("enough").groupBy("score").agg(F.count("*").alias("n"))
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    places = sizes.select(
        "score", F.lit(True).alias("enough"), F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("higher"),
        F.floor(F.sum("n").over(Window.partitionBy()) * percent / 100).alias("drawn"),
    )
    equals = Window.partitionBy("enough", "score").orderBy(F.asc_nulls_last("doc_id"))
    ranked = scored.withColumn("place", F.row_number().over(equals)).join(F.broadcast(places), ["enough", "score"], "left")
    rank = F.col("higher") + F.col("place")
    return ranked.select("doc_id", "n_features", "weight", "score", F.when(rank <= F.col("drawn"), rank).alias("rank"))


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7) -> DataFrame:
    """Each row of ``docs`` with its weight towards the texts of ``target``, its score and, if drawn, its rank."""
    hashed = stored(hashed_features(docs), "features")
    wanted = bucket_counts(hashed_features(target.select(F.lit(0).alias("doc_id"), "text")))
    return draw(weigh(hashed, gains(bucket_counts(hashed), wanted)), percent, least_words, seed)
