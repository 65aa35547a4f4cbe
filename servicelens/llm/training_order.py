"""Materialising the training order: every sequence at its final place in fixed-stride shards.

Documents are tokenised and joined, with an end token after each, into sequences of
equal length. A keyed Feistel permutation of the sequence numbers gives each one a
slot in the training order; values beyond the number of sequences are permuted again
until they fall inside it (cycle-walking), so the slots are exactly 0 to n - 1 and no
shuffled list is ever held anywhere. Each shard takes a range of slots. A record is
the sequence's ids as little-endian unsigned 16-bit integers and two zero bytes, so
slot ``s`` lies in shard ``s // per_shard`` at byte ``s % per_shard * stride(length)``,
and a reader can resume at any slot.

Cases: a null or empty text adds its end token alone; repeated rows are written once
for each row; a null ``doc_id`` stays null in the index; an empty table gives an empty
index and no record; the last sequence of each input partition is filled up with end tokens.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from servicelens.llm.tables import id_and_text, stored
from servicelens.llm.tokens import rank_encoder

RECORD_END = "\0\0"


def permuted(numbers: np.ndarray, size: int, key: int) -> np.ndarray:
    """The slot of each number in 0 to ``size`` - 1: a permutation of them that ``key`` chooses."""
    half = np.uint64(max(1, ((size - 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    rounds = np.random.default_rng(key).integers(0, 1 << 63, 6).astype(np.uint64)
    out = numbers.astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> half, out[walking] & mask
        for r in rounds:
            mixed = (right + r) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ (mixed >> np.uint64(32) & mask)
        out[walking] = left << half | right
        walking = walking[out[walking] >= size]
    return out.astype(np.int64)


def stride(length: int) -> int:
    return 2 * length + len(RECORD_END)


def write_in_training_order(
    docs: DataFrame, path: str, ranks: str, end_id: int, length: int = 2048, per_shard: int = 8192, key: int = 0
) -> DataFrame:
    """Writes the shards under ``path`` and returns where each part of each document went.

    ``ranks`` is the text of a vocabulary's rank file; its ids and ``end_id`` must fit 16 bits. The result
    has one row for each document and sequence that share tokens: ``start`` counts the
    document's ids before the part, ``offset`` the sequence's. The documents are read
    twice, first to count tokens, so ``docs`` must give the same partitions each time,
    as stored tables do; a difference ends the job with an error.
    """
    spark = docs.sparkSession
    texts = id_and_text(docs)
    index = stored(texts.mapInArrow(_counted(ranks), "doc_id long, part int, start long, tokens long"), "token-index")
    # One row for each input partition: where its sequences begin.
    totals = {r["part"]: r["n"] for r in index.groupBy("part").agg(F.sum("tokens").alias("n")).collect()}
    begins, size = {}, 0
    for part in sorted(totals):
        begins[part] = size
        size += -(-totals[part] // length)

    slots = texts.mapInArrow(
        _sequences(ranks, end_id, length, totals, begins, size, key), "slot long, record binary"
    )
    (
        slots.repartitionById(max(1, -(-size // per_shard)), F.floor(F.col("slot") / per_shard).cast("int"))
        .sortWithinPartitions("slot")
        .select(F.col("record").cast("string").alias("value"))
        .write.option("lineSep", RECORD_END)
        .text(path)
    )

    @F.pandas_udf(LongType())
    def slot_of(numbers: pd.Series) -> pd.Series:
        return pd.Series(permuted(numbers.to_numpy(), size, key))

    parts = spark.createDataFrame(list(begins.items()), "part int, begins long")
    at = F.col("begins") * length + F.col("start")
    return (
        index.join(F.broadcast(parts), "part")
        .select("doc_id", "tokens", at.alias("at"))
        .select("*", F.explode(F.sequence(F.floor(F.col("at") / length), F.floor((F.col("at") + F.col("tokens") - 1) / length))).alias("number"))
        .select("*", F.greatest("at", F.col("number") * length).alias("low"), F.least(F.col("at") + F.col("tokens"), (F.col("number") + 1) * length).alias("high"))
        .select(
            "doc_id", (F.col("low") - F.col("at")).alias("start"), (F.col("high") - F.col("low")).alias("length"),
            slot_of("number").alias("slot"), (F.col("low") - F.col("number") * length).alias("offset"),
        )
        .select(
            "*", F.floor(F.col("slot") / per_shard).cast("int").alias("shard"),
            (F.col("slot") % per_shard * stride(length)).alias("byte"),
        )
    )


def read_in_training_order(spark: SparkSession, path: str, length: int, per_shard: int, first: int = 0) -> DataFrame:
    """The sequences from slot ``first`` on as (``slot``, ``ids``); earlier shards are not opened."""

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                low = int(re.search(r"part-(\d+)", name)[1]) * per_shard
                ids = np.frombuffer(content.as_buffer(), "<u2").reshape(-1, length + 1)[:, :length]
                for at in range(max(0, first - low), len(ids), 256):
                    some = ids[at : at + 256].astype(np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(range(low + at, low + at + len(some))), pa.array(list(some), pa.list_(pa.int32()))],
                        names=["slot", "ids"],
                    )

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    wanted = F.regexp_extract("path", r"part-(\d+)", 1).cast("long") >= first // per_shard
    return files.where(wanted).mapInArrow(records, "slot long, ids array<int>")


def _counted(ranks: str):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, start = rank_encoder(ranks), TaskContext.get().partitionId(), 0
        for batch in batches:
            tokens = np.array([len(encoder.encode_ordinary(t.as_py())) + 1 for t in batch.column(1)], np.int64)
            starts = start + np.cumsum(tokens) - tokens
            start += int(tokens.sum())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.full(len(tokens), part, np.int32)), pa.array(starts), pa.array(tokens)],
                names=["doc_id", "part", "start", "tokens"],
            )

    return count


def _sequences(ranks: str, end_id: int, length: int, totals: dict, begins: dict, size: int, key: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = rank_encoder(ranks), TaskContext.get().partitionId()
        number, read, kept = begins.get(part, 0), 0, np.empty(0, "<u2")
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                some = [np.array([*encoder.encode_ordinary(t.as_py()), end_id], "<u2") for t in batch.column(1)[low : low + 500]]
                read += sum(map(len, some))
                kept = np.concatenate([kept, *some])
                whole = len(kept) // length
                yield from _slotted(kept[: whole * length].reshape(whole, length), number, size, key)
                number, kept = number + whole, kept[whole * length :]
        if len(kept):
            last = np.full((1, length), end_id, "<u2")
            last[0, : len(kept)] = kept
            yield from _slotted(last, number, size, key)
        if read != totals.get(part, 0):
            raise ValueError(f"partition {part} has {read} tokens, not {totals.get(part, 0)} as counted: store the documents first")

    return cut


def _slotted(rows: np.ndarray, number: int, size: int, key: int) -> Iterator[pa.RecordBatch]:
    if len(rows):
        slots = permuted(np.arange(number, number + len(rows)), size, key)
        yield pa.RecordBatch.from_arrays(
            [pa.array(slots), pa.array([r.tobytes() for r in rows], pa.binary())], names=["slot", "record"]
        )
