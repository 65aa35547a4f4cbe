"""Packing documents into training sequences by powers of two.

Each document's tokens are cut into pieces whose lengths are powers of two: as
many of the longest as fit, then one for each binary digit of the rest. Every
piece is a sequence of its own, so none crosses documents and none is padded,
and batches are drawn from one length at a time (``write_by_length``).

Cases: a null or empty text is the end-of-document token alone, one piece of one
token; repeated rows are packed once for each row; a null ``doc_id`` stays null;
an empty table gives no rows; columns besides ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servicelens.llm.byte_words import blocks
from servicelens.llm.tables import id_and_text
from servicelens.llm.tokens import word_encoder

PIECES = "doc_id long, start long, length long, doc_tokens long"


def binary_lengths(tokens: int, longest: int) -> list[int]:
    """Powers of two that add up to ``tokens``, none above ``longest``, in falling order."""
    whole, rest = divmod(tokens, longest)
    return [longest] * whole + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def pack(docs: DataFrame, tokenizer: str, end_id: int, longest: int = 4096, with_ids: bool = True) -> DataFrame:
    """One row for each piece: document, place in it, length, ids, and the sequence that it fills.

    ``tokenizer`` is the text of a vocabulary file, ``longest`` a power of two.
    ``ids`` holds little-endian unsigned 32-bit integers; without ``with_ids`` there is only
    their checksum, ``ids_crc32``, for plans and comparisons. The step needs no shuffle.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    end, content = end_id.to_bytes(4, "little"), "ids" if with_ids else "ids_crc32"

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for batch in batches:
            for block in blocks(batch, 12_000_000):
                out: list[list] = [[], [], [], [], []]
                for doc_id, tokens in zip(block.column(0).to_pylist(), encoder.encode_all(block.column(1).to_pylist())):
                    tokens += end
                    total, start = len(tokens) // 4, 0
                    for length in binary_lengths(total, longest):
                        piece = tokens[4 * start : 4 * (start + length)]
                        for column, value in zip(out, (doc_id, start, length, total, piece if with_ids else crc32(piece))):
                            column.append(value)
                        start += length
                types = [pa.int64()] * 4 + [pa.binary() if with_ids else pa.int64()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, type=t) for c, t in zip(out, types)],
                    names=["doc_id", "start", "length", "doc_tokens", content],
                )

    return id_and_text(docs).mapInArrow(pieces, f"{PIECES}, {content} {'binary' if with_ids else 'long'}").select(
        "*", F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )


def write_by_length(packed: DataFrame, path: str) -> None:
    """Writes the sequences in one folder for each length, so that a batch needs no padding."""
    packed.withColumn("bucket", F.col("length")).write.partitionBy("bucket").parquet(path)
