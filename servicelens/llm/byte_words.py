"""Words of many texts at once, as numpy and Arrow columns over their UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Texts are taken in blocks of about so many bytes, which bounds the working memory.
BLOCK_BYTES = 4_000_000


class Words(NamedTuple):
    """``ids`` has each word's place in ``distinct``; text i owns the words ``bounds[i]`` to ``bounds[i + 1]``."""

    ids: np.ndarray
    distinct: pa.Array
    bounds: np.ndarray


def flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a binary column in one array, and where each value starts there (with the end)."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if offsets[0] == offsets[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A binary column whose value i is ``data[offsets[i]:offsets[i + 1]]``; the offsets count elements."""
    place = np.ascontiguousarray(offsets * data.itemsize, dtype=np.int64)
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(place), pa.py_buffer(np.ascontiguousarray(data))]
    )


def blocks(batch: pa.RecordBatch, size: int | None = None) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` with about ``size`` (``BLOCK_BYTES``) bytes of text in the second column; a longer text has one to itself."""
    if batch.num_rows == 0:
        return
    ends = flat(batch.column(1))[1][1:]
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + (size or BLOCK_BYTES), "right")))
        yield batch.slice(start, end - start)
        start = end


def split_words(texts: pa.Array, letters: np.ndarray) -> Words:
    """The maximal runs of letters. ``letters`` maps each byte to the one that stands for it, or to 0 between words."""
    data, offsets = flat(texts)
    mapped = letters[data]
    inside = mapped != 0
    opening = inside.copy()
    opening[1:] &= ~inside[:-1]
    closing = inside.copy()
    closing[:-1] &= ~inside[1:]
    first = offsets[:-1][offsets[:-1] < offsets[1:]]
    opening[first] = inside[first]
    closing[first[1:] - 1] = inside[first[1:] - 1]
    starts = np.flatnonzero(opening)
    lengths = np.flatnonzero(closing) + 1 - starts
    words = binary_column(mapped[inside], np.concatenate([[0], np.cumsum(lengths)])).dictionary_encode()
    return Words(words.indices.to_numpy(), words.dictionary, np.searchsorted(starts, offsets))
