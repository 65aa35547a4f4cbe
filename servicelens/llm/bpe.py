"""Byte-pair encoding by longest matches and backtracking, and decoding by an offset table.

An Aho-Corasick automaton finds the longest token that starts at each byte. The encoder
takes it if the pair it forms with the token before is one that merging in order could
leave standing; if not, it tries the next shorter token, and steps back where none fits.
Places that cannot be completed are remembered, so a piece of text takes time in
proportion to its length, and the tokens are those that the merges give.

Decoding joins the bytes of all tokens in one array and copies each token's stretch of it.

Cases: a null or empty text has no tokens and decodes to the empty text; special tokens
written out in a text become their ids; repeated rows are encoded alike; a null ``doc_id`` stays
null; an empty table gives no rows; columns besides ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from servicelens.llm.tables import id_and_text
from servicelens.llm.tokens import SPACED_WORD

# How byte-level vocabularies split a text before merging.
SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# Words are remembered in two halves: when one is full, the older is given up.
MEMO_WORDS = 200_000


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class BytePairCodec:
    """Encodes and decodes with the vocabulary and merges of a byte-level ``tokenizers`` file."""

    def __init__(self, spec: str) -> None:
        known = json.loads(spec)
        vocabulary, letters = known["model"]["vocab"], byte_letters()
        self.special = {t["content"]: t["id"] for t in known["added_tokens"]}
        self.special_split = regex.compile("|".join(["(" + "|".join(map(regex.escape, self.special)) + ")"] if self.special else ["(?!)()"]))
        size = max(*vocabulary.values(), *self.special.values(), 0) + 1
        self.bytes = [b""] * size
        for token, i in vocabulary.items():
            if token not in self.special:
                self.bytes[i] = bytes(letters[c] for c in token)
        for token, i in self.special.items():
            self.bytes[i] = token.encode()
        # A token's rank is the place of the merge that makes it; single bytes come first.
        self.rank, self.halves, self.merged = [-1] * size, [None] * size, {}
        for rank, merge in enumerate(known["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair, whole = (vocabulary[left], vocabulary[right]), vocabulary[left + right]
            self.merged[pair] = rank
            if self.halves[whole] is None:
                self.rank[whole], self.halves[whole] = rank, pair
        self.automaton = ahocorasick.Automaton()
        for i, content in enumerate(self.bytes):
            if content and i not in self.special.values() and (len(content) == 1 or self._stands(*self.halves[i], self.rank[i])):
                self.automaton.add_word(content.decode("latin-1"), (i, len(content)))
        self.automaton.make_automaton()
        self.shorter: dict[int, int | None] = {}
        self.offsets = np.concatenate([[0], np.cumsum([len(b) for b in self.bytes])])
        self.joined = np.frombuffer(b"".join(self.bytes), np.uint8)
        self.pairs: dict[tuple[int, int], bool] = {}
        self.memo: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.stops = {stop: self._pieces(stop) for stop in ".,"}

    def _stands(self, left: int, right: int, before: float = float("inf")) -> bool:
        """Whether no merge across the border of two tokens comes first while each is being put together.

        The two are taken apart again, the later merge first. At every stage the tokens on
        either side of the border must not be a pair whose merge would have come before the
        one undone last; ``before`` is the first such limit.
        """
        while True:
            if self.merged.get((left, right), before) < before:
                return False
            # A merge that is also the right token's own is done on the left first, hence the 1.
            if self.rank[left] > self.rank[right]:
                before, left = self.rank[left], self.halves[left][1]
            elif self.halves[right] is not None:
                before, right = self.rank[right] + 1, self.halves[right][0]
            else:
                return True

    def _compatible(self, left: int, right: int) -> bool:
        known = self.pairs.get((left, right))
        if known is None:
            if len(self.pairs) > 1_000_000:
                self.pairs.clear()
            known = self.pairs[left, right] = self._stands(left, right)
        return known

    def _next_shorter(self, token: int) -> int | None:
        """The longest other token that a token begins with."""
        if token not in self.shorter:
            content = self.bytes[token].decode("latin-1")
            begins = [content[:k] for k in range(len(content) - 1, 0, -1)]
            self.shorter[token] = next((self.automaton.get(b)[0] for b in begins if b in self.automaton), None)
        return self.shorter[token]

    def encode_piece(self, piece: bytes) -> list[int]:
        """The tokens of one piece of a split text."""
        longest = [0] * len(piece)
        for end, (token, length) in self.automaton.iter(piece.decode("latin-1")):
            longest[end - length + 1] = token
        out: list[int] = []
        dead, at, token = set(), 0, longest[0] if piece else None
        while at < len(piece):
            end = at + len(self.bytes[token])
            if end not in dead and (not out or self._compatible(out[-1], token)):
                out.append(token)
                at = end
                token = longest[at] if at < len(piece) else None
                continue
            token = self._next_shorter(token)
            while token is None:  # nothing fits here: give up the token before
                dead.add(at)
                last = out.pop()
                at -= len(self.bytes[last])
                token = self._next_shorter(last)
        return out

    def encode(self, text: str) -> np.ndarray:
        parts = self.special_split.split(text) if any(s in text for s in self.special) else [text]
        return np.frombuffer(
            b"".join(self.special[p].to_bytes(4, "little") if p in self.special else self._plain(p) for p in parts if p), "<u4"
        )

    def _plain(self, text: str) -> bytes:
        """The ids of a text without special tokens; words met before come from the memo.

        If every run of white space is one space or one line feed, a piece begins at each, and
        splitting there first leaves only new words for the pattern. Other texts are split whole:
        their parts, which hold other white space or none but that, never enter the memo.
        """
        first, *parts = text.replace("\n", " \n").split(" ")
        memo = self.memo
        try:
            return self._pieces(first) + b"".join(map(memo.__getitem__, parts))
        except KeyError:
            pass
        new = [p for p in set(parts) if p not in memo]
        if not all(map(SPACED_WORD.fullmatch, new)):
            return self._pieces(text)
        if len(memo) > MEMO_WORDS:
            self.older, self.memo = memo, {}
            new = set(parts)
        for p in new:
            self._word(p)
        return self._pieces(first) + b"".join(map(self.memo.__getitem__, parts))

    def _word(self, word: str) -> bytes:
        """The ids of a word after a space, or after the line feed that it begins with; enters it in the memo."""
        ids = self.memo.get(word) or self.older.get(word)
        if ids is None and word[-1] in self.stops and word[:-1].isalpha():
            ids = self._word(word[:-1]) + self.stops[word[-1]]  # a stop after letters is a piece of its own
        elif ids is None:
            ids = self._pieces(word if word[0] == "\n" else f" {word}")
        self.memo[word] = ids
        return ids

    def _pieces(self, text: str) -> bytes:
        return np.array([i for p in SPLIT.findall(text) for i in self.encode_piece(p.encode())], "<u4").tobytes()

    def decode(self, ids: np.ndarray) -> str:
        starts, lengths = self.offsets[ids], self.offsets[ids + 1] - self.offsets[ids]
        places = np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        return self.joined[places].tobytes().decode("utf-8", "replace")


@lru_cache(maxsize=1)
def codec(spec: str) -> BytePairCodec:
    """One codec, with its memo, for each Python worker."""
    return BytePairCodec(spec)


def encode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian unsigned 32-bit integers) of each row; ``tokenizer`` is a file's text."""

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(tokenizer)
        for batch in batches:
            for low in range(0, batch.num_rows, 1000):
                some = batch.slice(low, 1000)
                ids = pa.array([own.encode(t.as_py()).tobytes() for t in some.column(1)], pa.binary())
                yield pa.RecordBatch.from_arrays([some.column(0), ids], names=["doc_id", "ids"])

    return id_and_text(docs).mapInArrow(encoded, "doc_id long, ids binary")


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``encoded`` (``doc_id``, ``ids``) with the ``text`` that the ids stand for."""

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(tokenizer)
        for batch in batches:
            for low in range(0, batch.num_rows, 1000):
                some = batch.slice(low, 1000)
                texts = pa.array([own.decode(np.frombuffer(i.as_py(), "<u4").astype(np.int64)) for i in some.column(1)], pa.string())
                yield pa.RecordBatch.from_arrays([*some.columns, texts], names=["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decoded, "doc_id long, ids binary, text string")
