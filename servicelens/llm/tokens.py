"""Token ids of whole texts from a ``tokenizers`` file, with a memo of words already seen.

Words recur far more often than they are new, so each Python worker keeps the ids
of the words it has met and sends only new ones to the tokenizer. Two rules make
that exact for the two kinds of vocabulary used here:

* where white space is dropped before splitting, no token spans a space, so the
  ids of a text are those of its space-separated parts in turn;
* where a space belongs to the following word, the same holds if every run of
  white space is one space or one line feed. Other texts are encoded whole.
"""

from __future__ import annotations

import base64
import json
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from servicelens.llm.byte_words import split_words

# Words are remembered in two halves: when one is full, the older is given up.
MEMO_WORDS = 200_000
# What may follow a space that belongs to its word, itself standing for a line feed where it begins with one.
SPACED_WORD = re.compile(r"\n?\S+")
PLAIN_LETTERS = re.compile("[a-zß-öø-ÿ]+")
STOPPED = re.compile("[a-zß-öø-ÿ]+[.,]")
_MARK = "<|endoftext|>"
# Words end at spaces and line feeds; every other byte stands for itself.
NOT_SPACE = np.arange(256, dtype=np.uint8)
NOT_SPACE[[10, 32]] = 0


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The text of a vocabulary file, so that executors need no access to its folder."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


@lru_cache(maxsize=2)
def word_encoder(spec: str) -> WordEncoder:
    """One encoder, with its memo, for each vocabulary and Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(spec)


class WordEncoder:
    """``encode(text)`` gives the ids as little-endian unsigned 32-bit integers."""

    def __init__(self, spec: str) -> None:
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.spaced = (json.loads(spec).get("pre_tokenizer") or {}).get("type") == "ByteLevel"
        self.mark = self.tokenizer.token_to_id(_MARK)
        if not self.spaced:
            self.letters, self.last = _letters_only(json.loads(spec))
        self.stops = {stop: self._whole(stop) for stop in ".,"}
        self.memo: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        if _MARK[:2] in text:
            return self._whole(text)
        if self.spaced:
            first, *parts = text.replace("\n", " \n").split(" ")
            if not all(map(SPACED_WORD.fullmatch, parts)):
                return self._whole(text)
            return self._whole(first) + b"".join(self._parts(parts))
        if "Σ" not in text and "İ" not in text:  # the two letters whose lower case needs the tokenizer's own rule
            text = text.lower()
        return b"".join(self._parts(text.replace("\n", " ").split(" ")))

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """``encode`` for many texts at once: each different word is looked up once for all of them."""
        odd = (_MARK[:2], "\0", "Σ", "İ")
        plain = [] if self.spaced else [i for i, t in enumerate(texts) if not any(x in t for x in odd)]
        if not plain:
            return list(map(self.encode, texts))
        lower = pa.array([texts[i].lower().encode() for i in plain], pa.binary())
        words, distinct, bounds = split_words(lower, NOT_SPACE)
        ids = self._parts(distinct.cast(pa.large_string()).to_pylist())
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        starts, n = np.cumsum(sizes) - sizes, sizes[words]
        ends = np.concatenate([[0], np.cumsum(n)])
        places = np.repeat(starts[words] - ends[:-1], n)
        places += np.arange(ends[-1])
        tokens = np.frombuffer(b"".join(ids), "<u4")[places].tobytes()
        cuts = (4 * ends[bounds]).tolist()
        found = {i: tokens[a:b] for i, a, b in zip(plain, cuts, cuts[1:])}
        return [found[i] if i in found else self.encode(t) for i, t in enumerate(texts)]

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4").tobytes()

    def _parts(self, parts: list[str]) -> list[bytes]:
        """The ids of each part."""
        memo, older = self.memo, self.older
        try:
            return list(map(memo.__getitem__, parts))
        except KeyError:
            pass
        if len(memo) > MEMO_WORDS:
            self.older, self.memo = older, memo = memo, {}
        missing = {p for p in parts if p not in memo}
        known = missing & older.keys()
        new = missing - known
        # A full stop or comma after letters is a token of its own, so the letters may be known.
        stopped = [] if self.spaced else list(filter(STOPPED.fullmatch, new))
        new.difference_update(stopped)
        for p in {p[:-1] for p in stopped}:
            if p in older:
                known.add(p)
            elif p not in memo:
                new.add(p)
        memo.update(zip(known, map(older.__getitem__, known)))
        if new:
            self._learn(list(new))
        memo.update({p: memo[p[:-1]] + self.stops[p[-1]] for p in stopped})
        return list(map(memo.__getitem__, parts))

    def _learn(self, new: list[str]) -> None:
        """Adds words to the memo; words of plain letters take a shorter way through the tokenizer."""
        if not self.spaced:
            plain = list(filter(PLAIN_LETTERS.fullmatch, new))
            joined = [" ".join(plain[i : i + 40]) for i in range(0, len(plain), 40)]
            ids = np.array([i for e in self.letters.encode_batch_fast(joined, add_special_tokens=False) for i in e.ids], "<u4")
            content, ends = ids.tobytes(), (4 * np.flatnonzero(self.last[ids]) + 4).tolist()
            self.memo.update({p: content[a:b] for p, a, b in zip(plain, [0, *ends], ends)})
            new = [p for p in new if p not in self.memo]
        # The others go together, with a mark after each that no word contains.
        spaced = [p if not self.spaced or p[:1] == "\n" else f" {p}" for p in new]
        # The tokenizer is fastest with some dozens of words at a time.
        joined = [_MARK.join([*spaced[i : i + 40], ""]) for i in range(0, len(new), 40)]
        ids = np.array([i for e in self.tokenizer.encode_batch_fast(joined, add_special_tokens=False) for i in e.ids], "<u4")
        content, begin = ids.tobytes(), 0
        for p, end in zip(new, (4 * np.flatnonzero(ids == self.mark)).tolist()):
            self.memo[p] = content[begin:end]
            begin = end + 4


def _letters_only(spec: dict) -> tuple[Tokenizer, np.ndarray]:
    """The same merges for lower-case words of plain letters, which need no normalising or
    splitting, and for each id whether it ends a word."""
    spaces, letters = {"type": "WhitespaceSplit"}, spec["pre_tokenizer"]["pretokenizers"][-1]
    lean = spec | {"normalizer": None, "added_tokens": [], "pre_tokenizer": {"type": "Sequence", "pretokenizers": [spaces, letters]}}
    vocabulary, suffix = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
    last = np.zeros(max(vocabulary.values()) + 1, bool)
    last[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
    return Tokenizer.from_str(json.dumps(lean)), last


# How the text is split before merging; rank files do not say it themselves.
RANK_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=1)
def rank_encoder(ranks: str) -> tiktoken.Encoding:
    """An encoder from the text of a rank file: one token in base 64 and its id on each line."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    known = {base64.b64decode(token): int(i) for token, i in pairs}
    return tiktoken.Encoding("ranks", pat_str=RANK_SPLIT, mergeable_ranks=known, special_tokens={})
