"""Spelling variants: words of the corpus that differ by one letter, grouped under the commonest.

The vocabulary is a finite-state acceptor. Composing it with a transducer that inserts,
deletes or replaces one character, and with the acceptor again, accepts exactly the
pairs of words one edit apart. Two such words share the first half of the shorter one or
its second half, so the composition is done for one state at a time: the state that a
first half leads to, or from which a second half leads to the end, with the acceptor of
what lies beyond. Spark sorts the words by that state, and each task minimises and
composes the small acceptors as they come.

Cases: a null text has no words; repeated rows count again; a null ``doc_id`` counts as
the empty text when typing errors are dealt; of forms that are equally common the first in
code-point order is taken; an empty table gives no rows. Other columns are ignored.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servicelens.llm.tables import arrow_rows, stored

_RUN = re.compile("[a-zÀ-ÿ]+")
# Words are counted in memory up to so many different ones, then handed on.
COUNTED = 200_000
# Acceptors are built of at most so many characters; longer words are halved again first.
LONGEST_PATH = 64
_COUNTS = pa.schema([("word", pa.string()), ("n", pa.int64())])
_PAIRS = pa.schema([("word", pa.string()), ("n", pa.int64()), ("other", pa.string()), ("other_n", pa.int64())])


def words_with_errors(text: bytes, doc_id: int | None, one_in: int = 97) -> Counter:
    """How often a UTF-8 text has each word, with a letter left out of one in ``one_in`` of its different words.

    A checksum of the document's number and the word decides which words lose which letter.
    Only A to Z are put in lower case.
    """
    start = zlib.crc32(f"{'' if doc_id is None else doc_id}:".encode())
    found: Counter = Counter()
    for word, n in Counter(_RUN.findall(text.lower().decode("utf-8", "replace"))).items():
        h = zlib.crc32(word.encode(), start)
        if h % one_in == 0:
            at = h % len(word)
            word = word[:at] + word[at + 1 :]
        found[word] += n
    return found


def vocabulary(docs: DataFrame, shortest: int = 5, least: int = 3) -> DataFrame:
    """(``word``, ``n``): words of ``shortest`` characters or more that occur at least ``least`` times."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                for word, n in words_with_errors(text.as_py(), doc_id.as_py()).items():
                    if len(word) >= shortest:
                        found[word] += n
                if len(found) > COUNTED:
                    yield from arrow_rows(_COUNTS, found.items(), 20_000)
                    found.clear()
        yield from arrow_rows(_COUNTS, found.items(), 20_000)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return rows.mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


class Acceptor:
    """A minimal acceptor of a set of words: states are shared between all words that continue alike.

    State ``s`` is final if ``final[s]`` and goes on to ``arcs[s][character]``.
    """

    def __init__(self) -> None:
        self.final: list[bool] = []
        self.arcs: list[dict[str, int]] = []
        self.known: dict[tuple, int] = {}

    def add(self, words: list[str], depth: int = 0) -> int:
        """The state that accepts what follows the first ``depth`` characters of the sorted ``words``."""
        final = len(words[0]) == depth
        arcs = {c: self.add(list(part), depth + 1) for c, part in groupby(words[final:], key=lambda w: w[depth])}
        key = (final, *arcs.items())
        if key not in self.known:
            self.known[key] = len(self.arcs)
            self.final.append(final)
            self.arcs.append(arcs)
        return self.known[key]

    def common(self, a: int, b: int) -> Iterator[str]:
        """What both states accept."""
        if self.final[a] and self.final[b]:
            yield ""
        for c in self.arcs[a].keys() & self.arcs[b].keys():
            for rest in self.common(self.arcs[a][c], self.arcs[b][c]):
                yield c + rest

    def one_replaced(self, a: int) -> Iterator[tuple[str, str]]:
        """Pairs of accepted words that differ in one character, each pair once."""
        arcs = sorted(self.arcs[a].items())
        for i, (c, s) in enumerate(arcs):
            for x, y in self.one_replaced(s):
                yield c + x, c + y
            for d, t in arcs[i + 1 :]:
                for rest in self.common(s, t):
                    yield c + rest, d + rest

    def one_inserted(self, a: int, b: int) -> Iterator[tuple[str, str]]:
        """Pairs of a word that ``a`` accepts and the same with one more character that ``b`` accepts, each once.

        The character is inserted where the two words first differ, so never before its like.
        """
        for c, t in self.arcs[b].items():
            if self.final[a] and self.final[t]:
                yield "", c
            for d, s in self.arcs[a].items():
                if c == d:
                    for x, y in self.one_inserted(s, t):
                        yield d + x, c + y
                elif d in self.arcs[t]:
                    for rest in self.common(s, self.arcs[t][d]):
                        yield d + rest, c + d + rest


def one_edit_pairs(short: list[str], long: list[str]) -> Iterator[tuple[str, str]]:
    """One-edit pairs within ``short``, and between ``short`` and ``long``, whose words have one character more."""
    size = len(short[0])
    if size > LONGEST_PATH:
        for backwards in (False, True):
            states: dict[str, list[str]] = defaultdict(list)
            for word in short + long:
                shared, rest = _split(word, size, backwards)
                states[shared].append(rest)
            for shared, rests in states.items():
                yield from _pairs_at(shared, rests, size, backwards)
        return
    acceptor = Acceptor()
    a = acceptor.add(sorted(short))
    yield from acceptor.one_replaced(a)
    if long:
        yield from acceptor.one_inserted(a, acceptor.add(sorted(long)))


def _split(word: str, size: int, backwards: bool) -> tuple[str, str]:
    """The half that words of ``size`` characters share with their near words, and the rest."""
    half = size // 2
    return (word[half - size :], word[: half - size]) if backwards else (word[:half], word[half:])


def _pairs_at(shared: str, rests: list[str], size: int, backwards: bool) -> Iterator[tuple[str, str]]:
    """The pairs among words that share a half and go on, or begin, with ``rests``."""
    short = [r for r in rests if len(r) + len(shared) == size]
    if not short or len(rests) < 2:
        return
    for x, y in one_edit_pairs(short, [r for r in rests if len(r) + len(shared) > size]):
        if not backwards:
            yield shared + x, shared + y
        elif len(x) == len(y) or not y.startswith(x):  # else they share the first half, too, and are found there
            yield x + shared, y + shared


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of ``words`` (``word``, ``n``) one edit apart: ``word``, ``n``, ``other``, ``other_n``, each in one direction."""
    size = F.length("word")
    # As the shorter word of a pair, or as the one with a character more.
    keyed = words.select("word", "n", F.explode(F.array(size, size - 1)).alias("size")).select(
        "word", "n", "size", F.explode(F.array(F.lit(False), F.lit(True))).alias("backwards")
    )
    half = F.floor(F.col("size") / 2).cast("int")
    keyed = keyed.withColumn("half", F.when(F.col("backwards"), F.col("size") - half).otherwise(half))
    shared = F.when(F.col("backwards"), F.expr("right(word, half)")).otherwise(F.expr("left(word, half)"))
    state = ["size", "backwards", "shared"]
    keyed = keyed.withColumn("shared", shared).select(*state, "word", "n")

    def composed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        yield from arrow_rows(_PAIRS, _composed(rows), 20_000)

    return keyed.repartition(*state).sortWithinPartitions(*state).mapInArrow(composed, "word string, n long, other string, other_n long")


def _composed(rows: Iterator[tuple]) -> Iterator[tuple[str, int, str, int]]:
    for (size, backwards, shared), group in groupby(rows, key=lambda r: r[:3]):
        counts = {word: n for *_, word, n in group}
        for x, y in _pairs_at(shared, [_split(word, size, backwards)[1] for word in counts], size, backwards):
            yield x, counts[x], y, counts[y]


def spelling_variants(docs: DataFrame, shortest: int = 5, least: int = 3) -> DataFrame:
    """Each word with its commonest near word, if that is at least twice as common, and where such steps lead.

    Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.
    """
    words = stored(vocabulary(docs, shortest, least), "vocabulary")
    pairs = stored(near_words(words), "near-words")
    both = pairs.union(pairs.select("other", "other_n", "word", "n"))
    near = both.groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), F.col("other").alias("form"))).alias("best")
    )
    form_n = -F.col("best.less")
    found = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(form_n >= 2 * F.col("n"), F.struct(F.col("best.form").alias("form"), form_n.alias("n"))).alias("to"),
    )
    found = stored(found.select("word", F.col("to.form").alias("form"), "n", "n_near", F.col("to.n").alias("form_n")), "forms")
    return found.join(_roots(found), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(forms: DataFrame) -> DataFrame:
    """(``word``, ``root``) for all words with a form. Each turn doubles the steps taken.

    Every step at least doubles the count, so there are no circles, and six turns cover all counts.
    """
    now = stored(forms.where("form IS NOT NULL").select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(now.join(ahead, "root", "left").select("word", "root", "next"), "roots")
        if moved.where("next IS NOT NULL").isEmpty():
            return now
        now = moved.select("word", F.coalesce("next", "root").alias("root"))
