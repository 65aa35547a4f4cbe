"""Language of a text: known words first, then ever shorter character n-grams.

Each word adds the logarithm of its frequency in every language. A word that no
training text has is judged by its runs of five characters, and where none of those
is known by runs of four, three, two and one.

Word frequencies come from at most about ``PER_LANGUAGE`` labelled documents of each
language, taken by a hash of their ids; a prediction reads the whole text.

Cases: a text that is null or has no letters is ``und`` with score 0; ties go to the
language that comes first by name; repeated rows are predicted alike; a null ``doc_id``
stays null; an empty table gives no rows. Without labelled documents every text is ``und``.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servicelens.llm.tables import id_and_text

PER_LANGUAGE = 3000
LONGEST = 5
_WORD = re.compile(r"[^\W\d_]+")


class LanguageModel:
    """Log frequencies of words and n-grams by language; made by ``fit``."""

    def __init__(self, words: dict[str, dict[str, int]]) -> None:
        """``words``: by language, how often it has each word."""
        self.languages = sorted(words)
        grams: list[dict[str, Counter]] = [{k: Counter() for k in self.languages} for _ in range(LONGEST + 1)]
        for language, counts in words.items():
            for word, n in counts.items():
                for size in range(1, LONGEST + 1):
                    for gram in _grams(word, size):
                        grams[size][language][gram] += n
        self.words = self._logs(words, 1)
        self.grams = [self._logs(g, 3) for g in grams]

    def _logs(self, counts: dict[str, Counter], least: int) -> dict[str, tuple[float, ...]]:
        total: Counter = Counter()
        for c in counts.values():
            total.update(c)
        each = [(counts[k], sum(counts[k].values()) + 1) for k in self.languages]
        return {x: tuple(log((c.get(x, 0) + 0.1) / n) for c, n in each) for x, m in total.items() if m >= least}

    def predict(self, text: str) -> tuple[str, float]:
        if not self.languages or not any(map(str.isalpha, text)):
            return "und", 0.0
        if not hasattr(self, "scores"):
            self.scores = _WordScores(self)
        scores = self.scores
        tokens = text.lower().split()
        index = np.fromiter(map(scores.__getitem__, tokens), np.int64, len(tokens))
        total = scores.rows[index].sum(axis=0)
        # The words of a text depend on each other: the score counts at most twenty of them.
        total *= min(1.0, 20 / len(tokens))
        likely = np.exp(total - total.max())
        best = int(total.argmax())
        return self.languages[best], float(likely[best] / likely.sum())

    def word(self, word: str) -> tuple[float, ...]:
        """The log frequencies of one lower-case word, or of the longest n-grams of it that are known."""
        if word in self.words:
            return self.words[word]
        for size in range(LONGEST, 0, -1):
            known = list(filter(None, map(self.grams[size].get, _grams(word, size))))
            if known:
                return tuple([sum(x) / len(known) for x in zip(*known)])
        return (0.0,) * len(self.languages)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "scores"}


def _grams(word: str, size: int) -> list[str]:
    framed = f" {word} "
    return [framed[i : i + size] for i in range(len(framed) - size + 1)]


class _WordScores(dict):
    """The row of each token seen so far in a growing table of scores."""

    def __init__(self, model: LanguageModel) -> None:
        self.model, self.rows = model, np.zeros((1024, len(model.languages)), np.float64)

    def __missing__(self, token: str) -> int:
        at = len(self)
        if at == len(self.rows):
            self.rows = np.concatenate([self.rows, np.zeros_like(self.rows)])
        for word in _WORD.findall(token):
            self.rows[at] += self.model.word(word)
        self[token] = at
        return at


def fit(labelled: DataFrame) -> LanguageModel:
    """A model from rows with ``doc_id``, ``text`` and ``lang``; those without a language are left out."""
    rows = labelled.where("lang IS NOT NULL").select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "lang")
    sizes = rows.groupBy("lang").agg(F.count("*").alias("n"))
    taken = rows.join(F.broadcast(sizes), "lang").where(F.pmod(F.xxhash64(F.coalesce("doc_id", F.lit(0))), F.col("n")) < PER_LANGUAGE)
    words = taken.select("lang", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word")).where("word <> ''")
    counts: dict[str, dict[str, int]] = defaultdict(dict)
    for r in words.groupBy("lang", "word").count().where("count > 1").collect():
        counts[r["lang"]][r["word"]] = r["count"]
    return LanguageModel(dict(counts))


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) for each row."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            if len(getattr(own, "scores", ())) > 150_000:
                del own.scores
            out = [own.predict(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([x[0] for x in out], pa.string()), pa.array([x[1] for x in out], pa.float64())],
                names=["doc_id", "lang_pred", "score"],
            )

    return id_and_text(docs).mapInArrow(predicted, "doc_id long, lang_pred string, score double")
