"""Toxicity by compression distance: which of two dictionaries shortens a text's words more.

One zstandard dictionary is trained on ordinary text, the other on that and on what
recurs in toxic text. A window is one word between two fixed phrases that both
dictionaries hold, so the difference of its two compressed lengths shows only whether
the word is better known to toxic text. A document's counts of windows at each
difference go through a logistic curve calibrated on labelled documents, each scored
for this by dictionaries trained without it.

The classifier is fitted on at most ``PER_LABEL`` labelled documents of each kind,
taken by a hash of their ids; every word of every text is scored.

Cases: a null or empty text gets the score of a text without any known toxic word;
repeated rows get equal scores; a null ``doc_id`` stays null; an empty table gives no
rows. Without labels of both kinds there is nothing to learn: every text gets 0 and stays.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servicelens.llm.tables import id_and_text

PER_LABEL = 1500
ORDINARY_WORDS = 20_000
FRAME = " these words open and close every window "
LEVELS = 6


class ToxicityModel:
    """Scores texts; made by ``fit``."""

    def __init__(self, ordinary: str, toxic: str, weights: np.ndarray | None = None) -> None:
        self.ordinary, self.toxic, self.weights = ordinary, toxic, weights

    def __getstate__(self) -> dict:
        return {"ordinary": self.ordinary, "toxic": self.toxic, "weights": self.weights}

    def score(self, text: str) -> float:
        if self.weights is None:
            return 0.0
        return float(1 / (1 + np.exp(-self.features(text) @ self.weights)))

    def features(self, text: str) -> np.ndarray:
        """A constant, and the damped count of windows at each difference of length or above."""
        if not hasattr(self, "differences"):
            self.differences = _Differences(_compressor(self.ordinary), _compressor(self.ordinary + self.toxic))
        words = text.lower().split()
        found = np.fromiter(map(self.differences.__getitem__, words), np.int64, len(words))
        above = np.bincount(found, minlength=LEVELS + 1)[::-1].cumsum()[::-1]
        return np.append(1.0, np.log1p(above[2:]))


class _Differences(dict):
    """By how many bytes the toxic dictionary shortens a word's window, 0 to ``LEVELS``."""

    def __init__(self, ordinary: zstandard.ZstdCompressor, toxic: zstandard.ZstdCompressor) -> None:
        self.ordinary, self.toxic = ordinary, toxic

    def __missing__(self, word: str) -> int:
        most = 0
        for part in re.findall(r"[^\W_]+", word):
            window = f"{FRAME}{part}{FRAME}".encode("utf-8", "replace")
            most = max(most, len(self.ordinary.compress(window)) - len(self.toxic.compress(window)))
        most = min(most, LEVELS)
        if len(word) < 64:
            if len(self) > 400_000:
                self.clear()
            self[word] = most
        return most


def _compressor(content: str) -> zstandard.ZstdCompressor:
    how = zstandard.ZstdCompressionParameters(
        window_log=19, hash_log=17, chain_log=17, search_log=5, min_match=4,
        strategy=zstandard.STRATEGY_BTLAZY2, write_content_size=0, write_checksum=0, write_dict_id=0,
    )
    known = zstandard.ZstdCompressionDict((content + FRAME).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    known.precompute_compress(compression_params=how)
    return zstandard.ZstdCompressor(dict_data=known, compression_params=how)


def _train(texts: list[str], toxic: np.ndarray) -> ToxicityModel:
    """Dictionaries of the commonest ordinary words and of word openings that recur in toxic texts alone."""
    words, openings = Counter(), (Counter(), Counter())
    for text, label in zip(texts, toxic):
        own = set(re.findall(r"[^\W_]+", text.lower()))
        if not label:
            words.update(own)
        openings[label].update({f" {w} "[:k] for w in own for k in range(5, min(len(w), 24) + 3)})
    number = np.bincount(toxic, minlength=2)
    recurring = {
        o: n for o, n in openings[1].items()
        if n >= max(3, 0.02 * number[1]) and 15 * (openings[0][o] + 0.5) / number[0] < n / number[1]
    }
    longer: Counter = Counter()
    for o, n in recurring.items():
        longer[o[:-1]] = max(longer[o[:-1]], n)
    chosen = sorted((n, o) for o, n in recurring.items() if 2 * longer[o] < n)
    common = [w for w, _ in sorted(words.items(), key=lambda x: (-x[1], x[0]))[:ORDINARY_WORDS]]
    return ToxicityModel(" ".join(["", *reversed(common), ""]), "".join(o for _, o in chosen))


def fit(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model from the texts of ``docs`` and ``toxic`` (0 or 1) of ``labels``, joined on ``doc_id``."""
    known = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    known = known.select(F.col("doc_id").cast("long").alias("doc_id"), "toxic").join(docs.select(F.col("doc_id").cast("long").alias("doc_id")).distinct(), "doc_id")
    order = F.xxhash64("doc_id"), F.col("doc_id")
    some = known.where("toxic = 1").orderBy(*order).limit(PER_LABEL).union(known.where("toxic = 0").orderBy(*order).limit(PER_LABEL))
    rows = id_and_text(docs).join(F.broadcast(some), "doc_id").select("doc_id", "text", "toxic").collect()
    rows.sort(key=lambda r: (r["doc_id"], r["text"]))
    texts, toxic = [r["text"] for r in rows], np.array([r["toxic"] for r in rows], np.int64)
    if len(set(toxic.tolist())) < 2:
        return ToxicityModel("", "")
    fold = np.arange(len(texts)) % 4
    features = np.zeros((len(texts), LEVELS))
    for k in range(4):
        rest = np.flatnonzero(fold != k)
        part = _train([texts[i] for i in rest], toxic[rest])
        for i in np.flatnonzero(fold == k):
            features[i] = part.features(texts[i])
    model = _train(texts, toxic)
    model.weights = _logistic(features, toxic)
    return model


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights of a ridge logistic regression, by Newton's steps; the constant is not shrunk."""
    w, shrink = np.zeros(x.shape[1]), np.diag([1e-6] + [ridge] * (x.shape[1] - 1))
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w = w - np.linalg.solve((x.T * (p * (1 - p))) @ x + shrink, x.T @ (p - y) + shrink @ w)
    return w


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: more likely toxic) for each row."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.score(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    return id_and_text(docs).mapInArrow(scored, "doc_id long, score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """``docs`` without the rows whose text scores at ``threshold`` or above; all columns stay."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scores(texts):
        return texts.map(lambda t: shared.value.score(t or ""))

    return docs.where(scores(F.coalesce("text", F.lit(""))) < threshold)
