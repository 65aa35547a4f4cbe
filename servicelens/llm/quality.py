"""Quality of a text from its statistics, by kernel ridge regression on random Fourier features.

A document is described by a few shares and sizes: kinds of characters, repeated words
and lines, lengths. Cosines of random projections of these numbers approximate a Gaussian
kernel, which turns ridge regression on that kernel into a small linear system. Each task
adds up its part of the normal equations, Spark adds up the parts, and the driver solves
the system. The sums are kept by fold, so that each labelled document is also scored by
weights fitted without it; an isotonic curve through these scores calibrates the result.

All labelled documents take part; what reaches the driver is of fixed size.

Cases: a null text counts as empty, and an empty text has a score, too; repeated rows
get equal scores; a null ``doc_id`` stays null and matches no label; an empty table gives no
rows. If the labels are all alike, every text gets that label as its score; without labels, 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servicelens.llm.byte_words import blocks, flat, split_words
from servicelens.llm.tables import stored

FEATURES, FOLDS, RIDGE, SEED = 256, 4, 1e-3, 11
# Scores are calibrated on a grid of so many steps.
STEPS = 1000
KINDS = ("other", "lower", "upper", "digit", "space", "line", "stop", "symbol", "beyond")


def _kinds() -> np.ndarray:
    kind = np.zeros(256, np.int64)
    for name, members in (
        ("lower", b"abcdefghijklmnopqrstuvwxyz"), ("upper", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"), ("digit", b"0123456789"),
        ("space", b" \t"), ("line", b"\n"), ("stop", b".,;:?'\"()-"), ("symbol", b"!#$%&*+/<=>@[\\]^_`{|}~"), ("beyond", range(128, 256)),
    ):
        kind[list(members)] = KINDS.index(name)
    return kind


KIND = _kinds()
# Words end at white space, lines at line feeds; all other bytes stand for themselves.
IN_WORDS, IN_LINES = np.arange(256, dtype=np.uint8), np.arange(256, dtype=np.uint8)
IN_WORDS[list(b" \t\n\v\f\r")] = IN_LINES[10] = 0


def _repetition(texts: pa.Array, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each text its number of words (or lines), of different ones, and of those equal to the one before."""
    ids, distinct, bounds = split_words(texts, letters)
    n = np.diff(bounds)
    owner = np.repeat(np.arange(len(n)), n)
    own = pd.unique(owner * max(1, len(distinct)) + ids)
    again = np.flatnonzero((ids[1:] == ids[:-1]) & (owner[1:] == owner[:-1]))
    return n, np.bincount(own // max(1, len(distinct)), minlength=len(n)), np.bincount(owner[again], minlength=len(n))


def describe(texts: pa.Array) -> np.ndarray:
    """A row of statistics for each text of a binary column."""
    data, offsets = flat(texts)
    size, n = np.diff(offsets), len(texts)
    owner = np.repeat(np.arange(n) * len(KINDS), size)
    share = np.bincount(owner + KIND[data], minlength=n * len(KINDS)).reshape(n, -1) / np.maximum(size, 1)[:, None]
    words, different, again = _repetition(texts, IN_WORDS)
    lines, different_lines, _ = _repetition(texts, IN_LINES)
    some = np.maximum(words, 1)
    return np.column_stack([
        np.sqrt(share), np.log1p(words), np.log1p(size / some), np.log1p(different) / np.log1p(some),
        np.sqrt(again / some), np.log1p(words / np.maximum(lines, 1)), different_lines / np.maximum(lines, 1),
    ])


def statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``stats``, the statistics of each text."""

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch):
                rows = describe(block.column(1))
                values = pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.ravel())
                yield pa.RecordBatch.from_arrays([block.column(0), values], names=["doc_id", "stats"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return rows.mapInArrow(described, "doc_id long, stats array<double>")


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


class Projection(NamedTuple):
    """Cosines of random projections of standardised statistics, after a constant."""

    mean: np.ndarray
    spread: np.ndarray

    def __call__(self, stats: np.ndarray) -> np.ndarray:
        made = np.random.default_rng(SEED)
        d = stats.shape[1]
        w, b = made.normal(size=(d, FEATURES)) / np.sqrt(d), made.uniform(0, 2 * np.pi, FEATURES)
        x = np.clip((stats - self.mean) / self.spread, -6, 6)
        return np.column_stack([np.ones(len(x)), np.sqrt(2 / FEATURES) * np.cos(x @ w + b)])


class QualityModel(NamedTuple):
    """Scores statistics; made by ``fit``. Scores between two knots of the calibration lie on a line."""

    project: Projection | None
    weights: np.ndarray
    knots: np.ndarray
    levels: np.ndarray

    def score(self, stats: np.ndarray) -> np.ndarray:
        if self.project is None:
            return np.full(len(stats), self.levels[0])
        return np.interp(self.project(stats) @ self.weights, self.knots, self.levels)


def fit(stats: DataFrame, labels: DataFrame) -> QualityModel:
    """A model from ``stats`` (see ``statistics``) and ``quality`` (0 or 1) of ``labels``, joined on ``doc_id``."""
    known = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy(F.col("doc_id").cast("long").alias("doc_id"))
    rows = stats.join(known.agg(F.max("quality").cast("double").alias("label")), "doc_id")
    rows = stored(rows.select(F.pmod(F.xxhash64("doc_id"), F.lit(FOLDS)).cast("int").alias("fold"), "label", "stats"), "labelled")
    size = len(KINDS) + 6
    each = [f(F.col("stats")[i]).alias(f"{f.__name__}{i}") for i in range(size) for f in (F.avg, F.stddev_pop)]
    total = rows.agg(F.count("*").alias("n"), F.avg("label").alias("label"), *each).first()
    if not total["n"] or total["label"] in (0, 1):
        return QualityModel(None, np.zeros(0), np.zeros(1), np.array([0.5 if total["label"] is None else total["label"]]))
    project = Projection(
        np.array([total[f"avg{i}"] for i in range(size)]), np.array([max(total[f"stddev_pop{i}"], 1e-3) for i in range(size)])
    )
    sums = _normal_equations(rows, project)
    folds = np.array([_solve(sums.sum(axis=0) - part) for part in sums])
    knots, levels = isotonic(*_held_out_scores(rows, project, folds))
    return QualityModel(project, _solve(sums.sum(axis=0)), knots, levels)


def _normal_equations(rows: DataFrame, project: Projection) -> np.ndarray:
    """For each fold the sum of the outer products of its rows' features, with the label as the last column."""
    width = FEATURES + 2

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FOLDS, width, width))
        for batch in batches:
            fold = batch.column(0).to_numpy()
            x = np.column_stack([project(_matrix(batch.column(2))), batch.column(1).to_numpy()])
            for k in range(FOLDS):
                total[k] += x[fold == k].T @ x[fold == k]
        yield _as_rows(range(FOLDS), total)

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for fold, part in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                total[fold] = total.get(fold, 0) + np.frombuffer(part)
        if total:
            yield _as_rows(total, total.values())

    schema = "fold int, part binary"
    # A matrix for each task and fold is added up by fold; the driver gets one for each fold.
    parts = rows.select("fold", "label", "stats").mapInArrow(products, schema).repartition(FOLDS, "fold").mapInArrow(added, schema)
    sums = np.zeros((FOLDS, width, width))
    for r in parts.collect():
        sums[r["fold"]] += np.frombuffer(r["part"]).reshape(width, width)
    return sums


def _as_rows(folds, parts) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(folds, pa.int32()), pa.array([p.tobytes() for p in parts], pa.binary())], names=["fold", "part"]
    )


def _solve(sums: np.ndarray) -> np.ndarray:
    """Ridge weights; the constant is not shrunk."""
    xx, xy = sums[:-1, :-1], sums[:-1, -1]
    shrink = np.full(len(xx), RIDGE * max(1.0, xx[0, 0]) / FEATURES)
    shrink[0] = 1e-9
    return np.linalg.solve(xx + np.diag(shrink), xy)


def _held_out_scores(rows: DataFrame, project: Projection, folds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Scores by weights that were fitted without the row, on a grid: value, rows, and labels of 1 for each step."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = (project(_matrix(batch.column(2))) * folds[batch.column(0).to_numpy()]).sum(axis=1)
            step = np.round(np.clip(raw, -1, 2) * STEPS).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(step), batch.column(1)], names=["step", "label"])

    steps = rows.select("fold", "label", "stats").mapInArrow(scored, "step long, label double").groupBy("step")
    found = steps.agg(F.count("*").alias("n"), F.sum("label").alias("ones")).orderBy("step").collect()  # at most 3 * STEPS rows
    return np.array([r["step"] / STEPS for r in found]), np.array([r["n"] for r in found]), np.array([r["ones"] for r in found])


def isotonic(values: np.ndarray, n: np.ndarray, ones: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The best curve that never falls: neighbours that would fall are pooled. Returns each pool's mean value and level."""
    pools: list[list[float]] = []
    for v, m, o in zip(values, n, ones):
        pools.append([v * m, m, o])
        while len(pools) > 1 and pools[-2][2] * pools[-1][1] >= pools[-1][2] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    sums = np.array(pools)
    return sums[:, 0] / sums[:, 1], sums[:, 2] / sums[:, 1]


def predict(stats: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: more likely of good quality) for each row."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(_matrix(batch.column(1))))], names=["doc_id", "score"])

    return stats.select("doc_id", "stats").mapInArrow(scored, "doc_id long, score double")
