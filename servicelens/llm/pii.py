"""Personal data in texts: patterns, then a skip-chain conditional random field.

Patterns find mail addresses, IP addresses, card and phone numbers. The field then labels
every token with a digit or an at sign. Neighbouring tokens share a potential, and so do
distant ones that are equal or have the same digits, so that a number recognised once is
recognised again where its form alone would not show it. Marginals come from loopy belief
propagation over all texts of a batch at once. A token that the field is sure of, and that
no pattern found, adds a span; spans of patterns always stay.

The field is fitted on the pattern matches of at most about ``SAMPLE`` documents, taken by a
hash of their ids: token weights by logistic regression, potentials from how often labels meet.

Positions count code points, the end exclusive. Cases: a null or empty text has no spans;
repeated rows give equal results; a null ``doc_id`` stays null; an empty table gives no rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servicelens.llm.tables import id_and_text, overlap_test

KINDS = ("email", "ip", "card", "phone")
SAMPLE = 3000
SURE = 0.95
SPANS = "array<struct<kind:string,start:int,end:int,pattern:boolean>>"

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9]){15,}")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_EVIDENCE = re.compile(r"[0-9@]\S*")
_DIGITS = re.compile(r"[0-9]+")

Span = tuple[int, int, int]  # place in KINDS, start, end


def luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return sum(values[0::2] + [2 * d - 9 * (d > 4) for d in values[1::2]]) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Spans that the patterns find, by kind and start."""
    out: list[Span] = []
    at, begin = text.find("@"), 0
    while at >= 0:
        before = text[begin:at]
        start = begin + len(before.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            out.append((0, start, domain.end()))
        begin = domain.end() if domain else at + 1
        at = text.find("@", begin)
    if not _DIGITS.search(text):
        return out
    for m in _IP.finditer(text):
        parts = [p.lstrip("0") for p in m[0].split(".")]
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
            out.append((1, *m.span()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if len(digits) <= 19 and luhn(digits):
            out.append((2, *m.span()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 8 <= sum(map(len, _DIGITS.findall(m[0]))) <= 15:
                out.append((3, *m.span()))
    return out


def evidence_tokens(text: str) -> list[tuple[int, int]]:
    """Start and end of every token with a digit or an at sign, less the punctuation around it."""
    out, last = [], 0
    for m in _EVIDENCE.finditer(text):
        before = text[last : m.start()]
        head = before.split()[-1] if before and not before[-1].isspace() else ""
        token, start = head + m[0], m.start() - len(head)
        core = token.strip("\"'.,;:!?()[]{}<>*#&%$=|")
        if core:
            start += token.find(core)
            out.append((start, start + len(core)))
        last = m.end()
    return out


FEATURES = 16


def _features(token: str, after_plus: bool) -> list[int]:
    """The features that hold for a token; the last one is constant."""
    digits = "".join(_DIGITS.findall(token))
    n = len(digits)
    size = 0 if n == 0 else 1 if n <= 2 else 2 if n == 3 else 3 if n <= 7 else 4 if n <= 15 else 5 if n <= 19 else 6
    holds = (
        "@" in token, token.count(".") == 3 and n >= 4, token[:1] == "+", after_plus,
        "-" in token, any(c.isalpha() for c in token), 16 <= n <= 19 and luhn(digits), "." in token.partition("@")[2],
    )
    return [size, *(7 + i for i, x in enumerate(holds) if x), FEATURES - 1]


class _Graph:
    """Tokens of several texts, their features, and the two kinds of edges between them."""

    def __init__(self, texts: list[str]) -> None:
        self.tokens: list[tuple[int, int, int]] = []
        features, chain, skip = [], [], []
        for k, text in enumerate(texts):
            seen: dict[str, int] = {}
            before, plus = -9, False
            for start, end in evidence_tokens(text):
                token, i = text[start:end], len(self.tokens)
                near = start - before <= 3
                if near:
                    chain.append((i - 1, i))
                features.append(_features(token, near and plus))
                plus, before = token[:1] == "+" or (near and plus), end
                digits = "".join(_DIGITS.findall(token))
                for key in {token.lower() if "@" in token else digits} - {""}:
                    if len(key) >= 4:
                        if key in seen:
                            skip.append((seen[key], i))
                        seen[key] = i
                self.tokens.append((k, start, end))
        self.x = np.zeros((len(features), FEATURES))
        for i, f in enumerate(features):
            self.x[i, f] = 1
        self.edges = [np.array(e, np.int64).reshape(-1, 2) for e in (chain, skip)]


class SkipChainField:
    """Label weights and pair potentials; made by ``train``. Label 0 is none, the others are ``KINDS``."""

    def __init__(self, weights: np.ndarray, potentials: list[np.ndarray]) -> None:
        self.weights, self.potentials = weights, potentials

    def marginals(self, graph: _Graph, turns: int = 10) -> np.ndarray:
        own = np.exp(_log_softmax(graph.x @ self.weights))
        tails = np.concatenate([c for e in graph.edges for c in (e[:, 0], e[:, 1])])
        heads = np.concatenate([c for e in graph.edges for c in (e[:, 1], e[:, 0])])
        if not len(tails):
            return own
        kind = np.repeat([0, 0, 1, 1], [len(e) for e in graph.edges for _ in (0, 1)])
        back = np.concatenate([
            base + (np.arange(2 * len(e)) + len(e)) % (2 * len(e)) if len(e) else np.empty(0, np.int64)
            for base, e in zip((0, 2 * len(graph.edges[0])), graph.edges)
        ])
        factor = np.stack(self.potentials)[kind]  # symmetric, so one table serves both directions
        messages = np.zeros((len(tails), own.shape[1]))
        for _ in range(turns):
            sums = np.log(own)
            np.add.at(sums, heads, messages)
            cavity = np.exp(_log_softmax(sums[tails] - messages[back]))
            sent = np.log(np.einsum("eab,ea->eb", factor, cavity))
            messages = 0.5 * messages + 0.5 * (sent - sent.max(axis=1, keepdims=True))
        sums = np.log(own)
        np.add.at(sums, heads, messages)
        return np.exp(_log_softmax(sums))

    def spans(self, texts: list[str]) -> list[list[tuple[str, int, int, bool]]]:
        """For each text the spans of patterns and those that the field adds (last part false)."""
        found = [pattern_spans(t) for t in texts]
        out = [[(KINDS[k], a, b, True) for k, a, b in spans] for spans in found]
        graph = _Graph(texts)
        if graph.tokens:
            known = [overlap_test((a, b) for _, a, b in spans) for spans in found]
            p = self.marginals(graph)
            label = p.argmax(axis=1)
            for i in np.flatnonzero((label > 0) & (p.max(axis=1) >= SURE)):
                k, start, end = graph.tokens[i]
                if not known[k](start, end):
                    out[k].append((KINDS[label[i] - 1], start, end, False))
        return out


def _log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(axis=1, keepdims=True)
    return np.maximum(x - np.log(np.exp(x).sum(axis=1, keepdims=True)), -30)


def train(texts: list[str]) -> SkipChainField:
    """Fits the field piece by piece to the pattern matches of ``texts``."""
    graph, found = _Graph(texts), [pattern_spans(t) for t in texts]
    labels = np.zeros(len(graph.tokens), np.int64)
    for i, (k, start, end) in enumerate(graph.tokens):
        labels[i] = next((kind + 1 for kind, a, b in found[k] if a < end and start < b), 0)
    n = len(KINDS) + 1
    weights, wanted = np.zeros((FEATURES, n)), np.eye(n)[labels]
    for _ in range(300 if len(labels) else 0):
        error = np.exp(_log_softmax(graph.x @ weights)) - wanted
        weights -= 2.0 * (graph.x.T @ error / len(labels) + 1e-4 * weights)
    share = (np.bincount(labels, minlength=n) + 1) / (len(labels) + n)
    potentials = []
    for edges in graph.edges:
        met = np.ones((n, n)) * 0.5
        np.add.at(met, (labels[edges[:, 0]], labels[edges[:, 1]]), 1)
        met = met + met.T + np.eye(n) * 2
        potentials.append(np.clip(met / met.sum() / np.outer(share, share), 0.05, 20))
    return SkipChainField(weights, potentials)


def fit(docs: DataFrame) -> SkipChainField:
    rows = id_and_text(docs).where(F.col("text").rlike("[0-9@]"))
    number = rows.count()
    taken = rows.where(F.pmod(F.xxhash64(F.coalesce("doc_id", F.lit(0))), F.lit(max(1, number))) < SAMPLE)
    return train(sorted(r["text"] for r in taken.select("text").toLocalIterator()))


def find(docs: DataFrame, field: SkipChainField) -> DataFrame:
    """``doc_id`` and ``spans`` (``kind``, ``start``, ``end``, and whether a pattern found it) of each row."""
    shared = docs.sparkSession.sparkContext.broadcast(field)
    kinds = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("pattern", pa.bool_())]))
    names = ("kind", "start", "end", "pattern")

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = shared.value.spans(batch.column(1).to_pylist())
            rows = pa.array([[dict(zip(names, s)) for s in x] for x in spans], kinds)
            yield pa.RecordBatch.from_arrays([batch.column(0), rows], names=["doc_id", "spans"])

    return id_and_text(docs).mapInArrow(found, f"doc_id long, spans {SPANS}")


def masked(text: str, spans: list[tuple[str, int, int, bool]]) -> str:
    """``text`` with each span replaced by its kind; of overlapping ones the first names the stretch."""
    out, done = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= done:
            out += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def mask(docs: DataFrame, field: SkipChainField) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind; a text without any stays as it is."""
    shared = docs.sparkSession.sparkContext.broadcast(field)

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        known = texts.dropna()
        spans = shared.value.spans(known.tolist())
        return pd.Series([masked(t, s) for t, s in zip(known, spans)], known.index, dtype=object).reindex(texts.index).astype(object).where(texts.notna(), None)

    return docs.withColumn("text", clean("text"))
