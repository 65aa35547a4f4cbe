"""Joining documents whose word five-grams are alike: MinHash banding with exact verification.

Every text gets a signature of ``TREES`` bands of MinHash values. Two texts are candidates
if all values of any band are equal. All bands have the same length, the greatest at which
a pair at the threshold is found with the target recall; it follows from these two numbers
alone, before any text is read. Candidates that hang together form a family, and a family's texts are
compared with each other exactly. A large family is cut into blocks, and each pair of
blocks is a task of its own, so memory stays bounded; only counts and class names
leave the tasks, never pairs.

Texts are lower-cased and split at white space; a text of fewer than five words is one
shingle. Two documents are linked if the Jaccard similarity of their shingle sets is at
least the threshold. A class holds all documents that links connect.

Cases: null and empty texts are equal to each other and to no other text; copies
are compared once and counted each; a null ``doc_id`` takes part, and names a
class only if the class has no other; an empty table gives no rows; columns besides
``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from servicelens.llm.components import components
from servicelens.llm.tables import id_and_text, stored

TREES, FULL_DEPTH = 24, 12
WORDS = 5
# Shingles in a block: two blocks, with what comparing them takes, fit a Python worker.
BLOCK = 1_000_000


def prefix_depth(threshold: float, recall: float, trees: int = TREES, depth: int = FULL_DEPTH) -> int:
    """The greatest length of a band at which a pair of ``threshold`` similarity shares some band with chance ``recall``."""
    while depth > 1 and 1 - (1 - threshold**depth) ** trees < recall:
        depth -= 1
    return depth


def near_duplicates(docs: DataFrame, threshold: float = 0.8, recall: float = 0.995) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id``, ``class_id`` (its class's least document),
    ``n_links`` (other documents at least as similar as the threshold, copies included) and
    ``n_copies`` (documents with the same text)."""
    signed, classed = _classes(docs, threshold, recall)
    names = classed.groupBy("class").agg(F.min("first_id").alias("class_id"))
    classed = classed.join(names, "class").select("node", "class_id", "copies", "links")
    return signed.select("doc_id", "node").join(classed, "node").select(
        "doc_id", "class_id", (F.col("links") + F.col("copies") - 1).alias("n_links"), F.col("copies").alias("n_copies")
    )


def drop_near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``docs`` with one row of each class, that of the least ``doc_id``; a null one only if the class has no other.

    Rows are told apart by their text, so repeated and null ids neither save a near copy nor cost another text its row.
    """
    _, classed = _classes(docs, threshold)
    least = F.min(F.struct(F.col("first_id").isNull().alias("unnamed"), "first_id", "node"))
    stay = classed.groupBy("class").agg(least.alias("least")).select("least.node")
    doc_id = F.col("doc_id").cast("long")
    order = F.struct(doc_id.isNull().alias("unnamed"), doc_id.alias("id"))
    rows = docs.select(_node(F.coalesce("text", F.lit(""))).alias("node"), order.alias("order"), F.struct("*").alias("row"))
    texts = rows.groupBy("node").agg(F.min_by("row", "order").alias("row"))
    return texts.join(stay, "node", "left_semi").select("row.*")


def _node(text: Column) -> Column:
    return F.unhex(F.md5(text))


def _classes(docs: DataFrame, threshold: float, recall: float = 0.995) -> tuple[DataFrame, DataFrame]:
    """The signed rows, and for each different text (``node``) its least ``doc_id``, copies, links and class."""
    rows = id_and_text(docs).select("doc_id", _node(F.col("text")).alias("node"), "text")
    depth = prefix_depth(threshold, recall)
    signed = stored(rows.mapInArrow(_signatures(depth), "doc_id long, node binary, shingles int, labels array<long>"), "signatures")
    texts = signed.groupBy("node").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies"),
        F.first("shingles").alias("shingles"), F.first("labels").alias("labels"),
    )
    prefixes = texts.where("shingles > 0").select("node", F.explode("labels").alias("label"))
    shared = prefixes.groupBy("label").agg(F.min("node").alias("hub"), F.count("*").alias("n")).where("n > 1")
    families = components(prefixes.join(shared, "label").select(F.col("node").alias("a"), F.col("hub").alias("b")))
    compared = stored(_compare(rows, families, texts.drop("labels"), threshold), "links")

    found = compared.groupBy("node").agg(F.sum("links").alias("links"), F.min("class").alias("class"))
    cut = compared.where("blocks > 1").select(F.col("node").alias("a"), F.col("class").alias("b"))
    if cut.head(1):  # classes found apart in several pairs of blocks are joined
        joined = components(cut).select("node", "component")
        found = found.join(joined, "node", "left").select("node", "links", F.coalesce("component", "class").alias("class"))
    return signed, (
        texts.select("node", "first_id", "copies")
        .join(found, "node", "left")
        .select("node", "first_id", "copies", F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("class", "node").alias("class"))
    )


def _compare(rows: DataFrame, families: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    members = families.join(texts, "node")
    blocks = members.groupBy("component").agg(F.ceil(F.sum("shingles") / BLOCK).cast("int").alias("blocks"))
    members = members.join(blocks, "component").select(
        F.col("node").alias("member"), "first_id", "component", "copies", "blocks",
        F.pmod(F.xxhash64("node", F.lit(1)), F.col("blocks")).cast("int").alias("block"),
    )
    # One row of those that hold the text is enough.
    same = (F.col("node") == F.col("member")) & F.col("doc_id").eqNullSafe(F.col("first_id"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    cells = rows.join(members, same).select("node", "text", "component", "copies", "blocks", "block", other).select(
        "component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
        "node", "text", "copies", "blocks", "block",
    )
    return cells.groupBy("component", "low", "high").applyInArrow(
        _verified(threshold), "node binary, links long, class binary, blocks int"
    )


class _WordHashes(dict):
    """A number for each word, kept while the worker lives."""

    def __missing__(self, word: str) -> int:
        if len(self) > 150_000:
            self.clear()
        self[word] = out = int.from_bytes(hashlib.blake2b(word.encode("utf-8", "replace"), digest_size=8).digest())
        return out


@lru_cache(maxsize=1)
def _word_hashes() -> _WordHashes:
    return _WordHashes()


def shingle_hashes(text: str) -> np.ndarray:
    """The distinct word five-grams of a text as sorted 64-bit hashes; of an empty text, none."""
    words = text.lower().split()
    hashes = np.fromiter(map(_word_hashes().__getitem__, words), np.uint64, len(words))
    count = max(1, len(words) - WORDS + 1) if words else 0
    out = np.zeros(count, np.uint64)
    for k in range(min(WORDS, len(words))):
        out = (out ^ hashes[k : k + count]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(31)
    return np.unique(out)


def _signatures(depth: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = np.random.default_rng(7).integers(1, 1 << 63, (TREES * depth, 1), np.uint64) | np.uint64(1)
        mix = np.random.default_rng(8).integers(1, 1 << 63, (TREES, depth), np.uint64) | np.uint64(1)
        for batch in batches:
            labels, counts = np.zeros((batch.num_rows, TREES), np.int64), np.zeros(batch.num_rows, np.int32)
            for i, text in enumerate(batch.column(2)):
                shingles = shingle_hashes(text.as_py())
                counts[i] = len(shingles)
                least = np.full(TREES * depth, np.iinfo(np.uint64).max, np.uint64)
                for low in range(0, len(shingles), 2048):
                    least = np.minimum(least, (factors * shingles[low : low + 2048]).min(axis=1))
                labels[i] = ((least.reshape(TREES, depth) >> np.uint64(20)) * mix).sum(axis=1).view(np.int64)
            offsets = np.arange(batch.num_rows + 1, dtype=np.int32) * TREES
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(counts), pa.ListArray.from_arrays(pa.array(offsets), pa.array(labels.ravel()))],
                names=["doc_id", "node", "shingles", "labels"],
            )

    return sign


def _verified(threshold: float):
    def compare(cell: pa.Table) -> pa.Table:
        nodes = cell["node"].to_pylist()
        at = list({node: i for i, node in enumerate(nodes)}.values())
        nodes, n = [nodes[i] for i in at], len(at)
        texts, copies = cell["text"], cell["copies"].to_numpy()[at]
        side = cell["block"].to_numpy()[at]
        apart = cell["low"][0].as_py() != cell["high"][0].as_py()
        sets = [shingle_hashes(texts[i].as_py()) for i in at]
        sizes = np.array([len(s) for s in sets])
        owner = np.repeat(np.arange(n), sizes)
        shingle = np.unique(np.concatenate(sets), return_inverse=True)[1]
        order = np.argsort(shingle, kind="stable")
        holders, ends = owner[order], np.cumsum(np.bincount(shingle))
        begins = ends - np.bincount(shingle)
        first = np.cumsum(sizes) - sizes
        links, group = np.zeros(n, np.int64), np.arange(n)
        for i in range(n):
            own = shingle[first[i] : first[i] + sizes[i]]
            lengths = ends[own] - begins[own]
            places = np.repeat(begins[own] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
            common = np.bincount(holders[places], minlength=n)
            alike = common >= threshold * (sizes[i] + sizes - common) - 1e-9
            alike &= common > 0
            alike[i] = False
            if apart:
                alike &= side != side[i]
            if alike.any():
                links[i] = copies[alike].sum()
                joined = np.append(group[alike], group[i])
                group[np.isin(group, joined)] = joined.min()
        return pa.table(
            {"node": pa.array(nodes, pa.binary()), "links": links, "class": pa.array([nodes[g] for g in group], pa.binary()),
             "blocks": pa.array([cell["blocks"][0].as_py()] * n, pa.int32())}
        )

    return compare
