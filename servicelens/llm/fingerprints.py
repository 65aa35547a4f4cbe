"""I-Match fingerprints: hashes of the terms of middling rarity that a text has.

Terms are lower-case runs of letters and digits. The lexicon holds those found in a share of
the different texts between ``RARE`` and ``COMMON``, a band of inverse document frequency; copies of
a text count once. It has at most (distinct terms of a mean text) / ``RARE`` terms, however many
documents there are. One in ``OTHERS`` of all terms outside the band, chosen by hash, counts as part
of the lexicon too: texts in a rare language, or of a family so large that its words are common, keep
terms of their own, and so do their edited copies. A text's distinct terms from the lexicon are sorted
and hashed whole, then once for each of several random subsets of the lexicon. An edit changes only
the hashes whose subset holds a changed term, so the share of equal hashes measures likeness.

Cases: a null text counts as empty; a text with no term of the lexicon is represented by all
its terms, one with no term at all by itself; equal texts always have equal fingerprints;
repeated rows and a null ``doc_id`` are kept; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from servicelens.llm.tables import id_and_text

RARE, COMMON = 0.01, 0.1
OTHERS = 16
# Each subset holds one in so many terms of the lexicon: small texts are told apart by large subsets, long ones by small.
SUBSETS = [4] * 4 + [16] * 8 + [64] * 8 + [256] * 4


def terms(text: Column) -> Column:
    """The distinct terms of a text, as hashes."""
    words = F.array_distinct(F.split(F.lower(text), r"[^\p{L}\p{N}]+"))
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def lexicon(docs: DataFrame) -> DataFrame:
    """One row: ``lexicon``, the sorted hashes of all terms in the band."""
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text")).groupBy(F.xxhash64("text")).agg(F.first("text").alias("text"))
    counts = texts.select(F.explode(terms(F.col("text"))).alias("term")).groupBy("term").agg(F.count("*").alias("n"))
    number = texts.agg(F.count("*").alias("texts"))
    band = (F.col("n") >= RARE * F.col("texts")) & (F.col("n") <= COMMON * F.col("texts"))
    listed = counts.join(F.broadcast(number), F.lit(True)).where(band)
    return listed.agg(F.array_sort(F.collect_list("term")).alias("lexicon"))


def _fingerprint(text: Column, known: Column) -> Column:
    """The hashes of a text: of all its lexicon terms, then of those in each subset (0 where it has none)."""
    def of_terms(own: Column) -> Column:
        others = F.filter(own, lambda t: F.pmod(F.xxhash64(t, F.lit(-1)), F.lit(OTHERS)) == 0)
        return _once(F.array_union(F.array_intersect(own, known), others), lambda kept: F.array_sort(
            F.when(F.size(kept) > 0, kept).when(F.size(own) > 0, own).otherwise(F.array(F.xxhash64(text)))
        ))

    return _once(_once(terms(text), of_terms), _hashes)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed a single time, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _hashes(kept: Column) -> Column:
    subsets = F.array(*[F.struct(F.lit(i).alias("seed"), F.lit(n).cast("long").alias("one_in")) for i, n in enumerate(SUBSETS)])

    def of_subset(s: Column) -> Column:
        part = F.filter(kept, lambda t: F.pmod(F.xxhash64(t, s["seed"]), s["one_in"]) == 0)
        return F.when(F.size(part) > 0, F.xxhash64(part)).otherwise(F.lit(0).cast("long"))

    return F.concat(F.array(F.xxhash64(kept)), F.transform(subsets, of_subset))


def likeness(a: Column, b: Column) -> Column:
    """Of the subsets in which either text has terms, the share whose hashes are equal."""
    pairs = F.filter(F.arrays_zip(a.alias("a"), b.alias("b")), lambda p: (p["a"] != 0) | (p["b"] != 0))
    return F.size(F.filter(pairs, lambda p: p["a"] == p["b"])) / F.size(pairs)


def as_text(hashes: Column) -> Column:
    return F.array_join(F.transform(hashes, lambda h: F.lower(F.hex(h))), "-")


def add_hashes(rows: DataFrame, known: DataFrame, text: str, name: str) -> DataFrame:
    """``rows`` with the fingerprint of their column ``text`` as ``name``; ``known`` is a ``lexicon``."""
    listed = rows.select("*", known.scalar().alias("lexicon"))
    return listed.withColumn(name, _fingerprint(F.col(text), F.col("lexicon"))).drop("lexicon")


def fingerprints(docs: DataFrame, known: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``hashes`` of each row; ``known`` is a ``lexicon``."""
    return add_hashes(id_and_text(docs), known, "text", "hashes")


def with_next(rows: DataFrame, columns: list[str], blocks: int) -> DataFrame:
    """Adds ``next``, a struct of ``columns`` of the row with the next greater ``doc_id``; after the last comes the first.

    The ids are cut at sampled splitters into ``blocks`` ranges, each sorted by itself. The
    first row of a range is also handed to the range before, so that no row lacks its next one.
    """
    ids = rows.select("doc_id")
    shares = F.array(*[F.lit(i / blocks) for i in range(1, blocks)]) if blocks > 1 else F.array(F.lit(0.5))
    cuts = ids.agg(F.percentile_approx("doc_id", shares, F.lit(10_000)).alias("cuts")).scalar()
    none = F.array().cast("array<long>")

    def dealt(to: DataFrame) -> DataFrame:
        block = F.size(F.filter(F.coalesce("cuts", none), lambda c: c <= F.col("doc_id")))
        return to.select("*", cuts.alias("cuts")).withColumn("block", block).drop("cuts")

    firsts = dealt(ids).groupBy("block").agg(F.min("doc_id").alias("first_id"))
    order = Window.orderBy("block")  # over one row for each range
    before = F.coalesce(F.lag("block").over(order), F.max("block").over(Window.partitionBy()))
    handed = firsts.select(F.col("first_id"), before.alias("before"), (F.row_number().over(order) == 1).alias("around"))
    copies = F.array(F.struct(F.col("block"), F.lit(0).alias("guest")))
    guest = F.array(F.struct(F.col("before").alias("block"), F.lit(1).alias("guest")))
    parts = (
        dealt(rows)
        .join(F.broadcast(handed), F.col("doc_id") == F.col("first_id"), "left")
        .withColumn("at", F.explode(F.when(F.col("before").isNull(), copies).otherwise(F.concat(copies, guest))))
    )
    following = F.lead(F.struct(*columns)).over(Window.partitionBy("at.block").orderBy("at.guest", "doc_id"))
    return parts.select(*rows.columns, "at", following.alias("next")).where("at.guest = 0").drop("at")
