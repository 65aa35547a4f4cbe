"""Secrets in texts, told apart by who else has them.

Patterns find assigned passwords and keys, access-key ids and long hexadecimal strings. A
further pattern finds other opaque strings, which may be anything. Hashes of all of these are
counted over the corpus by distinct repositories and owners: what many owners hold is a copied
example, what one or two hold looks live. Opaque strings count as secrets only if they look
live; the spans of the first three patterns always stay.

Positions count code points, the end exclusive. Cases: a null or empty text has no spans;
a null repository or owner counts as one unknown one; repeated rows give equal results
and count once; a null ``doc_id`` stays null; an empty table gives no rows.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from servicelens.llm.tables import overlap_test, stored

KINDS = ("assign", "access", "hex", "opaque")
# A string that more owners than this hold is an example that people copy.
FEW_OWNERS = 2

_ASSIGN = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
_OPAQUE = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}(?![A-Za-z0-9+/_-])")
_MIXED = tuple(map(re.compile, ("[A-Z]", "[a-z]", "[0-9].*[0-9].*[0-9]")))


def candidates(text: str) -> list[tuple[int, int, int, str]]:
    """(place in ``KINDS``, start, end, secret) by start, then kind."""
    out = []
    lower = text.lower()
    if any(k in lower for k in ("passw", "secret", "token", "api")):
        out += [(0, *m.span(), m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        out += [(1, *m.span(), m[0]) for m in _ACCESS.finditer(text)]
    out += [(2, *m.span(), m[0]) for m in _HEX.finditer(text)]
    known = overlap_test((a, b) for _, a, b, _ in out)
    for m in _OPAQUE.finditer(text):
        if all(p.search(m[0]) for p in _MIXED) and not known(*m.span()):
            out.append((3, *m.span(), m[0]))
    return sorted(out, key=lambda c: (c[1], c[0]))


def find(docs: DataFrame, repository: Column, owner: Column) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id`` and ``spans``, an array by start of ``kind``, ``start``,
    ``end``, ``repositories`` and ``owners`` that hold the secret, and ``live``."""
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), repository.cast("string").alias("repository"),
        owner.cast("string").alias("owner"), F.coalesce("text", F.lit("")).alias("text"),
    )
    found = stored(
        texts.mapInArrow(_scan, "doc_id long, repository string, owner string, found array<struct<kind:int,start:int,end:int,mark:binary>>")
        .withColumn("row", F.monotonically_increasing_id()),
        "secret-candidates",
    )
    each = found.select("row", F.coalesce("repository", F.lit("")).alias("repository"), F.coalesce("owner", F.lit("")).alias("owner"), F.explode("found").alias("c"))
    usage = each.groupBy(F.col("c.mark").alias("mark")).agg(
        F.countDistinct("repository").alias("repositories"), F.countDistinct("owner").alias("owners")
    )
    # Stored, so that both sides of the join are shuffled anew and Spark can split a widely copied secret.
    usage = stored(usage, "secret-usage")
    live = F.col("owners") <= FEW_OWNERS
    span = F.struct(
        F.col("c.start").alias("start"), F.col("c.kind").alias("place"), F.element_at(F.array(*map(F.lit, KINDS)), F.col("c.kind") + 1).alias("kind"),
        F.col("c.end").alias("end"), "repositories", "owners", live.alias("live"),
    )
    kept = each.join(usage, F.col("c.mark") == F.col("mark")).where((F.col("c.kind") < 3) | live)
    spans = kept.groupBy("row").agg(F.array_sort(F.collect_list(span)).alias("spans"))
    return found.select("row", "doc_id").join(spans, "row", "left").select(
        "doc_id", F.coalesce("spans", F.array().cast(spans.schema["spans"].dataType)).alias("spans")
    )


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("mark", pa.binary())]))
    for batch in batches:
        found = [
            [{"kind": k, "start": a, "end": b, "mark": hashlib.sha256(secret.encode()).digest()[:16]} for k, a, b, secret in candidates(t.as_py())]
            for t in batch.column(3)
        ]
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(found, kind)], names=["doc_id", "repository", "owner", "found"])
