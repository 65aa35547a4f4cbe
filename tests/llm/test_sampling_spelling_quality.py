"""Target sampling, spelling variants and quality against plain versions. All texts and labels are made up for the tests."""

import hashlib
import math
import random
import re
import tempfile
import zlib
from collections import Counter

import numpy as np
import pytest

from servicelens.llm import byte_words, quality, queries, spelling, target_sampling

SCHEMA = "doc_id long, text string, n long, weight int, score int, word string, stats int"  # all but the first two clash with results
LABELS = "doc_id long, quality int, toxic int, score int"


def table(spark, rows):
    return spark.createDataFrame([(i, t, 1, 1, 1, "x", 1) for i, t in rows], SCHEMA)


def folder(spark, documents, benchmark=(), labels=()):
    root = tempfile.mkdtemp(prefix="corpus-")
    table(spark, documents).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame(list(benchmark), "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    spark.createDataFrame([(*r, 1) for r in labels], LABELS).write.parquet(f"{root}/labels.parquet")
    return root


def odd_texts(made):
    words = ["Tree", "tree", "forest", "forests", "foresst", "étoile", "étoiles", "naïve", "naive", "x9", "日本", "Ärger", "÷×ØÞab", "İstanbul"]
    texts = [" ".join(made.choices(words, k=made.choice([1, 19, 20, 60]))) for _ in range(60)]
    texts += [None, "", "  \n", "a" * 3000, "b" * 300 + " " + "b" * 299, "one", texts[0], texts[0], "\0tree,\ttree tree", "long words " * 9000]
    return texts


@pytest.mark.parametrize("block", [byte_words.BLOCK_BYTES, 50])
def test_target_sampling_matches_a_plain_version(spark, monkeypatch, block):
    monkeypatch.setattr(byte_words, "BLOCK_BYTES", block)
    texts = odd_texts(random.Random(1))
    target = ["forests of trees", None, "", "naïve étoile tree tree", "tree tree"]

    def buckets(text):
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        return len(words), [zlib.crc32(f.encode()) % 10_000 for f in words + [" ".join(p) for p in zip(words, words[1:])]]

    hashed = [buckets(t) for t in texts]
    s, t = (Counter(b for _, own in part for b in own) for part in (hashed, map(buckets, target)))
    s_all, t_all = s.total() + 10_000, t.total() + 10_000
    gain = [math.floor(1000 * math.log((t[b] + 1) * t_all**-1 * s_all / (s[b] + 1))) for b in range(10_000)]
    want = {}
    for i, (_, own) in enumerate(hashed):
        weight = sum(gain[b] for b in own) // len(own) if own else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        want[i] = [len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    enough = sorted((i for i, (n, _) in enumerate(hashed) if n >= 20), key=lambda i: (-want[i][2], i))
    for place, i in enumerate(enough[: len(enough) // 4], 1):
        want[i][3] = place
    root = folder(spark, enumerate(texts), enumerate(target))
    got = queries.drawn_documents(spark, root)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert {i: list(rest) for i, *rest in got.collect()} == want


def test_target_sampling_of_odd_tables(spark):
    assert target_sampling.resample(table(spark, []), table(spark, [])).count() == 0
    text = "some words to draw " * 10
    repeated = target_sampling.resample(table(spark, [(5, text)] * 8 + [(None, text)]), table(spark, []), percent=100).collect()
    assert sorted(r["rank"] for r in repeated) == list(range(1, 10))


def test_checksums_of_columns():
    import pyarrow as pa

    made = random.Random(2)
    values = [made.randbytes(n) for n in [*range(40), 7, 7, 255, 256, 257, 5000]]
    assert target_sampling.checksums(pa.array(values)).tolist() == [zlib.crc32(v) for v in values]


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(rows):
    n = Counter()
    for i, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(chr(ord(c) + 32) if c < "a" else c for c in run)
            h = zlib.crc32(f"{i}:{run}".encode())
            n[run[: h % len(run)] + run[h % len(run) + 1 :] if h % 97 == 0 else run] += 1
    n = {w: k for w, k in n.items() if len(w) >= 5 and k >= 3}
    form, found = {}, {}
    for w in n:
        others = [o for o in n if near(w, o)]
        best = min(others, key=lambda o: (-n[o], o), default=None)
        form[w] = best if best and n[best] >= 2 * n[w] else None
        found[w] = len(others)
    out = {}
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        out[w] = (form[w], root, n[w], found[w], form[w] and n[form[w]])
    return out


@pytest.mark.parametrize("path", [spelling.LONGEST_PATH, 3])
def test_spelling_variants_match_a_plain_version(spark, monkeypatch, path):
    monkeypatch.setattr(spelling, "LONGEST_PATH", path)
    made = random.Random(3)
    stems = ["".join(made.choices("abé", k=made.choice([4, 5, 6, 7]))) for _ in range(60)]
    rows = [(i, " ".join(made.choices(stems, weights=range(1, 61), k=80))) for i in range(40)]
    rows += [(100 + i, t) for i, t in enumerate(odd_texts(made))]
    rows += [(200, f"{'q' * 400} {'q' * 401} {'q' * 200}z{'q' * 199} " * 4), (201, "q" * 400)]
    rows.append((202, "bridgea " * 4 + "bridgeb " * 9 + "bridleb " * 20))  # each the next one's variant
    got = queries.word_variants(spark, folder(spark, rows))
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    want = plain_variants(rows)
    assert {w: tuple(rest) for w, *rest in got.collect()} == want
    assert any(root != form for form, root, *_ in want.values() if form)


def test_spelling_of_odd_tables(spark):
    assert spelling.spelling_variants(table(spark, [])).count() == 0
    rows = [(None, "gardens garden"), (1, None), (1, "garden")] * 4
    assert {r["word"]: r["n_near"] for r in spelling.spelling_variants(table(spark, rows)).collect()} == {"garden": 1, "gardens": 1}


def test_quality_of_held_out_texts(spark):
    made = random.Random(4)
    words = "water green little running never house morning letter garden bridge".split()
    rows, labels = [], []
    for i in range(600):
        own = made.choices(words, k=made.choice([20, 80, 200]))
        if i % 4 == 0:
            own = [w.upper() + "!!" for w in own] if i % 8 else [w for w in own for _ in range(9)]
        rows.append((i, " ".join(own)))
        labels.append((i, int(i % 4 > 0), 0))
    rows += [(1000, None), (1001, ""), (1002, rows[1][1]), (1002, rows[1][1]), (None, rows[1][1]), (1003, "word " * 100_000)]
    labels += [(1002, None, 0), (None, 0, 0), (3, 1, 0)]
    got = queries.document_quality(spark, folder(spark, rows, labels=labels)).collect()
    assert len(got) == len(rows) and all(0 <= r["score"] <= 1 for r in got)
    held = [r for r in got if r["held_out"] and r["doc_id"] < 600]
    assert {r["doc_id"] for r in held} == {i for i in range(600) if zlib.crc32(str(i).encode()) % 5 == 0}
    assert sum(r["predicted"] == (r["doc_id"] % 4 > 0) for r in held) >= 0.97 * len(held)
    scores = {r["doc_id"]: r["score"] for r in got}
    assert scores[1000] == scores[1001] and scores[1002] == scores[None] == scores[1]


def test_quality_without_labels_of_both_kinds(spark):
    docs = quality.statistics(table(spark, [(1, "some text"), (2, None)]))
    for labels, score in ([(1, 1, 0, 1)], 1.0), ([], 0.5):
        model = quality.fit(docs, spark.createDataFrame(labels, LABELS))
        assert [r["score"] for r in quality.predict(docs, model).collect()] == [score, score]
    none = quality.statistics(table(spark, []))
    assert quality.predict(none, quality.fit(none, spark.createDataFrame([], LABELS))).count() == 0


def test_isotonic_curve_never_falls():
    values, levels = quality.isotonic(np.array([0.0, 1.0, 2.0, 3.0]), np.array([1, 1, 2, 1]), np.array([0, 1, 0, 1]))
    assert levels.tolist() == [0, 1 / 3, 1] and values.tolist() == [0, 5 / 3, 3]
