"""Language, toxicity, personal data, secrets and fingerprints. All texts, labels and credentials are made up for the tests."""

import random
import time

from pyspark.sql import functions as F

from servicelens.llm import credentials, fingerprints, language, pii, toxicity
from servicelens.llm.tables import overlap_test

WORDS = {"en": "the and house water green little running never".split(), "de": "der und haus wasser grün klein laufen niemals".split()}
SCHEMA = "doc_id long, text string, lang string, source string, spans int, score int"  # the last two clash with results


def table(spark, rows):
    return spark.createDataFrame([(i, t, lang, source, 1, 1) for i, t, lang, source in rows], SCHEMA)


def sample(made, lang, n=30):
    return " ".join(made.choices(WORDS[lang], k=n))


def test_language_of_held_out_and_odd_texts(spark):
    made = random.Random(1)
    model = language.fit(table(spark, [(i, sample(made, k), k, None) for i, k in enumerate(["en", "de"] * 20)] + [(99, None, None, None)]))
    odd = [(1, None, None, None), (2, "", None, None), (3, "123 !?", None, None), (None, "the house", None, None), (5, "wasserhaus", None, None), (6, "the " * 50_000, None, None)]
    got = language.predict(table(spark, [*odd, *((100 + i, sample(made, k), None, None) for i, k in enumerate(["en", "de"] * 5))]), model).collect()
    found = {r["doc_id"]: r["lang_pred"] for r in got}
    assert [found[i] for i in (1, 2, 3, None, 5, 6)] == ["und", "und", "und", "en", "de", "en"]
    assert [found[100 + i] for i in range(10)] == ["en", "de"] * 5
    assert all(0 <= r["score"] <= 1 for r in got)
    assert language.predict(table(spark, []), language.fit(table(spark, []))).count() == 0


def test_toxicity_on_held_out_texts(spark):
    made = random.Random(2)
    rows, labels = [], []
    for i in range(240):
        text = sample(made, "en", 60).split()
        if i % 3 == 0:
            for _ in range(3):
                text[made.randrange(60)] = made.choice(["blockhead", "nitwitted", "scoundrel"])
        rows.append((i, " ".join(text), None, None))
        labels.append((i, int(i % 3 == 0)))
    labelled = spark.createDataFrame([x for x in labels if x[0] < 160] + [(None, 1), (3, None)], "doc_id long, toxic int")
    model = toxicity.fit(table(spark, rows), labelled)
    docs = table(spark, rows[160:] + [(None, None, None, None), (900, "", None, None)])
    scores = {r["doc_id"]: r["score"] for r in toxicity.score(docs, model).collect()}
    assert all((scores[i] >= 0.7) == (i % 3 == 0) for i in range(160, 240))
    assert scores[None] == scores[900] < 0.7
    left = toxicity.drop_toxic(docs, model)
    assert left.columns == docs.columns and left.count() == sum(s < 0.7 for s in scores.values())


def test_patterns_of_personal_data():
    text = "é a.b@mail.example.com, 10.0.0.1 999.1.1.1, 4111 1111 1111 1111, 4111111111111112, +1 (743) 555-3824. @x a@b"
    found = [(pii.KINDS[k], text[a:b]) for k, a, b in pii.pattern_spans(text)]
    assert found == [
        ("email", "a.b@mail.example.com"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (743) 555-3824"),
    ]
    assert pii.pattern_spans("a" * 200_000 + "1" * 200_000) == []


def test_personal_data_is_masked_and_clean_texts_stay(spark):
    rows = [(i, f"call +1 (743) 555-{1000 + i} or write u{i}@mail.example.com now", None, None) for i in range(60)]
    rows += [(100, "nothing here", None, None), (101, None, None, None), (102, "", None, None), (None, "x 10.1.2.3", None, None)]
    docs = table(spark, rows)
    field = pii.fit(docs)
    left = {r["doc_id"]: r["text"] for r in pii.mask(docs, field).collect()}
    assert left[5] == "call [PHONE] or write [EMAIL] now"
    assert (left[100], left[101], left[102], left[None]) == ("nothing here", None, "", "x [IP]")
    assert pii.find(docs, field).count() == len(rows)
    assert pii.mask(table(spark, []), pii.fit(table(spark, []))).count() == 0


def test_secrets_by_owner(spark):
    example, own, loose = "AKIAEXAMPLE1234567", "0123456789abcdef" * 2, "Zk3v9Qp7Xw2Lr8Tn5Ys1"
    rows = [(i, f"key {example} {loose if i == 0 else ''}", None, f"owner{i}") for i in range(6)]
    rows += [(10, f'Token = "{own}"', None, "me"), (11, None, None, None), (None, "password: short", None, None)]
    got = {r["doc_id"]: r["spans"] for r in credentials.find(table(spark, rows), F.col("doc_id"), F.col("source")).collect()}
    assert [(s["kind"], s["live"]) for s in got[0]] == [("access", False), ("opaque", True)]
    assert got[3][0]["owners"] == 6
    assert [(s["kind"], s["live"]) for s in got[10]] == [("assign", True), ("hex", True)]
    assert got[11] == [] and got[None] == [] and len(got) == len(rows)


def test_fingerprints_and_next_documents(spark):
    made = random.Random(4)
    words = [f"term{i}" for i in range(400)]
    rows = [(3 * i, " ".join(made.choices(words, k=20)), None, None) for i in range(120)] + [(1, None, None, None), (2, "", None, None), (4, "!!", None, None)]
    rows.append((5, rows[0][1], None, None))
    docs = table(spark, rows)
    hashed = fingerprints.fingerprints(docs, fingerprints.lexicon(docs))
    got = fingerprints.with_next(hashed, ["doc_id", "text"], 7).collect()
    order = sorted(i for i, *_ in rows)
    assert {r["doc_id"]: r["next"]["doc_id"] for r in got} == dict(zip(order, order[1:] + order[:1]))
    found = {r["doc_id"]: r["hashes"] for r in got}
    assert found[0] == found[5] and found[1] == found[2] and found[0] != found[3]
    near = spark.createDataFrame([(found[0], found[5], found[3])], "a array<long>, b array<long>, c array<long>")
    same, other = near.select(fingerprints.likeness(F.col("a"), F.col("b")), fingerprints.likeness(F.col("a"), F.col("c"))).first()
    assert same == 1 and other < 0.5
    none = table(spark, [])
    assert fingerprints.fingerprints(none, fingerprints.lexicon(none)).count() == 0


def test_copies_do_not_change_the_lexicon(spark):
    made = random.Random(5)
    words = [f"term{i}" for i in range(400)]
    rows = [(i, " ".join(made.choices(words, k=20)), None, None) for i in range(120)]
    copies = [(1000 + i, rows[0][1], None, None) for i in range(60)]
    alone, copied = (fingerprints.lexicon(table(spark, r)).first()["lexicon"] for r in (rows, rows + copies))
    assert alone == copied and alone


def test_edited_copies_of_texts_outside_the_band_stay_alike(spark):
    made = random.Random(6)
    words, rare = [f"term{i}" for i in range(800)], [f"seldom{i}" for i in range(3000)]
    rows = [(i, " ".join(made.choices(words, k=40)), None, None) for i in range(600)]
    rows += [(1000 + i, " ".join(made.sample(rare, 300)), None, None) for i in range(20)]
    edited = [(i + 1000, f"{t.rsplit(' ', 30)[0]} {rows[i - 1000][1][:80]}", None, None) for i, t, *_ in rows[600:]]
    known = fingerprints.lexicon(table(spark, rows))
    found = {r["doc_id"]: r["hashes"] for r in fingerprints.fingerprints(table(spark, rows[600:] + edited), known).collect()}
    pairs = spark.createDataFrame([(found[1000 + i], found[2000 + i]) for i in range(20)], "a array<long>, b array<long>")
    assert pairs.agg(F.avg(fingerprints.likeness(F.col("a"), F.col("b")))).first()[0] > 0.1


def test_overlaps_match_a_plain_search():
    made = random.Random(7)
    for _ in range(300):
        spans = [(a, a + made.randrange(1, 9)) for a in made.choices(range(60), k=made.choice([0, 1, 8]))]
        test = overlap_test(spans)
        for start in range(0, 70, 3):
            end = start + made.randrange(1, 9)
            assert test(start, end) == any(a < end and start < b for a, b in spans)


def test_texts_with_very_many_candidates_take_little_time():
    made = random.Random(8)
    opaque = " ".join(f"Zk3v9Qp7{''.join(made.choices('abcXYZ0189', k=14))}" for _ in range(20_000))
    phones = " ".join(f"+1 743 555 {i:05}" for i in range(8_000))
    field = pii.train([phones[:2000]])
    started = time.process_time()
    assert len(credentials.candidates(opaque)) > 19_000
    assert sum(s[3] for s in field.spans([phones])[0]) == 8_000
    assert time.process_time() - started < 10
