"""The stages of the document pipeline and the queries over a folder of tables. All texts are made up for the tests."""

import os
import random
import tempfile
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from servicelens.llm import queries, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module", autouse=True)
def vocabularies():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")


def folder(spark, texts, toxic=()):
    root = tempfile.mkdtemp(prefix="corpus-")
    rows = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame(list(toxic), "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return root


def test_each_stage_drops_or_changes_what_it_should(spark):
    made = random.Random(1)
    words = [f"{a}{b}" for a in ("tre", "hou", "wat", "sto", "lig") for b in ("ing", "est", "and", "ers", "ous", "ine")]
    texts = [" ".join(made.choices(words, k=60)) for _ in range(300)]
    for i in range(0, 300, 3):
        texts[i] = " ".join(w if j % 20 else made.choice(["blockhead", "nitwitted", "scoundrel"]) for j, w in enumerate(texts[i].split(), 7))
    texts += [texts[1], texts[1] + " ", texts[2] + " end", texts[4] + " call +1 (743) 555-3824", None, "", "  "]
    root = folder(spark, texts, [(i, 1, int(i % 3 == 0)) for i in range(300)])
    docs, left = spark.read.parquet(f"{root}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stage(spark, docs, root)
        if name != "packing":
            assert docs.columns == before.columns
            left[name] = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert set(range(307)) - set(left["toxicity"]) == set(range(0, 300, 3))
    assert set(left["toxicity"]) - set(left["exact_copies"]) == {1, 300, 304, 305}  # the longest of each group stays
    near = set(left["exact_copies"]) - set(left["near_copies"])
    assert len(near & {2, 302}) == 1 and len(near & {4, 303}) == 1 and len(near) == 2
    assert all("555-3824" not in (t or "") for t in left["personal_data"].values())
    tokens = {r["doc_id"]: r["n"] for r in docs.groupBy("doc_id").agg(F.sum("length").alias("n")).collect()}
    assert tokens.keys() == left["personal_data"].keys() and all(tokens.values())


def test_cleaning_report_accounts_for_every_document(spark):
    long = " ".join(f"w{i}" for i in range(60))
    texts = [long, long, f"{long} end", "call +1 (743) 555-3824 now", "one clean text", None]  # made up for the test
    root = folder(spark, texts)
    docs = spark.read.parquet(f"{root}/documents.parquet").withColumn("source", F.when(F.col("doc_id") < 3, "a"))
    folder_of_two = tempfile.mkdtemp(prefix="corpus-")
    docs.write.parquet(f"{folder_of_two}/documents.parquet")
    spark.read.parquet(f"{root}/labels.parquet").write.parquet(f"{folder_of_two}/labels.parquet")
    got = {(r["stage"], r["source"]): tuple(r)[3:] for r in corpus_pipeline.cleaning_report(spark, folder_of_two).collect()}
    assert got == {  # documents, dropped, changed, kept
        ("toxicity", "a"): (3, 0, 0, 3), ("toxicity", None): (3, 0, 0, 3),
        ("exact_copies", "a"): (3, 1, 0, 2), ("exact_copies", None): (3, 0, 0, 3),
        ("near_copies", "a"): (2, 1, 0, 1), ("near_copies", None): (3, 0, 0, 3),
        ("personal_data", "a"): (1, 0, 0, 1), ("personal_data", None): (3, 0, 1, 3),
    }


@pytest.mark.parametrize("labels", [[], [(0, 1, 0)]])
def test_empty_tables_and_missing_labels(spark, labels):
    for texts in ([], ["one text", None]):
        root = folder(spark, texts, labels)
        assert corpus_pipeline.run(spark, root).groupBy("doc_id").count().count() == len(texts)
        for query in (queries.toxic_documents, queries.language_of_documents, queries.encoded_documents, queries.leaked_secrets, queries.personal_data, queries.content_copies, queries.document_quality):
            assert query(spark, root).count() == len(texts)


def test_toxicity_query_learns_only_from_its_share_of_labels(spark):
    texts = ["plain words here"] * 40 + ["such a blockhead"] * 40
    labels = [(i, 1, int(i >= 40)) for i in range(80)]
    held = {i for i in range(80) if zlib.crc32(str(i).encode()) % 3 == 1}
    got = queries.toxic_documents(spark, folder(spark, texts, labels)).collect()
    assert {r["doc_id"] for r in got if r["held_out"]} == held
    wrong = [(i, q, 1 - t if i in held else t) for i, q, t in labels]
    again = queries.toxic_documents(spark, folder(spark, texts, wrong)).collect()
    assert {r["doc_id"]: r["score"] for r in got} == {r["doc_id"]: r["score"] for r in again}
    assert toxicity.ToxicityModel("", "").score("anything") == 0
