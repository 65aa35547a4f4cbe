"""Token ids, packing and the training order: exact round trips on texts made up for the tests."""

import os
import random
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from servicelens.llm import bpe, packing, tokens, training_order
from servicelens.llm.tokens import rank_encoder, tokenizer_file, word_encoder

TEXTS = [
    "", " ", "a  b", "ΑΣ ΣΑΣ İx", "x<|endoftext|>y <|ENDOFTEXT|>", "it's I'LL don't", "áb ́c", "\t tab\r\nx  y\x1cz",
    "日本語 テスト 12 345 ½", "\n\nx\n y", "😀😀 👍🏽", " lead", "x\n", "\nx", "a" * 5000, " " * 5000, "the cat " * 3000, "\x00\x01",
]
SCHEMA = "doc_id long, text string, ids string, length int"  # the last two clash with names used inside


def rows(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module", autouse=True)
def vocabularies():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_memo_gives_the_tokenizers_ids(name):
    spec = tokenizer_file(name)
    plain, encoder = Tokenizer.from_str(spec), word_encoder(spec)
    for text in TEXTS + [" ".join(TEXTS)]:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids
    assert encoder.encode_all(TEXTS * 3) == [encoder.encode(t) for t in TEXTS * 3]


def test_backtracking_gives_the_merges_tokens_and_decodes_them(spark):
    spec = tokenizer_file("byte_bpe_50k.json")
    plain = Tokenizer.from_str(spec)
    docs = rows(spark, [*TEXTS, None, "the cat"])
    got = {r["doc_id"]: r for r in bpe.decode(bpe.encode(docs, spec), spec).collect()}
    assert len(got) == len(TEXTS) + 2
    for i, text in enumerate([*TEXTS, "", "the cat"]):
        assert np.frombuffer(got[i]["ids"], "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids
        assert got[i]["text"] == text


def test_binary_lengths():
    assert packing.binary_lengths(0, 8) == []
    assert packing.binary_lengths(21, 8) == [8, 8, 4, 1]
    assert packing.binary_lengths(16, 8) == [8, 8]


def test_packing_covers_every_token_once(spark):
    spec = tokenizer_file("word_bpe_49k.json")
    out = packing.pack(rows(spark, [*TEXTS, None, TEXTS[16]]), spec, end_id=2, longest=1024).collect()
    assert len({r["sequence_id"] for r in out}) == len(out)
    plain = Tokenizer.from_str(spec)
    for i, text in enumerate([*TEXTS, "", TEXTS[16]]):
        own = sorted((r for r in out if r["doc_id"] == i), key=lambda r: r["start"])
        ids = [t for r in own for t in np.frombuffer(r["ids"], "<u4").tolist()]
        assert ids == plain.encode(text, add_special_tokens=False).ids + [2]
        assert all(r["length"] & (r["length"] - 1) == 0 and r["length"] <= 1024 and r["offset"] == 0 for r in own)
        assert {r["doc_tokens"] for r in own} == {len(ids)}
    assert packing.pack(rows(spark, []), spec, end_id=2).count() == 0
    with pytest.raises(ValueError):
        packing.pack(rows(spark, []), spec, end_id=2, longest=1000)


@pytest.mark.parametrize("size", [1, 2, 3, 17, 1000, 4097])
def test_slots_are_a_keyed_permutation(size):
    slots = training_order.permuted(np.arange(size), size, 5)
    assert sorted(slots.tolist()) == list(range(size))
    if size > 100:
        assert slots.tolist() != training_order.permuted(np.arange(size), size, 6).tolist()


def test_shards_hold_every_document_and_resume_anywhere(spark):
    ranks, length, per_shard = tokenizer_file("byte_bpe_50k.tiktoken"), 64, 16
    texts = [*TEXTS, None, *[f"text number {i} " * 9 for i in range(200)]]
    root = tempfile.mkdtemp(prefix="order-")
    rows(spark, texts).repartition(3).write.parquet(f"{root}/docs")
    index = training_order.write_in_training_order(
        spark.read.parquet(f"{root}/docs"), f"{root}/shards", ranks, 50256, length, per_shard
    ).collect()
    read = training_order.read_in_training_order
    sequences = {r["slot"]: r["ids"] for r in read(spark, f"{root}/shards", length, per_shard).collect()}
    assert sorted(sequences) == list(range(len(sequences)))
    for i, text in enumerate(texts):
        parts = sorted((r for r in index if r["doc_id"] == i), key=lambda r: r["start"])
        ids = [t for r in parts for t in sequences[r["slot"]][r["offset"] : r["offset"] + r["length"]]]
        assert ids == [*rank_encoder(ranks).encode_ordinary(text or ""), 50256]
        assert all(r["shard"] == r["slot"] // per_shard and r["byte"] == r["slot"] % per_shard * 130 for r in parts)
    later = read(spark, f"{root}/shards", length, per_shard, first=37)
    assert later.agg(F.min("slot"), F.count("*")).first() == (37, len(sequences) - 37)
    empty = training_order.write_in_training_order(rows(spark, []), f"{root}/none", ranks, 50256)
    assert empty.count() == 0


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_random_white_space_gives_the_tokenizers_ids(name):
    spec = tokenizer_file(name)
    plain, made = Tokenizer.from_str(spec), random.Random(5)
    encoders = [word_encoder(spec).encode, lambda t: word_encoder(spec).encode_all([t])[0]]
    if name == "byte_bpe_50k.json":
        encoders.append(bpe.codec(spec).encode)
    letters = [*"aabx1é,.'", "Σ", *" " * 4, *"\n\n\t\r\v\f\x1c\x85\xa0\u2028\u3000\u200b"]
    for _ in range(20_000):
        text = "".join(made.choices(letters, k=made.choice([3, 6, 12])))
        want = plain.encode(text, add_special_tokens=False).ids
        for encode in encoders:
            assert np.frombuffer(encode(text), "<u4").tolist() == want, text


def test_words_stay_right_when_the_memo_turns_over(monkeypatch):
    monkeypatch.setattr(tokens, "MEMO_WORDS", 3)
    spec = tokenizer_file("word_bpe_49k.json")
    plain, encoder, made = Tokenizer.from_str(spec), tokens.WordEncoder(spec), random.Random(6)
    for _ in range(300):
        text = " ".join(made.choices(["cat", "cat.", "cat,", "dog", "dog.", "x1.", ".", "..", "a.b.", "tree,"], k=5))
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_checksums_in_place_of_ids(spark):
    spec = tokenizer_file("word_bpe_49k.json")
    docs = rows(spark, [*TEXTS, None]).union(rows(spark, ["the cat"]).withColumn("doc_id", F.lit(None).cast("long")))
    where = ["doc_id", "start", "length", "doc_tokens"]
    full = packing.pack(docs, spec, end_id=2).select(*where, F.crc32("ids"))
    assert sorted(map(str, full.collect())) == sorted(str(r).replace("ids_crc32", "crc32(ids)") for r in packing.pack(docs, spec, end_id=2, with_ids=False).select(*where, "ids_crc32").collect())
