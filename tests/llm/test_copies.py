"""Exact and near copies against brute-force versions, on rows made up for the tests."""

import itertools
import random
import re

import pytest

from servicelens.llm import exact_dedup, near_dup
from servicelens.llm.components import components

SCHEMA = "doc_id long, text string, slot string, content string, node int"  # the last three clash with names used inside


def table(spark, pairs):
    return spark.createDataFrame([(i, t, "x", "y", 1) for i, t in pairs], SCHEMA)


@pytest.mark.parametrize("many", [500, 3])
def test_exact_copies_match_brute_force(spark, monkeypatch, many):
    monkeypatch.setattr(exact_dedup, "MANY_COPIES", many)
    pairs = [(i, ["a b", "ab", " a\tb ", "c", None, "", " \n", "ab c" * 9000][i % 8]) for i in range(80)]
    pairs += [(7, "alone"), (7, "alone"), (None, "alone"), (None, "no id")]
    got = exact_dedup.find_copies(table(spark, pairs)).collect()
    groups = {}
    for i, t in pairs:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t or ""), []).append((-len(t or ""), i is None, i))
    assert len(got) == len(pairs)
    assert sum(r["kept"] for r in got) == len(groups)
    by_size = {}
    for members in groups.values():
        keep = min(members, key=lambda m: (m[0], m[1], m[2] or 0))[2]
        for _, _, i in members:
            by_size.setdefault((i, keep, len(members)), 0)
            by_size[i, keep, len(members)] += 1
    found = {}
    for r in got:
        key = r["doc_id"], r["keep_id"], r["group_size"]
        found[key] = found.get(key, 0) + 1
        assert not r["kept"] or r["doc_id"] == r["keep_id"]
    assert found == by_size
    left = exact_dedup.drop_copies(table(spark, pairs))
    assert left.columns == ["doc_id", "text", "slot", "content", "node"] and left.count() == len(groups)
    assert exact_dedup.find_copies(table(spark, [])).count() == 0


def test_components(spark):
    chain = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(5, 5), (None, 3), (200, 201)]
    got = dict(map(tuple, components(spark.createDataFrame(chain, "a long, b long")).collect()))
    want = {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 130)} | {200: 200, 201: 200}
    assert got == want


def shingles(text):
    words = text.lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("block", [near_dup.BLOCK, 900])
def test_near_copies_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(near_dup, "BLOCK", block)
    made = random.Random(3)
    words = [f"w{i}" for i in range(500)]
    texts = [" ".join(made.choices(words, k=made.choice([3, 40, 120]))) for _ in range(40)]
    for t in texts[:12]:  # near copies: some words changed
        for _ in range(4):
            own = t.split()
            for _ in range(made.choice([0, 1, 3])):
                own[made.randrange(len(own))] = "changed"
            texts.append(" ".join(own))
    texts += ["", None, " ", "one two", "One  two", texts[0]]
    pairs = list(enumerate(texts)) + [(None, "no id at all")]
    got = {r["doc_id"]: r for r in near_dup.near_duplicates(table(spark, pairs)).collect()}
    sets = {i: shingles(t or "") for i, t in pairs}
    links, group = dict.fromkeys(sets, 0), {i: i for i in sets}
    for a, b in itertools.combinations(sets, 2):
        same = (dict(pairs)[a] or "") == (dict(pairs)[b] or "")
        if same or (sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])):
            links[a] += 1
            links[b] += 1
            old, new = group[b], group[a]
            group = {k: new if g == old else g for k, g in group.items()}
    least = {}
    for i, g in group.items():
        least[g] = min(least.get(g, 10**9), 10**9 if i is None else i)
    assert len(got) == len(pairs)
    for i in sets:
        if i is not None:
            assert (got[i]["n_links"], got[i]["class_id"]) == (links[i], least[group[i]]), texts[i]
    left = {r["doc_id"] for r in near_dup.drop_near_duplicates(table(spark, pairs)).collect()}
    assert left == set(least[g] for g in group.values() if least[g] < 10**9) | {None}


def test_one_row_of_each_class_stays_whatever_its_id(spark):
    long = " ".join(f"w{i}" for i in range(100))
    near = [f"{long} end{i}" for i in range(4)]
    pairs = [(1, near[0]), (2, near[1]), (2, "an unrelated clean text"), (None, near[2]), (1, near[3]), (1, near[0]), (None, None), (None, "")]
    left = near_dup.drop_near_duplicates(table(spark, pairs))
    assert left.columns == ["doc_id", "text", "slot", "content", "node"]
    got = [(r["doc_id"], r["text"] or "") for r in left.collect()]
    assert len(got) == 3 and {(2, "an unrelated clean text"), (None, "")} < set(got)
    assert sum(i == 1 and t in near for i, t in got) == 1


def test_no_documents(spark):
    assert near_dup.near_duplicates(table(spark, [])).count() == 0


def test_prefixes_are_shortened_until_recall_is_reached():
    deep, short = near_dup.prefix_depth(0.8, 0.5), near_dup.prefix_depth(0.8, 0.999)
    assert deep > short >= 1
    assert 1 - (1 - 0.8**short) ** near_dup.TREES >= 0.999
