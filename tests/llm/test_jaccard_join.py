"""The similarity join against a comparison of all pairs."""

from __future__ import annotations

import random
import re
import tracemalloc

import numpy as np
import pytest

from marketlens.llm import jaccard_join
from marketlens.llm.jaccard_join import Parts, jaccard_components
from marketlens.llm.signature_tree import SignatureTree


def brute_force(rows, words, numerator, denominator):
    sets = {}
    for key, text in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[key] = {tuple(found[i:i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()
    root = {k: k for k in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            x, y = sets[a], sets[b]
            if a < b and x and y and denominator * len(x & y) >= numerator * len(x | y):
                old, new = sorted((root[a], root[b]), reverse=True)
                root = {k: new if v == old else v for k, v in root.items()}
    return {(k, len(sets[k]), root[k]) for k in sets}


def made_up_rows():
    draw = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)] + ["Ünï", "A"]
    rows, key = [], 0
    for size in (1, 2, 3, 5, 9, 10, 11, 12, 20, 40, 90, 300):
        for _ in range(3):
            base = draw.choices(vocabulary, k=size)
            for edits in (0, 0, 1, 1, 2, 3, 6, 9):
                text = list(base)
                for _ in range(edits):
                    text[draw.randrange(len(text))] = draw.choice(vocabulary)
                if edits == 3:
                    text = text[:-1]
                rows.append((key, draw.choice([" ", "\t", "\n "]).join(text)))
                key += 1
    return rows + [(key, None), (key + 1, ""), (key + 2, " \n"), (key + 3, "w1"), (key + 4, "W1")]


@pytest.mark.parametrize("words, numerator", [(3, 90), (5, 80)])
def test_components_match_all_pairs(spark, words, numerator):
    rows = made_up_rows()
    docs = spark.createDataFrame([(k, t, 1) for k, t in rows], "doc_id long, text string, set_id int")
    found = {tuple(r) for r in jaccard_components(docs, words=words, numerator=numerator).collect()}
    assert found == brute_force(rows, words, numerator, 100)


def test_large_neighbourhood_is_cut_into_blocks(spark, monkeypatch):
    monkeypatch.setattr("marketlens.llm.jaccard_join.TREE_SHINGLES", 500)
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {tuple(r) for r in jaccard_components(docs, words=3, numerator=90).collect()}
    assert found == brute_force(rows, 3, 90, 100)


def test_blocks_are_compared_in_rounds(spark, monkeypatch):
    """No round sends all the trees, and none is left out."""
    sent, run = [], jaccard_join._tree_links
    monkeypatch.setattr(jaccard_join, "TREE_SHINGLES", 1000)

    def seen(docs, id_column, text_column, members, *limits):
        sent.append(sum(r["size"] * len(r["trees"]) for r in members.collect()))
        return run(docs, id_column, text_column, members, *limits)

    monkeypatch.setattr(jaccard_join, "_tree_links", seen)
    rows = [r for r in made_up_rows() if r[1] and len(r[1].split()) > 80]
    found = {tuple(r) for r in jaccard_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == brute_force(rows, 5, 80, 100)
    assert len(sent) > 2 and max(sent) < sum(sent) / 2


def test_sets_with_different_common_passages_share_no_part():
    """Where nothing but common shingles is left in a part, they still tell it apart from others."""
    draw = np.random.default_rng(6)
    one, two = (np.sort(draw.integers(0, 2**63, 200, dtype=np.uint64) * np.uint64(2)) for _ in range(2))
    parts = Parts(80, 100, np.sort(np.concatenate([one, two])))
    assert not len(np.intersect1d(parts.keys(one), parts.keys(two)))
    assert len(np.intersect1d(parts.keys(one), parts.keys(one[:-10])))


def test_empty_table(spark):
    assert jaccard_components(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_tree_finds_every_link():
    draw = np.random.default_rng(5)
    base = draw.integers(0, 2**63, (30, 60), dtype=np.uint64)
    sets = [np.unique(np.where(draw.random(60) < p, draw.integers(0, 2**63, 60, dtype=np.uint64), b))
            for b in base for p in (0, 0.02, 0.05, 0.1, 0.2)]
    label = SignatureTree(sets, np.zeros(len(sets), np.int64), 80, 100).components(at_once=500)
    root = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            common = len(np.intersect1d(sets[a], sets[b]))
            if common >= 0.8 * (len(sets[a]) + len(sets[b]) - common):
                old, new = root[a], root[b]
                root = [new if r == old else r for r in root]
    assert len(set(zip(label.tolist(), root))) == len(set(label.tolist())) == len(set(root))


def test_tree_of_long_sets_takes_little_memory():
    draw = np.random.default_rng(6)
    base = draw.integers(0, 2**63, 1000, dtype=np.uint64)
    sets = [np.unique(np.where(draw.random(1000) < 0.2, draw.integers(0, 2**63, 1000, dtype=np.uint64), base)) for _ in range(500)]
    tracemalloc.start()
    SignatureTree(sets, np.zeros(len(sets), np.int64), 80, 100).components()
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 10 * sum(s.nbytes for s in sets)
