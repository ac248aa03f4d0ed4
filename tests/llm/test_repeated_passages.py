"""Removal of repeated passages against a plain version; all texts are made up for the test."""

from __future__ import annotations

import random
import re

import pytest

from marketlens.llm import repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(rows, window):
    words = {i: WORD.findall(text or "") for i, (_, text) in enumerate(rows)}
    least = {}
    for i, (key, _) in enumerate(rows):
        for k in range(len(words[i]) - window + 1):
            if key is not None:
                seen = tuple(words[i][k:k + window])
                least[seen] = min(least.get(seen, key), key)
    found = []
    for i, (key, _) in enumerate(rows):
        gone = {k + n for k in range(len(words[i]) - window + 1) if key is not None
                and least[tuple(words[i][k:k + window])] < key for n in range(window)}
        found.append((key, len(words[i]), len(gone), " ".join(w for k, w in enumerate(words[i]) if k not in gone)))
    return found


def made_up_rows():
    draw = random.Random(4)
    vocabulary = [f"w{i}" for i in range(60)] + ["Ünï", "A", "a", "😀"]
    passages = [draw.choices(vocabulary, k=n) for n in (7, 8, 9, 30, 200)]
    rows = []
    for key in draw.sample(range(-20, 500), 150):
        text = []
        for _ in range(draw.randrange(6)):
            text += draw.choices(vocabulary, k=draw.randrange(12)) + draw.choice(passages)[draw.randrange(3):]
        rows.append((key, draw.choice([" ", "\t", "\n "]).join(text) + draw.choice(["", " "])))
    rows += [(600, "na " * 3000), (601, "na " * 50), (601, "na " * 50), (601, rows[3][1]), (None, rows[0][1]), (None, "x"),
             (602, None), (603, ""), (604, " \n"), (605, "w1"), (606, "y" * 5000)]
    return rows


@pytest.mark.parametrize("bucket_bytes, remembered", [(8_000_000, 500_000), (2000, 3)])
def test_repeats_match_a_plain_version(spark, monkeypatch, bucket_bytes, remembered):
    monkeypatch.setattr(repeated_passages, "BUCKET_BYTES", bucket_bytes)
    monkeypatch.setattr(repeated_passages, "REMEMBERED", remembered)
    rows = made_up_rows()
    docs = spark.createDataFrame([(k, t, 1, "x") for k, t in rows], "doc_id long, text string, text_id int, spans string").repartition(3)
    found = [tuple(r) for r in repeated_passages.without_repeats(docs, window=8).collect()]
    assert sorted(found, key=repr) == sorted(plain(rows, 8), key=repr)


def test_a_task_remembers_repeats_between_texts():
    import numpy as np

    texts = [" ".join(f"w{i}" for i in range(20)).encode()] * 6
    packer = repeated_passages.WindowPacker(8, 1)
    sent = []
    for key, text in enumerate(texts):
        pair = text + text
        rows = list(packer.pack(np.frombuffer(pair, np.uint8), np.array([0, len(text), len(pair)]), np.array([2 * key, 2 * key + 1]), np.zeros(2, np.int64), 0))
        sent.append(sum(len(r[-1]) for r in rows))
    assert sent[0] > 0 and not any(sent[1:])


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert repeated_passages.without_repeats(docs).collect() == []


def test_digest_of_what_is_left(spark, tmp_path):
    import hashlib

    passage = " ".join(f"p{i}" for i in range(50))
    rows = [(1, passage), (2, f"one  {passage} two"), (3, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = {r["doc_id"]: tuple(r)[1:] for r in repeated_passages.unrepeated_documents(spark, str(tmp_path)).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert found == {1: (50, 0, digest(passage)), 2: (52, 50, digest("one two")), 3: (0, 0, digest(""))}
