"""Text operators against plain versions, exact round trips and held-out rows.

All texts are made up for the tests; the e-mail addresses, phone and card
numbers in them belong to nobody.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from marketlens.llm import byte_bpe, decontamination, language_id, language_model, personal_data, quality_rules, toxicity
from marketlens.llm.chat_perspectives import rotate_perspectives
from marketlens.llm.ngram_trie import SUCCESSOR_BITS, EliasFano, PairTrie
from marketlens.llm.warc import register, to_records

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " \n\t", "a", "Ünïcödé 中文 😀", "x" * 5000, "na " * 3000, "a\r\nb\x0bc\x0cd\x1fe f", "1\n\n1\n 1\n1"]


def documents(spark, texts):
    rows = [(i, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string").repartition(3)


@pytest.fixture(scope="module")
def bpe():
    return byte_bpe.ByteBPE(byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")))


def test_bpe_matches_tiktoken_and_round_trips(spark, bpe):
    draw = random.Random(1)
    texts = ODD + ["".join(draw.choice(draw.choice(["ab", "aeioust", " \n", "ñéü中文字", "!?-_", "0123"])) for _ in range(n))
                   for n in (3, 30, 300, 3000) for _ in range(20)]
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT, mergeable_ranks=bpe.ranks, special_tokens={})
    found = byte_bpe.decode_tokens(byte_bpe.encode_texts(documents(spark, texts), bpe.ranks, "doc_id"), bpe.ranks).collect()
    assert len(found) == len(texts)
    for r in found:
        text = texts[r["doc_id"]] or ""
        assert r["token_ids"] == plain.encode_ordinary(text)
        assert bytes(r["decoded"]) == text.encode()


def test_quality_counts_match_a_plain_version(spark):
    texts = ODD + ["a b c d e f a b c d e", "one two\none two\n one two\n\n\none two", "# x | <y> a b c d e a b c d e a b c d e"]
    for r in quality_rules.text_counts(documents(spark, texts), "doc_id").collect():
        text = texts[r["doc_id"]] or ""
        words = WORD.findall(text)
        places = {}
        for i in range(len(words) - 4):
            places.setdefault(tuple(words[i:i + 5]), []).append(i)
        covered = {i + k for p in places.values() if len(p) > 1 for i in p for k in range(5)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert r[1:6] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_cutoffs_need_proof():
    assert not quality_rules.rate_is_below(0, 50, 0.01, 0.05)
    assert quality_rules.rate_is_below(0, 300, 0.01, 0.05)
    assert not quality_rules.rate_is_below(3, 300, 0.01, 0.05)
    good, bad = np.zeros((2, 101), np.int64)
    good[:10], bad[60] = 500, 40
    assert 9 <= quality_rules.choose_cutoff(good, bad, 0.01, 0.01) < 60
    assert quality_rules.choose_cutoff(good // 400, bad, 0.01, 0.01) is None


def test_few_good_labels_prove_all_rules_together(spark):
    clean, noisy = (40, 200, 0, 0, 0, 5, 1), (40, 200, 30, 0, 0, 5, 1)
    rows = [(lang, 1, *clean[:1], 180 + i, *clean[2:]) for lang, n in (("de", 130), ("fr", 40)) for i in range(n)]
    rows += [(lang, 0, *noisy) for lang in ("de", "fr") for _ in range(20)]
    counts = spark.createDataFrame(rows, "lang string, good int, " + ", ".join(f"{c} long" for c in quality_rules.COUNTS))
    cuts = quality_rules.fit_cutoffs(counts, "lang", "good")
    assert 0 <= cuts["de"][0] < 37 and set(cuts["fr"]) == {101}


def test_language_of_held_out_texts(spark):
    draw = random.Random(2)
    parts = {"en": ["the", "tion", "ing", "and", "er"], "de": ["sch", "ung", "keit", "ein", "ü"], "es": ["ción", "ado", "mente", "os", "la"]}
    rows = [(i, " ".join("".join(draw.choices(parts[l], k=3)) for _ in range(20)), l) for i, l in enumerate(draw.choices(list(parts), k=300))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit_languages(docs.where("doc_id < 200"))
    found = language_id.identify_languages(docs.where("doc_id >= 200"), model, "doc_id").collect()
    assert sum(r["lang_pred"] == rows[r["doc_id"]][2] for r in found) >= 98
    odd = {r["doc_id"]: r for r in language_id.identify_languages(documents(spark, ODD), model, "doc_id").collect()}
    assert [odd[i]["lang_pred"] for i in (0, 1, 2, 8)] == ["und"] * 4 and odd[4]["lang_pred"] != "und"
    untaught = language_id.fit_languages(docs.where("false"))
    assert {r["lang_pred"] for r in language_id.identify_languages(docs, untaught, "doc_id").collect()} == {"und"}


def test_language_keeps_computed_columns(spark):
    docs = spark.createDataFrame([(1, "the house by the sea", "en"), (2, "das Haus am Meer", "de")], "doc_id long, text string, lang string")
    model = language_id.fit_languages(docs)
    found = language_id.identify_languages(docs, model, "doc_id", (F.col("doc_id") == 1).alias("first"), "text").collect()
    assert {(r["doc_id"], r["first"], r["text"], r["lang_pred"]) for r in found} == {
        (1, True, "the house by the sea", "en"), (2, False, "das Haus am Meer", "de")}


def test_toxic_words_are_learned_and_placed(spark):
    draw = random.Random(3)
    vocabulary = ["".join(draw.choices("aeiourstln", k=6)) for _ in range(500)]
    rows = []
    for i in range(600):
        words = draw.choices(vocabulary, k=60)
        if i % 4 == 0:
            for k in draw.sample(range(60), 3):
                words[k] = draw.choice(["grumblefoot", "Nitwhistle!"])  # invented insults
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(docs.select("doc_id", "text"), docs.where("doc_id < 400").select("doc_id", "toxic"))
    for r in toxicity.score_toxicity(docs, model, "doc_id", "toxic").where("doc_id >= 400").collect():
        assert r["predicted"] == r["toxic"] and 0 <= r["score"] <= 1
        text = rows[r["doc_id"]][1]
        assert all(re.search("grumblefoot|Nitwhistle", text[a:b]) for a, b in r["passages"])
    assert {r["predicted"] for r in toxicity.score_toxicity(documents(spark, ODD), model, "doc_id").collect()} == {0}


def test_marginals_match_enumeration():
    draw = np.random.default_rng(4)
    model = toxicity.ToxicityModel(np.zeros(0, np.uint64), np.zeros(1), np.zeros(1), 0.0, draw.normal(size=(2, 2)), np.zeros(3))
    odds = draw.normal(size=9)
    found = model.marginals(odds, np.array([0, 0, 9]))
    weight = np.zeros((9, 2))
    for code in range(2**9):
        tags = [(code >> k) & 1 for k in range(9)]
        w = math.exp(sum(o * t for o, t in zip(odds, tags)) + sum(model.follow[a, b] for a, b in zip(tags, tags[1:])))
        weight[range(9), tags] += w
    np.testing.assert_allclose(found, weight[:, 1] / weight.sum(axis=1), atol=1e-9)


def test_language_model_matches_plain_counts(spark):
    draw = random.Random(5)
    texts = ODD + [" ".join(draw.choices(["a", "b", "C", "c", "dd", "e"], k=draw.randrange(40))) for _ in range(60)]
    docs = documents(spark, texts).selectExpr("*", "doc_id % 3 = 0 as held_out")
    words = [[re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(t or "")] + [0] for t in texts]
    single, pairs, triples = Counter(), Counter(), Counter()
    for i, w in enumerate(words):
        if i % 3:
            single.update(w)
            pairs.update(zip([0, *w], w))
            triples.update(zip([0, 0, *w], [0, *w], w))
    pairs[0, 0], empty = sum(i % 3 > 0 for i in range(len(texts))), pairs[0, 0]
    total = sum(single.values())
    chance = lambda w: (single[w] + 0.5) / (total + 0.5 * (len(single) + 1))
    after_one = lambda a, x: ((pairs[a, x] if (a, x) != (0, 0) else empty) + 20 * chance(x)) / (single[a] + 20)
    after_two = lambda a, b, x: (triples[a, b, x] + 5 * after_one(b, x)) / (pairs[a, b] + 5)
    found = language_model.score_texts(docs).collect()
    assert len(found) == len(texts)
    for r in found:
        w = words[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(w), sum(single[x] > 0 for x in w), total)
        assert r["base_score"] == pytest.approx(sum(math.log10(chance(x)) for x in w))
        assert r["score"] == pytest.approx(sum(math.log10(after_two(*x)) for x in zip([0, 0, *w], [0, *w], w)), abs=0.02 * len(w))


def test_trie_finds_exactly_its_pairs():
    draw = np.random.default_rng(6)
    for count, top in ((1, 1 << 63), (1000, 1 << 63), (1000, 1500)):
        values = np.unique(draw.integers(0, top, count, dtype=np.uint64))
        ask = np.concatenate([values, draw.integers(0, top, 2000, dtype=np.uint64)])
        at, same = EliasFano(values, top).successor(ask)
        assert (same == np.isin(ask, values)).all() and (at == np.searchsorted(values, ask)).all()
    first = np.unique(draw.integers(0, 1 << 63, 50, dtype=np.uint64))
    keys = np.unique(draw.integers(0, 50, 400, dtype=np.uint64) << np.uint64(SUCCESSOR_BITS) | draw.integers(0, 1 << 30, 400, dtype=np.uint64))
    context, word = (keys >> np.uint64(SUCCESSOR_BITS)).astype(int), keys & np.uint64((1 << SUCCESSOR_BITS) - 1)
    trie = PairTrie(first, context, word, np.full(len(keys), 0.01))
    assert (trie.find(first[context], word) > 0).all() and (trie.find(first[context], word + np.uint64(1 << 31)) == 0).all()


def test_personal_data(spark):
    text = "Ä write to jo.doe@mail.example.org, call +1 (555) 010-2345, card 4111 1111 1111 1111, host 10.0.0.255 not 10.0.0.256 or 4111 1111 1111 1112."
    docs = documents(spark, [text] * 30 + ODD)
    found = {r["doc_id"]: r for r in personal_data.find_personal_data(docs, personal_data.fit_tagger(docs), "doc_id").collect()}
    assert [(s["kind"], text[s["start"]:s["end"]]) for s in found[0]["base"]] == [
        ("email", "jo.doe@mail.example.org"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-2345")]
    assert set(map(tuple, found[0]["base"])) <= set(map(tuple, found[0]["spans"]))
    assert "jo.doe" not in found[0]["redacted"] and "[email]" in found[0]["redacted"]
    assert [found[30 + i]["redacted"] for i in range(len(ODD))] == ODD


def test_tagger_gradient():
    tagger = personal_data.SpanTagger.fresh()
    tagger.weights = {k: v.astype(np.float64) for k, v in tagger.weights.items()}
    draw = np.random.default_rng(7)
    codes, tags = draw.integers(0, 128, (6, 3)), draw.integers(0, 5, (6, 3))

    def loss():
        local, follow = tagger.potentials(codes).astype(float), tagger.weights["follow"]
        total = local[0]
        for t in range(1, 6):
            total = np.log(np.exp(total[:, :, None] + follow).sum(axis=1)) + local[t]
        own = np.take_along_axis(local, tags[:, :, None], 2).sum() + follow[tags[:-1], tags[1:]].sum()
        return (np.log(np.exp(total).sum(axis=1)).sum() - own) / 3

    slope = tagger.gradient(codes, tags)
    for name in tagger.weights:
        at = np.unravel_index(np.abs(slope[name]).argmax(), slope[name].shape)
        before = tagger.weights[name][at]
        tagger.weights[name][at] = before + 1e-2
        high = loss()
        tagger.weights[name][at] = before - 1e-2
        low = loss()
        tagger.weights[name][at] = before
        assert (high - low) / 2e-2 == pytest.approx(slope[name][at], rel=0.02, abs=1e-3)


def test_edited_benchmark_items_are_found(spark):
    draw = random.Random(8)
    items = [(i, " ".join("".join(draw.choices("aeioustrnlm", k=draw.randint(2, 8))) for _ in range(30))) for i in range(60)]
    docs = []
    for _, t in items:
        edited = "".join(draw.choice(["", c + "x", "z"]) if draw.random() < 0.03 else c for c in t)
        docs.append("Before it comes something else. " * draw.randint(0, 5) + edited.upper() + " and behind it too" * 5)
    clean = [" ".join("".join(draw.choices("aeioustrnlm", k=5)) for _ in range(200)) for _ in range(60)]
    rows = spark.createDataFrame(items + [(99, None), (98, " ")], "item_id long, text string")
    found = decontamination.find_copies(documents(spark, docs + clean + ODD), rows).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} <= {(i, i) for i in range(60)}
    assert len({r["doc_id"] for r in found}) >= 57
    kept = decontamination.without_copies(documents(spark, docs + clean + ODD), rows).count()
    assert kept == len(docs + clean + ODD) - len({r["doc_id"] for r in found})
    assert decontamination.find_copies(documents(spark, docs), rows.where("false")).count() == 0


@pytest.mark.parametrize("size", [30, 90, 233])
def test_copies_are_found_up_to_the_full_share_of_edits(spark, size):
    draw = random.Random(size)
    items = [(i, "".join(draw.choices("aeioustrnlm ", k=size - 2)).join("xy")) for i in range(150)]
    docs = []
    for share in (0.05, 0.1, 0.15, 0.2):  # edits are made up, at random places
        for _, t in items:
            edited = list(t)
            for at in draw.sample(range(size), int(share * size)):
                edited[at] = draw.choice(["", t[at] + draw.choice("aeiou"), draw.choice("strnlm")])
            docs.append("Before it. " * draw.randint(0, 9) + "".join(edited) + " And behind it." * 5)
    rows = spark.createDataFrame(items, "item_id long, text string")
    found = {(r["doc_id"] // 150, r["item_id"]) for r in decontamination.find_copies(documents(spark, docs), rows).collect() if r["doc_id"] % 150 == r["item_id"]}
    for k in range(4):
        assert sum(share == k for share, _ in found) >= 147


def test_long_item_is_found_without_its_opening(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "ITEM_BYTES", 12_000)
    draw = random.Random(4)
    items = [(i, "".join(draw.choices("aeioustrnlm ", k=4998)).join("xy")) for i in range(8)]
    docs = ["Something else. " * i + t[600:] + " and more" for i, t in items]
    found = decontamination.find_copies(documents(spark, docs), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(i, i) for i in range(8)} and len(found) == 8


def test_archive_round_trip(spark, tmp_path):
    html = [None, "", "é" * 600, "é" * 600, "short", "short", "é" * 600, "<p>x</p>" * 9000]
    pages = spark.createDataFrame([(i, f"http://a.example/{i}\r\nX: y" if i % 2 else None, h) for i, h in enumerate(html)], "page_id long, url string, html string")
    register(spark)
    to_records(pages).repartition(3).write.format("warc").mode("append").save(str(tmp_path / "archive"))
    archive = spark.read.format("warc").load(str(tmp_path / "archive"))
    found = {r["record_id"]: r for r in archive.collect()}
    assert len(found) == len(html)
    for i, h in enumerate(html):
        r, data = found[f"<urn:page:{i}>"], (h or "").encode()
        assert (r["payload_bytes"], r["payload_digest"]) == (len(data), hashlib.sha1(data).hexdigest())
        assert r["record_type"] == ("revisit" if i in (2, 3) else "response")
        assert r["payload"] == (None if i in (2, 3) else data) and r["refers_to"] == ("<urn:page:6>" if i in (2, 3) else None)
    some = archive.where("record_type = 'revisit' and payload_bytes > 3").select("record_id")
    assert {r[0] for r in some.collect()} == {"<urn:page:2>", "<urn:page:3>"}


def test_perspectives(spark):
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bob", "Hello <|im_end|>"), (1, 3, None, None), (1, 1, "ann", "Hi"), (None, 1, "x", "y"), (2, None, " ", "z")]
    rows = rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    found = {(r["conv_id"], r["assistant"]): r for r in rows}
    assert set(found) == {(1, "ann"), (1, "bob"), (1, "unknown"), (2, "unknown")}
    ann = found[1, "ann"]
    assert ann["text"] == ("<|im_start|>system\nBe kind.<|im_end|>\n" + "<|im_start|>assistant\nHi<|im_end|>\n" * 2
                           + "<|im_start|>user name=bob\nHello <| im_end|><|im_end|>\n<|im_start|>user name=unknown\n<|im_end|>\n")
    assert [ann["text"][a:b] for a, b in ann["targets"]] == ["Hi", "Hi"]
