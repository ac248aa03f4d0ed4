"""The divergence of sources against a plain version; all texts are made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from marketlens.llm import source_divergence as divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plain(rows, least, ranks):
    groups, having = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        groups[lang or "", source or ""].update(terms)
        having[lang or ""].update(set(terms))
    found = set()
    for lang, count in having.items():
        kept = [t for t, n in count.items() if n >= least]

        def shares(counter):
            total = sum(counter[t] for t in kept)
            return {t: 1 + 10**9 * (counter[t] + 2) // (total + 2 * len(kept)) for t in kept}

        own = {source: shares(c) for (of, source), c in groups.items() if of == lang}
        all_terms = shares(sum((c for (of, _), c in groups.items() if of == lang), Counter()))
        for source, p in own.items():
            pairs = [(-sum((p[t] - q[t]) ** 2 // (p[t] + q[t]) for t in kept), other.encode()) for other, q in own.items() if other != source]
            terms = [(-((p[t] - q) ** 2 // (p[t] + q)), t.encode()) for t, q in all_terms.items() if p[t] > q and groups[lang, source][t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:ranks])):
                found |= {(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(items, 1)}
    return found


def made_up_rows():
    draw = random.Random(6)
    words = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(80)] + ["Über", "ÜBER", "中文", "😀", "don't", "a-b-a", "x1y", "(Word)", "word,", "12", "--"]
    rows = [(draw.choice(["en", "de", None]), draw.choice(["s1", "s2", "s3", ""]), draw.choice([" ", "\n", "\t "]).join(
        draw.choices(words[:draw.randrange(20, len(words))], k=draw.randrange(60)))) for _ in range(200)]
    return rows + [("en", "only digits", "1 2"), ("en", "s1", None), ("xx", "a", "rare"), ("xx", "b", ""), ("xx", None, " "), ("yy", "alone", "y" * 5000)]


@pytest.mark.parametrize("block_bytes, pair_rows", [(8_000_000, 500_000), (300, 50)])
def test_divergence_matches_a_plain_version(spark, monkeypatch, block_bytes, pair_rows):
    monkeypatch.setattr(divergence, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(divergence, "PAIR_ROWS", pair_rows)
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, source string, text string, term int, rank string").repartition(3)
    found = [tuple(r) for r in divergence.source_divergence(docs, least_documents=10, ranks=7).collect()]
    assert len(found) == len(set(found))
    assert set(found) == plain(rows, 10, 7)


def test_large_counts_stay_exact(spark):
    from pyspark.sql import functions as F

    count, total, terms = 3 * 10**13 + 1, 7 * 10**14 + 3, 10**9
    row = spark.range(1).select(divergence.smoothed_share(F.lit(count), F.lit(total), F.lit(terms))).first()
    assert row[0] == 1 + 10**9 * (count + 2) // (total + 2 * terms)


def test_empty_table(spark):
    assert divergence.source_divergence(spark.createDataFrame([], "lang string, source string, text string")).collect() == []
