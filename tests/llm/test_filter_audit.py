"""The audit of filters against a plain version; all texts are made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

from marketlens.llm.filter_audit import audit_filters, compare_orders, count_failures

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(rows, labels):
    least = {}
    for key, text, _ in rows:
        least[text or ""] = min(key, least.get(text or "", key))
    documents = []
    for key, text, lang in rows:
        text = text or ""
        words = WORD.findall(text)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search("[#$%&*|]", text)), "E": least[text] < key}
        documents.append((lang or "", {k for k, v in fails.items() if v}, *labels.get(key, (0, 0))))
    names = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")
    found, shapley = {}, Counter()
    for order in permutations("ABCDE"):
        for step, own in enumerate(order, 1):
            for part in {d[0] for d in documents}:
                found[part, "".join(order), step] = dict.fromkeys(names, 0)
            for part, fails, good, toxic in documents:
                gone, count = fails & set(order[:step - 1]), found[part, "".join(order), step]
                count["kept"] += not gone and own not in fails
                count["removed"] += not gone and own in fails
                count["redundant"] += bool(gone) and own in fails
                count["unique_fails"] += fails == {own}
                count["good_lost"] += not gone and own in fails and good == 1
                count["toxic_lost"] += not gone and own in fails and toxic == 1
                shapley[part, own] += not gone and own in fails
    return {(part, order, step, *count.values(), shapley[part, order[step - 1]]) for (part, order, step), count in found.items()}


def made_up_rows():
    draw = random.Random(2)
    texts = [None, "", "A", "x $", "y" * 4000]
    for size in (150, 199, 200, 201, 400):
        for share in (0.4, 0.5, 0.9):
            words = [f"w{i}" for i in range(int(size * share))]
            words += draw.choices(words, k=size - len(words))
            texts += [" ".join(words), "\n".join(words) + "ABC" * draw.randrange(20), " ".join(words) + draw.choice("#$%&*|")]
    keys = draw.sample(range(1000), 300)
    rows = [(k, draw.choice(texts), draw.choice(["en", "de", "", None])) for k in keys]
    rows += [(2000 + i, "w1", "en") for i in range(50)] + [(1500, "w1", "fr")]
    draw.shuffle(rows)
    return rows, {k: (draw.choice([0, 1, None]), draw.choice([0, 1])) for k in keys[::2]}


def write(spark, folder, rows, labels):
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, lang string, toxic string")
    docs.repartition(5).write.mode("append").parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(k, *v) for k, v in labels.items()], "doc_id long, quality int, toxic int").write.mode("overwrite").parquet(f"{folder}/labels.parquet")


def test_audit_matches_a_plain_version(spark, tmp_path):
    rows, labels = made_up_rows()
    write(spark, tmp_path, rows, labels)
    assert {tuple(r) for r in audit_filters(spark, str(tmp_path)).collect()} == plain(rows, labels)


def test_later_files_take_back_earlier_counts(spark, tmp_path):
    rows, labels = made_up_rows()
    rows.sort(reverse=True)

    def count():
        return count_failures(spark, f"{tmp_path}/documents.parquet", spark.read.parquet(f"{tmp_path}/labels.parquet"), f"{tmp_path}/state", 3, 2)

    for upto in (100, 250, len(rows)):
        write(spark, tmp_path, rows[{100: 0, 250: 100}.get(upto, 250):upto], labels)
        found = compare_orders(count()).collect()
        assert {tuple(r) for r in found} == plain(rows[:upto], labels)
    assert {tuple(r) for r in compare_orders(count()).collect()} == plain(rows, labels)


def test_empty_table(spark, tmp_path):
    write(spark, tmp_path, [], {})
    assert audit_filters(spark, str(tmp_path)).collect() == []
