"""Long and crowded dialogues, made up for the tests, from each speaker's view."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from marketlens.llm.chat_perspectives import rotate_perspectives

SCHEMA = "conv_id long, turn long, role string, text string"
TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def said_by(row):
    return [row["text"][a:b] for a, b in row["targets"]]


@pytest.mark.parametrize("count", [64, 65, 120, 3000])
def test_every_piece_keeps_the_system_message_and_earlier_turns(spark, count):
    turns = [(1, 0, "system", "Be kind.")] + [(1, 10 * n, "ab"[n % 2], f"says {n}") for n in range(1, count)]
    turns += [(2, 0, "a", "short"), (2, 1, "b", "talk")]
    rows = rotate_perspectives(spark.createDataFrame(turns, SCHEMA).repartition(5)).collect()
    assert {r["piece"] for r in rows if r["conv_id"] == 2} == {0}
    for me in "ab":
        pieces = sorted((r for r in rows if (r["conv_id"], r["assistant"]) == (1, me)), key=lambda r: r["piece"])
        assert len(pieces) == -(-count // 64)
        for r in pieces:
            start = r["piece"] * 64
            shown = [turns[0], *turns[max(start - 8, 1):min(start + 64, count)]]
            assert TURN.findall(r["text"]) == [
                ("system" if who == "system" else "assistant" if who == me else f"user name={who}", text) for _, _, who, text in shown]
            assert r["n_turns"] == len(shown)
            assert said_by(r) == [text for _, _, who, text in turns[start:min(start + 64, count)] if who == me]


def test_dialogue_without_system_message(spark):
    turns = spark.range(100).selectExpr("1L as conv_id", "id as turn", "'a' as role", "string(id) as text")
    later = rotate_perspectives(turns).where("piece = 1").collect()
    assert [text for _, text in TURN.findall(later[0]["text"])] == [str(n) for n in range(56, 100)]


def test_turn_numbers_that_many_rows_share(spark):
    # 3000 equal rows without a turn number, then numbers that repeat three times
    turns = [(1, None, "a", "again")] * 3000 + [(1, n // 3, "ab"[n % 2], f"n{n}") for n in range(300)]
    rows = rotate_perspectives(spark.createDataFrame(turns, SCHEMA).repartition(4)).where("assistant = 'a'").collect()
    assert max(r["n_turns"] for r in rows) < 200
    assert Counter(text for r in rows for text in said_by(r)) == Counter(text for _, _, who, text in turns if who == "a")


def test_no_turns(spark):
    assert rotate_perspectives(spark.createDataFrame([], SCHEMA)).count() == 0
