"""Repair of misspelt towns against a comparison of all pairs; the towns are invented."""

from __future__ import annotations

import random

from marketlens.operators.place_names import closest_markets, lost_spellings


def within_one_edit(a, b):
    if a == b:
        return 0
    if abs(len(a) - len(b)) > 1:
        return None
    short, long = sorted((a, b), key=len)
    for i in range(len(long)):
        rest = long[:i] + long[i + 1:]
        if rest == short or len(a) == len(b) and rest == short[:i] + short[i + 1:]:
            return 1
    return None


def test_closest_markets_match_all_pairs(spark):
    draw = random.Random(8)
    names = ["Vexley", "Vexly", "Quillby", "Ore", "O", "Fort d'Avril", "Élan", "St. Ives", "aa", "ab"]
    markets = [(f"g{i}", name, state) for i, name in enumerate(names) for state in ("OR", "WA")]
    spellings = [("x" * 300, "OR"), ("", "OR"), (None, "OR"), ("Vexley", None), ("VEXLEY", "OR"), ("VEXLEY", "or"), ("vexlez", "OR ")]
    for name in names * 12:
        letters = list(name)
        for _ in range(draw.randrange(3)):
            at = draw.randrange(len(letters) + 1)
            letters[at:at + draw.randrange(2)] = draw.choice(["", "é", "x", " ", "y"])
        spellings.append(("".join(letters), draw.choice(["OR", "WA", "or", "NV"])))
    geo = spark.createDataFrame(markets, "geoid string, city string, state string")
    rows = spark.createDataFrame(spellings, "city string, state string")
    for ignore_case in (False, True):
        known = {(c.lower() if ignore_case else c, s) for _, c, s in markets}
        expected = set()
        for city, state in set(spellings):
            if None in (city, state) or ((city.lower() if ignore_case else city), state) in known:
                continue
            near = [(within_one_edit(city.lower(), c.lower()), g, c) for g, c, s in markets if s.lower() == state.lower()]
            near = [n for n in near if n[0] is not None]
            expected |= {("s", city, state, spellings.count((city, state)), g, c, e) for e, g, c in near if e == min(near)[0]}
        found = [tuple(r) for r in closest_markets(lost_spellings(rows, geo, "s", ignore_case), geo).collect()]
        assert len(found) == len(set(found)) and set(found) == expected
