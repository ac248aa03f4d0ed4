"""Comparable markets and the yearly forecast, against plain versions on invented markets."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from marketlens.operators import peers
from marketlens.params import MarketParams
from marketlens.plans import forecast


def test_nearest_markets_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(peers, "BLOCK_ROWS", 7)
    draw = np.random.default_rng(5)
    # few distinct values, so that many distances are equal; b is constant
    rows = [(f"m{n:02d}", float(n), float(draw.integers(3)), 4.0, float(draw.integers(2)) * 10) for n in range(40)]
    markets = spark.createDataFrame(rows, "geoid string, sales double, a double, b double, c double")
    known = markets.where("sales < 25")
    found = {(r["geoid"], r["rank"]): (r["peer"], r["distance"], r["peer_sales"])
             for r in peers.nearest_markets(markets, known, ["a", "b", "c"]).collect()}
    scale = np.std([r[2:] for r in rows[:25]], axis=0)
    expected = {}
    for r in rows:
        near = sorted((float(np.hypot((r[2] - k[2]) / scale[0], (r[4] - k[4]) / scale[2])), k[0], k[1]) for k in rows[:25] if k[0] != r[0])
        near.sort(key=lambda k: (round(k[0], 9), k[1]))
        expected |= {(r[0], n + 1): (peer, pytest.approx(d), sales) for n, (d, peer, sales) in enumerate(near[:5])}
    assert found == expected


def test_few_or_no_known_markets(spark):
    markets = spark.createDataFrame([("x", 1.0, 1.0), ("y", 2.0, 3.0)], "geoid string, sales double, a double")
    assert {tuple(r)[:3] for r in peers.nearest_markets(markets, markets, ["a"]).collect()} == {("x", 1, "y"), ("y", 1, "x")}
    assert peers.nearest_markets(markets, markets.limit(0), ["a"]).count() == 0


def test_yearly_forecast_learns_only_from_earlier_years(spark):
    draw = np.random.default_rng(2)
    counts = {(m, y): (int(draw.integers(9)), int(draw.integers(5))) for m in "abcdef" for y in range(2020, 2026)}
    counts["a", 2022] = counts["b", 2021] = (0, 0)
    months = [(m, dt.date(y, month, 1), *(half(n) for n in both)) for (m, y), both in counts.items()
              for month, half in ((2, lambda n: n // 2), (9, lambda n: n - n // 2)) if any(both)]
    timeline = spark.createDataFrame(months + [("elsewhere", dt.date(2022, 1, 1), 500, 0)], "geoid string, month date, sales long, permits long")
    markets = spark.createDataFrame([(m,) for m in "abcdef"], "geoid string")
    history = forecast.yearly_history(markets, timeline, range(2021, 2026)).cache()
    found = {(r["geoid"], r["year"]): r for r in forecast.forecast_years(history, MarketParams()).collect()}
    assert len(found) == 24
    for year in range(2022, 2026):
        past = [(m, y) for m in "abcdef" for y in range(2021, year)]
        line, *_ = np.linalg.lstsq(np.array([(1, *counts[m, y - 1]) for m, y in past], float), np.array([counts[k][0] for k in past], float), rcond=None)
        for m in "abcdef":
            row = found[m, year]
            assert row["predicted"] == pytest.approx(float(line @ (1, *counts[m, year - 1])))
            assert row["last_year"] == counts[m, year - 1][0]
            assert row["actual"] == (None if year == 2025 else counts[m, year][0])
    errors = {r["year"]: r for r in forecast.forecast_errors(forecast.forecast_years(history, MarketParams())).collect()}
    assert errors.keys() == {2022, 2023, 2024}
    assert errors[2023]["mae_repeating"] == pytest.approx(np.mean([abs(counts[m, 2022][0] - counts[m, 2023][0]) for m in "abcdef"]))
