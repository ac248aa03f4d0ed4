"""Collinearity of many features against numpy, and importance of groups, on made-up numbers."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.operators import collinearity
from marketlens.operators.importance import permutation_importance


def table(spark, values):
    rows = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(values)], "geoid long, xs array<double>")
    return rows.select("geoid", *[F.col("xs")[i].alias(f"f{i}") for i in range(values.shape[1])]).repartition(5)


def test_matches_numpy_on_165_features(spark, monkeypatch):
    monkeypatch.setattr(collinearity, "FAN_IN", 2)
    draw = np.random.default_rng(1)
    values = draw.normal(size=(400, 165)) * 10.0 ** draw.integers(-3, 7, 165) + 1000
    values[:, 7] = 1e6 / 3
    values[:, 50] = values[:, 3] * 2 - values[:, 20] + 5
    values[:, 60] = values[:, 4] + values[:, 4].std() * 1e-3 * draw.normal(size=400)
    spread = collinearity.Spread.of(table(spark, values), [f"f{i}" for i in range(165)])
    assert spread.rows == 400
    assert [i for i, r in enumerate(spread.redundant()) if r] == [7, 50]
    kept = [i for i in range(165) if i not in (7, 50)]
    plain = np.corrcoef(values[:, kept].T)
    assert spread.correlations()[np.ix_(kept, kept)] == pytest.approx(plain, abs=1e-9)
    assert spread.inflation(kept) == pytest.approx(np.diag(np.linalg.inv(plain)), rel=1e-5)


def test_no_more_features_than_rows_are_independent(spark):
    values = np.random.default_rng(2).normal(size=(6, 20))
    spread = collinearity.Spread.of(table(spark, values), [f"f{i}" for i in range(20)])
    assert [i for i, r in enumerate(spread.redundant()) if not r] == [0, 1, 2, 3, 4]


def test_empty_table(spark):
    spread = collinearity.Spread.of(table(spark, np.zeros((1, 3))).where("geoid < 0"), ["f0", "f1", "f2"])
    assert spread.redundant() == [True] * 3


def test_groups_are_closed():
    links = np.eye(6)
    links[0, 3] = links[3, 0] = -0.95
    links[3, 4] = links[4, 3] = 0.9
    assert collinearity.linked_groups(links, [None, "a", None, None, "a", None], 0.9) == [1, 1, 2, 1, 1, 3]


def test_twin_columns_rank_first_as_a_group(spark):
    draw = np.random.default_rng(3)
    signal, other = draw.normal(size=300), draw.normal(size=300)
    rows = spark.createDataFrame([(i, float(3 * s + 2 * o), [float(s), float(o), float(s)]) for i, (s, o) in enumerate(zip(signal, other))],
                                 "geoid long, sales double, xs array<double>")

    def predict(df):  # either twin gives the other one away
        x = F.col("xs")
        return df.withColumn("prediction", 3 * F.when(F.abs(x[0]) > F.abs(x[2]), x[0]).otherwise(x[2]) + 2 * x[1])

    names = ["twin", "other", "copy"]
    alone = {r["feature"]: r["importance"] for r in permutation_importance(rows, names, predict).collect()}
    together = {r["feature"]: r["importance"] for r in permutation_importance(rows, names, predict, groups=[0, 1, 0]).collect()}
    assert together.keys() == {"twin", "other"}
    assert together["twin"] > together["other"] == pytest.approx(alone["other"])
    assert together["twin"] > 1.2 * max(alone["twin"], alone["copy"])
