"""Constant features, and fits with few rows, against NumPy."""

from __future__ import annotations

import numpy as np
import pytest

from marketlens.operators.linear import fit_ols, regression_metrics
from marketlens.operators.stats import correlation_matrix, feature_screen, trend_fitted_values, vif_table


@pytest.mark.parametrize("constant", [1.0, 0.1])
def test_constants_over_several_partitions(spark, constant):
    rows = [(str(i), float(i % 7), float(i * i % 11), constant) for i in range(147)]
    df = spark.createDataFrame(rows, "geoid string, sales double, a double, c double").repartition(5)
    screen = {r["feature"]: r for r in feature_screen(df, ["a", "c"]).collect()}
    assert screen["c"]["slope"] is None and screen["c"]["corr"] is None and screen["c"]["skewness"] == 0
    assert screen["a"]["slope"] is not None
    assert {r["fitted"] for r in trend_fitted_values(df, ["c"]).collect()} == {None}
    assert {r["corr"] for r in correlation_matrix(df, ["a", "c"]).collect() if "c" in (r["a"], r["b"])} == {None}
    vif = {r["feature"]: r for r in vif_table(spark, df, ["a", "c"]).collect()}
    assert vif["c"]["vif_centred"] is None and vif["a"]["vif_centred"] == pytest.approx(1)
    fit = fit_ols(df, ["a", "c"])
    assert fit.coefficients[1] == 0
    assert regression_metrics(df.selectExpr("c as actual", "a as predicted")).first()["r2"] is None


@pytest.mark.parametrize("count", [2, 3, 4, 6])
def test_few_rows_in_dollars_and_shares(spark, count):
    draw = np.random.default_rng(count)
    x = np.stack([draw.uniform(1e5, 9e5, count), draw.uniform(0, 1, count), draw.uniform(2e4, 2e5, count), draw.uniform(0, 0.1, count)], axis=1)
    y = draw.integers(5, 90, count).astype(float)
    df = spark.createDataFrame([(float(t), *map(float, r)) for t, r in zip(y, x)], "sales double, a double, b double, c double, d double")
    fit = fit_ols(df, ["a", "b", "c", "d"])
    centred = x - x.mean(axis=0)
    beta = np.linalg.lstsq(centred, y - y.mean(), rcond=None)[0]
    ours = fit.intercept + x @ np.array(fit.coefficients)
    np.testing.assert_allclose(ours, y.mean() + centred @ beta, atol=1e-5)
