"""Statistics and models against brute-force NumPy and planted signals.

All rows are made up for the tests.
"""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from marketlens.operators import forest, importance, linear, stats, trees
from marketlens.params import ModelParams
from marketlens.plans import models
from marketlens.plans.training import split_from
from marketlens.sources import Tables


def _frame(spark, cols: dict):
    names = list(cols)
    rows = list(zip(*[cols[n] for n in names]))
    return spark.createDataFrame([tuple(float(v) for v in r) for r in rows],
                                 ", ".join(f"{n} double" for n in names))


def test_trend_line_and_fit_metrics(spark):
    df = _frame(spark, {"x": [1, 2, 3, 4, 5], "sales": [2, 4, 5, 4, 5]}).withColumn("geoid", F.lit("g"))
    row = stats.feature_screen(df, ["x"]).first()
    assert row.slope == pytest.approx(0.6) and row.intercept == pytest.approx(2.2)
    assert row.r2 == pytest.approx(0.6) and row.mae == pytest.approx(0.64)
    assert row.mae_over_total == pytest.approx(0.032) and row.corr == pytest.approx(0.774597, abs=1e-6)
    fit = linear.fit_ols(df, ["x"], "sales")
    scored = df.select(F.col("sales").alias("actual"), fit.predict().alias("predicted"))
    m = linear.training_fit(scored, 1).first()
    assert m.adj_r2 == pytest.approx(0.466667, abs=1e-6)
    exam = linear.regression_metrics(scored).first()
    assert exam.bias == pytest.approx(0.0, abs=1e-12) and exam.pred_variance == pytest.approx(0.72)


def test_skewness_is_bias_corrected_and_constant_is_zero(spark):
    df = _frame(spark, {"x": [1, 2, 3, 10], "c": [4, 4, 4, 4], "sales": [1, 2, 3, 4]}) \
        .withColumn("geoid", F.lit("g"))
    out = {r.feature: r for r in stats.feature_screen(df, ["x", "c"]).collect()}
    assert out["x"].skewness == pytest.approx(1.763633, abs=1e-6)
    assert out["c"].skewness == 0.0
    assert out["c"].slope is None and out["c"].r2 is None and out["c"].corr is None


def test_vif_uncentred_and_centred(spark):
    df = _frame(spark, {"a": [1, 2, 3, 4, 5], "b": [2, 4, 5, 4, 5], "z": [0, 0, 0, 0, 0]})
    out = {r.feature: r for r in stats.vif_table(spark, df, ["a", "b", "z"]).collect()}
    assert out["a"].vif_uncentred == pytest.approx(12.647059, abs=1e-6)
    assert out["a"].vif_centred == pytest.approx(2.5)
    assert out["z"].vif_uncentred is None and out["z"].vif_centred is None
    twin = _frame(spark, {"a": [1, 2, 3, 4], "b": [2, 4, 6, 8]})
    assert stats.vif_table(spark, twin, ["a", "b"]).first().vif_centred == float("inf")


def test_correlation_with_a_constant_is_null(spark):
    df = _frame(spark, {"a": [1, 2, 3], "c": [1, 1, 1]})
    out = {(r.a, r.b): r.corr for r in stats.correlation_matrix(df, ["a", "c"]).collect()}
    assert out[("a", "a")] == pytest.approx(1.0) and out[("a", "c")] is None and out[("c", "a")] is None


def test_least_squares_matches_numpy_with_rank_deficiency(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(60, 3)) * [1.0, 1e4, 0.01]
    x = np.c_[x, 2 * x[:, 0], np.zeros(60)]
    y = x[:, :3] @ [1.5, 0.0003, 20.0] + rng.normal(size=60)
    names = ["a", "b", "c", "d", "z"]
    df = _frame(spark, {**{n: x[:, i] for i, n in enumerate(names)}, "sales": y})
    fit = linear.fit_ols(df, names, "sales")
    xc = x - x.mean(0)
    beta = np.linalg.lstsq(xc, y - y.mean(), rcond=None)[0]
    assert np.allclose(fit.coefficients, beta, rtol=1e-6, atol=1e-9)
    assert fit.intercept == pytest.approx(y.mean() - beta @ x.mean(0))


def test_linear_model_job_matches_numpy(spark):
    t = Tables(spark, data_dir("sf0.01"))
    rows = split_from(t).where("split = 'train'").toPandas()
    feats = list(ModelParams().linear_features)
    x, y = rows[feats].to_numpy(float), rows["sales"].to_numpy(float)
    beta = np.linalg.lstsq(x - x.mean(0), y - y.mean(), rcond=None)[0]
    got = {r.param: r.raw for r in models.linear_model(spark, data_dir("sf0.01")).collect()}
    assert np.allclose([got[f] for f in feats], beta, rtol=1e-6, atol=1e-9)
    assert got["intercept"] == pytest.approx(y.mean() - beta @ x.mean(0), rel=1e-6)


def _planted(spark, n=200):
    rng = np.random.default_rng(11)
    sig, noise = rng.uniform(0, 10, n), rng.uniform(0, 10, n)
    y = 3 * sig + rng.normal(0, 0.1, n)
    rows = [(f"k{i}", float(y[i]), [float(sig[i]), float(noise[i]), 1.0]) for i in range(n)]
    return spark.createDataFrame(rows, "geoid string, sales double, xs array<double>")


def test_permutation_importance_with_a_linear_model(spark):
    df = _planted(spark)

    def predict(rows):
        return rows.withColumn("prediction", F.col("xs")[0] * 3.0)

    imp = {r.feature: r.importance for r in
           importance.permutation_importance(df, ["signal", "noise", "const"], predict).collect()}
    assert imp["signal"] > 1.0 and imp["noise"] == 0.0 and imp["const"] == 0.0
    ranked = importance.importance_ranking(
        importance.permutation_importance(df, ["signal", "noise", "const"], predict)).collect()
    assert ranked[0].feature == "signal" and ranked[0].rank == 1


def test_forest_finds_the_planted_signal_and_oob_covers_rows(spark):
    params = ModelParams(num_trees=12, max_depth=6)
    prepared = forest.prepare(
        _planted(spark).select("geoid", "sales", *[F.col("xs")[i].alias(f) for i, f in
                                                   enumerate(["signal", "noise", "const"])]),
        ["signal", "noise", "const"])
    fitted = forest.fit_forest(prepared, ["signal", "noise", "const"], "sales", params)
    imp = {r.feature: r.importance for r in importance.permutation_importance(
        prepared, ["signal", "noise", "const"], fitted.predict, repeats=3).collect()}
    assert max(imp, key=imp.get) == "signal" and imp["const"] == 0.0
    bagged = forest.fit_forest(prepared, ["signal", "noise", "const"], "sales", params, leave_out=True)
    oob = forest.oob_score(bagged, prepared).first()
    assert oob.rows == 200 and oob.scored + oob.never_out_of_bag == 200
    assert oob.oob_r2 > 0.9


def test_forest_does_not_depend_on_the_layout_of_its_rows(spark):
    rows = [(f"k{i:03d}", float(i % 17), float(i % 5), float(i)) for i in range(90)]
    df = spark.createDataFrame(rows, "geoid string, sales double, a double, b double")
    params = ModelParams(num_trees=11)  # doesn't divide by the number of sub-forests
    found = []
    for parts in (1, 7):
        prepared = forest.prepare(df.repartition(parts), ["a", "b"])
        fitted = forest.fit_forest(prepared, ["a", "b"], "sales", params)
        assert len(fitted.trees) == 11
        found.append(sorted((r.geoid, r.prediction) for r in fitted.predict(prepared).collect()))
    assert found[0] == found[1]


def test_trees_are_the_same_in_parts_and_tell_importance_without_copies(spark):
    rng = np.random.default_rng(3)
    rows = [(f"k{i}", float(round(9 * x[0] + 4 * x[1] * x[2])), *map(float, x)) for i, x in enumerate(rng.normal(size=(400, 4)))]
    df = spark.createDataFrame(rows, "geoid string, sales double, a double, b double, c double, d double")
    names = ["a", "b", "c", "d"]
    prepared, params = forest.prepare(df, names), ModelParams(num_trees=10)
    whole = forest.fit_forest(prepared, names, "sales", params)
    parts = forest.fit_forest(prepared, names, "sales", params, group_rows=60)
    assert whole.trees == parts.trees and whole.num_nodes > 10 * 200
    scores = [{r.geoid: r.prediction for r in f.predict(prepared).collect()} for f in (whole, parts)]
    assert scores[0] == scores[1] and len(scores[0]) == 400
    for groups in (None, [0, 1, 1, 3]):
        short, copies = ({r.feature: (r.importance, r.importance_std) for r in importance.permutation_importance(
            prepared, names, p, repeats=3, groups=groups).collect()} for p in (whole, whole.predict))
        assert short.keys() == copies.keys()
        assert all(short[k] == pytest.approx(copies[k], abs=1e-9) for k in copies)


def test_small_nodes_are_split_together(monkeypatch):
    draw = np.random.default_rng(3)
    codes, y = draw.integers(0, 64, (2000, 5)).astype(np.uint8), draw.gamma(2, 20, 2000)
    split, calls = trees._split_few, []
    monkeypatch.setattr(trees, "_split_few", lambda *given: calls.append(1) or split(*given))
    tree = trees.grow(codes, np.ones(2000, np.uint8), y, 64, 30, 1)
    together, inner = len(calls), int((tree.feature >= 0).sum())
    assert inner > 1900 and together < inner / 4
    monkeypatch.setattr(trees, "TOGETHER", 1)
    alone = trees.grow(codes, np.ones(2000, np.uint8), y, 64, 30, 1)
    assert len(calls) - together > inner / 2 and tree.to_bytes() == alone.to_bytes()
    assert np.allclose(trees.leaf_values(tree, codes), y)


def test_elimination_goes_on_until_nothing_is_dropped(spark):
    names = [f"f{i:02d}" for i in range(13)]
    rng = np.random.default_rng(1)
    rows = [(f"k{i}", float(sum(x)), *map(float, x)) for i, x in enumerate(rng.normal(size=(40, 13)))]
    df = spark.createDataFrame(rows, "geoid string, sales double, " + ", ".join(f"{n} double" for n in names))

    def fit(rows, features):
        used = len(features) - 1  # this model never uses its last feature
        return lambda scored: scored.withColumn("prediction", F.aggregate(
            F.slice("xs", 1, used), F.lit(0.0), lambda a, b: a + b))

    history = importance.backward_elimination(
        spark, names, lambda features: df.select("geoid", "sales", F.array(*features).alias("xs")), fit, repeats=3).collect()
    assert len(history) > 10 and history[-1].dropped == 0
    assert all(r.dropped > 0 for r in history[:-1])


def test_forest_prediction_table_matches_the_forest_exam(spark):
    from marketlens.plans import forest as forest_jobs
    params = ModelParams(num_trees=8, max_depth=6)
    folder = data_dir("sf0.01")
    table = forest_jobs.forest_prediction_table(spark, folder, model=params).collect()
    assert table and len({r.geoid for r in table}) == len(table)
    actual = [r.actual for r in table]
    assert all(r.lo == min(actual) and r.hi == max(actual) for r in table)
    exam = forest_jobs.evaluate_forest(spark, folder, model=params).first()
    assert exam.n == len(table)
    bias = sum(r.predicted - r.actual for r in table) / len(table)
    assert bias == pytest.approx(exam.bias, rel=1e-9, abs=1e-9)


def test_backward_elimination_with_a_linear_model_keeps_only_the_signal(spark):
    # made-up rows: sales is exactly 3 * signal + 2; noise and a constant carry nothing
    rng = np.random.default_rng(7)
    n = 60
    rows = [(f"k{i:03d}", 3.0 * i + 2.0, float(i), float(rng.normal()), 5.0) for i in range(n)]
    df = spark.createDataFrame(rows, "geoid string, sales double, signal double, noise double, "
                                     "const double")

    def rows_for(features):
        return df.select("geoid", "sales", F.array(*features).alias("xs"))

    def fit(rows, features):
        named = rows.select("sales", *[F.col("xs")[i].alias(f) for i, f in enumerate(features)])
        ols = linear.fit_ols(named, features, "sales")

        def predict(scored):
            pred = F.lit(ols.intercept)
            for i, beta in enumerate(ols.coefficients):
                pred = pred + F.lit(beta) * F.col("xs")[i]
            return scored.withColumn("prediction", pred)
        return predict

    history = importance.backward_elimination(
        spark, ["signal", "noise", "const"], rows_for, fit, repeats=4).collect()
    assert [(r.round, r.features_before, r.dropped, r.features_after) for r in history] == \
        [(1, 3, 2, 1), (2, 1, 0, 1)]
    assert history[0].dropped_features == ["const", "noise"]
    assert history[0].train_r2 == pytest.approx(1.0) and history[0].oob_r2 is None
    assert history[1].survivors == ["signal"] and history[1].train_r2 == pytest.approx(1.0)


def test_tree_fit_memory_is_shared_by_concurrent_fits(spark):
    assert forest.fit_memory(spark, ModelParams(fit_memory_mb=128), 8) == 16
    assert forest.fit_memory(spark, ModelParams(fit_memory_mb=128), 64) == 4
    assert forest.fit_memory(spark, ModelParams(fit_memory_mb=100000), 1) == 256
    heap = forest.heap_mb(spark)
    assert heap > 0
    assert forest.fit_memory(spark, ModelParams(), 2) == min(256, max(4, heap // 8 // 2))
