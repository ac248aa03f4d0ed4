"""Jobs fitting, scoring and explaining the random forest on the enriched table.

The split is assigned once on the base training table and reused for the
enriched table, so the linear model and the forest are examined on the same
test markets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import collinearity, forest, importance, linear, split
from marketlens.operators.households import TEXT_ATTRIBUTES
from marketlens.operators.training import TRAINING_COLUMNS
from marketlens.params import DEFAULT_MARKET, DEFAULT_MODEL, MarketParams, ModelParams
from marketlens.plans.training import enriched_from, stored_training_table
from marketlens.session import materialize
from marketlens.sources import Tables

class ForestInputs:
    """The enriched table with its split, stored once per job, and its feature list."""

    def __init__(self, spark: SparkSession, data_dir: str, params: MarketParams = DEFAULT_MARKET,
                 model: ModelParams = DEFAULT_MODEL):
        t = Tables(spark, data_dir)
        self.spark, self.model = spark, model
        base = stored_training_table(t, params)
        self.base = materialize(split.exact_split(base, "geoid", model).drop("h"))
        enriched, self.names = enriched_from(t, params, base=base)
        self.enriched = materialize(enriched.join(self.base.select("geoid", "split"), "geoid", "inner"))
        self.features = [c for c in self.enriched.columns if c not in ("geoid", "sales", "split")]

    def rows(self, which: str | None = None, features: list[str] | None = None) -> DataFrame:
        df = self.enriched if which is None else self.enriched.where(F.col("split") == which)
        return forest.prepare(df.select("geoid", "sales", "split", *(features or self.features)),
                              features or self.features)

    def fit(self, features: list[str] | None = None) -> forest.FittedForest:
        return forest.fit_forest(self.rows("train", features), features or self.features,
                                 "sales", self.model)


def _metrics(scored: DataFrame, name: str) -> DataFrame:
    m = linear.regression_metrics(scored, "sales", "prediction")
    return m.select(F.lit(name).alias("model"), "n", "bias", "mae", "r2", "pred_variance")


def forest_model(spark: SparkSession, data_dir: str, params: MarketParams = DEFAULT_MARKET,
                 model: ModelParams = DEFAULT_MODEL) -> DataFrame:
    """Fit the forest on the enriched training split; one row per fitted tree."""
    inputs = ForestInputs(spark, data_dir, params, model)
    return inputs.fit().tree_table(spark)


def forest_oob_score(spark: SparkSession, data_dir: str, params: MarketParams = DEFAULT_MARKET,
                     model: ModelParams = DEFAULT_MODEL) -> DataFrame:
    """Out-of-bag R squared: each training market scored only by trees that did not draw it."""
    inputs = ForestInputs(spark, data_dir, params, model)
    rows = inputs.rows("train")
    return forest.oob_score(forest.fit_forest(rows, inputs.features, "sales", model, leave_out=True), rows)


def forest_scoring(spark: SparkSession, data_dir: str, params: MarketParams = DEFAULT_MARKET,
                   model: ModelParams = DEFAULT_MODEL) -> DataFrame:
    """Every enriched market scored by the forest: actual, predicted and residual."""
    inputs = ForestInputs(spark, data_dir, params, model)
    scored = inputs.fit().predict(inputs.rows())
    return scored.select("geoid", "split", F.col("sales").alias("actual"),
                         F.col("prediction").alias("predicted"),
                         (F.col("sales") - F.col("prediction")).alias("residual"))


def evaluate_forest(spark: SparkSession, data_dir: str, params: MarketParams = DEFAULT_MARKET,
                    model: ModelParams = DEFAULT_MODEL) -> DataFrame:
    """Final exam of the forest on the held-out test markets."""
    inputs = ForestInputs(spark, data_dir, params, model)
    return _metrics(inputs.fit().predict(inputs.rows("test")), "forest")


def forest_prediction_table(spark: SparkSession, data_dir: str,
                            params: MarketParams = DEFAULT_MARKET,
                            model: ModelParams = DEFAULT_MODEL) -> DataFrame:
    """Actual against forest-predicted sales per test market, with the ends of the identity line.

    The forest's counterpart of the linear prediction table: ``lo`` and ``hi``
    are the smallest and largest actual sales over the test markets.
    """
    inputs = ForestInputs(spark, data_dir, params, model)
    scored = materialize(inputs.fit().predict(inputs.rows("test")).select(
        "geoid", F.col("sales").alias("actual"), F.col("prediction").alias("predicted")))
    ends = scored.agg(F.min("actual").alias("lo"), F.max("actual").alias("hi")).first()
    return scored.select("geoid", "actual", "predicted",
                         F.lit(ends["lo"]).cast("double").alias("lo"),
                         F.lit(ends["hi"]).cast("double").alias("hi"))


def permutation_importance(spark: SparkSession, data_dir: str, params: MarketParams = DEFAULT_MARKET,
                           model: ModelParams = DEFAULT_MODEL) -> DataFrame:
    """Mean drop in R squared over shuffles of each feature, for the forest on its training rows."""
    inputs = ForestInputs(spark, data_dir, params, model)
    fitted = inputs.fit()
    return importance.permutation_importance(
        inputs.rows("train"), inputs.features, fitted, "sales", "geoid",
        model.seed, model.permutation_repeats)


def importance_ranking(spark: SparkSession, data_dir: str, params: MarketParams = DEFAULT_MARKET,
                       model: ModelParams = DEFAULT_MODEL) -> DataFrame:
    """Forest features ordered by permutation importance, highest first."""
    return importance.importance_ranking(permutation_importance(spark, data_dir, params, model))


def linear_permutation_importance(spark: SparkSession, data_dir: str,
                                  params: MarketParams = DEFAULT_MARKET,
                                  model: ModelParams = DEFAULT_MODEL) -> DataFrame:
    """Permutation importance of the linear model's features on its training rows."""
    t = Tables(spark, data_dir)
    rows = materialize(split.exact_split(stored_training_table(t, params), "geoid", model))
    train = rows.where(F.col("split") == "train")
    fit = linear.fit_ols(train, model.linear_features, "sales")
    xs = F.array(*[F.col(f).cast("double") for f in model.linear_features])

    def predict(df: DataFrame) -> DataFrame:
        pred = F.lit(fit.intercept)
        for i, beta in enumerate(fit.coefficients):
            pred = pred + F.lit(beta) * F.col("xs")[i]
        return df.withColumn("prediction", pred)

    return importance.permutation_importance(
        train.select("geoid", "sales", xs.alias("xs")), model.linear_features, predict,
        "sales", "geoid", model.seed, model.permutation_repeats)


def _named_features(inputs: ForestInputs) -> list[tuple[str, str | None, str]]:
    """(attribute, level, column) of each feature: those of the training table as they stand, then households' by name."""
    source = {name: pair for pair, name in inputs.names.items()}
    base = [(c, None, c) for c in TRAINING_COLUMNS if c in inputs.features]
    others = [(*source.get(c, (c, None)), c) for c in inputs.features if c not in TRAINING_COLUMNS]
    return base + sorted(others, key=lambda f: (f[0].encode(), f[1] is not None, (f[1] or "").encode()))


def feature_redundancy(spark: SparkSession, data_dir: str, params: MarketParams = DEFAULT_MARKET,
                       model: ModelParams = DEFAULT_MODEL) -> DataFrame:
    """Which features of the forest only repeat earlier ones, and the variance inflation of the others.

    Over the forest's training markets. ``vif`` is NULL for a redundant feature.
    """
    inputs = ForestInputs(spark, data_dir, params, model)
    named = _named_features(inputs)
    spread = collinearity.Spread.of(inputs.enriched.where(F.col("split") == "train"), [c for _, _, c in named])
    redundant = spread.redundant()
    kept = [i for i, r in enumerate(redundant) if not r]
    vif = dict(zip(kept, spread.inflation(kept).tolist()))
    rows = [(attribute, level, redundant[i], vif.get(i)) for i, (attribute, level, _) in enumerate(named)]
    return spark.createDataFrame(rows, "attribute string, level string, redundant boolean, vif double")


def feature_group_importance(spark: SparkSession, data_dir: str, params: MarketParams = DEFAULT_MARKET,
                             model: ModelParams = DEFAULT_MODEL, least_correlation: float = 0.9) -> DataFrame:
    """Permutation importance of groups of features that stand in for each other.

    Levels of one attribute are a group, and so are features correlated by
    ``least_correlation``. All of a group are shuffled together, so that none
    of them can give away what another one hides.
    """
    inputs = ForestInputs(spark, data_dir, params, model)
    named = _named_features(inputs)
    columns = [c for _, _, c in named]
    spread = collinearity.Spread.of(inputs.enriched.where(F.col("split") == "train"), columns)
    groups = collinearity.linked_groups(spread.correlations(), [None if level is None else attribute for attribute, level, _ in named], least_correlation)
    number = [g - 1 for g in groups]
    drops = importance.permutation_importance(
        inputs.rows("train", columns), columns, inputs.fit(columns), "sales", "geoid", model.seed, model.permutation_repeats, groups=number)
    found = {r["feature"]: r["importance"] for r in drops.collect()}
    rows = [(attribute, level, g, groups.count(g), found.get(columns[groups.index(g)])) for (attribute, level, _), g in zip(named, groups)]
    return spark.createDataFrame(rows, "attribute string, level string, group_no long, members long, importance double")


def _eliminate(inputs: ForestInputs) -> DataFrame:
    model = inputs.model

    def fit(rows: DataFrame, features: list[str]) -> forest.FittedForest:
        return forest.fit_forest(rows, features, "sales", model, leave_out=True)

    def oob(fitted: forest.FittedForest, rows: DataFrame) -> float | None:
        return forest.oob_score(fitted, rows).first()["oob_r2"]

    return importance.backward_elimination(
        inputs.spark, inputs.features, lambda features: inputs.rows("train", features), fit, oob,
        "sales", "geoid", model.seed, model.permutation_repeats)


def backward_elimination(spark: SparkSession, data_dir: str, params: MarketParams = DEFAULT_MARKET,
                         model: ModelParams = DEFAULT_MODEL) -> DataFrame:
    """Drop every feature with importance <= 0, refit and rescore, until none is dropped.

    One row per round: features before and after, the dropped names, the
    survivors, and the refitted forest's training and out-of-bag R squared.
    """
    return _eliminate(ForestInputs(spark, data_dir, params, model))


def _survivors(inputs: ForestInputs) -> list[str]:
    return _eliminate(inputs).orderBy(F.desc("round")).first()["survivors"]


def elimination_feature_table(spark: SparkSession, data_dir: str, params: MarketParams = DEFAULT_MARKET,
                              model: ModelParams = DEFAULT_MODEL) -> DataFrame:
    """Markets and the values of the features that survive elimination, one row for each pair.

    ``level`` is the level of a text attribute whose share is the value, else NULL.
    """
    inputs = ForestInputs(spark, data_dir, params, model)
    source = {name: pair for pair, name in inputs.names.items()}
    cells = []
    for name in _survivors(inputs):
        attribute, level = source.get(name, (name, None))
        cells.append(F.struct(F.lit(attribute).alias("attribute"), F.lit(level).cast("string").alias("level"),
                              F.col(name).cast("double").alias("value")))
    return inputs.enriched.select("geoid", F.col("sales").cast("double").alias("sales"), F.inline(F.array(*cells)))


def selected_forest_exam(spark: SparkSession, data_dir: str, params: MarketParams = DEFAULT_MARKET,
                         model: ModelParams = DEFAULT_MODEL) -> DataFrame:
    """Final exam of the forest refitted on the features that survive elimination."""
    inputs = ForestInputs(spark, data_dir, params, model)
    chosen = _survivors(inputs)
    scored = inputs.fit(chosen).predict(inputs.rows("test", chosen))
    m = _metrics(scored, "forest_selected")
    return m.select("model", "n", F.lit(len(chosen)).cast("long").alias("features"), "bias", "mae", "r2", "pred_variance")


def frozen_feature_projection(spark: SparkSession, data_dir: str, params: MarketParams = DEFAULT_MARKET,
                              model: ModelParams = DEFAULT_MODEL,
                              frozen: Sequence[str | tuple[str, str]] | None = None) -> DataFrame:
    """The enriched table projected onto a frozen feature list.

    Without a list, it is what survives elimination on the same tables.

    A plain name must be a column of the enriched table; an (attribute, level)
    pair must name a known household attribute, and a level the fitted
    vocabulary has not seen is 0 for every market.
    """
    inputs = ForestInputs(spark, data_dir, params, model)
    if frozen is None:
        return inputs.enriched.select("geoid", "sales", *_survivors(inputs))
    known = set(TEXT_ATTRIBUTES)
    cols = []
    for item in frozen:
        if isinstance(item, tuple):
            attribute, level = item
            if attribute not in known:
                raise ValueError(f"unknown household attribute {attribute!r} in frozen features")
            name = inputs.names.get((attribute, level))
            label = f"{attribute}={level}"
            cols.append((F.col(name) if name else F.lit(0.0)).cast("double").alias(label))
        else:
            if item not in inputs.features:
                raise ValueError(f"unknown feature {item!r} in frozen features")
            cols.append(F.col(item).cast("double").alias(item))
    return inputs.enriched.select("geoid", "sales", *cols)


def compare_models(spark: SparkSession, data_dir: str, params: MarketParams = DEFAULT_MARKET,
                   model: ModelParams = DEFAULT_MODEL) -> DataFrame:
    """Linear model on the base table and forest on the enriched table, on one split."""
    inputs = ForestInputs(spark, data_dir, params, model)
    base = inputs.base
    fit = linear.fit_ols(base.where(F.col("split") == "train"), model.linear_features, "sales")
    lin = base.where(F.col("split") == "test").withColumn("prediction", fit.predict())
    fitted = inputs.fit()
    rf = fitted.predict(inputs.rows("test"))
    counts = {r["split"]: r["n"] for r in base.groupBy("split").agg(F.count(F.lit(1)).alias("n"))
              .collect()}
    enriched_counts = {r["split"]: r["n"] for r in inputs.enriched.groupBy("split")
                       .agg(F.count(F.lit(1)).alias("n")).collect()}
    lin_m = _metrics(lin, "linear").withColumn("table", F.lit("base")) \
        .withColumn("n_train", F.lit(counts.get("train", 0)).cast("long"))
    rf_m = _metrics(rf, "forest").withColumn("table", F.lit("enriched")) \
        .withColumn("n_train", F.lit(enriched_counts.get("train", 0)).cast("long"))
    cols = ["model", "table", "n_train", F.col("n").alias("n_test"), "bias", "mae", "r2",
            "pred_variance"]
    return lin_m.select(*cols).unionByName(rf_m.select(*cols))
