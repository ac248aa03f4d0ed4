"""Jobs fitting, diagnosing and scoring the linear model, and screening features.

The training table is stored once per job (its lineage cut) and split by
hashed key, so every model and report of one run sees the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import linear, stats
from marketlens.operators.training import TRAINING_COLUMNS
from marketlens.params import DEFAULT_MARKET, DEFAULT_MODEL, MarketParams, ModelParams
from marketlens.plans.training import split_from, stored_training_table
from marketlens.sources import Tables, export_csv

SCREENED = tuple(c for c in TRAINING_COLUMNS if c not in ("geoid", "sales"))


def _split(spark: SparkSession, data_dir: str, params: MarketParams, model: ModelParams) -> DataFrame:
    return split_from(Tables(spark, data_dir), params, model)


def _train(split_rows: DataFrame) -> DataFrame:
    return split_rows.where(F.col("split") == "train")


def _test(split_rows: DataFrame) -> DataFrame:
    return split_rows.where(F.col("split") == "test")


# ---------------------------------------------------------------- screening

def feature_screen(spark: SparkSession, data_dir: str, params: MarketParams = DEFAULT_MARKET) -> DataFrame:
    """Per feature: trend line against sales, fit, error, correlation and skewness."""
    return stats.feature_screen(stored_training_table(Tables(spark, data_dir), params), SCREENED)


def trend_fitted_values(spark: SparkSession, data_dir: str,
                        params: MarketParams = DEFAULT_MARKET) -> DataFrame:
    """Fitted value of each feature's one-variable trend line, per market."""
    return stats.trend_fitted_values(stored_training_table(Tables(spark, data_dir), params), SCREENED)


def correlation_matrix(spark: SparkSession, data_dir: str, params: MarketParams = DEFAULT_MARKET,
                       model: ModelParams = DEFAULT_MODEL) -> DataFrame:
    """Pairwise correlation of the linear-model features on the training rows."""
    return stats.correlation_matrix(_train(_split(spark, data_dir, params, model)), model.linear_features)


def vif_table(spark: SparkSession, data_dir: str, params: MarketParams = DEFAULT_MARKET,
              model: ModelParams = DEFAULT_MODEL) -> DataFrame:
    """Variance inflation factor of each linear-model feature, uncentred and centred."""
    return stats.vif_table(spark, _train(_split(spark, data_dir, params, model)), model.linear_features)


# ---------------------------------------------------------------- linear model

def fit_linear(split_rows: DataFrame, model: ModelParams = DEFAULT_MODEL,
               on: str = "train") -> linear.LinearFit:
    return linear.fit_ols(split_rows.where(F.col("split") == on), model.linear_features, "sales")


def linear_model(spark: SparkSession, data_dir: str, params: MarketParams = DEFAULT_MARKET,
                 model: ModelParams = DEFAULT_MODEL) -> DataFrame:
    """Coefficients of the six-feature least-squares model fitted on the training split."""
    fit = fit_linear(_split(spark, data_dir, params, model), model)
    return fit.coefficient_table(spark)


def export_linear_coefficients(spark: SparkSession, data_dir: str, out_path: str,
                               params: MarketParams = DEFAULT_MARKET,
                               model: ModelParams = DEFAULT_MODEL) -> None:
    """Fit the linear model and export its coefficient table as CSV with a header."""
    export_csv(linear_model(spark, data_dir, params, model), out_path)


def _scored(rows: DataFrame, fit: linear.LinearFit) -> DataFrame:
    return rows.select("geoid", "split", F.col("sales").alias("actual"),
                       fit.predict().alias("predicted"))


def linear_training_fit(spark: SparkSession, data_dir: str, params: MarketParams = DEFAULT_MARKET,
                        model: ModelParams = DEFAULT_MODEL) -> DataFrame:
    """Adjusted R squared and MAE of the linear model on its own training rows."""
    rows = _split(spark, data_dir, params, model)
    fit = fit_linear(rows, model)
    return linear.training_fit(_scored(_train(rows), fit), len(model.linear_features))


def _exam(rows: DataFrame, fit: linear.LinearFit, name: str) -> DataFrame:
    metrics = linear.regression_metrics(_scored(_test(rows), fit))
    return metrics.select(F.lit(name).alias("model"), "n", "bias", "mae", "r2", "pred_variance")


def evaluate_linear(spark: SparkSession, data_dir: str, params: MarketParams = DEFAULT_MARKET,
                    model: ModelParams = DEFAULT_MODEL) -> DataFrame:
    """Final exam of the linear model on the held-out test markets."""
    rows = _split(spark, data_dir, params, model)
    return _exam(rows, fit_linear(rows, model), "linear")


def evaluate_linear_in_sample(spark: SparkSession, data_dir: str, params: MarketParams = DEFAULT_MARKET,
                              model: ModelParams = DEFAULT_MODEL) -> DataFrame:
    """The exam with the model refitted on the test rows and scored on them (in-sample)."""
    rows = _split(spark, data_dir, params, model)
    return _exam(rows, fit_linear(rows, model, on="test"), "linear_in_sample")


def prediction_table(spark: SparkSession, data_dir: str, params: MarketParams = DEFAULT_MARKET,
                     model: ModelParams = DEFAULT_MODEL) -> DataFrame:
    """Actual against predicted sales per test market, with the ends of the identity line."""
    rows = _split(spark, data_dir, params, model)
    scored = _scored(_test(rows), fit_linear(rows, model))
    ends = scored.agg(F.min("actual").alias("lo"), F.max("actual").alias("hi")).collect()[0]
    return scored.select("geoid", "actual", "predicted",
                         F.lit(ends["lo"]).cast("double").alias("lo"),
                         F.lit(ends["hi"]).cast("double").alias("hi"))


def market_scoring(spark: SparkSession, data_dir: str, params: MarketParams = DEFAULT_MARKET,
                   model: ModelParams = DEFAULT_MODEL) -> DataFrame:
    """Every training market scored by the linear model, with its residual."""
    rows = _split(spark, data_dir, params, model)
    scored = _scored(rows, fit_linear(rows, model))
    return scored.select("geoid", "split", "actual", "predicted",
                         (F.col("actual") - F.col("predicted")).alias("residual"))
