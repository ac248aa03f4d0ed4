"""Ordinary least squares on a DataFrame, and regression metrics.

The fit is one aggregation of means and population co-moments (Spark's
numerically stable online covariance), then a p-by-p solve on the driver.
Slopes are the minimum-norm least-squares solution for the centred features,
so a constant or exactly collinear feature never breaks the fit; the
intercept is mean(y) minus the slopes times the feature means. Scoring is a
plain column expression, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.operators.stats import Moments, min_norm_solve, variance


@dataclass(frozen=True)
class LinearFit:
    features: tuple[str, ...]
    intercept: float
    coefficients: tuple[float, ...]
    n: int

    def predict(self) -> Column:
        """Prediction as a column expression over the feature columns."""
        expr = F.lit(float(self.intercept))
        for name, beta in zip(self.features, self.coefficients):
            expr = expr + F.lit(float(beta)) * F.col(name).cast("double")
        return expr

    def coefficient_table(self, spark: SparkSession) -> DataFrame:
        """One row per parameter: raw coefficient and its value rounded to 2 places (ties to even)."""
        rows = [("intercept", self.intercept)] + list(zip(self.features, self.coefficients))
        schema = T.StructType([T.StructField("param", T.StringType()),
                               T.StructField("raw", T.DoubleType())])
        df = spark.createDataFrame([(p, float(v)) for p, v in rows], schema)
        return df.select("param", F.bround("raw", 2).alias("value"), "raw")


def fit_ols(df: DataFrame, features: Sequence[str], label: str = "sales") -> LinearFit:
    """Least squares with intercept and no regularisation."""
    features = tuple(features)
    mom = Moments.of(df, [*features, label])
    p = len(features)
    if mom.n == 0:
        raise ValueError("cannot fit a linear model on an empty table")
    cxx = mom.cov[:p, :p]
    cxy = mom.cov[:p, p]
    beta = min_norm_solve(cxx, cxy)
    intercept = float(mom.means[p] - beta @ mom.means[:p])
    return LinearFit(features, intercept, tuple(float(b) for b in beta), mom.n)


def regression_metrics(scored: DataFrame, label: str = "actual", pred: str = "predicted") -> DataFrame:
    """n, bias, MAE, R squared (NULL when the actuals are constant) and prediction variance."""
    y, yhat = F.col(label).cast("double"), F.col(pred).cast("double")
    sst = variance(y) * F.count(F.lit(1))
    sse = F.sum((y - yhat) ** 2)
    return scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(yhat - y).alias("bias"),
        F.avg(F.abs(yhat - y)).alias("mae"),
        F.when(sst > 0, F.lit(1.0) - sse / sst).alias("r2"),
        F.var_pop(yhat).alias("pred_variance"))


def training_fit(scored: DataFrame, p: int, label: str = "actual", pred: str = "predicted") -> DataFrame:
    """n, p, R squared, adjusted R squared (NULL when n <= p + 1) and MAE on the fitted rows."""
    m = regression_metrics(scored, label, pred)
    n = F.col("n").cast("double")
    adj = F.when(F.col("n") > p + 1,
                 F.lit(1.0) - (F.lit(1.0) - F.col("r2")) * (n - 1) / (n - p - 1))
    return m.select("n", F.lit(p).cast("long").alias("p"), "r2", adj.alias("adj_r2"), "mae")
