"""Feature screening statistics, correlation and collinearity diagnostics.

All statistics come from aggregations over the table (means and Spark's
numerically stable co-moments); only p-by-p summaries reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def long_features(df: DataFrame, features: Sequence[str], key: str = "geoid",
                  label: str = "sales") -> DataFrame:
    """(key, feature, x, y) rows: every feature value next to the label."""
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("x"))
                      for f in features])
    return df.select(key, F.col(label).cast("double").alias("y"), F.inline(pairs)) \
             .select(key, "feature", "x", "y")


def variance(column: Column) -> Column:
    """Population variance as an aggregate; exactly 0 for a constant column.

    Adding up partitions leaves rounding noise, so a constant is told by its range.
    """
    return F.when(F.min(column) == F.max(column), 0.0).otherwise(F.var_pop(column))


def trend_lines(long: DataFrame) -> DataFrame:
    """Least-squares line of y on x per feature; NULL slope for a constant feature."""
    stats = long.groupBy("feature").agg(
        F.count(F.lit(1)).alias("n"), F.avg("x").alias("_mx"), F.avg("y").alias("_my"),
        variance(F.col("x")).alias("_vx"), variance(F.col("y")).alias("_vy"),
        F.covar_pop("x", "y").alias("_cxy"), F.sum("y").alias("_sy"))
    slope = F.when(F.col("_vx") > 0, F.col("_cxy") / F.col("_vx"))
    return stats.select("*", slope.alias("slope"),
                        (F.col("_my") - slope * F.col("_mx")).alias("intercept"))


def feature_screen(df: DataFrame, features: Sequence[str], key: str = "geoid",
                   label: str = "sales") -> DataFrame:
    """Per feature: trend line against the label, its fit and error, correlation, skewness."""
    long = long_features(df, features, key, label)
    lines = trend_lines(long)
    scored = long.join(lines.select("feature", "slope", "intercept", "_mx"), "feature", "inner")
    fitted = F.col("intercept") + F.col("slope") * F.col("x")
    dev = F.col("x") - F.col("_mx")
    second = scored.groupBy("feature").agg(
        F.sum((F.col("y") - fitted) ** 2).alias("_sse"),
        F.avg(F.abs(fitted - F.col("y"))).alias("_mae"),
        F.avg(dev ** 2).alias("_m2"), F.avg(dev ** 3).alias("_m3"))
    out = lines.join(second, "feature", "inner")
    n = F.col("n").cast("double")
    sst = F.col("_vy") * n
    r2 = F.when(F.col("slope").isNotNull() & (sst > 0), F.lit(1.0) - F.col("_sse") / sst)
    mae = F.when(F.col("slope").isNotNull(), F.col("_mae"))
    corr = F.when((F.col("_vx") > 0) & (F.col("_vy") > 0),
                  F.col("_cxy") / F.sqrt(F.col("_vx") * F.col("_vy")))
    g1 = F.col("_m3") / F.pow(F.col("_m2"), 1.5)
    skew = (F.when(F.col("n") < 3, F.lit(None))
            .when(F.col("_vx") == 0, F.lit(0.0))
            .otherwise(g1 * F.sqrt(n * (n - 1)) / (n - 2)))
    return out.select(
        "feature", "n", "slope", "intercept", r2.alias("r2"), mae.alias("mae"),
        F.try_divide(mae, F.col("_sy")).alias("mae_over_total"),
        corr.alias("corr"), skew.cast("double").alias("skewness"))


def trend_fitted_values(df: DataFrame, features: Sequence[str], key: str = "geoid",
                        label: str = "sales") -> DataFrame:
    """Fitted value of each feature's trend line for every row (NULL for a constant feature)."""
    long = long_features(df, features, key, label)
    lines = trend_lines(long).select("feature", "slope", "intercept")
    joined = long.join(lines, "feature", "inner")
    return joined.select(key, "feature", "x", "y",
                         (F.col("intercept") + F.col("slope") * F.col("x")).alias("fitted"))


# ---------------------------------------------------------------- moments

class Moments:
    """Count, means and population covariances of a set of columns, from one aggregation."""

    def __init__(self, n: int, names: list[str], means: np.ndarray, cov: np.ndarray):
        self.n, self.names, self.means, self.cov = n, names, means, cov

    @classmethod
    def of(cls, df: DataFrame, names: Sequence[str]) -> Moments:
        names = list(names)
        p = len(names)
        aggs = [F.count(F.lit(1)).alias("n")]
        aggs += [F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(names)]
        aggs += [F.covar_pop(F.col(names[i]).cast("double"), F.col(names[j]).cast("double"))
                 .alias(f"c{i}_{j}") for i in range(p) for j in range(i, p)]
        aggs += [F.when(F.min(c) == F.max(c), F.min(c)).cast("double").alias(f"only{i}") for i, c in enumerate(names)]
        row = df.agg(*aggs).collect()[0]
        n = int(row["n"])
        means = np.array([row[f"m{i}"] if row[f"m{i}"] is not None else np.nan for i in range(p)])
        cov = np.zeros((p, p))
        for i in range(p):
            for j in range(i, p):
                v = row[f"c{i}_{j}"]
                cov[i, j] = cov[j, i] = np.nan if v is None else v
        for i in range(p):
            if row[f"only{i}"] is not None:  # a constant varies with nothing
                means[i] = row[f"only{i}"]
                cov[i, :] = cov[:, i] = 0.0
        return cls(n, names, means, cov)

    def centred_gram(self) -> np.ndarray:
        return self.cov * self.n

    def uncentred_gram(self) -> np.ndarray:
        return self.n * (self.cov + np.outer(self.means, self.means))


def min_norm_solve(a: np.ndarray, b: np.ndarray, tol: float = 1e-10) -> np.ndarray:
    """Minimum-norm least-squares solution of the symmetric system ``a x = b``.

    It is solved in the scale-free form ``D^-1 a D^-1`` (D: roots of the
    diagonal), in which columns in dollars and in shares keep all their digits.
    What of the solution lies in the null space of ``a`` is then taken away,
    which makes it the shortest one in the original units.
    """
    x = np.zeros(a.shape[0])
    d = np.sqrt(np.clip(np.diag(a), 0.0, None))
    live = d > 0
    if not live.any():
        return x
    d = d[live]
    values, vectors = np.linalg.eigh(a[np.ix_(live, live)] / np.outer(d, d))
    good = values > tol * values.max()
    found = vectors[:, good] @ ((vectors[:, good].T @ (b[live] / d)) / values[good]) / d
    if not good.all():
        # directions of the null space in original units, the longest taken as unit
        free = vectors[:, ~good] / d[:, None]
        basis = np.linalg.qr(free / np.abs(free).max(axis=0))[0]
        found -= basis @ (basis.T @ found)
    x[live] = found
    return x


def _residual_share(gram: np.ndarray, i: int, others: list[int]) -> float:
    """SSE of regressing column i on ``others`` (minimum-norm least squares)."""
    if not others:
        return float(gram[i, i])
    g_oo = gram[np.ix_(others, others)]
    g_oi = gram[others, i]
    beta = min_norm_solve(g_oo, g_oi)
    return float(gram[i, i] - g_oi @ beta)


def _vifs(gram: np.ndarray, tol: float = 1e-10) -> list[float | None]:
    p = gram.shape[0]
    live = [i for i in range(p) if gram[i, i] > 0]
    out: list[float | None] = []
    for i in range(p):
        if i not in live:
            out.append(None)
            continue
        sse = _residual_share(gram, i, [j for j in live if j != i])
        out.append(float("inf") if sse <= tol * gram[i, i] else float(gram[i, i] / sse))
    return out


def vif_table(spark: SparkSession, df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Variance inflation factors, without intercept (uncentred) and centred.

    A feature that is all zero (uncentred) or constant (centred) gets NULL and is
    left out of the other regressions; one the others explain exactly gets +inf.
    """
    mom = Moments.of(df, features)
    unc, cen = _vifs(mom.uncentred_gram()), _vifs(mom.centred_gram())
    rows = [(f, unc[i], cen[i]) for i, f in enumerate(features)]
    schema = T.StructType([T.StructField("feature", T.StringType()),
                           T.StructField("vif_uncentred", T.DoubleType()),
                           T.StructField("vif_centred", T.DoubleType())])
    return spark.createDataFrame(rows, schema)


def correlation_matrix(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered feature pair, from one aggregation.

    NULL when either feature is constant (no division by zero is raised).
    """
    features = list(features)
    p = len(features)
    var = {f: variance(F.col(f).cast("double")) for f in features}
    cells = []
    for i in range(p):
        for j in range(p):
            a, b = features[i], features[j]
            cov = F.covar_pop(F.col(a).cast("double"), F.col(b).cast("double"))
            corr = F.when((var[a] > 0) & (var[b] > 0), cov / F.sqrt(var[a] * var[b]))
            cells.append(F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), corr.alias("corr")))
    return df.agg(F.array(*cells).alias("_cells")).select(F.inline("_cells"))
