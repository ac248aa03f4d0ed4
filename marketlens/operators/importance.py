"""Permutation importance and backward feature elimination.

Importance of a feature is the mean drop in R squared when its values are
shuffled across rows, over several seeded repeats. The shuffle is a Spark job:
for repeat ``r`` every row gets ``h = md5(seed:r:key)``, rows are spread over
ranges of ``h``, ordered inside each, and each row takes the next row's values;
the last of a range takes those of the next range's first. That is one random
cycle through all rows, whatever the number of ranges. Every
(row, repeat, feature) copy is scored in one pass and reduced by
(repeat, feature), so only p numbers per repeat reach the driver. A forest
needs no such copies: it tells how its error grows with each shuffled feature,
since most features play no part in the score of a row. Features that
stand in for each other can be shuffled together, as a group.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions import seeded_hash32
from marketlens.operators.forest import FittedForest
from marketlens.operators.linear import regression_metrics
from marketlens.operators.stats import variance
from marketlens.session import materialize

# Scores rows carrying an ``xs`` feature array; returns them with ``prediction``.
Predictor = Callable[[DataFrame], DataFrame]
# Training rows (key, label, ``xs`` in the given feature order) for a feature list.
RowBuilder = Callable[[list[str]], DataFrame]
# Fits a model on such rows and returns its predictor.
Fitter = Callable[[DataFrame, list[str]], Predictor]
# Out-of-bag R squared of a fitted predictor on its rows, if the model has one.
OutOfBag = Callable[[Predictor, DataFrame], float | None]

ELIMINATION_SCHEMA = T.StructType([
    T.StructField("round", T.IntegerType()), T.StructField("features_before", T.IntegerType()),
    T.StructField("dropped", T.IntegerType()), T.StructField("features_after", T.IntegerType()),
    T.StructField("train_r2", T.DoubleType()), T.StructField("oob_r2", T.DoubleType()),
    T.StructField("dropped_features", T.ArrayType(T.StringType())),
    T.StructField("survivors", T.ArrayType(T.StringType()))])

SNAP = 1e-12


def _donors(rows: DataFrame, key: str, seed: int, repeats: int, range_rows: int) -> DataFrame:
    ranges = max(1, math.ceil(rows.count() / range_rows))
    reps = rows.select(key, "xs", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))).alias("r"))
    keyed = reps.withColumn("_h", seeded_hash32(seed, F.col("r"), F.col(key)))
    keyed = keyed.withColumn("_range", F.floor(F.col("_h") * ranges / 2 ** 32))
    firsts = keyed.groupBy("r", "_range").agg(F.min_by("xs", F.struct("_h", key)).alias("_first"))
    # a row for each repeat and range, so these windows are small
    order = Window.partitionBy("r").orderBy("_range")
    firsts = firsts.select("r", "_range", F.coalesce(
        F.lead("_first").over(order),
        F.first("_first").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))).alias("_next"))
    following = F.lead("xs").over(Window.partitionBy("r", "_range").orderBy("_h", key))
    return (keyed.withColumn("_ds", following).join(firsts, ["r", "_range"])
            .select(key, "r", F.coalesce("_ds", "_next").alias("_ds")))


def permutation_importance(rows: DataFrame, features: Sequence[str], predict: Predictor,
                           label: str = "sales", key: str = "geoid", seed: int = 100,
                           repeats: int = 10, range_rows: int = 100000, groups: Sequence[int] | None = None) -> DataFrame:
    """(feature, importance, importance_std, repeats) for every feature.

    ``groups`` tells the group of each feature, by any numbers from 0 to less
    than the number of features; then all of a group take the same other row's
    values at once, and the result has a row for each group, named by its first feature.

    ``rows`` holds key, label and ``xs`` (feature values in ``features`` order).
    Importances within 1e-12 of zero are reported as 0, so summation noise
    cannot decide a ``<= 0`` test.
    """
    features = list(features)
    groups = list(range(len(features)) if groups is None else groups)
    names = F.create_map(*[F.lit(x) for g in sorted(set(groups)) for x in (g, features[groups.index(g)])])
    if isinstance(predict, FittedForest):
        drops = _forest_drops(rows, predict, groups, label, key, seed, repeats, range_rows)
    else:
        drops = _drops(rows, predict, groups, label, key, seed, repeats, range_rows)
    out = drops.groupBy("j").agg(F.avg("drop").alias("_mean"), F.stddev_pop("drop").alias("_std"),
                                 F.count(F.lit(1)).alias("repeats"))
    snapped = F.when(F.abs(F.col("_mean")) < SNAP, F.lit(0.0)).otherwise(F.col("_mean"))
    return out.select(names[F.col("j")].alias("feature"), snapped.alias("importance"),
                      F.col("_std").alias("importance_std"), "repeats")


def _forest_drops(rows: DataFrame, fitted: FittedForest, groups: list[int], label: str, key: str,
                  seed: int, repeats: int, range_rows: int) -> DataFrame:
    """(r, j, drop): how much R squared falls in each repeat and group of features."""
    base = rows.select(key, F.col(label).cast("double").alias("_y"), fitted.coded().alias("xs"))
    donors = _donors(base, key, seed, repeats, range_rows)
    more = fitted.shuffled_errors(materialize(base.join(donors, key).select("r", "_y", "xs", "_ds")), groups)
    sst = base.agg((variance(F.col("_y")) * F.count(F.lit(1))).alias("sst"))
    return (more.where(F.col("j").isin(*set(groups))).crossJoin(sst)
            .select("r", "j", F.when(F.col("sst") > 0, F.col("more") / F.col("sst")).alias("drop")))


def _drops(rows: DataFrame, predict: Predictor, groups: list[int], label: str, key: str,
           seed: int, repeats: int, range_rows: int) -> DataFrame:
    """The same for any model, by scoring a copy of each row for each repeat and group."""
    group_of = F.lit(groups)
    base = rows.select(key, F.col(label).cast("double").alias("_y"), "xs")
    donors = _donors(base, key, seed, repeats, range_rows)
    # each repeat has a row for each of the rows, which all cores should score; they are dealt
    # out before they are copied for every feature, since the copies are many times larger
    spread = rows.sparkSession.sparkContext.defaultParallelism
    permuted = (base.join(donors, key, "inner").repartition(spread, "r", key)
                .select(key, "_y", "r", F.explode(F.lit(sorted(set(groups)))).alias("j"), "xs", "_ds"))
    permuted = permuted.select(
        key, "_y", "r", "j",
        F.transform(F.arrays_zip("xs", "_ds", group_of.alias("g")),
                    lambda v: F.when(v["g"] == F.col("j"), v["_ds"]).otherwise(v["xs"])).alias("xs"))
    intact = base.select(key, "_y", F.lit(-1).alias("r"), F.lit(-1).alias("j"), "xs")
    scored = predict(permuted.unionByName(intact))
    per_run = scored.groupBy("r", "j").agg(
        F.sum((F.col("_y") - F.col("prediction")) ** 2).alias("sse"),
        (variance(F.col("_y")) * F.count(F.lit(1))).alias("sst"))
    r2 = F.when(F.col("sst") > 0, F.lit(1.0) - F.col("sse") / F.col("sst"))
    # per_run holds (repeats x features + 1) rows, so one window over it is bounded
    base_r2 = F.max(F.when(F.col("j") == -1, r2)).over(Window.partitionBy())
    return (per_run.select("r", "j", r2.alias("r2"), base_r2.alias("_base"))
            .where(F.col("j") >= 0)
            .select("r", "j", (F.col("_base") - F.col("r2")).alias("drop")))


def importance_ranking(importances: DataFrame) -> DataFrame:
    """Features ordered by importance, highest first, with their rank."""
    w = Window.orderBy(F.desc("importance"), "feature")
    return importances.select(F.row_number().over(w).alias("rank"), "feature", "importance",
                              "importance_std").orderBy("rank")


def backward_elimination(spark: SparkSession, features: Sequence[str], rows_for: RowBuilder,
                         fit: Fitter, oob: OutOfBag | None = None, label: str = "sales",
                         key: str = "geoid", seed: int = 100, repeats: int = 10) -> DataFrame:
    """Drop every feature with importance <= 0, refit and rescore, until none is dropped.

    Works for any model: ``rows_for`` builds the training rows of a feature
    list, ``fit`` returns a predictor, ``oob`` (optional) scores it out of bag.
    Round ``r`` shuffles with seed ``seed + r - 1`` and starts from the model
    that the round before it refitted. One row per round with the training (and
    out-of-bag) R squared on its survivors; the last round drops nothing. At
    least one feature is always kept, so every other round leaves fewer. Only
    feature names and p importances reach the driver.
    """
    def scores(predict: Predictor, rows: DataFrame) -> tuple[float | None, float | None]:
        train = regression_metrics(predict(rows), label, "prediction").first()["r2"]
        return train, oob(predict, rows) if oob is not None else None

    current, history = list(features), []
    rows = rows_for(current)
    predict = fit(rows, current)
    while True:
        found = permutation_importance(rows, current, predict, label, key, seed + len(history), repeats)
        drop = {r.feature: r.importance for r in found.collect()}
        keep = [f for f in current if drop.get(f) is not None and drop[f] > 0]
        keep = keep or [max(current, key=lambda f: (drop.get(f) or float("-inf"), f))]
        losers = sorted(set(current) - set(keep))
        if losers:
            rows.unpersist()
            rows = rows_for(keep)
            predict = fit(rows, keep)
        history.append((len(history) + 1, len(current), len(losers), len(keep), *scores(predict, rows), losers, keep))
        if not losers:
            rows.unpersist()
            return spark.createDataFrame(history, ELIMINATION_SCHEMA)
        current = keep
