"""The base training table: one complete, all-numeric row per active market."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import all_present
from marketlens.operators.features import FEATURE_COLUMNS
from marketlens.params import DEFAULT_MARKET, MarketParams

TRAINING_COLUMNS = ("geoid", "sales", *FEATURE_COLUMNS, "builder_presence", "homecity")


def builder_presence_flags(geo: DataFrame, presence: DataFrame) -> DataFrame:
    """Per market, the largest presence value listed for its (city, county, state), else 0.

    The presence list is reduced to one row per key before the join, so repeated
    list rows never multiply markets.
    """
    listed = (presence.where(F.col("hhpresence").isNotNull())
              .groupBy("city", "county", "state").agg(F.max("hhpresence").alias("_presence")))
    joined = geo.join(listed, ["city", "county", "state"], "left")
    return joined.select("geoid", F.coalesce("_presence", F.lit(0.0)).alias("builder_presence"))


def home_city_flag(params: MarketParams = DEFAULT_MARKET) -> F.Column:
    """1 for the company's home city (case-insensitive), else 0."""
    return F.when(F.lower("city") == params.home_city.lower(), 1.0).otherwise(0.0)


def joined_markets(target: DataFrame, features: DataFrame) -> DataFrame:
    """Target markets that found a feature row on exact (city, state)."""
    return target.join(features, ["city", "state"], "inner")


def filled_markets(joined: DataFrame, presence_flags: DataFrame,
                   params: MarketParams = DEFAULT_MARKET) -> DataFrame:
    """Fill missing permit columns, attach presence and the home-city flag."""
    filled = joined.fillna(0, subset=list(params.permit_fill))
    with_presence = filled.join(presence_flags, "geoid", "left")
    return with_presence.withColumn("homecity", home_city_flag(params))


def complete_rows(filled: DataFrame) -> DataFrame:
    """Rows with a county and no NULL in any output column."""
    return filled.where(all_present("county", *TRAINING_COLUMNS))


def dedupe_markets(complete: DataFrame) -> DataFrame:
    """One row per geoid: the smallest output values in column order, all as doubles.

    ``min`` of a struct compares fields in order, so the choice is one partial
    aggregation rather than a sorted window.
    """
    values = [F.col(c).cast("double").alias(c) for c in TRAINING_COLUMNS[1:]]
    best = complete.groupBy("geoid").agg(F.min(F.struct(*values)).alias("_row"))
    return best.select("geoid", *[F.col(f"_row.{c}").alias(c) for c in TRAINING_COLUMNS[1:]])


def training_table(target: DataFrame, features: DataFrame, presence_flags: DataFrame,
                   params: MarketParams = DEFAULT_MARKET) -> DataFrame:
    """Target joined to market features, filled, completed and deduplicated."""
    filled = filled_markets(joined_markets(target, features), presence_flags, params)
    return dedupe_markets(complete_rows(filled))


def candidate_table(features: DataFrame, training: DataFrame, sales: DataFrame, presence_flags: DataFrame,
                    params: MarketParams = DEFAULT_MARKET) -> DataFrame:
    """One row for each market that isn't in the training table, with its features by the same rules.

    ``sales`` has a row for each sale. Of several rows of a market the smallest
    complete one stays; features may be NULL if there is none.
    """
    counted = sales.groupBy("city", "state").agg(F.count(F.lit(1)).alias("sales"))
    unseen = features.join(training.select("geoid"), "geoid", "left_anti").join(counted, ["city", "state"], "left").fillna(0, ["sales"])
    filled = filled_markets(unseen, presence_flags, params)
    values = [F.col(c).cast("double").alias(c) for c in TRAINING_COLUMNS[2:]]
    best = filled.groupBy("geoid", "city", "state", "sales").agg(
        F.min(F.struct((~all_present(*TRAINING_COLUMNS[2:])).alias("_incomplete"), *values)).alias("_row"))
    return best.select("geoid", "city", "state", "sales", *[F.col(f"_row.{c}").alias(c) for c in TRAINING_COLUMNS[2:]])


def complete_markets(features: DataFrame, presence_flags: DataFrame, params: MarketParams = DEFAULT_MARKET) -> DataFrame:
    """One row of features for each market that has them all, sold homes or not, by the rules of the training table."""
    columns = TRAINING_COLUMNS[2:]
    complete = filled_markets(features, presence_flags, params).where(all_present(*columns))
    best = complete.groupBy("geoid").agg(F.min(F.struct(*[F.col(c).cast("double").alias(c) for c in columns])).alias("_row"))
    return best.select("geoid", "_row.*")


def target_feature_coverage(target: DataFrame, features: DataFrame) -> DataFrame:
    """Full outer view of the target-feature join on exact (city, state)."""
    markets = features.groupBy("city", "state").agg(F.count_distinct("geoid").alias("_markets"))
    t = target.select("city", "state", "sales", F.lit(True).alias("_t"))
    joined = t.join(markets.withColumn("_f", F.lit(True)), ["city", "state"], "full")
    return joined.select(
        "city", "state",
        F.coalesce("_t", F.lit(False)).alias("in_target"),
        F.coalesce("_f", F.lit(False)).alias("in_features"),
        "sales",
        F.coalesce("_markets", F.lit(0)).cast("long").alias("markets"))


def training_preview(training: DataFrame, n: int = 50) -> DataFrame:
    """The first ``n`` training rows by market key (a top-n, not a full sort)."""
    return training.orderBy("geoid").limit(n)
