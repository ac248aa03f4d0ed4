"""Jobs that forecast sales: of markets which the models haven't seen, and of the coming year."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions import all_present
from marketlens.operators import features, forest, households, linear, peers, sales, training
from marketlens.params import DEFAULT_MARKET, DEFAULT_MODEL, MarketParams, ModelParams
from marketlens.plans.forest import ForestInputs
from marketlens.plans.market import market_features_from, market_timeline
from marketlens.plans.training import stored_training_table
from marketlens.session import materialize
from marketlens.sources import Tables

log = logging.getLogger(__name__)


@dataclass
class SalesModels:
    """Both fitted models, with the household levels that the forest has columns for."""

    linear: linear.LinearFit
    forest: forest.FittedForest
    levels: dict[tuple[str, str], str]

    @classmethod
    def fit(cls, inputs: ForestInputs) -> SalesModels:
        train = inputs.base.where(F.col("split") == "train")
        return cls(linear.fit_ols(train, inputs.model.linear_features, "sales"), inputs.fit(), inputs.names)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Store the models in a new folder."""
        fit = self.linear
        spark.createDataFrame([(list(fit.features), fit.intercept, list(fit.coefficients), fit.n)],
                              "features array<string>, intercept double, coefficients array<double>, n long").write.parquet(f"{folder}/linear")
        spark.createDataFrame([(*pair, name) for pair, name in self.levels.items()],
                              "attribute string, level string, name string").write.parquet(f"{folder}/levels")
        self.forest.save(spark, f"{folder}/forest")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> SalesModels:
        fit = spark.read.parquet(f"{folder}/linear").first()
        levels = spark.read.parquet(f"{folder}/levels").collect()
        return cls(linear.LinearFit(tuple(fit["features"]), fit["intercept"], tuple(fit["coefficients"]), fit["n"]),
                   forest.FittedForest.load(spark, f"{folder}/forest"), {(r["attribute"], r["level"]): r["name"] for r in levels})


def forecast_candidates(t: Tables, known: DataFrame, models: SalesModels, params: MarketParams = DEFAULT_MARKET) -> DataFrame:
    """Score every market that isn't in ``known``, the training table, with fitted models."""
    geo = features.geo_dimension(t.places, params)
    presence = training.builder_presence_flags(geo, t.builder_presence)
    cleaned = sales.sales_clean(t.home_sales, t.nearby_areas, params)
    candidates = materialize(training.candidate_table(market_features_from(t, params), known, cleaned, presence, params))

    extract = households.household_extract(geo, t.households, candidates)
    stats = materialize(households.market_level_stats(households.complete_households(extract)))
    profiles = households.profiles_by_vocabulary(stats, models.levels)
    complete = candidates.where(all_present(*training.TRAINING_COLUMNS[2:])).join(profiles, "geoid")
    scored = models.forest.predict(forest.prepare(complete, models.forest.features, carry=()))
    return candidates.join(scored.select("geoid", F.col("prediction").alias("forest_predicted")), "geoid", "left").select(
        "geoid", "city", "state", "sales", models.linear.predict().alias("linear_predicted"), "forest_predicted")


def candidate_market_forecast(spark: SparkSession, data_dir: str, params: MarketParams = DEFAULT_MARKET,
                              model: ModelParams = DEFAULT_MODEL, saved: str | None = None) -> DataFrame:
    """Expected sales, by both models, of every market that the models were not trained on.

    ``saved`` names a folder of ``SalesModels.save``; without it the models are fitted first.
    """
    inputs = ForestInputs(spark, data_dir, params, model)
    models = SalesModels.load(spark, saved) if saved else SalesModels.fit(inputs)
    return forecast_candidates(Tables(spark, data_dir), inputs.base, models, params)


def comparable_markets(spark: SparkSession, data_dir: str, params: MarketParams = DEFAULT_MARKET) -> DataFrame:
    """The five markets with known sales that are most like each market."""
    t = Tables(spark, data_dir)
    geo = features.geo_dimension(t.places, params)
    presence = training.builder_presence_flags(geo, t.builder_presence)
    markets = materialize(training.complete_markets(market_features_from(t, params), presence, params))
    return peers.nearest_markets(markets, stored_training_table(t, params), training.TRAINING_COLUMNS[2:])


# ---------------------------------------------------------------- the coming year

def yearly_history(markets: DataFrame, timeline: DataFrame, years: range) -> DataFrame:
    """Sales of each market in each year, with its sales and permits of the year before; 0 where it has none."""
    yearly = timeline.groupBy("geoid", F.year("month").alias("year")).agg(F.sum("sales").alias("sales"), F.sum("permits").alias("permits"))
    before = yearly.select("geoid", (F.col("year") + 1).alias("year"), F.col("sales").alias("last_year"), F.col("permits").alias("last_permits"))
    grid = markets.select("geoid", F.explode(F.array(*map(F.lit, years))).alias("year"))
    return grid.join(yearly.drop("permits"), ["geoid", "year"], "left").join(before, ["geoid", "year"], "left").fillna(
        0, ["sales", "last_year", "last_permits"])


def forecast_years(history: DataFrame, params: MarketParams = DEFAULT_MARKET) -> DataFrame:
    """Each forecast year, predicted by a line fitted on the years before it only."""
    def forecast(year: int) -> DataFrame:
        past = history.where(F.col("year").between(params.first_fit_year, year - 1))
        fit = linear.fit_ols(past, ("last_year", "last_permits"), "sales")
        actual = F.lit(None).cast("long") if year == params.open_year else F.col("sales")
        return history.where(F.col("year") == year).select(
            "geoid", "year", fit.predict().alias("predicted"), "last_year", actual.alias("actual"))

    return reduce(DataFrame.union, map(forecast, params.forecast_years))


def forecast_errors(forecast: DataFrame) -> DataFrame:
    """For each past year, the mean absolute error of the forecast, and that of repeating last year's sales."""
    return forecast.where("actual is not null").groupBy("year").agg(
        F.count("*").alias("markets"), F.avg(F.abs(F.col("predicted") - F.col("actual"))).alias("mae"),
        F.avg(F.abs(F.col("last_year") - F.col("actual"))).alias("mae_repeating"))


def next_year_forecast(spark: SparkSession, data_dir: str, params: MarketParams = DEFAULT_MARKET) -> DataFrame:
    """Expected sales of each market in the coming year, and the same forecast for past years.

    The errors of the past years are logged; ``next_year_forecast_errors`` returns them.
    """
    geo = features.geo_dimension(Tables(spark, data_dir).places, params)
    years = range(params.first_fit_year, max(params.forecast_years) + 1)
    history = materialize(yearly_history(geo, market_timeline(spark, data_dir, params=params), years))
    if history.isEmpty():
        return history.select("geoid", "year", F.lit(0.0).alias("predicted"), "last_year", F.col("sales").alias("actual"))
    forecast = forecast_years(history, params)
    for r in forecast_errors(forecast).orderBy("year").collect():
        log.info("%s: mean absolute error %.3f, repeating last year's sales %.3f", r["year"], r["mae"], r["mae_repeating"])
    return forecast


def next_year_forecast_errors(spark: SparkSession, data_dir: str, params: MarketParams = DEFAULT_MARKET) -> DataFrame:
    """How far the yearly forecast was off in past years, against repeating last year's sales."""
    return forecast_errors(next_year_forecast(spark, data_dir, params))
