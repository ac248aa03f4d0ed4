"""Jobs building the market feature blocks and the market feature table."""

from __future__ import annotations

from functools import reduce
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import features, place_names, sales
from marketlens.params import DEFAULT_MARKET, MarketParams
from marketlens.sources import Tables, run_sql_file
from marketlens.sources.warehouse import STATE_COLUMNS, WarehouseTables, state_counts, store_tables

TIMELINE_QUERY = Path(__file__).parent.parent / "queries" / "market_timeline.sql"


def geo_dimension(spark: SparkSession, data_dir: str, params: MarketParams = DEFAULT_MARKET) -> DataFrame:
    """City-level places in the target states with a clean county name."""
    return features.geo_dimension(Tables(spark, data_dir).places, params)


def parcel_market_match(spark: SparkSession, data_dir: str,
                        params: MarketParams = DEFAULT_MARKET) -> DataFrame:
    """Residential parcels and the markets they count for."""
    t = Tables(spark, data_dir)
    return features.parcel_market_match(features.geo_dimension(t.places, params), t.parcels, params)


def parcel_profile(spark: SparkSession, data_dir: str, params: MarketParams = DEFAULT_MARKET) -> DataFrame:
    """Per-market land-value medians (exact), lot counts and lot shares."""
    t = Tables(spark, data_dir)
    return features.parcel_profile(features.geo_dimension(t.places, params), t.parcels, params)


def parcel_profile_approx(spark: SparkSession, data_dir: str,
                          params: MarketParams = DEFAULT_MARKET) -> DataFrame:
    """The parcel block with one-pass sketch medians, for very large rolls."""
    t = Tables(spark, data_dir)
    return features.parcel_profile(features.geo_dimension(t.places, params), t.parcels, params,
                                   approx=True)


def permit_activity(spark: SparkSession, data_dir: str, params: MarketParams = DEFAULT_MARKET) -> DataFrame:
    """Per-market approved single-family permits and the production-builder share."""
    t = Tables(spark, data_dir)
    return features.permit_activity(features.geo_dimension(t.places, params), t.permits, t.builders,
                                    params)


def price_snapshots(spark: SparkSession, data_dir: str, params: MarketParams = DEFAULT_MARKET) -> DataFrame:
    """The price feed without repeated reports."""
    return features.price_snapshots(Tables(spark, data_dir).price_reports, params)


def price_conflicts(spark: SparkSession, data_dir: str, params: MarketParams = DEFAULT_MARKET) -> DataFrame:
    """Place-dates with two or more different prices."""
    return features.price_conflicts(Tables(spark, data_dir).price_reports, params)


def price_growth(spark: SparkSession, data_dir: str, params: MarketParams = DEFAULT_MARKET) -> DataFrame:
    """Median price at the past and current report dates, and the growth."""
    return features.price_growth(Tables(spark, data_dir).price_reports, params)


def demographic_profile(spark: SparkSession, data_dir: str,
                        params: MarketParams = DEFAULT_MARKET) -> DataFrame:
    """Per-market household size, units, vacancy, projection, growth and income."""
    t = Tables(spark, data_dir)
    return features.demographic_profile(features.geo_dimension(t.places, params), t.demographics,
                                        params)


def market_features_from(t: Tables, params: MarketParams = DEFAULT_MARKET) -> DataFrame:
    return features.market_features(features.geo_dimension(t.places, params), t.parcels, t.permits,
                                    t.builders, t.price_reports, t.demographics, params)


def market_features(spark: SparkSession, data_dir: str, params: MarketParams = DEFAULT_MARKET) -> DataFrame:
    """Each market with its parcel, permit, price and demographic blocks."""
    return market_features_from(Tables(spark, data_dir), params)


def feature_null_counts(spark: SparkSession, data_dir: str,
                        params: MarketParams = DEFAULT_MARKET) -> DataFrame:
    """How many markets lack each feature."""
    return features.feature_null_counts(market_features(spark, data_dir, params))


def market_timeline(spark: SparkSession, data_dir: str, query: str | Path = TIMELINE_QUERY,
                    params: MarketParams = DEFAULT_MARKET) -> DataFrame:
    """Monthly sales, permits and home prices of each market, by a query file that can be edited."""
    t = Tables(spark, data_dir)
    return run_sql_file(
        spark, query, markets=features.geo_dimension(t.places, params),
        sales=sales.sales_clean(t.home_sales, t.nearby_areas, params),
        permits=features.approved_permits(t.permits, params),
        prices=t.price_reports.withColumn("geoid", features.price_geoid(params)))


def place_name_repairs(spark: SparkSession, data_dir: str, params: MarketParams = DEFAULT_MARKET) -> DataFrame:
    """Town spellings of sales, parcels and households that miss their market by one edit, with that market."""
    t = Tables(spark, data_dir)
    geo = features.geo_dimension(t.places, params)
    sources = [("home_sales", sales.sales_clean(t.home_sales, t.nearby_areas, params), False),
               ("parcels", t.parcels.withColumnRenamed("stateorprovince", "state"), True), ("households", t.households, True)]
    lost = reduce(DataFrame.union, (place_names.lost_spellings(rows.select("city", "state"), geo, name, ignore_case)
                                    for name, rows, ignore_case in sources))
    return place_names.closest_markets(lost, geo)


def market_warehouse(spark: SparkSession, data_dir: str, folder: str | None = None, database: str = "default") -> DataFrame:
    """Store the tables of the market and household queries in the warehouse, and count what is read back by state.

    Files go below ``folder``, by default ``market_tables`` in the warehouse.
    ``WarehouseTables`` reads them for the market and household queries.
    """
    folder = folder or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/market_tables"
    store_tables(Tables(spark, data_dir), folder, database)
    stored = WarehouseTables(spark, data_dir, database)
    return reduce(DataFrame.union, (state_counts(stored, name) for name in STATE_COLUMNS))
