"""Market feature blocks: geography, parcels, permits, prices, demographics.

Each block reduces one source table to market grain (``geoid``) before it is
attached to the market list, so the wide feature query joins only small,
aggregated relations. Domain literals come from ``MarketParams``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import (
    guarded_complement,
    guarded_growth,
    guarded_ratio,
    remove_literal,
    round_to_long,
)
from marketlens.operators.quantiles import DEFAULT_ACCURACY, banded_medians
from marketlens.params import DEFAULT_MARKET, MarketParams

GEO_COLUMNS = ("geoid", "city", "county", "state")

PARCEL_COLUMNS = ("geoid", "percimprovedlot", "percsublot", "assessedlandvalue", "marketlandvalue",
                  "totalmarketvalue", "tax", "improvedlot", "totalreslots", "medlotsize", "sublot")
PERMIT_COLUMNS = ("geoid", "percprodbuilder", "totalpermits", "prodbuilderpermits")
PRICE_COLUMNS = ("geoid", "pricegrowth", "pricepast", "pricenow")
DEMOGRAPHIC_COLUMNS = ("geoid", "percavailableunits", "householdsize", "housingunits",
                       "housingunits_occupied", "pop5yrproj", "popgrowth2010", "medfamincome")

# source column -> parcel block name, for the five medians
PARCEL_MEDIANS = (
    ("assessedlandvalue", "assessedlandvalue"),
    ("marketvalueland", "marketlandvalue"),
    ("totalmarketvalue", "totalmarketvalue"),
    ("taxamount", "tax"),
    ("lotsizeacres", "medlotsize"),
)


# ---------------------------------------------------------------- geography

def geo_dimension(places: DataFrame, params: MarketParams = DEFAULT_MARKET) -> DataFrame:
    """City-level places in the target states, one row per geoid, with a clean county."""
    county = remove_literal(F.col("countyname"), params.county_suffix)
    for name, state, fixed in reversed(params.county_overrides):
        county = F.when((F.lower("geoname") == name) & (F.col("state") == state),
                        F.lit(fixed)).otherwise(county)
    return (places
            .where((F.col("geolevel") == params.city_level) & F.col("state").isin(*params.states))
            .select("geoid", F.col("geoname").alias("city"), county.alias("county"), "state"))


# ---------------------------------------------------------------- parcels

def _parcel_city_key(params: MarketParams) -> F.Column:
    key = F.lower("city")
    for raw, fixed in params.parcel_city_fixes:
        key = F.when(key == raw, F.lit(fixed)).otherwise(key)
    return key


def residential_parcels(parcels: DataFrame, params: MarketParams = DEFAULT_MARKET) -> DataFrame:
    """Parcels with a residential land use and zoning in the target states.

    The land-use and state filters are plain IN lists and reach the Parquet
    scan; the zoning test needs a computed prefix and runs right after it.
    """
    prefix = F.substring(F.replace(F.col("zoning"), F.lit("-"), F.lit("")), 1, 2)
    return parcels.where(
        F.col("standardizedlandusecode").isin(*params.residential_land_uses)
        & F.col("stateorprovince").isin(*params.states)
        & (F.col("zoning").isNull() | prefix.isin(*params.zoning_prefixes)))


def parcel_market_match(geo: DataFrame, parcels: DataFrame,
                        params: MarketParams = DEFAULT_MARKET, keep: tuple[str, ...] = ()) -> DataFrame:
    """Pairs of a residential parcel and a market it counts for.

    The join key is (lower-cased, spelling-fixed city, upper-cased state). The
    market list is small and is broadcast when its measured size allows; when
    not, the hot market's parcel partition is split by adaptive skew handling
    since the parcel side streams.
    """
    res = residential_parcels(parcels, params).select(
        "parcel_id", *keep,
        _parcel_city_key(params).alias("_city_key"),
        F.upper("stateorprovince").alias("_state_key"))
    markets = geo.select("geoid", F.lower("city").alias("_mcity"), F.col("state").alias("_mstate"))
    return (res.join(markets, (res._city_key == markets._mcity) & (res._state_key == markets._mstate),
                     "inner")
            .select("parcel_id", "geoid", *keep))


def parcel_profile(geo: DataFrame, parcels: DataFrame, params: MarketParams = DEFAULT_MARKET,
                   accuracy: int = DEFAULT_ACCURACY, approx: bool = False) -> DataFrame:
    """Land-value medians, lot counts and lot shares per market.

    Medians are exact. ``approx=True`` gives single-pass sketch medians whose
    rank is within ``m/accuracy`` of the middle.
    """
    value_cols = [src for src, _ in PARCEL_MEDIANS]
    matched = parcel_market_match(
        geo, parcels, params,
        keep=tuple(value_cols) + ("assessedimprovementvalue", "marketvalueimprovement",
                                  "lotsizesquarefeet"))
    improved = (F.col("assessedimprovementvalue") > 0) | (F.col("marketvalueimprovement") > 0)
    counts = [
        F.count_if(F.coalesce(improved, F.lit(False))).alias("improvedlot"),
        F.count(F.lit(1)).alias("totalreslots"),
        F.count_if(F.col("lotsizesquarefeet") <= params.small_lot_sqft).alias("sublot"),
    ]
    if approx:
        blocks = matched.groupBy("geoid").agg(
            *counts, *[F.percentile_approx(c, F.lit(0.5), accuracy).cast("double").alias(c)
                       for c in value_cols])
        return _parcel_block(blocks)
    return _parcel_block(banded_medians(matched, ["geoid"], value_cols, accuracy, also=counts))


def _parcel_block(blocks: DataFrame) -> DataFrame:
    return blocks.select(
        "geoid",
        guarded_ratio(F.col("improvedlot"), F.col("totalreslots")).alias("percimprovedlot"),
        guarded_ratio(F.col("sublot"), F.col("totalreslots")).alias("percsublot"),
        *[F.col(src).cast("double").alias(dst) for src, dst in PARCEL_MEDIANS[:4]],
        "improvedlot", "totalreslots",
        F.col("lotsizeacres").cast("double").alias("medlotsize"),
        "sublot")


# ---------------------------------------------------------------- permits

def approved_permits(permits: DataFrame, params: MarketParams = DEFAULT_MARKET) -> DataFrame:
    """Approved single-family residential permits of any date."""
    return permits.where(
        (F.col("permitstatus") == params.permit_status)
        & (F.col("class") == params.permit_class)
        & (F.col("type") == params.permit_type)
        & F.col("state").isin(*params.states))


def qualifying_permits(permits: DataFrame, params: MarketParams = DEFAULT_MARKET) -> DataFrame:
    """Approved single-family residential permits dated inside the window."""
    return approved_permits(permits, params).where(
        F.col("permitdate").between(F.lit(params.permit_start), F.lit(params.permit_end)))


def flag_production_builders(permits: DataFrame, builders: DataFrame) -> DataFrame:
    """Add ``_prod``: the permit's builder is exactly a production builder on the roster."""
    roster = (builders.where(F.col("production")).select(F.col("builder").alias("_roster"))
              .distinct())
    return (permits.join(roster, permits.builder == roster._roster, "left")
            .withColumn("_prod", F.col("_roster").isNotNull()).drop("_roster"))


def permit_counts(flagged: DataFrame, geo: DataFrame) -> DataFrame:
    """Permit totals per market from qualifying, builder-flagged permits."""
    markets = geo.select(F.col("geoid").alias("_g"))
    joined = flagged.join(markets, flagged.city_geoid == markets._g, "inner")
    return joined.groupBy(F.col("_g").alias("geoid")).agg(
        F.count(F.lit(1)).alias("totalpermits"),
        F.count_if(F.col("_prod")).alias("prodbuilderpermits"))


def permit_activity(geo: DataFrame, permits: DataFrame, builders: DataFrame,
                    params: MarketParams = DEFAULT_MARKET) -> DataFrame:
    """Qualifying permits per market and the share pulled by production builders."""
    counts = permit_counts(flag_production_builders(qualifying_permits(permits, params), builders), geo)
    return with_permit_share(counts)


def with_permit_share(counts: DataFrame) -> DataFrame:
    return counts.select(
        "geoid",
        guarded_ratio(F.col("prodbuilderpermits"), F.col("totalpermits")).alias("percprodbuilder"),
        "totalpermits", "prodbuilderpermits")


# ---------------------------------------------------------------- prices

def price_geoid(params: MarketParams = DEFAULT_MARKET) -> F.Column:
    return remove_literal(F.col("geoid_sk"), params.price_key_prefix)


def price_snapshots(price_reports: DataFrame, params: MarketParams = DEFAULT_MARKET) -> DataFrame:
    """Distinct (place, date, price) reports with how many rows repeat each."""
    return (price_reports.select(price_geoid(params).alias("geoid"), "reportdate", "medianhomeprice")
            .groupBy("geoid", "reportdate", "medianhomeprice")
            .agg(F.count(F.lit(1)).alias("n_reports")))


def price_conflicts(price_reports: DataFrame, params: MarketParams = DEFAULT_MARKET) -> DataFrame:
    """Place-dates that carry two or more different non-NULL prices."""
    return (price_reports.where(F.col("medianhomeprice").isNotNull())
            .select(price_geoid(params).alias("geoid"), "reportdate", "medianhomeprice")
            .groupBy("geoid", "reportdate")
            .agg(F.count_distinct("medianhomeprice").alias("n_prices"),
                 F.min("medianhomeprice").alias("min_price"),
                 F.max("medianhomeprice").alias("max_price"))
            .where(F.col("n_prices") >= 2))


def price_growth_from_snapshots(snapshots: DataFrame, params: MarketParams = DEFAULT_MARKET) -> DataFrame:
    """Pair every distinct past price with every distinct current price of a place."""
    past = (snapshots.where(F.col("reportdate") == F.lit(params.price_past_date))
            .select("geoid", F.col("medianhomeprice").alias("pricepast")).distinct())
    now = (snapshots.where(F.col("reportdate") == F.lit(params.price_now_date))
           .select("geoid", F.col("medianhomeprice").alias("pricenow")).distinct())
    paired = past.join(now, "geoid", "inner")
    growth = (F.when(F.col("pricepast").isNull() | F.col("pricenow").isNull(), F.lit(None))
              .otherwise(guarded_growth(F.col("pricepast"), F.col("pricenow"))))
    return paired.select("geoid", growth.cast("double").alias("pricegrowth"), "pricepast", "pricenow")


def price_growth(price_reports: DataFrame, params: MarketParams = DEFAULT_MARKET) -> DataFrame:
    """Price at the past and current report dates per place, and the growth.

    Only the two report dates are read (the date filter reaches the scan),
    then repeated reports collapse before the pairing join.
    """
    dated = price_reports.where(F.col("reportdate").isin(params.price_past_date, params.price_now_date))
    snaps = dated.select(price_geoid(params).alias("geoid"), "reportdate", "medianhomeprice")
    return price_growth_from_snapshots(snaps, params)


# ---------------------------------------------------------------- demographics

def demographic_profile(geo: DataFrame, demographics: DataFrame,
                        params: MarketParams = DEFAULT_MARKET) -> DataFrame:
    """Household size, units, vacancy share, projection, growth and income per market."""
    demo = demographics.where((F.col("geolevel") == params.city_level)
                              & F.col("state").isin(*params.states)).drop("state", "geolevel")
    joined = geo.select("geoid").join(demo, "geoid", "inner")
    units = round_to_long(F.col("housingunits"))
    occupied = round_to_long(F.col("housingunits_occupied"))
    return joined.select(
        "geoid",
        guarded_complement(occupied, units).alias("percavailableunits"),
        "householdsize",
        units.alias("housingunits"),
        occupied.alias("housingunits_occupied"),
        F.col("population_5yrprojected").alias("pop5yrproj"),
        guarded_growth(F.col("population2010"), F.col("population")).alias("popgrowth2010"),
        round_to_long(F.col("mfi")).alias("medfamincome"))


# ---------------------------------------------------------------- the feature query

def attach_blocks(geo: DataFrame, blocks: list[DataFrame]) -> DataFrame:
    """Left-join each market-grain block to the market list; missing blocks leave NULLs."""
    return reduce(lambda acc, block: acc.join(block, "geoid", "left"), blocks, geo)


def market_features(geo: DataFrame, parcels: DataFrame, permits: DataFrame, builders: DataFrame,
                    price_reports: DataFrame, demographics: DataFrame,
                    params: MarketParams = DEFAULT_MARKET) -> DataFrame:
    """Each market with its parcel, permit, price and demographic blocks attached."""
    blocks = [
        parcel_profile(geo, parcels, params),
        permit_activity(geo, permits, builders, params),
        price_growth(price_reports, params),
        demographic_profile(geo, demographics, params),
    ]
    out = attach_blocks(geo, blocks)
    cols = list(GEO_COLUMNS) + [c for cols in (PARCEL_COLUMNS, PERMIT_COLUMNS, PRICE_COLUMNS,
                                               DEMOGRAPHIC_COLUMNS) for c in cols[1:]]
    return out.select(*cols)


FEATURE_COLUMNS = tuple(c for cols in (PARCEL_COLUMNS, PERMIT_COLUMNS, PRICE_COLUMNS,
                                       DEMOGRAPHIC_COLUMNS) for c in cols[1:])


def feature_null_counts(features: DataFrame, columns: tuple[str, ...] = FEATURE_COLUMNS) -> DataFrame:
    """How many markets lack each feature, from a single aggregation pass."""
    agg = features.agg(F.count(F.lit(1)).alias("_rows"),
                       *[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    return agg.selectExpr(f"stack({len(columns)}, {pairs}) as (feature, nulls)", "_rows as rows") \
              .select("feature", "rows", "nulls")
