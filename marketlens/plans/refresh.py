"""Bring the published training table up to date by recomputing only markets whose inputs changed.

With the table, a publication stores a fingerprint of each market's inputs. A
refresh takes the fingerprints anew, which costs one pass over the inputs but
no medians and no wide joins, and rebuilds the rows of markets where they differ.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators import features, sales, training
from marketlens.params import DEFAULT_MARKET, MarketParams
from marketlens.plans.training import training_table_from
from marketlens.session import materialize
from marketlens.sources import Publication, Tables, load_published

TABLE, FINGERPRINTS = "training_table", "input_fingerprints"
PARCEL_INPUTS = (*[source for source, _ in features.PARCEL_MEDIANS],
                 "assessedimprovementvalue", "marketvalueimprovement", "lotsizesquarefeet")


def _hashes(rows: DataFrame, source: str) -> DataFrame:
    """A hash of each input row of a market. NULLs are hashed by their place too."""
    columns = [c for c in rows.columns if c != "geoid"]
    return rows.select("geoid", F.xxhash64(F.lit(source), *columns, *[F.isnull(c) for c in columns]).alias("hash"))


def input_fingerprints(t: Tables, params: MarketParams = DEFAULT_MARKET) -> DataFrame:
    """One row for each market of the target, equal between two runs if all its inputs are.

    Hashes are added up, so the order of rows doesn't matter but repeated rows do.
    """
    target = sales.sales_target(t.home_sales, t.nearby_areas, params)
    geo = materialize(features.geo_dimension(t.places, params).join(target, ["city", "state"]).select(*features.GEO_COLUMNS, "sales"))
    blocks = {
        "market": geo,
        "presence": training.builder_presence_flags(geo, t.builder_presence),
        "parcels": features.parcel_market_match(geo, t.parcels, params, keep=PARCEL_INPUTS).drop("parcel_id"),
        "permits": features.permit_activity(geo, t.permits, t.builders, params),
        "prices": features.price_growth(t.price_reports, params).join(geo.select("geoid"), "geoid", "left_semi"),
        "people": features.demographic_profile(geo, t.demographics, params)}
    rows = reduce(DataFrame.union, (_hashes(block, name) for name, block in blocks.items()))
    # halves of a hash can be added up for two billion rows
    return rows.groupBy("geoid").agg(
        F.count("*").alias("inputs"), F.sum(F.col("hash").bitwiseAND(F.lit(0xFFFFFFFF))).alias("low"),
        F.sum(F.shiftrightunsigned("hash", 32)).alias("high"))


def publish_training_table(t: Tables, folder: str, params: MarketParams = DEFAULT_MARKET) -> None:
    """Build the whole training table and publish it below ``folder``."""
    new = Publication(t.spark, folder)
    new.add(FINGERPRINTS, input_fingerprints(t, params))
    new.add(TABLE, training_table_from(t, params))
    new.finish()


def refresh_training_table(t: Tables, folder: str, params: MarketParams = DEFAULT_MARKET) -> DataFrame:
    """Replace the published training table by its new version, and tell what changed for each market.

    Returns geoid, change (added, changed or same), sales_before and sales_now.
    The new version equals a full rebuild. Markets that no longer qualify leave the table.
    """
    before, old_prints = (load_published(t.spark, folder, name) for name in (TABLE, FINGERPRINTS))
    new = Publication(t.spark, folder)
    prints = new.add(FINGERPRINTS, input_fingerprints(t, params))
    same = materialize(prints.join(old_prints, prints.columns, "left_semi").select("geoid"))
    stale = materialize(prints.join(same, "geoid", "left_anti").select("geoid"))
    rebuilt = training_table_from(t.replaced(places=t.places.join(stale, "geoid", "left_semi")), params)
    now = new.add(TABLE, before.join(same, "geoid", "left_semi").unionByName(rebuilt))
    new.finish()

    old = before.select("geoid", F.struct(*before.columns).alias("old"))
    current = now.select("geoid", F.struct(*before.columns).alias("new"))
    change = F.when(F.col("old").isNull(), "added").when(F.col("old") == F.col("new"), "same").otherwise("changed")
    return current.join(old, "geoid", "left").select(
        "geoid", change.alias("change"), F.col("old.sales").alias("sales_before"), F.col("new.sales").alias("sales_now"))
