"""Jobs over the sales export: alias lookup, cleaned sales and the target.

Each job takes a session and the folder holding the input tables and returns
a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import aliases, sales
from marketlens.params import DEFAULT_MARKET, MarketParams
from marketlens.sources import Tables


def alias_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned town-to-market alias table (one alias per town)."""
    return aliases.alias_lookup(Tables(spark, data_dir).nearby_areas)


def alias_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Towns the lookup maps to more than one market, for a data steward."""
    return aliases.alias_conflicts(Tables(spark, data_dir).nearby_areas)


def alias_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aliases whose target is itself aliased (the one-hop rule stops there)."""
    return aliases.alias_chains(Tables(spark, data_dir).nearby_areas)


def sales_clean(spark: SparkSession, data_dir: str, params: MarketParams = DEFAULT_MARKET) -> DataFrame:
    """Qualifying sales rows, trimmed and rolled into their market."""
    t = Tables(spark, data_dir)
    return sales.sales_clean(t.home_sales, t.nearby_areas, params)


def sales_target(spark: SparkSession, data_dir: str, params: MarketParams = DEFAULT_MARKET) -> DataFrame:
    """Qualifying sales per market city, for cities with at least the threshold."""
    t = Tables(spark, data_dir)
    return sales.sales_target(t.home_sales, t.nearby_areas, params)


def sales_target_as_written(spark: SparkSession, data_dir: str,
                            params: MarketParams = DEFAULT_MARKET) -> DataFrame:
    """The target through the raw alias lookup, where repeated towns count twice."""
    t = Tables(spark, data_dir)
    return sales.sales_target_as_written(t.home_sales, t.nearby_areas, params)


def sales_target_snapshot(spark: SparkSession, data_dir: str,
                          params: MarketParams = DEFAULT_MARKET) -> DataFrame:
    """The target from rows that had arrived by the cut-off time."""
    t = Tables(spark, data_dir)
    return sales.sales_target_snapshot(t.home_sales, t.nearby_areas, params)


def sales_date_span(spark: SparkSession, data_dir: str, params: MarketParams = DEFAULT_MARKET) -> DataFrame:
    """First and last qualifying closing date, and the number of sales."""
    return sales.sales_date_span(sales_clean(spark, data_dir, params))


def alias_hits(spark: SparkSession, data_dir: str, params: MarketParams = DEFAULT_MARKET) -> DataFrame:
    """How many qualifying sales the alias lookup moved into a nearby market."""
    return sales.alias_hits(sales_clean(spark, data_dir, params))


def sales_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest record of every listing in the sales export."""
    return sales.latest_listing_state(Tables(spark, data_dir).home_sales)
