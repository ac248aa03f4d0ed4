"""Sales export cleaning and the regression target.

The target is the number of qualifying home sales per market city: sales that
were not cancelled, of a residential or regular-build type, closed on or after
the earliest date, with the town name trimmed and rolled into its market.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import clean_town, non_empty
from marketlens.operators.aliases import alias_lookup
from marketlens.params import DEFAULT_MARKET, MarketParams

TARGET_COLUMNS = ("city", "state", "sales")


def _ts(value) -> F.Column:
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def status_kept(params: MarketParams = DEFAULT_MARKET) -> F.Column:
    """Not exactly cancelled; a missing status is kept."""
    return ~F.col("status").eqNullSafe(params.cancelled_status)


def type_kept(params: MarketParams = DEFAULT_MARKET) -> F.Column:
    """Type mentions a residential or regular build (case-sensitive; NULL drops)."""
    return F.coalesce(F.col("type").rlike(params.sale_type_pattern), F.lit(False))


def date_kept(params: MarketParams = DEFAULT_MARKET) -> F.Column:
    """Closed on or after the earliest date (NULL drops)."""
    return F.coalesce(F.col("closed_date") >= _ts(params.min_closed), F.lit(False))


def qualifying_sales(home_sales: DataFrame, params: MarketParams = DEFAULT_MARKET) -> DataFrame:
    """Rows that pass the status, type and date filters, with a trimmed town name.

    Rows without a usable town or state cannot be placed in a market and drop.
    """
    return (home_sales
            .where(status_kept(params) & type_kept(params) & date_kept(params))
            .withColumn("source_city", clean_town(F.col("city")))
            .where(non_empty(F.col("source_city")) & F.col("state").isNotNull()))


def sales_clean(home_sales: DataFrame, nearby_areas: DataFrame,
                params: MarketParams = DEFAULT_MARKET) -> DataFrame:
    """Qualifying sales rolled into their market through the cleaned alias lookup.

    The lookup holds one row per town, so the left join never multiplies sales.
    """
    sales = qualifying_sales(home_sales, params)
    lookup = alias_lookup(nearby_areas).select(
        F.col("city").alias("_town"), F.col("state").alias("_town_state"), "city_alt")
    joined = sales.join(
        lookup,
        (sales.source_city == lookup._town) & (sales.state == lookup._town_state),
        "left")
    return joined.select(
        "sale_id", "source_city",
        F.coalesce("city_alt", "source_city").alias("city"),
        "state", "closed_date",
        F.col("city_alt").isNotNull().alias("aliased"))


def count_target(sales: DataFrame, min_sales: int) -> DataFrame:
    """Sales per exact (city, state), keeping markets with at least ``min_sales``.

    Partial aggregation collapses each task's rows before the shuffle, so a hot
    market costs one row per task, not one per sale.
    """
    return (sales.groupBy("city", "state").agg(F.count(F.lit(1)).alias("sales"))
            .where(F.col("sales") >= min_sales))


def sales_target(home_sales: DataFrame, nearby_areas: DataFrame,
                 params: MarketParams = DEFAULT_MARKET) -> DataFrame:
    """The regression target: qualifying sales per market city."""
    return count_target(sales_clean(home_sales, nearby_areas, params), params.min_sales)


def sales_target_snapshot(home_sales: DataFrame, nearby_areas: DataFrame,
                          params: MarketParams = DEFAULT_MARKET) -> DataFrame:
    """The target from the rows that had arrived by the cut-off time."""
    arrived = home_sales.where(F.col("recorded_at") <= _ts(params.snapshot_cutoff))
    return sales_target(arrived, nearby_areas, params)


def sales_target_as_written(home_sales: DataFrame, nearby_areas: DataFrame,
                            params: MarketParams = DEFAULT_MARKET) -> DataFrame:
    """The target through the raw alias lookup: a town listed twice counts twice."""
    sales = qualifying_sales(home_sales, params)
    raw = nearby_areas.select(F.col("city").alias("_town"), F.col("state").alias("_town_state"),
                              F.col("city_alt"))
    joined = sales.join(raw, (sales.source_city == raw._town) & (sales.state == raw._town_state),
                        "left")
    rolled = joined.select(
        F.when(non_empty(F.col("city_alt")), F.col("city_alt"))
         .otherwise(F.col("source_city")).alias("city"),
        "state")
    return count_target(rolled, params.min_sales)


def sales_date_span(cleaned: DataFrame) -> DataFrame:
    """Closing-date span and size of the cleaned sales."""
    return cleaned.agg(F.min("closed_date").alias("first_closed"),
                       F.max("closed_date").alias("last_closed"),
                       F.count(F.lit(1)).alias("sales"))


def alias_hits(cleaned: DataFrame) -> DataFrame:
    """How many cleaned sales the alias lookup moved, and into how many markets."""
    return cleaned.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("aliased")).alias("reassigned"),
        F.count_distinct(F.when(F.col("aliased"), F.struct("city", "state"))).alias("markets_gaining"),
    )


def latest_listing_state(home_sales: DataFrame) -> DataFrame:
    """Latest record per sale_id by arrival time, all columns unchanged.

    Records of one listing are few, so the per-key reduction never concentrates
    load; ``max_by`` keeps the whole latest row without a window sort.
    """
    cols = home_sales.columns
    latest = (home_sales.groupBy("sale_id")
              .agg(F.max_by(F.struct(*cols), F.col("recorded_at")).alias("_row")))
    return latest.select(*[F.col(f"_row.{c}").alias(c) for c in cols])


def performer_label(training: DataFrame, params: MarketParams = DEFAULT_MARKET) -> DataFrame:
    """Yes/no label per market: at least ``performer_threshold`` sales."""
    return training.select(
        "geoid", "sales",
        (F.col("sales") >= params.performer_threshold).cast("int").alias("performer"))
