"""Jobs building the training tables, the split and the household enrichment."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import features, households, sales, split, training
from marketlens.params import DEFAULT_MARKET, DEFAULT_MODEL, MarketParams, ModelParams
from marketlens.plans.market import market_features_from
from marketlens.session import materialize
from marketlens.sources import Publication, Tables, load_published

MODEL_TABLES = ("training_table", "household_extract", "category_vocabulary", "enriched_table")


def _target(t: Tables, params: MarketParams) -> DataFrame:
    return sales.sales_target(t.home_sales, t.nearby_areas, params)


def _presence(t: Tables, params: MarketParams) -> DataFrame:
    return training.builder_presence_flags(features.geo_dimension(t.places, params), t.builder_presence)


def training_table_from(t: Tables, params: MarketParams = DEFAULT_MARKET) -> DataFrame:
    return training.training_table(_target(t, params), market_features_from(t, params),
                                   _presence(t, params), params)


def training_table(spark: SparkSession, data_dir: str, params: MarketParams = DEFAULT_MARKET) -> DataFrame:
    """One complete, all-numeric row per active market: target, features, presence, home city."""
    return training_table_from(Tables(spark, data_dir), params)


def training_table_as_written(spark: SparkSession, data_dir: str,
                              params: MarketParams = DEFAULT_MARKET) -> DataFrame:
    """The training table when only two permit columns are filled, so markets without
    permits keep a NULL and drop."""
    narrowed = replace(params, permit_fill=("totalpermits", "percprodbuilder"))
    return training_table(spark, data_dir, narrowed)


def builder_presence_flags(spark: SparkSession, data_dir: str,
                           params: MarketParams = DEFAULT_MARKET) -> DataFrame:
    """Per market, whether the company already builds there."""
    return _presence(Tables(spark, data_dir), params)


def target_feature_coverage(spark: SparkSession, data_dir: str,
                            params: MarketParams = DEFAULT_MARKET) -> DataFrame:
    """Which target cities found a market, and which markets had no target."""
    t = Tables(spark, data_dir)
    return training.target_feature_coverage(_target(t, params), market_features_from(t, params))


def performer_label(spark: SparkSession, data_dir: str, params: MarketParams = DEFAULT_MARKET) -> DataFrame:
    """Yes/no label per market for selling at least twenty homes."""
    return sales.performer_label(training_table(spark, data_dir, params), params)


def training_preview(spark: SparkSession, data_dir: str, params: MarketParams = DEFAULT_MARKET) -> DataFrame:
    """The first fifty training rows by market key."""
    return training.training_preview(training_table(spark, data_dir, params))


def split_from(t: Tables, params: MarketParams = DEFAULT_MARKET,
               model: ModelParams = DEFAULT_MODEL) -> DataFrame:
    return split.exact_split(stored_training_table(t, params), "geoid", model)


def train_test_split(spark: SparkSession, data_dir: str, params: MarketParams = DEFAULT_MARKET,
                     model: ModelParams = DEFAULT_MODEL) -> DataFrame:
    """Reproducible 85/15 split of the training markets by hashed key."""
    return split_from(Tables(spark, data_dir), params, model).select("geoid", "h", "split")


def hash_split_threshold(spark: SparkSession, data_dir: str, params: MarketParams = DEFAULT_MARKET,
                         model: ModelParams = DEFAULT_MODEL) -> DataFrame:
    """Approximate 15% test split by hash threshold alone (no shuffle)."""
    return split.threshold_split(stored_training_table(Tables(spark, data_dir), params), "geoid", model) \
        .select("geoid", "h", "split")


# ---------------------------------------------------------------- households

def stored_training_table(t: Tables, params: MarketParams = DEFAULT_MARKET) -> DataFrame:
    """The training table with its lineage cut, for jobs that build on it.

    It is market grain (small), and every later step (allow-list, split,
    models) would otherwise re-plan and re-run the whole feature pipeline. It
    is loaded if ``params`` names published tables.
    """
    if params.model_tables:
        return load_published(t.spark, params.model_tables, "training_table")
    return materialize(training_table_from(t, params))


def extract_from(t: Tables, params: MarketParams = DEFAULT_MARKET,
                 base: DataFrame | None = None) -> DataFrame:
    geo = features.geo_dimension(t.places, params)
    base = stored_training_table(t, params) if base is None else base
    return households.household_extract(geo, t.households, base)


def household_extract(spark: SparkSession, data_dir: str, params: MarketParams = DEFAULT_MARKET) -> DataFrame:
    """Household attributes of each training market, with defaults and whole numbers."""
    return extract_from(Tables(spark, data_dir), params)


def _complete(spark: SparkSession, data_dir: str, params: MarketParams) -> DataFrame:
    return households.complete_households(household_extract(spark, data_dir, params))


def _level_stats(spark: SparkSession, data_dir: str, params: MarketParams) -> DataFrame:
    return households.market_level_stats(_complete(spark, data_dir, params))


def market_category_shares(spark: SparkSession, data_dir: str,
                           params: MarketParams = DEFAULT_MARKET) -> DataFrame:
    """Per market, the share of complete households at each attribute level."""
    return households.market_category_shares(materialize(_level_stats(spark, data_dir, params)))


def market_attribute_means(spark: SparkSession, data_dir: str,
                           params: MarketParams = DEFAULT_MARKET) -> DataFrame:
    """Per market, the mean of each numeric household attribute."""
    return households.market_attribute_means(_level_stats(spark, data_dir, params))


def category_vocabulary(spark: SparkSession, data_dir: str,
                        params: MarketParams = DEFAULT_MARKET) -> DataFrame:
    """The fitted list of attribute levels and how many households carry each."""
    return households.category_vocabulary(households.level_counts(_level_stats(spark, data_dir, params)))


def _enriched(base: DataFrame, stats: DataFrame, vocabulary: DataFrame) -> tuple[DataFrame, dict]:
    names = households.share_column_names(households.collect_vocabulary(vocabulary))
    profiles = households.wide_profiles(households.market_attribute_means(stats),
                                        households.market_category_shares(stats), names)
    return households.enriched_table(base, profiles), names


def enriched_from(t: Tables, params: MarketParams = DEFAULT_MARKET,
                  base: DataFrame | None = None) -> tuple[DataFrame, dict]:
    """The enriched table and the (attribute, level) -> column map it was built with.

    The households are aggregated once, to market grain, and that table is
    stored; the vocabulary, shares and means are all read from it. Both are
    loaded if ``params`` names published tables.
    """
    if params.model_tables:
        vocabulary = load_published(t.spark, params.model_tables, "category_vocabulary")
        return (load_published(t.spark, params.model_tables, "enriched_table"),
                households.share_column_names(households.collect_vocabulary(vocabulary)))
    base = stored_training_table(t, params) if base is None else base
    complete = households.complete_households(extract_from(t, params, base))
    stats = materialize(households.market_level_stats(complete))
    return _enriched(base, stats, households.category_vocabulary(households.level_counts(stats)))


def enriched_table(spark: SparkSession, data_dir: str, params: MarketParams = DEFAULT_MARKET) -> DataFrame:
    """Base training rows joined to per-market household means and level shares."""
    return enriched_from(Tables(spark, data_dir), params)[0]


def publish_model_tables(spark: SparkSession, data_dir: str, folder: str | None = None,
                         params: MarketParams = DEFAULT_MARKET) -> DataFrame:
    """Store the tables that model runs read, and report what is read back.

    They go to ``folder``, by default ``model_tables`` in the warehouse, and
    take the place of the previous version together. A run loads them if
    ``MarketParams.model_tables`` names the folder.
    """
    folder = folder or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/model_tables"
    t = Tables(spark, data_dir)
    new = Publication(spark, folder)
    base = new.add("training_table", training_table_from(t, params))
    extract = new.add("household_extract", extract_from(t, params, base))
    stats = materialize(households.market_level_stats(households.complete_households(extract)))
    vocabulary = new.add("category_vocabulary", households.category_vocabulary(households.level_counts(stats)))
    new.add("enriched_table", _enriched(base, stats, vocabulary)[0])
    new.finish()

    def report(name: str) -> DataFrame:
        table = load_published(spark, folder, name)
        markets = F.count_distinct("geoid") if "geoid" in table.columns else F.lit(None).cast("long")
        return table.agg(F.lit(name).alias("table_name"), F.count("*").alias("rows"), markets.alias("markets"))

    return reduce(DataFrame.union, map(report, MODEL_TABLES))


# ---------------------------------------------------------------- attrition

def attrition_report(spark: SparkSession, data_dir: str, params: MarketParams = DEFAULT_MARKET,
                     model: ModelParams = DEFAULT_MODEL) -> DataFrame:
    """Rows in and out of each cleaning step, from one aggregate per table grain."""
    t = Tables(spark, data_dir)
    st, ty, dt_ = sales.status_kept(params), sales.type_kept(params), sales.date_kept(params)
    filters = t.home_sales.agg(
        F.count(F.lit(1)).alias("a"), F.count_if(st).alias("b"),
        F.count_if(st & ty).alias("c"), F.count_if(st & ty & dt_).alias("d"))
    cleaned = sales.sales_clean(t.home_sales, t.nearby_areas, params)
    target = sales.count_target(cleaned, params.min_sales)
    feats = market_features_from(t, params)
    joined = training.joined_markets(target, feats)
    complete = training.complete_rows(training.filled_markets(joined, _presence(t, params), params))
    final = stored_training_table(t, params)
    extract = extract_from(t, params, final)
    split_rows = split.exact_split(final, "geoid", model)

    def n(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("value")).select(F.lit(name).alias("name"), "value")

    filter_counts = filters.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("name"), F.col(c).alias("value")) for c in "abcd"])))
    parts = [filter_counts, n(cleaned.select("city", "state").distinct(), "e"), n(target, "f"),
             n(joined, "g"), n(complete, "h"), n(final, "i"), n(extract, "j"),
             n(households.complete_households(extract), "k"),
             n(split_rows.where(F.col("split") == "test"), "l")]
    long = parts[0]
    for part in parts[1:]:
        long = long.unionByName(part)
    counts = long.groupBy().pivot("name", list("abcdefghijkl")).agg(F.first("value"))
    stages = [("status", "a", "b"), ("type", "b", "c"), ("date", "c", "d"), ("threshold", "e", "f"),
              ("join", "f", "g"), ("dropna", "g", "h"), ("dedupe", "h", "i"),
              ("households", "j", "k"), ("split", "i", "l")]
    rows = F.array(*[F.struct(F.lit(s).alias("stage"), F.col(a).cast("long").alias("rows_in"),
                              F.col(b).cast("long").alias("rows_out")) for s, a, b in stages])
    report = counts.select(F.inline(rows))
    return report.withColumn(
        "dropped_share",
        F.when(F.col("rows_in") == 0, F.lit(None).cast("double"))
         .otherwise(F.lit(1.0) - F.col("rows_out") / F.col("rows_in")))
