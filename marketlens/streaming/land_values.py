"""Land values of counties and states, kept current while assessor rolls arrive.

Every load is reduced to one row for each county: how many parcels it brought,
and a quantile sketch of each value. Sketches merge, so a later load is added
without reading earlier ones, and medians are taken from the merged sketches.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from marketlens.operators import features
from marketlens.params import DEFAULT_MARKET, MarketParams
from marketlens.sources.schemas import PARCELS
from marketlens.streaming.feeds import run_stream, stream_files

#: Items a sketch keeps on its top level. Ranks are then off by about 0.3 % of the values.
SKETCH_SIZE = 1000

LANDED = T.StructType([T.StructField("load", T.LongType()), T.StructField("part", T.StringType())])


def summarise_load(parcels: DataFrame, geo: DataFrame, params: MarketParams = DEFAULT_MARKET) -> DataFrame:
    """One row for each state and county: its matched parcels, and count and sketch of each value.

    A parcel that counts for two markets counts twice. County is NULL for markets without one.
    """
    values = [source for source, _ in features.PARCEL_MEDIANS]
    pairs = features.parcel_market_match(geo, parcels, params, keep=tuple(values))
    return pairs.join(geo.select("geoid", "state", "county"), "geoid").groupBy("state", "county").agg(
        F.count(F.lit(1)).alias("parcels"),
        *[F.count(c).alias(f"n_{c}") for c in values],
        *[F.expr(f"kll_sketch_agg_double({c}, {SKETCH_SIZE})").alias(f"sketch_{c}") for c in values])


def merge_loads(loads: DataFrame) -> DataFrame:
    """Parcels and medians for each county, and for each state with a NULL county.

    A median is a value of the region whose rank is within 1 % of the middle,
    or NULL if the region has no value. Counts are exact.
    """
    wide = loads.withColumn("whole_state", F.explode(F.array(F.lit(True), F.lit(False)))).where(
        F.col("whole_state") | F.col("county").isNotNull())
    region = wide.withColumn("county", F.when(~F.col("whole_state"), F.col("county")))
    values = [source for source, _ in features.PARCEL_MEDIANS]
    merged = region.groupBy("state", "county").agg(
        F.sum("parcels").alias("parcels"),
        *[F.expr(f"kll_merge_agg_double(sketch_{c}) FILTER (WHERE n_{c} > 0)").alias(f"sketch_{c}") for c in values],
        *[F.sum(f"n_{c}").alias(f"n_{c}") for c in values])
    return merged.select("state", "county", "parcels", *[
        F.when(F.col(f"n_{source}") > 0, F.expr(f"kll_sketch_get_quantile_double(sketch_{source}, 0.5D)")).alias(name)
        for source, name in features.PARCEL_MEDIANS])


def regional_land_values(spark: SparkSession, feed_dir: str, places: DataFrame, state_dir: str,
                         params: MarketParams = DEFAULT_MARKET, files_per_batch: int | None = 1,
                         once: bool = True) -> DataFrame:
    """Typical land values, taxes and lot sizes after all loads that lie in ``feed_dir``.

    A load takes effect with its row in ``landed``. One that is written again
    after a stop gets a second row there, and only one of the two is read.
    """
    geo = features.geo_dimension(places, params)

    def land(batch: DataFrame, batch_id: int) -> None:
        part = f"{batch_id:010d}-{uuid.uuid4().hex[:12]}"
        summarise_load(batch, geo, params).write.parquet(f"{state_dir}/loads/{part}")
        spark.range(1).select(F.lit(batch_id).cast("long").alias("load"), F.lit(part).alias("part")).write.mode(
            "append").parquet(f"{state_dir}/landed")

    feed = stream_files(spark, PARCELS, feed_dir, files_per_batch)
    run_stream(feed.writeStream.foreachBatch(land), state_dir, "land-values", once)
    return read_land_values(spark, state_dir)


def read_land_values(spark: SparkSession, state_dir: str) -> DataFrame:
    """The merged result of the loads that have landed so far."""
    try:
        landed = spark.read.schema(LANDED).parquet(f"{state_dir}/landed")
    except AnalysisException as error:
        raise ValueError(f"no load has landed in {state_dir} yet") from error
    # one short row for each load, never rows of the roll
    parts = [r["part"] for r in landed.groupBy("load").agg(F.min("part").alias("part")).collect()]
    return merge_loads(spark.read.parquet(*[f"{state_dir}/loads/{part}" for part in parts]))
