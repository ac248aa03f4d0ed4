"""Incremental jobs for the sales, permit and price feeds.

Each job reads its feed folder as a Structured Streaming source (new files
are new batches, in any order and of any size), keeps its progress and state
in a checkpoint below a caller-given state folder, and maintains a result
table there. Stopping and restarting a job resumes from the checkpoint, so
rows are neither lost nor counted twice. The result tables equal the batch
jobs' results once the whole feed has been read.

Aggregates keep one state row per market (or per place and date), never one
per feed row; feed rows that cannot count are filtered before the state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from marketlens.operators import features, sales
from marketlens.operators.aliases import alias_lookup
from marketlens.params import DEFAULT_MARKET, MarketParams
from marketlens.sources.schemas import HOME_SALES, PERMITS, PRICE_REPORTS


def stream_files(spark: SparkSession, schema, feed_dir: str, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(feed_dir)


def run_stream(query_builder, state_dir: str, name: str, once: bool = True):
    writer = query_builder.option("checkpointLocation", f"{state_dir}/{name}-checkpoint")
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if once:
        query.awaitTermination()
        if query.exception():
            raise query.exception()
    return query


def _overwrite_to(path: str):
    def write(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def _read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


# ---------------------------------------------------------------- sales target

def sales_target_stream(spark: SparkSession, feed_dir: str, nearby_areas: DataFrame, state_dir: str,
                        params: MarketParams = DEFAULT_MARKET, files_per_batch: int | None = 1,
                        once: bool = True) -> DataFrame:
    """Keep qualifying sales counts per market current as the sales feed arrives.

    Late rows (closed long before they arrive) still count: the aggregate has
    no watermark, and its state is one count per (city, state). The result
    table holds every group's count; the threshold applies when it is read.
    """
    feed = stream_files(spark, HOME_SALES, feed_dir, files_per_batch)
    kept = sales.qualifying_sales(feed, params)
    lookup = alias_lookup(nearby_areas).select(
        F.col("city").alias("_town"), F.col("state").alias("_town_state"), "city_alt")
    rolled = kept.join(lookup, (kept.source_city == lookup._town) & (kept.state == lookup._town_state),
                       "left").select(F.coalesce("city_alt", "source_city").alias("city"), "state")
    counts = rolled.groupBy("city", "state").agg(F.count(F.lit(1)).alias("sales"))
    table = f"{state_dir}/sales_counts"
    run_stream(counts.writeStream.outputMode("complete").foreachBatch(_overwrite_to(table)),
         state_dir, "sales-target", once)
    return read_sales_target(spark, table, params)


def read_sales_target(spark: SparkSession, table: str, params: MarketParams = DEFAULT_MARKET) -> DataFrame:
    counts = spark.read.parquet(table)
    return counts.where(F.col("sales") >= params.min_sales).select("city", "state", "sales")


# ---------------------------------------------------------------- permits

def permit_activity_stream(spark: SparkSession, feed_dir: str, places: DataFrame, builders: DataFrame,
                           state_dir: str, params: MarketParams = DEFAULT_MARKET,
                           files_per_batch: int | None = 1, once: bool = True) -> DataFrame:
    """Keep per-market permit counts current as permits arrive, late ones included.

    Every delivered row counts, as in the batch job; the state is two counts
    per market.
    """
    geo = features.geo_dimension(places, params)
    feed = stream_files(spark, PERMITS, feed_dir, files_per_batch)
    flagged = features.flag_production_builders(features.qualifying_permits(feed, params), builders)
    counts = features.permit_counts(flagged, geo)
    table = f"{state_dir}/permit_counts"
    run_stream(counts.writeStream.outputMode("complete").foreachBatch(_overwrite_to(table)),
         state_dir, "permit-activity", once)
    return features.with_permit_share(spark.read.parquet(table)).select(
        "geoid", "totalpermits", "prodbuilderpermits", "percprodbuilder")


def permit_feed_ingest(spark: SparkSession, feed_dir: str, state_dir: str,
                       files_per_batch: int | None = 1, once: bool = True) -> DataFrame:
    """Land the permit feed into a table with one row per permit_id.

    Each batch drops its own repeats and the ids already stored (an anti-join
    against the table), then appends. A batch replayed after a failure finds its
    rows stored and appends nothing, so restarts never duplicate.
    """
    table = f"{state_dir}/permits"

    def merge(batch: DataFrame, _batch_id: int) -> None:
        stored = _read_or_empty(spark, table, PERMITS).select("permit_id")
        fresh = batch.dropDuplicates(["permit_id"]).join(stored, "permit_id", "left_anti")
        fresh.write.mode("append").parquet(table)

    feed = stream_files(spark, PERMITS, feed_dir, files_per_batch)
    run_stream(feed.writeStream.foreachBatch(merge), state_dir, "permit-ingest", once)
    return _read_or_empty(spark, table, PERMITS)


# ---------------------------------------------------------------- prices

def price_growth_stream(spark: SparkSession, feed_dir: str, state_dir: str,
                        params: MarketParams = DEFAULT_MARKET, files_per_batch: int | None = 1,
                        once: bool = True) -> DataFrame:
    """Keep price growth current as monthly reports arrive in any order.

    Only reports for the two growth dates enter the state, as distinct
    (place, date, price) snapshots; growth is paired from the stored snapshots,
    so repeated reports, NULL prices and conflicting prices behave as in the
    batch job.
    """
    feed = stream_files(spark, PRICE_REPORTS, feed_dir, files_per_batch)
    dated = feed.where(F.col("reportdate").isin(params.price_past_date, params.price_now_date))
    snaps = (dated.select(features.price_geoid(params).alias("geoid"), "reportdate", "medianhomeprice")
             .groupBy("geoid", "reportdate", "medianhomeprice").agg(F.count(F.lit(1)).alias("n")))
    table = f"{state_dir}/price_snapshots"
    run_stream(snaps.writeStream.outputMode("complete").foreachBatch(_overwrite_to(table)),
         state_dir, "price-growth", once)
    return features.price_growth_from_snapshots(spark.read.parquet(table), params)


# ---------------------------------------------------------------- listings

def merge_listings(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert a batch of sales records into the listing table by sale_id (latest arrival wins).

    Merging the same batch twice, or batches in any order, gives the same table.
    """
    return sales.latest_listing_state(current.unionByName(batch))


def sales_current_stream(spark: SparkSession, feed_dir: str, state_dir: str,
                         files_per_batch: int | None = 1, once: bool = True) -> DataFrame:
    """Maintain the current state of every listing as the sales feed arrives.

    Each batch is merged into the stored table and written as a new version
    (the previous version is only read), so a failed batch leaves the last
    complete version in place and its replay produces the same version.
    """
    versions = f"{state_dir}/listings"

    def merge(batch: DataFrame, batch_id: int) -> None:
        current = _latest_version(spark, versions, before=batch_id)
        merged = merge_listings(current, batch.select(*HOME_SALES.fieldNames()))
        merged.write.mode("overwrite").parquet(f"{versions}/v={batch_id:010d}")

    feed = stream_files(spark, HOME_SALES, feed_dir, files_per_batch)
    run_stream(feed.writeStream.foreachBatch(merge), state_dir, "listings", once)
    return _latest_version(spark, versions)


def _latest_version(spark: SparkSession, versions: str, before: int | None = None) -> DataFrame:
    """The newest stored version (older than ``before``, when given)."""
    empty = spark.createDataFrame([], HOME_SALES)
    try:
        stored = spark.read.parquet(versions)
    except AnalysisException:
        return empty
    if before is not None:
        stored = stored.where(F.col("v") < before)
    last = stored.agg(F.max("v")).collect()[0][0]
    if last is None:
        return empty
    return stored.where(F.col("v") == last).select(*HOME_SALES.fieldNames())
