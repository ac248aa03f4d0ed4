"""Streaming jobs end equal to the batch jobs, across batches, restarts and replays."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from conftest import assert_same_rows, data_dir
from marketlens.operators import features, sales
from marketlens.sources import Tables
from marketlens.streaming import feeds


def _split_feed(df, order_col, parts):
    """Cut a table into ``parts`` arrival slices (lists of DataFrames)."""
    ranked = df.repartitionByRange(parts, order_col) if order_col else df.repartition(parts)
    tagged = ranked.withColumn("_slice", F.spark_partition_id())
    return [tagged.where(F.col("_slice") == i).drop("_slice") for i in range(parts)]


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_sales_target_stream_survives_a_restart(spark):
    t = Tables(spark, data_dir("sf0.001"))
    folder = tempfile.mkdtemp(prefix="feed-")
    feed, state = os.path.join(folder, "feed"), os.path.join(folder, "state")
    slices = _split_feed(t.home_sales, "recorded_at", 4)
    for i, part in enumerate(slices[:2]):
        part.write.parquet(os.path.join(feed, f"slice={i}"))
    first = feeds.sales_target_stream(spark, feed, t.nearby_areas, state)
    partial = sales.sales_target(slices[0].unionByName(slices[1]), t.nearby_areas)
    assert_same_rows(_rows(first), _rows(partial))
    for i, part in enumerate(slices[2:], start=2):
        part.write.parquet(os.path.join(feed, f"slice={i}"))
    again = feeds.sales_target_stream(spark, feed, t.nearby_areas, state)
    assert_same_rows(_rows(again), _rows(sales.sales_target(t.home_sales, t.nearby_areas)))


def test_permit_streams_match_batch(spark):
    t = Tables(spark, data_dir("sf0.001"))
    folder = tempfile.mkdtemp(prefix="feed-")
    feed = os.path.join(folder, "feed")
    for i, part in enumerate(_split_feed(t.permits, "received_at", 3)):
        part.write.parquet(os.path.join(feed, f"slice={i}"))
    # a re-sent delivery: the first slice arrives a second time
    _split_feed(t.permits, "received_at", 3)[0].write.parquet(os.path.join(feed, "slice=9"))
    activity = feeds.permit_activity_stream(spark, feed, t.places, t.builders,
                                            os.path.join(folder, "activity"))
    resent = t.permits.unionByName(_split_feed(t.permits, "received_at", 3)[0])
    batch = features.permit_activity(features.geo_dimension(t.places), resent, t.builders)
    assert_same_rows(_rows(activity), _rows(batch.select(*activity.columns)))
    landed = feeds.permit_feed_ingest(spark, feed, os.path.join(folder, "ingest"))
    assert landed.count() == t.permits.select("permit_id").distinct().count()
    assert_same_rows(_rows(landed), _rows(t.permits.distinct()))


def test_price_growth_stream_in_any_order(spark):
    t = Tables(spark, data_dir("odd"))
    folder = tempfile.mkdtemp(prefix="feed-")
    feed = os.path.join(folder, "feed")
    for i, part in enumerate(reversed(_split_feed(t.price_reports, None, 3))):
        part.write.parquet(os.path.join(feed, f"slice={i}"))
    got = feeds.price_growth_stream(spark, feed, os.path.join(folder, "state"))
    assert_same_rows(_rows(got), _rows(features.price_growth(t.price_reports)))


def test_listing_merge_is_idempotent_and_order_free(spark):
    t = Tables(spark, data_dir("sf0.001"))
    a, b = _split_feed(t.home_sales, "recorded_at", 2)
    empty = spark.createDataFrame([], t.home_sales.schema)
    forward = feeds.merge_listings(feeds.merge_listings(empty, a), b)
    backward = feeds.merge_listings(feeds.merge_listings(empty, b), a)
    twice = feeds.merge_listings(forward, b)
    expected = _rows(sales.latest_listing_state(t.home_sales))
    for table in (forward, backward, twice):
        assert_same_rows(_rows(table), expected)
    folder = tempfile.mkdtemp(prefix="feed-")
    for i, part in enumerate([b, a]):
        part.write.parquet(os.path.join(folder, "feed", f"slice={i}"))
    streamed = feeds.sales_current_stream(spark, os.path.join(folder, "feed"),
                                          os.path.join(folder, "state"))
    assert_same_rows(_rows(streamed), expected)
