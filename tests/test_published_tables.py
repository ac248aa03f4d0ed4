"""Stored model tables, query files and the market timeline."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from conftest import data_dir

from marketlens.params import DEFAULT_MARKET
from marketlens.plans import market, models, training
from marketlens.sources import Publication, load_published, run_sql_file, schemas


def test_model_runs_load_published_tables(spark, tmp_path):
    source, folder = data_dir("sf0.001"), str(tmp_path / "tables")
    first = {r.table_name: (r.rows, r.markets) for r in training.publish_model_tables(spark, source, folder).collect()}
    assert first.keys() == set(training.MODEL_TABLES) and first["category_vocabulary"][1] is None
    assert first["training_table"][0] == training.training_table(spark, source).count()
    assert {r.table_name: (r.rows, r.markets) for r in training.publish_model_tables(spark, source, folder).collect()} == first
    stored = replace(DEFAULT_MARKET, model_tables=folder)
    # no inputs are left to build from
    loaded = models.linear_model(spark, str(tmp_path / "nothing"), stored).collect()
    assert loaded == models.linear_model(spark, source).collect()


def test_a_broken_off_publication_leaves_the_last_complete_one(spark, tmp_path):
    old = Publication(spark, str(tmp_path))
    old.add("t", spark.range(3))
    old.finish()
    Publication(spark, str(tmp_path)).add("t", spark.range(5))
    assert load_published(spark, str(tmp_path), "t").count() == 3


def test_columns_of_a_query_file_are_in_lower_case(spark, tmp_path):
    file = tmp_path / "q.sql"
    file.write_text("SELECT id AS GeoID, 2 AS `Two` FROM {rows}")
    assert run_sql_file(spark, file, rows=spark.range(1)).columns == ["geoid", "two"]


def test_timeline_counts_by_month(spark, tmp_path):
    at, day = dt.datetime, dt.date
    rows = {
        "places": [("1", "Vexley", "Tarn County", "OR", "City"), ("2", "Quillby", "Fen", "WA", "City")],
        "home_sales": [(1, "Closed", "Residential", "Vexley", "OR", at(2024, 1, 31, 23), at(2024, 2, 1), 1.),
                       (2, "Closed", "Residential", "Vexley", "OR", at(2024, 1, 1), at(2024, 2, 1), 1.),
                       (3, "Cancelled", "Residential", "Vexley", "OR", at(2024, 1, 1), at(2024, 2, 1), 1.)],
        "nearby_areas": [],
        "permits": [(1, "1", None, "Approved", "Residential", "Single Family Residence", "OR", day(2010, 3, 5), at(2024, 1, 1)),
                    (2, "9", None, "Approved", "Residential", "Single Family Residence", "OR", day(2024, 3, 5), at(2024, 1, 1))],
        "price_reports": [("geoId/1", day(2024, 1, 31), 5.), ("geoId/1", day(2024, 1, 31), 0.), ("geoId/2", day(2024, 1, 31), None)],
    }
    for name, some in rows.items():
        spark.createDataFrame(some, schemas.TABLE_SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    found = market.market_timeline(spark, str(tmp_path))
    assert [f"{f.name} {f.dataType.simpleString()}" for f in found.schema] == [
        "geoid string", "month date", "sales bigint", "permits bigint", "price_low double", "price_high double"]
    assert sorted(tuple(r) for r in found.collect()) == [
        ("1", day(2010, 3, 1), 0, 1, None, None), ("1", day(2024, 1, 1), 2, 0, 0., 5.)]
