"""The training table and the jobs around it, on invented markets with values worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from marketlens.operators.training import TRAINING_COLUMNS
from marketlens.plans import market, refresh, training
from marketlens.sources import Tables, load_published, schemas

HOUSE, LOT = "Single Family Residential", "Vacant Land (General)"
PAST, NOW, DAY = dt.date(2019, 7, 31), dt.date(2025, 7, 31), dt.date(2023, 5, 1)
CLOSED = dt.datetime(2020, 1, 1)

VEXLEY = dict(geoid="1", sales=7, percimprovedlot=.5, percsublot=.5, assessedlandvalue=20, marketlandvalue=30, totalmarketvalue=150,
              tax=2, improvedlot=1, totalreslots=2, medlotsize=.35, sublot=1, percprodbuilder=.5, totalpermits=4, prodbuilderpermits=2,
              pricegrowth=.5, pricepast=100, pricenow=150, percavailableunits=.25, householdsize=2.5, housingunits=200,
              housingunits_occupied=150, pop5yrproj=550, popgrowth2010=.25, medfamincome=60000, builder_presence=1, homecity=0)
BRENNOCK = dict(geoid="2", sales=20, percimprovedlot=1, percsublot=1, assessedlandvalue=7, marketlandvalue=8, totalmarketvalue=9,
                tax=2, improvedlot=1, totalreslots=1, medlotsize=.1, sublot=1, percprodbuilder=0, totalpermits=0, prodbuilderpermits=0,
                pricegrowth=0, pricepast=80, pricenow=80, percavailableunits=0, householdsize=2, housingunits=10,
                housingunits_occupied=10, pop5yrproj=30, popgrowth2010=1, medfamincome=50000, builder_presence=0, homecity=1)


def sold(city, state, count, **other):
    base = dict(status="Closed", type="Residential", city=city, state=state, closed_date=CLOSED, recorded_at=CLOSED, sale_price=1.0)
    return [tuple((dict(sale_id=n) | base | other).values()) for n in range(count)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("training")
    permit = ("Approved", "Residential", "Single Family Residence", "OR", DAY, CLOSED)
    rows = {
        "places": [("1", "Vexley", "Tarn County", "OR", "City"), ("2", "Brennock", "Fen", "OR", "City"),
                   ("3", "Thornby", "Fen", "WA", "City"), ("4", "Moorham", None, "WA", "City")],
        "parcels": [(1, "VEXLEY", "OR", HOUSE, "R-1", 10., 20., 100., 1., 50., 60., .2, 8000.),
                    (2, "vexley", "OR", LOT, None, 30., 40., 200., 3., 0., 0., .5, 20000.),
                    (3, "Brennock", "OR", HOUSE, "SF 5", 7., 8., 9., 2., 1., 1., .1, 4000.)],
        "permits": [(1, "1", "Big Homes", *permit), (2, "1", "Big Homes", *permit), (3, "1", None, *permit), (4, "1", "Own hands", *permit)],
        "builders": [("Big Homes", True), ("Own hands", False)],
        "demographics": [("1", "City", "OR", 2.5, 200., 150., 500., 400., 550., 60000.4), ("2", "City", "OR", 2., 10., 10., 20., 10., 30., 50000.)],
        "price_reports": [("geoId/1", PAST, 100.), ("geoId/1", NOW, 150.), ("geoId/1", NOW, 150.), ("geoId/2", PAST, 80.), ("geoId/2", NOW, 80.)],
        "builder_presence": [("OR", "Tarn", "Vexley", 0.), ("OR", "Tarn", "Vexley", 1.), ("OR", "Fen", "Brennock", None)],
        # cancelled, commercial and early sales don't count; Upfield rolls into Vexley; Moorham has too few sales
        "home_sales": sold(" Vexley", "OR", 4) + sold("Upfield", "OR", 3) + sold("Brennock", "OR", 20) + sold("Lost", "OR", 6)
        + sold("Moorham", "WA", 5) + sold("Moorham", "WA", 9, status="Cancelled") + sold("Moorham", "WA", 8, type="Commercial")
        + sold("Moorham", "WA", 7, closed_date=dt.datetime(1999, 12, 31)),
        "nearby_areas": [("Upfield", "OR", "Vexley"), ("Vexley", "OR", None)],
        "households": [],
    }
    for name, some in rows.items():
        spark.createDataFrame(some, schemas.TABLE_SCHEMAS[name]).write.parquet(f"{root}/{name}.parquet")
    return str(root)


def by_market(df):
    return {r["geoid"]: r.asDict() for r in df.collect()}


def test_training_table(spark, folder):
    found = training.training_table(spark, folder)
    assert tuple(found.columns) == TRAINING_COLUMNS
    assert by_market(found) == {"1": pytest.approx(VEXLEY), "2": pytest.approx(BRENNOCK)}
    assert [r["geoid"] for r in training.training_preview(spark, folder).collect()] == ["1", "2"]


def test_only_markets_with_permits_survive_the_narrow_fill(spark, folder):
    assert by_market(training.training_table_as_written(spark, folder)) == {"1": pytest.approx(VEXLEY)}


def test_labels_and_presence(spark, folder):
    assert {tuple(r) for r in training.performer_label(spark, folder).collect()} == {("1", 7, 0), ("2", 20, 1)}
    assert {tuple(r) for r in training.builder_presence_flags(spark, folder).collect()} == {("1", 1), ("2", 0), ("3", 0), ("4", 0)}


def test_coverage_of_target_and_features(spark, folder):
    assert {tuple(r) for r in training.target_feature_coverage(spark, folder).collect()} == {
        ("Vexley", "OR", True, True, 7, 1), ("Brennock", "OR", True, True, 20, 1), ("Lost", "OR", True, False, 6, 0),
        ("Thornby", "WA", False, True, None, 1), ("Moorham", "WA", False, True, None, 1)}


def test_missing_features(spark, folder):
    found = {r["feature"]: (r["rows"], r["nulls"]) for r in market.feature_null_counts(spark, folder).collect()}
    assert found["tax"] == (4, 2) and found["totalpermits"] == (4, 3) and found["medfamincome"] == (4, 2)


def test_attrition(spark, folder):
    found = {r["stage"]: (r["rows_in"], r["rows_out"]) for r in training.attrition_report(spark, folder).collect()}
    assert found == {"status": (62, 53), "type": (53, 45), "date": (45, 38), "threshold": (4, 3), "join": (3, 2),
                     "dropna": (2, 2), "dedupe": (2, 2), "households": (4, 0), "split": (2, 1)}


def test_refresh_rebuilds_only_changed_markets(spark, folder, tmp_path):
    t = Tables(spark, folder)
    published = str(tmp_path / "published")
    earlier = t.replaced(permits=t.permits.where("permit_id < 4"))
    refresh.publish_training_table(earlier, published)
    # a mark that a rebuild would wipe out shows that the other market's row is carried over
    before = load_published(spark, published, "training_table").replace({2.0: 77.0}, subset=["householdsize"])
    marked = refresh.Publication(spark, published)
    marked.add("training_table", before)
    marked.add("input_fingerprints", refresh.input_fingerprints(earlier))
    marked.finish()

    report = refresh.refresh_training_table(t, published)
    assert {tuple(r) for r in report.collect()} == {("1", "changed", 7, 7), ("2", "same", 20, 20)}
    found = by_market(load_published(spark, published, "training_table"))
    assert found["1"] == pytest.approx(VEXLEY) and found["2"]["householdsize"] == 77

    few = t.replaced(home_sales=t.home_sales.where("city = 'Brennock'"))
    refresh.publish_training_table(few, str(tmp_path / "few"))
    added = refresh.refresh_training_table(t, str(tmp_path / "few")).collect()
    assert {tuple(r) for r in added} == {("1", "added", None, 7), ("2", "same", 20, 20)}
    assert refresh.refresh_training_table(few, str(tmp_path / "few")).count() == 1
