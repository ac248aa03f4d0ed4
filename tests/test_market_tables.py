"""Market tables from small invented inputs, with values worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from marketlens.plans import market, training
from marketlens.sources import schemas
from marketlens.sources.tables import read_csv, read_parquet

HOUSE, LOT = "Single Family Residential", "Vacant Land (General)"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("markets")
    day = dt.date(2023, 5, 1)
    rows = {
        "places": [("100000001", "Vexley", "Tarn County", "OR", "City"), ("100000002", "Quillby", "Fen", "WA", "City"),
                   ("100000003", "Elsewhere", "Far County", "NV", "City"), ("100000004", "Tarn County", "Tarn County", "OR", "County")],
        # land value, land market value, total, tax, improvement twice, acres, square feet
        "parcels": [(1, "VEXLEY", "OR", HOUSE, "R-1", 10., 20., 100., 1., 50., 60., 0.2, 8000.),
                    (2, "vexley", "OR", LOT, None, 30., 40., 200., 3., 0., 0., 0.5, 20000.),
                    (3, "Vexley", "OR", "Office", "R-1", 9., 9., 9., 9., 9., 9., 9., 9.),
                    (4, "Vexley", "OR", HOUSE, "C-1", 9., 9., 9., 9., 9., 9., 9., 9.),
                    (5, "Quillby", "WA", HOUSE, "SF 5", 7., 8., 9., 2., 1., 1., None, None)],
        "permits": [(n, geoid, builder, status, "Residential", "Single Family Residence", "OR", date, None) for n, (geoid, builder, status, date) in enumerate([
            ("100000001", "Big Homes", "Approved", day), ("100000001", "Own hands", "Approved", day), ("100000001", None, "Approved", day),
            ("100000001", "Big Homes", "Approved", day), ("100000001", "Big Homes", "Pending", day), ("100000001", "Big Homes", "Approved", dt.date(2021, 1, 1))])],
        "builders": [("Big Homes", True), ("Own hands", False)],
        "demographics": [("100000001", "City", "OR", 2.5, 200., 150., 500., 400., 550., 60000.4), ("100000002", "City", "WA", 2., 0., 0., 10., 0., 12., None)],
        "price_reports": [], "home_sales": [], "nearby_areas": [], "builder_presence": [], "households": [],
    }
    for name, some in rows.items():
        spark.createDataFrame(some, schemas.TABLE_SCHEMAS[name]).write.parquet(f"{root}/{name}.parquet")
    return str(root)


def by_market(df):
    return {r["geoid"]: r for r in df.collect()}


def test_places(spark, folder):
    found = by_market(market.geo_dimension(spark, folder))
    assert {k: (r["city"], r["county"]) for k, r in found.items()} == {"100000001": ("Vexley", "Tarn"), "100000002": ("Quillby", "Fen")}


def test_parcels_count_by_use_and_zoning(spark, folder):
    found = {(r["parcel_id"], r["geoid"]) for r in market.parcel_market_match(spark, folder).collect()}
    assert found == {(1, "100000001"), (2, "100000001"), (5, "100000002")}
    profile = by_market(market.parcel_profile(spark, folder))["100000001"].asDict()
    assert profile["tax"] == 2 and profile["medlotsize"] == pytest.approx(0.35)


def test_permits_in_the_window(spark, folder):
    found = by_market(market.permit_activity(spark, folder))
    assert found.keys() == {"100000001"}
    assert (found["100000001"]["totalpermits"], found["100000001"]["prodbuilderpermits"], found["100000001"]["percprodbuilder"]) == (4, 2, 0.5)


def test_people(spark, folder):
    found = by_market(market.demographic_profile(spark, folder))
    first, second = found["100000001"], found["100000002"]
    assert (first["percavailableunits"], first["popgrowth2010"], first["medfamincome"]) == (0.25, 0.25, 60000)
    assert (second["percavailableunits"], second["popgrowth2010"], second["medfamincome"]) == (0, 0, None)


def test_all_blocks_join_onto_the_markets(spark, folder):
    found = by_market(market.market_features(spark, folder))
    assert found["100000001"]["totalpermits"] == 4 and found["100000001"]["householdsize"] == 2.5
    assert training.training_table(spark, folder).count() == 0


def test_columns_are_found_by_name(spark, tmp_path):
    path = str(tmp_path / "towns.csv")
    with open(path, "w", encoding="utf-8") as out:
        out.write("State,note,CITY,city_alt\nOR,x,Vexley,Quillby\n")
    assert [tuple(r) for r in read_csv(spark, path, schemas.NEARBY_AREAS).collect()] == [("Vexley", "OR", "Quillby")]
    spark.createDataFrame([("OR", "Vexley", None)], "STATE string, City string, city_alt string").write.parquet(f"{tmp_path}/a")
    assert [tuple(r) for r in read_parquet(spark, f"{tmp_path}/a", schemas.NEARBY_AREAS).collect()] == [("Vexley", "OR", None)]
    spark.createDataFrame([("OR", "Vexley")], "state string, city string").write.parquet(f"{tmp_path}/b")
    with pytest.raises(ValueError, match="city_alt"):
        read_parquet(spark, f"{tmp_path}/b", schemas.NEARBY_AREAS)
    with open(path, "w", encoding="utf-8") as out:
        out.write("state,city\nOR,Vexley\n")
    with pytest.raises(ValueError, match="city_alt"):
        read_csv(spark, path, schemas.NEARBY_AREAS)
