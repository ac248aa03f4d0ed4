"""Small inputs with known answers for the cleaning rules and feature expressions.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from marketlens.functions import clean_town, guarded_complement, guarded_ratio, seeded_hash32
from marketlens.operators import aliases, features, households, sales, split
from marketlens.operators.quantiles import banded_medians
from marketlens.params import DEFAULT_MODEL, ModelParams
from marketlens.sources.schemas import HOME_SALES, NEARBY_AREAS, PRICE_REPORTS

TS = dt.datetime(2010, 5, 1, 12, 0)


def _sales(spark, rows):
    full = [(i, st, ty, city, state, closed, TS, 1.0) for i, (st, ty, city, state, closed) in enumerate(rows)]
    return spark.createDataFrame(full, HOME_SALES)


def test_status_filter_keeps_missing_status(spark):
    df = _sales(spark, [("Cancelled", "Residential", "A", "OR", TS), ("Closed", "Residential", "A", "OR", TS),
                        (None, "Residential", "A", "OR", TS), ("cancelled", "Residential", "A", "OR", TS)])
    kept = sales.qualifying_sales(df).select("status").collect()
    assert sorted(str(r.status) for r in kept) == ["Closed", "None", "cancelled"]


def test_type_filter_is_case_sensitive_and_drops_null(spark):
    df = _sales(spark, [("Closed", t, "A", "OR", TS) for t in
                        ("Residential Lot", "Regular", "residential", None, "Land")])
    kept = sales.qualifying_sales(df).select("type").collect()
    assert sorted(r.type for r in kept) == ["Regular", "Residential Lot"]


def test_date_filter_is_inclusive_and_drops_null(spark):
    days = [dt.datetime(1999, 12, 31, 23, 59), dt.datetime(2000, 1, 1), None]
    df = _sales(spark, [("Closed", "Residential", "A", "OR", d) for d in days])
    assert sales.qualifying_sales(df).count() == 1


def test_town_names_lose_every_kind_of_edge_space(spark):
    # names typed with tabs, no-break and ideographic spaces and a replacement character
    names = [" Vexley ", "\tVexley", "Vexley ", "　Vexley　", "Vex�ley", "Upper  Vexley", "   ", None]
    df = spark.createDataFrame([(n,) for n in names], "city string")
    got = [r.c for r in df.select(clean_town(F.col("city")).alias("c")).collect()]
    assert got == ["Vexley", "Vexley", "Vexley", "Vexley", "Vexley", "Upper  Vexley", "", None]


def test_alias_lookup_dedupes_and_rejects_conflicts(spark):
    rows = [("Vexley", "WA", "Morrowick"), ("Vexley", "WA", "Morrowick"), ("Tarnholt", "WA", "Quillby"),
            ("Tarnholt", "OR", None), ("Twin", "OR", "North"), ("Twin", "OR", "South"),
            ("Keep", "OR", ""), ("Morrowick", "WA", "Ostermoor")]
    nearby = spark.createDataFrame(rows, NEARBY_AREAS)
    lookup = {(r.city, r.state): r.city_alt for r in aliases.alias_lookup(nearby).collect()}
    assert lookup == {("Vexley", "WA"): "Morrowick", ("Tarnholt", "WA"): "Quillby",
                      ("Morrowick", "WA"): "Ostermoor"}
    conflicts = aliases.alias_conflicts(nearby).collect()
    assert [(r.city, r.n_aliases, r.first_alias, r.last_alias) for r in conflicts] == \
        [("Twin", 2, "North", "South")]
    chains = aliases.alias_chains(nearby).collect()
    assert [(r.city, r.next_alias) for r in chains] == [("Vexley", "Ostermoor")]


def test_repeated_alias_counts_once_but_twice_as_written(spark):
    nearby = spark.createDataFrame([("Fennick", "OR", "Dunmarrow"), ("Fennick", "OR", "Dunmarrow")], NEARBY_AREAS)
    df = _sales(spark, [("Closed", "Residential", " Fennick ", "OR", TS)] * 3)
    cleaned = sales.count_target(sales.sales_clean(df, nearby), 1).collect()
    assert [(r.city, r.sales) for r in cleaned] == [("Dunmarrow", 3)]
    raw = sales.sales_target_as_written(df, nearby).collect()
    assert [(r.city, r.sales) for r in raw] == [("Dunmarrow", 6)]


def test_county_overrides_and_suffix(spark):
    places = spark.createDataFrame(
        [("1", "Halvering", "Ormond County", "OR", "City"), ("2", "Bend", "Deschutes County", "OR", "City"),
         ("3", "Town", "X County", "OR", "Town"), ("4", "Low", "Y County", "or", "City"),
         ("5", "Nocounty", None, "WA", "City")],
        "geoid string, geoname string, countyname string, state string, geolevel string")
    got = {r.geoid: r.county for r in features.geo_dimension(places).collect()}
    assert got == {"1": "Lintel", "2": "Deschutes", "5": None}


def test_zoning_rule(spark):
    zones = ["R-1", "A-", "E 5", None, "E", "r1", "C-1", ""]
    rows = [(i, "BEND", "OR", "Single Family Residential", z, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 0.1, 100.0)
            for i, z in enumerate(zones)]
    parcels = spark.createDataFrame(rows, "parcel_id long, city string, stateorprovince string, "
                                          "standardizedlandusecode string, zoning string, "
                                          "assessedlandvalue double, marketvalueland double, "
                                          "totalmarketvalue double, taxamount double, "
                                          "assessedimprovementvalue double, marketvalueimprovement double, "
                                          "lotsizeacres double, lotsizesquarefeet double")
    kept = sorted(r.zoning or "" for r in features.residential_parcels(parcels).collect())
    assert kept == sorted(["R-1", "A-", "E 5", ""])


def test_guarded_ratios(spark):
    df = spark.createDataFrame([(1.0, 0.0), (1.0, None), (1.0, 2.0), (90.0, 100.0)], "n double, d double")
    out = df.select(guarded_ratio(F.col("n"), F.col("d")).alias("r"),
                    guarded_complement(F.col("n"), F.col("d")).alias("c")).collect()
    assert [r.r for r in out] == [0.0, None, 0.5, 0.9]
    assert [r.c for r in out] == [0.0, None, 0.5, pytest.approx(0.1)]


def test_price_growth_pairs_distinct_reports(spark):
    past, now = dt.date(2019, 7, 31), dt.date(2025, 7, 31)
    rows = [("geoId/a", past, 100.0), ("geoId/a", past, 100.0), ("geoId/a", now, 150.0),
            ("geoId/b", past, 0.0), ("geoId/b", now, 50.0), ("geoId/c", now, 10.0),
            ("geoId/d", past, None), ("geoId/d", now, 10.0), ("geoid/e", past, 1.0),
            ("geoid/e", now, 2.0), ("geoId/f", past, 10.0), ("geoId/f", past, 20.0),
            ("geoId/f", now, 30.0)]
    out = features.price_growth(spark.createDataFrame(rows, PRICE_REPORTS)).collect()
    got = sorted((r.geoid, r.pricepast, r.pricegrowth) for r in out if r.geoid != "d")
    assert got == [("a", 100.0, 0.5), ("b", 0.0, 0.0), ("f", 10.0, 2.0), ("f", 20.0, 0.5),
                   ("geoid/e", 1.0, 1.0)]
    assert [r.pricegrowth for r in out if r.geoid == "d"] == [None]


def test_medians_even_odd_and_nulls(spark):
    df = spark.createDataFrame([("g", 1.0), ("g", 2.0), ("g", 3.0), ("g", 10.0), ("g", None),
                                ("h", 5.0), ("k", None)], "k string, v double")
    got = {r.k: r.v for r in banded_medians(df, ["k"], ["v"]).collect()}
    assert got == {"g": 2.5, "h": 5.0, "k": None}


def test_banded_median_equals_exact_median_with_a_hot_group(spark):
    rnd = random.Random(7)
    rows = [("hot", float(rnd.randint(0, 5000))) for _ in range(30000)]
    rows += [(f"g{i % 40}", rnd.choice([None, rnd.random() * 100])) for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, v double").repartition(8)
    banded = {r.k: r.v for r in banded_medians(df, ["k"], ["v"], accuracy=2000).collect()}
    exact = {r.k: r.v for r in df.groupBy("k").agg(F.median("v").alias("v")).collect()}
    assert banded.keys() == exact.keys()
    for k, v in exact.items():
        assert banded[k] == pytest.approx(v, rel=1e-12), k


def test_median_of_a_large_group_in_which_most_values_are_equal(spark):
    df = spark.range(300_000).select(F.lit("hot").alias("k"), F.when(F.col("id") % 10 < 8, 0.0).otherwise(F.col("id").cast("double")).alias("v"),
                                     F.when(F.col("id") % 2 == 0, 1.0).otherwise(4.0).alias("w"))
    assert [tuple(r) for r in banded_medians(df, ["k"], ["v", "w"], also=[F.count("*").alias("n")]).collect()] == [("hot", 300_000, 0.0, 2.5)]


def test_household_defaults_and_typo(spark):
    geo = spark.createDataFrame([("g1", "Bend", "Deschutes", "OR"), ("g2", "Sisters", "Deschutes", "OR")],
                                "geoid string, city string, county string, state string")
    attrs = {name: None for name, _ in households.EXTRACT_ATTRIBUTES}

    def household(i, flag, worth):
        row = {"household_id": i, "city": "BEND", "state": "OR"}
        for name, src in households.EXTRACT_ATTRIBUTES:
            row[src] = None
        row.update({"christianfamilies": flag, "networth": worth, "householdrank": 1,
                    "numberofadults": 2.5, "generationsinhousehold": 1, "unsecuredcreditcapacity": 1.0,
                    "discretionaryincome": 1.0, "donorcapacity": 1.0, "homevalue": 1.0,
                    "medianhomevalue": 1.0, "networthrange": "x", "unsecuredcreditcapacityrange": "x",
                    "discretionaryincomerange": "x", "donorcapacityrange": "x",
                    "homevaluerange": "x", "medianhomevaluerange": "x"})
        return row

    from marketlens.sources.schemas import HOUSEHOLDS
    rows = [household(1, "TRUE", 10.0), household(2, "TRURE", 20.0), household(3, None, 30.0),
            household(4, "TRUE", None)]
    hh = spark.createDataFrame([tuple(r[f] for f in HOUSEHOLDS.fieldNames()) for r in rows], HOUSEHOLDS)
    allow = spark.createDataFrame([("g1",)], "geoid string")
    extract = households.household_extract(geo, hh, allow)
    assert extract.count() == 5
    assert extract.where("geoid = 'g2'").first().household_id is None
    complete = households.complete_households(extract)
    assert complete.count() == 3
    assert {r.numadults for r in complete.collect()} == {3}
    stats = households.market_level_stats(complete)
    shares = {r.level: r.share for r in households.market_category_shares(stats)
              .where("attribute = 'christianfamilies'").collect()}
    assert shares == {"TRUE": pytest.approx(2 / 3), "FALSE": pytest.approx(1 / 3)}
    means = {r.attribute: r.mean for r in households.market_attribute_means(stats).collect()}
    assert {r.geoid: r._total for r in households.market_totals(stats).collect()} == {"g1": 3}
    assert means["networth"] == pytest.approx(20.0)
    assert attrs  # every attribute name was listed


def test_seeded_hash_is_portable(spark):
    df = spark.createDataFrame([("42",)], "geoid string")
    assert df.select(seeded_hash32(100, F.col("geoid")).alias("h")).first().h == 4010987199


@pytest.mark.parametrize("n, test_rows", [(25, 4), (61, 10), (271, 41), (20, 3), (0, 0)])
def test_exact_split_sizes(spark, n, test_rows):
    df = spark.createDataFrame([(str(i),) for i in range(n)], "geoid string")
    out = split.exact_split(df)
    assert out.where("split = 'test'").count() == test_rows
    assert out.count() == n


def test_exact_split_ignores_partitioning(spark):
    df = spark.createDataFrame([(str(i),) for i in range(500)], "geoid string")
    params = ModelParams(seed=7)
    a = {r.geoid for r in split.exact_split(df.repartition(1), params=params).where("split='test'").collect()}
    b = {r.geoid for r in split.exact_split(df.repartition(13), params=params, bucket_bits=3)
         .where("split='test'").collect()}
    ranked = sorted(df.select("geoid", seeded_hash32(7, F.col("geoid")).alias("h")).collect(),
                    key=lambda r: (r.h, r.geoid))
    assert a == b == {r.geoid for r in ranked[:75]}
    assert DEFAULT_MODEL.seed == 100


PARCEL_DDL = ("parcel_id long, city string, stateorprovince string, standardizedlandusecode string, "
              "zoning string, assessedlandvalue double, marketvalueland double, "
              "totalmarketvalue double, taxamount double, assessedimprovementvalue double, "
              "marketvalueimprovement double, lotsizeacres double, lotsizesquarefeet double")


def _parcel(i, city, lot_sqft, state="OR", acres=None):
    return (i, city, state, "Single Family Residential", None, 1.0, 1.0, 1.0, 1.0, 0.0, 0.0,
            acres, lot_sqft)


def test_parcel_city_spelling_fix_matches_the_market(spark):
    geo = spark.createDataFrame([("g1", "Fort d'Avril", "Vellum", "OR")],
                                "geoid string, city string, county string, state string")
    parcels = spark.createDataFrame(
        [_parcel(1, "FORT D AVRIL", 5000.0), _parcel(2, "fort d'avril", 5000.0),
         _parcel(3, "FORT D AVRIL", 5000.0, state="WA"), _parcel(4, "FORT DAVRIL", 5000.0)],
        PARCEL_DDL)
    matched = {r.parcel_id: r.geoid for r in features.parcel_market_match(geo, parcels).collect()}
    assert matched == {1: "g1", 2: "g1"}


def test_small_lots_count_the_quarter_acre_and_not_null(spark):
    geo = spark.createDataFrame([("g1", "Bend", "Deschutes", "OR")],
                                "geoid string, city string, county string, state string")
    parcels = spark.createDataFrame(
        [_parcel(1, "BEND", 10890.0, acres=0.25), _parcel(2, "BEND", 10891.0, acres=0.3),
         _parcel(3, "BEND", None)],
        PARCEL_DDL)
    row = features.parcel_profile(geo, parcels).first()
    assert (row.sublot, row.totalreslots, row.improvedlot) == (1, 3, 0)
    assert row.percsublot == pytest.approx(1 / 3) and row.percimprovedlot == 0.0
    assert row.medlotsize == pytest.approx(0.275)


def test_permit_window_is_inclusive_at_both_ends(spark):
    dates = [dt.date(2022, 7, 31), dt.date(2022, 8, 1), dt.date(2025, 8, 1), dt.date(2025, 8, 2), None]
    rows = [(i, "g1", "b", "Approved", "Residential", "Single Family Residence", "OR", d, TS)
            for i, d in enumerate(dates)]
    permits = spark.createDataFrame(rows, "permit_id long, city_geoid string, builder string, "
                                          "permitstatus string, class string, type string, "
                                          "state string, permitdate date, received_at timestamp")
    kept = sorted(r.permitdate for r in features.qualifying_permits(permits).collect())
    assert kept == [dt.date(2022, 8, 1), dt.date(2025, 8, 1)]
