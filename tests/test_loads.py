"""Text exports with damaged records, and assessor rolls that arrive load by load."""

from __future__ import annotations

import statistics

from marketlens.sources import exports, schemas
from marketlens.streaming import land_values

HEADER = b"sale_id,status,type,city,state,closed_date,recorded_at,sale_price\n"


def test_damaged_records_are_set_aside_once(spark, tmp_path):
    # made-up records, some of them damaged on purpose
    export = tmp_path / "export"
    export.mkdir()
    (export / "a.csv").write_bytes(
        HEADER + b'1,"Closed","Residential"," Vex\xffley","OR",2020-01-02 03:04:05.678901,2020-01-03 00:00:00,1.5\n'
        b'2,"a ""b"", c","line\r\nbreak\nagain","\xff",,,,\n2,"Closed","Residential","Vexley","OR"\n')
    (export / "b.csv").write_bytes(
        HEADER + b'3,"Closed",,"Vexley","OR",unknown,2020-01-03 00:00:00,1.5\n4,,"two\nlines","","OR",,,on request\n4,,"two\nlines","","OR",,,on request\n'
        b'5,,,,,,,7E3\nsix,,,,,,,1\n')
    folder = str(tmp_path / "loaded")
    found = exports.load_export(spark, str(export), folder).collect()
    assert sorted((str(r["sale_id"]), r["reason"]) for r in found if r["reason"]) == [
        ("2", "fields"), ("3", "closed_date"), ("4", "sale_price"), ("4", "sale_price"), ("None", "sale_id")]
    assert all(r["status"] is None and r["recorded_at"] is None for r in found if r["reason"])
    good = {r["sale_id"]: r for r in exports.good_rows(spark, folder).collect()}
    assert good.keys() == {1, 2, 5}
    assert (good[1]["city"], str(good[1]["closed_date"]), good[1]["sale_price"]) == (" Vexley", "2020-01-02 03:04:05.678901", 1.5)
    assert tuple(good[2])[1:] == ('a "b", c', "line\r\nbreak\nagain", None, None, None, None, None) and good[5]["sale_price"] == 7000
    rejected = [tuple(r) for r in exports.rejected_records(spark, folder).collect()]
    assert len(rejected) == 5 and ('2,"Closed","Residential","Vexley","OR"', "fields") in [(text.strip(), why) for text, why in rejected]

    (tmp_path / "empty.csv").write_bytes(HEADER)
    assert exports.load_export(spark, str(tmp_path / "empty.csv"), str(tmp_path / "none")).count() == 0


def roll(spark, folder, first, count, city="Vexley"):
    rows = [(n, city, "OR", "Single Family Residential", None, float(n), None, n * 2.0, 5.0, 0.0, 0.0, None if n % 2 else n / 100, 1.0)
            for n in range(first, first + count)]
    spark.createDataFrame(rows, schemas.PARCELS).coalesce(1).write.mode("append").parquet(folder)


def test_land_values_grow_with_each_load(spark, tmp_path):
    feed, state = str(tmp_path / "feed"), str(tmp_path / "state")
    places = spark.createDataFrame([("1", "Vexley", "Tarn County", "OR", "City"), ("2", "Moorham", None, "OR", "City"),
                                    ("3", "Unbuilt", "Far", "OR", "City")], schemas.PLACES)
    roll(spark, feed, 0, 3001)
    first = {r["county"]: r for r in land_values.regional_land_values(spark, feed, places, state).collect()}
    assert first.keys() == {None, "Tarn"} and first["Tarn"]["parcels"] == 3001

    roll(spark, feed, 10_000, 4000)
    roll(spark, feed, 50_000, 10, city="MOORHAM")
    found = {r["county"]: r for r in land_values.regional_land_values(spark, feed, places, state).collect()}
    assert found.keys() == {None, "Tarn"}
    assert (found["Tarn"]["parcels"], found[None]["parcels"]) == (7001, 7011)
    values = [*range(3001), *range(10_000, 14_000)]
    below = sum(v < found["Tarn"]["assessedlandvalue"] for v in values)
    assert found["Tarn"]["assessedlandvalue"] in values and abs(below - len(values) / 2) <= 0.01 * len(values) + 1
    assert found["Tarn"]["marketlandvalue"] is None and found["Tarn"]["tax"] == statistics.median([5.0])

    # a load that was written twice, as after a stop, counts once
    landed = spark.read.parquet(f"{state}/landed").limit(1).collect()[0]
    spark.read.parquet(f"{state}/loads/{landed['part']}").write.parquet(f"{state}/loads/{landed['part']}-again")
    spark.createDataFrame([(landed["load"], f"{landed['part']}-again")], land_values.LANDED).write.mode("append").parquet(f"{state}/landed")
    assert {r["county"]: r["parcels"] for r in land_values.read_land_values(spark, state).collect()} == {None: 7011, "Tarn": 7001}
