"""Sinks read back what they wrote, and table invariants hold on the test tables."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_dir
from marketlens.plans import models, training
from marketlens.sources import load_published


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


def test_coefficient_export_reads_back_as_one_csv_with_header(spark, folder):
    out = os.path.join(tempfile.mkdtemp(prefix="marketlens-export-"), "coefficients")
    models.export_linear_coefficients(spark, folder, out)
    parts = glob.glob(os.path.join(out, "part-*.csv"))
    assert len(parts) == 1
    with open(parts[0], encoding="utf-8") as fh:
        assert fh.readline().strip() == "param,value,raw"
    back = spark.read.csv(out, header=True, schema="param string, value double, raw double")
    assert_same_rows(back.collect(), models.linear_model(spark, folder).collect(), digits=9)


def test_stored_training_table_reads_back_unchanged(spark, folder):
    out = os.path.join(tempfile.mkdtemp(prefix="marketlens-store-"), "training")
    training.publish_model_tables(spark, folder, out)
    expected = training.training_table(spark, folder)
    back = load_published(spark, out, "training_table")
    assert back.schema == expected.schema
    assert_same_rows(back.collect(), expected.collect(), digits=12)


def test_category_shares_sum_to_one_per_market_and_attribute(spark, folder):
    shares = training.market_category_shares(spark, folder)
    sums = shares.groupBy("geoid", "attribute").agg(F.sum("share").alias("s"))
    assert sums.count() > 0
    assert sums.where(F.abs(F.col("s") - 1.0) > 1e-9).count() == 0


def test_enriched_and_training_tables_have_one_row_per_market(spark, folder):
    for table in (training.training_table(spark, folder), training.enriched_table(spark, folder)):
        assert table.count() == table.select("geoid").distinct().count() > 0


def test_csv_reader_drops_undecodable_bytes_and_reads_null_tokens(spark):
    from marketlens.sources import read_csv
    from marketlens.sources.schemas import NEARBY_AREAS
    folder = tempfile.mkdtemp(prefix="marketlens-csv-")
    path = os.path.join(folder, "aliases.csv")
    # made-up alias rows; the 0xFF byte is deliberately corrupted text
    with open(path, "wb") as fh:
        fh.write(b"city,state,city_alt\n"
                 b"Quillby\xff,WA,Marrowfield\n"
                 b"Tessaly,OR,NA\n"
                 b"Ostrander,OR,\n")
    rows = read_csv(spark, path, NEARBY_AREAS, null_tokens=("", "NA")).collect()
    assert sorted((r.city, r.state, r.city_alt) for r in rows) == [
        ("Ostrander", "OR", None), ("Quillby", "WA", "Marrowfield"), ("Tessaly", "OR", None)]
    kept = read_csv(spark, path, NEARBY_AREAS, drop_undecodable=False).collect()
    assert {r.city for r in kept} == {"Quillby�", "Tessaly", "Ostrander"}
    assert {r.city_alt for r in kept} == {"Marrowfield", "NA", None}
