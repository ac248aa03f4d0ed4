"""Every job with reference SQL returns the same rows as that SQL in DuckDB.

Runs on the sf0.01 tables and on the small copy with nulls, repeated rows and
repeated keys.
"""

from __future__ import annotations

import glob
import os

import duckdb
import pytest

from conftest import assert_same_rows, data_dir
from marketlens.plans.catalog import JOBS
from marketlens.plans.reference_sql import available, reference_sql

CHECKED = [name for name in available() if name in JOBS]
FOLDERS = ["sf0.01", "odd"]


def _duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    path = data_dir(request.param)
    return path, _duckdb(path)


@pytest.mark.parametrize("name", CHECKED)
def test_job_matches_reference_sql(spark, folder, name):
    path, con = folder
    df = JOBS[name](spark, path)
    expected_cur = con.execute(reference_sql(name))
    expected_cols = [d[0] for d in expected_cur.description]
    expected = expected_cur.fetchall()
    assert df.columns == expected_cols
    actual = [tuple(r) for r in df.collect()]
    assert_same_rows(actual, expected, digits=6)
