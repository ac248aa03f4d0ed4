"""Shared fixtures: one local session and the input folders."""

from __future__ import annotations

import math
import os
import tempfile
from collections import Counter

import pytest

from marketlens.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="marketlens-tests-")
    session = build_session(
        app_name="marketlens-tests", master="local[4]", shuffle_partitions=8,
        **{"spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
           "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _norm(value, digits: int):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        if math.isinf(value):
            return value
        return round(value, digits) + 0.0
    return value


def normalised_rows(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def assert_same_rows(actual, expected, digits: int = 6) -> None:
    """Order-insensitive comparison with doubles rounded to ``digits`` places."""
    a, e = normalised_rows(actual, digits), normalised_rows(expected, digits)
    if a != e:
        missing = list((e - a).elements())[:5]
        extra = list((a - e).elements())[:5]
        raise AssertionError(f"rows differ: {sum(a.values())} vs {sum(e.values())}; "
                             f"missing {missing}; unexpected {extra}")
