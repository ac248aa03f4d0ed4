"""Queries kept in SQL files, which analysts can edit without touching code."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession


def lower_case_columns(df: DataFrame) -> DataFrame:
    """Name every column in lower case."""
    return df.toDF(*(c.lower() for c in df.columns))


def run_sql_file(spark: SparkSession, path: str | Path, **tables: DataFrame) -> DataFrame:
    """Run the query in a file. It names each of ``tables`` in braces, as in ``FROM {sales}``.

    The result's columns are in lower case, however the file spells them.
    """
    return lower_case_columns(spark.sql(Path(path).read_text(encoding="utf-8"), **tables))
