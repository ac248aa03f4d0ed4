"""Readers for the input tables.

`Tables` hands out one lazily built DataFrame per input, read with its
explicit schema, so every job of one run shares the same relations and Spark
can reuse their exchanges. Parquet is the default; CSV exports (the sales file,
the alias lookup, the presence list) go through `read_csv`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.text import REPLACEMENT_CHAR
from marketlens.sources.schemas import TABLE_SCHEMAS



def _by_name(path: str, columns: list[str], schema: T.StructType) -> list[T.StructField]:
    """The field of the schema for each column of a file; columns that aren't in it are text."""
    fields = {f.name.lower(): f for f in schema.fields}
    missing = fields.keys() - {c.strip().lower() for c in columns}
    if missing:
        raise ValueError(f"{path} has no column {', '.join(sorted(missing))}")
    return [fields.get(c.strip().lower(), T.StructField(c, T.StringType())) for c in columns]


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Scan a Parquet table with a fixed schema (filters and columns push down).

    Columns are found by name, in any order and letter case; a missing one is an error.
    """
    _by_name(path, spark.read.parquet(path).columns, schema)
    return spark.read.schema(schema).parquet(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType,
             null_tokens: tuple[str, ...] = ("",), drop_undecodable: bool = True,
             timestamp_format: str | None = None) -> DataFrame:
    """Scan a CSV export with a header and a fixed schema.

    Columns are found by their header, in any order and letter case; a missing
    one is an error, and others are left out.

    Bytes that do not decode as UTF-8 arrive as U+FFFD; with
    ``drop_undecodable`` they are removed from every text column, as a lenient
    reader would drop them. ``null_tokens`` lists texts read as missing.
    """
    header = spark.read.option("header", True).csv(path).columns
    reader = spark.read.option("header", True).option("mode", "FAILFAST").option("enforceSchema", True).schema(
        T.StructType(_by_name(path, header, schema)))
    if timestamp_format:
        reader = reader.option("timestampNTZFormat", timestamp_format)
    df = reader.csv(path)
    cols = []
    for fld in schema.fields:
        col = F.col(fld.name)
        if isinstance(fld.dataType, T.StringType):
            if drop_undecodable:
                col = F.replace(col, F.lit(REPLACEMENT_CHAR), F.lit(""))
            if null_tokens:
                col = F.when(col.isin(*null_tokens), F.lit(None).cast("string")).otherwise(col)
        cols.append(col.alias(fld.name))
    return df.select(*cols)


class Tables:
    """Lazy access to the input tables stored as ``<data_dir>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, data_dir: str,
                 schemas: dict[str, T.StructType] | None = None):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")
        self.schemas = schemas or TABLE_SCHEMAS
        self._frames: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if name not in self.schemas:
                raise KeyError(f"unknown input table {name!r}")
            self._frames[name] = read_parquet(self.spark, self.path(name), self.schemas[name])
        return self._frames[name]

    def replaced(self, **frames: DataFrame) -> Tables:
        """The same tables, with others in place of some."""
        other = Tables(self.spark, self.data_dir, self.schemas)
        other._frames = self._frames | frames
        return other

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        try:
            return self.table(name)
        except KeyError as exc:
            raise AttributeError(name) from exc
