"""Text exports with damaged records: good rows load, bad ones are set aside with a reason."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.text import REPLACEMENT_CHAR
from marketlens.sources.schemas import HOME_SALES

RECORD, REASON = "_record", "reason"
FORMAT = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true", "lineSep": "\n", "mode": "PERMISSIVE",
          "columnNameOfCorruptRecord": RECORD}


def _clean(field: T.StructField) -> Column:
    """Text without bytes that aren't UTF-8, NULL if nothing is left; other types as they are."""
    if not isinstance(field.dataType, T.StringType):
        return F.col(field.name)
    return F.nullif(F.replace(field.name, F.lit(REPLACEMENT_CHAR), F.lit("")), F.lit("")).alias(field.name)


def _reason(schema: T.StructType) -> Column:
    """Why a record doesn't fit the schema: the first column whose text isn't of its type, else ``fields``.

    The record is split once more, into texts. If that fails too, it has too few or too many fields.
    """
    texts = ", ".join(f"`{f.name}` string" for f in schema.fields)
    again = F.from_csv(RECORD, f"{texts}, {RECORD}_text string",
                       FORMAT | {"header": "false", "columnNameOfCorruptRecord": f"{RECORD}_text"})
    misfits = [F.when(again[f.name].isNotNull() & again[f.name].try_cast(f.dataType).isNull(), F.lit(f.name))
               for f in schema.fields if not isinstance(f.dataType, T.StringType)]
    return F.when(F.col(RECORD).isNull(), F.lit(None).cast("string")).otherwise(
        F.when(again[f"{RECORD}_text"].isNotNull(), "fields").otherwise(F.coalesce(*misfits, F.lit("fields"))))


def load_export(spark: SparkSession, path: str, folder: str, schema: T.StructType = HOME_SALES, key: str = "sale_id") -> DataFrame:
    """Load comma-separated text with a header into a new ``folder``, and return every record with its reason.

    The export is read once. Good rows go to ``folder/rejected=false`` and bad
    records to ``folder/rejected=true``, with their text in ``_record``. A bad
    record keeps only ``key`` of its columns, if that can be read. Quoted text
    may hold commas, quotes and line breaks, so a file is read by one task:
    export large tables as several files.
    """
    read = spark.read.schema(T.StructType([*schema.fields, T.StructField(RECORD, T.StringType())])).options(**FORMAT).csv(path)
    bad = F.col(RECORD).isNotNull()
    judged = read.select(
        *[_clean(f) if f.name == key else F.when(~bad, _clean(f)).alias(f.name) for f in schema.fields],
        _reason(schema).alias(REASON), RECORD, bad.alias("rejected"))
    judged.write.partitionBy("rejected").parquet(folder)
    return _loaded(spark, folder, schema).select(*schema.fieldNames(), REASON)


def _loaded(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    also = [T.StructField(REASON, T.StringType()), T.StructField(RECORD, T.StringType()), T.StructField("rejected", T.BooleanType())]
    return spark.read.schema(T.StructType([*schema.fields, *also])).parquet(folder)


def good_rows(spark: SparkSession, folder: str, schema: T.StructType = HOME_SALES) -> DataFrame:
    """The rows of a loaded export that can be used."""
    return _loaded(spark, folder, schema).where("not rejected").select(*schema.fieldNames())


def rejected_records(spark: SparkSession, folder: str, schema: T.StructType = HOME_SALES) -> DataFrame:
    """The text of each damaged record, with its reason."""
    return _loaded(spark, folder, schema).where("rejected").select(F.col(RECORD).alias("record"), REASON)
