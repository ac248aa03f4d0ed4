"""Writers for stored tables and small exports."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Write a table as Parquet, replacing the previous version at ``path``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def export_csv(df: DataFrame, path: str) -> None:
    """Export a small report (coefficients, metrics) as one CSV file with a header.

    Only for outputs whose size is fixed by the model (p rows), never for
    tables that grow with the data.
    """
    df.coalesce(1).write.mode("overwrite").option("header", True).csv(path)
