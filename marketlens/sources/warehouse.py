"""The market tables as named tables of the warehouse, laid out for the jobs that read them.

Each table is partitioned by its state, so a run for some states reads only
their files. Households are also bucketed by town and state, in which they are
joined to markets. Partition values are marked texts, since a folder name alone
can't tell an empty state from a missing one.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.sources.tables import Tables

#: Table -> the column with its state.
STATE_COLUMNS = {"places": "state", "parcels": "stateorprovince", "permits": "state", "price_reports": None,
                 "demographics": "state", "households": "state"}
PARTITION, TOWN = "state_partition", "town_key"


def _marked(state: str | None) -> str:
    return "none" if state is None else f"={state}"


def store_tables(t: Tables, folder: str, database: str = "default", buckets: int = 64) -> None:
    """Store the tables under their names, in the place of any previous version.

    Files go to a new folder below ``folder``; those of earlier versions stay
    for readers that still use them, until their owner removes them.
    """
    version = f"{folder.rstrip('/')}/{uuid.uuid4().hex[:12]}"
    for name, column in STATE_COLUMNS.items():
        state = F.concat(F.lit("="), F.col(column)) if column else F.lit(None).cast("string")
        rows = t.table(name).withColumn(PARTITION, F.coalesce(state, F.lit(_marked(None))))
        if name == "households":
            rows = rows.withColumn(TOWN, F.lower("city"))
        # all rows of a state and bucket come from one task, so there are no more files than that
        spread = F.pmod(F.xxhash64(*rows.columns[:1]), F.lit(8)) if name != "households" else F.pmod(F.hash(TOWN, "state"), F.lit(buckets))
        writer = rows.repartition(PARTITION, spread).write.partitionBy(PARTITION).option("path", f"{version}/{name}").mode("overwrite")
        if name == "households":
            writer = writer.bucketBy(buckets, TOWN, "state").sortBy(TOWN)
        writer.format("parquet").saveAsTable(f"{database}.{name}")


class WarehouseTables(Tables):
    """Input tables of which the stored ones come from the warehouse, if wanted only for some states."""

    def __init__(self, spark: SparkSession, data_dir: str, database: str = "default", states: Sequence[str] | None = None):
        super().__init__(spark, data_dir)
        self._database, self._states = database, states

    def table(self, name: str) -> DataFrame:
        if name not in STATE_COLUMNS:
            return super().table(name)
        if name not in self._frames:
            rows = self.spark.table(f"{self._database}.{name}")
            if self._states is not None and STATE_COLUMNS[name]:
                rows = rows.where(F.col(PARTITION).isin([_marked(s) for s in self._states]))
            self._frames[name] = rows.drop(PARTITION)
        return self._frames[name]


def state_counts(t: WarehouseTables, name: str) -> DataFrame:
    """(table_name, state, rows) of a stored table."""
    column = STATE_COLUMNS[name]
    state: Column = F.col(column) if column else F.lit(None).cast("string")
    return t.table(name).groupBy(state.alias("state")).agg(F.count("*").alias("rows")).select(F.lit(name).alias("table_name"), "state", "rows")
