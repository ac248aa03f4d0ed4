"""Tables that one run publishes and later runs load.

Every publication is written to a folder of its own and takes effect with the
row that is added to ``publications`` at its end. So readers see all tables of
one complete publication, also while the next is being written or after a run
that broke off. Earlier publications stay until their owner removes them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class Publication:
    """A set of tables in the making below ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        self.version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"

    def add(self, name: str, df: DataFrame) -> DataFrame:
        """Store a table and read it back."""
        path = f"{self.folder}/{self.version}/{name}"
        df.write.parquet(path)
        return self.spark.read.parquet(path)

    def finish(self) -> None:
        """Let the tables take the place of the previous version."""
        self.spark.range(1).select(F.lit(self.version).alias("version")).write.mode("append").parquet(
            f"{self.folder}/publications")


def load_published(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table as the last complete publication has it."""
    folder = folder.rstrip("/")
    version = spark.read.parquet(f"{folder}/publications").agg(F.max("version")).first()[0]
    return spark.read.parquet(f"{folder}/{version}/{name}")
