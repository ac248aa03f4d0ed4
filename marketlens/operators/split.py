"""Reproducible train-test split by hashed market key.

Rows are ordered by ``h = md5('<seed>:<key>')[:8]`` and the key, so the split
is the same on any cluster layout and in any engine. The exact split takes the
``ceil(share * n)`` smallest rows as test rows without a global sort: rows are
counted per top-bits bucket of ``h`` (at most ``2**bucket_bits`` rows, so the
running count over buckets is a bounded, single-task window), and only the
ranking inside each bucket is distributed.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import seeded_hash32
from marketlens.params import DEFAULT_MODEL, ModelParams


def with_hash(df: DataFrame, key: str = "geoid", seed: int = DEFAULT_MODEL.seed) -> DataFrame:
    return df.withColumn("h", seeded_hash32(seed, F.col(key)))


def exact_split(df: DataFrame, key: str = "geoid", params: ModelParams = DEFAULT_MODEL,
                bucket_bits: int = 12) -> DataFrame:
    """Add ``h`` and ``split``: the ceil(share * n) smallest (h, key) rows are 'test'."""
    hashed = with_hash(df, key, params.seed).withColumn("_b", F.shiftright("h", 32 - bucket_bits))
    counts = hashed.groupBy("_b").agg(F.count(F.lit(1)).alias("_cnt"))
    everything = Window.partitionBy()
    upto = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    share = F.lit(Decimal(str(params.test_share))).cast("decimal(10,6)")
    offsets = counts.select(
        "_b",
        F.coalesce(F.sum("_cnt").over(upto), F.lit(0)).alias("_before"),
        F.ceil(share * F.sum("_cnt").over(everything)).cast("long").alias("_k"))
    ranked = (hashed.join(F.broadcast(offsets), "_b", "inner")
              .withColumn("_rank", F.col("_before")
                          + F.row_number().over(Window.partitionBy("_b").orderBy("h", key))))
    return (ranked.withColumn("split", F.when(F.col("_rank") <= F.col("_k"), "test")
                              .otherwise("train"))
            .drop("_b", "_before", "_k", "_rank"))


def threshold_split(df: DataFrame, key: str = "geoid", params: ModelParams = DEFAULT_MODEL) -> DataFrame:
    """Add ``h`` and ``split`` by hash alone: 'test' when h < share * 2^32 (no shuffle)."""
    cut = params.test_share * float(2 ** 32)
    hashed = with_hash(df, key, params.seed)
    return hashed.withColumn("split", F.when(F.col("h") < F.lit(cut), "test").otherwise("train"))
