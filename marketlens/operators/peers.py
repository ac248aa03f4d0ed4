"""The known markets most like each market, by scaled features."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Markets in one block. Blocks meet pairwise, so a task holds two of them at a time.
BLOCK_ROWS = 2048


def varying_scales(known: DataFrame, features: Sequence[str]) -> dict[str, float]:
    """Population standard deviation of each feature that isn't constant over the known markets."""
    row = known.agg(*[F.when(F.min(c) < F.max(c), F.stddev_pop(c)).alias(c) for c in features]).first()
    return {c: row[c] for c in features if row[c]}


def _blocks(markets: DataFrame, name: str, scales: dict[str, float], *also: str) -> DataFrame:
    count = F.lit(max(1, -(-markets.count() // BLOCK_ROWS)))
    point = F.array(*[F.col(c) / F.lit(s) for c, s in scales.items()]).cast("array<double>").alias("point")
    return markets.groupBy(F.pmod(F.xxhash64("geoid"), count).alias(f"{name}_block")).agg(
        F.collect_list(F.struct("geoid", *also, point)).alias(name))


def _points(rows: list, width: int) -> np.ndarray:
    return np.array([r["point"] for r in rows], dtype=float).reshape(len(rows), width)


def nearest_markets(markets: DataFrame, known: DataFrame, features: Sequence[str], label: str = "sales", n: int = 5) -> DataFrame:
    """The ``n`` nearest known markets of each market, itself excluded.

    Both tables have one complete row for each geoid. Each feature is divided
    by its deviation over the known markets; distances are Euclidean, and equal
    ones go by the peer's geoid. Each block of markets is compared with each
    block of known ones, and only the nearest of a block travel on.
    """
    scales = varying_scales(known, features)
    peers = _blocks(known, "peers", scales, label)
    blocks = _blocks(markets, "markets", scales)
    last = peers.agg(F.max("peers_block")).first()[0]
    if last is None:
        return markets.sparkSession.createDataFrame([], f"geoid string, rank int, peer string, distance double, peer_{label} double")
    pairs = blocks.withColumn("peers_block", F.explode(F.sequence(F.lit(0), F.lit(last)))).join(peers, "peers_block")

    def nearest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for mine, theirs in zip(batch["markets"], batch["peers"]):
                theirs = sorted(theirs, key=lambda r: r["geoid"].encode())
                points = _points(theirs, len(scales))
                found = []
                for market, point in zip(mine, _points(mine, len(scales))):
                    distance = np.sqrt(((points - point) ** 2).sum(axis=1))
                    # a stable sort keeps equal distances in the order of the peers
                    near = [i for i in np.argsort(distance, kind="stable")[:n + 1] if theirs[i]["geoid"] != market["geoid"]]
                    found += [(market["geoid"], theirs[i]["geoid"], distance[i], theirs[i][label]) for i in near[:n]]
                yield pd.DataFrame(found, columns=["geoid", "peer", "distance", f"peer_{label}"])

    close = pairs.select("markets", "peers").mapInPandas(nearest, f"geoid string, peer string, distance double, peer_{label} double")
    order = Window.partitionBy("geoid").orderBy("distance", "peer")
    return close.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n).select(
        "geoid", "rank", "peer", "distance", f"peer_{label}")
