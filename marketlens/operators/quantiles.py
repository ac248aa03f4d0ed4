"""Exact per-group medians that stay distributed when one group is huge.

``F.median`` gathers the distinct values of a group in one task, so a market
holding a third of all parcels would put them all in one buffer. Instead:

1. One aggregation gives, per group and column, the count of values and a thin
   band around the middle, from a mergeable sketch whose rank error is a
   quarter of the band's half width. Partial sketches combine before the shuffle.
2. A second aggregation counts the rows at each distinct value of the band, and
   all values below it as one. Equal values collapse before the shuffle too.
3. Running sums over these counts find the two middle ranks, between which the
   median is interpolated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.session import materialize

DEFAULT_ACCURACY = 20000


def banded_medians(df: DataFrame, keys: Sequence[str], cols: Sequence[str],
                   accuracy: int = DEFAULT_ACCURACY, also: Sequence[Column] = ()) -> DataFrame:
    """Exact medians of ``cols`` per ``keys`` without gathering a whole group.

    Returns one row per group present in ``df``, with the aggregates in
    ``also`` and one double per column (NULL when the group has no non-NULL
    value of it).
    """
    keys, cols = list(keys), list(cols)
    half_band = 4.0 / accuracy
    edges = F.array(F.lit(max(0.0, 0.5 - half_band)), F.lit(min(1.0, 0.5 + half_band)))
    groups = materialize(df.groupBy(*keys).agg(*also, *[
        agg for c in cols for agg in (
            F.count(c).alias(f"_count_{c}"),
            F.percentile_approx(F.col(c).cast("double"), edges, accuracy).alias(f"_band_{c}"))]))
    bands = [name for c in cols for name in (f"_count_{c}", f"_band_{c}")]

    def entry(c: str) -> Column:
        value, band = F.col(c).cast("double"), F.col(f"_band_{c}")
        return F.struct(F.lit(c).alias("measure"), F.col(f"_count_{c}").alias("size"),
                        F.when(value < band[0], F.lit(float("-inf"))).when(value <= band[1], value).alias("v"))

    counted = (df.select(*keys, *cols).join(groups.select(*keys, *bands), keys)
               .select(*keys, F.inline(F.array(*[entry(c) for c in cols])))
               .where(F.col("v").isNotNull())
               .groupBy(*keys, "measure", "size", "v").agg(F.count("*").alias("n")))
    upto = F.sum("n").over(Window.partitionBy(*keys, "measure").orderBy("v"))

    def at_rank(rank: Column) -> Column:
        return F.max(F.when((F.col("upto") >= rank) & (F.col("upto") - F.col("n") < rank), F.col("v")))

    middle = counted.withColumn("upto", upto).groupBy(*keys, "measure").agg(
        at_rank(F.floor((F.col("size") + 1) / 2)).alias("lo"), at_rank(F.floor(F.col("size") / 2) + 1).alias("hi"))
    median = F.when((F.col("lo") > float("-inf")) & F.col("hi").isNotNull(), 0.5 * F.col("lo") + 0.5 * F.col("hi"))
    checked = F.coalesce(median, F.raise_error(F.lit("a median lies outside its band")).cast("double"))
    medians = middle.groupBy(*keys).pivot("measure", cols).agg(F.first(checked))
    if len(cols) == 1:
        medians = medians.select(*keys, cols[0])
    return groups.drop(*bands).join(medians, keys, "left")
