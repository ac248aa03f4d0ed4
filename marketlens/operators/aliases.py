"""Town-to-market alias lookup.

Small towns roll into a nearby market. The raw lookup repeats keys, and a few
towns are listed under two markets; the cleaned lookup keeps one alias per
town and leaves conflicting towns under their own name. Matching is exact
(case and blanks count) and one hop only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import non_empty

KEY = ("city", "state")


def _named_aliases(nearby_areas: DataFrame) -> DataFrame:
    return nearby_areas.where(non_empty(F.col("city_alt"))).select("city", "state", "city_alt")


def _alias_groups(nearby_areas: DataFrame) -> DataFrame:
    return _named_aliases(nearby_areas).groupBy(*KEY).agg(
        F.count_distinct("city_alt").alias("n_aliases"),
        F.min("city_alt").alias("first_alias"),
        F.max("city_alt").alias("last_alias"),
    )


def alias_lookup(nearby_areas: DataFrame) -> DataFrame:
    """One row per town with exactly one distinct non-empty alias."""
    return (_alias_groups(nearby_areas)
            .where(F.col("n_aliases") == 1)
            .select("city", "state", F.col("first_alias").alias("city_alt")))


def alias_conflicts(nearby_areas: DataFrame) -> DataFrame:
    """Towns listed under two or more different markets."""
    return (_alias_groups(nearby_areas)
            .where(F.col("n_aliases") >= 2)
            .select("city", "state", "n_aliases", "first_alias", "last_alias"))


def alias_chains(nearby_areas: DataFrame) -> DataFrame:
    """Aliases whose target town is itself aliased (not followed by the one-hop rule)."""
    lookup = alias_lookup(nearby_areas)
    nxt = lookup.select(F.col("city").alias("_to"), F.col("state").alias("_st"),
                        F.col("city_alt").alias("next_alias"))
    return (lookup.join(nxt, (lookup.city_alt == nxt._to) & (lookup.state == nxt._st), "inner")
            .select("city", "state", "city_alt", "next_alias"))
