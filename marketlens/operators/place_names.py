"""Finds the market that a misspelt town probably means.

Two names that are at most one edit apart have a form in common if each stands
for itself and for all that is left of it without one of its characters. These
forms are join keys, so no spelling is compared with every market; an exact
edit distance then tells true matches from chance ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def shortened_forms(name: Column) -> Column:
    """The name, and each form of it with one character left out."""
    without = F.transform(F.sequence(F.lit(0), F.length(name) - 1),
                          lambda i: F.concat(F.substring(name, F.lit(1), i), F.substring(name, i + 2, F.length(name))))
    return F.array_distinct(F.concat(F.array(name), F.when(F.length(name) > 0, without).otherwise(F.array().cast("array<string>"))))


def lost_spellings(spellings: DataFrame, geo: DataFrame, source: str, ignore_case: bool) -> DataFrame:
    """(source, city, state, rows) of the spellings in (city, state) that are no market's."""
    counted = spellings.where("city IS NOT NULL AND state IS NOT NULL").groupBy("city", "state").agg(F.count("*").alias("rows"))
    form = F.lower if ignore_case else F.col
    known = geo.select(form("city").alias("_form"), F.col("state").alias("_in")).distinct()
    lost = counted.join(known, (form("city") == F.col("_form")) & (F.col("state") == F.col("_in")), "left_anti")
    return lost.select(F.lit(source).alias("source"), "city", "state", "rows")


def closest_markets(lost: DataFrame, geo: DataFrame) -> DataFrame:
    """Each lost spelling with the markets of its state that are the fewest edits away, at most one.

    Letter case doesn't count, in the state neither. Markets that are equally
    close are all returned; a spelling without any is left out.
    """
    markets = geo.select("geoid", F.col("city").alias("market"), F.lower("city").alias("_name"), F.lower("state").alias("_in"))
    # text that is longer than any market's name by two can't be meant as one
    longest = markets.agg(F.max(F.length("_name"))).first()[0] or 0
    lost = lost.where(F.length(F.lower("city")) <= longest + 1)
    keys = lost.select("*", F.lower("state").alias("_in"), F.explode(shortened_forms(F.lower("city"))).alias("_key"))
    index = markets.select("*", F.explode(shortened_forms(F.col("_name"))).alias("_key"))
    edits = F.levenshtein(F.lower("city"), F.col("_name"))
    found = keys.join(index, ["_in", "_key"]).select("source", "city", "state", "rows", "geoid", "market", edits.alias("edits")).where("edits <= 1").distinct()
    least = F.min("edits").over(Window.partitionBy("source", "city", "state"))
    return found.withColumn("_least", least).where("edits = _least").drop("_least")
