"""Household marketing profiles per market.

The household file is reduced to market grain in long form: text attributes
become ``(geoid, attribute, level)`` counts and numbers become per-market
means. The households-by-levels one-hot matrix is never built; only the
market-grain share table is pivoted wide, over a fitted, size-checked
vocabulary that is stored with the model so scoring uses the same columns.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import all_present, round_to_long

# Output attribute name -> source column, in extract order.
EXTRACT_ATTRIBUTES = (
    ("dwellingtype", "dwellingtype"),
    ("householdrank", "householdrank"),
    ("numadults", "numberofadults"),
    ("generationsinhousehold", "generationsinhousehold"),
    ("youngadultinhousehold", "youngadultinhousehold"),
    ("senioradultinhousehold", "senioradultinhousehold"),
    ("maritalstatus", "maritalstatus"),
    ("singleparent", "singleparent"),
    ("childrenpresent", "childrenpresent"),
    ("collegegraduate", "collegegraduate"),
    ("christianfamilies", "christianfamilies"),
    ("businessowner", "businessowner"),
    ("soho", "soho"),
    ("petowner", "petowner"),
    ("boatowner", "boatowner"),
    ("rvowner", "rvowner"),
    ("networth", "networth"),
    ("networthrange", "networthrange"),
    ("millionaire", "millionaire"),
    ("unsecuredcreditcapacity", "unsecuredcreditcapacity"),
    ("unsecuredcreditcapacityrange", "unsecuredcreditcapacityrange"),
    ("discincome", "discretionaryincome"),
    ("discretionaryincomerange", "discretionaryincomerange"),
    ("donorcapacity", "donorcapacity"),
    ("donorcapacityrange", "donorcapacityrange"),
    ("investmentpropertiesowned", "investmentpropertiesowned"),
    ("estcreditrating", "estimatedareacreditrating"),
    ("homevalue", "homevalue"),
    ("homevaluerange", "homevaluerange"),
    ("medhomevalue", "medianhomevalue"),
    ("medianhomevaluerange", "medianhomevaluerange"),
    ("recenthomebuyer", "recenthomebuyer"),
    ("newhomeownerflag", "newhomeownerflag"),
    ("homeassessedvalue", "homeassessedvalue"),
    ("donorcharitable", "donorcharitable"),
    ("valuehunter", "valuehunter"),
    ("homeimprovementdiy", "homeimprovementdiy"),
    ("apparelmensbigtall", "apparelmensbigtall"),
    ("grandchildren", "grandchildren"),
    ("educationonline", "educationonline"),
    ("photography", "photography"),
    ("collectoravid", "collectoravid"),
)
ATTRIBUTES = tuple(name for name, _ in EXTRACT_ATTRIBUTES)

# Defaults for missing values: the source leaves "no" and "unknown" blank.
TEXT_DEFAULTS = {
    "dwellingtype": "Other",
    "maritalstatus": "OTHER",
    "estcreditrating": "UNKNOWN",
    "homeassessedvalue": "UNKNOWN",
    **{flag: "FALSE" for flag in (
        "youngadultinhousehold", "senioradultinhousehold", "singleparent", "collegegraduate",
        "christianfamilies", "newhomeownerflag", "donorcharitable", "valuehunter",
        "homeimprovementdiy", "apparelmensbigtall", "grandchildren", "educationonline",
        "photography", "collectoravid")},
    **{flag: "NO" for flag in (
        "childrenpresent", "soho", "petowner", "boatowner", "rvowner", "millionaire",
        "recenthomebuyer", "businessowner")},
}
COUNT_DEFAULTS = {"investmentpropertiesowned": 0}
# Money and adult counts arrive with cents or halves and are stored as whole numbers.
ROUNDED = ("numadults", "networth", "unsecuredcreditcapacity", "discincome", "donorcapacity",
           "homevalue", "medhomevalue")
# Known typos repaired in text flags: (attribute, typed value, repaired value).
TYPO_FIXES = (("christianfamilies", "TRURE", "TRUE"),)

NUMERIC_ATTRIBUTES = ROUNDED + ("householdrank", "generationsinhousehold", "investmentpropertiesowned")
TEXT_ATTRIBUTES = tuple(a for a in ATTRIBUTES if a not in NUMERIC_ATTRIBUTES)

EXTRACT_COLUMNS = ("geoid", "city", "county", "state", "household_id", *ATTRIBUTES)


def _attribute(name: str, source: str) -> F.Column:
    col = F.col(source)
    for attr, typed, fixed in TYPO_FIXES:
        if attr == name:
            col = F.when(col == typed, F.lit(fixed)).otherwise(col)
    if name in TEXT_DEFAULTS:
        col = F.coalesce(col, F.lit(TEXT_DEFAULTS[name]))
    elif name in COUNT_DEFAULTS:
        col = F.coalesce(col, F.lit(COUNT_DEFAULTS[name]).cast("long"))
    elif name in ROUNDED:
        col = round_to_long(col)
    return col.alias(name)


def household_extract(geo: DataFrame, households: DataFrame, allow_list: DataFrame) -> DataFrame:
    """Household attributes of allow-listed markets, with defaults and whole numbers.

    Households join allow-listed markets on (lower-cased city, exact state) with
    the household side streaming, so adaptive skew handling can split the hot
    market. Markets without matched households get one row of NULLs, added by
    an anti-join on the distinct matched keys instead of an outer join that
    would gather the hot market into one task.
    """
    allowed = geo.join(allow_list.select("geoid").distinct(), "geoid", "left_semi")
    markets = allowed.select("geoid", "city", "county", "state",
                             F.lower("city").alias("_mcity"), F.col("state").alias("_mstate"))
    # a stored key keeps the layout of a bucketed table
    town = F.col("town_key") if "town_key" in households.columns else F.lower("city")
    hh = households.select("household_id", town.alias("_hcity"),
                           F.col("state").alias("_hstate"),
                           *[_attribute(name, src) for name, src in EXTRACT_ATTRIBUTES])
    matched = (hh.join(markets, (hh._hcity == markets._mcity) & (hh._hstate == markets._mstate),
                       "inner")
               .select(*EXTRACT_COLUMNS))
    with_households = matched.select("geoid").distinct()
    empty = [F.lit(None).cast(matched.schema[c].dataType).alias(c) for c in EXTRACT_COLUMNS[4:]]
    unmatched = geo.join(with_households, "geoid", "left_anti").select(
        "geoid", "city", "county", "state", *empty)
    return matched.unionByName(unmatched)


def complete_households(extract: DataFrame) -> DataFrame:
    """Extract rows with no NULL in any attribute."""
    return extract.where(all_present(*ATTRIBUTES))


def market_level_stats(complete: DataFrame) -> DataFrame:
    """(geoid, attribute, level, n, mean) from one aggregation over complete households.

    Text attributes give one row per seen level with its household count
    ``n``; numeric attributes give one row with a NULL level, the household
    count and the attribute's mean. Partial aggregation shrinks each task's
    households to market grain before the shuffle, and every later step
    (vocabulary, totals, shares, means) reads this small table instead of
    scanning the households again.
    """
    text = [F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("level"),
                     F.lit(None).cast("double").alias("value")) for a in TEXT_ATTRIBUTES]
    numbers = [F.struct(F.lit(a).alias("attribute"), F.lit(None).cast("string").alias("level"),
                        F.col(a).cast("double").alias("value")) for a in NUMERIC_ATTRIBUTES]
    long = complete.select("geoid", F.inline(F.array(*text, *numbers)))
    return long.groupBy("geoid", "attribute", "level").agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"))


def level_counts(stats: DataFrame) -> DataFrame:
    """(geoid, attribute, level, n): complete households per market at each text level."""
    return (stats.where(F.col("attribute").isin(*TEXT_ATTRIBUTES))
            .select("geoid", "attribute", "level", "n"))


def market_totals(stats: DataFrame) -> DataFrame:
    """(geoid, _total): complete households per market."""
    return (stats.where(F.col("attribute") == NUMERIC_ATTRIBUTES[0])
            .select("geoid", F.col("n").alias("_total")))


def category_vocabulary(counts: DataFrame) -> DataFrame:
    """Every (attribute, level) seen in complete households, with how many carry it."""
    return counts.groupBy("attribute", "level").agg(F.sum("n").cast("long").alias("n_households"))


def market_category_shares(stats: DataFrame) -> DataFrame:
    """Share of each market's complete households at every vocabulary level (0 if unseen).

    The grid of markets and levels is an equi-join of each market's attributes
    with the vocabulary on ``attribute``; the vocabulary is small and is
    broadcast when its measured size allows.
    """
    counts = level_counts(stats)
    vocab = category_vocabulary(counts).select("attribute", "level")
    attrs = F.array(*[F.lit(a) for a in TEXT_ATTRIBUTES])
    grid = (market_totals(stats).select("geoid", "_total", F.explode(attrs).alias("attribute"))
            .join(vocab, "attribute", "inner"))
    joined = grid.join(counts, ["geoid", "attribute", "level"], "left")
    return joined.select("geoid", "attribute", "level",
                         (F.coalesce(F.col("n"), F.lit(0)) / F.col("_total")).alias("share"))


def market_attribute_means(stats: DataFrame) -> DataFrame:
    """Mean of each numeric attribute per market, in long form."""
    return (stats.where(F.col("attribute").isin(*NUMERIC_ATTRIBUTES))
            .select("geoid", "attribute", "mean"))


_SLUG = re.compile(r"[^0-9a-z]+")


def share_column_names(vocabulary: list[tuple[str, str]]) -> dict[tuple[str, str], str]:
    """Safe, unique column names ``<attribute>__<level slug>`` for vocabulary pairs.

    Levels keep commas, dollar signs, blanks and case differences, which clash
    or break feature assemblers; the (attribute, level) pair stays the key.
    """
    names: dict[tuple[str, str], str] = {}
    used: set[str] = set()
    for attribute, level in sorted(vocabulary, key=lambda p: (p[0], p[1] is None, p[1] or "")):
        slug = _SLUG.sub("_", (level or "null").lower()).strip("_") or "blank"
        name, i = f"{attribute}__{slug}", 2
        while name in used:
            name, i = f"{attribute}__{slug}_{i}", i + 1
        used.add(name)
        names[(attribute, level)] = name
    return names


def collect_vocabulary(vocabulary: DataFrame) -> list[tuple[str, str]]:
    """Bring the fitted vocabulary, of which the wide table has a column for each level, to the driver."""
    return [(r.attribute, r.level) for r in vocabulary.select("attribute", "level").collect()]


def wide_profiles(means: DataFrame, shares: DataFrame,
                  names: dict[tuple[str, str], str]) -> DataFrame:
    """Market-grain wide table: one mean column per number, one share column per level."""
    columns = shares.sparkSession.createDataFrame([(a, lv, n) for (a, lv), n in names.items()], "attribute string, level string, _name string")
    keyed = shares.join(columns, ["attribute", "level"])
    share_wide = keyed.groupBy("geoid").pivot("_name", sorted(names.values())).agg(F.first("share"))
    mean_wide = means.groupBy("geoid").pivot("attribute", list(NUMERIC_ATTRIBUTES)).agg(F.first("mean"))
    return mean_wide.join(share_wide, "geoid", "left").fillna(0.0, list(names.values()))


def profiles_by_vocabulary(stats: DataFrame, names: dict[tuple[str, str], str]) -> DataFrame:
    """Wide profiles of any markets with the columns of a vocabulary fitted on others.

    A level that the vocabulary lacks has no column, but its households count in the market's total.
    """
    shares = level_counts(stats).join(market_totals(stats), "geoid").select(
        "geoid", "attribute", "level", (F.col("n") / F.col("_total")).alias("share"))
    return wide_profiles(market_attribute_means(stats), shares, names)


def enriched_table(training: DataFrame, profiles: DataFrame) -> DataFrame:
    """Training rows joined to their market's household profile (markets without one drop)."""
    return training.join(profiles, "geoid", "inner")
