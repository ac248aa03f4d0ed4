"""Guarded arithmetic used by the feature blocks.

The feature definitions give 0, not NULL or infinity, for a zero denominator,
and NULL for a missing input. ``CASE`` evaluates only the branch it takes, so
the division never runs on a zero under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _d(col: Column) -> Column:
    return col.cast("double")


def guarded_ratio(numerator: Column, denominator: Column) -> Column:
    """n / d; 0 when d is 0; NULL when either is NULL."""
    return F.when(denominator == 0, F.lit(0.0)).otherwise(_d(numerator) / _d(denominator))


def guarded_growth(before: Column, after: Column) -> Column:
    """(after - before) / before; 0 when before is 0; NULL when either is NULL."""
    return F.when(before == 0, F.lit(0.0)).otherwise((_d(after) - _d(before)) / _d(before))


def guarded_complement(numerator: Column, denominator: Column) -> Column:
    """1 - n / d; 0 (not 1) when d is 0; NULL when either is NULL."""
    return F.when(denominator == 0, F.lit(0.0)).otherwise(
        F.lit(1.0) - _d(numerator) / _d(denominator))


def round_to_long(col: Column) -> Column:
    """Round half away from zero to a whole number, as a long; NULL stays NULL."""
    return F.round(col, 0).cast("long")


def safe_div(numerator: Column, denominator: Column) -> Column:
    """n / d, NULL when d is 0 or NULL."""
    return F.try_divide(_d(numerator), _d(denominator))


def all_present(*cols: str) -> Column:
    """True when none of ``cols`` is NULL.

    Written as separate ``IS NOT NULL`` conjuncts rather than ``dropna``'s
    single many-column predicate: the optimizer tracks each conjunct on its
    own, which keeps constraint inference linear in the number of columns.
    """
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond
