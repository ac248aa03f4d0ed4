"""Portable hashing for reproducible row assignment.

The split and the permutation shuffles must not depend on partitioning or
executor count, so rows are ordered by a hash of a seed and their key. The
first 8 hex digits of MD5 are used because every engine computes MD5 alike.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_hash32(seed: int | str, *keys: Column) -> Column:
    """Unsigned 32-bit hash: the first 8 hex digits of md5('<seed>:<key...>').

    Several keys are joined with ':'. For seed 100 and key '42' it is 4010987199.
    """
    parts = [F.lit(f"{seed}:")]
    for i, key in enumerate(keys):
        if i:
            parts.append(F.lit(":"))
        parts.append(key.cast("string"))
    return F.conv(F.substring(F.md5(F.concat(*parts)), 1, 8), 16, 10).cast("long")


def unit_interval(hash32: Column) -> Column:
    """Map a 32-bit hash to [0, 1)."""
    return hash32.cast("double") / F.lit(float(2 ** 32))
