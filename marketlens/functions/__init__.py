"""Column expressions shared by the operators."""

from marketlens.functions.hashing import seeded_hash32, unit_interval
from marketlens.functions.numeric import (
    all_present,
    guarded_complement,
    guarded_growth,
    guarded_ratio,
    round_to_long,
    safe_div,
)
from marketlens.functions.text import clean_town, non_empty, remove_literal, strip_unicode_space

__all__ = [
    "all_present",
    "clean_town", "guarded_complement", "guarded_growth", "guarded_ratio", "non_empty",
    "remove_literal", "round_to_long", "safe_div", "seeded_hash32", "strip_unicode_space",
    "unit_interval",
]
