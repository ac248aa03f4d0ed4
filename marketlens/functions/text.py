"""Text expressions: Unicode-aware trimming and literal replacement."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property: tab, line feed, vertical
# tab, form feed, carriage return, space, next line, no-break space, ogham
# space mark, en quad through hair space, line and paragraph separators,
# narrow no-break space, medium mathematical space and ideographic space.
UNICODE_WHITE_SPACE = (
    "\\t\\n\\x0B\\f\\r \\x85\\xA0\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}"
)

_EDGE_SPACE = f"^[{UNICODE_WHITE_SPACE}]+|[{UNICODE_WHITE_SPACE}]+$"

REPLACEMENT_CHAR = "\ufffd"


def strip_unicode_space(col: Column) -> Column:
    """Remove every kind of white space from both ends (``trim`` only drops blanks)."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def remove_literal(col: Column, literal: str) -> Column:
    """Remove every occurrence of ``literal`` (case-sensitive); NULL stays NULL."""
    return F.replace(col, F.lit(literal), F.lit(""))


def clean_town(col: Column) -> Column:
    """Town name as typed, without replacement characters or edge white space."""
    return strip_unicode_space(remove_literal(col, REPLACEMENT_CHAR))


def non_empty(col: Column) -> Column:
    """True when the text is neither NULL nor empty."""
    return col.isNotNull() & (col != F.lit(""))
