"""Word tokens of free text, for term-count retrieval."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of Unicode letters and digits.
TOKEN_PATTERN = r"[\p{L}\p{N}]+"


def tokens(text: Column) -> Column:
    """Lower-cased text (full Unicode case mapping) split into maximal runs of letters
    and digits; everything else separates. NULL text gives NULL."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)
