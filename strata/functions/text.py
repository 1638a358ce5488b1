"""Text helpers for enrichment."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.casts import as_col


def first_token(c: Column | str) -> Column:
    """Text before the first U+0020 space: the whole value if there is none,
    ``''`` when the value starts with a space or is empty, NULL for NULL.
    Tabs and other white space are not separators."""
    return F.substring_index(as_col(c), " ", 1)
