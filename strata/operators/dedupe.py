"""Duplicate removal.

``latest_per_key`` is an aggregation, not a window: ``max`` over a struct whose
first field is the stamp picks the latest row, and the remaining fields break
ties. Spark combines it map-side, so a key holding a large share of all rows is
reduced in every task before the shuffle instead of being sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY_COL = "_key"
STAMP_COL = "_stamp"


def distinct_rows(df: DataFrame) -> DataFrame:
    """One row per distinct row over all columns (NULL equals NULL)."""
    return df.distinct()


def latest_per_key(df: DataFrame, key: Column, stamp: Column,
                   tie_columns: Sequence[str] | None = None,
                   key_name: str | None = None) -> DataFrame:
    """Keep one row per non-NULL ``key``: the latest ``stamp``.

    NULL stamps count as oldest. Ties are broken by ``tie_columns`` (default:
    every column in table order), descending, NULLs last. Exact repeats count
    once. Output: the input columns, with column ``key_name`` (when given)
    replaced by the key value.
    """
    columns = list(df.columns)
    ties = list(tie_columns) if tie_columns is not None else columns
    rest = [c for c in columns if c not in ties]
    # Struct order: stamp, tie columns, then any remaining columns. NULL is the
    # smallest value of each field, so max() puts NULL stamps and NULL ties last.
    best = F.max(F.struct(stamp.alias(STAMP_COL), *[F.col(c) for c in ties + rest]))
    picked = (df.select(key.alias(KEY_COL), *columns)
              .where(F.col(KEY_COL).isNotNull())
              .groupBy(KEY_COL).agg(best.alias("_best")))
    out = [F.col(KEY_COL).alias(c) if c == key_name else F.col(f"_best.{c}").alias(c)
           for c in columns]
    return picked.select(*out)
