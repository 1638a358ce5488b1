"""Differences between two versions of a table, row by row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INSERT, UPDATE, DELETE = "insert", "update", "delete"


def changed_rows(before: DataFrame, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The keys of rows that differ, with ``change``: insert (only ``after`` has
    the row), delete (only ``before``) or update (another column differs; NULL
    equals NULL). A column that one side lacks is NULL there. Keys must be unique
    and not NULL in each version."""
    others = [c for c in dict.fromkeys([*before.columns, *after.columns]) if c not in keys]

    def side(df: DataFrame, name: str) -> DataFrame:
        values = [F.col(f"`{c}`") if c in df.columns else F.lit(None).alias(c) for c in others]
        return df.select(*keys, F.lit(True).alias("here"), *values).alias(name)

    differs: Column = F.lit(False)
    for c in others:
        differs = differs | ~F.col(f"a.`{c}`").eqNullSafe(F.col(f"b.`{c}`"))
    same_key = F.lit(True)
    for k in keys:
        same_key = same_key & (F.col(f"a.`{k}`") == F.col(f"b.`{k}`"))
    change = (F.when(F.col("a.here").isNull(), F.lit(INSERT)).when(F.col("b.here").isNull(), F.lit(DELETE))
              .when(differs, F.lit(UPDATE)))
    return (side(before, "a").join(side(after, "b"), same_key, "full_outer")
            .select(*[F.coalesce(F.col(f"b.`{k}`"), F.col(f"a.`{k}`")).alias(k) for k in keys], change.alias("change"))
            .where("change is not null"))
