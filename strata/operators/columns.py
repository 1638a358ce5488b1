"""Column operators: pick, rename, drop, and blank for listed keys."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Keep exactly ``columns``, in that order."""
    return df.select(*columns)


def rename_columns(df: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    """Rename columns; a name that does not exist is ignored."""
    present = {old: new for old, new in renames.items() if old in df.columns}
    return df.withColumnsRenamed(present) if present else df


def drop_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Remove columns; unknown names are ignored."""
    return df.drop(*columns)


def blank_where_listed(df: DataFrame, key: Column, listed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """NULL in the named columns of rows whose ``key`` is in the one column of
    ``listed`` (without repeats). Nothing else changes; absent names are ignored."""
    asked = listed.select(F.col(listed.columns[0]).alias("_listed"))
    joined = df.withColumn("_key", key).join(asked, F.col("_key") == F.col("_listed"), "left")
    return joined.withColumns({c: F.when(F.col("_listed").isNull(), F.col(c)) for c in columns if c in df.columns}).select(df.columns)
