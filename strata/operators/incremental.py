"""High-water marks and incremental selection of changed rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.casts import STAMP_FORMAT, read_stamp
from strata.functions.stamps import SENTINEL_TS, to_datetime, ts_literal


def incremental_filter(df: DataFrame, stamp: Column, mark) -> DataFrame:
    """Rows whose ``stamp`` is strictly after ``mark``; NULL stamps are dropped.

    ``mark`` is a literal, so a plain column comparison reaches the Parquet
    scan as a pushed filter.
    """
    return df.where(stamp > ts_literal(mark))


def changed_since(df: DataFrame, stamp_text: str, mark) -> DataFrame:
    """Rows whose text stamp (yyyy-MM-dd HH:mm:ss), read as time, is after ``mark``.

    Readable stamps have one fixed width, so their text order is their time
    order: the text comparison is added as a pushed-down pre-filter that lets
    the scan skip row groups, and the time comparison decides.
    """
    mark_dt = to_datetime(mark)
    text_mark = mark_dt.strftime("%Y-%m-%d %H:%M:%S")
    return (df.where(F.col(stamp_text) > F.lit(text_mark))
            .where(read_stamp(stamp_text) > ts_literal(mark_dt)))


def high_water_mark(df: DataFrame | None, stamp: Column | None = None, spark=None) -> DataFrame:
    """One row: ``last_load`` = latest readable stamp (sentinel when none) and
    ``rows_seen``. ``df=None`` stands for an absent table (give ``spark``)."""
    sentinel = ts_literal(SENTINEL_TS)
    if df is None:
        return spark.range(1).select(sentinel.alias("last_load"), F.lit(0).cast("bigint").alias("rows_seen"))
    return df.agg(F.coalesce(F.max(stamp), sentinel).alias("last_load"),
                  F.count(F.lit(1)).alias("rows_seen"))


def mark_value(df: DataFrame | None, stamp: Column) -> dt.datetime:
    """The high-water mark as a Python value (one aggregated row)."""
    if df is None:
        return SENTINEL_TS
    value = df.agg(F.max(stamp)).first()[0]
    return SENTINEL_TS if value is None else value


__all__ = ["STAMP_FORMAT", "incremental_filter", "changed_since", "high_water_mark", "mark_value"]
