"""Integrity checks of a curated star schema.

Every check is a conditional aggregate; nothing is collected. Overlapping
versions are counted with a sweep instead of a self-join: each version's start
is an event that counts the versions of the same key still open at that
instant, so no pair of versions is ever materialised. The sweep is a running
sum range-partitioned on (key, time), so no key is confined to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.scd2 import ACTIVE, END, START
from strata.operators.sequence import running_sum


def _rows(table: str, counts: dict) -> DataFrame:
    first = None
    for check, value in counts.items():
        row = value.select(F.lit(table).alias("table_name"), F.lit(check).alias("check_name"),
                           F.coalesce(F.col("v"), F.lit(0)).cast("bigint").alias("violations"))
        first = row if first is None else first.unionByName(row)
    return first


def overlapping_pairs(dim: DataFrame, key: str) -> DataFrame:
    """One row ``v``: pairs of versions of one key whose [StartDate, EndDate)
    intervals intersect (NULL EndDate is open). A version that ends when or
    before it starts covers no instant and intersects nothing."""
    dim = dim.where(F.col(END).isNull() | (F.col(END) > F.col(START)))
    starts = dim.where(F.col(key).isNotNull()).select(key, F.col(START).alias("t"), F.lit(1).alias("d"),
                                                      F.lit(1).alias("is_start"))
    ends = (dim.where(F.col(key).isNotNull() & F.col(END).isNotNull())
            .select(key, F.col(END).alias("t"), F.lit(-1).alias("d"), F.lit(0).alias("is_start")))
    # At equal instants ends come first: [a, t) and [t, b) do not overlap.
    events = running_sum(starts.unionByName(ends), key, ["t", "is_start"], "d", "open", inclusive=False)
    return events.where(F.col("is_start") == 1).agg(F.sum("open").alias("v"))


def dimension_checks(dim: DataFrame, table: str, key: str, surrogate: str) -> DataFrame:
    """NULL business keys, keys with several or no active versions, surrogate
    keys shared by business keys, and overlapping versions."""
    per_key = (dim.where(F.col(key).isNotNull()).groupBy(key)
               .agg(F.sum(F.when(F.col(ACTIVE), 1).otherwise(0)).alias("active")))
    shared = (dim.where(F.col(surrogate).isNotNull()).groupBy(surrogate)
              .agg(F.countDistinct(key).alias("owners")))
    return _rows(table, {
        "null_business_key": dim.agg(F.count(F.when(F.col(key).isNull(), 1)).alias("v")),
        "multiple_active": per_key.agg(F.count(F.when(F.col("active") > 1, 1)).alias("v")),
        "no_active": per_key.agg(F.count(F.when(F.col("active") == 0, 1)).alias("v")),
        "key_shared": shared.agg(F.count(F.when(F.col("owners") > 1, 1)).alias("v")),
        "overlap": overlapping_pairs(dim, key),
    })


def fact_checks(fact: DataFrame, table: str = "fact_listings") -> DataFrame:
    """Booking keys on more than one row, and rows missing a property or host key."""
    dup = (fact.groupBy("Dim_BookingKey").agg(F.count(F.lit(1)).alias("n"))
           .agg(F.count(F.when(F.col("n") > 1, 1)).alias("v")))
    return _rows(table, {
        "duplicate_key": dup,
        "null_property": fact.agg(F.count(F.when(F.col("Dim_PropertiesKey").isNull(), 1)).alias("v")),
        "null_host": fact.agg(F.count(F.when(F.col("Dim_HostingsKey").isNull(), 1)).alias("v")),
    })
