"""Warehouse copies of the curated tables, kept up to date by their differences.

A copy is stored in parts, by a hash of its key. A sync compares it with its gold
table, writes anew only the parts in which a row differs, and reports those rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.scd2 import START
from strata.operators.table_diff import changed_rows
from strata.plans import gold
from strata.session import new_run_dir, run_concurrently
from strata.sources.lake import BUCKET, Lake

WAREHOUSE = "warehouse"
#: Parts of each copy. More parts let a small load rewrite less.
PARTS = 16
#: The curated tables and what identifies their rows.
KEYS = {spec.table: [spec.surrogate_key, START] for spec in gold.SPECS.values()} | {gold.FACT_TABLE: ["Dim_BookingKey"]}


def _part(key: str, parts: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")


def publish(lake: Lake, table: str, parts: int = PARTS) -> None:
    """Copy a gold table into the warehouse as it is."""
    rows = lake.read("gold", table)
    lake.write_parts(rows.withColumn(BUCKET, _part(KEYS[table][0], parts)), WAREHOUSE, table, range(parts))


def sync(lake: Lake, table: str) -> DataFrame:
    """Make a warehouse copy equal its gold table. Returns the rows that differed:
    table_name, surrogate_key, version_start (NULL for the fact) and change."""
    key, current = KEYS[table][0], lake.read("gold", table)
    parts = len(lake.part_paths(WAREHOUSE, table))
    changes = changed_rows(lake.read_parts(WAREHOUSE, table), current, KEYS[table]).checkpoint()
    touched = sorted(r[0] for r in changes.select(_part(key, parts)).distinct().collect())
    if touched:
        lake.write_parts(current.withColumn(BUCKET, _part(key, parts)), WAREHOUSE, table, touched)
    start = F.col(START) if START in changes.columns else F.lit(None).cast("timestamp")
    return changes.select(F.lit(table).alias("table_name"), F.col(key).alias("surrogate_key"),
                          start.alias("version_start"), "change")


def sync_all(lake: Lake) -> DataFrame:
    """Sync every warehouse copy; all rows that differed."""
    return reduce(DataFrame.unionByName, run_concurrently([lambda t=t: sync(lake, t) for t in KEYS]))


def warehouse_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the star, load the feeds, and bring the copies up to date."""
    lake = Lake(spark, new_run_dir(spark, "warehouse"))
    gold.build_gold(spark, data_dir, gold.FIRST_LOAD_TS, lake)
    run_concurrently([lambda t=t: publish(lake, t) for t in KEYS])
    gold.refresh_from_feeds(spark, data_dir, lake)
    return sync_all(lake)
