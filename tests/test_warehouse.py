"""Warehouse copies follow their gold tables part by part."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from strata.operators.table_diff import changed_rows
from strata.plans import gold, warehouse
from strata.sources.lake import Lake


def test_rows_that_differ(spark):
    before = spark.createDataFrame([(1, 1, "a", None), (2, 1, "b", 5), (3, 1, None, None), (4, 1, "d", 1)], "k int, s int, v string, gone int")
    after = spark.createDataFrame([(1, 1, "a", None), (2, 1, "b", None), (3, 1, "c", None), (4, 2, "d", None), (1, 2, "a", "x")],
                                  "k int, s int, v string, new string")
    assert {tuple(r) for r in changed_rows(before, after, ["k", "s"]).collect()} == {
        (2, 1, "update"), (3, 1, "update"), (4, 1, "delete"), (4, 2, "insert"), (1, 2, "insert")}


def test_copies_equal_gold_after_each_load(spark, small_dir, tmp_path):
    lake = Lake(spark, str(tmp_path))
    gold.build_gold(spark, small_dir, gold.FIRST_LOAD_TS, lake)
    for table in warehouse.KEYS:
        warehouse.publish(lake, table)
    assert warehouse.sync_all(lake).count() == 0
    earlier = {t: lake.read_parts("warehouse", t) for t in warehouse.KEYS}
    sizes = {t: df.count() for t, df in earlier.items()}
    gold.refresh_from_feeds(spark, small_dir, lake)
    changes = warehouse.sync_all(lake)
    kinds = {(r.table_name, r.change): r["count"] for r in changes.groupBy("table_name", "change").count().collect()}
    for table in warehouse.KEYS:
        now, copy = lake.read("gold", table), lake.read_parts("warehouse", table)
        assert now.exceptAll(copy).count() == 0 and copy.count() == now.count() == spark.table(f"warehouse.{table}").count()
        assert now.count() - sizes[table] == kinds.get((table, "insert"), 0) - kinds.get((table, "delete"), 0)
        assert earlier[table].count() == sizes[table]           # those who read the old copy go on
    assert warehouse.sync_all(lake).count() == 0


def test_only_touched_parts_are_written(spark, tmp_path):
    lake, day = Lake(spark, str(tmp_path)), dt.datetime(2024, 1, 1)
    rows = [(k, day, k, True) for k in range(200)]
    schema = "Dim_HostingsKey long, StartDate timestamp, v int, isActive boolean"

    def store(rows):
        lake.write_history(spark.createDataFrame(rows, schema), "gold", "dim_hosts", F.col("isActive"))
    store(rows)
    warehouse.publish(lake, "dim_hosts", parts=8)
    store([(k, d, v + (k == 7), a) for k, d, v, a in rows])
    assert [tuple(r) for r in warehouse.sync(lake, "dim_hosts").collect()] == [("dim_hosts", 7, day, "update")]
    newest = lake.current_path("warehouse", "dim_hosts")
    assert len([d for d in os.listdir(newest) if d.startswith("_bucket=")]) == 1
    store(rows[:1])                                             # most parts lose all their rows
    assert warehouse.sync(lake, "dim_hosts").where("change = 'delete'").count() == 199
    assert [r.Dim_HostingsKey for r in lake.read_parts("warehouse", "dim_hosts").collect()] == [0]
    assert spark.table("warehouse.dim_hosts").count() == 1
