"""Later deliveries with other columns, and closed versions that stay where they are."""

from __future__ import annotations

import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from strata.operators import scd2
from strata.plans import deliveries, gold
from strata.sources.lake import Lake
from strata.sources.tables import bronze, read_table

SPEC = scd2.DimensionSpec("id", "Key", ("price", "note"), table="dim_kept")
DAYS = [dt.datetime(2024, 1, k) for k in range(1, 6)]


def files(folder: str) -> dict[str, float]:
    return {p: os.stat(p).st_mtime_ns for p in glob.glob(f"{folder}/**/closed/*.parquet", recursive=True)}


def test_closed_versions_are_written_once(spark, tmp_path):
    """Each load equals a merge of the whole dimension, and leaves earlier closed files alone."""
    lake, whole, seen = Lake(spark, str(tmp_path)), None, {}
    loads = [[(1, 5, "a"), (2, 6, None)], [(1, 7, "a"), (3, 1, "c")], [(1, 7, "a"), (2, 6, "b")], [(1, 8, None)], []]
    for day, rows in zip(DAYS, loads):
        source = spark.createDataFrame([(*r, day) for r in rows], "id int, price int, note string, last_updated timestamp")
        stored = gold.load_dimension(lake, source, SPEC, day)
        whole = scd2.initial_load(source, SPEC, day) if whole is None else scd2.merge(whole, source, SPEC, day)
        whole = whole.checkpoint()
        assert sorted(map(repr, stored.select(whole.columns).collect())) == sorted(map(repr, whole.collect()))
        now = files(str(tmp_path))
        assert seen.items() <= now.items()
        seen = now
    assert sorted((r.id, r.price, r.EndDate) for r in lake.read_closed("gold", "dim_kept").collect()) == [
        (1, 5, DAYS[1]), (1, 7, DAYS[3]), (2, 6, DAYS[2])]
    other = Lake(spark.newSession(), str(tmp_path))
    assert other.read("gold", "dim_kept").count() == other.spark.table("gold.dim_kept").count() == 6
    assert not lake.read_open("gold", "dim_kept").where("not isActive").count()


def test_merge_views_equal_the_merge(spark):
    """Closed and new versions, listed without merging the rest."""
    source = lambda rows, day: spark.createDataFrame([(*r, day) for r in rows], "id int, price int, note string, last_updated timestamp")
    first = scd2.initial_load(source([(1, 1, "a"), (2, 2, None), (3, 3, "c")], DAYS[0]), SPEC, DAYS[0])
    target = scd2.merge(first, source([(3, 4, "c")], DAYS[1]), SPEC, DAYS[1]).checkpoint()
    load = source([(1, 9, "a"), (2, 2, None), (3, 4, "d"), (8, 0, None), (7, 0, "n"), (7, 1, "m")], DAYS[2])
    merged = scd2.merge(target, load, SPEC, DAYS[2]).checkpoint()
    closed = merged.where((F.col("EndDate") == DAYS[2]) & ~F.col("isActive"))
    new = merged.where((F.col("StartDate") == DAYS[2]) & F.col("id").isin(7, 8))
    for got, want in ((scd2.expired_versions(target, load, SPEC, DAYS[2]), closed), (scd2.inserted_versions(target, load, SPEC, DAYS[2]), new)):
        assert got.count() == 2 and sorted(map(repr, got.select(merged.columns).collect())) == sorted(map(repr, want.collect()))


def test_a_delivery_with_other_columns_reaches_the_star(spark, small_dir):
    lake = deliveries.three_loads(spark, small_dir)
    fact = lake.snapshot("gold", gold.FACT_TABLE)
    rows = deliveries.star_rows(lake, ["booking_id"], ["listing_id", "bathrooms", "instant_book"], ["host_id", "identity_verified"])
    assert rows.count() == fact.count() == rows.select("booking_id").distinct().count()
    assert rows.where("instant_book is not null").count() and rows.where("identity_verified is not null").count()
    hosts = lake.read("gold", "dim_hosts")
    assert not hosts.where("identity_verified is not null and StartDate < '2026-03-01'").count()
    # Listings came without bathrooms: versions opened by this delivery take them from the ones they replace.
    listings = lake.read("gold", "dim_properties")
    changed = listings.where("StartDate = '2026-03-01'").alias("n").join(
        listings.where("EndDate = '2026-03-01'").alias("o"), "listing_id")
    assert changed.count() and not changed.where("not (n.bathrooms <=> o.bathrooms)").count()
    # Repeating the delivery changes nothing.
    before = {t: lake.read("gold", t).count() for t in ("dim_bookings", "dim_hosts", "dim_properties")}
    closed = deliveries.closed_versions(lake).count()
    again = deliveries.load_delivery(lake, read_table(spark, small_dir, "later_lines"), deliveries.LATER_LOAD_TS)
    assert again.exceptAll(fact).count() == 0 and again.count() == fact.count()
    assert before == {t: lake.read("gold", t).count() for t in before} and deliveries.closed_versions(lake).count() == closed


def test_only_active_versions_join_and_unmatched_rows_stay(spark):
    """Rows written by hand: a closed listing version, an unknown listing and none."""
    bookings = spark.createDataFrame([("a", 1, True), ("b", 2, True), ("c", None, True), ("d", 1, False)],
                                     "booking_id string, listing_id int, isActive boolean")
    listings = spark.createDataFrame([(1, 10, False), (1, 10, True), (3, 30, True)],
                                     "listing_id int, Dim_PropertiesKey long, isActive boolean")
    assert {tuple(r) for r in gold.active_version_keys(bookings, listings).collect()} == {("a", 1, 10), ("b", 2, None), ("c", None, None)}


def test_landed_rows_meet_by_name(spark, small_dir):
    from strata.plans.steps import hosts_with_feed
    from strata.sources.csv_lines import csv_records
    landed = bronze(spark, small_dir, "hosts")
    feed = csv_records(read_table(spark, small_dir, "feed_lines"), "v1/feeds/hosts.csv")
    both = hosts_with_feed(spark, small_dir)
    assert both.count() == landed.count() + feed.count()
    assert both.exceptAll(landed.unionByName(feed)).count() == 0
