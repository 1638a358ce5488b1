"""The maintained report equals one worked out afresh after every load."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from strata.plans import deliveries, gold, upkeep
from strata.sources.lake import Lake
from strata.sources.tables import read_table

DAYS = [dt.datetime(2024, 1, k) for k in range(1, 6)]
SCHEMAS = {"hosts": "host_id int, is_superhost string", "listings": "listing_id int, host_id int",
           "bookings": "booking_id string, listing_id int, booking_date date, nights_booked int, booking_amount int"}


def load(lake, day, **rows):
    """Load rows written by hand into the three dimensions and the fact."""
    dims = {}
    for entity, schema in SCHEMAS.items():
        source = lake.spark.createDataFrame([(*r, day) for r in rows.get(entity, [])], f"{schema}, last_updated timestamp")
        missing = [c for c in gold.SPECS[entity].tracked if c not in source.columns]
        source = source.withColumns({c: F.lit(None).cast("string") for c in missing})
        dims[entity] = gold.load_dimension(lake, source, gold.SPECS[entity], day)
    gold.refresh_fact(lake, gold.build_fact(dims["bookings"], dims["listings"], dims["hosts"]))


def afresh(lake):
    rows = deliveries.star_rows(lake, ["booking_date", "nights_booked", "booking_amount"], ["listing_id"], ["is_superhost"])
    return numbers(rows.groupBy(F.trunc("booking_date", "month").alias("month"), "is_superhost").agg(
        F.count("*").alias("bookings"), F.countDistinct("listing_id").alias("listings"),
        F.sum("nights_booked").alias("nights"), F.sum("booking_amount").alias("revenue")))


def numbers(report):
    return sorted(map(repr, map(tuple, report.select(*upkeep.GROUP, *upkeep.NUMBERS).collect())))


def test_report_by_hand(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    may, june = dt.date(2023, 5, 9), dt.date(2023, 6, 1)

    def report(day):
        stored = upkeep.follow_load(lake, day)
        assert numbers(stored) == afresh(lake)
        return {(r.month and r.month.month, r.is_superhost): tuple(r)[2:] for r in stored.collect()}

    load(lake, DAYS[0], hosts=[(1, "t"), (2, "f")], listings=[(10, 1), (11, 1), (20, 2)],
         bookings=[("a", 10, may, 2, 5), ("b", 11, may, 3, None), ("c", 20, may, None, 7), ("d", 99, None, 1, 1)])
    first = report(DAYS[0])
    assert first == {(5, "t"): (2, 2, 5, 5, DAYS[0]), (5, "f"): (1, 1, None, 7, DAYS[0]), (None, None): (1, 0, 1, 1, DAYS[0])}

    # Two bookings swap their listings: no number changes. A third moves to June, and its group goes.
    load(lake, DAYS[1], bookings=[("a", 11, may, 2, 5), ("b", 10, may, 3, None), ("c", 20, june, None, 7)])
    second = report(DAYS[1])
    assert second == {(5, "t"): first[5, "t"], (None, None): first[None, None], (6, "f"): (1, 1, None, 7, DAYS[1])}

    # A listing arrives after its booking, and a host's flag changes; the report isn't brought up to date in between.
    load(lake, DAYS[2], listings=[(99, 2)])
    load(lake, DAYS[3], hosts=[(1, None)])
    third = report(DAYS[3])
    assert third == {(6, "f"): second[6, "f"], (None, "f"): (1, 1, 1, 1, DAYS[3]), (5, None): (2, 2, 5, 5, DAYS[3])}
    assert report(DAYS[4]) == third


def test_report_follows_deliveries(spark, small_dir):
    report = upkeep.maintained_star_report(spark, small_dir)
    lake = Lake(spark, report.inputFiles()[0].split("://")[-1].split(f"/{upkeep.DATABASE}/")[0])
    assert numbers(report) == afresh(lake)
    assert report.select("last_change").distinct().count() > 1
    before = sorted(map(repr, report.collect()))
    deliveries.load_delivery(lake, read_table(spark, small_dir, "later_lines"), deliveries.LATER_LOAD_TS)
    assert sorted(map(repr, upkeep.follow_load(lake, deliveries.LATER_LOAD_TS).collect())) == before


def test_a_load_adds_only_its_changes_to_the_totals(spark, tmp_path):
    lake, may = Lake(spark, str(tmp_path)), dt.date(2023, 5, 9)
    load(lake, DAYS[0], hosts=[(1, "t")], listings=[(10, 1), (11, 1), (12, 1)],
         bookings=[("a", 10, may, 2, 5), ("b", 11, may, 3, 6), ("c", 12, may, 4, 7)])
    upkeep.follow_load(lake, DAYS[0])
    first = lake.read_closed(upkeep.DATABASE, upkeep.TOTALS)
    assert first.count() == 3
    load(lake, DAYS[1], bookings=[("a", 10, may, 2, 8)])
    assert numbers(upkeep.follow_load(lake, DAYS[1])) == afresh(lake)
    second = lake.read_closed(upkeep.DATABASE, upkeep.TOTALS)
    assert set(first.inputFiles()) < set(second.inputFiles())
    assert [tuple(r) for r in second.select(*upkeep.SUMS).exceptAll(first.select(*upkeep.SUMS)).collect()] == [(0, 0, 0, 3, 0)]
