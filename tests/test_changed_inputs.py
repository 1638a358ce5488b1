"""Inputs that gain or lose columns, stop midway, or hold values of unusual shape."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.functions.casts import lenient_date, lenient_int
from strata.operators import scd2
from strata.operators.quality import overlapping_pairs
from strata.plans import medallion
from strata.plans.gold import load_dimension
from strata.plans.steps import profile
from strata.sources import csv_lines
from strata.sources.lake import Lake

SPEC = scd2.DimensionSpec("host_id", "Dim_HostingsKey", ("response_rate",), table="dim_changed")
T1, T2, T3 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 1)
BASE = "host_id int, response_rate int, last_updated timestamp"


def test_loads_may_lack_and_add_columns(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    load_dimension(lake, spark.createDataFrame([(1, 50, T1, "a"), (2, 60, T1, "b")], BASE + ", note string"), SPEC, T1)
    later = spark.createDataFrame([(1, 55, T2, "yes"), (3, 70, T2, "no")], BASE + ", verified string")
    rows = {(r.host_id, r.isActive): (r.response_rate, r.note, r.verified)
            for r in load_dimension(lake, later, SPEC, T2).collect()}
    assert rows == {(1, False): (50, "a", None), (1, True): (55, "a", "yes"), (2, True): (60, "b", None),
                    (3, True): (70, None, "no")}


def test_equal_stamp_keeps_target(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    load_dimension(lake, spark.createDataFrame([(1, 50, T1)], BASE), SPEC, T1)
    after = load_dimension(lake, spark.createDataFrame([(1, 99, T1)], BASE), SPEC, T3, backdated_from=dt.datetime(2000, 1, 1))
    assert [(r.response_rate, r.isActive) for r in after.collect()] == [(50, True)]


def test_fields_of_any_length(spark):
    long = "a" * 1_000_000
    lines = spark.createDataFrame([("f", 1, "x,y"), ("f", 2, f'"{long}, \\"b\\"",1'), ("f", 3, f'{long},"2"')],
                                  "rel_url string, line_no long, line string")
    assert [(len(r.x), r.y) for r in csv_lines.csv_records(lines, "f").orderBy("y").collect()] == [(1_000_005, "1"), (1_000_000, "2")]


def test_casts_of_control_characters_and_line_breaks(spark):
    row = spark.range(1).select(lenient_int(F.lit("\x0112")).alias("a"), lenient_int(F.lit(" 12\t")).alias("b"),
                                lenient_date(F.lit("2024-03-05 a\nb")).alias("c")).first()
    assert tuple(row) == (None, 12, dt.date(2024, 3, 5))


def test_versions_without_duration_hide_no_overlap(spark):
    rows = [(1, T1, T3), (1, T2, None), (1, T2, T2), (1, T3, T1)]
    dim = spark.createDataFrame(rows, "k int, StartDate timestamp, EndDate timestamp")
    assert overlapping_pairs(dim, "k").first().v == 1


def test_profile_names_the_columns_of_empty_tables(spark):
    rows = profile({"none": spark.createDataFrame([], "a string, b string")}).collect()
    assert {tuple(r) for r in rows} == {("none", "a", 0, 0, 0, 0), ("none", "b", 0, 0, 0, 0)}


def test_failed_publish_keeps_the_table(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    lake.publish(spark.range(3), "changed_wh", "copy")
    with pytest.raises(Exception, match="stop here"):
        lake.publish(spark.range(5).select(F.raise_error(F.lit("stop here")).cast("long").alias("id")), "changed_wh", "copy")
    assert spark.table("changed_wh.copy").count() == 3


def manifest_of(spark, names):
    return spark.createDataFrame([(f"{n}.csv", f"bronze/{e}", f"{n}.parquet") for n, e in names],
                                 "p_rel_url string, p_sink_folder string, p_sink_file string")


HOSTS = "host_id,host_name,host_since,is_superhost,response_rate,created_at"


def test_datasets_are_read_for_what_they_hold(spark, tmp_path):
    """An extra column stays; a dataset of another entity is left out."""
    folder = f"{tmp_path}/bronze/hosts"
    columns = HOSTS.split(",")
    spark.createDataFrame([("1", "n", None, None, "9", "x", "yes")], ", ".join(f"{c} string" for c in [*columns, "verified"])) \
        .write.parquet(f"{folder}/wider")
    spark.createDataFrame([("7", "1", "2024-01-01")], "booking_id string, listing_id string, booking_date string") \
        .write.parquet(f"{folder}/bookings")
    rows = medallion.read_datasets(spark, str(tmp_path), "hosts").collect()
    assert [(r.host_id, r.verified) for r in rows] == [("1", "yes")]
