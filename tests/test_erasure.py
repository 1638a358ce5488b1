"""Erased names are gone from every layer and stored file, and stay away."""

from __future__ import annotations

import datetime as dt

from strata.plans import erasure, gold
from strata.sources.lake import Lake

DAYS = [dt.datetime(2024, 1, k) for k in range(1, 6)]
SCHEMA = "host_id string, host_name string, host_since string, is_superhost string, response_rate string, created_at string"


def landed(spark, rows):
    """Host rows made up for the test."""
    return spark.createDataFrame([(i, name, "2020-01-01", flag, "90", "2024-01-01 00:00:00") for i, name, flag in rows], SCHEMA)


def everywhere(lake):
    return sorted(map(repr, map(tuple, erasure.named_hosts(lake).collect())))


def test_names_go_and_nothing_else(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    first = landed(spark, [("1", "Ann Bell", "t"), ("2", "Ann Bell", "t"), ("3", None, "f"), (None, "Cy Dee", "f"), ("1", "Ann Bell", "t")])
    second = landed(spark, [(" 1", "Ann Marsh", "t"), ("2", "Ann Bell", "f"), ("4", "Eve", "f")])
    erasure.load_hosts(lake, first, DAYS[0])
    erasure.load_hosts(lake, second, DAYS[1])
    before = erasure.named_hosts(lake).collect()
    keys = sorted(map(repr, lake.snapshot("gold", "dim_hosts").drop("host_name", "hosts_firstname").collect()))
    assert len(before) == 8 + 8 + 6 + 6

    asked = spark.createDataFrame([(1,), (1,), (77,), (None,)], "id int")
    assert erasure.erase_hosts(lake, asked) == []
    expected = sorted(repr((r.layer, r.host_id, None, None, r.StartDate) if r.host_id == 1 else tuple(r)) for r in before)
    assert everywhere(lake) == expected
    assert sorted(map(repr, lake.snapshot("gold", "dim_hosts").drop("host_name", "hosts_firstname").collect())) == keys
    assert spark.table("gold.dim_hosts").count() == 6
    # No stored version of any table holds the name that only this host had.
    for table in (erasure.LANDED, erasure.TYPED, erasure.DIMENSION, erasure.COPY):
        files = spark.read.option("recursiveFileLookup", "true").parquet(lake.table_dir(*table))
        assert files.count() and not files.where("host_name = 'Ann Marsh'").count()

    # The same delivery again, and later, brings no name back and opens no version.
    for day in DAYS[1:3]:
        gold.load_dimension(lake, gold.load_source(second, "hosts", day), gold.HOSTS, day, unique=True)
        assert sorted(map(repr, lake.snapshot("gold", "dim_hosts").drop("host_name", "hosts_firstname").collect())) == keys
    erasure.load_hosts(lake, landed(spark, [("1", "Ann Marsh", "f")]), DAYS[3])
    assert not erasure.named_hosts(lake).where("host_id = 1 and host_name is not null").count()
    assert lake.read_closed("gold", "dim_hosts").count() == 3

    # A later request keeps the earlier one; another process can't remove what this one stored.
    left = erasure.erase_hosts(Lake(spark, str(tmp_path)), spark.createDataFrame([(2,)], "id int"))
    assert left and {r.host_name for r in erasure.named_hosts(lake).where("host_id in (1, 2)").collect()} == {None}
