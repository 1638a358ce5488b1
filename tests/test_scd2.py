"""Type 2 merges on small hand-built loads, and properties of the results."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from strata.operators import scd2
from strata.operators.keys import assign_dense_keys
from strata.plans.gold import load_dimension
from strata.sources.lake import Lake

SPEC = scd2.DimensionSpec("host_id", "Dim_HostingsKey", ("response_rate",), table="dim_test")
T1, T2, T3 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 1)


def load(spark, rows, ts):
    return spark.createDataFrame([(k, v, "x", ts) for k, v in rows],
                                 "host_id int, response_rate int, note string, last_updated timestamp")


def versions(df):
    return sorted(((r.host_id, r.Dim_HostingsKey, r.response_rate, r.StartDate, r.EndDate, r.isActive)
                   for r in df.collect()), key=repr)


@pytest.fixture()
def lake(spark):
    return Lake(spark, tempfile.mkdtemp(prefix="scd2-"))


def test_two_loads_and_replay(spark, lake):
    load_dimension(lake, load(spark, [(10, 90), (20, 80), (30, None), (40, 60)], T1), SPEC, T1)
    second = load(spark, [(10, 90), (20, 85), (30, 70), (5, 99), (5, 99)], T2)
    after = load_dimension(lake, second, SPEC, T2)
    # First-load keys follow host_id order; the new host 5 gets the next key.
    want = [(5, 5, 99, T2, None, True), (10, 1, 90, T1, None, True),
            (20, 2, 80, T1, T2, False), (20, 2, 85, T2, None, True),
            (30, 3, None, T1, T2, False), (30, 3, 70, T2, None, True),
            (40, 4, 60, T1, None, True)]
    assert versions(after) == sorted(want, key=repr)
    replay = load_dimension(lake, second, SPEC, T3)
    assert versions(replay) == sorted(want, key=repr)


def test_older_source_keeps_target(spark, lake):
    load_dimension(lake, load(spark, [(1, 50)], T2), SPEC, T2)
    stale = load(spark, [(1, 10)], T1)
    after = load_dimension(lake, stale, SPEC, T3, backdated_from=dt.datetime(2000, 1, 1))
    assert versions(after) == [(1, 1, 50, T2, None, True)]


def test_untracked_change_keeps_target(spark, lake):
    load_dimension(lake, load(spark, [(1, 50)], T1), SPEC, T1)
    src = spark.createDataFrame([(1, 50, "changed", T2)],
                                "host_id int, response_rate int, note string, last_updated timestamp")
    after = load_dimension(lake, src, SPEC, T2)
    rows = after.collect()
    assert len(rows) == 1 and rows[0].note == "x" and rows[0].isActive


def test_change_detection_null_safe_and_plain(spark):
    dim = scd2.initial_load(load(spark, [(1, None), (2, 5), (3, 5)], T1), SPEC, T1)
    src = load(spark, [(1, 70), (2, 5), (3, 6), (4, 1)], T2)
    got = sorted(tuple(r) for r in scd2.detect_changes(src, dim, SPEC).collect())
    assert got == [(1, True, False), (2, False, False), (3, True, True)]


def test_lookup_split_expire_insert(spark):
    dim = scd2.initial_load(load(spark, [(1, 1), (2, 2)], T1), SPEC, T1)
    src = load(spark, [(1, 1), (2, 3), (7, 7)], T2)
    looked = {r.host_id: (r.Dim_HostingsKey, r.target_start) for r in scd2.lookup(src, dim, SPEC).collect()}
    assert looked == {1: (1, T1), 2: (2, T1), 7: (None, None)}
    split = {r.host_id: r.is_existing for r in scd2.split_new_existing(src, dim, SPEC).collect()}
    assert split == {1: True, 2: True, 7: False}
    expired = scd2.expired_versions(dim, src, SPEC, T2).collect()
    assert [(r.host_id, r.EndDate, r.isActive) for r in expired] == [(2, T2, False)]
    inserted = scd2.inserted_versions(dim, src, SPEC, T2).collect()
    assert [(r.host_id, r.Dim_HostingsKey, r.StartDate) for r in inserted] == [(7, 3, T2)]


def test_null_business_key_is_an_error(spark):
    src = load(spark, [(None, 1)], T1)
    with pytest.raises(Exception):
        scd2.initial_load(src, SPEC, T1).collect()


def test_template_schema_equals_dimension_schema(spark):
    src = load(spark, [(1, 1)], T1)
    def shape(df):
        return [(f.name, f.dataType) for f in df.schema.fields]
    assert shape(scd2.empty_template(src, SPEC)) == shape(scd2.initial_load(src, SPEC, T1))


@pytest.mark.parametrize("parts", [1, 3, 16])
def test_dense_keys_ignore_partitioning(spark, parts):
    ids = spark.range(0, 500).select(F.format_string("K%05d", (F.col("id") * 7919) % 500).alias("k"))
    keyed = assign_dense_keys(ids.repartition(parts), "k", "sk", base=1000, partitions=parts)
    got = sorted((r.k, r.sk) for r in keyed.collect())
    assert got == [(f"K{i:05d}", 1001 + i) for i in range(500)]


def test_invariants_on_real_history(spark, mid_dir):
    from strata.plans.history import host_history_from_changes
    from strata.operators.quality import dimension_checks
    dim = host_history_from_changes(spark, mid_dir)
    checks = {r.check_name: r.violations for r in
              dimension_checks(dim, "dim_hosts", "host_id", "Dim_HostingsKey").collect()}
    assert checks == {"null_business_key": 0, "multiple_active": 0, "no_active": 0,
                      "key_shared": 0, "overlap": 0}


def test_overlap_counts_pairs(spark):
    from strata.operators.quality import overlapping_pairs
    dim = spark.createDataFrame(
        [(1, T1, T3), (1, T2, None), (1, T3, None), (2, T1, T2), (2, T2, None)],
        "host_id int, StartDate timestamp, EndDate timestamp")
    # Host 1: [T1,T3) meets [T2,...) and [T2,...) meets [T3,...): 2 pairs. Host 2 touches only.
    assert overlapping_pairs(dim, "host_id").first()["v"] == 2


def test_bucketed_dimension_matches_and_rewrites_only_touched(spark):
    import dataclasses
    import glob
    import os
    plain_lake = Lake(spark, tempfile.mkdtemp(prefix="plain-"))
    bucket_lake = Lake(spark, tempfile.mkdtemp(prefix="bucketed-"))
    bucketed = dataclasses.replace(SPEC, buckets=8)
    first = load(spark, [(k, k % 7) for k in range(1, 200)], T1)
    second = load(spark, [(3, 99), (150, None), (500, 1)], T2)
    for lake, spec in ((plain_lake, SPEC), (bucket_lake, bucketed)):
        load_dimension(lake, first, spec, T1)
    folder = bucket_lake.current_path("gold", "dim_test")
    before = {p: os.path.getmtime(p) for p in glob.glob(f"{folder}/_bucket=*/*.parquet")}
    for lake, spec in ((plain_lake, SPEC), (bucket_lake, bucketed)):
        load_dimension(lake, second, spec, T2)
        load_dimension(lake, second, spec, T3)
    assert versions(bucket_lake.read("gold", "dim_test")) == versions(plain_lake.read("gold", "dim_test"))
    touched = {int(r[0]) for r in second.select(bucketed.bucket_of()).collect()}
    for p, stamp in before.items():
        bucket = int(p.split("_bucket=")[1].split("/")[0])
        if bucket not in touched:
            assert os.path.exists(p) and os.path.getmtime(p) == stamp
    assert "_bucket" not in bucket_lake.read("gold", "dim_test").columns


def test_monthly_replay_resumes_after_a_stop(spark):
    from strata.plans.gold import replay_monthly
    # Made-up host records over four months; host 2 changes twice, host 3 arrives late.
    rows = [("1", "Ana Lee", "2020-01-01", "True", "90", "2024-01-05 10:00:00"),
            ("2", "Bo Ray", "2020-01-01", "False", "80", "2024-01-07 10:00:00"),
            ("2", "Bo Ray", "2020-01-01", "False", "85", "2024-02-07 10:00:00"),
            ("1", "Ana Lee", "2020-01-01", "True", "90", "2024-03-01 00:00:00"),
            ("3", "Cy Doe", "2021-05-05", "True", None, "2024-03-09 10:00:00"),
            ("2", "Bo Ray", "2020-01-01", "True", "85", "2024-04-02 10:00:00"),
            (None, "No Id", "2020-01-01", "True", "1", "2024-04-02 10:00:00"),
            ("4", "Un Stamped", "2020-01-01", "True", "1", None)]
    hosts = spark.createDataFrame(rows, "host_id string, host_name string, host_since string, "
                                        "is_superhost string, response_rate string, created_at string")
    clean = replay_monthly(spark, Lake(spark, tempfile.mkdtemp(prefix="replay-")), hosts)
    stopped = Lake(spark, tempfile.mkdtemp(prefix="replay-"))
    replay_monthly(spark, stopped, hosts.where("created_at < '2024-03-01'"))
    resumed = replay_monthly(spark, stopped, hosts)

    def shape(df):
        return sorted((tuple(r) for r in df.collect()), key=repr)
    assert shape(resumed) == shape(clean)
    got = sorted((r.host_id, r.Dim_HostingsKey, r.response_rate, r.is_superhost, str(r.StartDate), r.isActive)
                 for r in clean.collect())
    assert got == [(1, 1, 90, "True", "2024-02-01 00:00:00", True),
                   (2, 2, 80, "False", "2024-02-01 00:00:00", False),
                   (2, 2, 85, "False", "2024-03-01 00:00:00", False),
                   (2, 2, 85, "True", "2024-05-01 00:00:00", True),
                   (3, 3, None, "True", "2024-04-01 00:00:00", True)]


def test_first_load_works_out_its_source_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def count(v):
        seen.add(1)
        return v
    counted = F.udf(count, "int").asNondeterministic()
    source = load(spark, [(k, k) for k in range(50)], T1).withColumn("response_rate", counted("response_rate"))
    dim = scd2.initial_load(source, SPEC, T1, unique=True)
    assert sorted((r.host_id, r.Dim_HostingsKey) for r in dim.collect()) == [(k, k + 1) for k in range(50)]
    assert seen.value == 50
