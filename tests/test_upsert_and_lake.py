"""Upserts, conditional merges and table storage semantics."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F
from strata.sources.lake import Lake


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def frame(spark, data):
    return spark.createDataFrame(data, "k int, v string")


def test_overwrite_reading_itself(spark):
    lake = Lake(spark, tempfile.mkdtemp(prefix="lake-"))
    lake.overwrite(frame(spark, [(1, "a"), (2, "b")]), "silver", "t")
    current = lake.read("silver", "t")
    doubled = current.selectExpr("k * 10 AS k", "upper(v) AS v", "true AS extra")
    after = lake.overwrite(doubled, "silver", "t")
    assert rows(after) == [(10, "A", True), (20, "B", True)]
    assert [r[0] for r in spark.table("silver.t").select("k").collect()] in ([10, 20], [20, 10])


def test_append_creates_then_adds(spark):
    lake = Lake(spark, tempfile.mkdtemp(prefix="lake-"))
    assert not lake.exists("bronze", "t")
    lake.append(frame(spark, [(1, "a")]), "bronze", "t")
    after = lake.append(frame(spark, [(1, "a"), (2, None)]), "bronze", "t")
    assert rows(after) == sorted([(1, "a"), (1, "a"), (2, None)], key=repr)


def test_storage_not_catalog_decides_existence(spark):
    root = tempfile.mkdtemp(prefix="lake-")
    Lake(spark, root).overwrite(frame(spark, [(1, "a")]), "gold", "d")
    spark.sql("DROP TABLE gold.d")
    fresh = Lake(spark.newSession(), root)
    assert fresh.exists("gold", "d")
    assert rows(fresh.read("gold", "d")) == [(1, "a")]
    assert spark.catalog.tableExists("gold.d")


def test_publish_replaces(spark):
    lake = Lake(spark, tempfile.mkdtemp(prefix="lake-"))
    lake.publish(frame(spark, [(1, "a")]), "warehouse", "f")
    lake.publish(frame(spark, [(2, "b")]), "warehouse", "f")
    assert rows(spark.table("warehouse.f")) == [(2, "b")]


def test_bucketed_table_replace_and_partial(spark):
    from pyspark.sql import functions as F
    from strata.sources.lake import BUCKET
    lake = Lake(spark, tempfile.mkdtemp(prefix="lake-"))
    rows_in = frame(spark, [(k, "a") for k in range(20)]).withColumn(BUCKET, F.col("k") % 4)
    lake.write_buckets(rows_in, "gold", "b", 4)
    lake.write_buckets(frame(spark, [(1, "x")]).withColumn(BUCKET, F.lit(1)), "gold", "b", 4)
    got = dict(tuple(r) for r in lake.read("gold", "b").collect())
    assert len(got) == 16 and got[1] == "x" and 5 not in got and got[0] == "a"
    lake.write_buckets(frame(spark, [(7, "z")]).withColumn(BUCKET, F.lit(3)), "gold", "b", 4, replace=True)
    assert rows(lake.read("gold", "b")) == [(7, "z")]


def test_interrupted_overwrite_keeps_previous_version(spark):
    import os
    lake = Lake(spark, tempfile.mkdtemp(prefix="lake-"))
    lake.overwrite(frame(spark, [(1, "a")]), "silver", "t")
    # A later write that stopped before committing: files but no marker.
    broken = lake.table_dir("silver", "t").replace("file:", "") + "/v000002"
    frame(spark, [(9, "partial")]).write.parquet(broken)
    os.remove(f"{broken}/_SUCCESS")
    assert lake.current_path("silver", "t").endswith("v000001")
    assert rows(lake.read("silver", "t")) == [(1, "a")]
    assert rows(spark.table("silver.t")) == [(1, "a")]
    after = lake.overwrite(frame(spark, [(2, "b")]), "silver", "t")
    assert rows(after) == [(2, "b")] and lake.current_path("silver", "t").endswith("v000003")


def test_second_session_is_not_a_first_load(spark, small_dir):
    from strata.plans.gold import dim_hosts, first_load_detection
    runs = sorted(tuple(r) for r in first_load_detection(spark, small_dir).collect())
    expected = dim_hosts(spark, small_dir).count()
    assert runs == [(1, True, expected), (2, False, expected)]


def test_retention_removes_only_own_old_versions(spark, tmp_path):
    """Versions of an earlier run and other tables stay; a second call changes nothing."""
    earlier, lake = Lake(spark, str(tmp_path)), Lake(spark, str(tmp_path))
    earlier.overwrite(spark.range(1), "retain_db", "t")
    for n in (2, 3, 4):
        lake.overwrite(spark.range(n), "retain_db", "t")
        lake.overwrite(spark.range(n), "retain_db", "other")
    expected = [(1, True, 1), (2, False, None), (3, True, 3), (4, True, 4)]
    for _ in range(2):
        assert sorted(tuple(r) for r in lake.retain("retain_db", "t", keep=2).collect()) == expected
    assert spark.table("retain_db.t").count() == 4 and len(lake.versions("retain_db", "other")) == 3
    with pytest.raises(ValueError):
        lake.retain("retain_db", "t", keep=0)


def test_a_large_part_is_written_by_several_tasks(spark, tmp_path):
    import os
    from pyspark.sql import functions as F
    from strata.sources.lake import BUCKET
    lake, size = Lake(spark, str(tmp_path)), "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "20000")
    try:
        rows = spark.range(0, 40000, 1, 8).withColumn(BUCKET, (F.col("id") % 50 == 0).cast("int"))
        lake.write_parts(rows, "gold", "parts", [0, 1, 2])
    finally:
        spark.conf.set(size, before)
    files = {d: [f for f in os.listdir(f"{tmp_path}/gold/parts/v000001/{BUCKET}={d}") if f.endswith(".parquet")] for d in (0, 1, 2)}
    assert len(files[0]) > 1 and files[1]
    assert lake.read_parts("gold", "parts").count() == 40000 and lake.read_parts("gold", "parts", [2]).count() == 0
    assert spark.table("gold.parts").count() == 40000


def test_a_history_is_worked_out_once(spark, tmp_path):
    """However many parts it is stored in."""
    lake, seen = Lake(spark, str(tmp_path / "once")), spark.sparkContext.accumulator(0)

    def count(value):
        seen.add(1)
        return value
    counted = F.udf(count, "long").asNondeterministic()
    stored = lake.write_history(spark.range(10).select(counted("id").alias("id")), "gold", "h", F.col("id") >= 4)
    assert seen.value == 10
    assert sorted(r.id for r in stored.collect()) == list(range(10))
    assert sorted(r.id for r in lake.read_closed("gold", "h").collect()) == list(range(4))


def test_histories_stored_part_by_part_stay_readable(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "parts"))
    for part, ids in (("closed", spark.range(0, 4)), ("open", spark.range(4, 10))):
        ids.write.parquet(f"{lake.table_dir('gold', 'h')}/v000001/{part}")
    lake.write_history(spark.range(5, 10), "gold", "h", F.col("id") >= 7)
    assert sorted(r.id for r in lake.read("gold", "h").collect()) == [0, 1, 2, 3, 5, 6, 7, 8, 9]
    assert sorted(r.id for r in lake.read_closed("gold", "h").collect()) == [0, 1, 2, 3, 5, 6]
