"""Physical plans: filters and projections reach the scan, and nothing big is
funnelled into one task or joined as a cross product."""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import functions as F

from strata.operators.dedupe import latest_per_key
from strata.plans import gold, reports, steps
from strata.session import apply_job_conf
from strata.sources import csv_lines
from strata.sources.tables import read_table

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "Exchange SinglePartition")


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_incremental_filter_is_pushed_down(spark, small_dir):
    text = plan(steps.recent_bookings(spark, small_dir))
    assert "GreaterThan(created_at,2025-07-01 00:00:00)" in text


def test_feed_file_filter_is_pushed_down(spark, small_dir):
    lines = read_table(spark, small_dir, "feed_lines")
    text = plan(csv_lines.csv_records(lines, "v1/feeds/hosts.csv"))
    assert "EqualTo(rel_url,v1/feeds/hosts.csv)" in text


def test_report_reads_only_needed_columns(spark, small_dir):
    g = gold.build_gold(spark, small_dir)
    text = plan(reports.revenue_by_superhost(g))
    for line in text.splitlines():
        if "ReadSchema" in line and "Dim_HostingsKey" in line and "host_name" in line:
            raise AssertionError(f"host dimension scan not pruned: {line}")
    for word in FORBIDDEN:
        assert word not in text


def test_gold_plans_have_no_single_task_or_cross_steps(spark, small_dir):
    g = gold.build_gold(spark, small_dir)
    for df in (gold.build_fact(g.bookings, g.properties, g.hosts), reports.by_bedrooms(g),
               reports.portfolio(g), reports.revenue_by_month(g.bookings)):
        text = plan(df)
        for word in FORBIDDEN:
            assert word not in text, word


def window_sections(text: str) -> list[str]:
    """The detail sections of every Window operator of a formatted plan."""
    parts = text.split("\n\n")
    return [p for p in parts if p.lstrip().startswith("(") and ") Window" in p.splitlines()[0]]


def test_history_windows_are_range_split(spark, small_dir):
    from strata.plans.history import host_history_from_changes
    text = plan(host_history_from_changes(spark, small_dir))
    assert "Exchange SinglePartition" not in text
    sections = window_sections(text)
    assert sections
    for section in sections:
        assert "_pid" in section, section


def test_large_shuffles_are_cut_finer_than_the_session_says(spark):
    """One task's share stays small when the table grows; sizes set by the session stay."""
    sizes = {"spark.sql.adaptive.coalescePartitions.initialPartitionNum": None, "spark.sql.files.maxPartitionBytes": None,
             "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k", "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k"}
    before = {key: spark.conf.get(key, None) for key in sizes}
    try:
        for key, value in sizes.items():
            spark.conf.set(key, value) if value else spark.conf.unset(key)
        apply_job_conf(spark)
        rows = spark.range(100_000).select(F.col("id"), F.sha2(F.col("id").cast("string"), 256).alias("value"))
        latest = latest_per_key(rows, F.col("value"), F.col("id"))
        assert latest.rdd.getNumPartitions() > 5 * int(spark.conf.get("spark.sql.shuffle.partitions"))
        assert spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "32k"
    finally:
        for key, value in before.items():
            spark.conf.set(key, value) if value else spark.conf.unset(key)
