"""Clustered rewrite: file count, order inside files, disjoint key ranges."""

from __future__ import annotations

import glob

import pyarrow.parquet as pq

from strata.plans import steps


def test_sixteen_sorted_disjoint_files(spark, mid_dir):
    df = steps.clustered_bookings(spark, mid_dir, n_files=16)
    folder = df.inputFiles()[0].rsplit("/", 1)[0].replace("file://", "").replace("file:", "")
    files = sorted(glob.glob(f"{folder}/*.parquet"))
    assert len(files) == 16
    ranges = []
    for f in files:
        t = pq.read_table(f, columns=["listing_id", "booking_date"]).to_pylist()
        keys = [((r["listing_id"] is not None, r["listing_id"] or 0),
                 (r["booking_date"] is not None, r["booking_date"] or 0)) for r in t]
        assert keys == sorted(keys), f  # NULLs first, then ascending
        ids = [k[0] for k in keys]
        ranges.append((ids[0], ids[-1]))
    ranges.sort()
    for (lo1, hi1), (lo2, hi2) in zip(ranges, ranges[1:]):
        assert hi1 <= lo2
    assert df.count() == spark.read.parquet(f"{mid_dir}/bronze_bookings.parquet").count()
