"""Approximate reports stay within their stated error against exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from strata.operators.scd2 import active_versions
from strata.plans import gold, reports


def test_distinct_listings_within_five_percent(spark, mid_dir):
    dim = gold.dim_bookings(spark, mid_dir)
    est = {r.month: r for r in reports.approx_listings_by_month(dim).collect()}
    rows = active_versions(dim).where(F.col("listing_id").isNotNull() & F.col("booking_date").isNotNull())
    exact = rows.groupBy(reports.month_of("booking_date").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("listing_id").alias("d")).collect()
    assert set(est) == {r.month for r in exact}
    for r in exact:
        assert est[r.month].bookings == r.n
        assert abs(est[r.month].approx_listings - r.d) <= 0.05 * r.d


def test_percentiles_within_rank_error(spark, mid_dir):
    dim = gold.dim_bookings(spark, mid_dir)
    got = {r.booking_details: r for r in reports.approx_amount_percentiles(dim).collect()}
    amounts = {}
    for r in active_versions(dim).where(F.col("booking_amount").isNotNull()).select(
            "booking_details", "booking_amount").collect():
        amounts.setdefault(r.booking_details, []).append(r.booking_amount)
    for label, values in amounts.items():
        values.sort()
        n = len(values)
        assert got[label].n == n
        for q, v in ((0.5, got[label].p50), (0.9, got[label].p90), (0.99, got[label].p99)):
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions, (label, q, v)
            target = math.ceil(q * n)
            assert min(abs(p - target) for p in positions) <= 0.01 * n, (label, q)
