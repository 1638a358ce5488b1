"""As-of lookups against rows written by hand and a plain search."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from strata.plans import reports

DAY = dt.datetime(2024, 1, 1)


def day(n: int) -> dt.datetime:
    return DAY + dt.timedelta(days=n)


def test_reports_by_hand(spark):
    """Nights without a length, months of 29 and 31 days, and unknown listings."""
    bookings = spark.createDataFrame(
        [("a", 1, dt.date(2024, 2, 3), 29), ("b", 1, dt.date(2024, 2, 9), 29), ("c", 1, dt.date(2024, 3, 1), None),
         ("d", 2, dt.date(2024, 3, 1), 31), ("e", None, dt.date(2024, 3, 1), 3), ("f", 2, None, 3)],
        "booking_id string, listing_id int, booking_date date, nights_booked int")
    found = {(r.listing_id, r.month.month): (r.nights, r.days, r.occupancy) for r in reports.occupancy(bookings).collect()}
    assert found == {(1, 2): (58, 29, 2.0), (1, 3): (None, 31, None), (2, 3): (31, 31, 1.0)}
    known = spark.createDataFrame([(1,), (None,)], "listing_id int")
    assert {(r.booking_id, r.reason) for r in reports.orphans(bookings, known).collect()} == {
        ("d", "unknown_listing"), ("e", "null_listing"), ("f", "unknown_listing")}
