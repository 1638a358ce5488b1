"""Lines followed to their dimension, and files that serve filters on either column."""

from __future__ import annotations

import math
from collections import Counter

from strata.plans import steps
from strata.plans.silver import type_bookings
from strata.sources.csv_lines import csv_records, malformed_lines
from strata.sources.tables import bronze, read_table


def test_filters_on_either_column_read_few_files(spark, mid_dir):
    df = steps.bookings_in_grid(spark, mid_dir)
    assert df.drop("file_no").exceptAll(type_bookings(bronze(spark, mid_dir, "bookings"))).count() == 0
    rows = df.select("listing_id", "booking_date", "file_no").collect()
    sizes = Counter(r.file_no for r in rows)
    assert sorted(sizes) == list(range(64)) and max(sizes.values()) <= 2 * math.ceil(len(rows) / 64)
    assert len(df.inputFiles()) == 64
    for column in ("listing_id", "booking_date"):
        spans: dict = {}
        for r in rows:
            if (value := r[column]) is not None:
                low, high = spans.get(r.file_no, (value, value))
                spans[r.file_no] = min(low, value), max(high, value)
        counts = Counter(r[column] for r in rows if r[column] is not None)
        read = [sum(low <= v <= high for low, high in spans.values()) for v, n in counts.items() if n <= len(rows) / 100]
        assert max(read) <= 24, column
