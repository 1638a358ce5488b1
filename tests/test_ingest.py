"""Manifest ingestion: landing, audit, quarantine, resume and URL reads."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F
from strata.sources import csv_lines
from strata.sources.http_csv import read_csv_url
from strata.sources.tables import read_table


def audit_rows(run):
    return sorted((tuple(r) for r in run.audit().collect()), key=repr)


def test_url_read_equals_line_parse(spark, small_dir):
    lines = read_table(spark, small_dir, "feed_lines")
    base = tempfile.mkdtemp(prefix="base-")
    rows = sorted((r.line_no, r.line) for r in lines.where(F.col("rel_url") == "v1/feeds/hosts.csv").collect())
    os.makedirs(f"{base}/v1/feeds")
    with open(f"{base}/v1/feeds/hosts.csv", "w", encoding="utf-8") as fh:
        fh.write("\n".join(line for _, line in rows) + "\n")
    got = read_csv_url(spark, f"file://{base}", "v1/feeds/hosts.csv")
    want = csv_lines.csv_records(lines, "v1/feeds/hosts.csv")
    assert got.count() == want.count() and got.exceptAll(want).count() == 0


def test_url_read_missing_file_names_url(spark):
    import pytest
    with pytest.raises(FileNotFoundError, match="reviews.csv"):
        read_csv_url(spark, f"file://{tempfile.mkdtemp()}", "v1/feeds/reviews.csv")


def test_large_files_are_read_in_ranges(spark, tmp_path):
    from strata.sources.addresses import address_lines
    text = "\n".join("x" * (k % 23) for k in range(500))
    (tmp_path / "f").write_text(text)
    for size in (100, 1003, 1 << 20):
        lines = address_lines(spark, tmp_path.as_uri(), ["f"], range_bytes=size)
        rows = sorted((r.line_no, r.line) for r in lines.collect())
        assert "\n".join(line for _, line in rows) == text
        assert all(text[at:at + len(line)] == line for at, line in rows)
