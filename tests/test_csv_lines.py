"""CSV parsing of feed lines, checked against a plain character-by-character
parser written here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from strata.sources import csv_lines
from strata.sources.tables import read_table


def parse(line: str):
    """Brute force: returns (fields, unclosed)."""
    fields, cur, quoted, i = [], [], False, 0
    while i < len(line):
        ch = line[i]
        if quoted:
            if ch == "\\" and i + 1 < len(line) and line[i + 1] in "\"\\":
                cur.append(line[i + 1])
                i += 2
                continue
            if ch == '"':
                quoted = False
            else:
                cur.append(ch)
        elif ch == '"':
            quoted = True
        elif ch == ",":
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
        i += 1
    fields.append("".join(cur))
    return [f if f != "" else None for f in fields], quoted


def expected_records(rows):
    """rows: (line_no, line) of one file."""
    rows = sorted(rows)
    header_no, header = rows[0]
    names, _ = parse(header)
    out, bad = [], []
    for no, line in rows[1:]:
        if line.strip() == "" or line == header:
            continue
        fields, unclosed = parse(line)
        if unclosed:
            bad.append((no, "unclosed_quote", None))
        elif len(fields) != len(names):
            bad.append((no, "field_count", len(fields)))
        else:
            out.append(tuple(fields))
    return names, out, bad


# Made-up lines for the test, covering quoting corner cases.
ODD_LINES = [
    (0, "id,name,note"),
    (1, '1,"Lee, Ana","Bo \\"B\\" Ray"'),
    (2, '2,"",x'),
    (3, "3,,"),
    (4, '"4",plain,"a\\\\"'),
    (5, '5,"never closed,x'),
    (6, "6,too,many,fields"),
    (7, "   "),
    (8, "id,name,note"),
    (9, '7,mid"dle,quote"d'),
    (10, ""),
    (11, '8,"tab\there",\\back'),
]


def test_odd_lines_match_brute_force(spark):
    lines = spark.createDataFrame([("f.csv", n, l) for n, l in ODD_LINES], csv_lines.lines_schema())
    names, want, bad = expected_records(ODD_LINES)
    got = csv_lines.csv_records(lines, "f.csv")
    assert got.columns == names
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)
    flagged = csv_lines.malformed_lines(lines).select("line_no", "reason", "found_fields").collect()
    assert sorted(map(tuple, flagged)) == sorted(bad)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_feed_files_match_brute_force(spark, scale):
    import os
    data_dir = f"{os.environ['TEST_DATA_DIR']}/{scale}"
    lines = read_table(spark, data_dir, "feed_lines")
    by_file = {}
    for r in lines.collect():
        by_file.setdefault(r.rel_url, []).append((r.line_no, r.line))
    for url, rows in by_file.items():
        names, want, _ = expected_records(rows)
        got = csv_lines.csv_records(lines, url)
        assert got.columns == names
        assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr), url


def test_result_ignores_task_split(spark, small_dir):
    lines = read_table(spark, small_dir, "feed_lines")
    one = csv_lines.csv_records(lines.coalesce(1), "v1/feeds/hosts.csv").collect()
    many = csv_lines.csv_records(lines.repartition(7), "v1/feeds/hosts.csv").collect()
    assert sorted(map(tuple, one), key=repr) == sorted(map(tuple, many), key=repr)


def test_missing_file_raises(spark, small_dir):
    lines = read_table(spark, small_dir, "feed_lines")
    with pytest.raises(LookupError):
        csv_lines.csv_records(lines, "v1/feeds/reviews.csv")


def test_odd_table_parses(spark):
    import os
    lines = read_table(spark, f"{os.environ['TEST_DATA_DIR']}/odd", "feed_lines")
    urls = [r[0] for r in lines.select("rel_url").distinct().collect()]
    for url in urls:
        rows = [(r.line_no, r.line) for r in lines.where(F.col("rel_url") == url).collect()]
        names, want, _ = expected_records(rows)
        got = csv_lines.csv_records(lines, url)
        assert len(got.collect()) == len(want)
