"""CSV files addressed by a base URL plus a relative URL.

http, https and file addresses are fetched by Spark tasks (see ``addresses``);
other schemes (hdfs, s3a and any that is configured) are read through Hadoop's
filesystem layer. Lines are parsed by the same expressions as landed feed lines,
so the records are identical to those of ``csv_lines.csv_records`` for the same text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources import csv_lines, paths
from strata.sources.addresses import address_lines, first_line, join_url, readable


def url_lines(spark: SparkSession, base_url: str, rel_url: str) -> DataFrame:
    """``(rel_url, line_no, line)`` rows of a file read through Hadoop. Text splits
    of one file are numbered in file order, and ids grow within a split."""
    text = spark.read.option("lineSep", "\n").text(join_url(base_url, rel_url))
    return text.select(F.lit(rel_url).alias("rel_url"),
                       F.monotonically_increasing_id().alias("line_no"),
                       F.regexp_replace(F.col("value"), "\r$", "").alias("line"))


def read_csv_url(spark: SparkSession, base_url: str, rel_url: str) -> DataFrame:
    """Records of the CSV file at base + relative URL, named by its header.

    Raises FileNotFoundError naming the URL when nothing is there."""
    if readable(base_url):
        header = first_line(base_url, rel_url)
        return csv_lines.records_of(address_lines(spark, base_url, [rel_url]), rel_url, 0, header)
    if not paths.exists(spark, join_url(base_url, rel_url)):
        raise FileNotFoundError(f"source file not found: {join_url(base_url, rel_url)}")
    lines = url_lines(spark, base_url, rel_url)
    header = lines.first()
    return csv_lines.records_of(lines, rel_url, 0, header["line"] if header else "")
