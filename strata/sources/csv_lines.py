"""CSV records from physical text lines, parsed with Spark SQL expressions.

A landed feed arrives as ``(rel_url, line_no, line)`` rows: one physical line
each, the smallest ``line_no`` of a file being its header. Each line is parsed
on its own, so the result does not depend on how lines are split among tasks.

Rules: fields are separated by commas outside double quotes; inside quotes a
backslash followed by a quote or backslash stands for that character, and the
surrounding quotes are removed; an empty field or ``""`` is NULL; other values
keep their spaces and case. Blank or white-space-only lines and repeats of the
header are skipped. A line with an unclosed quote, or with a field count other
than the header's, is malformed: it is left out of the records and reported
with its reason.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A quoted section: a quote, then any non-quote/non-backslash characters or
# backslash-escaped characters, then the closing quote. Repeats are possessive, so
# that fields of any length are matched without recursion.
QUOTED = r'"(?:[^"\\]++|\\.)*+"'
# One field: unquoted characters other than comma and quote, or quoted sections.
FIELD = r'(?:[^,"]++|' + QUOTED + r')*+'
# A line whose every quote is closed.
BALANCED = r'^(?:[^"]++|' + QUOTED + r')*+$'
BLANK = r'^\s*$'

RECORD, HEADER, BLANK_LINE, HEADER_REPEAT = "record", "header", "blank", "header_repeat"
UNCLOSED_QUOTE, FIELD_COUNT = "unclosed_quote", "field_count"
MALFORMED = (UNCLOSED_QUOTE, FIELD_COUNT)


def raw_fields(line: Column) -> Column:
    """The line split at commas outside quotes (fields still quoted)."""
    quoted_path = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit("," + "(" + FIELD + ")"), 1)
    return F.when(line.contains('"'), quoted_path).otherwise(F.split(line, ",", -1))


def _unquote(field: Column) -> Column:
    parts = F.regexp_extract_all(field, F.lit("(" + QUOTED + '|[^"]+)'), 1)

    def strip_quotes(p: Column) -> Column:
        inner = F.substring(p, F.lit(2), F.length(p) - 2)
        return F.when(p.startswith('"'), F.regexp_replace(inner, r'\\(["\\])', "$1")).otherwise(p)

    return F.array_join(F.transform(parts, strip_quotes), "")


def field_values(fields: Column) -> Column:
    """Remove quotes and escapes from each raw field; empty becomes NULL."""
    def clean(f: Column) -> Column:
        value = F.when(f.contains('"'), _unquote(f)).otherwise(f)
        return F.when(value == "", F.lit(None).cast("string")).otherwise(value)
    return F.transform(fields, clean)


def balanced(line: Column) -> Column:
    return ~line.contains('"') | line.rlike(BALANCED)


def parse_header(spark, header_line: str | None) -> list[str]:
    """Column names of a header line, by the same rules as the records."""
    row = spark.range(1).select(field_values(raw_fields(F.lit(header_line))).alias("h")).first()
    return [str(v) for v in row["h"]]


def classify(line: Column, is_header: Column, header_line: Column, header_width: Column) -> Column:
    """Kind of each line: header, blank, header repeat, malformed reason or record."""
    return (F.when(is_header, F.lit(HEADER))
            .when(line.rlike(BLANK), F.lit(BLANK_LINE))
            .when(line == header_line, F.lit(HEADER_REPEAT))
            .when(~balanced(line), F.lit(UNCLOSED_QUOTE))
            .when(F.size(raw_fields(line)) != header_width, F.lit(FIELD_COUNT))
            .otherwise(F.lit(RECORD)))


def file_header(lines: DataFrame, rel_url: str) -> tuple[int | None, str | None]:
    """``(line_no, line)`` of one file's header; ``(None, None)`` when the file has no lines."""
    row = (lines.where(F.col("rel_url") == F.lit(rel_url))
           .agg(F.min("line_no").alias("no"), F.min_by("line", "line_no").alias("line")).first())
    return (row["no"], row["line"]) if row is not None else (None, None)


def file_lines(lines: DataFrame, rel_url: str, header_no: int, header_line: str) -> DataFrame:
    """One file's lines, each with its kind and parsed values."""
    names = parse_header(lines.sparkSession, header_line)
    mine = lines.where(F.col("rel_url") == F.lit(rel_url))
    kind = classify(F.col("line"), F.col("line_no") == F.lit(header_no), F.lit(header_line), F.lit(len(names)))
    return mine.withColumn("kind", kind).withColumn("expected_fields", F.lit(len(names)))


def csv_records(lines: DataFrame, rel_url: str) -> DataFrame:
    """The records of one file, one string column per header name.

    Raises LookupError when the file has no lines."""
    header_no, header_line = file_header(lines, rel_url)
    if header_no is None:
        raise LookupError(f"no lines for source file {rel_url!r}")
    return records_of(lines, rel_url, header_no, header_line)


def records_of(lines: DataFrame, rel_url: str, header_no: int, header_line: str) -> DataFrame:
    names = parse_header(lines.sparkSession, header_line)
    classified = file_lines(lines, rel_url, header_no, header_line)
    values = field_values(raw_fields(F.col("line")))
    good = classified.where(F.col("kind") == RECORD).select(values.alias("_v"))
    return good.select(*[F.get(F.col("_v"), i).alias(n) for i, n in enumerate(names)])


def with_headers(lines: DataFrame) -> DataFrame:
    """Every line with its file's header line, header line number and width.

    Headers are one row per file and stored before the join: Spark broadcasts
    them if they are small, and otherwise splits the lines of large files.
    """
    headers = (lines.groupBy("rel_url")
               .agg(F.min("line_no").alias("header_no"), F.min_by("line", "line_no").alias("header_line"))
               .withColumn("expected_fields", F.size(raw_fields(F.col("header_line")))))
    headers = headers.checkpoint(eager=True)
    return lines.join(headers, "rel_url")


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Malformed lines of every file, with reason and field counts."""
    joined = with_headers(lines)
    kind = classify(F.col("line"), F.col("line_no") == F.col("header_no"),
                    F.col("header_line"), F.col("expected_fields"))
    bad = joined.withColumn("reason", kind).where(F.col("reason").isin(*MALFORMED))
    found = F.when(F.col("reason") == FIELD_COUNT, F.size(raw_fields(F.col("line"))))
    return bad.select("rel_url", "line_no", "line", "reason",
                      F.col("expected_fields").cast("int").alias("expected_fields"),
                      found.cast("int").alias("found_fields"))


def parsed(lines: DataFrame) -> DataFrame:
    """Every line with what can be told without knowing its file's header:
    whether its quotes are closed, and its values."""
    line = F.col("line")
    return lines.select("*", balanced(line).alias("closed"), field_values(raw_fields(line)).alias("fields"))


def parsed_kind(header_no: Column, header_line: Column, width: Column) -> Column:
    """Kind of a parsed line, once the header is known; the same as ``classify``."""
    line = F.col("line")
    return (F.when(F.col("line_no") == header_no, F.lit(HEADER))
            .when(line.rlike(BLANK), F.lit(BLANK_LINE))
            .when(line == header_line, F.lit(HEADER_REPEAT))
            .when(~F.col("closed"), F.lit(UNCLOSED_QUOTE))
            .when(F.size("fields") != width, F.lit(FIELD_COUNT))
            .otherwise(F.lit(RECORD)))


def lines_schema() -> T.StructType:
    return T.StructType([T.StructField("rel_url", T.StringType()),
                         T.StructField("line_no", T.LongType()),
                         T.StructField("line", T.StringType())])


def records_with_known_header(lines: DataFrame, names: Sequence[str]) -> DataFrame:
    """Records of lines whose header is known in advance (streams): blank lines
    and header repeats are skipped, malformed lines left out."""
    header_line = ",".join(names)
    kind = classify(F.col("line"), F.lit(False), F.lit(header_line), F.lit(len(names)))
    values = field_values(raw_fields(F.col("line")))
    good = lines.where(kind == RECORD).select(values.alias("_v"))
    return good.select(*[F.get(F.col("_v"), i).alias(n) for i, n in enumerate(names)])


def known_header_malformed(lines: DataFrame, names: Sequence[str]) -> DataFrame:
    """Malformed lines of a stream whose header is known in advance."""
    header_line = ",".join(names)
    kind = classify(F.col("line"), F.lit(False), F.lit(header_line), F.lit(len(names)))
    found = F.when(kind == FIELD_COUNT, F.size(raw_fields(F.col("line"))))
    return (lines.withColumn("reason", kind).where(F.col("reason").isin(*MALFORMED))
            .select("rel_url", "line_no", "line", "reason",
                    F.lit(len(names)).cast("int").alias("expected_fields"),
                    found.cast("int").alias("found_fields")))
