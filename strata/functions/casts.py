"""Lenient text-to-type casts used when typing landed (all-text) data.

All rules are built from Spark SQL expressions, so they run inside whole-stage
code generation and never leave the JVM. They are independent of
``spark.sql.ansi.enabled``: junk gives NULL instead of an error.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, IntegerType, StructType, TimestampType

# Accepted integer text after trimming: optional sign, digits with at most one
# dot, and at least one digit or dot (12, +7, -12.7, 12., .5, .).
INT_SHAPE = r"^[+-]?([0-9]+|[0-9]*\.[0-9]*)$"

# Text of these usual shapes is cast without further tests. (\z: nothing may follow.)
PLAIN_INT = r"^[0-9]{1,9}(?:\.[0-9]*)?\z"
PLAIN_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
PLAIN_STAMP = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# Accepted date text after trimming: yyyy, yyyy-m or yyyy-m-d (one or two digit
# month and day), optionally followed by a space or T and anything else.
DATE_SHAPE = r"(?s)^([0-9]{4})(?:-([0-9]{1,2})(?:-([0-9]{1,2}))?)?(?:[ T].*)?$"

# Layout of record stamps such as created_at.
STAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# White space stripped by the rules: space, tab, line feed, carriage return,
# vertical tab and form feed.
WHITE_SPACE = " \t\n\r\x0b\x0c"


def trim_ws(c: Column | str) -> Column:
    """Strip leading and trailing white space (not only U+0020)."""
    return F.trim(as_col(c), F.lit(WHITE_SPACE))


def lenient_int(c: Column | str) -> Column:
    """Text to 32-bit int: truncate any fraction, NULL for junk or overflow.

    ``' 12 '``, ``'12.'``, ``'12.7'`` give 12, ``'-12.7'`` gives -12, ``'.5'`` and
    ``'.'`` give 0; ``'1e3'``, ``'95%'``, ``'1,200'``, ``'$5'``, ``''`` and
    ``'2147483648'`` give NULL.
    """
    text = trim_ws(c)
    whole = F.regexp_extract(text, r"^([+-]?[0-9]*)", 1)
    digits = F.when(whole.isin("", "+", "-"), F.lit("0")).otherwise(whole)
    # The shape comes first: Spark's own cast also drops control characters.
    return (F.when(as_col(c).rlike(PLAIN_INT), F.substring_index(as_col(c), ".", 1).try_cast("int"))
            .when(text.rlike(INT_SHAPE), F.coalesce(text.try_cast("int"), digits.try_cast("int"))))


def lenient_date(c: Column | str) -> Column:
    """Text to date by the yyyy[-m[-d]] rule; impossible dates give NULL."""
    text = trim_ws(c)

    def part(i: int, default: str) -> Column:
        raw = F.regexp_extract(text, DATE_SHAPE, i)
        return F.when(raw == "", F.lit(default)).otherwise(raw).cast("int")

    stamp = F.try_make_timestamp_ntz(part(1, "0"), part(2, "1"), part(3, "1"),
                                     F.lit(0), F.lit(0), F.lit(0))
    # Inside the accepted shape Spark's own cast agrees wherever it succeeds; the
    # parts are assembled only for what it leaves (a time after yyyy or yyyy-m,
    # impossible dates).
    return (F.when(as_col(c).rlike(PLAIN_DATE), as_col(c).try_cast("date"))
            .when(text.rlike(DATE_SHAPE), F.coalesce(text.try_cast("date"), stamp.cast("date"))))


def read_stamp(c: Column | str) -> Column:
    """Record stamp text (yyyy-MM-dd HH:mm:ss) to timestamp; unreadable is NULL."""
    return (F.when(as_col(c).rlike(PLAIN_STAMP), as_col(c).try_cast("timestamp"))
            .otherwise(F.try_to_timestamp(as_col(c), F.lit(STAMP_FORMAT))))


def _text_columns(df: DataFrame, columns: Iterable[str]) -> list[str]:
    kinds = dict(df.dtypes)
    return [c for c in columns if kinds.get(c) == "string"]


def cast_int_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Cast the listed text columns to int in place; other columns are untouched.
    Columns that are already typed are left as they are."""
    present = _text_columns(df, columns)
    return df.withColumns({c: lenient_int(c) for c in present}) if present else df


def cast_date_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Cast the listed text columns to date in place, dropping any time part."""
    present = _text_columns(df, columns)
    return df.withColumns({c: lenient_date(c) for c in present}) if present else df


def _lenient(c: str, to: DataType) -> Column:
    if isinstance(to, IntegerType):
        return lenient_int(c)
    if isinstance(to, DateType):
        return lenient_date(c)
    if isinstance(to, TimestampType):
        return read_stamp(c)
    return F.col(c).try_cast(to)


def convert_to_schema(df: DataFrame, sink: StructType | Mapping[str, DataType] | None) -> DataFrame:
    """Convert text columns to a declared sink schema with lenient casts.

    Columns the sink schema does not name pass through unchanged, in input
    order. An empty or missing schema returns the input as it is.
    """
    if not sink:
        return df
    fields = {f.name: f.dataType for f in sink.fields} if isinstance(sink, StructType) else dict(sink)
    changes = {name: _lenient(name, to) for name, to in fields.items() if name in df.columns}
    return df.withColumns(changes) if changes else df
