"""Arrival reports over landed bookings: late records and revisions.

Incremental loads skip rows stamped at or before the mark, so records that
arrive long after their booking date, and bookings that are landed again with
new values, decide how much a load must look back. Both reports are
aggregations over the whole landed table, combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.casts import lenient_date, lenient_int, read_stamp
from strata.functions.sql_rules import date_sql, int_sql, stamp_sql
from strata.sources.tables import bronze

#: A record is late when it lands this many days or more after its booking date.
LATE_DAYS = 30


def late_arrivals(bookings: DataFrame, late_days: int = LATE_DAYS) -> DataFrame:
    """Per month of arrival (record stamp): records with a readable stamp and
    booking date, how many arrived ``late_days`` or more after the booking
    date, and the largest such lag in days."""
    stamp = read_stamp("created_at")
    lag = F.datediff(F.to_date(stamp), lenient_date("booking_date"))
    rows = (bookings.select(F.trunc(stamp, "month").cast("date").alias("month"), lag.alias("lag"))
            .where(F.col("month").isNotNull() & F.col("lag").isNotNull()))
    late = F.col("lag") >= late_days
    return rows.groupBy("month").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(late, 1)).alias("late_records"),
        F.max(F.when(late, F.col("lag"))).cast("int").alias("max_lag_days"))


def _changed(c: str):
    """Values of a column differ within the group (NULL counts as a value)."""
    some_null = (F.count(F.lit(1)) > F.count(c)) & (F.count(c) > 0)
    return (F.coalesce(F.min(c) != F.max(c), F.lit(False)) | some_null)


def revisions(bookings: DataFrame) -> DataFrame:
    """Bookings landed with more than one distinct record: how many records,
    the first and last stamp, and whether the stay or the amount changed.
    Exact repeats collapse first (map-side), then records group by booking."""
    distinct = bookings.where(F.col("booking_id").isNotNull()).distinct()
    typed = distinct.select("booking_id", read_stamp("created_at").alias("stamp"),
                            lenient_int("nights_booked").alias("nights"),
                            lenient_int("booking_amount").alias("amount"))
    per_booking = typed.groupBy("booking_id").agg(
        F.count(F.lit(1)).alias("records"), F.min("stamp").alias("first_stamp"),
        F.max("stamp").alias("last_stamp"), _changed("nights").alias("nights_changed"),
        _changed("amount").alias("amount_changed"))
    return per_booking.where(F.col("records") > 1)


def late_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late-arriving booking records per month of arrival."""
    return late_arrivals(bronze(spark, data_dir, "bookings"))


def booking_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings landed more than once with different values."""
    return revisions(bronze(spark, data_dir, "bookings"))


# -- reference SQL (DuckDB, over the landed tables) ---------------------------------
_LAG_SQL = f"date_diff('day', {date_sql('booking_date')}, CAST({stamp_sql('created_at')} AS DATE))"
LATE_BOOKINGS_SQL = (
    "SELECT month, COUNT(*) AS records, COUNT(*) FILTER (WHERE lag >= 30) AS late_records, "
    "CAST(MAX(lag) FILTER (WHERE lag >= 30) AS INTEGER) AS max_lag_days FROM ("
    f"SELECT CAST(date_trunc('month', {stamp_sql('created_at')}) AS DATE) AS month, {_LAG_SQL} AS lag "
    "FROM bronze_bookings) WHERE month IS NOT NULL AND lag IS NOT NULL GROUP BY 1")


def _changed_sql(c: str) -> str:
    return (f"(COALESCE(MIN({c}) <> MAX({c}), FALSE) OR (COUNT(*) > COUNT({c}) AND COUNT({c}) > 0))")


BOOKING_REVISIONS_SQL = (
    "SELECT booking_id, COUNT(*) AS records, MIN(stamp) AS first_stamp, MAX(stamp) AS last_stamp, "
    f"{_changed_sql('nights')} AS nights_changed, {_changed_sql('amount')} AS amount_changed FROM ("
    f"SELECT booking_id, {stamp_sql('created_at')} AS stamp, {int_sql('nights_booked')} AS nights, "
    f"{int_sql('booking_amount')} AS amount FROM (SELECT DISTINCT * FROM bronze_bookings "
    "WHERE booking_id IS NOT NULL)) GROUP BY booking_id HAVING COUNT(*) > 1")
