"""The typing rules written as DuckDB SQL, for reference queries that state
what a job returns independently of Spark.

Each helper returns an SQL expression over a column expression ``x``.
"""

from __future__ import annotations

# Same shapes as the Spark rules in casts.py.
INT_SHAPE_SQL = r"^[+-]?([0-9]+|[0-9]*[.][0-9]*)$"
DATE_SHAPE_SQL = r"^([0-9]{4})(?:-([0-9]{1,2})(?:-([0-9]{1,2}))?)?(?:[ T].*)?$"
STAMP_FORMAT_SQL = "%Y-%m-%d %H:%M:%S"
RUN_TS_SQL = "TIMESTAMP '2026-01-01 00:00:00'"


def trim_sql(x: str) -> str:
    return f"trim({x}, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))"


def int_sql(x: str) -> str:
    """The lenient integer rule."""
    t = trim_sql(x)
    whole = f"regexp_extract({t}, '^([+-]?[0-9]*)', 1)"
    return (f"(CASE WHEN regexp_matches({t}, '{INT_SHAPE_SQL}') THEN TRY_CAST("
            f"CASE WHEN {whole} IN ('', '+', '-') THEN '0' ELSE {whole} END AS INTEGER) END)")


def date_sql(x: str) -> str:
    """The yyyy[-m[-d]] date rule."""
    t = trim_sql(x)

    def part(i: int) -> str:
        return f"CAST(COALESCE(NULLIF(regexp_extract({t}, '{DATE_SHAPE_SQL}', {i}), ''), '1') AS INTEGER)"

    text = f"printf('%04d-%02d-%02d', {part(1)}, {part(2)}, {part(3)})"
    return f"(CASE WHEN regexp_matches({t}, '{DATE_SHAPE_SQL}') THEN TRY_CAST({text} AS DATE) END)"


def stamp_sql(x: str) -> str:
    """Record stamp text to timestamp; unreadable is NULL."""
    return f"TRY_STRPTIME({x}, '{STAMP_FORMAT_SQL}')"


def first_token_sql(x: str) -> str:
    return f"(CASE WHEN {x} IS NULL THEN NULL ELSE split_part({x}, ' ', 1) END)"


def stay_sql(x: str) -> str:
    return (f"(CASE WHEN {x} < 5 THEN 'Short Stay' WHEN {x} <= 10 THEN 'Mid Stay' "
            f"ELSE 'Long Stay' END)")


def latest_sql(table: str, key: str, columns: list[str]) -> str:
    """Latest record per typed key ``key`` (an SQL expression, exposed as _k):
    newest created_at, NULL oldest, ties by ``columns`` descending NULLs last."""
    ties = ", ".join(f"{c} DESC NULLS LAST" for c in columns)
    return (f"SELECT * EXCLUDE (_rn) FROM (SELECT b.*, {key} AS _k, ROW_NUMBER() OVER ("
            f"PARTITION BY {key} ORDER BY {stamp_sql('created_at')} DESC NULLS LAST, {ties}) AS _rn "
            f"FROM {table} b WHERE {key} IS NOT NULL) WHERE _rn = 1")


HOST_COLUMNS = ["host_id", "host_name", "host_since", "is_superhost", "response_rate", "created_at"]
LISTING_COLUMNS = ["listing_id", "host_id", "accommodates", "bedrooms", "bathrooms", "price_per_night",
                   "property_type", "created_at"]
BOOKING_COLUMNS = ["booking_id", "listing_id", "booking_date", "nights_booked", "booking_amount",
                   "cleaning_fee", "service_fee", "created_at"]


def silver_hosts_sql(source: str, key: str = "host_id", stamp: str = RUN_TS_SQL) -> str:
    return (f"SELECT {key} AS host_id, host_name, {date_sql('host_since')} AS host_since, is_superhost, "
            f"{int_sql('response_rate')} AS response_rate, {first_token_sql('host_name')} AS hosts_firstname, "
            f"{stamp} AS last_updated FROM ({source})")


def silver_listings_sql(source: str, key: str | None = None, stamp: str = RUN_TS_SQL) -> str:
    lid = key or int_sql("listing_id")
    return (f"SELECT {lid} AS listing_id, {int_sql('host_id')} AS host_id, "
            f"{int_sql('accommodates')} AS accommodates, {int_sql('bedrooms')} AS bedrooms, "
            f"{int_sql('bathrooms')} AS bathrooms, {int_sql('price_per_night')} AS price_per_night, "
            f"property_type, {stamp} AS last_updated FROM ({source})")


def silver_bookings_sql(source: str, stamp: str = RUN_TS_SQL) -> str:
    return (f"SELECT booking_id, {int_sql('listing_id')} AS listing_id, {date_sql('booking_date')} AS booking_date, "
            f"{int_sql('nights_booked')} AS nights_booked, {int_sql('booking_amount')} AS booking_amount, "
            f"{int_sql('cleaning_fee')} AS cleaning_fee, {int_sql('service_fee')} AS service_fee, "
            f"{stay_sql(int_sql('nights_booked'))} AS booking_details, {stamp} AS last_updated FROM ({source})")


def first_load_sql(silver: str, key: str, surrogate: str) -> str:
    return (f"SELECT *, ROW_NUMBER() OVER (ORDER BY {key}) AS {surrogate}, {RUN_TS_SQL} AS StartDate, "
            f"CAST(NULL AS TIMESTAMP) AS EndDate, TRUE AS isActive FROM ({silver})")
