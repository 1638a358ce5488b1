"""Silver layer: typed and enriched snapshots of the landed entities.

Each typing function is a pure DataFrame -> DataFrame projection (one
``withColumns`` per step), so Catalyst collapses the whole chain into a single
projection over the scan. Columns the job does not name pass through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.functions.casts import cast_date_columns, cast_int_columns
from strata.functions.sql_rules import date_sql, first_token_sql, int_sql, silver_bookings_sql, silver_hosts_sql, silver_listings_sql
from strata.functions.stamps import DEFAULT_RUN_TS, load_timestamp
from strata.functions.stays import stay_bucket
from strata.functions.text import first_token
from strata.operators.columns import drop_columns, rename_columns, select_columns
from strata.session import new_run_dir
from strata.sources.lake import Lake
from strata.sources.tables import bronze

# Columns typed by each entity's silver job.
BOOKING_INTS = ["listing_id", "nights_booked", "booking_amount", "cleaning_fee", "service_fee"]
BOOKING_DATES = ["booking_date", "created_at"]
HOST_INTS = ["host_id", "response_rate"]
HOST_DATES = ["host_since", "created_at"]
LISTING_INTS = ["listing_id", "host_id", "accommodates", "bedrooms", "bathrooms", "price_per_night"]
LISTING_DATES = ["created_at"]

# Silver host layout: picked and ordered host columns.
HOST_LAYOUT = ["host_id", "hosts_firstname", "host_name", "host_since", "is_superhost",
               "response_rate", "created_at"]


def type_bookings(df: DataFrame, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Five int casts, two date casts, stay label, change stamp, drop created_at."""
    out = cast_date_columns(cast_int_columns(df, BOOKING_INTS), BOOKING_DATES)
    out = out.withColumn("booking_details", stay_bucket("nights_booked"))
    return drop_columns(load_timestamp(out, run_ts), ["created_at"])


def type_hosts_unstamped(df: DataFrame) -> DataFrame:
    """Host typing before stamping: ints, dates and the first name."""
    out = cast_date_columns(cast_int_columns(df, HOST_INTS), HOST_DATES)
    return out.withColumn("hosts_firstname", first_token("host_name"))


def type_hosts(df: DataFrame, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Two int casts, two date casts, first name, change stamp, drop created_at."""
    return drop_columns(load_timestamp(type_hosts_unstamped(df), run_ts), ["created_at"])


def type_listings(df: DataFrame, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Six int casts, change stamp, drop created_at; other columns pass through."""
    out = cast_date_columns(cast_int_columns(df, LISTING_INTS), LISTING_DATES)
    return drop_columns(load_timestamp(out, run_ts), ["created_at"])


TYPERS = {"bookings": type_bookings, "hosts": type_hosts, "listings": type_listings}


def host_layout(df: DataFrame) -> DataFrame:
    """Typed hosts (unstamped, created_at as date) in the silver host layout."""
    return select_columns(type_hosts_unstamped(df), HOST_LAYOUT)


def host_layout_renamed(df: DataFrame) -> DataFrame:
    """The host layout with host_name renamed to hosts_fullname."""
    return rename_columns(host_layout(df), {"host_name": "hosts_fullname"})


def write_silver(lake: Lake, entity: str, bronze_df: DataFrame, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Type one entity and replace its silver snapshot (rows and schema)."""
    return lake.overwrite(TYPERS[entity](bronze_df, run_ts), "silver", entity)


def _silver_job(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    lake = Lake(spark, new_run_dir(spark, f"silver-{entity}"))
    return write_silver(lake, entity, bronze(spark, data_dir, entity))


def silver_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed bookings snapshot written to silver.bookings and read back."""
    return _silver_job(spark, data_dir, "bookings")


def silver_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed hosts snapshot written to silver.hosts and read back."""
    return _silver_job(spark, data_dir, "hosts")


def silver_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed listings snapshot written to silver.listings and read back."""
    return _silver_job(spark, data_dir, "listings")


# -- reference SQL (DuckDB, over the landed tables) ---------------------------------
SILVER_BOOKINGS_SQL = silver_bookings_sql("SELECT * FROM bronze_bookings")
SILVER_HOSTS_SQL = silver_hosts_sql("SELECT * FROM bronze_hosts", key=int_sql("host_id"))
SILVER_LISTINGS_SQL = silver_listings_sql("SELECT * FROM bronze_listings")
HOST_LAYOUT_SQL = (f"SELECT {int_sql('host_id')} AS host_id, {first_token_sql('host_name')} AS hosts_firstname, "
                   f"host_name, {date_sql('host_since')} AS host_since, is_superhost, "
                   f"{int_sql('response_rate')} AS response_rate, {date_sql('created_at')} AS created_at "
                   "FROM bronze_hosts")
HOST_LAYOUT_RENAMED_SQL = f"SELECT * RENAME (host_name AS hosts_fullname) FROM ({HOST_LAYOUT_SQL})"
