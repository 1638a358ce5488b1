"""Readers for the landed tables of a data folder (one Parquet dataset each)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Landed bronze tables and their columns, all text.
BRONZE_COLUMNS = {
    "bronze_bookings": ["booking_id", "listing_id", "booking_date", "nights_booked",
                        "booking_amount", "cleaning_fee", "service_fee", "created_at"],
    "bronze_hosts": ["host_id", "host_name", "host_since", "is_superhost",
                     "response_rate", "created_at"],
    "bronze_listings": ["listing_id", "host_id", "accommodates", "bedrooms", "bathrooms",
                        "price_per_night", "property_type", "created_at"],
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table, ``<data_dir>/<name>.parquet``.

    Run times and stamps of these jobs are UTC, so the session clock is pinned
    to UTC before anything is read."""
    from strata.session import apply_job_conf
    apply_job_conf(spark)
    return spark.read.parquet(table_path(data_dir, name))


def bronze(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    """Read ``bronze_<entity>`` (bookings, hosts or listings)."""
    return read_table(spark, data_dir, f"bronze_{entity}")
