"""History jobs: host versions from record stamps, price intervals, as-of
reads of the dimension, point-in-time booking attributes and churn."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.casts import lenient_int, read_stamp
from strata.functions.sql_rules import (BOOKING_COLUMNS, HOST_COLUMNS, LISTING_COLUMNS, date_sql, first_token_sql,
                                        int_sql, latest_sql, stamp_sql)
from strata.operators import history as H
from strata.operators.scd2 import END, START
from strata.plans.gold import HOSTS, latest_records
from strata.plans.silver import type_hosts_unstamped
from strata.sources.tables import bronze

#: Instant of the default as-of read of the host dimension.
AS_OF = "2023-01-01 00:00:00"
#: Size of the churn report.
CHURN_TOP = 100

HOST_HISTORY_COLUMNS = ["host_id", "host_name", "host_since", "is_superhost", "response_rate",
                        "hosts_firstname", "last_updated", "Dim_HostingsKey", START, END, "isActive"]


def stamped_records(df: DataFrame, key: str) -> DataFrame:
    """Landed rows with a non-NULL typed key and a readable stamp, one row per
    (key, stamp) by the latest-record tie rule. ``_key`` and ``_stamp`` are
    added; the landed columns stay as text."""
    raw = df.columns
    src = (df.select(lenient_int(key).alias("_key"), read_stamp("created_at").alias("_stamp"), *raw)
           .where(F.col("_key").isNotNull() & F.col("_stamp").isNotNull()))
    return H.one_per_stamp(src, "_key", "_stamp", raw)


def host_versions(hosts: DataFrame) -> DataFrame:
    """Host versions without surrogate keys: one per run of unchanged tracked values."""
    records = stamped_records(hosts, "host_id")
    typed = (type_hosts_unstamped(records.drop("host_id").withColumnRenamed("_key", "host_id"))
             .withColumn("last_updated", F.col("_stamp")).drop("_stamp", "created_at"))
    return H.runs_to_versions(typed, "host_id", "last_updated", HOSTS.tracked)


def host_history(hosts: DataFrame) -> DataFrame:
    """Type 2 host history, keyed in the order of host ids."""
    return H.key_by_rank(host_versions(hosts), "host_id", HOSTS.surrogate_key).select(*HOST_HISTORY_COLUMNS)


def price_history(listings: DataFrame) -> DataFrame:
    """Validity intervals of each listing's nightly price."""
    records = stamped_records(listings, "listing_id")
    priced = records.select(F.col("_key").alias("listing_id"),
                            lenient_int("price_per_night").alias("price_per_night"),
                            F.col("_stamp").alias("stamp"))
    return H.intervals(priced, "listing_id", "stamp", ["price_per_night"])


def hosted_listings(listings: DataFrame, hosts: DataFrame) -> DataFrame:
    """One timeline per listing: its price and host, and that host's name, standing
    and response rate, as they stood from ``valid_from`` until ``valid_to``. Host
    values are NULL while the listing's host is missing or not yet known."""
    records = stamped_records(listings, "listing_id").select(
        F.col("_key").alias("listing_id"), F.col("_stamp").alias("stamp"),
        lenient_int("price_per_night").alias("price_per_night"), lenient_int("host_id").alias("host_id"))
    offers = H.intervals(records, "listing_id", "stamp", ["price_per_night", "host_id"])
    joined = H.overlap_join(offers, "host_id", "valid_from", "valid_to", host_versions(hosts), "host_id", START, END,
                            ["host_name", "is_superhost", "response_rate"])
    return joined.select("listing_id", "valid_from", "valid_to", "price_per_night", "host_id", "host_name",
                         "is_superhost", "response_rate")


def churn(history: DataFrame, top: int = CHURN_TOP) -> DataFrame:
    """Hosts with the most versions (ties by host id), ranked 1..top."""
    per_host = history.groupBy("host_id").agg(F.count(F.lit(1)).alias("versions"),
                                             F.min(START).alias("first_start"),
                                             F.max(START).alias("last_start"))
    leaders = per_host.orderBy(F.col("versions").desc(), F.col("host_id").asc()).limit(top)
    # At most ``top`` rows: ranking them in one task is bounded work.
    order = Window.orderBy(F.col("versions").desc(), F.col("host_id").asc())
    return leaders.withColumn("rank", F.row_number().over(order).cast("int"))


def point_in_time(bookings: DataFrame, listings: DataFrame, hosts: DataFrame) -> DataFrame:
    """Per booking (latest record, readable stamp t): the listing's price and host
    and that host's superhost flag as they stood at t."""
    events = (latest_records(bookings, "bookings")
              .select("booking_id", F.col("listing_id").cast("string").alias("_lid"),
                      read_stamp("created_at").alias("_t"))
              .select("booking_id", lenient_int("_lid").alias("listing_id"), "_t")
              .where(F.col("_t").isNotNull()))
    lstates = stamped_records(listings, "listing_id").select(
        F.col("_key").alias("listing_id"), F.col("_stamp").alias("stamp"),
        lenient_int("price_per_night").alias("price_then"), lenient_int("host_id").alias("host_id_then"))
    hstates = stamped_records(hosts, "host_id").select(
        F.col("_key").alias("host_id"), F.col("_stamp").alias("stamp"),
        F.col("is_superhost").alias("superhost_then"))
    with_listing = H.as_of_join(events, "listing_id", "_t", lstates, "listing_id", "stamp", None,
                                ["price_then", "host_id_then"])
    with_host = H.as_of_join(with_listing, "host_id_then", "_t", hstates, "host_id", "stamp", None,
                             ["superhost_then"])
    return with_host.select("booking_id", "listing_id", "price_then", "host_id_then", "superhost_then")


# -- jobs over a data folder ---------------------------------------------------
def host_history_from_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full type 2 host history built from record stamps."""
    return host_history(bronze(spark, data_dir, "hosts"))


def listing_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listing's nightly price as validity intervals."""
    return price_history(bronze(spark, data_dir, "listings"))


def host_listing_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who ran each listing, at what price and with what standing, at every moment."""
    return hosted_listings(bronze(spark, data_dir, "listings"), bronze(spark, data_dir, "hosts"))


def dimension_as_of(spark: SparkSession, data_dir: str, instant: str = AS_OF) -> DataFrame:
    """The host dimension as it stood at ``instant``."""
    v = H.as_of(host_history(bronze(spark, data_dir, "hosts")), instant)
    return v.select("host_id", *HOSTS.tracked, HOSTS.surrogate_key)


def version_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hosts whose tracked attributes changed most often."""
    return churn(host_history(bronze(spark, data_dir, "hosts")))


def point_in_time_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing price, host and superhost flag valid when each booking was made."""
    return point_in_time(bronze(spark, data_dir, "bookings"), bronze(spark, data_dir, "listings"),
                         bronze(spark, data_dir, "hosts"))


# -- reference SQL (DuckDB, over the landed tables) ---------------------------------
def _per_stamp_sql(table: str, key: str, columns: list[str]) -> str:
    """Rows with a typed key (_k) and readable stamp (_ts), one per (key, stamp)."""
    k, ts = int_sql(key), stamp_sql("created_at")
    ties = ", ".join(f"{c} DESC NULLS LAST" for c in columns)
    return (f"SELECT * EXCLUDE (_rn) FROM (SELECT b.*, {k} AS _k, {ts} AS _ts, ROW_NUMBER() OVER ("
            f"PARTITION BY {k}, {ts} ORDER BY {ties}) AS _rn FROM {table} b "
            f"WHERE {k} IS NOT NULL AND {ts} IS NOT NULL) WHERE _rn = 1")


_HOST_STAMPS_SQL = (
    f"SELECT _k AS host_id, host_name, {date_sql('host_since')} AS host_since, is_superhost, "
    f"{int_sql('response_rate')} AS response_rate, {first_token_sql('host_name')} AS hosts_firstname, "
    f"_ts AS last_updated FROM ({_per_stamp_sql('bronze_hosts', 'host_id', HOST_COLUMNS)})")
_HOST_OPENINGS_SQL = (
    f"SELECT * EXCLUDE (_opens) FROM (SELECT *, (LAG(last_updated) OVER w IS NULL) OR "
    + " OR ".join(f"({c} IS DISTINCT FROM LAG({c}) OVER w)" for c in HOSTS.tracked)
    + f" AS _opens FROM ({_HOST_STAMPS_SQL}) WINDOW w AS (PARTITION BY host_id ORDER BY last_updated)) WHERE _opens")
HOST_HISTORY_SQL = (
    "SELECT host_id, host_name, host_since, is_superhost, response_rate, hosts_firstname, last_updated, "
    "DENSE_RANK() OVER (ORDER BY host_id) AS Dim_HostingsKey, last_updated AS StartDate, "
    "LEAD(last_updated) OVER (PARTITION BY host_id ORDER BY last_updated) AS EndDate, "
    "LEAD(last_updated) OVER (PARTITION BY host_id ORDER BY last_updated) IS NULL AS isActive "
    f"FROM ({_HOST_OPENINGS_SQL})")
DIMENSION_AS_OF_SQL = (
    "SELECT host_id, host_name, host_since, is_superhost, response_rate, hosts_firstname, Dim_HostingsKey "
    f"FROM ({HOST_HISTORY_SQL}) WHERE StartDate <= TIMESTAMP '{AS_OF}' "
    f"AND (EndDate IS NULL OR TIMESTAMP '{AS_OF}' < EndDate)")
VERSION_CHURN_SQL = (
    "SELECT host_id, versions, first_start, last_start, "
    "CAST(ROW_NUMBER() OVER (ORDER BY versions DESC, host_id) AS INTEGER) AS rank FROM ("
    "SELECT host_id, COUNT(*) AS versions, MIN(StartDate) AS first_start, MAX(StartDate) AS last_start "
    f"FROM ({HOST_HISTORY_SQL}) GROUP BY 1 ORDER BY versions DESC, host_id LIMIT {CHURN_TOP})")
_PRICE_STAMPS_SQL = (f"SELECT _k AS listing_id, {int_sql('price_per_night')} AS price_per_night, _ts AS stamp "
                     f"FROM ({_per_stamp_sql('bronze_listings', 'listing_id', LISTING_COLUMNS)})")
LISTING_PRICE_HISTORY_SQL = (
    "SELECT listing_id, price_per_night, stamp AS valid_from, "
    "LEAD(stamp) OVER (PARTITION BY listing_id ORDER BY stamp) AS valid_to FROM ("
    "SELECT * FROM (SELECT *, (LAG(stamp) OVER w IS NULL) OR (price_per_night IS DISTINCT FROM "
    f"LAG(price_per_night) OVER w) AS _opens FROM ({_PRICE_STAMPS_SQL}) "
    "WINDOW w AS (PARTITION BY listing_id ORDER BY stamp)) WHERE _opens)")
_OFFERS_SQL = (
    "SELECT *, LEAD(stamp) OVER (PARTITION BY listing_id ORDER BY stamp) AS ends FROM (SELECT *, (LAG(stamp) OVER w IS NULL) "
    "OR (price_per_night IS DISTINCT FROM LAG(price_per_night) OVER w) OR (host_id IS DISTINCT FROM LAG(host_id) OVER w) AS _opens "
    f"FROM (SELECT _k AS listing_id, _ts AS stamp, {int_sql('price_per_night')} AS price_per_night, {int_sql('host_id')} AS host_id "
    f"FROM ({_per_stamp_sql('bronze_listings', 'listing_id', LISTING_COLUMNS)})) WINDOW w AS (PARTITION BY listing_id ORDER BY stamp)) "
    "WHERE _opens")
HOST_LISTING_TIMELINE_SQL = (
    f"WITH o AS ({_OFFERS_SQL}), h AS ({HOST_HISTORY_SQL}), f AS (SELECT host_id, MIN(StartDate) AS begins FROM h GROUP BY 1) "
    "SELECT o.listing_id, GREATEST(o.stamp, h.StartDate) AS valid_from, LEAST(o.ends, h.EndDate) AS valid_to, "
    "o.price_per_night, o.host_id, h.host_name, h.is_superhost, h.response_rate FROM o JOIN h ON o.host_id = h.host_id "
    "AND (h.EndDate IS NULL OR o.stamp < h.EndDate) AND (o.ends IS NULL OR h.StartDate < o.ends) "
    "UNION ALL SELECT o.listing_id, o.stamp, LEAST(o.ends, f.begins), o.price_per_night, o.host_id, NULL, NULL, NULL "
    "FROM o LEFT JOIN f ON o.host_id = f.host_id WHERE f.begins IS NULL OR o.stamp < f.begins")
POINT_IN_TIME_SQL = (
    f"WITH bk AS (SELECT booking_id, {int_sql('listing_id')} AS listing_id, {stamp_sql('created_at')} AS t "
    f"FROM ({latest_sql('bronze_bookings', 'booking_id', BOOKING_COLUMNS)}) WHERE {stamp_sql('created_at')} IS NOT NULL), "
    f"ls AS (SELECT _k AS lid, _ts AS ts, {int_sql('price_per_night')} AS price_then, {int_sql('host_id')} AS host_id_then "
    f"FROM ({_per_stamp_sql('bronze_listings', 'listing_id', LISTING_COLUMNS)})), "
    f"hs AS (SELECT _k AS hid, _ts AS ts, is_superhost AS superhost_then "
    f"FROM ({_per_stamp_sql('bronze_hosts', 'host_id', HOST_COLUMNS)})), "
    "bl AS (SELECT bk.*, ls.price_then, ls.host_id_then FROM bk ASOF LEFT JOIN ls ON bk.listing_id = ls.lid AND bk.t >= ls.ts) "
    "SELECT bl.booking_id, bl.listing_id, bl.price_then, bl.host_id_then, hs.superhost_then "
    "FROM bl ASOF LEFT JOIN hs ON bl.host_id_then = hs.hid AND bl.t >= hs.ts")
