"""Reports over the star schema (fact + active dimension versions).

Every report is a set of left equi-joins to active versions followed by one
``groupBy().agg()``; Spark aggregates partially before the shuffle, so a hot
group (one listing, one property manager) is combined in every task first.
Reports on bookings alone need no surrogate keys: they read the current typed
record of each booking without building a dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.stamps import DEFAULT_RUN_TS
from strata.operators.scd2 import active_versions
from strata.plans.gold import DIM_BOOKINGS_SQL, DIM_HOSTS_SQL, DIM_PROPERTIES_SQL, FACT_SQL, Gold, build_gold, load_source
from strata.sources.tables import bronze


def _bookings_with_keys(gold: Gold, *columns: str) -> DataFrame:
    """Fact rows with the listed columns of their active booking version."""
    b = active_versions(gold.bookings).select("Dim_BookingKey", *columns)
    return gold.fact.join(b, "Dim_BookingKey", "left")


def revenue_by_superhost(gold: Gold) -> DataFrame:
    """Bookings and revenue by the host's stored superhost text and stay label."""
    h = active_versions(gold.hosts).select("Dim_HostingsKey", "is_superhost")
    rows = _bookings_with_keys(gold, "booking_details", "booking_amount").join(h, "Dim_HostingsKey", "left")
    return (rows.groupBy("is_superhost", "booking_details")
            .agg(F.count(F.lit(1)).alias("bookings"),
                 F.sum("booking_amount").cast("bigint").alias("revenue")))


def by_bedrooms(gold: Gold) -> DataFrame:
    """Bookings, nights and revenue by the booked property's bedroom count."""
    p = active_versions(gold.properties).select("Dim_PropertiesKey", "bedrooms")
    rows = _bookings_with_keys(gold, "nights_booked", "booking_amount").join(p, "Dim_PropertiesKey", "left")
    return (rows.groupBy("bedrooms")
            .agg(F.count(F.lit(1)).alias("bookings"),
                 F.sum("nights_booked").cast("bigint").alias("nights"),
                 F.sum("booking_amount").cast("bigint").alias("revenue")))


def portfolio(gold: Gold) -> DataFrame:
    """Per host: active listings, bookings, nights and revenue (zeros when none)."""
    hosts = active_versions(gold.hosts).select("host_id", "Dim_HostingsKey")
    listings = (active_versions(gold.properties).where(F.col("host_id").isNotNull())
                .groupBy("host_id").agg(F.count(F.lit(1)).alias("listings")))
    sales = (_bookings_with_keys(gold, "nights_booked", "booking_amount")
             .where(F.col("Dim_HostingsKey").isNotNull())
             .groupBy("Dim_HostingsKey")
             .agg(F.count(F.lit(1)).alias("bookings"),
                  F.sum("nights_booked").alias("nights"),
                  F.sum("booking_amount").alias("revenue")))
    out = hosts.join(listings, "host_id", "left").join(sales, "Dim_HostingsKey", "left")
    return out.select("host_id",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                        for c in ("listings", "bookings", "nights", "revenue")])


def month_of(c: str):
    return F.trunc(F.col(c), "month").cast("date")


def revenue_by_month(bookings: DataFrame) -> DataFrame:
    """Per month of booking date (NULL dates form one group): bookings, nights,
    revenue and fees."""
    return (bookings.groupBy(month_of("booking_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("bookings"),
                 *[F.sum(c).cast("bigint").alias(n) for c, n in
                   (("nights_booked", "nights"), ("booking_amount", "revenue"),
                    ("cleaning_fee", "cleaning_fees"), ("service_fee", "service_fees"))]))


def nights_by_listing_month(bookings: DataFrame) -> DataFrame:
    """Per (listing, month): bookings and booked nights, the basis of occupancy."""
    b = bookings.where(F.col("listing_id").isNotNull() & F.col("booking_date").isNotNull())
    return (b.groupBy("listing_id", month_of("booking_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("bookings"),
                 F.sum("nights_booked").cast("bigint").alias("nights")))


def occupancy(bookings: DataFrame) -> DataFrame:
    """Per (listing, month): booked nights as a share of the days of the month.
    All nights count in the month of the booking date, and nothing is capped."""
    days = F.dayofmonth(F.last_day("month"))
    return (nights_by_listing_month(bookings)
            .select("listing_id", "month", "nights", days.alias("days"), (F.col("nights") / days).alias("occupancy")))


def orphans(bookings: DataFrame, properties: DataFrame) -> DataFrame:
    """Bookings whose listing is NULL or matches no property."""
    b = bookings.select("booking_id", "listing_id")
    known = properties.select("listing_id").where(F.col("listing_id").isNotNull()).distinct()
    missing = b.where(F.col("listing_id").isNull()).withColumn("reason", F.lit("null_listing"))
    unknown = (b.where(F.col("listing_id").isNotNull()).join(known, "listing_id", "left_anti")
               .select("booking_id", "listing_id").withColumn("reason", F.lit("unknown_listing")))
    return missing.unionByName(unknown)


def approx_listings_by_month(bookings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per month: exact bookings and an estimate of distinct listings (HyperLogLog++,
    relative standard deviation ``rsd``)."""
    b = bookings.where(F.col("listing_id").isNotNull() & F.col("booking_date").isNotNull())
    return (b.groupBy(month_of("booking_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("bookings"),
                 F.approx_count_distinct("listing_id", rsd).cast("bigint").alias("approx_listings")))


def approx_amount_percentiles(bookings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per stay label: count and approximate 50th/90th/99th percentile amounts
    (values present in the group; rank error at most n / ``accuracy``)."""
    b = bookings.where(F.col("booking_amount").isNotNull())
    q = F.percentile_approx("booking_amount", [0.5, 0.9, 0.99], accuracy)
    return (b.groupBy("booking_details")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("booking_details", "n",
                    *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(("p50", "p90", "p99"))]))


# -- jobs over the landed tables (first load at the default run time) ----------
def revenue_by_superhost_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings and revenue by superhost flag and stay length, through the star."""
    return revenue_by_superhost(build_gold(spark, data_dir, DEFAULT_RUN_TS))


def star_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings, nights and revenue by bedroom count, through the star."""
    return by_bedrooms(build_gold(spark, data_dir, DEFAULT_RUN_TS))


def host_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each host's listings, bookings, nights and revenue."""
    return portfolio(build_gold(spark, data_dir, DEFAULT_RUN_TS))


def _current(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    """The latest record of each business key, typed."""
    return load_source(bronze(spark, data_dir, entity), entity)


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings, nights, revenue and fees per month of booking date."""
    return revenue_by_month(_current(spark, data_dir, "bookings"))


def listing_nights_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings and nights per listing and month."""
    return nights_by_listing_month(_current(spark, data_dir, "bookings"))


def listing_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listing's occupancy per month."""
    return occupancy(_current(spark, data_dir, "bookings"))


def orphan_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings whose listing is NULL or unknown, with the reason."""
    return orphans(_current(spark, data_dir, "bookings"), _current(spark, data_dir, "listings"))


def approx_active_listings_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct booked listings per month."""
    return approx_listings_by_month(_current(spark, data_dir, "bookings"))


def approx_amount_percentiles_by_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile amounts per stay label."""
    return approx_amount_percentiles(_current(spark, data_dir, "bookings"))


# -- reference SQL (DuckDB, over the landed tables) ---------------------------------
_STAR_SQL = (f"FROM ({FACT_SQL}) f LEFT JOIN ({DIM_BOOKINGS_SQL}) b ON f.Dim_BookingKey = b.Dim_BookingKey "
             f"LEFT JOIN ({DIM_HOSTS_SQL}) h ON f.Dim_HostingsKey = h.Dim_HostingsKey "
             f"LEFT JOIN ({DIM_PROPERTIES_SQL}) p ON f.Dim_PropertiesKey = p.Dim_PropertiesKey")

REVENUE_BY_SUPERHOST_STAY_SQL = (
    "SELECT h.is_superhost, b.booking_details, COUNT(*) AS bookings, "
    f"CAST(SUM(b.booking_amount) AS BIGINT) AS revenue {_STAR_SQL} GROUP BY 1, 2")

BOOKINGS_BY_BEDROOMS_SQL = (
    "SELECT p.bedrooms, COUNT(*) AS bookings, CAST(SUM(b.nights_booked) AS BIGINT) AS nights, "
    f"CAST(SUM(b.booking_amount) AS BIGINT) AS revenue {_STAR_SQL} GROUP BY 1")

HOST_PORTFOLIO_SQL = (
    f"WITH h AS ({DIM_HOSTS_SQL}), "
    f"l AS (SELECT host_id, COUNT(*) AS n FROM ({DIM_PROPERTIES_SQL}) WHERE host_id IS NOT NULL GROUP BY 1), "
    f"s AS (SELECT f.Dim_HostingsKey, COUNT(*) AS n, SUM(b.nights_booked) AS nights, SUM(b.booking_amount) AS revenue "
    f"FROM ({FACT_SQL}) f JOIN ({DIM_BOOKINGS_SQL}) b ON f.Dim_BookingKey = b.Dim_BookingKey "
    f"WHERE f.Dim_HostingsKey IS NOT NULL GROUP BY 1) "
    "SELECT h.host_id, CAST(COALESCE(l.n, 0) AS BIGINT) AS listings, CAST(COALESCE(s.n, 0) AS BIGINT) AS bookings, "
    "CAST(COALESCE(s.nights, 0) AS BIGINT) AS nights, CAST(COALESCE(s.revenue, 0) AS BIGINT) AS revenue "
    "FROM h LEFT JOIN l ON h.host_id = l.host_id LEFT JOIN s ON h.Dim_HostingsKey = s.Dim_HostingsKey")

MONTHLY_REVENUE_SQL = (
    "SELECT CAST(date_trunc('month', booking_date) AS DATE) AS month, COUNT(*) AS bookings, "
    "CAST(SUM(nights_booked) AS BIGINT) AS nights, CAST(SUM(booking_amount) AS BIGINT) AS revenue, "
    "CAST(SUM(cleaning_fee) AS BIGINT) AS cleaning_fees, CAST(SUM(service_fee) AS BIGINT) AS service_fees "
    f"FROM ({DIM_BOOKINGS_SQL}) GROUP BY 1")

LISTING_NIGHTS_BY_MONTH_SQL = (
    "SELECT listing_id, CAST(date_trunc('month', booking_date) AS DATE) AS month, COUNT(*) AS bookings, "
    f"CAST(SUM(nights_booked) AS BIGINT) AS nights FROM ({DIM_BOOKINGS_SQL}) "
    "WHERE listing_id IS NOT NULL AND booking_date IS NOT NULL GROUP BY 1, 2")

LISTING_OCCUPANCY_SQL = (
    "SELECT listing_id, month, nights, CAST(day(last_day(month)) AS INTEGER) AS days, "
    f"nights / CAST(day(last_day(month)) AS DOUBLE) AS occupancy FROM ({LISTING_NIGHTS_BY_MONTH_SQL})")

ORPHAN_BOOKINGS_SQL = (
    f"SELECT booking_id, listing_id, 'null_listing' AS reason FROM ({DIM_BOOKINGS_SQL}) WHERE listing_id IS NULL "
    f"UNION ALL SELECT booking_id, listing_id, 'unknown_listing' FROM ({DIM_BOOKINGS_SQL}) b "
    f"WHERE listing_id IS NOT NULL AND listing_id NOT IN (SELECT listing_id FROM ({DIM_PROPERTIES_SQL}) "
    "WHERE listing_id IS NOT NULL)")
