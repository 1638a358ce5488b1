"""Gold layer: type 2 dimensions and the keys-only booking fact.

A dimension load takes landed (bronze) rows, keeps the latest record per
business key, types it as silver, and either builds the dimension (first load)
or merges into the stored one. The fact carries the booking, property and host
surrogate keys of the active versions.

Joins to dimensions are left equi-joins on one key. Spark broadcasts a
dimension only when its stored size is under the broadcast threshold;
otherwise it shuffles, and adaptive execution splits skewed partitions (one
listing or one property manager can own a large share of the bookings).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from strata.functions.casts import lenient_int, read_stamp
from strata.functions.sql_rules import (BOOKING_COLUMNS, HOST_COLUMNS, LISTING_COLUMNS, first_load_sql,
                                        int_sql, latest_sql, silver_bookings_sql, silver_hosts_sql,
                                        silver_listings_sql, stamp_sql)
from strata.functions.stamps import DEFAULT_RUN_TS, ts_literal
from strata.operators import scd2
from strata.operators.columns import blank_where_listed
from strata.operators.dedupe import latest_per_key
from strata.operators.scd2 import DimensionSpec, active_versions
from strata.operators.upsert import check_unique_keys, scd1_upsert
from strata.plans.silver import TYPERS
from strata.session import new_run_dir, run_concurrently
from strata.sources.csv_lines import csv_records
from strata.sources.lake import BUCKET, Lake
from strata.sources.tables import BRONZE_COLUMNS, bronze, read_table

# Dimension definitions: business key, surrogate key and tracked columns.
HOSTS = DimensionSpec("host_id", "Dim_HostingsKey",
                      ("host_name", "host_since", "is_superhost", "response_rate", "hosts_firstname"),
                      table="dim_hosts", personal=("host_name", "hosts_firstname"))
PROPERTIES = DimensionSpec("listing_id", "Dim_PropertiesKey",
                           ("host_id", "accommodates", "bedrooms", "bathrooms", "price_per_night",
                            "property_type"),
                           table="dim_properties")
BOOKINGS = DimensionSpec("booking_id", "Dim_BookingKey",
                         ("listing_id", "booking_date", "nights_booked", "booking_amount",
                          "cleaning_fee", "service_fee", "booking_details"),
                         table="dim_bookings")

#: Tables of erasure requests: the business keys of whom each dimension must not name.
ERASED = "erased"

SPECS = {"hosts": HOSTS, "listings": PROPERTIES, "bookings": BOOKINGS}

# Reference SQL (DuckDB, over the landed tables) of the first-load dimensions and the fact.
DIM_HOSTS_SQL = first_load_sql(
    silver_hosts_sql(latest_sql("bronze_hosts", int_sql("host_id"), HOST_COLUMNS), key="_k"),
    "host_id", "Dim_HostingsKey")
DIM_PROPERTIES_SQL = first_load_sql(
    silver_listings_sql(latest_sql("bronze_listings", int_sql("listing_id"), LISTING_COLUMNS), key="_k"),
    "listing_id", "Dim_PropertiesKey")
DIM_BOOKINGS_SQL = first_load_sql(
    silver_bookings_sql(latest_sql("bronze_bookings", "booking_id", BOOKING_COLUMNS)),
    "booking_id", "Dim_BookingKey")

FACT_SQL = (f"SELECT b.Dim_BookingKey, p.Dim_PropertiesKey, h.Dim_HostingsKey "
            f"FROM ({DIM_BOOKINGS_SQL}) b LEFT JOIN ({DIM_PROPERTIES_SQL}) p ON b.listing_id = p.listing_id "
            f"LEFT JOIN ({DIM_HOSTS_SQL}) h ON p.host_id = h.host_id")
FACT_TABLE = "fact_listings"
FACT_KEYS = ["Dim_BookingKey", "Dim_PropertiesKey", "Dim_HostingsKey"]


def business_key(entity: str) -> Column:
    """The typed business key of a landed entity (booking ids stay text)."""
    if entity == "bookings":
        return F.col("booking_id")
    return lenient_int(SPECS[entity].business_key)


def latest_records(bronze_df: DataFrame, entity: str) -> DataFrame:
    """Latest landed record per business key (by created_at read as a
    timestamp, NULL or unreadable oldest; ties by the other columns as text,
    descending, NULLs last). Rows whose key is NULL are left out."""
    # Files may bring their columns in another order, and more of them: these decide last.
    usual = [c for c in BRONZE_COLUMNS[f"bronze_{entity}"] if c in bronze_df.columns]
    return latest_per_key(bronze_df, business_key(entity), read_stamp("created_at"),
                          usual + [c for c in bronze_df.columns if c not in usual], SPECS[entity].business_key)


def load_source(bronze_df: DataFrame, entity: str, run_ts=DEFAULT_RUN_TS,
                record_stamps: bool = False) -> DataFrame:
    """One typed silver row per business key, stamped with ``run_ts``, or with
    the record's own created_at when ``record_stamps`` is set."""
    latest = latest_records(bronze_df, entity)
    if not record_stamps:
        return TYPERS[entity](latest, run_ts)
    stamped = latest.withColumn("_record_ts", read_stamp("created_at"))
    typed = TYPERS[entity](stamped, run_ts)
    return typed.withColumn("last_updated", F.col("_record_ts")).drop("_record_ts")


def without_erased(lake: Lake, source: DataFrame, spec: DimensionSpec) -> DataFrame:
    """A load without the personal columns of whoever asked for their erasure."""
    if spec.personal and lake.exists(ERASED, spec.table):
        return blank_where_listed(source, F.col(spec.business_key), lake.snapshot(ERASED, spec.table), spec.personal)
    return source


def load_dimension(lake: Lake, source: DataFrame, spec: DimensionSpec, run_ts,
                   backdated_from=None, unique: bool = False, register: bool = True) -> DataFrame:
    """First load when the stored dimension is absent, else a type 2 merge.
    The mark is read from the stored dimension, never from memory. ``unique``
    says the source already holds one row per business key. Personal columns of
    whoever asked for their erasure stay empty."""
    source = without_erased(lake, source, spec)
    if spec.buckets:
        return _load_bucketed(lake, source, spec, run_ts, backdated_from, unique)
    if lake.exists(spec.database, spec.table):
        # Every key has an active version with its latest stamp, so the closed
        # ones are neither read nor written.
        target = lake.read_open(spec.database, spec.table)
        result = scd2.merge(target, source, spec, run_ts, backdated_from, unique=unique)
    else:
        result = scd2.initial_load(source, spec, run_ts, unique=unique)
    return lake.write_history(result, spec.database, spec.table, F.col(scd2.ACTIVE), register)


def _load_bucketed(lake: Lake, source: DataFrame, spec: DimensionSpec, run_ts, backdated_from,
                   unique: bool) -> DataFrame:
    """Load a dimension stored as hash buckets of its business key.

    Only the buckets holding a key of the (mark-filtered) load are read,
    merged and rewritten; the mark and the largest key still come from the
    whole stored dimension (two columns of it)."""
    db, name = spec.database, spec.table
    if not lake.exists(db, name):
        first = scd2.initial_load(source, spec, run_ts, unique=unique)
        return lake.write_buckets(first.withColumn(BUCKET, spec.bucket_of()), db, name, spec.buckets)
    stats = scd2.target_stats(lake.read(db, name), spec)
    mark = backdated_from if backdated_from is not None else (stats[0] or scd2.SENTINEL_TS)
    fresh = source.where(F.col(spec.change_column) > ts_literal(mark))
    touched = sorted(r[0] for r in fresh.select(spec.bucket_of().alias("b")).distinct().collect())
    if not touched:
        return lake.read(db, name)
    target = lake.read_buckets(db, name, touched)
    merged = scd2.merge(target, source, spec, run_ts, backdated_from, unique=unique, stats=stats)
    return lake.write_buckets(merged.withColumn(BUCKET, spec.bucket_of()), db, name, spec.buckets)


@dataclass
class DimensionBuild:
    table: DataFrame
    null_keys: int


def build_dimension(lake: Lake, bronze_df: DataFrame, entity: str, run_ts=DEFAULT_RUN_TS,
                    backdated_from=None) -> DimensionBuild:
    """Load one entity's dimension from landed rows and count the rows left
    out for a NULL key (observed during the write, no extra pass)."""
    spec = SPECS[entity]
    seen = Observation(f"null_keys_{entity}")
    observed = bronze_df.observe(seen, F.count(F.when(business_key(entity).isNull(), 1)).alias("n"))
    table = load_dimension(lake, load_source(observed, entity, run_ts), spec, run_ts, backdated_from,
                           unique=True)
    try:
        null_keys = int(seen.get.get("n", 0))
    except Exception:
        # The load was folded away (nothing newer than the mark), so the
        # observed scan never ran: count directly.
        null_keys = bronze_df.where(business_key(entity).isNull()).count()
    return DimensionBuild(table, null_keys)


def build_fact(bookings_dim: DataFrame, properties_dim: DataFrame, hosts_dim: DataFrame) -> DataFrame:
    """Booking, property and host keys of each active booking version.

    Only active versions join, so history never multiplies rows. A booking
    with no (or a NULL) listing keeps NULL property and host keys."""
    b = active_versions(bookings_dim).select("Dim_BookingKey", "listing_id")
    p = active_versions(properties_dim).select("listing_id", "host_id", "Dim_PropertiesKey")
    h = active_versions(hosts_dim).select("host_id", "Dim_HostingsKey")
    return b.join(p, "listing_id", "left").join(h, "host_id", "left").select(*FACT_KEYS)


#: Hash buckets of the stored fact (by booking key); 0 stores it as one
#: versioned folder. Buckets pay off when refreshes change few bookings: with
#: k changed keys spread at random, about B * (1 - exp(-k / B)) buckets are
#: rewritten, and writing buckets costs a shuffle by bucket.
FACT_BUCKETS = 0


def fact_bucket() -> Column:
    return F.pmod(F.xxhash64(F.col("Dim_BookingKey")), F.lit(FACT_BUCKETS)).cast("int")


def refresh_fact(lake: Lake, fact: DataFrame, database: str = "gold") -> DataFrame:
    """Create the fact on first load; afterwards upsert on Dim_BookingKey.

    Unbucketed, the upserted fact is written as a new version. Stored as hash
    buckets of the booking key (FACT_BUCKETS > 0), a refresh keeps
    the rows of ``fact`` that differ from the stored ones (a null-safe
    anti-join on the three keys), and only the buckets holding such rows are
    read, upserted and rewritten; the rest of the fact is left in place.
    Raises SourceKeyError when ``fact`` repeats a booking key."""
    # The fact is a three-way join: materialise it once, so the key check and
    # the write read the same rows instead of joining twice. Stored by column,
    # the check reads only the keys.
    staged = new_run_dir(lake.spark, "fact")
    fact.write.parquet(staged)
    fact = lake.spark.read.schema(fact.schema).parquet(staged)
    check_unique_keys(fact, ["Dim_BookingKey"])
    if not FACT_BUCKETS:
        if lake.exists(database, FACT_TABLE):
            current = lake.read(database, FACT_TABLE)
            upserted = scd1_upsert(current, fact, ["Dim_BookingKey"], checked=True)
            return lake.overwrite(upserted, database, FACT_TABLE)
        return lake.append(fact, database, FACT_TABLE)
    if not lake.exists(database, FACT_TABLE):
        return lake.write_buckets(fact.withColumn(BUCKET, fact_bucket()), database, FACT_TABLE, FACT_BUCKETS)
    current = lake.read(database, FACT_TABLE)
    same = F.lit(True)
    for k in FACT_KEYS:
        same = same & fact[k].eqNullSafe(current[k])
    changed = fact.join(current, same, "left_anti")
    touched = sorted(r[0] for r in changed.select(fact_bucket().alias("b")).distinct().collect())
    if not touched:
        return current
    part = lake.read_buckets(database, FACT_TABLE, touched)
    incoming = fact.where(fact_bucket().isin(touched))
    upserted = scd1_upsert(part, incoming, ["Dim_BookingKey"], checked=True)
    return lake.write_buckets(upserted.withColumn(BUCKET, fact_bucket()), database, FACT_TABLE, FACT_BUCKETS)


@dataclass
class Gold:
    lake: Lake
    bookings: DataFrame
    properties: DataFrame
    hosts: DataFrame
    fact: DataFrame
    null_keys: dict


def build_gold(spark: SparkSession, data_dir: str, run_ts=DEFAULT_RUN_TS, lake: Lake | None = None) -> Gold:
    """First load of the three dimensions and the fact from the bronze tables."""
    lake = lake or Lake(spark, new_run_dir(spark, "gold"))
    entities = ("hosts", "listings", "bookings")
    done = run_concurrently([lambda e=e: build_dimension(lake, bronze(spark, data_dir, e), e, run_ts)
                             for e in entities])
    builds = dict(zip(entities, done))
    fact = refresh_fact(lake, build_fact(builds["bookings"].table, builds["listings"].table,
                                         builds["hosts"].table))
    return Gold(lake, builds["bookings"].table, builds["listings"].table, builds["hosts"].table,
                fact, {e: b.null_keys for e, b in builds.items()})


def _dimension_job(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    lake = Lake(spark, new_run_dir(spark, SPECS[entity].table))
    return build_dimension(lake, bronze(spark, data_dir, entity), entity).table


def dim_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host dimension, first load: one active keyed version per host."""
    return _dimension_job(spark, data_dir, "hosts")


def dim_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Property dimension, first load: one active keyed version per listing."""
    return _dimension_job(spark, data_dir, "listings")


def dim_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Booking dimension, first load: one active keyed version per booking."""
    return _dimension_job(spark, data_dir, "bookings")


def fact_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys-only booking fact over first-load dimensions, stored in gold."""
    return build_gold(spark, data_dir).fact


# -- second loads from the feeds -------------------------------------------------
#: Source feed of each entity's later loads, relative to the source base.
FEED_URLS = {"bookings": "v1/feeds/bookings.csv", "hosts": "v1/feeds/hosts.csv",
             "listings": "v1/feeds/listings.csv"}
#: Run times of the first load and of the feed load.
FIRST_LOAD_TS = DEFAULT_RUN_TS
FEED_LOAD_TS = "2026-02-01 00:00:00"


def apply_feeds(lake: Lake, lines: DataFrame, run_ts, feed_urls: dict | None = None) -> dict:
    """Merge each entity's feed records into its stored dimension (all three
    before any fact work). Returns the dimensions after the load."""
    urls = feed_urls or FEED_URLS
    entities = ("hosts", "listings", "bookings")

    def merge_one(entity: str) -> DataFrame:
        source = load_source(csv_records(lines, urls[entity]), entity, run_ts)
        return load_dimension(lake, source, SPECS[entity], run_ts, unique=True)

    return dict(zip(entities, run_concurrently([lambda e=e: merge_one(e) for e in entities])))


@dataclass
class FeedRefresh:
    lake: Lake
    first_fact: DataFrame | None
    rebuilt_fact: DataFrame
    fact: DataFrame


def refresh_from_feeds(spark: SparkSession, data_dir: str, lake: Lake | None = None,
                       first_ts=FIRST_LOAD_TS, feed_ts=FEED_LOAD_TS, store_fact: bool = True) -> FeedRefresh:
    """First load from the bronze tables, then a second load from the feeds:
    dimensions merged, fact rebuilt from active versions and upserted.

    Without ``store_fact`` the stored fact stays as it was, for callers that
    merge the rebuilt one in another way."""
    lake = lake or Lake(spark, new_run_dir(spark, "fact-refresh"))
    if not lake.exists("gold", FACT_TABLE):
        build_gold(spark, data_dir, first_ts, lake)
    first_fact = None if store_fact else lake.snapshot("gold", FACT_TABLE)
    dims = apply_feeds(lake, read_table(spark, data_dir, "feed_lines"), feed_ts)
    rebuilt = build_fact(dims["bookings"], dims["listings"], dims["hosts"])
    return FeedRefresh(lake, first_fact, rebuilt, refresh_fact(lake, rebuilt) if store_fact else first_fact)


def fact_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The booking fact after a second load from the feeds."""
    return refresh_from_feeds(spark, data_dir).fact


def conditional_fact_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the rebuilt fact into the first-load fact on
    ``target.Dim_BookingKey >= source.Dim_BookingKey``. Raises
    AmbiguousMergeError, writing nothing, when a target row matches two
    source rows."""
    from strata.operators.upsert import conditional_merge
    refreshed = refresh_from_feeds(spark, data_dir, store_fact=False)
    merged = conditional_merge(refreshed.first_fact, refreshed.rebuilt_fact, "Dim_BookingKey")
    if not FACT_BUCKETS:
        return refreshed.lake.overwrite(merged, "gold", FACT_TABLE)
    return refreshed.lake.write_buckets(merged.withColumn(BUCKET, fact_bucket()), "gold", FACT_TABLE,
                                        FACT_BUCKETS, replace=True)


def active_version_keys(bookings_dim: DataFrame, properties_dim: DataFrame) -> DataFrame:
    """Each active booking with the key of the active version of its listing."""
    b = active_versions(bookings_dim).select("booking_id", "listing_id")
    p = active_versions(properties_dim).select("listing_id", "Dim_PropertiesKey")
    return b.join(p, "listing_id", "left").select("booking_id", "listing_id", "Dim_PropertiesKey")


# -- replays ---------------------------------------------------------------------
def replay_monthly(spark: SparkSession, lake: Lake, bronze_df: DataFrame, entity: str = "hosts") -> DataFrame:
    """Rebuild a dimension by loading its records month by month.

    Records with a key and a readable stamp are staged once, partitioned by
    month, so each monthly load reads only its partition. Month m is loaded at
    run_ts = the first instant of month m + 1; months whose run_ts is not after
    the stored dimension's mark are already loaded and skipped, so an
    interrupted replay resumes where it stopped and a repeated one changes
    nothing."""
    import datetime as dt
    spec = SPECS[entity]
    stamp = read_stamp("created_at")
    stage_path = f"{lake.root}/_replay/{entity}"
    staged = (bronze_df.where(business_key(entity).isNotNull() & stamp.isNotNull())
              .withColumn("_month", F.trunc(stamp, "month").cast("date")))
    staged.write.mode("overwrite").partitionBy("_month").parquet(stage_path)
    stage = spark.read.parquet(stage_path)
    months = sorted(r[0] for r in stage.select("_month").distinct().collect())
    mark = None
    if lake.exists(spec.database, spec.table):
        mark = lake.read(spec.database, spec.table).agg(F.max(spec.change_column)).first()[0]
    for month in months:
        nxt = dt.datetime(month.year + (month.month == 12), month.month % 12 + 1, 1)
        if mark is not None and nxt <= mark:
            continue
        rows = stage.where(F.col("_month") == F.lit(month)).drop("_month")
        load_dimension(lake, load_source(rows, entity, nxt), spec, nxt, unique=True, register=False)
    return lake.read(spec.database, spec.table)


def scd2_replay_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host history rebuilt by applying monthly loads through the type 2 merge."""
    lake = Lake(spark, new_run_dir(spark, "replay"))
    return replay_monthly(spark, lake, bronze(spark, data_dir, "hosts"), "hosts")


def first_load_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the host dimension twice under one name, the second time from a
    new session; report per run whether it was a first load and the row
    count read by name afterwards."""
    root = new_run_dir(spark, "catalog")
    rows = []
    for run, session in ((1, spark), (2, spark.newSession())):
        lake = Lake(session, root)
        first = not lake.exists(HOSTS.database, HOSTS.table)
        build_dimension(lake, bronze(session, data_dir, "hosts"), "hosts")
        rows.append((run, first, session.table(f"{HOSTS.database}.{HOSTS.table}").count()))
    return spark.createDataFrame(rows, "run int, first_load boolean, row_count bigint")


def warehouse_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the booking fact into the warehouse schema as a new table."""
    gold = build_gold(spark, data_dir)
    gold.lake.publish(gold.fact, "warehouse", FACT_TABLE)
    return spark.table(f"warehouse.{FACT_TABLE}")


# Reference SQL (DuckDB): the host history after replaying every month through
# the merge, stated in one pass. Each month's latest record per host opens a
# version at the first instant of the next month when its tracked values
# differ from the host's previous month in the data; keys follow (first month,
# host_id).
_MONTHLY_SQL = (
    f"SELECT * EXCLUDE (_rn) FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY _k, _m ORDER BY _ts DESC NULLS LAST, "
    + ", ".join(f"{c} DESC NULLS LAST" for c in HOST_COLUMNS)
    + f") AS _rn FROM (SELECT b.*, {int_sql('host_id')} AS _k, {stamp_sql('created_at')} AS _ts, "
    f"date_trunc('month', {stamp_sql('created_at')}) AS _m FROM bronze_hosts b "
    f"WHERE {int_sql('host_id')} IS NOT NULL AND {stamp_sql('created_at')} IS NOT NULL)) WHERE _rn = 1")
_MONTHLY_TYPED_SQL = silver_hosts_sql(_MONTHLY_SQL, key="_k", stamp="CAST(_m + INTERVAL 1 MONTH AS TIMESTAMP)")
_MONTHLY_OPENINGS_SQL = (
    "SELECT * EXCLUDE (_opens) FROM (SELECT *, (LAG(last_updated) OVER w IS NULL) OR "
    + " OR ".join(f"({c} IS DISTINCT FROM LAG({c}) OVER w)" for c in HOSTS.tracked)
    + f" AS _opens FROM ({_MONTHLY_TYPED_SQL}) WINDOW w AS (PARTITION BY host_id ORDER BY last_updated)) "
    "WHERE _opens")
REPLAY_HISTORY_SQL = (
    f"WITH v AS ({_MONTHLY_OPENINGS_SQL}), "
    "k AS (SELECT host_id, ROW_NUMBER() OVER (ORDER BY MIN(last_updated), host_id) AS Dim_HostingsKey "
    "FROM v GROUP BY host_id) "
    "SELECT v.host_id, host_name, host_since, is_superhost, response_rate, hosts_firstname, last_updated, "
    "k.Dim_HostingsKey, last_updated AS StartDate, "
    "LEAD(last_updated) OVER (PARTITION BY v.host_id ORDER BY last_updated) AS EndDate, "
    "LEAD(last_updated) OVER (PARTITION BY v.host_id ORDER BY last_updated) IS NULL AS isActive "
    "FROM v JOIN k ON v.host_id = k.host_id")
