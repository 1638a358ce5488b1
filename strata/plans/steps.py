"""Single-step jobs over the landed tables.

Each job applies one operator of the pipeline to a whole landed table, so the
step can be run, inspected and timed on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType

from strata.functions.casts import cast_date_columns, cast_int_columns, convert_to_schema, lenient_int, trim_ws
from strata.functions.sql_rules import (BOOKING_COLUMNS, HOST_COLUMNS, LISTING_COLUMNS, RUN_TS_SQL, date_sql,
                                        first_token_sql, int_sql, latest_sql, silver_bookings_sql,
                                        silver_hosts_sql, stamp_sql, stay_sql, trim_sql)
from strata.functions.stamps import DEFAULT_RUN_TS, load_timestamp
from strata.functions.stays import stay_bucket
from strata.functions.text import first_token
from strata.operators.columns import drop_columns
from strata.operators.dedupe import distinct_rows
from strata.operators.incremental import changed_since, high_water_mark
from strata.operators.keys import assign_dense_keys
from strata.operators.scd2 import empty_template, validity_columns
from strata.plans.gold import HOSTS, latest_records
from strata.plans.silver import LISTING_INTS, host_layout, host_layout_renamed, type_bookings, type_hosts
from strata.functions.casts import read_stamp
from strata.session import new_run_dir
from strata.sources.csv_lines import csv_records
from strata.sources.tables import BRONZE_COLUMNS, bronze, read_table

#: Default mark of the incremental selection jobs.
INCREMENTAL_MARK = "2025-07-01 00:00:00"


def host_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed hosts in the silver host layout (columns picked and ordered)."""
    return host_layout(bronze(spark, data_dir, "hosts"))


def host_columns_renamed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The silver host layout with host_name renamed to hosts_fullname."""
    return host_layout_renamed(bronze(spark, data_dir, "hosts"))


def bookings_without_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed bookings without created_at (an unknown column name is ignored)."""
    return drop_columns(bronze(spark, data_dir, "bookings"), ["created_at", "no_such_column"])


def host_first_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host names with the first name derived from them."""
    hosts = bronze(spark, data_dir, "hosts")
    return hosts.select("host_id", "host_name", first_token("host_name").alias("hosts_firstname"))


def booking_stay_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each booking's typed nights and stay-length label."""
    b = bronze(spark, data_dir, "bookings").select("booking_id", lenient_int("nights_booked").alias("nights_booked"))
    return b.withColumn("booking_details", stay_bucket("nights_booked"))


def stamped_listings(spark: SparkSession, data_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Landed listings with one processing time as their change column."""
    return load_timestamp(bronze(spark, data_dir, "listings"), run_ts)


def listings_int_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed listings with the numeric columns cast to int in place."""
    return cast_int_columns(bronze(spark, data_dir, "listings"), LISTING_INTS)


def hosts_date_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed hosts with host_since and created_at cast to date in place."""
    return cast_date_columns(bronze(spark, data_dir, "hosts"), ["host_since", "created_at"])


#: Sink schema of the booking copy job: the columns it types.
BOOKING_SINK_SCHEMA = {"listing_id": IntegerType(), "nights_booked": IntegerType(), "booking_date": DateType()}


def bookings_to_sink_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed bookings converted to the booking sink schema."""
    return convert_to_schema(bronze(spark, data_dir, "bookings"), BOOKING_SINK_SCHEMA)


def distinct_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed host rows without exact repeats."""
    return distinct_rows(bronze(spark, data_dir, "hosts"))


def latest_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest landed record per host."""
    return latest_records(bronze(spark, data_dir, "hosts"), "hosts")


def recent_bookings(spark: SparkSession, data_dir: str, mark: str = INCREMENTAL_MARK) -> DataFrame:
    """Landed bookings stamped strictly after the mark."""
    return changed_since(bronze(spark, data_dir, "bookings"), "created_at", mark)


def hosts_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest readable host stamp (sentinel when none) and rows read."""
    return high_water_mark(bronze(spark, data_dir, "hosts"), read_stamp("created_at"))


def booking_keys(spark: SparkSession, data_dir: str, base: int = 1000) -> DataFrame:
    """Dense 64-bit keys above ``base`` for every distinct booking id."""
    ids = bronze(spark, data_dir, "bookings").where(F.col("booking_id").isNotNull()).select("booking_id").distinct()
    return assign_dense_keys(ids, "booking_id", "sk", base=base).select("booking_id", "sk")


def opened_host_versions(spark: SparkSession, data_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Silver hosts with an open version on every row."""
    return validity_columns(type_hosts(bronze(spark, data_dir, "hosts"), run_ts), run_ts)


def host_dimension_template(spark: SparkSession, data_dir: str) -> DataFrame:
    """The empty host dimension with its final schema."""
    return empty_template(type_hosts(bronze(spark, data_dir, "hosts")), HOSTS)


def preview(df: DataFrame, key: str, n: int = 20) -> DataFrame:
    """The first ``n`` rows ordered by ``key`` then the other columns, NULLs last.

    Spark runs this as a per-partition top-n followed by a merge, never a full sort."""
    order = [F.col(key).asc_nulls_last()] + [F.col(c).asc_nulls_last() for c in df.columns if c != key]
    return df.orderBy(*order).limit(n)


def silver_bookings_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """First 20 silver bookings in booking id order."""
    return preview(type_bookings(bronze(spark, data_dir, "bookings")), "booking_id", 20)


def recent_bookings_sql(spark: SparkSession, data_dir: str, mark: str = INCREMENTAL_MARK) -> DataFrame:
    """Landed bookings after a bound mark, through a named view and SQL.

    The view is replaced on each run, so running twice in a session is safe."""
    query = ("SELECT * FROM srcbookings "
             "WHERE try_to_timestamp(created_at, 'yyyy-MM-dd HH:mm:ss') > to_timestamp(:mark)")
    result = None
    for _ in range(2):
        bronze(spark, data_dir, "bookings").createOrReplaceTempView("srcbookings")
        result = spark.sql(query, args={"mark": mark})
    return result


def hosts_with_feed(spark: SparkSession, data_dir: str, rel_url: str = "v1/feeds/hosts.csv") -> DataFrame:
    """Landed hosts plus the records of the hosts feed, aligned by name."""
    feed = csv_records(read_table(spark, data_dir, "feed_lines"), rel_url)
    return bronze(spark, data_dir, "hosts").unionByName(feed)


def bookings_parquet_copy(spark: SparkSession, data_dir: str, folder: str = "bronze/bookings",
                          file: str = "bookings.parquet") -> DataFrame:
    """Landed bookings written as Snappy Parquet at folder/file and read back."""
    target = f"{new_run_dir(spark, 'parquet-sink')}/{folder}/{file}"
    bronze(spark, data_dir, "bookings").write.mode("overwrite").option("compression", "snappy").parquet(target)
    return spark.read.parquet(target)


#: Layout of the clustered booking rewrite.
CLUSTER_COLUMNS = ["listing_id", "booking_date"]
CLUSTER_FILES = 16


def clustered_bookings(spark: SparkSession, data_dir: str, n_files: int = CLUSTER_FILES) -> DataFrame:
    """Silver bookings rewritten into ``n_files`` files clustered by listing and
    date, read back."""
    from strata.operators.clustering import rewrite
    target = f"{new_run_dir(spark, 'clustered')}/silver/bookings"
    rewrite(type_bookings(bronze(spark, data_dir, "bookings")), target, CLUSTER_COLUMNS, n_files)
    return spark.read.parquet(target)


#: Shares by listing, and files by booking date in each.
GRID = {"listing_id": 8, "booking_date": 8}


def bookings_in_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver bookings rewritten so that filters on the listing alone or on the
    date alone read few files, read back with the number of their file."""
    from strata.operators.clustering import rewrite_grid
    target = f"{new_run_dir(spark, 'grid')}/silver/bookings"
    rewrite_grid(type_bookings(bronze(spark, data_dir, "bookings")), target, GRID)
    return spark.read.parquet(target)


def profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, NULLs, blanks and distinct values for every column of every table.

    All columns are unpivoted into (table, column, value) and counted in two
    aggregations; the first combines repeated values map-side, so a column
    with few distinct values costs almost nothing to shuffle."""
    stacked = None
    for name, df in tables.items():
        cells = df.select(F.inline(F.array(*[
            F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"),
                     F.col(c).cast("string").alias("value")) for c in df.columns])))
        stacked = cells if stacked is None else stacked.unionByName(cells)
    per_value = stacked.groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    counted = per_value.groupBy("table_name", "column_name").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).cast("bigint").alias("nulls"),
        F.sum(F.when(trim_ws("value") == "", F.col("n")).otherwise(0)).cast("bigint").alias("blanks"),
        F.count("value").cast("bigint").alias("distinct_values"))
    # Every column has its row, also in a table without any.
    named = [(name, c) for name, df in tables.items() for c in df.columns]
    columns = stacked.sparkSession.createDataFrame(named, "table_name string, column_name string")
    return columns.join(counted, ["table_name", "column_name"], "left").fillna(0)


def bronze_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of every column of the three bronze tables."""
    return profile({name: read_table(spark, data_dir, name) for name in BRONZE_COLUMNS})



# -- reference SQL (DuckDB, over the landed tables) ---------------------------------
BOOKINGS_WITHOUT_STAMP_SQL = "SELECT * EXCLUDE (created_at) FROM bronze_bookings"
HOST_FIRST_NAMES_SQL = f"SELECT host_id, host_name, {first_token_sql('host_name')} AS hosts_firstname FROM bronze_hosts"
BOOKING_STAY_LABELS_SQL = (f"SELECT booking_id, {int_sql('nights_booked')} AS nights_booked, "
                           f"{stay_sql(int_sql('nights_booked'))} AS booking_details FROM bronze_bookings")
STAMPED_LISTINGS_SQL = f"SELECT *, {RUN_TS_SQL} AS last_updated FROM bronze_listings"
LISTINGS_INT_TYPED_SQL = ("SELECT " + ", ".join(
    f"{int_sql(c)} AS {c}" if c in LISTING_INTS else c for c in LISTING_COLUMNS) + " FROM bronze_listings")
HOSTS_DATE_TYPED_SQL = ("SELECT " + ", ".join(
    f"{date_sql(c)} AS {c}" if c in ("host_since", "created_at") else c for c in HOST_COLUMNS) + " FROM bronze_hosts")
BOOKINGS_TO_SINK_SCHEMA_SQL = ("SELECT " + ", ".join(
    f"{int_sql(c)} AS {c}" if c in ("listing_id", "nights_booked") else
    f"{date_sql(c)} AS {c}" if c == "booking_date" else c for c in BOOKING_COLUMNS) + " FROM bronze_bookings")
DISTINCT_HOSTS_SQL = "SELECT DISTINCT * FROM bronze_hosts"
LATEST_HOSTS_SQL = (f"SELECT _k AS host_id, host_name, host_since, is_superhost, response_rate, created_at "
                    f"FROM ({latest_sql('bronze_hosts', int_sql('host_id'), HOST_COLUMNS)})")
RECENT_BOOKINGS_SQL = (f"SELECT * FROM bronze_bookings WHERE {stamp_sql('created_at')} > "
                       f"TIMESTAMP '{INCREMENTAL_MARK}'")
HOSTS_MARK_SQL = (f"SELECT COALESCE(MAX({stamp_sql('created_at')}), TIMESTAMP '1800-01-01 00:00:00') AS last_load, "
                  "COUNT(*) AS rows_seen FROM bronze_hosts")
BOOKING_KEYS_SQL = ("SELECT booking_id, 1000 + ROW_NUMBER() OVER (ORDER BY booking_id) AS sk FROM "
                    "(SELECT DISTINCT booking_id FROM bronze_bookings WHERE booking_id IS NOT NULL)")
OPENED_HOST_VERSIONS_SQL = (f"SELECT *, {RUN_TS_SQL} AS StartDate, CAST(NULL AS TIMESTAMP) AS EndDate, "
                            f"TRUE AS isActive FROM ({silver_hosts_sql('SELECT * FROM bronze_hosts', key=int_sql('host_id'))})")
SILVER_BOOKINGS_PREVIEW_SQL = (
    f"SELECT * FROM ({silver_bookings_sql('SELECT * FROM bronze_bookings')}) ORDER BY booking_id NULLS LAST, "
    "listing_id NULLS LAST, booking_date NULLS LAST, nights_booked NULLS LAST, booking_amount NULLS LAST, "
    "cleaning_fee NULLS LAST, service_fee NULLS LAST, booking_details NULLS LAST, last_updated NULLS LAST LIMIT 20")
BRONZE_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{c}' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT({c}) AS nulls, "
    f"COUNT(*) FILTER (WHERE {trim_sql(c)} = '') AS blanks, COUNT(DISTINCT {c}) AS distinct_values FROM {table}"
    for table, columns in BRONZE_COLUMNS.items() for c in columns)
