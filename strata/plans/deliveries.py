"""Later deliveries of the feeds, whose files may gain, lose and move columns.

A delivery is merged like any other load. Columns meet by name: new ones pass
through silver into the dimensions, and stored ones that the delivery lacks keep
their values. Closed versions stay in the files they were closed into."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.scd2 import END, START, active_versions
from strata.plans import gold
from strata.session import new_run_dir, run_concurrently
from strata.sources.lake import Lake
from strata.sources.tables import read_table

#: Run time of the delivery after that of ``gold.FEED_LOAD_TS``.
LATER_LOAD_TS = "2026-03-01 00:00:00"


def load_delivery(lake: Lake, lines: DataFrame, run_ts) -> DataFrame:
    """Merge the files of a delivery into the stored dimensions, then bring the
    stored fact up to date. Returns the fact."""
    dims = gold.apply_feeds(lake, lines, run_ts)
    return gold.refresh_fact(lake, gold.build_fact(dims["bookings"], dims["listings"], dims["hosts"]))


def three_loads(spark: SparkSession, data_dir: str) -> Lake:
    """The star after the landed tables, the feeds and their later delivery."""
    lake = Lake(spark, new_run_dir(spark, "deliveries"))
    gold.refresh_from_feeds(spark, data_dir, lake)
    load_delivery(lake, read_table(spark, data_dir, "later_lines"), LATER_LOAD_TS)
    return lake


def star_rows(lake: Lake, bookings: list[str], properties: list[str], hosts: list[str],
              starts: Sequence[str] = ()) -> DataFrame:
    """Each row of the fact with columns of its active booking, property and host;
    NULL where the fact has no such key or a dimension no such column. ``starts``
    names columns for the StartDate of the three, if wanted."""
    out = lake.snapshot("gold", gold.FACT_TABLE)
    for k, (spec, columns) in enumerate(((gold.BOOKINGS, bookings), (gold.PROPERTIES, properties), (gold.HOSTS, hosts))):
        active = active_versions(lake.read_open(spec.database, spec.table))
        values = [F.col(c) if c in active.columns else F.lit(None).cast("string").alias(c) for c in columns]
        values += [F.col(START).alias(c) for c in starts[k:k + 1]]
        out = out.join(active.select(spec.surrogate_key, *values), spec.surrogate_key, "left")
    return out.select(*bookings, *properties, *hosts, *starts)


def later_delivery_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings of the star after a delivery with other columns, with some of
    those that came, went and stayed."""
    return star_rows(three_loads(spark, data_dir), ["booking_id", "nights_booked", "booking_amount"],
                     ["listing_id", "price_per_night", "bathrooms", "instant_book"],
                     ["host_id", "response_rate", "identity_verified"])


def closed_versions(lake: Lake) -> DataFrame:
    """Every closed version of the stored dimensions: table_name, business_key as
    text, surrogate_key, StartDate and EndDate."""
    def closed(spec) -> DataFrame:
        return lake.read_closed(spec.database, spec.table).select(
            F.lit(spec.table).alias("table_name"), F.col(spec.business_key).cast("string").alias("business_key"),
            F.col(spec.surrogate_key).alias("surrogate_key"), START, END)
    first, *rest = run_concurrently([lambda s=s: closed(s) for s in gold.SPECS.values()])
    for other in rest:
        first = first.unionByName(other)
    return first


def version_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions that the loads of the star have closed."""
    return closed_versions(three_loads(spark, data_dir))
