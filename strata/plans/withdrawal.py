"""Take a faulty delivery back out of the star, as if it had never arrived.

The history itself tells how each dimension stood before the delivery: versions
opened since are left out, and those closed since are open again. The deliveries
that came later are then merged once more. So no older copy of a table is needed,
and names erased in the meantime stay erased."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import scd2
from strata.plans import deliveries, gold
from strata.session import run_concurrently
from strata.sources.csv_lines import csv_records
from strata.sources.lake import Lake
from strata.sources.tables import read_table


def replayed(lake: Lake, entity: str, run_ts, later: Sequence[tuple[DataFrame, object]]) -> DataFrame:
    """A stored dimension without the load of ``run_ts``. Every business key that
    remains keeps its surrogate key, also if the withdrawn load issued it."""
    spec = gold.SPECS[entity]
    key, issued = spec.surrogate_key, lake.snapshot(spec.database, spec.table)
    top = scd2.max_key(issued, key)
    dim = scd2.before_load(issued, run_ts)
    known = scd2.active_versions(issued).select(spec.business_key, key)
    for number, (lines, ts) in enumerate(later):
        if number:
            dim = dim.checkpoint()              # each merge reads the dimension several times
        source = gold.without_erased(lake, gold.load_source(csv_records(lines, gold.FEED_URLS[entity]), entity, ts), spec)
        mark, largest = scd2.target_stats(dim, spec)
        dim = scd2.merge(dim, source, spec, ts, unique=True, stats=(mark, max(top, largest or 0)), issued=known)
    return dim


def withdraw(lake: Lake, run_ts, later: Sequence[tuple[DataFrame, object]] = ()) -> DataFrame:
    """Withdraw the delivery loaded at ``run_ts`` from the dimensions and the fact.

    ``later`` holds the lines and run time of each delivery after it, in order. A
    column that only the withdrawn delivery brought stays, with NULL. The names in the
    catalog show the old star until all new tables are written; a call that was
    interrupted, or is repeated, ends with the same rows. Returns the fact."""
    def rewrite(entity: str) -> DataFrame:
        spec = gold.SPECS[entity]
        return lake.write_history(replayed(lake, entity, run_ts, later), spec.database, spec.table, F.col(scd2.ACTIVE),
                                  register=False, whole=True)
    bookings, listings, hosts = run_concurrently([lambda e=e: rewrite(e) for e in ("bookings", "listings", "hosts")])
    fact = lake.overwrite(gold.build_fact(bookings, listings, hosts), "gold", gold.FACT_TABLE)
    for spec in gold.SPECS.values():
        lake.read(spec.database, spec.table)            # points the name at the new version
    return fact


def delivery_withdrawal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings of the star after three loads, of which the second is withdrawn,
    and since when their booking, listing and host have stood as they do."""
    lake = deliveries.three_loads(spark, data_dir)
    withdraw(lake, gold.FEED_LOAD_TS, [(read_table(spark, data_dir, "later_lines"), deliveries.LATER_LOAD_TS)])
    return deliveries.star_rows(lake, ["booking_id", "nights_booked", "booking_amount"],
                                ["listing_id", "price_per_night", "bathrooms", "instant_book"],
                                ["host_id", "response_rate", "identity_verified"],
                                starts=["booking_start", "listing_start", "host_start"])
