"""A stored report of bookings per month and superhost flag, kept current load by load.

Beside the report lies a finer table of totals per month, flag and listing, to which
each load only adds its changes. After a
load, the bookings whose own version, listing or host is new are looked up twice:
in the star that the totals were made from, and in the present one. What they
gave before is taken off, what they give now is added, and only report rows
with a difference are worked out again. Distinct listings stay exact, because a
listing counts as long as its own total holds a booking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.stamps import ts_literal
from strata.operators.scd2 import START
from strata.plans import deliveries, gold
from strata.plans.reports import month_of
from strata.session import new_run_dir
from strata.sources.lake import Lake
from strata.sources.tables import read_table

DATABASE, REPORT, TOTALS = "reports", "bookings_by_month_and_flag", "bookings_by_month_flag_and_listing"
GROUP = ["month", "is_superhost"]
CELL = [*GROUP, gold.PROPERTIES.surrogate_key]
#: Totals of a cell. The known ones count values that aren't NULL, so that a sum can become NULL again.
SUMS = ["bookings", "nights", "nights_known", "revenue", "revenue_known"]
NUMBERS = ["bookings", "listings", "nights", "revenue"]
STAR = [gold.FACT_TABLE, *[spec.table for spec in gold.SPECS.values()]]


def _given(lake: Lake, fact: DataFrame, star: dict[str, str], sign: int) -> DataFrame:
    """What rows of the fact add to their cells (``sign`` 1) or take off them (-1)."""
    bookings = lake.read_open("gold", gold.BOOKINGS.table, star[gold.BOOKINGS.table]).select(
        "Dim_BookingKey", month_of("booking_date").alias("month"), "nights_booked", "booking_amount")
    hosts = lake.read_open("gold", gold.HOSTS.table, star[gold.HOSTS.table]).select("Dim_HostingsKey", "is_superhost")
    rows = fact.join(bookings, "Dim_BookingKey", "left").join(hosts, "Dim_HostingsKey", "left")
    known = lambda c: F.col(c).isNotNull().cast("int")
    values = [F.lit(1), F.coalesce("nights_booked", F.lit(0)), known("nights_booked"),
              F.coalesce("booking_amount", F.lit(0)), known("booking_amount")]
    return rows.select(*CELL, *[(v * sign).cast("bigint").alias(c) for v, c in zip(values, SUMS)])


def _affected(lake: Lake, star: dict[str, str], since) -> DataFrame:
    """Rows of the fact whose booking, listing or host has a version opened after ``since``."""
    fact = lake.read_version(star[gold.FACT_TABLE])
    if since is None:
        return fact
    hit = F.lit(False)
    for spec in gold.SPECS.values():
        opened = lake.read_open("gold", spec.table, star[spec.table]).where(F.col(START) > ts_literal(since))
        fact = fact.join(opened.select(spec.surrogate_key, F.lit(True).alias(f"_{spec.table}")), spec.surrogate_key, "left")
        hit = hit | F.col(f"_{spec.table}").isNotNull()
    return fact.where(hit).select(*gold.FACT_KEYS)


def _cells(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*CELL).agg(*[F.sum(c).alias(c) for c in SUMS])


def _same_group(a: str, b: str):
    return F.col(f"{a}.month").eqNullSafe(F.col(f"{b}.month")) & F.col(f"{a}.is_superhost").eqNullSafe(F.col(f"{b}.is_superhost"))


def follow_load(lake: Lake, run_ts) -> DataFrame:
    """Bring the stored report up to date after the load of ``run_ts``; returns it.

    month, is_superhost, bookings, listings, nights, revenue and last_change, the
    latest load that altered the row. Loads must come in the order of their run
    times and remove no booking; one that was left out is caught up with the next.
    The report is written before the totals, so a run that stops between them, or
    is repeated, ends with the same rows."""
    star = {table: lake.current_path("gold", table) for table in STAR}
    first = not lake.exists(DATABASE, TOTALS)
    followed = None if first else lake.read_open(DATABASE, TOTALS).select("followed", "loaded").first()
    affected = _affected(lake, star, followed and followed.loaded)
    moves = _given(lake, affected, star, 1)
    if followed:
        earlier = lake.read_version(followed.followed[gold.FACT_TABLE]).join(affected, "Dim_BookingKey", "left_semi")
        moves = moves.unionByName(_given(lake, earlier, followed.followed, -1))
    moved = F.greatest(*[F.abs(c) for c in SUMS]) > 0
    moves = _cells(moves).where(moved).checkpoint()
    if followed and moves.isEmpty():
        return lake.snapshot(DATABASE, REPORT)

    groups = moves.select(*GROUP).distinct()
    cells = moves
    if followed:
        earlier = lake.read_closed(DATABASE, TOTALS).select(*CELL, *SUMS)
        cells = _cells(earlier.alias("c").join(groups.alias("g"), _same_group("c", "g"), "left_semi").unionByName(moves))
    total = lambda c: F.when(F.sum(f"{c}_known") > 0, F.sum(c)).alias(c)
    fresh = (cells.where("bookings > 0").groupBy(*GROUP)
             .agg(F.sum("bookings").alias("bookings"), F.count(CELL[-1]).alias("listings"), total("nights"), total("revenue")))
    now = ts_literal(run_ts)
    if lake.exists(DATABASE, REPORT):
        stored = lake.snapshot(DATABASE, REPORT)
        same = F.col("s.last_change").isNotNull()
        for c in NUMBERS:
            same = same & F.col(f"f.{c}").eqNullSafe(F.col(f"s.{c}"))
        mended = (fresh.alias("f").join(stored.alias("s"), _same_group("f", "s"), "left")
                  .select("f.*", F.when(same, F.col("s.last_change")).otherwise(now).alias("last_change")))
        report = stored.alias("s").join(groups.alias("g"), _same_group("s", "g"), "left_anti").unionByName(mended)
    else:
        report = fresh.withColumn("last_change", now)
    report = lake.overwrite(report, DATABASE, REPORT)
    origin = F.create_map(*[F.lit(x) for pair in star.items() for x in pair])
    # Changes are never altered again; the one open row says which star they lead to.
    mark = lake.spark.range(1).select(origin.alias("followed"), now.alias("loaded"))
    lake.write_history(moves.unionByName(mark, allowMissingColumns=True), DATABASE, TOTALS, F.col("followed").isNotNull())
    return report


def maintained_star_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report after the landed tables, the feeds and their later delivery, kept
    current after each of these loads."""
    lake = Lake(spark, new_run_dir(spark, "upkeep"))
    gold.build_gold(spark, data_dir, gold.FIRST_LOAD_TS, lake)
    follow_load(lake, gold.FIRST_LOAD_TS)
    gold.refresh_from_feeds(spark, data_dir, lake)
    follow_load(lake, gold.FEED_LOAD_TS)
    deliveries.load_delivery(lake, read_table(spark, data_dir, "later_lines"), deliveries.LATER_LOAD_TS)
    return follow_load(lake, deliveries.LATER_LOAD_TS)
