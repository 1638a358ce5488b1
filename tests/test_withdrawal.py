"""A withdrawn delivery leaves the star that would stand without it."""

from __future__ import annotations

import datetime as dt

from strata.operators import scd2
from strata.plans import deliveries, gold, withdrawal
from strata.sources.lake import Lake
from strata.sources.tables import read_table

DAYS = [dt.datetime(2024, 1, k) for k in range(1, 5)]
SPEC = scd2.DimensionSpec("id", "Key", ("price",))


def rows(df, columns=None):
    return sorted(map(repr, df.select(columns or df.columns).collect()))


def test_history_before_a_load(spark):
    """Undoing the latest loads gives each earlier state, row by row."""
    load = lambda values, day: spark.createDataFrame([(*v, day) for v in values], "id int, price int, last_updated timestamp")
    states = [scd2.initial_load(load([(1, 5), (2, 6)], DAYS[0]), SPEC, DAYS[0]).checkpoint()]
    for day, values in zip(DAYS[1:], ([(1, 7), (3, None)], [(1, 7), (2, None), (3, 1)], [(1, 8), (4, 4)])):
        states.append(scd2.merge(states[-1], load(values, day), SPEC, day).checkpoint())
    for day, state in zip(DAYS[1:], states):
        assert rows(scd2.before_load(states[-1], day)) == rows(state)
    assert not scd2.before_load(states[-1], DAYS[0]).count()


def test_withdrawal_equals_a_star_that_never_had_the_delivery(spark, small_dir, tmp_path):
    lake, other = deliveries.three_loads(spark, small_dir), Lake(spark, str(tmp_path))
    later = [(read_table(spark, small_dir, "later_lines"), deliveries.LATER_LOAD_TS)]
    keys = {s.table: dict(lake.read(s.database, s.table).select(s.business_key, s.surrogate_key).collect()) for s in gold.SPECS.values()}
    fact = withdrawal.withdraw(lake, gold.FEED_LOAD_TS, later)
    kept = {s.table: rows(lake.read(s.database, s.table)) for s in gold.SPECS.values()}

    gold.build_gold(spark, small_dir, gold.FIRST_LOAD_TS, other)
    deliveries.load_delivery(other, *later[0])
    for spec in gold.SPECS.values():
        got, want = (x.snapshot(spec.database, spec.table) for x in (lake, other))
        columns = [c for c in want.columns if c != spec.surrogate_key]
        assert set(got.columns) == set(want.columns) and rows(got, columns) == rows(want, columns)
        now = dict(got.select(spec.business_key, spec.surrogate_key).collect())
        assert now.items() <= keys[spec.table].items() and len(now) < len(keys[spec.table])
    names = (["booking_id", "nights_booked"], ["listing_id", "bathrooms"], ["host_id", "identity_verified"], ["b", "l", "h"])
    assert rows(deliveries.star_rows(lake, *names)) == rows(deliveries.star_rows(other, *names))

    again = withdrawal.withdraw(lake, gold.FEED_LOAD_TS, later)
    assert rows(again) == rows(fact)
    assert kept == {s.table: rows(lake.read(s.database, s.table)) for s in gold.SPECS.values()}
