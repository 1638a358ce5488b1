"""Invariants on the odd tables (NULLs, repeated rows and repeated keys)."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from strata.plans import gold, silver
from strata.sources.tables import bronze


@pytest.fixture(scope="module")
def odd_dir():
    return f"{os.environ['TEST_DATA_DIR'].rstrip('/')}/odd"


@pytest.fixture(scope="module")
def star(spark, odd_dir):
    return gold.build_gold(spark, odd_dir)


@pytest.mark.parametrize("entity,key,surrogate", [("bookings", "booking_id", "Dim_BookingKey"),
                                                  ("listings", "listing_id", "Dim_PropertiesKey"),
                                                  ("hosts", "host_id", "Dim_HostingsKey")])
def test_first_load_keys(star, entity, key, surrogate):
    dim = {"bookings": star.bookings, "listings": star.properties, "hosts": star.hosts}[entity]
    n = dim.count()
    assert dim.where(F.col(key).isNull()).count() == 0
    assert dim.select(key).distinct().count() == n
    keys = sorted(r[0] for r in dim.select(surrogate).collect())
    assert keys == list(range(1, n + 1))
    ranked = sorted((r[0], r[1]) for r in dim.select(key, surrogate).collect())
    assert [k for _, k in ranked] == list(range(1, n + 1))


def test_fact_one_row_per_active_booking(star):
    assert star.fact.count() == star.bookings.where("isActive").count()
    assert star.fact.select("Dim_BookingKey").distinct().count() == star.fact.count()


def test_null_keys_counted(spark, star, odd_dir):
    raw = bronze(spark, odd_dir, "bookings").where(F.col("booking_id").isNull()).count()
    assert star.null_keys["bookings"] == raw


@pytest.mark.parametrize("entity", ["bookings", "hosts", "listings"])
def test_silver_keeps_every_row(spark, odd_dir, entity):
    typed = silver.TYPERS[entity](bronze(spark, odd_dir, entity))
    assert typed.count() == bronze(spark, odd_dir, entity).count()
