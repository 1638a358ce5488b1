"""The whole flow: manifest files to bronze, typed silver, gold dimensions and
fact, and warehouse copies, all at one run time.

Each stage is its own set of distributed jobs; stages hand over through
written tables, which also cuts lineage between them.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.stamps import DEFAULT_RUN_TS
from strata.plans.gold import FACT_TABLE, build_dimension, build_fact, refresh_fact
from strata.plans.ingest import ingest
from strata.plans.silver import write_silver
from strata.session import run_concurrently
from strata.sources import paths
from strata.sources.lake import Lake
from strata.sources.tables import BRONZE_COLUMNS

log = logging.getLogger(__name__)

ENTITIES = ("bookings", "hosts", "listings")
DIMENSIONS = {"bookings": "dim_bookings", "listings": "dim_properties", "hosts": "dim_hosts"}


def bronze_folder(spark: SparkSession, root: str, entity: str) -> DataFrame:
    """Every Parquet dataset under ``root/bronze/<entity>``, however nested;
    folder names never become columns."""
    return spark.read.option("recursiveFileLookup", "true").parquet(f"{root.rstrip('/')}/bronze/{entity}")


def entity_of(columns: list[str]) -> str | None:
    """The entity whose columns these are: the one that most of them belong to
    (None if its key is missing). Files may gain, lose and reorder columns."""
    shared = {e: len(set(columns) & set(BRONZE_COLUMNS[f"bronze_{e}"])) for e in ENTITIES}
    best = max(ENTITIES, key=lambda e: shared[e])
    return best if BRONZE_COLUMNS[f"bronze_{best}"][0] in columns else None


def read_datasets(spark: SparkSession, root: str, entity: str) -> DataFrame:
    """All records of an entity under its bronze folder, aligned by column name;
    columns beyond the usual ones stay, as text. What counts is what a dataset
    holds now. One that holds something else (an entry that points a feed at the
    wrong folder) is left out with a warning."""
    folder = f"{root.rstrip('/')}/bronze/{entity}"
    columns = BRONZE_COLUMNS[f"bronze_{entity}"]
    out = spark.createDataFrame([], ", ".join(f"{c} string" for c in columns))
    for name in paths.list_dirs(spark, folder):
        found = spark.read.option("recursiveFileLookup", "true").parquet(f"{folder}/{name}")
        if entity_of(found.columns) != entity:
            log.warning("%s/%s holds no %s and is not used: %s", folder, name, entity, found.columns)
            continue
        texts = found.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in found.columns])
        out = out.unionByName(texts, allowMissingColumns=True)
    return out


def run(spark: SparkSession, manifest: DataFrame, lines: DataFrame, root: str,
        run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Ingest, then silver, gold and warehouse. Returns one row per written
    table: layer, table_name, row_count. Failed ingest entries are reported in
    the ingest audit (written beside bronze) and do not block the rest."""
    lake = Lake(spark, root)
    landed = ingest(spark, manifest, lines, root)
    lake.overwrite(landed.audit(), "bronze", "_ingest_audit")
    bronze = {e: read_datasets(spark, root, e) for e in ENTITIES}
    counts = [("bronze", e, n) for e, n in
              zip(ENTITIES, run_concurrently([lambda e=e: bronze[e].count() for e in ENTITIES]))]
    silver = run_concurrently([lambda e=e: write_silver(lake, e, bronze[e], run_ts).count() for e in ENTITIES])
    counts += [("silver", e, n) for e, n in zip(ENTITIES, silver)]
    built = run_concurrently([lambda e=e: build_dimension(lake, bronze[e], e, run_ts).table for e in ENTITIES])
    dims = dict(zip(ENTITIES, built))
    counts += [("gold", DIMENSIONS[e], dims[e].count()) for e in ENTITIES]
    fact = refresh_fact(lake, build_fact(dims["bookings"], dims["listings"], dims["hosts"]))
    counts.append(("gold", FACT_TABLE, fact.count()))
    gold_tables = {DIMENSIONS[e]: dims[e] for e in ENTITIES}
    gold_tables[FACT_TABLE] = fact
    published = run_concurrently([lambda n=n, t=t: lake.publish(t, "warehouse", n).count()
                                  for n, t in gold_tables.items()])
    counts += [("warehouse", n, c) for n, c in zip(gold_tables, published)]
    return spark.createDataFrame(counts, "layer string, table_name string, row_count bigint")
