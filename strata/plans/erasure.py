"""Names of hosts, erased on request from every layer and from stored history.

Requests are stored first, and every load of hosts honours them from then on. Then each
table is written anew without the names, and the versions before it are removed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.casts import lenient_int
from strata.operators.columns import blank_where_listed
from strata.operators.scd2 import ACTIVE, START
from strata.plans import gold, warehouse
from strata.plans.silver import type_hosts
from strata.sources.lake import Lake

SPEC = gold.HOSTS
LANDED, TYPED = ("bronze", "hosts"), ("silver", "hosts")
DIMENSION, COPY = (SPEC.database, SPEC.table), (warehouse.WAREHOUSE, SPEC.table)


def _without_names(lake: Lake, df: DataFrame) -> DataFrame:
    """Rows of any layer without the names that are to be erased."""
    if not lake.exists(gold.ERASED, SPEC.table):
        return df
    return blank_where_listed(df, lenient_int(F.col("host_id").cast("string")), lake.snapshot(gold.ERASED, SPEC.table), SPEC.personal)


def load_hosts(lake: Lake, landed: DataFrame, run_ts) -> None:
    """Take landed host rows through all layers: append them to bronze, type silver
    anew, merge the dimension and copy it to the warehouse."""
    landed = _without_names(lake, landed)
    rows = lake.snapshot(*LANDED).unionByName(landed, allowMissingColumns=True) if lake.exists(*LANDED) else landed
    lake.overwrite(type_hosts(lake.overwrite(rows, *LANDED), run_ts), *TYPED)
    gold.load_dimension(lake, gold.load_source(landed, "hosts", run_ts), SPEC, run_ts, unique=True)
    warehouse.publish(lake, SPEC.table)


def erase_hosts(lake: Lake, host_ids: DataFrame) -> list[str]:
    """Erase the names of the hosts in ``host_ids`` (one column; NULL and unknown ids
    erase nothing). Rows, keys and versions stay, and so do equal names of others.

    Returns folders of earlier runs that still hold names: only versions stored
    through this ``lake`` object are removed. Spark's own checkpoints aren't
    touched either. A call that was interrupted can be repeated."""
    asked = host_ids.select(F.col(host_ids.columns[0]).cast("int").alias(SPEC.business_key)).where("host_id is not null")
    if lake.exists(gold.ERASED, SPEC.table):
        asked = asked.union(lake.snapshot(gold.ERASED, SPEC.table))
    lake.overwrite(asked.distinct(), gold.ERASED, SPEC.table)
    for table in (LANDED, TYPED):
        lake.overwrite(_without_names(lake, lake.snapshot(*table)), *table)
    lake.write_history(_without_names(lake, lake.snapshot(*DIMENSION)), *DIMENSION, F.col(ACTIVE), whole=True)
    warehouse.publish(lake, SPEC.table)
    return [path for table in (LANDED, TYPED, DIMENSION, COPY) for path in lake.drop_replaced(*table)]


def named_hosts(lake: Lake) -> DataFrame:
    """Every stored host row of the four layers: layer, host_id, host_name,
    hosts_firstname and StartDate."""
    def rows(layer: str, df: DataFrame) -> DataFrame:
        own = {"host_id": lenient_int(F.col("host_id").cast("string")), "host_name": F.col("host_name")}
        for c, kind in (("hosts_firstname", "string"), (START, "timestamp")):
            own[c] = F.col(c) if c in df.columns else F.lit(None).cast(kind)
        return df.select(F.lit(layer).alias("layer"), *[v.alias(c) for c, v in own.items()])
    layers = [rows(table[0], lake.snapshot(*table)) for table in (LANDED, TYPED, DIMENSION)]
    return layers[0].union(layers[1]).union(layers[2]).union(rows(COPY[0], lake.read_parts(*COPY)))
