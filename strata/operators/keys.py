"""Dense, repeatable surrogate keys.

Keys are ``base + rank`` of the business key in ascending order. A global
``row_number()`` would pull every row into one task, and
``monotonically_increasing_id()`` alone is sparse and depends on partitioning.
Instead the rows are range-partitioned and sorted by the business key, each
row's position inside its partition is taken, and the partition sizes (one
small row per partition) are summed into offsets that are broadcast back.
The partition count, not the data, bounds what reaches the driver.

Range boundaries come from sampling, so the partitioned rows are checkpointed
before they are counted: counts and positions then describe the same data,
and the lineage is cut (a lost executor re-reads the checkpoint).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import shared_dir

_POS_BITS = 33          # monotonically_increasing_id keeps the row position in its low 33 bits
_POS_MASK = (1 << _POS_BITS) - 1


def assign_dense_keys(df: DataFrame, order_column: str, key_column: str,
                      base: int = 0, partitions: int | None = None) -> DataFrame:
    """Add ``key_column`` = ``base`` + rank of ``order_column`` (unique, not NULL)."""
    shared_dir(df.sparkSession)
    # Without an explicit count adaptive execution may merge neighbouring
    # ranges, which keeps them contiguous and sized to the data.
    by = [F.col(order_column).asc()]
    ranged = ((df.repartitionByRange(partitions, *by) if partitions else df.repartitionByRange(*by))
              .sortWithinPartitions(F.col(order_column).asc())
              .withColumn("_seq", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    return _numbered(ranged, key_column, base)


def number_rows(stored: DataFrame, key_column: str, base: int = 0) -> DataFrame:
    """Add ``key_column`` = ``base`` + 1, 2, ... in the order in which the rows lie.
    Without a sort; ``stored`` must come straight from a checkpoint or a filter on it."""
    return _numbered(stored.withColumn("_seq", F.monotonically_increasing_id()), key_column, base)


def _numbered(ranged: DataFrame, key_column: str, base: int) -> DataFrame:
    part = F.shiftright(F.col("_seq"), _POS_BITS)
    # One small row per partition: the sizes are metadata, bounded by the
    # partition count, so they are summed on the driver and broadcast back.
    sizes = sorted(tuple(r) for r in ranged.groupBy(part.alias("_part")).count().collect())
    offsets, before = [], 0
    for number, rows in sizes:
        offsets.append((number, before))
        before += rows
    table = ranged.sparkSession.createDataFrame(offsets, "_part long, _before long")
    keyed = ranged.join(F.broadcast(table), part == F.col("_part"))
    key = F.lit(base).cast("bigint") + F.col("_before") + F.col("_seq").bitwiseAND(F.lit(_POS_MASK)) + 1
    return keyed.withColumn(key_column, key.cast("bigint")).drop("_seq", "_part", "_before")


def max_key(df: DataFrame | None, key_column: str) -> int:
    """Largest key issued so far; 0 when the table does not exist or is empty."""
    if df is None:
        return 0
    value = df.agg(F.max(key_column)).first()[0]
    return 0 if value is None else int(value)
