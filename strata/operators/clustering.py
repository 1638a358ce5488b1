"""Clustered rewrites: a set number of files, each covering one key range.

Range partitioning samples the clustering columns and cuts them into
contiguous ranges, so a hot key is split by the next column (a busy listing's
bookings spread over files by date). Rows are sorted inside each file, which
keeps Parquet min/max statistics tight for pruning.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.keys import assign_dense_keys


def clustered(df: DataFrame, cluster_by: Sequence[str], n_files: int) -> DataFrame:
    """``df`` laid out in ``n_files`` range partitions sorted by ``cluster_by``
    (NULLs first)."""
    order = [F.col(c).asc_nulls_first() for c in cluster_by]
    return df.repartitionByRange(n_files, *order).sortWithinPartitions(*order)


def rewrite(df: DataFrame, path: str, cluster_by: Sequence[str], n_files: int) -> None:
    """Write ``df`` to ``path`` as ``n_files`` clustered Parquet files."""
    clustered(df, cluster_by, n_files).write.mode("errorifexists").parquet(path)


def in_grid(df: DataFrame, splits: dict[str, int], file_column: str = "file_no") -> DataFrame:
    """Number the files that rows go to, so that a filter on any one of the columns
    needs few of them.

    Rows are cut into equal shares by the first column, each share by the next
    one, and so on; a file is one cell of that grid. Cuts follow row counts, and
    rows with equal values are told apart by a hash, so a value that fills a third
    of the table is spread over as many files as any other third."""
    total, cells, cell = df.count(), 1, F.lit(0)
    out = df.withColumn(file_column, cell)
    for column, parts in splits.items():
        cells *= parts
        place = F.struct(F.col(file_column), F.col(column), F.xxhash64(*df.columns).alias("_h"))
        ranked = assign_dense_keys(out.withColumn("_at", place), "_at", "_rank")
        out = ranked.withColumn(file_column, F.floor((F.col("_rank") - 1) * cells / max(total, 1)).cast("int")).drop("_at", "_rank")
    return out


def rewrite_grid(df: DataFrame, path: str, splits: dict[str, int], file_column: str = "file_no") -> None:
    """Write ``df`` to ``path`` as one file per cell of the grid, in folders named
    by ``file_column``, sorted for tight statistics inside the files."""
    files = math.prod(splits.values())
    (in_grid(df, splits, file_column).repartition(files, file_column).sortWithinPartitions(file_column, *splits)
     .write.partitionBy(file_column).mode("errorifexists").parquet(path))
