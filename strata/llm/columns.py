"""Views of Arrow text columns as flat byte arrays, so that a whole batch of
texts is handled by a few array operations, and small Spark helpers."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import new_run_dir

#: Texts are handled in slices of about this many bytes, whatever the batch
#: size is, so that the arrays derived from them stay small.
SLICE_BYTES = 4 << 20
#: Bytes that Spark hands to a Python worker at once; by default it counts rows,
#: and ten thousand long texts would fill its memory.
BATCH_BYTES = 8 << 20


def bound_batches(spark: SparkSession) -> None:
    """Let the session cut Arrow batches by bytes, for queries from here on."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text or binary column one after another, and the offset
    of each value (one more than there are values). NULL counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_binary(column.type) else "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if len(column) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def binaries(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A binary column over ``data`` whose values lie between ``offsets`` (bytes)."""
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1,
                                 [None, pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
                                  pa.py_buffer(np.ascontiguousarray(data))])


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``size`` bytes of ``column``; a
    longer value makes a batch of its own."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = flat(batch.column(column))
        start = 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1)
            yield batch.slice(start, stop - start)
            start = stop


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of each (start, length), one after another."""
    ends = np.cumsum(lengths)
    if not len(ends) or not ends[-1]:
        return np.zeros(0, np.int64)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1])


def texts_of(df: DataFrame, key: str, text: str) -> DataFrame:
    """Only the key and the text (NULL: empty), under fixed names, so that
    other columns of the caller never clash with the ones added here."""
    bound_batches(df.sparkSession)
    return df.select(F.col(f"`{key}`").cast("long").alias("doc_id"),
                     F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))


def stored(df: DataFrame, label: str, compression: str = "zstd") -> DataFrame:
    """Write ``df`` once to the shared folder and read it back: later steps
    then see the same rows, also after executors were lost."""
    spark = df.sparkSession
    bound_batches(spark)
    path = f"{new_run_dir(spark, label)}-{uuid.uuid4().hex[:8]}"
    df.write.option("compression", compression).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small_table(spark: SparkSession, rows: list, schema: str) -> DataFrame:
    """A broadcast table of a few rows."""
    return F.broadcast(spark.createDataFrame(rows, schema))
