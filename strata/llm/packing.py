"""Packing of documents into training sequences: concatenate and cut.

All token ids stand in one long row, each document closed by an end id, and
the row is cut every ``length`` ids; only the last sequence needs padding. Two
passes give each document its place: the first stores ids and their running
total within each partition, then one number per partition is summed into
global offsets, and the second pass cuts every document on its own. A document
across a cut appears as one piece in each sequence it reaches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import tokens
from strata.llm.columns import binaries, flat, ranges, slices, stored, texts_of

SEQUENCE_LENGTH = 1024
END_ID = 0


def token_rows(docs: DataFrame, path: str, end_id: int) -> DataFrame:
    """Ids of every document (two bytes each if the vocabulary allows), with
    its partition and the number of ids before it there."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        size = tokens.load(path)[0].get_vocab_size()
        kind = np.uint16 if max(size, end_id + 1) <= 1 << 16 else np.uint32
        for batch in slices(batches, "text"):
            ids, n = tokens.with_end(*tokens.encode(path, batch.column("text")), end_id)
            ends = np.cumsum(n)
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "part": pa.array(np.full(len(n), part, np.int32)),
                "before": pa.array(before + ends - n), "n_tokens": pa.array(n),
                "ids": binaries(ids.astype(kind), np.append(0, ends) * kind().itemsize).cast(pa.binary())})
            before += int(ends[-1])
    return docs.mapInArrow(run, "doc_id long, part int, before long, n_tokens long, ids binary")


def pack(df: DataFrame, path: str, key: str = "doc_id", text: str = "text",
         length: int = SEQUENCE_LENGTH, end_id: int = END_ID) -> DataFrame:
    """Every document's pieces: doc_id, start (its ids before the piece),
    length, ids (little-endian 32-bit), doc_tokens, sequence_id, offset.

    A NULL text counts as empty and yields its end id alone; equal or NULL keys
    are packed like any others; no rows give no pieces. Other columns are left out."""
    rows = stored(token_rows(texts_of(df, key, text), path, end_id), "packing")
    # One number per partition reaches the driver, however many rows there are.
    totals = sorted((r.part, r.n) for r in rows.groupBy("part").agg(F.sum("n_tokens").alias("n")).collect())
    offsets = dict(zip([p for p, _ in totals], np.cumsum([0] + [n for _, n in totals]).tolist()))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "ids"):
            n = batch.column("n_tokens").to_numpy()
            data, places = flat(batch.column("ids"))
            ids = data.view(np.uint16 if places[-1] == 2 * n.sum() else np.uint32).astype("<u4")
            first = (np.array([offsets[p] for p in batch.column("part").to_pylist()], np.int64)
                     + batch.column("before").to_numpy())
            pieces = (first + n - 1) // length - first // length + 1
            doc = np.repeat(np.arange(len(n)), pieces)
            sequence = ranges(first // length, pieces)
            begin = np.maximum(first[doc], sequence * length)
            size = np.minimum((first + n)[doc], (sequence + 1) * length) - begin
            yield pa.record_batch({
                "doc_id": batch.column("doc_id").take(pa.array(doc)), "start": pa.array(begin - first[doc]),
                "length": pa.array(size), "ids": binaries(ids, np.append(0, np.cumsum(size)) * 4).cast(pa.binary()),
                "doc_tokens": pa.array(n[doc]), "sequence_id": pa.array(sequence),
                "offset": pa.array(begin - sequence * length)})
    return rows.mapInArrow(cut, "doc_id long, start long, length long, ids binary, doc_tokens long, "
                                "sequence_id long, offset long")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in 1024-token sequences, with a
    checksum of its ids."""
    pieces = pack(spark.read.parquet(f"{data_dir}/documents.parquet"), tokens.tokenizer_path())
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
