"""Token ids in compressed binary files.

A file is a row of segments, each followed by one line break. A segment holds
whole documents and can be read without any other:

    magic "rANS", length of the header, header (JSON), then the arrays that the
    header lists with their types and lengths.

Its ids are coded by a range asymmetric numeral system with one frequency
table for the segment. They are dealt into blocks; each block has its own
lanes (coder states advanced in turn), its own stream of 32-bit words, the
place where that stream starts and a checksum of its ids, so blocks decode
side by side and damage is found. Spark's text writer stores the segments as
they are, which keeps half-written files of lost tasks out of the folder.
"""

from __future__ import annotations

import json
import struct
import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import tokens
from strata.llm.columns import binaries, slices, small_table, stored, texts_of
from strata.session import new_run_dir

END_ID = 2
MAGIC = b"rANS"
LANES, STEPS = 64, 1024                 # a block holds LANES x STEPS ids
SEGMENT_IDS = 2_000_000
_SCALE = 20                             # frequencies sum to 2**20
_LOW = np.uint64(1 << 31)               # states stay in 2**31 .. 2**63
_WORD = np.uint64(32)


class DamagedFile(ValueError):
    """A segment is cut short or its ids don't match their checksum."""


def frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale counts to sum to 2**20, at least 1 each."""
    spare = (1 << _SCALE) - len(counts)
    if spare < 0:
        raise ValueError(f"more than {1 << _SCALE} different ids in one segment")
    scaled = 1 + counts * spare // counts.sum()
    scaled[np.argmax(counts)] += (1 << _SCALE) - scaled.sum()
    return scaled.astype(np.uint64)


def _grid(n: int) -> tuple[int, int, int]:
    """Blocks, steps and lanes for ``n`` ids: one short block for a small segment."""
    steps = min(STEPS, -(-n // LANES))
    return (-(-n // (steps * LANES)) if n else 0), steps, LANES


def distinct(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different ids in ascending order, each id's place among them, and how
    often each occurs. Ids of usual vocabularies are counted instead of sorted."""
    if int(ids.max()) >= 1 << _SCALE:
        return np.unique(ids, return_inverse=True, return_counts=True)
    counts = np.bincount(ids)
    symbols = np.flatnonzero(counts)
    places = np.zeros(len(counts), np.int64)
    places[symbols] = np.arange(len(symbols))
    return symbols.astype(ids.dtype), places[ids], counts[symbols]


def encode(ids: np.ndarray) -> dict[str, np.ndarray]:
    """The arrays that stand for ``ids`` in a segment."""
    blocks, steps, lanes = _grid(len(ids))
    if not blocks:
        return {}
    symbols, code, counts = distinct(ids)
    freq = frequencies(counts)
    low = np.cumsum(freq) - freq
    padded = np.full(blocks * steps * lanes, np.argmax(counts))
    padded[:len(ids)] = code
    padded = padded.reshape(blocks, steps, lanes)
    state = np.full((blocks, lanes), _LOW)
    words = np.zeros((blocks, steps, lanes), np.uint32)
    out = np.zeros((blocks, steps, lanes), bool)
    limit = freq << np.uint64(63 - _SCALE)
    for t in range(steps - 1, -1, -1):
        s = padded[:, t]
        f = freq[s]
        full = state >= limit[s]
        out[:, t], words[:, t] = full, state
        state = np.where(full, state >> _WORD, state)
        whole = state // f
        state = (whole << np.uint64(_SCALE)) + (state - whole * f) + low[s]
    sums = [zlib.crc32(ids[k:k + steps * lanes].astype("<u4")) for k in range(0, len(ids), steps * lanes)]
    return {"symbols": symbols.astype("<u4"), "frequencies": freq.astype("<u4"), "states": state.astype("<u8"),
            "stream_words": out.sum((1, 2)).astype("<u4"), "checksums": np.array(sums, "<u4"),
            "words": words[out].astype("<u4")}


def decode(arrays: dict[str, np.ndarray], n: int) -> np.ndarray:
    """The ``n`` ids of a segment; all its blocks advance together."""
    blocks, steps, lanes = _grid(n)
    if not blocks:
        return np.zeros(0, np.uint32)
    freq = arrays["frequencies"].astype(np.uint64)
    low = np.cumsum(freq) - freq
    slots = np.repeat(np.arange(len(freq), dtype=np.uint32), freq.astype(np.int64))
    state = arrays["states"].reshape(blocks, lanes).astype(np.uint64)
    lengths = arrays["stream_words"].astype(np.int64)
    place = np.cumsum(lengths) - lengths                # where each block's stream starts
    words = np.append(arrays["words"], np.zeros(lanes, np.uint32)).astype(np.uint64)
    found = np.empty((blocks, steps, lanes), np.uint32)
    mask = np.uint64((1 << _SCALE) - 1)
    for t in range(steps):
        slot = state & mask
        s = slots[slot]
        found[:, t] = s
        state = freq[s] * (state >> np.uint64(_SCALE)) + slot - low[s]
        short = state < _LOW
        upto = np.cumsum(short, axis=1)
        word = words[np.minimum(place[:, None] + upto - 1, len(words) - 1)]
        state = np.where(short, (state << _WORD) | word, state)
        place = place + upto[:, -1]
    ids = arrays["symbols"][found.reshape(-1)[:n]]
    size = steps * lanes
    for k, crc in enumerate(arrays["checksums"].tolist()):
        if zlib.crc32(ids[k * size:(k + 1) * size].astype("<u4")) != crc:
            raise DamagedFile(f"block {k}: checksum differs")
    return ids


def segment(keys: list[int | None], counts: np.ndarray, ids: np.ndarray) -> bytes:
    """One segment: documents' keys, their numbers of ids, and the ids."""
    arrays = {"keys": np.array([k or 0 for k in keys], "<i8"), "no_key": np.array([k is None for k in keys], "u1"),
              "counts": counts.astype("<u4"), **encode(ids)}
    packed = {name: zlib.compress(a.tobytes(), 1) if name != "words" else a.tobytes() for name, a in arrays.items()}
    header = json.dumps({"documents": len(keys), "ids": len(ids), "arrays": [
        [name, arrays[name].dtype.str, len(data)] for name, data in packed.items()]}).encode()
    return b"".join([MAGIC, struct.pack("<I", len(header)), header, *packed.values()])


def segments(file: memoryview) -> Iterator[tuple[list[int | None], np.ndarray, np.ndarray]]:
    """Keys, counts and ids of each segment of a file."""
    at = 0
    while at < len(file):
        if bytes(file[at:at + 4]) != MAGIC:
            raise DamagedFile(f"no segment at byte {at}")
        size = struct.unpack("<I", file[at + 4:at + 8])[0]
        header = json.loads(bytes(file[at + 8:at + 8 + size]))
        at += 8 + size
        arrays = {}
        for name, kind, length in header["arrays"]:
            data = file[at:at + length]
            if len(data) < length:
                raise DamagedFile("the file is cut short")
            arrays[name] = np.frombuffer(data if name == "words" else zlib.decompress(data), kind)
            at += length
        at += 1
        keys = [None if none else k for k, none in zip(arrays["keys"].tolist(), arrays["no_key"].tolist())]
        yield keys, arrays["counts"].astype(np.int64), decode(arrays, header["ids"])


def write(df: DataFrame, folder: str, path: str, key: str = "doc_id", text: str = "text",
          end_id: int = END_ID) -> None:
    """Write the ids of all documents, each closed by ``end_id``, to new files
    in ``folder``, ascending by key across and within files (NULL keys first).
    A NULL text counts as empty. Equal keys all stay; no rows make no segment."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, ids, size = [], [], [], 0
        for batch in slices(batches, "text"):
            found, n = tokens.with_end(*tokens.encode(path, batch.column("text")), end_id)
            keys += batch.column("doc_id").to_pylist()
            counts.append(n)
            ids.append(found)
            size += len(found)
            if size >= SEGMENT_IDS:
                yield pa.record_batch({"segment": pa.array(
                    [segment(keys, np.concatenate(counts), np.concatenate(ids))], pa.binary())})
                keys, counts, ids, size = [], [], [], 0
        if keys:
            yield pa.record_batch({"segment": pa.array(
                [segment(keys, np.concatenate(counts), np.concatenate(ids))], pa.binary())})

    ordered = texts_of(df, key, text).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    (ordered.mapInArrow(run, "segment binary").select(F.col("segment").cast("string"))
     .write.option("maxRecordsPerFile", 0).text(folder))


def read(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of the files in ``folder``: file, doc_id, before (ids
    before it in its file), n_tokens and ids (little-endian 32-bit)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                before = 0
                for keys, counts, ids in segments(memoryview(content.as_buffer())):
                    ends = np.append(0, np.cumsum(counts))
                    yield pa.record_batch({
                        "file": pa.array([name] * len(keys)), "doc_id": pa.array(keys, pa.int64()),
                        "before": pa.array(before + ends[:-1]), "n_tokens": pa.array(counts),
                        "ids": binaries(ids.astype("<u4"), ends * 4).cast(pa.binary())})
                    before += int(ends[-1])
    files = spark.read.format("binaryFile").load(folder).where("length > 0").select("path", "content")
    return files.mapInArrow(run, "file string, doc_id long, before long, n_tokens long, ids binary")


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ids of all documents to token files, read them back, and give
    each document's place, number of ids and a checksum of them."""
    folder = new_run_dir(spark, "token-files")
    write(spark.read.parquet(f"{data_dir}/documents.parquet"), folder, tokens.tokenizer_path())
    rows = stored(read(spark, folder).withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "token-index")
    # One number per file; Spark numbers the files in the order of the keys.
    files = sorted((r.file, r.n) for r in rows.groupBy("file").agg(F.sum("n_tokens").alias("n")).collect())
    starts = accumulate((n for _, n in files), initial=0)
    places = small_table(spark, [(f, s) for (f, _), s in zip(files, starts)], "file string, first long")
    return (rows.join(places, "file")
            .select("doc_id", (F.col("first") + F.col("before")).alias("start"), "n_tokens", "ids_crc32"))
