"""Long passages that occur earlier in the corpus, removed word by word.

The windows of 20 consecutive words are the edges of a De Bruijn graph. Writing
down every edge would take several times the corpus, so edges are handled as
paths: windows that share the same lowest-hashed run of five words (the anchor)
follow one another, and an anchor whose surroundings are the same wherever it
occurs lies on a path without branches. Such a path is one row. Only around
anchors that occur in different surroundings, where the graph branches, are
single windows written. Rows that occur more than once meet in joins, and the
coordinates of the first one decide which of the others are repeats.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm import words
from strata.llm.columns import flat, ranges, slices, stored

WINDOW = 20
ANCHOR = 5
#: Largest bitmap of repeated anchors that is sent to the executors, in bits.
#: Beyond it more rows are written than needed, with the same result.
MAX_BITS = 1 << 29
_SLICE = 1 << 20
_FIRST = -(1 << 63)


class Windows:
    """Anchors of the windows of a batch of texts."""

    def __init__(self, column: pa.Array, window: int, anchor: int):
        self.window, self.side = window, window - anchor
        data, offsets = flat(column)
        starts, _, counts = words.spans(data, offsets)
        own = words.hashes(data, starts)
        # Zeros between texts keep runs of different texts apart.
        self.first = np.cumsum(counts + self.side) - counts
        padded = np.zeros(int(counts.sum()) + self.side * (len(counts) + 1) + window, np.uint64)
        padded[ranges(self.first, counts)] = own
        windows = np.maximum(counts - window + 1, 0)
        self.at = ranges(self.first, windows)                   # first word of each window
        self.text = np.repeat(np.arange(len(counts)), windows)
        self.words = padded
        low = words.runs(padded, anchor, 11)
        if len(self.at):
            near = np.lib.stride_tricks.sliding_window_view(low, self.side + 1)
            place = self.at + near[self.at].argmin(axis=1)
        else:
            place = self.at
        new = np.append(True, place[1:] != place[:-1])[:len(place)]
        self.run = np.flatnonzero(new)                          # windows that open a path
        self.last = np.append(self.run[1:], len(place)) - 1
        self.anchor = low[place[self.run]]
        self.around = words.runs(padded, window + self.side, 12)[place[self.run] - self.side]


def _anchors(docs: DataFrame, window: int, anchor: int) -> DataFrame:
    """Anchors that occur more than once, and whether their surroundings differ."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", _SLICE):
            found = Windows(batch.column("text"), window, anchor)
            yield pa.record_batch({"anchor": pa.array(found.anchor.view(np.int64)),
                                   "around": pa.array(found.around.view(np.int64))})
    rows = docs.select("text").mapInArrow(run, "anchor long, around long")
    return (rows.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.min("around").alias("low"),
                                       F.max("around").alias("high"))
            .where("n > 1").select("anchor", (F.col("low") != F.col("high")).alias("branches")))


def _bitmaps(anchors: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """Which anchors may occur more than once, and which may branch, as two
    bitmaps of bounded size; each Spark task fills its own stretch of them."""
    n = anchors.count()
    bits = 1 << min(max(16, (16 * n).bit_length()), MAX_BITS.bit_length() - 1)
    part = max(1 << 13, bits // 64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        maps: dict[int, np.ndarray] = {}
        for batch in batches:
            slot, branches = batch.column("slot").to_numpy(), batch.column("branches").to_numpy(zero_copy_only=False)
            for k in np.unique(slot // part).tolist():
                own = slot // part == k
                both = maps.setdefault(k, np.zeros((2, part), bool))
                both[0, slot[own] - k * part] = True
                both[1, slot[own & branches] - k * part] = True
        for k, both in maps.items():
            yield pa.record_batch({"part": pa.array([k]), "bits": pa.array([np.packbits(both).tobytes()], pa.binary())})
    slots = anchors.select(F.col("anchor").bitwiseAND(F.lit(bits - 1)).alias("slot"), "branches")
    rows = slots.repartition(F.expr(f"slot div {part}")).mapInArrow(run, "part long, bits binary").collect()
    maps = np.zeros((2, bits // part, part // 8), np.uint8)
    for row in rows:
        maps[:, row.part] = np.frombuffer(row.bits, np.uint8).reshape(2, -1)
    return bits, maps[0].reshape(-1), maps[1].reshape(-1)


def _paths(docs: DataFrame, window: int, anchor: int) -> DataFrame:
    """Paths and windows that may occur more than once: a hash of 96 bits in two
    parts, the text, and the words they cover."""
    maps = docs.sparkSession.sparkContext.broadcast(_bitmaps(stored(_anchors(docs, window, anchor), "anchors")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, repeated, branching = maps.value

        def has(bitmap: np.ndarray, slot: np.ndarray) -> np.ndarray:
            return (bitmap[slot >> 3] >> (7 - (slot & 7)).astype(np.uint8) & 1).astype(bool)

        for batch in slices(batches, "text", _SLICE):
            found = Windows(batch.column("text"), window, anchor)
            slot = (found.anchor & np.uint64(bits - 1)).astype(np.int64)
            single = has(branching, slot)
            whole = np.flatnonzero(has(repeated, slot) & ~single)
            some = np.flatnonzero(single)
            each = ranges(found.run[some], found.last[some] - found.run[some] + 1)
            at = found.at[each]
            first = np.concatenate([found.run[whole], each])
            last = np.concatenate([found.last[whole], each])
            text = found.text[first]
            key = [words.runs(found.words, window, seed)[at] for seed in (13, 14)]
            start = found.at[first] - found.first[text]
            yield pa.record_batch({
                "key": pa.array(np.concatenate([found.anchor[whole], key[0]]).view(np.int64)),
                "check": pa.array((np.concatenate([found.around[whole], key[1]]) >> np.uint64(32)).astype(np.uint32).view(np.int32)),
                "place": batch.column("place").take(pa.array(text)), "tag": batch.column("tag").take(pa.array(text)),
                "start": pa.array(start.astype(np.int32)),
                "stop": pa.array((found.at[last] - found.first[text] + window).astype(np.int32))})
    return docs.select("place", "tag", "text").mapInArrow(
        run, "key long, check int, place long, tag int, start int, stop int")


def repeated_spans(docs: DataFrame, window: int = WINDOW, anchor: int = ANCHOR) -> DataFrame:
    """Per text (``place``, ``tag``) the spans of words whose windows all occur earlier."""
    rows = stored(_paths(docs, window, anchor), "paths")
    here = F.struct("place", "tag", "start")
    first = stored(rows.groupBy("key", "check").agg(F.min(here).alias("source"), F.count(F.lit(1)).alias("n"))
                   .where("n > 1").drop("n"), "sources")
    return (rows.join(first, ["key", "check"]).where(here != F.col("source"))
            .groupBy("place", "tag").agg(F.collect_list(F.struct("start", "stop")).alias("spans")))


class _Bitmap:
    """Which texts may have spans; the others surely have none, so their words
    needn't travel to meet them. Its size is bounded."""

    def __init__(self, spans: DataFrame):
        own = spans.select(self.slot().alias("anchor"), F.lit(False).alias("branches"))
        self.maps = spans.sparkSession.sparkContext.broadcast(_bitmaps(own)[:2])

    @staticmethod
    def slot() -> Column:
        return F.xxhash64("place", "tag")

    def reader(self, wanted: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        """Lets those batches' rows through that may have spans, or the others."""
        maps = self.maps

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            bits, some = maps.value
            for batch in batches:
                slot = batch.column("slot").to_numpy() & (bits - 1)
                found = (some[slot >> 3] >> (7 - (slot & 7)).astype(np.uint8) & 1).astype(bool)
                yield batch.filter(pa.array(found == wanted))
        return run


def _identified(df: DataFrame, key: str, text: str) -> DataFrame:
    """Texts with what orders and identifies them (the key, NULL first, then
    the text itself), and the other columns in ``others``."""
    others = [F.col(f"`{c}`") for c in df.columns if c not in (key, text)]
    return (df.select(F.col(f"`{key}`").cast("long").alias("doc_id"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"),
                      (F.struct(*others) if others else F.struct(F.lit(None).cast("string").alias("none"))).alias("others"))
            .withColumns({"place": F.coalesce("doc_id", F.lit(_FIRST)), "tag": F.hash("text")}))


def without_repeats(df: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """Each document with the words left after every word covered by a window
    that also starts earlier (smaller key, or further up in the same text) is
    removed: doc_id, n_words, n_removed, kept (words joined by a space),
    kept_text (the same with the white space before each kept word) and others
    (the other columns of the row).

    Windows are judged on the input. A NULL text has no words. Rows equal in
    key and text count as one document and get the same result; of rows with
    the same key and different texts, one is taken as earlier."""
    docs = _identified(df, key, text)
    spans = stored(repeated_spans(docs, window), "spans")
    bitmap = _Bitmap(spans)
    placed = docs.withColumn("slot", bitmap.slot())
    joined = (placed.mapInArrow(bitmap.reader(True), placed.schema).join(spans, ["place", "tag"], "left")
              .select("doc_id", "text", "spans", "others"))
    others, no_spans = bitmap.reader(False), pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))

    def untouched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(b.append_column("spans", pa.nulls(b.num_rows, no_spans)) for b in others(batches))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", _SLICE):
            data, offsets = flat(batch.column("text"))
            starts, ends, counts = words.spans(data, offsets)
            upto = np.append(0, np.cumsum(counts))
            change = np.zeros(len(starts) + 1, np.int64)
            spans = batch.column("spans")
            owner = np.repeat(upto[:-1], spans.value_lengths().fill_null(0).to_numpy())
            each = spans.flatten()
            np.add.at(change, owner + each.field("start").to_numpy(), 1)
            np.add.at(change, owner + each.field("stop").to_numpy(), -1)
            stay = np.cumsum(change)[:-1] == 0
            kept, laid = [], []
            whole = data.tobytes()
            for k in range(len(counts)):
                a, b = upto[k], upto[k + 1]
                own = np.flatnonzero(stay[a:b]) + a
                kept.append(b" ".join([whole[s:e] for s, e in zip(starts[own].tolist(), ends[own].tolist())]))
                if len(own) == b - a:
                    laid.append(whole[offsets[k]:offsets[k + 1]])
                else:
                    before = np.where(own > a, ends[own - 1], offsets[k])
                    laid.append(b"".join([whole[s:e] for s, e in zip(before.tolist(), ends[own].tolist())]).strip())
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "n_words": pa.array(counts),
                "n_removed": pa.array(counts - np.diff(np.append(0, np.cumsum(stay))[upto])),
                "kept": pa.array(kept, pa.binary()).cast(pa.string()),
                "kept_text": pa.array(laid, pa.binary()).cast(pa.string()), "others": batch.column("others")})
    schema = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("n_words", T.LongType()),
                           T.StructField("n_removed", T.LongType()), T.StructField("kept", T.StringType()),
                           T.StructField("kept_text", T.StringType()), joined.schema["others"]])
    return joined.mapInArrow(run, schema).unionByName(placed.mapInArrow(untouched, schema))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document how many words are left after repeated passages are
    removed, and a digest of them."""
    kept = without_repeats(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
