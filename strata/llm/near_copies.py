"""Near-copies of documents by SimHash fingerprints and BK-trees.

Each bit of a fingerprint is the majority of that bit over the hashes of all
shingles, so texts that share most shingles differ in few bits. Fingerprints
within the radius agree in at least one of radius + 1 stretches of bits; they
are dealt into shards by each stretch. A shard's members stand in a BK-tree,
whose children are keyed by their distance to the parent, so a search follows
only the edges within the radius. Shards beyond a size are cut into several
trees, each in a task of its own, and all members of the shard search each."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from strata.llm.columns import flat, stored, texts_of
from strata.llm.components import components

SHINGLE = 3
RADIUS = 3
SEED = 42
#: Members of one BK-tree.
TREE_SIZE = 2000
_BATCH = 1 << 18


def fingerprint(text: bytes, shingle: int = SHINGLE) -> int:
    """64 bits, each 1 if set in over half of the shingles' hashes. The text's
    ASCII letters are lower-cased; a text shorter than a shingle is one
    shingle, and one without words gives 0."""
    found = text.lower().split()        # of bytes: exactly the ASCII white space
    if not found:
        return 0
    parts = map(b" ".join, zip(*(found[k:] for k in range(shingle)))) if len(found) >= shingle else [b" ".join(found)]
    ones, n = np.zeros(64, np.int64), 0
    hashes = [xxh64_intdigest(part, SEED) for part in parts]
    for k in range(0, len(hashes), _BATCH):
        own = np.array(hashes[k:k + _BATCH], ">u8")
        ones += np.unpackbits(own.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
        n += len(own)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id`` and ``print``, the fingerprint as a signed 64-bit number."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = flat(batch.column("text"))
            whole, ends = memoryview(data), offsets.tolist()
            prints = np.array([fingerprint(bytes(whole[a:b]), shingle) for a, b in zip(ends, ends[1:])], np.uint64)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "print": pa.array(prints.view(np.int64))})
    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, print long")


class Tree:
    """A BK-tree of 64-bit numbers under the Hamming distance."""

    def __init__(self) -> None:
        self.values: list[int] = []
        self.children: list[dict[int, int]] = []

    def add(self, value: int) -> None:
        at, new = 0, len(self.values)
        self.values.append(value)
        self.children.append({})
        while new:
            at = self.children[at].setdefault((value ^ self.values[at]).bit_count(), new)
            if at == new:
                return

    def near(self, value: int, radius: int) -> Iterator[int]:
        """Every member within ``radius`` bits."""
        left = [0] if self.values else []
        while left:
            at = left.pop()
            distance = (value ^ self.values[at]).bit_count()
            if distance <= radius:
                yield self.values[at]
            for edge, child in self.children[at].items():
                if distance - radius <= edge <= distance + radius:
                    left.append(child)


def _stars(members: list[tuple[int, bool]], radius: int) -> Iterator[tuple[int, int]]:
    """Links that connect what lies within the radius: each member of the tree
    (True) and each searcher, with the root of its group. As many links as
    members at most, however many pairs are near."""
    tree, roots = Tree(), {}

    def root(x: int) -> int:
        while roots[x] != x:
            roots[x] = x = roots[roots[x]]
        return x

    for value, in_tree in members:
        roots.setdefault(value, value)
        for other in tree.near(value, radius):
            a, b = root(value), root(other)
            if a != b:
                roots[max(a, b)] = min(a, b)
        if in_tree:
            tree.add(value)
    return ((x, r) for x in roots if (r := root(x)) != x)


def near_links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links ``a``, ``b`` that connect all different ``print`` values within
    ``radius`` bits of each other, directly or over others."""
    edges = [64 * k // (radius + 1) for k in range(radius + 2)]
    keys = F.array(*[F.struct(F.lit(k).alias("stretch"),
                              F.shiftrightunsigned(F.shiftleft("print", 64 - edges[k + 1]),
                                                   64 - edges[k + 1] + edges[k]).alias("bits"))
                     for k in range(radius + 1)])
    rows = stored(prints.select("print").distinct().select("print", F.inline(keys)), "shards")
    sizes = stored(rows.groupBy("stretch", "bits").count().where("count > 1"), "shard-sizes")
    trees = F.ceil(F.col("count") / TREE_SIZE).cast("int")
    own = F.pmod(F.hash("print"), F.col("trees"))
    placed = (rows.join(sizes, ["stretch", "bits"]).withColumn("trees", trees).withColumn("own", own)
              .withColumn("tree", F.explode(F.sequence("own", F.col("trees") - 1)))
              .select("stretch", "bits", "tree", (F.col("own") == F.col("tree")).alias("member"), "print"))
    shard = ["stretch", "bits", "tree"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mask, key, members = (1 << 64) - 1, None, []

        def table(links: list[tuple[int, int]]) -> pa.RecordBatch:
            return pa.record_batch([pa.array(side, pa.int64()) for side in (list(zip(*links)) or [[], []])], ["a", "b"])

        def signed(pairs: Iterator[tuple[int, int]]) -> list[tuple[int, int]]:
            return [tuple(x - (1 << 64) if x >> 63 else x for x in pair) for pair in pairs]

        found: list[tuple[int, int]] = []
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in (*shard, "print", "member")]
            for *shard_key, value, member in zip(*columns):
                if shard_key != key:
                    found += signed(_stars(members, radius))
                    key, members = shard_key, []
                members.append((value & mask, member))
            if len(found) > 50_000:
                yield table(found)
                found = []
        found += signed(_stars(members, radius))
        yield table(found)
    return (placed.repartition(*shard).sortWithinPartitions(*shard, F.col("member").desc())
            .mapInArrow(run, "a long, b long"))


def near_copies(df: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE,
                radius: int = RADIUS) -> DataFrame:
    """Each document's fingerprint (16 hexadecimal digits), component_id, the
    smallest key reachable over fingerprints within ``radius`` bits, and root, the
    group's smallest fingerprint, which tells groups apart where keys repeat.

    A NULL or empty text has fingerprint zero and is linked like any other. Rows
    with equal keys all stay; a NULL key is never the smallest unless all are NULL."""
    docs = stored(fingerprints(texts_of(df, key, text), shingle), "fingerprints")
    groups = components(near_links(docs, radius))
    first = docs.groupBy("print").agg(F.min("doc_id").alias("first"))
    rooted = stored(first.join(groups, first.print == groups.node, "left")
                    .select("print", "first", F.coalesce("root", "print").alias("root")), "rooted")
    smallest = stored(rooted.groupBy("root").agg(F.min("first").alias("component_id")), "smallest")
    members = stored(rooted.join(smallest, "root").select("print", "component_id", "root"), "members")
    digits = {c: F.lower(F.lpad(F.hex(c), 16, "0")) for c in ("print", "root")}
    return docs.join(members, "print").select(
        "doc_id", digits["print"].alias("fingerprint"), "component_id", digits["root"].alias("root"))


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in few bits."""
    return near_copies(spark.read.parquet(f"{data_dir}/documents.parquet"))
