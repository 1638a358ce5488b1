"""The tree of openings that conversations share.

Conversations that begin with the same turns share a path from the root, so
training or serving them needs the shared turns only once. The tree is never
held in one place. Paths are sorted over the cluster; each shard of neighbouring
paths writes its part of the tree as balanced parentheses, in which a node and
all below it lie between one opening and its closing parenthesis. Sums over
subtrees are then differences of running totals.

The paths at the edge of a shard may go on in the next one. What both say about
their nodes (the spine) adds up, because each node is counted as new by one
shard only: the one where it comes first."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.columns import ranges, stored

#: Characters of a turn in a path: a digest and the number of words, in hexadecimal.
DIGEST, WORDS = 32, 8
STEP = DIGEST + WORDS
SHARD_BYTES = 8 << 20
WORD = r"[^\x20\x09-\x0D]+"
NOTHING = hashlib.sha256(b"").hexdigest()

_SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_NODES = ("conv_id long, depth long, parent_conv_id long, " + ", ".join(f"{c} long" for c in _SUMS)
          + ", ends_sha256 string, spine binary, parent_spine binary")


class Parentheses:
    """Balanced parentheses (1 opens, -1 closes) with the lowest excess of blocks
    of 1, 2, 4, ... places."""

    def __init__(self, signs: np.ndarray):
        self.excess = np.cumsum(signs)
        self.lowest = [self.excess]
        while len(self.lowest[-1]) > 1:
            level = self.lowest[-1]
            if len(level) % 2:
                level = np.append(level, np.iinfo(level.dtype).max)
            self.lowest.append(level.reshape(-1, 2).min(axis=1))

    def closing(self, opening: np.ndarray) -> np.ndarray:
        """Where each parenthesis that opens is closed: the next place whose
        excess is lower. Blocks that don't go so low are stepped over."""
        below = self.excess[opening] - 1
        block, height = opening + 1, np.full(len(opening), -1)
        top = len(self.lowest) - 1
        for level, lowest in enumerate(self.lowest):
            open_ = np.flatnonzero(height < 0)
            at = block[open_]
            own = open_[(at % 2 == 1) | (level == top)]
            hit = lowest[block[own]] <= below[own]
            height[own[hit]] = level
            left = open_[height[open_] < 0]
            block[left] = (block[left] + 1) // 2
        for level in range(top, 0, -1):
            inside = np.flatnonzero(height >= level)
            block[inside] *= 2
            block[inside] += self.lowest[level - 1][block[inside]] > below[inside]
        return block


def _lowest_in(values: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The least of ``length`` values from ``start`` on."""
    out, power = np.empty(len(start), values.dtype), np.frexp(length)[1] - 1
    table = values
    for level in range(int(power.max()) + 1):
        own = np.flatnonzero(power == level)
        out[own] = np.minimum(table[start[own]], table[start[own] + length[own] - (1 << level)])
        table = np.minimum(table[:-(1 << level)], table[1 << level:]) if len(table) > 1 << level else table
    return out


def common_steps(a: str, b: str) -> int:
    """How many turns two paths share from the start."""
    low, high = 0, min(len(a), len(b)) // STEP
    while low < high:
        half = (low + high + 1) // 2
        low, high = (half, high) if a[:half * STEP] == b[:half * STEP] else (low, half - 1)
    return low


def _spine(path: str, depth: int) -> list[bytes]:
    """A digest of each opening of a path, from none of its turns to ``depth``."""
    total, found = hashlib.md5(), [b""]
    for start in range(0, depth * STEP, STEP):
        total.update(path[start:start + STEP].encode())
        found.append(total.digest())
    return found


def shard_nodes(rows: list[tuple], shared: int, ended: bool) -> pa.RecordBatch:
    """Nodes of one shard: ``rows`` are (path, number of conversations, smallest
    one, digest of all), ascending by path. ``shared`` turns of the first
    path also start the path before the shard, which ``ended`` there or went on."""
    texts, amounts, smallest, digests = zip(*rows)
    data = np.frombuffer("".join(texts).encode(), np.uint8).reshape(-1, STEP)
    lengths = np.array([len(t) // STEP for t in texts])
    first = np.cumsum(lengths) - lengths
    both = np.minimum(lengths[1:], lengths[:-1])
    here, there = ranges(first[1:], both), ranges(first[:-1], both)
    step = np.ascontiguousarray(data[:, :DIGEST]).view(f"S{DIGEST}").reshape(-1)
    differ = np.append(np.flatnonzero(step[here] != step[there]), len(here))
    begins = np.cumsum(both) - both
    common = np.minimum(differ[np.searchsorted(differ, begins)] - begins, both)
    closes = np.append(0, lengths[:-1] - common)
    opens = np.append(lengths[0] + 1, lengths[1:] - common)
    signs = np.repeat(np.tile([-1, 1], len(rows)), np.stack([closes, opens], axis=1).reshape(-1))
    tree = Parentheses(np.append(signs, np.full(lengths[-1] + 1, -1)))

    at = np.flatnonzero(signs == 1)                     # one place per node, parents first
    size = (tree.closing(at) - at + 1) // 2             # nodes from each one down
    count, depth = len(at), tree.excess[at] - 1
    node = np.arange(count)
    new = node > shared
    path = np.repeat(np.arange(len(rows)), opens)
    digits = data[np.minimum(first[path] + np.maximum(depth, 1) - 1, len(data) - 1), DIGEST:].astype(np.int64) if len(data) \
        else np.zeros((count, WORDS), np.int64)
    digits = np.where(digits > 57, digits - 55, digits - 48)
    words = np.where(depth > 0, digits @ (16 ** np.arange(WORDS - 1, -1, -1)), 0)

    def below(values: np.ndarray) -> np.ndarray:
        """Sum over each node and all below it."""
        total = np.append(0, np.cumsum(values))
        return total[node + size] - total[node]

    end = np.cumsum(opens) - 1                          # the node where each path ends
    own, low = np.zeros(count, np.int64), np.full(count, np.iinfo(np.int64).max)
    own[end], low[end] = amounts, smallest
    members, low = below(own), _lowest_in(low, node, size)
    leaf = (size == 1).astype(np.int64)
    leaf[shared] -= ended                               # it was childless until here
    order = np.lexsort((node, depth))
    key = depth[order] * count + order
    parent = order[np.maximum(np.searchsorted(key, (depth - 1) * count + node) - 1, 0)]

    spines: dict[int, bytes] = dict(enumerate(_spine(texts[0], shared)))
    last = np.flatnonzero(node + size == count)
    spines.update(zip(last.tolist(), _spine(texts[-1], lengths[-1])))
    spine = np.full(count, None, object)
    spine[list(spines)] = list(spines.values())
    above = np.where(depth > 0, spine[parent], None)
    found = np.full(count, None, object)
    found[end] = digests
    return pa.record_batch({
        "conv_id": pa.array(low), "depth": pa.array(depth),
        "parent_conv_id": pa.array(low[parent], mask=(depth == 0) | np.not_equal(above, None).astype(bool)),
        "n_convs": pa.array(members), "n_children": pa.array(np.bincount(parent[new], minlength=count)),
        "n_leaves": pa.array(below(leaf)), "saved_tokens": pa.array(below(members * words - new * words)),
        "ends_sha256": pa.array(found, pa.string()), "spine": pa.array(spine, pa.binary()),
        "parent_spine": pa.array(above, pa.binary())})


def _paths(turns: DataFrame, conversations: DataFrame | None, names: tuple[str, str, str, str]) -> DataFrame:
    """One path per conversation: its turns' digests and word counts, in order."""
    key, order, role, text = (F.col(f"`{n}`") for n in names)
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    step = F.concat(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)),
                    F.lpad(F.hex(F.regexp_count(text, F.lit(WORD))), WORDS, "0"))
    steps = turns.select(key.cast("long").alias("conv_id"), F.struct(order.alias("at"), step.alias("step")).alias("turn"))
    if conversations is not None:
        steps = steps.unionByName(conversations.select(key.cast("long").alias("conv_id")), allowMissingColumns=True)
    return (steps.where("conv_id is not null").groupBy("conv_id")
            .agg(F.sort_array(F.collect_list("turn")).alias("turns"))
            .select("conv_id", F.array_join("turns.step", "").alias("path"))
            .withColumn("end", F.md5("path")))


def _ends(paths: DataFrame) -> DataFrame:
    """Per distinct path how many conversations take it, the smallest one, and
    a digest of all, which is fed while they stream by in ascending order."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, low, count, total = None, 0, 0, hashlib.sha256()

        def row() -> pa.RecordBatch:
            return pa.record_batch({"end": [now], "n": [count], "low": [low], "ends": [total.hexdigest()]})
        for batch in batches:
            ends, ids = batch.column("end"), batch.column("conv_id").to_pylist()
            done = []
            for end, conversation in zip(ends.to_pylist(), ids):
                if end == now:
                    total.update(b",%d" % conversation)
                    count += 1
                    continue
                if count:
                    done.append(row())
                now, low, count, total = end, conversation, 1, hashlib.sha256(b"%d" % conversation)
            if done:
                yield pa.Table.from_batches(done).combine_chunks().to_batches()[0]
        if count:
            yield row()
    ordered = paths.select("end", "conv_id").repartition("end").sortWithinPartitions("end", "conv_id")
    return ordered.mapInArrow(run, "end string, n long, low long, ends string")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, key: str = "conv_id", order: str = "turn",
                role: str = "role", text: str = "text", shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """One row per distinct opening (role and text of the first turns) of the
    conversations, from the empty one (depth 0) to whole conversations: conv_id
    (the smallest that begins so) and depth identify it; parent_conv_id, n_convs,
    n_children, n_leaves (openings below it, or itself, that nothing continues),
    saved_tokens (words that conversations after the first needn't repeat, over it and
    all below) and ends_sha256 (digest of the ids of conversations that end there,
    ascending, joined by commas).

    Turns are ordered by ``order``, NULL first, equal ones by a digest of them; a
    NULL role or text is empty. ``conversations`` may name conversations that have
    no turns. Rows without a key belong to no conversation; no conversations make
    no rows. A task holds the digests of one conversation's turns, not their texts."""
    whole = stored(_paths(turns, conversations, (key, order, role, text)), "conversation-paths")
    # Copies are counted first, so that each path is sorted once.
    distinct = whole.groupBy("end").agg(F.min("path").alias("path")).join(_ends(whole), "end").drop("end")
    sorted_ = (distinct.repartitionByRange("path").sortWithinPartitions("path")
               .withColumn("part", F.spark_partition_id()).checkpoint())
    # One row per task: what its first path shares with the last one before it.
    edges = (sorted_.groupBy("part").agg(F.min("path").alias("first"), F.max("path").alias("last"))
             .withColumn("before", F.lag("last").over(Window.orderBy("part"))).where("before is not null"))
    shares = F.udf(lambda a, b: common_steps(a, b), "int")("first", "before")
    start = {row.part: (row.shared, row.shared * STEP == row.length) for row in
             edges.select("part", shares.alias("shared"), F.length("before").alias("length")).collect()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size, edge = [], 0, None
        for batch in batches:
            for path, n, low, ends, part in zip(*(batch.column(c).to_pylist() for c in ("path", "n", "low", "ends", "part"))):
                if edge is None:
                    edge = start.get(part, (0, False))
                if size > shard_bytes:
                    yield shard_nodes(rows, *edge)
                    shared = common_steps(rows[-1][0], path)
                    edge = (shared, shared * STEP == len(rows[-1][0]))
                    rows, size = [], 0
                rows.append((path, n, low, ends))
                size += len(path)
        if rows:
            yield shard_nodes(rows, *edge)
    nodes = stored(sorted_.mapInArrow(run, _NODES), "prefix-nodes")

    spine = stored(nodes.where("spine is not null").groupBy("spine")
                   .agg(F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"),
                        F.lit(None).cast("long").alias("parent_conv_id"), *[F.sum(c).alias(c) for c in _SUMS],
                        F.max("ends_sha256").alias("ends_sha256"), F.max("parent_spine").alias("parent_spine")), "prefix-spine")
    every = nodes.where("spine is null").unionByName(spine)
    parents = spine.select(F.col("spine").alias("parent_spine"), F.col("conv_id").alias("above"))
    joined = (every.where("parent_spine is not null").join(parents, "parent_spine")
              .withColumn("parent_conv_id", F.col("above")).select(every.columns))
    return (every.where("parent_spine is null").unionByName(joined)
            .select("conv_id", "depth", "parent_conv_id", *_SUMS, F.coalesce("ends_sha256", F.lit(NOTHING)).alias("ends_sha256")))
