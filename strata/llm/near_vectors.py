"""Near-copies among embedding vectors by search in a pruned neighbour graph.

Vectors of one label are dealt into overlapping cells around leaders, vectors
of a bounded sample that lie apart from each other. Within a cell each vector
gets links to near and to some far members, robustly pruned: a link is dropped
where one already kept leads there. The links a vector got in its cells are
united. Every vector then searches its cells, from the medoid and its own
links, keeps on expanding whatever lies in range, and what is found is checked
in double precision. Recall is audited against brute force on a sample; if it
is too low, cells overlap more and the search is repeated. At the end all pairs
of a label are checked in blocks, which adds the links that no graph led to.

Cells beyond a size are cut into parts with a graph each, which all members of
the cell search, so a group of near-copies of any size never meets in one task.
Pairs aren't written: a task gives counts, and links that connect each group."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.columns import stored
from strata.llm.components import components

COSINE = 0.93
#: Members of one graph, and the most vectors that leaders are chosen from (per label).
PART, LEADER_SAMPLE = 1500, 20_000
NEAR, FAR, CANDIDATES = 16, 8, 48
ALPHA = 1.2
BEAM = 24
OVERLAP = 3
RECALL = 0.95
AUDITED = 200
#: Vectors of one label that are checked against as many others in one task.
CHECKED = 20_000
_BLOCK = 512


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def usable(vector: Column) -> Column:
    """Whether a vector can be compared: no NULL or non-finite component, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def leaders(sample: np.ndarray, count: int, apart: float = 0.7) -> np.ndarray:
    """Up to ``count`` rows of ``sample`` whose cosine with each other is below ``apart``."""
    left, chosen = np.arange(len(sample)), []
    while len(left) and len(chosen) < count:
        chosen.append(left[0])
        left = left[sample[left] @ sample[left[0]] < apart]
    return sample[chosen]


def prune(sims: np.ndarray, candidates: np.ndarray, keep: int) -> np.ndarray:
    """Of each vector's candidates (-1: none), the ``keep`` that robust pruning leaves."""
    rows = np.arange(len(candidates))
    distance = np.where(candidates < 0, np.inf, 1 - sims[rows[:, None], candidates])
    kept = np.full((len(candidates), keep), -1)
    for k in range(keep):
        best = distance.argmin(1)
        some = np.isfinite(distance[rows, best])
        kept[some, k] = candidates[rows, best][some]
        # A candidate much nearer to the one just kept is reached over it.
        over = 1 - sims[candidates[rows, best][:, None], candidates]
        distance[(ALPHA * over <= distance) & some[:, None]] = np.inf
        distance[rows, best] = np.inf
    return kept


def graph(vectors: np.ndarray) -> np.ndarray:
    """Links of each vector to others of the same part (-1: none)."""
    n = len(vectors)
    sims = vectors @ vectors.T
    np.fill_diagonal(sims, -2)
    near = np.argpartition(-sims, min(CANDIDATES, n) - 1, axis=1)[:, :CANDIDATES]
    far = np.random.Generator(np.random.PCG64(n)).integers(0, n, (n, CANDIDATES))
    own = np.arange(n)[:, None]
    return np.concatenate([prune(sims, np.where(near == own, -1, near), NEAR),
                           prune(sims, np.where(far == own, -1, far), FAR)], axis=1)


def search(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, begin: np.ndarray, reach: float) -> np.ndarray:
    """For each query, which vectors are at least ``reach`` near, as far as the
    search gets: it follows the links of the BEAM best found so far and of all
    in range. ``begin`` holds where each query starts (-1: nowhere more)."""
    found = np.full((len(queries), len(vectors)), -np.inf, np.float32)
    done = np.zeros(found.shape, bool)
    new = np.zeros(found.shape, bool)
    rows, columns = np.nonzero(begin >= 0)
    new[rows, begin[rows, columns]] = True
    while True:
        q, v = np.nonzero(new & np.isneginf(found))
        for k in range(0, len(q), 1 << 17):
            own = slice(k, k + (1 << 17))
            found[q[own], v[own]] = np.einsum("ij,ij->i", queries[q[own]], vectors[v[own]])
        worst = np.partition(found, max(0, len(vectors) - BEAM), axis=1)[:, max(0, len(vectors) - BEAM)]
        q, v = np.nonzero(~done & ~np.isneginf(found) & ((found >= worst[:, None]) | (found >= reach)))
        if not len(q):
            return found >= reach
        done[q, v] = True
        new[:] = False
        for column in links.T:
            to = column[v]
            new[q[to >= 0], to[to >= 0]] = True


def joined(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Groups, each named by its lowest member, once every ``a`` is linked with its ``b``."""
    while True:
        a, b = group[a], group[b]
        apart = a != b
        if not apart.any():
            return group
        a, b = a[apart], b[apart]
        group = group.copy()
        np.minimum.at(group, np.maximum(a, b), np.minimum(a, b))
        while (group[group] != group).any():
            group = group[group]


def _lowest(ids: np.ndarray, group: np.ndarray) -> np.ndarray:
    """For each vector the lowest id in its group."""
    low = np.full(len(ids), np.iinfo(np.int64).max)
    np.minimum.at(low, group, ids)
    return low[group]


def _parts(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[tuple, pa.Table]]:
    """Rows sorted by ``keys`` in runs of equal keys; a long run comes in several tables."""
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy() for k in keys]
        change = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1
        for a, b in zip([0, *change], [*change, batch.num_rows]):
            yield tuple(int(c[a]) for c in columns), pa.Table.from_batches([batch.slice(int(a), int(b - a))])


def _together(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The same with each run whole; for runs of bounded size."""
    key, held = None, []
    for own, table in _parts(batches, keys):
        if own != key and held:
            yield pa.concat_tables(held).combine_chunks()
            held = []
        key = own
        held.append(table)
    if held:
        yield pa.concat_tables(held).combine_chunks()


class _Graph:
    """The graph of one part, ready to be searched."""

    def __init__(self, table: pa.Table):
        self.ids = table["vec_id"].to_numpy()
        self.exact = _matrix(table["unit"].combine_chunks())
        self.vectors = self.exact.astype(np.float32)
        self.weights = table["copies"].to_numpy()
        self.cells = _matrix(table["cells"].combine_chunks())
        order = np.argsort(self.ids)
        lists = table["links"].combine_chunks()
        to = lists.flatten().to_numpy()
        at = np.minimum(np.searchsorted(self.ids[order], to), len(order) - 1)
        local = np.where(self.ids[order][at] == to, order[at], -1)     # links to vectors that aren't here are skipped
        n = lists.value_lengths().to_numpy()
        self.links = np.full((len(n), max(int(n.max(initial=0)), 1)), -1)
        self.links[np.repeat(np.arange(len(n)), n), np.arange(len(to)) - np.repeat(np.cumsum(n) - n, n)] = local
        self.place = dict(zip(self.ids.tolist(), range(len(self.ids))))
        self.medoid = int((self.vectors @ self.vectors.mean(0)).argmax())


def _linked(rows: DataFrame, cosine: float) -> DataFrame:
    """Search each part: per vector how many it found (``n``), and links that
    connect what belongs together (``other``)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held, own = None, [], None
        for (*part, member), table in _parts(batches, ["label", "cell", "part", "member"]):
            if part != key:
                key, held, own = part, [], None
            if member:
                held.append(table)
                continue
            if own is None:
                own = _Graph(pa.concat_tables(held).combine_chunks())
            for k in range(0, table.num_rows, _BLOCK):
                block = table.slice(k, _BLOCK).combine_chunks()
                ids, exact = block["vec_id"].to_numpy(), _matrix(block["unit"].combine_chunks())
                begin = np.array([[own.medoid, own.place.get(i, -1)] for i in ids.tolist()])
                q, v = np.nonzero(search(own.vectors, own.links, exact.astype(np.float32), begin, cosine - 1e-4))
                sure = (np.einsum("ij,ij->i", exact[q], own.exact[v]) >= cosine) & (ids[q] != own.ids[v])
                q, v = q[sure], v[sure]
                # A pair that shares several cells counts in the lowest of them.
                cells = _matrix(block["cells"].combine_chunks())
                common = np.full(len(q), np.iinfo(np.int32).max)
                for a in cells.T:
                    for b in own.cells.T:
                        common = np.where((a[q] == b[v]) & (a[q] >= 0), np.minimum(common, a[q]), common)
                counted = common == key[1]
                n = np.bincount(q[counted], own.weights[v[counted]], minlength=len(ids)).astype(np.int64)
                # Everyone's link to the lowest of its group connects what the pairs connect.
                both = np.concatenate([ids, own.ids])
                low = _lowest(both, joined(np.arange(len(both)), q, len(ids) + v))
                back = np.unique(v)
                yield pa.record_batch({"vec_id": pa.array(np.concatenate([ids, own.ids[back]])),
                                       "n": pa.array(np.concatenate([n, np.zeros(len(back), np.int64)])),
                                       "other": pa.array(np.concatenate([low[:len(ids)], low[len(ids) + back]]))})
    return rows.mapInArrow(run, "vec_id long, n long, other long")


def _searched(vectors: DataFrame, cosine: float, overlap: int) -> DataFrame:
    """One round: cells, graphs, united links and search."""
    spark = vectors.sparkSession
    counts = {r.label: r.n for r in vectors.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not counts:
        return spark.createDataFrame([], "vec_id long, n long, other long")
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, LEADER_SAMPLE / n))])
    draw = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    sample = vectors.where(draw < share[F.col("label")]).select("label", "unit").toPandas()
    heads = {label: leaders(np.stack(own.unit.to_numpy()), -(-counts[label] // (PART // 4)))
             for label, own in sample.groupby("label")}
    shared = spark.sparkContext.broadcast(heads)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, units = batch.column("label").to_numpy(), _matrix(batch.column("unit"))
            cells = np.full((len(labels), overlap), -1, np.int32)
            for label in np.unique(labels).tolist():
                own = np.flatnonzero(labels == label)
                head = shared.value.get(label)
                if head is None:            # no vector of a rare label was drawn
                    cells[own, 0] = 0
                    continue
                near = np.argsort(-(units[own] @ head.T), axis=1, kind="stable")[:, :overlap]
                cells[own, :near.shape[1]] = near
            yield pa.record_batch([*batch.columns, pa.array(list(cells), pa.list_(pa.int32()))],
                                  [*batch.schema.names, "cells"])

    dealt = stored(vectors.mapInArrow(deal, "label int, vec_id long, unit array<double>, copies long, cells array<int>"),
                   "cells")
    placed = dealt.withColumn("cell", F.explode("cells")).where("cell >= 0")
    sizes = stored(placed.groupBy("label", "cell").agg(F.ceil(F.count(F.lit(1)) / PART).cast("int").alias("parts")), "cell-sizes")
    placed = (placed.join(F.broadcast(sizes) if sizes.count() < 100_000 else sizes, ["label", "cell"])
              .withColumn("part", F.pmod(F.hash("vec_id"), F.col("parts"))))
    part = ["label", "cell", "part"]

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _together(batches, part):
            ids = table["vec_id"].to_numpy()
            links = graph(_matrix(table["unit"].combine_chunks()).astype(np.float32)) if len(ids) > 1 else np.full((1, 1), -1)
            a, k = np.nonzero(links >= 0)
            b = links[a, k]
            yield pa.record_batch({"vec_id": pa.array(np.concatenate([ids[a], ids[b]])),
                                   "to": pa.array(np.concatenate([ids[b], ids[a]]))})
    edges = (placed.select(*part, "vec_id", "unit").repartition(*part).sortWithinPartitions(*part)
             .mapInArrow(build, "vec_id long, to long"))
    united = stored(edges.groupBy("vec_id").agg(F.collect_set("to").alias("links")), "links")
    members = placed.join(united, "vec_id", "left").withColumn("links", F.coalesce("links", F.array().cast("array<long>")))
    columns = ["vec_id", "unit", "copies", "cells", "links"]
    graphs = members.select(*part, F.lit(1).alias("member"), *columns)
    queries = (placed.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
               .select(*part, F.lit(0).alias("member"), "vec_id", "unit", "copies", "cells",
                       F.array().cast("array<long>").alias("links")))
    rows = (graphs.unionByName(queries).repartition(*part)
            .sortWithinPartitions(*part, F.col("member").desc(), "vec_id"))
    return stored(_linked(rows, cosine), "near-vectors")


def _checked(vectors: DataFrame, cosine: float) -> DataFrame:
    """The same columns as from the search, from all pairs of a label. Its vectors are
    dealt into blocks, and each two blocks (or one with itself) meet in one task."""
    sizes = vectors.groupBy("label").agg(F.ceil(F.count(F.lit(1)) / CHECKED).cast("int").alias("blocks"))
    pair = ["label", "low", "high"]
    placed = (vectors.join(sizes, "label").withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("label", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                      "block", "vec_id", "unit", "copies"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _together(batches, pair):
            ids, copies, block = (table[c].to_numpy() for c in ("vec_id", "copies", "block"))
            exact = _matrix(table["unit"].combine_chunks())
            rough = exact.astype(np.float32)
            same = table["low"][0] == table["high"][0]
            end = len(ids) if same else int((block == table["low"][0].as_py()).sum())
            start = 0 if same else end
            n, group = np.zeros(len(ids)), np.arange(len(ids))
            for k in range(0, end, _BLOCK // 2):
                sims = rough[k:min(k + _BLOCK // 2, end)] @ rough[start:].T
                near = sims >= cosine
                a, b = np.nonzero(np.abs(sims - cosine) < 1e-4)     # too close for single precision
                for i in range(0, len(a), 1 << 17):
                    x, y = a[i:i + (1 << 17)], b[i:i + (1 << 17)]
                    near[x, y] = np.einsum("ij,ij->i", exact[k + x], exact[start + y]) >= cosine
                a, b = np.nonzero(near)
                a, b = a + k, b + start
                a, b = a[a != b], b[a != b]
                n += np.bincount(a, copies[b], len(ids))
                if not same:
                    n += np.bincount(b, copies[a], len(ids))
                group = joined(group, a, b)
            yield pa.record_batch({"vec_id": pa.array(ids), "n": pa.array(n.astype(np.int64)), "other": pa.array(_lowest(ids, group))})
    rows = placed.repartition(*pair).sortWithinPartitions(*pair, "block")
    return stored(rows.mapInArrow(run, "vec_id long, n long, other long"), "checked-vectors")


def audit(vectors: DataFrame, counted: DataFrame, cosine: float, sample: int = AUDITED) -> float:
    """Share of the links of up to ``sample`` vectors, counted by brute force, that were found."""
    some = (vectors.orderBy(F.xxhash64("vec_id")).limit(sample).join(counted, "vec_id", "left")
            .select("vec_id", "label", "unit", "copies", F.coalesce("n", F.lit(0)).alias("n")).toPandas())
    if not len(some):
        return 1.0
    units, labels = np.stack(some.unit.to_numpy()), some.label.to_numpy()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(units), np.int64)
        for batch in batches:
            near = (units @ _matrix(batch.column("unit")).T >= cosine) & (labels[:, None] == batch.column("label").to_numpy())
            total += near @ batch.column("copies").to_numpy()
        yield pa.record_batch({"k": pa.array(np.arange(len(total))), "n": pa.array(total)})
    true = vectors.mapInArrow(run, "k long, n long").groupBy("k").agg(F.sum("n").alias("n")).toPandas().set_index("k").n
    wanted = true.reindex(range(len(some))).to_numpy() - some.copies.to_numpy()     # without the vector itself
    return float(np.minimum(some.n.to_numpy(), wanted).sum() / wanted.sum()) if wanted.sum() else 1.0


def near_vectors(df: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                 cosine: float = COSINE) -> DataFrame:
    """Each vector's n_links (others of its label within ``cosine``),
    component_id (smallest key reachable over links) and kept (whether that is its own).

    Vectors that are NULL, empty, zero or hold NULL or non-finite components, and
    those without a label, link with nothing. Equal vectors of a label link with
    each other and are searched once; lengths must be equal within a label. Rows
    with a NULL key link with nothing and have no component."""
    rows = df.select(F.col(f"`{key}`").cast("long").alias("vec_id"), F.col(f"`{label}`").cast("int").alias("label"),
                     F.col(f"`{vector}`").cast("array<double>").alias("vector"))
    good = usable(F.col("vector")) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    # Divided by the largest component first, so that no square is too small or too large.
    even = F.transform("vector", lambda x: x / F.array_max(F.transform("vector", F.abs)))
    norm = F.sqrt(F.aggregate("even", F.lit(0.0), lambda a, x: a + x * x))
    kinds = stored(rows.where(good).groupBy("label", "vector").agg(F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies")),
                   "vectors")
    units = (kinds.withColumn("even", even).withColumn("norm", norm)
             .select("label", F.col("first").alias("vec_id"), F.transform("even", lambda x: x / F.col("norm")).alias("unit"), "copies"))
    overlap = OVERLAP
    while True:
        found = _searched(units, cosine, overlap)
        counted = stored(found.groupBy("vec_id").agg(F.sum("n").alias("n")), "link-counts")
        if audit(units, counted, cosine) >= RECALL or overlap >= 8 * OVERLAP:
            break
        overlap *= 2
    checked = _checked(units, cosine)
    counted = (counted.unionByName(checked.groupBy("vec_id").agg(F.sum("n").alias("n")))
               .groupBy("vec_id").agg(F.max("n").alias("n")))
    roots = components(found.unionByName(checked).select(F.col("vec_id").alias("a"), F.col("other").alias("b")))
    result = stored(kinds.join(counted.withColumnRenamed("vec_id", "first"), "first", "left")
                    .join(roots, F.col("first") == roots.node, "left")
                    .select("label", "vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                            F.coalesce("root", "first").alias("component_id")), "vector-groups")
    linked = rows.where(good).join(result, ["label", "vector"]).select("vec_id", "n_links", "component_id")
    alone = rows.where(~good).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def document_near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of near-copies among all embeddings."""
    return near_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
