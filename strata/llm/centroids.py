"""Clusters of vectors around moving centroids, in exact whole numbers.

Every vector keeps its dot product with every centroid. When the centroids
move, only the components that changed are multiplied and added, so the later
rounds, in which little moves, cost little. Distances follow from the dot
products without looking at the vectors again, and since everything is counted
in whole numbers, no rounding adds up and any order of the rows gives the same
clusters.

Vectors and dot products are written to the shared folder after each round; an
executor lost in between costs only its own tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.columns import small_table
from strata.session import new_run_dir
from strata.sources import paths

CLUSTERS, ROUNDS, DIMENSIONS, SCALE, SEED = 8, 10, 64, 1024, 3
#: Larger whole-number components could overflow a 64-bit distance.
LARGEST = 1 << 27

_STATE = "id long, point array<int>, dots array<long>, cluster int, distance long"


def _matrix(column: pa.Array, width: int, kind: type) -> np.ndarray:
    """A list column whose lists all have ``width`` members, as rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), width)


def _lists(rows: np.ndarray, kind: pa.DataType) -> pa.Array:
    offsets = np.arange(0, rows.size + 1, max(1, rows.shape[1]), dtype=np.int32)[:len(rows) + 1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(rows.reshape(-1), kind))


def _whole(vector: Column, dimensions: int, scale: int) -> tuple[Column, Column]:
    """Whether a vector can be used, and its components as whole numbers."""
    usable = (F.size(vector) == dimensions) & ~F.exists(
        vector, lambda x: x.isNull() | F.isnan(x.cast("double")) | (F.abs(x) == float("inf")))
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    small = F.forall(scaled, lambda x: F.abs(x) < LARGEST)
    message = f"a component of {LARGEST // scale} or more can't be clustered in whole numbers"
    return F.coalesce(usable, F.lit(False)), F.when(F.assert_true(small, message).isNull(), scaled.cast("array<int>"))


def _moved(state: DataFrame, before: np.ndarray, after: np.ndarray) -> DataFrame:
    """Dot products brought from the centroids ``before`` to those ``after``,
    and each vector's nearest centroid (of equally near ones the first)."""
    change = after - before
    parts = [(k, np.flatnonzero(row), row[row != 0]) for k, row in enumerate(change) if row.any()]
    lengths = (after * after).sum(axis=1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            points = _matrix(batch.column("point"), after.shape[1], np.int64)
            dots = _matrix(batch.column("dots"), len(after), np.int64)
            for k, places, amounts in parts:
                dots[:, k] += points[:, places] @ amounts
            distances = (points * points).sum(axis=1)[:, None] - 2 * dots + lengths
            nearest = distances.argmin(axis=1)
            yield pa.record_batch({
                "id": batch.column("id"), "point": batch.column("point"), "dots": _lists(dots, pa.int64()),
                "cluster": pa.array(nearest.astype(np.int32)),
                "distance": pa.array(distances[np.arange(len(nearest)), nearest])})
    return state.mapInArrow(run, _STATE)


def _means(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The mean of each cluster's vectors, rounded down; an empty cluster keeps
    its centroid. Each task adds up its own vectors first."""
    count, width = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((count, width + 1), np.int64)
        for batch in batches:
            points = _matrix(batch.column("point"), width, np.int64)
            cluster = batch.column("cluster").to_numpy()
            for k in np.unique(cluster).tolist():
                own = points[cluster == k]
                totals[k] += np.append(own.sum(axis=0), len(own))
        k, place = np.nonzero(totals)
        yield pa.record_batch({"cluster": pa.array(k.astype(np.int32)), "place": pa.array(place.astype(np.int32)),
                               "total": pa.array(totals[k, place])})
    sums = (state.select("cluster", "point").mapInArrow(run, "cluster int, place int, total long")
            .groupBy("cluster", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect())
    found = {(row.cluster, row.place): int(row.total) for row in sums}
    after = centroids.copy()
    for k in range(count):
        if size := found.get((k, width)):
            after[k] = [found.get((k, place), 0) // size for place in range(width)]
    return after


def clusters(df: DataFrame, key: str = "vec_id", vector: str = "embedding", count: int = CLUSTERS,
             rounds: int = ROUNDS, dimensions: int = DIMENSIONS, scale: int = SCALE, seed: int = SEED) -> DataFrame:
    """Each usable vector with its cluster after ``rounds`` moves of the
    centroids: the key, cluster, distance (squared, of components times
    ``scale`` rounded down), cluster_inertia and inertia (distances summed over
    the cluster and over all) and centroid (its centroid's components).

    Vectors that are NULL, have another number of components, or hold NULL or
    non-finite ones are left out. The centroids start as the vectors whose keys
    have the smallest digests (a NULL key comes last, equal keys by components);
    fewer vectors than ``count`` make fewer clusters, and none make no rows.
    Repeated rows count each. Raises an error for components too large for whole
    numbers of 64 bits (``LARGEST`` / ``scale``)."""
    spark = df.sparkSession
    folder = new_run_dir(spark, "centroids")
    usable, whole = _whole(F.col(f"`{vector}`"), dimensions, scale)
    kept = df.where(usable).select(F.col(f"`{key}`").cast("long").alias("id"), whole.alias("point"))
    kept.write.option("compression", "zstd").parquet(f"{folder}/points")
    state = spark.read.schema("id long, point array<int>").parquet(f"{folder}/points")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = state.orderBy(digest.asc_nulls_last(), "point").limit(count).collect()
    after = np.array([row.point for row in first], np.int64).reshape(len(first), dimensions)

    # Dot products with centroids at zero are zero: the first move computes them whole.
    before = np.zeros_like(after)
    state = state.select("*", F.array_repeat(F.lit(0).cast("long"), len(after)).alias("dots"))
    last = f"{folder}/points"
    for number in range(rounds + 1):
        path = f"{folder}/round-{number}"
        _moved(state, before, after).write.option("compression", "zstd").parquet(path)
        state = spark.read.schema(_STATE).parquet(path)
        paths.remove_own(spark, last)
        last, before = path, after
        if number < rounds:
            after = _means(state, before)
            if (after == before).all():
                break                           # nothing moves any more

    sums = {row.cluster: int(row.total) for row in
            state.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    rows = [(k, total, sum(sums.values()), before[k].tolist()) for k, total in sorted(sums.items())]
    table = small_table(spark, rows, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return (state.select("id", "cluster", "distance").join(table, "cluster")
            .select(F.col("id").alias(key), "cluster", "distance", "cluster_inertia", "inertia", "centroid"))


def centroid_digest(components: Column) -> Column:
    """Digest of a centroid's components, written in decimal and joined by commas."""
    return F.sha2(F.array_join(components.cast("array<string>"), ","), 256)


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings in clusters, each with a digest of its centroid."""
    found = clusters(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                        centroid_digest(F.col("centroid")).alias("centroid_sha256"))

