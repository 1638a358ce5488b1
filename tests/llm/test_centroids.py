"""Clusters in whole numbers against the plain way to compute them."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from strata.llm.centroids import clusters

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def by_hand(rows: list[tuple], count: int, rounds: int) -> set:
    kept = [(key, [math.floor(1024 * x) for x in v]) for key, v, _ in rows
            if v is not None and len(v) == 4 and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: (r[0] is None, hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))
    centres = [v for _, v in kept[:count]]
    for number in range(rounds + 1):
        far = [[sum((a - b) ** 2 for a, b in zip(v, c)) for c in centres] for _, v in kept]
        own = [d.index(min(d)) for d in far]
        if number < rounds:
            for k in range(len(centres)):
                if members := [v for (_, v), o in zip(kept, own) if o == k]:
                    centres[k] = [sum(c) // len(members) for c in zip(*members)]
    total = [sum(min(d) for d, o in zip(far, own) if o == k) for k in range(len(centres))]
    return {(key, o, d[o], total[o], sum(total), tuple(centres[o])) for (key, _), o, d in zip(kept, own, far)}


def vectors(count: int) -> list[tuple]:
    draw = np.random.default_rng(7)
    rows = [(k, [float(np.float32(x)) for x in draw.normal(size=4) + (k % 5)], "own column") for k in range(count)]
    odd = [None, [], [1.0, 2.0, 3.0], [1.0, None, 2.0, 3.0], [math.nan] * 4, [math.inf, 0.0, 0.0, 0.0], [0.0] * 4, [-0.0] * 4]
    return rows + [(1000 + k, v, None) for k, v in enumerate(odd)] + [(None, [1.0] * 4, None)] + rows[:3]


@pytest.mark.parametrize("count, rounds", [(8, 10), (3, 1), (1, 0), (500, 2)])
def test_clusters_equal_the_plain_way(spark, count, rounds):
    rows = vectors(120)
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = [(*r[:5], tuple(r.centroid)) for r in clusters(df, count=count, rounds=rounds, dimensions=4).collect()]
    assert len(found) == 126
    assert set(found) == by_hand(rows, count, rounds)


def test_no_vectors(spark):
    df = spark.createDataFrame([(1, None, None)], SCHEMA)
    assert clusters(df, dimensions=4).columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid"]
    assert clusters(df, dimensions=4).count() == 0


def test_components_too_large_are_named(spark):
    df = spark.createDataFrame([(1, [1e30] * 4, None)], SCHEMA)
    with pytest.raises(Exception, match="can't be clustered in whole numbers"):
        clusters(df, dimensions=4).collect()
