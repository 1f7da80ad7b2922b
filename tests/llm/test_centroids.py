"""Exact clustering, compared with one that measures every distance."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from covergrid.llm.centroids import choose_pivots, cluster_vectors, least_distances, nearest_centroids, pivot_distances

SCHEMA = "vec_id long, embedding array<double>, cluster string, `a.b` int"


def plain_clusters(rows, clusters, rounds, size, scale):
    kept = [(i, [math.floor(scale * x) for x in v]) for i, v in rows
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    order = lambda row: (row[0] is None, hashlib.sha256(f"1:{row[0]}".encode()).hexdigest(), row[1])
    centroids = [v for _, v in sorted(kept, key=order)[:clusters]]
    nearest = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))
    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        centroids = [[sum(x) // len(groups[k]) for x in zip(*groups[k])] if k in groups else c for k, c in enumerate(centroids)]
    found = [(i, *reversed(nearest(v))) for i, v in kept]
    return sorted(((i, c, d, sum(e for _, k, e in found if k == c), sum(e for *_, e in found), centroids[c])
                   for i, c, d in found), key=str)


def rows_of(found):
    return sorted(((*row[:5], list(row[5])) for row in found.collect()), key=str)


def test_equals_all_distances(spark):
    rng = random.Random(3)
    rows = [(k, [rng.choice([-1.0, 0.0, 1.0]) + rng.randint(0, 3) / 8 for _ in range(4)]) for k in range(300)]
    rows += rows[:20] + [(None, [0.5, 0.5, 0.5, 0.5]), (900, None), (901, [1.0]), (902, [1.0, None, 1.0, 1.0]),
                         (903, [math.nan, 1.0, 1.0, 1.0]), (904, [math.inf, 1.0, 1.0, 1.0]), (905, [])]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(3)
    found = cluster_vectors(docs, clusters=7, rounds=4, size=4, scale=8)
    assert rows_of(found) == plain_clusters(rows, 7, 4, 4, 8)


@pytest.mark.parametrize("count", [0, 1, 3])
def test_fewer_vectors_than_clusters(spark, count):
    rows = [(k, [float(k), 1.0]) for k in range(count)]
    found = cluster_vectors(spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA), clusters=5, rounds=2, size=2)
    assert rows_of(found) == plain_clusters(rows, 5, 2, 2, 64)


def test_equal_vectors_share_the_first_cluster(spark):
    rows = [(k, [1.0, 1.0]) for k in range(30)]
    found = cluster_vectors(spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA), clusters=5, rounds=3, size=2)
    assert {(row["cluster"], row["distance"]) for row in found.collect()} == {(0, 0)}


def test_components_beyond_the_limit_fail(spark):
    docs = spark.createDataFrame([(1, [1e30, 0.0], "x", 1)], SCHEMA)
    with pytest.raises(Exception, match="beyond"):
        cluster_vectors(docs, size=2)


def test_bounds_hold_and_save_distances():
    rng = np.random.default_rng(1)
    vectors = rng.integers(-60, 60, (2000, 16))
    before = rng.integers(-20, 20, (12, 16))
    after = before + rng.integers(-1, 2, (12, 16))
    pivots = choose_pivots(before)
    bounds = least_distances(pivot_distances(vectors, pivots), after, pivots)
    exact = ((vectors[:, None] - after[None]) ** 2).sum(axis=2)
    assert (bounds**2 <= exact * (1 + 1e-12)).all()
    nearest, best, measured = nearest_centroids(vectors, after, bounds)
    assert (nearest == exact.argmin(axis=1)).all() and (best == exact.min(axis=1)).all()
    assert measured < exact.size / 2
