"""Exact k-means clustering of whole-number vectors, with distances ruled out by Ptolemy's inequality.

For any vector x, centroid c and pivots p and s, Ptolemy's inequality gives
``|x c| * |p s| >= ||x p| * |c s| - |x s| * |c p||``. The centroids of the first round stay on as pivots, each paired with one
point outside of them all. The distances from every vector to the pivots are worked out once and stored with it, those from
the centroids once a round, so the bound costs a few operations where a distance takes one for each component. It is tight
because a centroid doesn't move far from its pivot. A vector first measures the centroid of least bound, and then only
centroids whose bound isn't above the best distance so far. Bounds are rounded down by more than their
floating-point error and distances are whole numbers, so the result is the same as if all distances were measured.

Each round reads the stored vectors and sends only the sums of each cluster; the centroids are the only data on the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covergrid.session import cut_lineage

#: How far outside of the centroids the common pivot lies, as a multiple of their spread.
OUTSIDE = 8
#: Largest component (after scaling) for which squared distances fit a 64-bit integer.
LARGEST = 1 << 27
#: Relative rounding error that the bounds allow for, well above that of their few operations.
_SLACK = 1e-14


def _squares(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    difference = vectors - point
    return np.einsum("ij,ij->i", difference, difference)


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distances from each vector (a row) to each pivot (a column)."""
    return np.sqrt(np.array([_squares(vectors, p) for p in pivots], np.float64).reshape(len(pivots), len(vectors)).T)


def choose_pivots(centroids: np.ndarray) -> np.ndarray:
    """The centroids themselves and, last, a point outside of them."""
    if not len(centroids):
        return centroids
    spread = pivot_distances(centroids, centroids[:1]).max()
    outside = centroids.mean(axis=0) + OUTSIDE * spread / np.sqrt(centroids.shape[1]) + 1
    return np.vstack([centroids, outside])


def least_distances(cached: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Lower bounds of the distances from each vector to each centroid, from the vectors' distances to the pivots."""
    moved, outside = np.sqrt(_squares(centroids, pivots[:-1])), pivot_distances(centroids, pivots[-1:])[:, 0]
    apart = pivot_distances(pivots[:-1], pivots[-1:])[:, 0]
    one, other = cached[:, :-1] * outside, cached[:, -1:] * moved
    below = (np.abs(one - other) - _SLACK * (one + other)) / np.where(apart > 0, apart * (1 + _SLACK), np.inf)
    return np.maximum(below, 0)


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Number and squared distance of each vector's nearest centroid, and how many distances were measured.

    ``bounds`` holds lower bounds of the distances. Of equally near centroids, the first counts.
    """
    nearest = bounds.argmin(axis=1)
    best = np.zeros(len(vectors), np.int64)
    for c in range(len(centroids)):
        rows = np.flatnonzero(nearest == c)
        best[rows] = _squares(vectors[rows], centroids[c])
    first, measured = nearest.copy(), len(vectors)
    for c in range(len(centroids)):
        rows = np.flatnonzero((bounds[:, c] <= np.sqrt(best) * (1 + _SLACK)) & (first != c))
        found = _squares(vectors[rows], centroids[c])
        closer = (found < best[rows]) | ((found == best[rows]) & (c < nearest[rows]))
        nearest[rows[closer]], best[rows[closer]] = c, found[closer]
        measured += len(rows)
    return nearest, best, measured


def _numbers(column: pa.Array, kind: type, width: int) -> np.ndarray:
    """A column of equally long binary values as a table of numbers."""
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), width)


def _vectors(batch: pa.RecordBatch, size: int) -> np.ndarray:
    return _numbers(batch["whole"], np.int32, size).astype(np.int64)


def _binary(numbers: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in numbers], pa.binary())


def _whole_vectors(vectors: DataFrame, column: str, size: int, scale: int) -> DataFrame:
    """``vec_id, whole``: vectors of ``size`` numbers, scaled and rounded down, as 32-bit integers."""
    values = F.col(column).cast("array<double>")
    usable = F.coalesce((F.size(values) == size) & F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))

    def scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = np.floor(pc.list_flatten(batch["values"]).to_numpy() * scale).reshape(-1, size)
            if len(whole) and np.abs(whole).max() > LARGEST:
                raise ValueError(f"a scaled vector component is beyond {LARGEST}")
            yield pa.RecordBatch.from_arrays([batch["vec_id"], _binary(whole.astype(np.int32))], ["vec_id", "whole"])

    kept = vectors.where(usable).select(F.col("vec_id").cast("long").alias("vec_id"), values.alias("values"))
    return kept.mapInArrow(scaled, "vec_id long, whole binary")


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, size: int = 64, scale: int = 64,
                    seed: str = "1", column: str = "embedding") -> DataFrame:
    """Cluster of each vector: ``vec_id, cluster, distance, cluster_inertia, inertia, centroid``.

    Vectors that are missing, have another number of components than ``size`` or hold a null or non-finite component
    take no part. The others are scaled and rounded down to whole numbers; one beyond `LARGEST` fails the job, since
    its squared distances would not fit a long. The first centroids are the vectors whose hashed ``vec_id`` comes first.
    ``rounds`` times, every vector joins its nearest centroid (the first of equally near ones) and each non-empty
    centroid moves to the mean of its vectors, rounded down; then all are assigned once more. ``distance`` is
    squared, and the inertias add it up over the cluster and over all. Each row counts, also a repeated one; rows without an id are
    assigned too but come last as first centroids. With fewer vectors than clusters, each starts one. An empty table gives no rows.
    """
    spark = vectors.sparkSession
    whole = cut_lineage(_whole_vectors(vectors, column, size, scale))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    first = whole.orderBy(order.asc_nulls_last(), "whole").limit(clusters).collect()
    centroids = np.array([np.frombuffer(row["whole"], np.int32) for row in first], np.int64).reshape(-1, size)

    def moved(centroids: np.ndarray, rows: DataFrame, bounds: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray:
        """The centroids after every vector has joined its nearest one."""
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts, sums = np.zeros(len(centroids), np.int64), np.zeros((len(centroids), size), np.int64)
            for batch in batches:
                vectors = _vectors(batch, size)
                nearest, _, _ = nearest_centroids(vectors, centroids, bounds(batch))
                counts += np.bincount(nearest, minlength=len(centroids))
                for c in np.unique(nearest):
                    sums[c] += vectors[nearest == c].sum(axis=0)
            cluster, place = np.indices(sums.shape)
            yield pa.RecordBatch.from_arrays([pa.array(cluster.ravel()), pa.array(place.ravel()), pa.array(np.repeat(counts, size)),
                                              pa.array(sums.ravel())], ["cluster", "place", "n", "total"])

        sums = (rows.mapInArrow(add, "cluster long, place long, n long, total long").groupBy("cluster", "place")
                .agg(F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total")))
        after = centroids.copy()
        for row in sums.where("n > 0").collect():
            after[row["cluster"], row["place"]] = int(row["total"]) // row["n"]
        return after

    if len(centroids) and rounds:
        unknown = len(centroids)
        centroids = moved(centroids, whole, lambda batch: np.zeros((len(batch), unknown)))
    pivots = choose_pivots(centroids)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, _binary(pivot_distances(_vectors(batch, size), pivots))],
                                             ["vec_id", "whole", "cached"])

    def bounds_for(centroids: np.ndarray) -> Callable[[pa.RecordBatch], np.ndarray]:
        return lambda batch: least_distances(_numbers(batch["cached"], np.float64, len(pivots)), centroids, pivots)

    stored = cut_lineage(whole.mapInArrow(measured, "vec_id long, whole binary, cached binary"))
    for _ in range(rounds - 1 if len(centroids) else 0):
        centroids = moved(centroids, stored, bounds_for(centroids))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nearest, best, _ = nearest_centroids(_vectors(batch, size), centroids, bounds_for(centroids)(batch))
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(nearest, pa.int32()), pa.array(best)], ["vec_id", "cluster", "distance"])

    found = cut_lineage(stored.mapInArrow(assign, "vec_id long, cluster int, distance long"))
    inertia = {row["cluster"]: row["inertia"] for row in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    about = spark.createDataFrame([(k, inertia.get(k, 0), sum(inertia.values()), c.tolist()) for k, c in enumerate(centroids)],
                                  "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    # One row per cluster, so its size doesn't depend on the table.
    return found.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
