"""Approximate nearest neighbours by cosine, with partitions learned from a neighbour graph.

The nearest neighbours of a bounded sample form a graph. The graph is cut into partitions of equal
size that keep neighbours together, and a softmax classifier learns to tell the partition from the
vector. Every vector of the table is then filed under its most probable partition, and a
query visits its several most probable ones, where true cosines rank what it finds.

Large partitions are filed in several pieces, and their queries come in several blocks that each meet every
piece, so that no task holds more than a bounded number of vectors or queries, and of exactly equal vectors only as many are filed as one answer can hold.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from covergrid.session import cut_lineage

#: Vectors that the partitions are learned from at most, chosen by hash.
SAMPLE = 8_192
#: Vectors of a filed piece on average.
PIECE_ROWS = 20_000
#: Queries of a block on average.
BLOCK_QUERIES = 20_000


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def neighbour_graph(vectors: np.ndarray, degree: int) -> np.ndarray:
    """Positions of the ``degree`` nearest other vectors of each unit vector, worked out in blocks."""
    found = []
    for start in range(0, len(vectors), 128):
        near = vectors[start : start + 128] @ vectors.T
        near[np.arange(len(near)), np.arange(start, start + len(near))] = -np.inf
        found.append(np.argpartition(-near, degree - 1, axis=1)[:, :degree])
    return np.concatenate(found)


def balanced_partition(graph: np.ndarray, vectors: np.ndarray, parts: int, rounds: int = 12, seed: int = 0) -> np.ndarray:
    """Partition of each node, of equal sizes up to rounding, with most neighbours inside.

    It starts from the nearest of some random nodes; then, in rounds, nodes ask for the partition that
    most of their neighbours are in, and the keenest are let in up to its size.
    """
    n, random = len(graph), np.random.default_rng(seed)
    room = -(-n // parts)
    wish = vectors @ vectors[random.choice(n, parts, replace=False)].T
    for turn in range(rounds + 1):
        if turn:
            votes = np.zeros((n, parts))
            np.add.at(votes, (np.repeat(np.arange(n), graph.shape[1]), group[graph].ravel()), 1.0)
            np.add.at(votes, (graph.ravel(), np.repeat(group, graph.shape[1])), 1.0)
            centres = np.stack([vectors[group == k].mean(axis=0) if (group == k).any() else np.zeros(vectors.shape[1])
                                for k in range(parts)])
            wish = votes + vectors @ centres.T
        group, left = np.full(n, -1), np.full(parts, room)
        open_wish = wish.copy()
        while (waiting := np.flatnonzero(group < 0)).size:
            choice = open_wish[waiting].argmax(axis=1)
            order = np.lexsort((-open_wish[waiting, choice], choice))
            rank = np.arange(len(order)) - np.searchsorted(choice[order], choice[order])
            taken = order[rank < left[choice[order]]]
            group[waiting[taken]] = choice[taken]
            left -= np.bincount(choice[taken], minlength=parts)
            open_wish[:, left == 0] = -np.inf
    return group


def fit_router(vectors: np.ndarray, group: np.ndarray, parts: int, rounds: int = 300) -> np.ndarray:
    """Weights (with a constant in the last row) of a softmax classifier from vector to partition."""
    x = np.hstack([vectors, np.ones((len(vectors), 1))])
    wanted = np.eye(parts)[group]
    weights, speed = np.zeros((x.shape[1], parts)), np.zeros((x.shape[1], parts))
    for _ in range(rounds):
        logits = x @ weights
        logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        speed = 0.9 * speed + x.T @ (wanted - logits / logits.sum(axis=1, keepdims=True)) / len(x) * parts
        weights += speed
    return weights


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def _rank(count: int):
    def rank(queries: pa.Table, rows: pa.Table) -> pa.Table:
        found = {"query_id": [], "vec_id": [], "score": []}
        if len(queries) and len(rows):
            matrix = lambda table: np.array(table["vector"].to_pylist(), np.float64)
            ids, vectors = rows["vec_id"].to_numpy(), matrix(rows)
            asked, wanted = queries["vec_id"].to_numpy(), matrix(queries)
            units, lengths = _unit(vectors), np.sqrt((vectors * vectors).sum(axis=1))
            for start in range(0, len(asked), 256):
                for query, vector, near in zip(asked[start : start + 256], wanted[start : start + 256],
                                               _unit(wanted[start : start + 256]) @ units.T):
                    near[ids == query] = -np.inf
                    limit = np.partition(near, -min(count, len(near)))[-min(count, len(near))]
                    close = np.flatnonzero((near >= limit - 1e-9) & (ids != query))
                    exact = (vectors[close] * vector).sum(axis=1) / (lengths[close] * np.sqrt((vector * vector).sum()))
                    best = np.lexsort((ids[close], -exact))[:count]
                    found["query_id"] += [query] * len(best)
                    found["vec_id"] += ids[close][best].tolist()
                    found["score"] += exact[best].tolist()
        return pa.table({"query_id": pa.array(found["query_id"], pa.int64()), "vec_id": pa.array(found["vec_id"], pa.int64()),
                         "score": pa.array(found["score"], pa.float64())})

    return rank


def nearest_vectors(table: DataFrame, queries: Column, count: int = 5, parts: int = 32, visited: int = 24) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``count`` nearest vectors of each row of ``table`` where ``queries`` holds.

    ``table`` has ``vec_id`` and ``embedding``; other columns are ignored. The score is the cosine of the original vectors in double
    precision; ties go to the smaller vec_id. A row is never its own neighbour, and repeated rows count once. Vectors that are missing, all
    zero or have a missing or non-finite component take no part, nor do rows without an id or of another length than
    most. ``parts`` partitions are learned, fewer for a small sample, and a query visits ``visited`` of them.
    """
    rows = table.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"),
                        F.coalesce(queries, F.lit(False)).alias("asks")).where(F.col("vec_id").isNotNull() & _usable(F.col("vector")))
    width = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if width is None:
        return table.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("vector") == width["width"]).groupBy("vec_id", "vector").agg(F.max("asks").alias("asks"))
    chosen = rows.select("vector").distinct().orderBy(F.xxhash64("vector")).limit(SAMPLE)
    sample = _unit(np.array([r["vector"] for r in chosen.collect()]))
    parts = max(1, min(parts, len(sample) // 64))
    if parts > 1:
        group = balanced_partition(neighbour_graph(sample, 10), sample, parts)
        router = fit_router(sample, group, parts)
    else:
        router = np.zeros((width["width"] + 1, 1))

    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def route(vectors: pd.Series) -> pd.Series:
        x = _unit(np.stack(vectors.to_numpy()))
        order = np.argsort(-(x @ router[:-1] + router[-1]), axis=1, kind="stable")[:, :visited]
        return pd.Series(list(order.astype(np.int32)))

    routed = cut_lineage(rows.withColumn("routes", route("vector")))
    same = Window.partitionBy("vector").orderBy("vec_id")
    filed = routed.withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= count + 1).withColumn(
        "part", F.get("routes", F.lit(0))).select("vec_id", "vector", "part")
    sizes = filed.groupBy("part").agg(F.ceil(F.count("*") / PIECE_ROWS).cast("int").alias("pieces"))
    filed = filed.join(F.broadcast(sizes), "part").withColumn("piece", F.pmod(F.xxhash64("vec_id"), F.col("pieces")).cast("int"))
    asked = routed.where("asks").select("vec_id", "vector", F.explode("routes").alias("part"))
    blocks = asked.groupBy("part").agg(F.ceil(F.count("*") / BLOCK_QUERIES).cast("int").alias("blocks"))
    asked = (asked.join(F.broadcast(blocks), "part").join(F.broadcast(sizes), "part")
             .withColumn("block", F.pmod(F.xxhash64("vec_id", "vector"), F.col("blocks")).cast("int"))
             .withColumn("piece", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))))
    filed = (filed.join(F.broadcast(blocks), "part")
             .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    columns = ["part", "piece", "block", "vec_id", "vector"]
    found = (asked.select(*columns).groupBy("part", "piece", "block")
             .cogroup(filed.select(*columns).toDF(*columns).groupBy("part", "piece", "block"))
             .applyInArrow(_rank(count), "query_id long, vec_id long, score double")).distinct()
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))
