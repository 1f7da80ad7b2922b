"""Connected components of a graph by repeated contraction.

In each round every node joins the neighbour (or itself) that comes first in an
order of the nodes, and each edge then links the nodes that its ends have joined.
The order is the ids' own at first, which settles stars around the smallest id in
one round, and a new pseudo-random one in every later round, so that long chains
also shrink by a constant share. The number of rounds is logarithmic in the size
of the largest component (Bögeholz, Brand and Todor, ICDE 2020).

The neighbours of a node are only ever reduced to one by a partial aggregation, and
a node with very many edges is on the side of the join that Spark can split, so no
task needs to hold all edges of a large component. Once few enough edges are left for the
memory of any task, one task settles them in a single pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covergrid.session import cut_lineage


#: Edges that one task settles by itself (about 100 bytes each while it does).
TASK_EDGES = 500_000


def _settle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Smallest node of each component of all edges in the task."""
    above: dict[int, int] = {}

    def top(node: int) -> int:
        path = []
        while (up := above.setdefault(node, node)) != node:
            path.append(node)
            node = up
        above.update(dict.fromkeys(path, node))
        return node

    for batch in batches:
        for u, v in zip(batch["u"].tolist(), batch["v"].tolist()):
            a, b = top(u), top(v)
            above[max(a, b)] = min(a, b)
    nodes = list(above)
    yield pd.DataFrame({"node": nodes, "into": [top(n) for n in nodes]}, dtype="int64")


def _order(node: str, turn: int) -> Column:
    return F.xxhash64(F.lit(turn), F.col(node)) if turn else F.col(node)


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``u, v``, both long) that has another neighbour.

    The component id is the smallest node id in the component. Repeated edges, loops and edges
    without one of their ends change nothing.
    """
    current = cut_lineage(edges.select("u", "v").where("u <> v").distinct())
    joined: list[DataFrame] = []
    while current.count() > TASK_EDGES:
        turn = len(joined)
        first = (current.unionByName(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
                 .groupBy("u").agg(F.min_by("v", _order("v", turn)).alias("best")))
        step = cut_lineage(first.select(F.col("u").alias("node"), F.when(
            _order("best", turn) < _order("u", turn), F.col("best")).otherwise(F.col("u")).alias("into")))
        left = step.select(F.col("node").alias("u"), F.col("into").alias("a"))
        right = step.select(F.col("node").alias("v"), F.col("into").alias("b"))
        current = cut_lineage(current.join(left, "u").join(right, "v").where("a <> b")
                              .select(F.col("a").alias("u"), F.col("b").alias("v")).distinct())
        joined.append(step)
    found = current.coalesce(1).mapInPandas(_settle, "node long, into long")
    while joined:
        later = found.select(F.col("node").alias("into"), F.col("into").alias("last"))
        found = joined.pop().join(later, "into", "left").select("node", F.coalesce("last", "into").alias("into"))
    found = cut_lineage(found)
    smallest = found.groupBy("into").agg(F.min("node").alias("component"))
    return found.join(smallest, "into").select("node", "component")
