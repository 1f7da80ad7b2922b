"""Connected clusters of adjacent tiles.

Adjacent pairs are found with a grid self-join on tile bounds (each pair is
kept in exactly one grid cell). Repeated geometries are first collapsed into
one node, so a geometry repeated many times never produces all pairs of its
copies. The clusters are the connected components of those pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covergrid.functions.geometry import polygon_edges, polygons_overlap
from covergrid.operators.components import connected_components
from covergrid.operators.spatial_join import DEFAULT_CELL_DEG, _level_sizes, polygon_cells, polygon_level, used_levels
from covergrid.session import cut_lineage


def _rect_adjacent(a: str, b: str) -> Column:
    ox = F.least(F.col(f"{a}xmax"), F.col(f"{b}xmax")) - F.greatest(F.col(f"{a}xmin"), F.col(f"{b}xmin"))
    oy = F.least(F.col(f"{a}ymax"), F.col(f"{b}ymax")) - F.greatest(F.col(f"{a}ymin"), F.col(f"{b}ymin"))
    return ((ox > 0) & (oy >= 0)) | ((ox >= 0) & (oy > 0))


def _shared_edge(a_rings: Column, b_rings: Column) -> Column:
    """Some edge of one polygon overlaps an edge of the other over a positive length."""
    def overlap(e, f):
        d1x, d1y = e.bx - e.ax, e.by - e.ay
        collinear = ((d1x * (f.ay - e.ay) - d1y * (f.ax - e.ax)) == 0) & ((d1x * (f.by - e.ay) - d1y * (f.bx - e.ax)) == 0)
        along = F.when(F.abs(d1x) >= F.abs(d1y), F.lit(True)).otherwise(F.lit(False))
        lo1 = F.when(along, F.least(e.ax, e.bx)).otherwise(F.least(e.ay, e.by))
        hi1 = F.when(along, F.greatest(e.ax, e.bx)).otherwise(F.greatest(e.ay, e.by))
        lo2 = F.when(along, F.least(f.ax, f.bx)).otherwise(F.least(f.ay, f.by))
        hi2 = F.when(along, F.greatest(f.ax, f.bx)).otherwise(F.greatest(f.ay, f.by))
        return collinear & ((F.least(hi1, hi2) - F.greatest(lo1, lo2)) > 0)

    return F.exists(polygon_edges(a_rings), lambda e: F.exists(polygon_edges(b_rings), lambda f: overlap(e, f)))


def adjacent_pairs(tiles: DataFrame, cell_deg: float = DEFAULT_CELL_DEG) -> DataFrame:
    """``u, v`` node pairs (u < v) whose polygons share an edge segment or overlap.

    ``tiles`` has ``node`` and the polygon columns, one row per distinct geometry.
    Rectangles are compared by their bounds exactly; other polygons share a
    collinear edge segment, cross, or lie one in the other.
    """
    cells = cut_lineage(polygon_cells(tiles, cell_deg))
    size = F.element_at(F.array(*[F.lit(s) for s in _level_sizes(cell_deg)]), F.col("_L") + 1)
    span = lambda low, high: F.explode(F.sequence(F.floor(F.col(low) / size), F.floor(F.col(high) / size)))
    # Each polygon looks for neighbours of its own size or larger, so it is in few cells on every level.
    probes = (tiles.withColumn("own", polygon_level(cell_deg)).withColumn("_L", F.explode(F.lit(used_levels(cells)).cast("array<int>")))
              .where(F.col("_L") >= F.col("own")).withColumn("_cx", span("xmin", "xmax")).withColumn("_cy", span("ymin", "ymax")))
    grid = ["_L", "_cx", "_cy"]
    a = probes.select(*[F.col(c).alias("a_" + c) for c in probes.columns if c not in grid], *grid)
    b = cells.select(*[F.col(c).alias("b_" + c) for c in cells.columns if c not in grid], *grid)
    pairs = a.join(b, on=grid).where((F.col("a_own") < F.col("_L")) | (F.col("a_node") < F.col("b_node")))
    corner_x = F.floor(F.greatest(F.col("a_xmin"), F.col("b_xmin")) / size)
    corner_y = F.floor(F.greatest(F.col("a_ymin"), F.col("b_ymin")) / size)
    both_rect = F.col("a_is_rect") & F.col("b_is_rect")
    touching = (F.greatest(F.col("a_xmin"), F.col("b_xmin")) <= F.least(F.col("a_xmax"), F.col("b_xmax"))) & (
        F.greatest(F.col("a_ymin"), F.col("b_ymin")) <= F.least(F.col("a_ymax"), F.col("b_ymax")))
    adjacent = F.when(both_rect, _rect_adjacent("a_", "b_")).otherwise(
        _rect_adjacent("a_", "b_") & (_shared_edge(F.col("a_rings"), F.col("b_rings"))
                                      | polygons_overlap(F.col("a_rings"), F.col("b_rings"))))
    keep = (corner_x == F.col("_cx")) & (corner_y == F.col("_cy")) & touching & adjacent
    return pairs.where(keep).select(F.least("a_node", "b_node").alias("u"), F.greatest("a_node", "b_node").alias("v"))


def tile_clusters(tiles: DataFrame, cell_deg: float = DEFAULT_CELL_DEG) -> DataFrame:
    """``tile_id, cluster_id, cluster_tiles`` over parsed tiles.

    Copies of one geometry form one node; the cluster id is the smallest
    tile_id in the cluster and ``cluster_tiles`` counts its tiles, copies
    included. A tile with no neighbour is a cluster of its own.
    """
    shaped = tiles.where(F.col("rings").isNotNull())
    nodes = shaped.groupBy("rings").agg(F.min("tile_id").alias("node"), F.first("xmin").alias("xmin"),
                                        F.first("ymin").alias("ymin"), F.first("xmax").alias("xmax"),
                                        F.first("ymax").alias("ymax"), F.first("is_rect").alias("is_rect"))
    nodes = cut_lineage(nodes)
    member = shaped.select("tile_id", "rings").join(nodes.select("rings", "node"), on="rings").drop("rings")
    comps = connected_components(adjacent_pairs(nodes, cell_deg))
    labelled = member.join(comps, on="node", how="left").select(
        "tile_id", F.coalesce(F.col("component"), F.col("node")).alias("cluster_id"))
    sizes = labelled.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_tiles"))
    return labelled.join(sizes, on="cluster_id").select("tile_id", "cluster_id",
                                                         F.col("cluster_tiles").cast("bigint"))
