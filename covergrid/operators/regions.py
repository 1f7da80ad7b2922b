"""Study regions: named lon/lat rectangles joined with tiles and cells.

Regions are turned into rectangle polygons so that the same grid equi-join
serves points in regions. Tiles are matched to regions through their bounding
boxes on a shared grid; each candidate pair is kept only in the one grid cell
that holds the lower-left corner of the two boxes' intersection, so no pair is
produced twice and nothing needs deduplicating.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covergrid.functions import geometry as G
from covergrid.operators import prepare
from covergrid.operators.spatial_join import DEFAULT_CELL_DEG, _level_sizes, polygon_cells, used_levels


def region_polygons(regions: DataFrame) -> DataFrame:
    """Regions with rectangle ``rings``, bounds and ``is_rect``."""
    x0, y0, x1, y1 = (F.col(c) for c in ("xmin", "ymin", "xmax", "ymax"))
    ring = F.array(F.array(x0, y0), F.array(x1, y0), F.array(x1, y1), F.array(x0, y1), F.array(x0, y0))
    return regions.select("region_id", F.array(ring).alias("rings"), "xmin", "ymin", "xmax", "ymax",
                          F.lit(True).alias("is_rect"))


def tiles_in_regions(regions: DataFrame, tiles: DataFrame, cell_deg: float = DEFAULT_CELL_DEG) -> DataFrame:
    """``region_id, tile_id`` for every tile polygon that intersects a closed region rectangle.

    ``tiles`` are parsed tiles; tiles without a polygon never match.
    """
    reg = polygon_cells(region_polygons(regions).select(
        "region_id", "rings", F.col("xmin").alias("rx0"), F.col("ymin").alias("ry0"),
        F.col("xmax").alias("rx1"), F.col("ymax").alias("ry1"), "xmin", "ymin", "xmax", "ymax", "is_rect"),
        cell_deg).drop("rings", "xmin", "ymin", "xmax", "ymax", "is_rect")
    levels = used_levels(reg) or [0]
    sizes = _level_sizes(cell_deg)
    t = tiles.where(F.col("rings").isNotNull()).select("tile_id", *prepare.POLYGON_COLUMNS)
    keyed = []
    for level in levels:
        s = sizes[level]
        keyed.append(
            t.withColumn("_L", F.lit(level))
            .withColumn("_cx", F.explode(F.sequence(F.floor(F.col("xmin") / s), F.floor(F.col("xmax") / s))))
            .withColumn("_cy", F.explode(F.sequence(F.floor(F.col("ymin") / s), F.floor(F.col("ymax") / s)))))
    tile_cells = keyed[0]
    for k in keyed[1:]:
        tile_cells = tile_cells.unionByName(k)
    pairs = tile_cells.join(reg, on=["_L", "_cx", "_cy"], how="inner")
    size = F.element_at(F.array(*[F.lit(v) for v in sizes]), F.col("_L") + 1)
    corner_x = F.floor(F.greatest(F.col("xmin"), F.col("rx0")) / size)
    corner_y = F.floor(F.greatest(F.col("ymin"), F.col("ry0")) / size)
    exact = G.polygon_intersects_rect(F.col("rx0"), F.col("ry0"), F.col("rx1"), F.col("ry1"))
    return pairs.where((corner_x == F.col("_cx")) & (corner_y == F.col("_cy")) & exact).select("region_id", "tile_id")


def points_in_regions(regions: DataFrame, points: DataFrame, cell_deg: float = DEFAULT_CELL_DEG) -> DataFrame:
    """Points inside or on the boundary of each region rectangle, tagged with ``region_id``."""
    from covergrid.operators.spatial_join import spatial_join

    return spatial_join(region_polygons(regions), points, cell_deg=cell_deg).drop(*prepare.POLYGON_COLUMNS)
