"""Point-in-polygon join as a grid equi-join.

A theta join on ``ST_Intersects`` would plan as a nested loop. Instead every
point gets one grid cell, ``floor(coord / size)``, and every polygon is
exploded to the cells its bounds cover, using the same expression. The two
sides then meet in an ordinary hash or sort-merge join on the cell key, and an
exact closed point-in-polygon test removes false candidates. Because a point
has exactly one cell per level, no pair is produced twice.

Polygons much larger than the base cell use a coarser level (cells four times
wider per level), so no polygon explodes into more than ``(max_span + 1)**2``
cells. Points are keyed once for every level that polygons actually use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covergrid.functions import geometry as G

DEFAULT_CELL_DEG = 0.01
MAX_LEVELS = 12
_LEVEL_FACTOR = 4.0
_GRID = ["_L", "_cx", "_cy"]


def _level_sizes(cell_deg: float) -> list[float]:
    return [cell_deg * (_LEVEL_FACTOR ** level) for level in range(MAX_LEVELS)]


def polygon_level(cell_deg: float = DEFAULT_CELL_DEG, max_span: int = 4) -> Column:
    """Grid level at which a polygon's bounds span at most ``max_span`` cells a side."""
    extent = F.greatest(F.col("xmax") - F.col("xmin"), F.col("ymax") - F.col("ymin"))
    raw_level = F.ceil(F.log(_LEVEL_FACTOR, extent / F.lit(cell_deg * max_span)))
    return F.least(F.greatest(F.coalesce(raw_level, F.lit(0)), F.lit(0)), F.lit(MAX_LEVELS - 1)).cast("int")


def polygon_cells(polygons: DataFrame, cell_deg: float = DEFAULT_CELL_DEG, max_span: int = 4) -> DataFrame:
    """Explode each polygon to ``(_L, _cx, _cy)`` grid cells covering its bounds."""
    sizes = _level_sizes(cell_deg)
    size = F.element_at(F.array(*[F.lit(s) for s in sizes]), F.col("_L") + 1)
    return (
        polygons.where(F.col("rings").isNotNull())
        .withColumn("_L", polygon_level(cell_deg, max_span))
        .withColumn("_size", size)
        .withColumn(
            "_cx",
            F.explode(F.sequence(F.floor(F.col("xmin") / F.col("_size")), F.floor(F.col("xmax") / F.col("_size")))),
        )
        .withColumn(
            "_cy",
            F.explode(F.sequence(F.floor(F.col("ymin") / F.col("_size")), F.floor(F.col("ymax") / F.col("_size")))),
        )
        .drop("_size")
    )


def used_levels(cells: DataFrame) -> list[int]:
    """Distinct grid levels among polygon cells (a handful of integers)."""
    return sorted(r[0] for r in cells.select("_L").distinct().collect())


def point_cells(points: DataFrame, levels: list[int], cell_deg: float = DEFAULT_CELL_DEG,
                lon: str = "lon", lat: str = "lat") -> DataFrame:
    """Key each point with its cell at every given level."""
    sizes = _level_sizes(cell_deg)
    keys = [
        F.struct(
            F.lit(level).alias("_L"),
            F.floor(F.col(lon) / F.lit(sizes[level])).alias("_cx"),
            F.floor(F.col(lat) / F.lit(sizes[level])).alias("_cy"),
        )
        for level in levels
    ]
    keyed = points.where(F.col(lon).isNotNull() & F.col(lat).isNotNull())
    if len(keys) == 1:
        k = keys[0]
        return keyed.withColumn("_L", k["_L"]).withColumn("_cx", k["_cx"]).withColumn("_cy", k["_cy"])
    return (
        keyed.withColumn("_k", F.explode(F.array(*keys)))
        .withColumn("_L", F.col("_k._L"))
        .withColumn("_cx", F.col("_k._cx"))
        .withColumn("_cy", F.col("_k._cy"))
        .drop("_k")
    )


def spatial_join(
    polygons: DataFrame,
    points: DataFrame,
    cell_deg: float = DEFAULT_CELL_DEG,
    max_span: int = 4,
    lon: str = "lon",
    lat: str = "lat",
    levels: list[int] | None = None,
) -> DataFrame:
    """Inner join of polygons with the points inside them or on their boundary.

    ``polygons`` carries ``rings``, bounds and ``is_rect`` (see
    ``prepare.parse_tiles``); ``points`` carries ``lon`` and ``lat``. Column
    names of the two sides must not clash. Points with a NULL coordinate never
    match. Use ``with_unmatched`` to restore polygons without points.
    """
    cells = polygon_cells(polygons, cell_deg, max_span)
    if levels is None:
        levels = used_levels(cells) or [0]
    keyed = point_cells(points, levels, cell_deg, lon, lat)
    joined = keyed.join(cells, on=["_L", "_cx", "_cy"], how="inner")
    return joined.where(G.point_in_polygon(F.col(lon), F.col(lat))).drop("_L", "_cx", "_cy")


def box_pairs(left: DataFrame, right: DataFrame, cell_deg: float = DEFAULT_CELL_DEG) -> DataFrame:
    """Pairs of polygons of two tables whose bounds share an area, each pair once.

    Two polygons meet on the grid level of the larger one, where neither covers more than a few cells. The
    tables carry the polygon columns; those of the result, with all others, begin with ``left_`` and ``right_``.
    """
    def named(df: DataFrame, side: str) -> DataFrame:
        return df.select(*[F.col(c).alias(c if c in _GRID else f"{side}_{c}") for c in df.columns])

    def probes(df: DataFrame, levels: list[int], least_above: int) -> DataFrame:
        """Each polygon's cells on the levels that the other table uses, from its own level upwards."""
        size = F.element_at(F.array(*[F.lit(s) for s in _level_sizes(cell_deg)]), F.col("_L") + 1)
        span = lambda low, high: F.explode(F.sequence(F.floor(F.col(low) / size), F.floor(F.col(high) / size)))
        return (df.where(F.col("rings").isNotNull()).withColumn("_L", F.explode(F.lit(levels).cast("array<int>")))
                .where(F.col("_L") >= polygon_level(cell_deg) + least_above)
                .withColumn("_cx", span("xmin", "xmax")).withColumn("_cy", span("ymin", "ymax")))

    left_cells, right_cells = polygon_cells(left, cell_deg), polygon_cells(right, cell_deg)
    size = F.element_at(F.array(*[F.lit(s) for s in _level_sizes(cell_deg)]), F.col("_L") + 1)
    met = [named(left_cells, "left").join(named(probes(right, used_levels(left_cells), 0), "right"), _GRID),
           named(probes(left, used_levels(right_cells), 1), "left").join(named(right_cells, "right"), _GRID)]
    pairs = met[0].unionByName(met[1])
    low = {axis: F.greatest(f"left_{axis}min", f"right_{axis}min") for axis in "xy"}
    high = {axis: F.least(f"left_{axis}max", f"right_{axis}max") for axis in "xy"}
    once = (F.floor(low["x"] / size) == F.col("_cx")) & (F.floor(low["y"] / size) == F.col("_cy"))
    return pairs.where(once & (low["x"] < high["x"]) & (low["y"] < high["y"])).drop(*_GRID)


def with_unmatched(polygon_keys: DataFrame, pairs: DataFrame, matched_keys: DataFrame,
                   key: str = "tile_id") -> DataFrame:
    """Matched pairs plus one row with NULL point columns for every polygon without a pair.

    ``matched_keys`` names the polygons that have a pair, best found from distinct
    locations. The pairs themselves aren't joined again, so a polygon that
    holds a large share of all points doesn't end up in one task.
    """
    empty = polygon_keys.join(matched_keys.select(key).distinct(), on=key, how="left_anti")
    return pairs.unionByName(empty, allowMissingColumns=True)
