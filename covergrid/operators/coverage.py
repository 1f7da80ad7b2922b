"""Per-tile coverage figures: cell counts, speeds, centroids, nearest distances.

Cells are first grouped by exact location into sites carrying one count per
measure. That collapses repeated rows and hot spots (one default location can
hold a large share of all rows) before anything is shuffled, so the spatial
join sees each location once. One join then feeds every count.
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covergrid.functions import geometry as G
from covergrid.operators import prepare
from covergrid.operators.nearest import nearest_distance_by_group
from covergrid.operators.spatial_join import DEFAULT_CELL_DEG, spatial_join

SPEED_TYPE = "decimal(12,2)"


def count_measures() -> dict[str, Column]:
    """Conditions counted per tile: all cells, by class and by raw label."""
    norm, raw = F.col("radio_norm"), F.col("radio")
    return {
        "towers_all": F.lit(True),
        "towers_lte": norm == "LTE",
        "towers_5g": norm == "5G",
        "towers_lte_raw": raw == "LTE",
        "towers_umts_raw": raw == "UMTS",
        "towers_gsm_raw": raw == "GSM",
    }


def location_sites(towers: DataFrame, measures: dict[str, Column]) -> DataFrame:
    """Cell points grouped by exact ``(lon, lat)`` with a count per measure."""
    aggs = [F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in measures.items()]
    return prepare.cell_points(towers).groupBy("lon", "lat").agg(*aggs)


def tile_speeds(tiles: DataFrame) -> list[Column]:
    return [
        F.col("avg_d_kbps").cast(SPEED_TYPE).alias("avg_download_kbps"),
        F.col("avg_u_kbps").cast(SPEED_TYPE).alias("avg_upload_kbps"),
    ]


def count_in_tiles(
    tiles: DataFrame,
    towers: DataFrame,
    measures: dict[str, Column],
    keep: list[Column | str] | None = None,
    cell_deg: float = DEFAULT_CELL_DEG,
) -> DataFrame:
    """One row per tile: ``tile_id``, ``keep`` columns and a count per measure.

    Cells on a shared edge or corner count in every tile they touch; tiles
    without cells get 0.
    """
    sites = location_sites(towers, measures)
    pairs = spatial_join(tiles.select("tile_id", *prepare.POLYGON_COLUMNS), sites, cell_deg=cell_deg)
    sums = pairs.groupBy("tile_id").agg(*[F.sum(name).alias(name) for name in measures])
    base = tiles.select("tile_id", *(keep or []))
    out = base.join(sums, on="tile_id", how="left")
    return out.select(
        *base.columns, *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in measures]
    )


def centroids(tiles: DataFrame) -> DataFrame:
    """``tile_id, centroid_lon, centroid_lat`` (area-weighted, planar degrees)."""
    c = G.polygon_centroid()
    return tiles.select("tile_id", c["lon"].alias("centroid_lon"), c["lat"].alias("centroid_lat"))


class Coverage:
    """The coverage analysis of one set of tiles against one set of cells.

    ``towers`` are cell rows (``radio_norm`` is added, or filled where NULL);
    ``tiles`` are parsed tiles (see ``prepare.parse_tiles``) already cut to a
    region. Properties are lazy DataFrames that share the join and centroids.
    """

    def __init__(self, towers: DataFrame, tiles: DataFrame, cell_deg: float = DEFAULT_CELL_DEG):
        self.towers = prepare.normalize_radio(towers)
        self.tiles = tiles
        self.cell_deg = cell_deg
        self._nearest: dict[tuple, DataFrame] = {}

    @cached_property
    def counts(self) -> DataFrame:
        """Every count measure plus both speeds, one row per tile."""
        return count_in_tiles(self.tiles, self.towers, count_measures(), keep=tile_speeds(self.tiles),
                              cell_deg=self.cell_deg)

    @cached_property
    def centroids(self) -> DataFrame:
        """Persisted: every distance search and the joins back to tiles reuse them."""
        return centroids(self.tiles).persist(StorageLevel.MEMORY_AND_DISK)

    def search_nearest(self, techs: list[str], column: str = "radio_norm", slack: float = 1.0) -> None:
        """Run one shared distance search for several technologies at once."""
        k = (column, slack)
        todo = [t for t in techs if (t,) + k not in self._nearest]
        if not todo:
            return
        found = nearest_distance_by_group(
            self.centroids, self.towers, F.col(column), todo, key="tile_id", out="meters",
            slack=slack)
        for t in todo:
            self._nearest[(t,) + k] = found.where(F.col("group") == t).drop("group")

    def nearest(self, tech: str, column: str = "radio_norm", slack: float = 1.0) -> DataFrame:
        """``tile_id, meters`` to the nearest cell of one technology anywhere."""
        self.search_nearest([tech], column, slack)
        return self._nearest[(tech, column, slack)]

    def towers_per_tile(self) -> DataFrame:
        return self.counts.select("tile_id", "towers_all", "avg_download_kbps", "avg_upload_kbps")

    def towers_per_tile_tech(self, tech: str) -> DataFrame:
        name = {"LTE": "towers_lte", "5G": "towers_5g"}[tech]
        return self.counts.select("tile_id", name, "avg_download_kbps", "avg_upload_kbps")

    def nearest_named(self, tech: str, column: str = "radio_norm") -> DataFrame:
        out = "meters_to_nearest_" + tech.lower()
        return self.nearest(tech, column).withColumnRenamed("meters", out)

    def tile_summary(self, tech: str) -> DataFrame:
        counts = self.towers_per_tile_tech(tech)
        return counts.join(self.nearest_named(tech), on="tile_id", how="left")

    def run_table(self) -> DataFrame:
        """The deployed analysis in one table: all counts, speeds and both distances."""
        self.search_nearest(["LTE", "5G"])
        lte = self.nearest_named("LTE")
        fiveg = self.nearest_named("5G")
        return (self.counts.select("tile_id", "towers_all", "towers_lte", "towers_5g",
                                   "avg_download_kbps", "avg_upload_kbps")
                .join(lte, on="tile_id", how="left")
                .join(fiveg, on="tile_id", how="left"))

    def layer(self, metrics: DataFrame) -> DataFrame:
        """Polygon rings joined onto per-tile metrics (inner join on tile_id)."""
        joined = self.tiles.select("rings", "tile_id").join(metrics, on="tile_id", how="inner")
        return joined.select("rings", *metrics.columns)
