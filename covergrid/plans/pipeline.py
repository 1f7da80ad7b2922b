"""End-to-end coverage pipelines.

``run_pipeline`` is the deployed analysis: strict cell load, one-time tile
ingest, region cut, radio classes, per-tile counts for all cells, LTE and 5G,
centroids, nearest LTE and 5G distances, summaries, and three GeoJSON layers.
``run_pipeline_v1`` is the older host job: cells loaded by header with
inferred types, technology by the raw label, LTE only, two layers.

Both build one lazy plan per output around a single shared spatial join and
shared centroids; reruns give the same tables.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covergrid.operators import prepare
from covergrid.operators.coverage import Coverage, count_in_tiles, tile_speeds
from covergrid.session import cut_lineage
from covergrid.sources import files
from covergrid.sources.geojson import write_layer
from covergrid.sources.releases import Release, ReleaseStore


@dataclass
class PipelineResult:
    """What a pipeline run produced: table names, layer folders and its summary."""

    tables: dict[str, str] = field(default_factory=dict)
    layers: dict[str, str] = field(default_factory=dict)
    summary: DataFrame | None = None
    tiles_status: str = ""


def write_analysis(release: Release, cells: DataFrame, region: DataFrame, layer_shards: int | None = None) -> DataFrame:
    """Write the eight analysis tables and three layers of one cell table; returns all figures per tile."""
    cov = Coverage(cells, region)
    cov.counts = cut_lineage(cov.counts)
    cov.search_nearest(["LTE", "5G"])
    tables = {
        "towers_per_tile": cov.towers_per_tile(),
        "towers_per_tile_lte": cov.towers_per_tile_tech("LTE"),
        "towers_per_tile_5g": cov.towers_per_tile_tech("5G"),
        "tile_centroids": cov.centroids,
        "nearest_lte_distance": cov.nearest_named("LTE"),
        "nearest_5g_distance": cov.nearest_named("5G"),
        "tile_lte_summary": cov.tile_summary("LTE"),
        "tile_5g_summary": cov.tile_summary("5G"),
    }
    written = {name: release.write_table(df, name) for name, df in tables.items()}
    for layer, table in (("towers_per_tile", "towers_per_tile"), ("towers_per_tile_lte", "tile_lte_summary"),
                         ("towers_per_tile_5g", "tile_5g_summary")):
        release.write_layer(cov.layer(written[table]), f"{layer}.geojson", layer_shards)
    speeds = ("avg_download_kbps", "avg_upload_kbps")
    return (written["towers_per_tile"].join(written["tile_lte_summary"].drop(*speeds), "tile_id", "left")
            .join(written["tile_5g_summary"].drop(*speeds), "tile_id", "left"))


def run_pipeline(spark: SparkSession, towers_csv: str, tiles_path: str, bbox: prepare.BBox, out_dir: str,
                 namespace: str = "analysis", layer_shards: int | None = None) -> PipelineResult:
    """Run the deployed coverage analysis and write its tables and layers.

    Each layer is written as ``layer_shards`` GeoJSON collections, or as many as its size needs.

    The cells, the analysis tables and the layers are one release of the store in ``<out_dir>/release`` and appear
    together. The catalog's tables are pointed at it afterwards, for readers who go by name. A missing or bad cell CSV fails the run
    before any table changes. A missing tile file skips the analysis; the cells are still loaded.
    """
    result = PipelineResult()
    towers = files.read_towers_csv(spark, towers_csv)
    files.validate_all(towers)
    tiles_table = f"{namespace}.speed_tiles"
    result.tiles_status = files.ingest_tiles_once(spark, tiles_path, tiles_table, f"{out_dir.rstrip('/')}/tables")
    store = ReleaseStore(spark, f"{out_dir.rstrip('/')}/release")
    with store.next_release() as release:
        cells = release.write_table(prepare.normalize_radio(towers), "cell_towers")
        if result.tiles_status != "missing":
            region = prepare.subset_region(prepare.parse_tiles(spark.table(tiles_table)), bbox)
            result.summary = write_analysis(release, cells, region, layer_shards)
    for name in release.tables:
        result.tables[name] = f"{namespace}.{name}"
        files.register_table(spark, result.tables[name], store.path(name))
    if result.tiles_status != "missing":
        result.tables["speed_tiles"] = tiles_table
    result.layers = {name.removesuffix(".geojson"): store.path(name) for name in release.layers}
    return result


def run_pipeline_v1(spark: SparkSession, towers_csv: str, tiles_path: str, bbox: prepare.BBox, out_dir: str,
                    namespace: str = "analysis_v1") -> PipelineResult:
    """Run the older host analysis: inferred cell types, raw ``LTE`` label, no 5G.

    Writes ``towers_per_tile``, ``towers_per_tile_lte``, ``tile_centroids``,
    ``nearest_lte_distance`` and ``tile_lte_summary`` plus the all-cells and LTE
    layers. The summary has one row per region tile with the LTE distance
    NULL when no cell is labelled ``LTE``.
    """
    result = PipelineResult()
    tables_root = f"{out_dir.rstrip('/')}/tables"
    cells = files.read_points_csv(spark, towers_csv)
    cells_table = f"{namespace}.cell_towers"
    files.replace_table(cells, cells_table, tables_root)
    result.tables["cell_towers"] = cells_table
    tiles_table = f"{namespace}.speed_tiles"
    result.tiles_status = files.ingest_tiles_once(spark, tiles_path, tiles_table, tables_root)
    if result.tiles_status == "missing":
        return result
    region = prepare.subset_region(prepare.parse_tiles(spark.table(tiles_table)), bbox)
    loaded = spark.table(cells_table).withColumn("radio_norm", F.col("radio"))
    cov = Coverage(loaded, region)
    measures = {"towers_all": F.lit(True), "towers_lte": F.col("radio") == "LTE"}
    counts = count_in_tiles(region, loaded, measures, keep=tile_speeds(region)).persist(StorageLevel.MEMORY_AND_DISK)
    nearest = cov.nearest("LTE", column="radio").withColumnRenamed("meters", "meters_to_nearest_lte")
    summary = counts.join(nearest, on="tile_id", how="left").select(
        "tile_id", "towers_all", "towers_lte", "avg_download_kbps", "avg_upload_kbps", "meters_to_nearest_lte")
    outputs = {
        "towers_per_tile": counts.select("tile_id", "towers_all", "avg_download_kbps", "avg_upload_kbps"),
        "towers_per_tile_lte": counts.select("tile_id", "towers_lte", "avg_download_kbps", "avg_upload_kbps"),
        "tile_centroids": cov.centroids,
        "nearest_lte_distance": nearest,
        "tile_lte_summary": summary.select("tile_id", "towers_lte", "avg_download_kbps", "avg_upload_kbps",
                                           "meters_to_nearest_lte"),
    }
    for name, df in outputs.items():
        files.replace_table(df, f"{namespace}.{name}", tables_root)
        result.tables[name] = f"{namespace}.{name}"
    for name, source in (("towers_per_tile", "towers_per_tile"), ("towers_per_tile_lte", "tile_lte_summary")):
        path = f"{out_dir.rstrip('/')}/layers/{name}.geojson"
        write_layer(cov.layer(spark.table(f"{namespace}.{source}")), path)
        result.layers[name] = path
    result.summary = summary
    return result
