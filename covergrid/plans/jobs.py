"""Named jobs over a folder of coverage tables.

Each job takes ``(spark, folder)``, reads the tables it needs from
``<folder>/<table>.parquet`` and returns a lazy DataFrame. Jobs that publish
a table or export a file write it under the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covergrid.operators import prepare
from covergrid.operators.coverage import Coverage
from covergrid.operators.prepare import STUDY_REGION
from covergrid.session import checkpoint_root, cut_lineage
from covergrid.sources import files
from covergrid.sources import tables as T

# Tile columns the per-tile analysis reads besides the polygon.
ANALYSIS_TILE_COLUMNS = ["avg_d_kbps", "avg_u_kbps"]


def region_tiles(spark: SparkSession, folder: str, bbox=STUDY_REGION, columns: list[str] | None = None) -> DataFrame:
    """Parsed tiles whose polygon touches the region (all columns unless ``columns`` is given)."""
    return prepare.subset_region(prepare.parse_tiles(T.speed_tiles(spark, folder), columns=columns), bbox)


def coverage(spark: SparkSession, folder: str, bbox=STUDY_REGION) -> Coverage:
    return Coverage(T.cell_towers(spark, folder), region_tiles(spark, folder, bbox, ANALYSIS_TILE_COLUMNS))


def _published(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as table ``coverage.<name>``, replacing any previous one, and return what was written."""
    spark = df.sparkSession
    files.replace_table(df, f"coverage.{name}", f"{checkpoint_root(spark)}/tables")
    return spark.table(f"coverage.{name}")


def _export_path(spark: SparkSession, name: str) -> str:
    return f"{checkpoint_root(spark)}/exports/{name}"


def towers_per_tile(spark: SparkSession, folder: str) -> DataFrame:
    """Cells inside or on the boundary of each region tile, with its speeds."""
    return _published(coverage(spark, folder).towers_per_tile(), "towers_per_tile")


def towers_per_tile_lte(spark: SparkSession, folder: str) -> DataFrame:
    return _published(coverage(spark, folder).towers_per_tile_tech("LTE"), "towers_per_tile_lte")


def towers_per_tile_5g(spark: SparkSession, folder: str) -> DataFrame:
    return _published(coverage(spark, folder).towers_per_tile_tech("5G"), "towers_per_tile_5g")


def towers_per_tile_by_radio(spark: SparkSession, folder: str) -> DataFrame:
    """Counts by the raw labels LTE, UMTS and GSM plus all cells, with download speed."""
    c = coverage(spark, folder).counts
    return c.select(
        "tile_id",
        F.col("towers_lte_raw").alias("towers_lte"),
        F.col("towers_umts_raw").alias("towers_umts"),
        F.col("towers_gsm_raw").alias("towers_gsm"),
        "towers_all",
        "avg_download_kbps",
    )


def towers_per_tile_lte_raw(spark: SparkSession, folder: str) -> DataFrame:
    c = coverage(spark, folder).counts
    return c.select("tile_id", F.col("towers_lte_raw").alias("towers_lte"), "avg_download_kbps",
                    "avg_upload_kbps")


def tile_centroids(spark: SparkSession, folder: str) -> DataFrame:
    return _published(coverage(spark, folder).centroids, "tile_centroids")


def nearest_lte_distance(spark: SparkSession, folder: str) -> DataFrame:
    return _published(coverage(spark, folder).nearest_named("LTE"), "nearest_lte_distance")


def nearest_5g_distance(spark: SparkSession, folder: str) -> DataFrame:
    return _published(coverage(spark, folder).nearest_named("5G"), "nearest_5g_distance")


def nearest_lte_distance_raw(spark: SparkSession, folder: str) -> DataFrame:
    return coverage(spark, folder).nearest_named("LTE", column="radio")


def tile_lte_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _published(coverage(spark, folder).tile_summary("LTE"), "tile_lte_summary")


def tile_5g_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _published(coverage(spark, folder).tile_summary("5G"), "tile_5g_summary")


def speed_vs_lte_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Raw download speed against distance to the nearest raw-labelled LTE cell."""
    cov = coverage(spark, folder)
    dist = cov.nearest_named("LTE", column="radio")
    out = cov.tiles.select("tile_id", "avg_d_kbps").join(dist, on="tile_id", how="left")
    return _published(out.select("tile_id", "meters_to_nearest_lte", "avg_d_kbps"), "speed_vs_distance")


def coverage_etl_run(spark: SparkSession, folder: str) -> DataFrame:
    """The deployed analysis as one table: counts, speeds and LTE/5G distances per region tile."""
    return coverage(spark, folder).run_table()


def tiles_without_towers(spark: SparkSession, folder: str) -> DataFrame:
    cov = coverage(spark, folder)
    empty = cov.counts.where(F.col("towers_all") == 0).select("tile_id", "avg_download_kbps")
    return empty.join(cov.nearest_named("LTE"), on="tile_id", how="left")


def tile_tower_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Every region tile paired with each cell inside it or on its boundary."""
    from covergrid.operators.spatial_join import spatial_join, with_unmatched

    tiles = region_tiles(spark, folder, columns=[])
    cells = T.cell_towers(spark, folder).select("lon", "lat", "mcc", "mnc", "lac", "cellid", "radio")
    polygons = tiles.select("tile_id", *prepare.POLYGON_COLUMNS)
    pairs = spatial_join(polygons, cells).select("tile_id", *cells.columns)
    occupied = spatial_join(polygons, cells.select("lon", "lat").distinct())
    return with_unmatched(tiles.select("tile_id"), pairs, occupied)


def operator_tile_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Matched cells per tile and network operator (mcc, mnc), with LTE and 5G counts."""
    from covergrid.operators.spatial_join import spatial_join

    tiles = region_tiles(spark, folder, columns=[])
    cells = prepare.normalize_radio(T.cell_towers(spark, folder))
    sites = (prepare.cell_points(cells).groupBy("lon", "lat", "mcc", "mnc")
             .agg(F.count(F.lit(1)).alias("n"),
                  F.count_if(F.col("radio_norm") == "LTE").alias("n_lte"),
                  F.count_if(F.col("radio_norm") == "5G").alias("n_5g")))
    pairs = spatial_join(tiles.select("tile_id", *prepare.POLYGON_COLUMNS), sites)
    return pairs.groupBy("tile_id", "mcc", "mnc").agg(
        F.sum("n").alias("towers"), F.sum("n_lte").alias("towers_lte"), F.sum("n_5g").alias("towers_5g"))


def radio_normalize(spark: SparkSession, folder: str) -> DataFrame:
    return prepare.normalize_radio(T.cell_towers(spark, folder))


def radio_normalize_article(spark: SparkSession, folder: str) -> DataFrame:
    return prepare.normalize_radio(T.cell_towers(spark, folder), rules="substring")


def radio_label_census(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per exact raw label with the class each classifier gives it."""
    from covergrid.functions import radio as R

    counts = T.cell_towers(spark, folder).groupBy("radio").agg(F.count(F.lit(1)).alias("cells"))
    return counts.select("radio", R.radio_class("radio").alias("radio_norm"),
                         R.radio_class_substring("radio").alias("radio_article"), "cells")


def technology_cells(spark: SparkSession, folder: str, tech: str | None = "LTE",
                     column: str = "radio_norm") -> DataFrame:
    return prepare.filter_radio(prepare.normalize_radio(T.cell_towers(spark, folder)), tech, column)


def tower_points_build(spark: SparkSession, folder: str) -> DataFrame:
    return prepare.with_point(T.cell_towers(spark, folder))


def geometry_column_repair(spark: SparkSession, folder: str) -> DataFrame:
    return prepare.ensure_geometry(T.cell_towers(spark, folder))


def tile_polygon_parse(spark: SparkSession, folder: str) -> DataFrame:
    tiles = prepare.parse_tiles(T.speed_tiles(spark, folder), columns=["ogc_fid"])
    return tiles.select("ogc_fid", "rings", "xmin", "ymin", "xmax", "ymax")


def region_tile_subset(spark: SparkSession, folder: str) -> DataFrame:
    return region_tiles(spark, folder).select(*T.TILE_COLUMNS)


def _layer(cov: Coverage, name: str) -> DataFrame:
    if name == "all":
        return cov.layer(cov.towers_per_tile())
    return cov.layer(cov.tile_summary("LTE" if name == "lte" else "5G"))


def _layers(cov: Coverage) -> dict[str, DataFrame]:
    cov.counts = cut_lineage(cov.counts)  # all layers share one spatial join
    cov.search_nearest(["LTE", "5G"])
    return {name: _layer(cov, name) for name in ("all", "lte", "5g")}


_LAYER_VALUE = {"all": "towers_all", "lte": "towers_lte", "5g": "towers_5g"}


def tile_layer_all(spark: SparkSession, folder: str) -> DataFrame:
    return _layer(coverage(spark, folder), "all")


def tile_layer_lte(spark: SparkSession, folder: str) -> DataFrame:
    return _layer(coverage(spark, folder), "lte")


def tile_layer_5g(spark: SparkSession, folder: str) -> DataFrame:
    return _layer(coverage(spark, folder), "5g")


def tile_choropleth_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Choropleth class and colour of every tile of the three layers."""
    from covergrid.operators.layers import classify_layer

    cov = coverage(spark, folder)
    # Layer rows are exactly the region tiles, so the classes need only the counts.
    counts = cut_lineage(cov.counts)
    parts = [classify_layer(counts, name, value) for name, value in _LAYER_VALUE.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def choropleth_class_counts(spark: SparkSession, folder: str) -> DataFrame:
    from covergrid.operators.layers import class_counts

    return class_counts(tile_choropleth_classes(spark, folder))


def layer_qa_report(spark: SparkSession, folder: str) -> DataFrame:
    """Feature counts, NULL geometries and a three-row sample of each published layer.

    The report reads only each layer's rows, counts and speeds, so the layers
    are built without their distance columns and no distance search runs.
    """
    from covergrid.operators.layers import layer_report

    cov = coverage(spark, folder)
    cov.counts = cut_lineage(cov.counts)
    layers = {name: (cov.layer(cov.counts.select("tile_id", value, "avg_download_kbps", "avg_upload_kbps")), value)
              for name, value in _LAYER_VALUE.items()}
    return layer_report(layers)


def geojson_layer_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the three tile layers as GeoJSON; returns the Feature JSON of every tile."""
    from covergrid.sources.geojson import polygon_feature, write_feature_collections

    parts = []
    for name, df in _layers(coverage(spark, folder)).items():
        part = cut_lineage(df.select(F.lit(name).alias("layer"), "tile_id", polygon_feature(df).alias("feature")))
        file_name = "towers_per_tile" if name == "all" else f"towers_per_tile_{name}"
        write_feature_collections(part, _export_path(spark, f"{file_name}.geojson"), key="tile_id")
        parts.append(part)
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def tower_points(spark: SparkSession, folder: str) -> DataFrame:
    """Coordinates and raw radio label of every cell row; no coordinates unless both are there."""
    cells = T.cell_towers(spark, folder)
    both = F.col("lon").isNotNull() & F.col("lat").isNotNull()
    return cells.select(F.when(both, F.col("lon")).alias("lon"), F.when(both, F.col("lat")).alias("lat"), "radio")


def tower_point_layer_export(spark: SparkSession, folder: str, shards: int | None = None) -> DataFrame:
    """Write every cell row as a GeoJSON point feature; returns the features' coordinates and labels."""
    from covergrid.sources.geojson import point_feature, write_feature_collections

    points = tower_points(spark, folder)
    numbered = points.select(point_feature(points).alias("feature"), F.monotonically_increasing_id().alias("row"))
    write_feature_collections(numbered, _export_path(spark, "towers_points.geojson"), shards, key="row")
    return points


def geojson_features_read(spark: SparkSession, folder: str) -> DataFrame:
    from covergrid.sources.geojson import features_from_bodies

    return features_from_bodies(T.layer_files(spark, folder))


def heat_points_extract(spark: SparkSession, folder: str, weight_by: str | None = "weight") -> DataFrame:
    from covergrid.operators.layers import heat_points

    return heat_points(geojson_features_read(spark, folder), weight_by)


def heat_density_grid(spark: SparkSession, folder: str) -> DataFrame:
    from covergrid.operators.layers import heat_cells

    return heat_cells(heat_points_extract(spark, folder))


def tower_heat_density(spark: SparkSession, folder: str) -> DataFrame:
    from covergrid.operators.layers import heat_cells

    return heat_cells(tower_points(spark, folder), weight=None)


def vector_tile_features(spark: SparkSession, folder: str) -> DataFrame:
    """The all-cells layer cut into zoom-12 vector tiles with clipped tile coordinates."""
    from covergrid.operators.layers import vector_tile_boxes

    cov = coverage(spark, folder)
    layer = cov.tiles.select("tile_id", "xmin", "ymin", "xmax", "ymax").join(
        cov.towers_per_tile().select("tile_id", "towers_all"), on="tile_id", how="inner")
    return vector_tile_boxes(layer)


def tile_wkt_rejects(spark: SparkSession, folder: str) -> DataFrame:
    from covergrid.operators.audit import wkt_rejects

    return wkt_rejects(T.speed_tiles(spark, folder))


def region_mcc_audit(spark: SparkSession, folder: str) -> DataFrame:
    from covergrid.operators.audit import mcc_audit

    return mcc_audit(T.cell_towers(spark, folder), STUDY_REGION)


def tower_sites(spark: SparkSession, folder: str) -> DataFrame:
    from covergrid.operators.audit import sites

    return sites(T.cell_towers(spark, folder))


def dump_mcc_variants(spark: SparkSession, folder: str) -> DataFrame:
    from covergrid.operators.audit import mcc_variants

    return mcc_variants(T.cell_dump(spark, folder))


def input_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    from covergrid.operators.audit import quality_report

    return quality_report(T.cell_towers(spark, folder), T.speed_tiles(spark, folder),
                          region_tiles(spark, folder, columns=[]))


def country_tower_extract(spark: SparkSession, folder: str, mcc: str = "342") -> DataFrame:
    """Write one country's rows of the global cell dump as CSV, every column unchanged as text; returns them."""
    cells = prepare.filter_mcc(T.cell_dump(spark, folder), mcc)
    files.write_csv(cells, _export_path(spark, f"cells_{mcc}.csv"))
    return cells


def country_tile_extract(spark: SparkSession, folder: str, name: str = "Coral Isles", iso: str = "XC") -> DataFrame:
    """Write one country's speed tiles, by the first country column present, as Parquet; returns what was written."""
    path = _export_path(spark, f"tiles_{iso}.parquet")
    files.write_parquet(prepare.filter_country(T.speed_tiles(spark, folder), name, iso), path)
    return spark.read.parquet(path)


def study_region(spark: SparkSession, folder: str, region_id: int) -> tuple[DataFrame, prepare.BBox]:
    """One study region as a one-row table and as its rectangle parameter."""
    region = T.study_regions(spark, folder).where(F.col("region_id") == F.lit(region_id))
    row = region.select("xmin", "ymin", "xmax", "ymax").first()
    if row is None:
        raise KeyError(f"no study region {region_id}")
    return region, prepare.BBox(row.xmin, row.ymin, row.xmax, row.ymax)


def region_crawl_grid(spark: SparkSession, folder: str, region_id: int = 1, step: float = 0.01) -> DataFrame:
    """0.01-degree crawl cells of a study region with the API's bbox labels."""
    from covergrid.operators.grid import bbox_grid

    region, _ = study_region(spark, folder, region_id)
    grid = bbox_grid(region, step, step)
    return grid.select("cell_id", "ix", "iy", "lon0", "lat0", "lon1", "lat1", "label")


def crawl_page_plan(spark: SparkSession, folder: str, region_id: int = 1, step: float = 0.01,
                    limit: int = 50) -> DataFrame:
    """Pages of 50 rows to request per non-empty crawl cell, counted from the cell table."""
    from covergrid.operators.grid import cell_pages

    region, bbox = study_region(spark, folder, region_id)
    return cell_pages(T.cell_towers(spark, folder), region, bbox, step, step, limit)


def crawl_resume_plan(spark: SparkSession, folder: str, region_id: int = 1, step: float = 0.01,
                      limit: int = 50) -> DataFrame:
    """Pages still to fetch to complete an interrupted area crawl, and why each is due."""
    from covergrid.operators.grid import bbox_grid, pages_to_fetch
    from covergrid.sources.pages import page_status

    region, _ = study_region(spark, folder, region_id)
    fetches = page_status(T.api_pages(spark, folder)).select(
        F.col("bbox").alias("label"), "offset", F.col("reason").isNull().alias("good"), "data_rows")
    return pages_to_fetch(bbox_grid(region, step, step), fetches, limit)


def crawl_pages_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Write the cell rows of every good crawled page as CSV, duplicates kept, and the bad pages apart; returns the rows."""
    from covergrid.sources.pages import merge_pages

    cells, bad = merge_pages(T.api_pages(spark, folder))
    files.write_csv(files.towers_for_csv(cells), _export_path(spark, "crawled_cells.csv"))
    files.write_parquet(bad, _export_path(spark, "crawled_bad_pages.parquet"))
    return cells


def crawl_page_audit(spark: SparkSession, folder: str) -> DataFrame:
    from covergrid.sources.pages import audit_pages

    return audit_pages(T.api_pages(spark, folder))


def multi_region_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """The deployed analysis for every study region at once, one row per region and tile.

    Per-tile figures don't depend on the region, so they are computed once for
    the union of all regions' tiles and joined to the region membership.
    """
    from covergrid.operators.regions import tiles_in_regions

    tiles = prepare.parse_tiles(T.speed_tiles(spark, folder), columns=ANALYSIS_TILE_COLUMNS)
    member = tiles_in_regions(T.study_regions(spark, folder), tiles)
    covered = tiles.join(member.select("tile_id").distinct(), on="tile_id", how="left_semi")
    table = Coverage(T.cell_towers(spark, folder), covered).run_table()
    out = member.join(table, on="tile_id", how="inner")
    return out.select("region_id", *table.columns)


def region_speed_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Tiles, mean speeds and tests per study region, by tile centroid."""
    from covergrid.functions.geometry import polygon_centroid
    from covergrid.operators.regions import points_in_regions

    tiles = prepare.parse_tiles(T.speed_tiles(spark, folder), columns=["avg_d_kbps", "avg_u_kbps", "tests"]).where(
        F.col("rings").isNotNull())
    centre = polygon_centroid()
    pts = tiles.select(centre["lon"].alias("lon"), centre["lat"].alias("lat"), "avg_d_kbps", "avg_u_kbps", "tests")
    regions = T.study_regions(spark, folder)
    inside = points_in_regions(regions, pts)
    agg = inside.groupBy("region_id").agg(
        F.count(F.lit(1)).alias("tiles"), F.avg("avg_d_kbps").alias("mean_download_kbps"),
        F.avg("avg_u_kbps").alias("mean_upload_kbps"), F.sum("tests").alias("tests"))
    out = regions.select("region_id").join(agg, on="region_id", how="left")
    return out.select("region_id", F.coalesce(F.col("tiles"), F.lit(0)).cast("bigint").alias("tiles"),
                      F.col("mean_download_kbps").cast("double").alias("mean_download_kbps"),
                      F.col("mean_upload_kbps").cast("double").alias("mean_upload_kbps"),
                      F.coalesce(F.col("tests"), F.lit(0)).cast("bigint").alias("tests"))


def approx_tower_sites_per_region(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Exact cell rows and estimated distinct locations (HyperLogLog++) per study region."""
    from covergrid.operators.regions import points_in_regions

    regions = T.study_regions(spark, folder)
    cells = prepare.cell_points(T.cell_towers(spark, folder)).select("lon", "lat")
    inside = points_in_regions(regions, cells)
    agg = inside.groupBy("region_id").agg(
        F.count(F.lit(1)).alias("cells"),
        F.approx_count_distinct(F.struct("lon", "lat"), rsd).alias("sites"))
    out = regions.select("region_id").join(agg, on="region_id", how="left")
    return out.select("region_id", F.coalesce(F.col("cells"), F.lit(0)).cast("bigint").alias("cells"),
                      F.coalesce(F.col("sites"), F.lit(0)).cast("bigint").alias("sites"))


def speed_coverage_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation and slope of download speed on cell counts and nearest LTE distance."""
    from covergrid.operators.stats import metric_correlations

    table = coverage(spark, folder).run_table()
    return metric_correlations(table, ["towers_all", "towers_lte", "towers_5g", "meters_to_nearest_lte"])


def approx_speed_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate download-speed percentiles per choropleth class of the all-cells layer."""
    from covergrid.operators.layers import classify_layer
    from covergrid.operators.stats import group_percentiles

    cov = coverage(spark, folder)
    classes = classify_layer(cov.counts, "all", "towers_all").select("tile_id", "class")
    values = classes.join(cov.tiles.select("tile_id", "avg_d_kbps"), on="tile_id")
    return group_percentiles(values, "class", "avg_d_kbps")


def approx_nearest_lte_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest LTE distance allowed to overshoot the exact one by at most 1%."""
    cov = coverage(spark, folder)
    return cov.nearest("LTE", slack=1.01).withColumnRenamed("meters", "meters_to_nearest_lte")


def download_speed_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted download speed per region tile from its coverage figures."""
    from covergrid.operators.stats import speed_model

    return speed_model(coverage(spark, folder).run_table())


def coverage_gap_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Connected clusters of adjacent region tiles that hold no LTE cell."""
    from covergrid.operators.clusters import tile_clusters

    cov = coverage(spark, folder)
    gaps = cov.tiles.join(cov.counts.where(F.col("towers_lte") == 0).select("tile_id"), on="tile_id",
                          how="left_semi")
    return tile_clusters(gaps)


def tile_ingest_once(spark: SparkSession, folder: str) -> DataFrame:
    """Load the speed tiles into a fresh catalog table once; a second run leaves it unchanged."""
    import uuid

    from covergrid.session import scratch_path
    from covergrid.sources.files import ingest_tiles_once

    target = f"covergrid_ingest.speed_tiles_{uuid.uuid4().hex[:12]}"
    root = scratch_path(spark, "ingest")
    source = T.table_path(folder, "speed_tiles")
    first = ingest_tiles_once(spark, source, target, root)
    second = ingest_tiles_once(spark, source, target, root)
    if (first, second) != ("loaded", "exists"):
        raise RuntimeError(f"unexpected ingest outcome: {first}, {second}")
    return spark.table(target)


def _synced_cells(spark: SparkSession, folder: str, mcc: int) -> tuple[DataFrame, DataFrame]:
    """The cell table after a sync with the crawled pages, and the pages set aside."""
    from covergrid.operators.sync import sync_cells
    from covergrid.sources.pages import merge_pages

    crawled, bad = merge_pages(T.api_pages(spark, folder))
    return sync_cells(T.cell_towers(spark, folder), crawled, mcc), bad


def tower_table_sync(spark: SparkSession, folder: str, mcc: int = 342) -> DataFrame:
    """The cell table with one country's crawled cells renewed and new ones added, published with the bad pages."""
    from covergrid.sources.releases import ReleaseStore

    store = ReleaseStore(spark, f"{checkpoint_root(spark)}/cells")
    cells, bad = _synced_cells(spark, folder, mcc)
    with store.next_release() as release:
        release.write_table(cells, "cell_towers")
        release.write_table(bad, "bad_pages")
    return store.table("cell_towers")


CHANGE_COLUMNS = ["towers_all", "towers_lte", "towers_5g", "meters_to_nearest_lte", "meters_to_nearest_5g"]


def coverage_release_refresh(spark: SparkSession, folder: str, mcc: int = 342, layer_shards: int | None = None) -> DataFrame:
    """Publish the cells, analysis tables and layers after a crawl in one step; returns the tiles whose figures changed."""
    from functools import reduce

    from covergrid.plans.pipeline import write_analysis
    from covergrid.sources.releases import ReleaseStore

    region = region_tiles(spark, folder, columns=ANALYSIS_TILE_COLUMNS)
    before = cut_lineage(Coverage(T.cell_towers(spark, folder), region).run_table()).alias("before")
    cells, bad = _synced_cells(spark, folder, mcc)
    with ReleaseStore(spark, f"{checkpoint_root(spark)}/coverage").next_release() as release:
        release.write_table(bad, "bad_pages")
        after = write_analysis(release, release.write_table(cells, "cell_towers"), region, layer_shards).alias("after")
    both = before.join(after, "tile_id")

    def differs(name: str):
        old, new = F.col(f"before.{name}"), F.col(f"after.{name}")
        near = F.abs(old - new) < 0.001 if name.startswith("meters") else F.lit(False)
        return ~(old.eqNullSafe(new) | F.coalesce(near, F.lit(False)))

    changed = reduce(lambda a, b: a | b, map(differs, CHANGE_COLUMNS))
    return both.where(changed).select("tile_id", *[F.col(f"{side}.{name}").alias(f"{name}_{side}")
                                                   for name in CHANGE_COLUMNS for side in ("before", "after")])


def coverage_overview_pyramid(spark: SparkSession, folder: str) -> DataFrame:
    """Tiles, cells, tests and mean speeds per map tile of every zoom from 0 to 16, for the whole world."""
    from covergrid.operators.pyramid import roll_up

    tiles = prepare.parse_tiles(T.speed_tiles(spark, folder), columns=["quadkey", "tests", *ANALYSIS_TILE_COLUMNS]).where(
        F.col("rings").isNotNull())
    counts = Coverage(T.cell_towers(spark, folder), tiles).counts.select("tile_id", "towers_all", "towers_lte", "towers_5g")
    base = tiles.select("tile_id", "quadkey", "tests", *ANALYSIS_TILE_COLUMNS).join(counts, "tile_id")
    sums = {name: F.sum(name) for name in ("towers_all", "towers_lte", "towers_5g", "tests")}
    means = {"mean_download_kbps": "avg_d_kbps", "mean_upload_kbps": "avg_u_kbps"}
    return roll_up(base, sums, means)


def tile_speed_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Speeds and tests of every tile in two successive quarters, and how much the speeds changed."""
    from covergrid.operators.stats import quarter_change

    return quarter_change(T.speed_tiles(spark, folder), T.read_table(spark, folder, "speed_tiles_q2"))


def country_coverage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Tiles, technologies, speeds and mean distance to the nearest LTE cell per country."""
    tiles = prepare.parse_tiles(T.speed_tiles(spark, folder), columns=["iso_country", "tests", *ANALYSIS_TILE_COLUMNS]).where(
        F.col("rings").isNotNull())
    cov = Coverage(T.cell_towers(spark, folder), tiles)
    about = tiles.select("tile_id", "iso_country", "tests", *ANALYSIS_TILE_COLUMNS)
    counts = cov.counts.select("tile_id", "towers_lte", "towers_5g")
    return about.join(counts, "tile_id").join(cov.nearest_named("LTE"), "tile_id", "left").groupBy("iso_country").agg(
        F.count(F.lit(1)).alias("tiles"), F.sum("tests").alias("tests"),
        F.count_if(F.col("towers_lte") > 0).alias("tiles_lte"), F.count_if(F.col("towers_5g") > 0).alias("tiles_5g"),
        F.avg("avg_d_kbps").alias("mean_download_kbps"), F.avg("avg_u_kbps").alias("mean_upload_kbps"),
        F.avg("meters_to_nearest_lte").alias("mean_meters_to_nearest_lte"))


def zone_coverage_overlay(spark: SparkSession, folder: str) -> DataFrame:
    """Mean speeds and LTE share of every zone drawn in the layer files, by the area of the tiles it overlaps."""
    from covergrid.operators.zones import zone_figures
    from covergrid.sources.geojson import polygons_from_bodies

    zones = polygons_from_bodies(T.layer_files(spark, folder)).withColumn("zone", F.col("properties")["zone"]).drop("properties")
    tiles = prepare.parse_tiles(T.speed_tiles(spark, folder), columns=ANALYSIS_TILE_COLUMNS).where(F.col("rings").isNotNull())
    counts = Coverage(T.cell_towers(spark, folder), tiles).counts.select("tile_id", "towers_lte")
    figures = zone_figures(cut_lineage(zones), tiles.join(counts, "tile_id"), ["file_name", "feature_index"])
    return figures.select("file_name", "feature_index", "zone", "tiles", "mean_download_kbps", "mean_upload_kbps", "lte_share")


_SPEEDS = ["avg_download_kbps", "avg_upload_kbps"]
_TILESET = {"towers_per_tile": ["tile_id", "towers_all", *_SPEEDS],
            "towers_per_tile_lte": ["tile_id", "towers_lte", *_SPEEDS, "meters_to_nearest_lte"],
            "towers_per_tile_5g": ["tile_id", "towers_5g", *_SPEEDS, "meters_to_nearest_5g"]}


def vector_tileset_build(spark: SparkSession, folder: str, zooms: range = range(10, 15)) -> DataFrame:
    """The three coverage layers of the whole world as vector tiles, in a table sorted by zoom, column and row.

    A tile server finds one map tile by ``z, x, y`` from the table's statistics, without reading the rest.
    """
    from covergrid.operators.vector_tiles import cut_to_map_tiles, pack_map_tiles

    tiles = prepare.parse_tiles(T.speed_tiles(spark, folder), columns=ANALYSIS_TILE_COLUMNS).where(F.col("rings").isNotNull())
    figures = Coverage(T.cell_towers(spark, folder), tiles).run_table()
    pieces = cut_to_map_tiles(tiles.select("tile_id", "rings").join(figures, "tile_id"), zooms)
    packed = cut_lineage(pack_map_tiles(pieces, _TILESET))
    return _published(packed.repartitionByRange("z", "x", "y").sortWithinPartitions("z", "x", "y"), "vector_tiles")
