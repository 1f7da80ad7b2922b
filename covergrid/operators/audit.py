"""Input health checks: rejected WKT, repeated rows, code spellings, cell sites.

Every check is one pass with partial aggregation; none gathers a table on the
driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covergrid.functions import geometry as G
from covergrid.operators import prepare


def wkt_rejects(tiles: DataFrame) -> DataFrame:
    """Tiles failing the literal ``POLYGON(`` guard with the reason, first match wins."""
    up = F.upper(F.col("tile"))
    reason = (
        F.when(F.col("tile").isNull(), "null")
        .when(up.startswith("MULTIPOLYGON"), "multipolygon")
        .when(up.rlike(r"^POLYGON\s"), "space")
        .when(up.startswith("POLYGON("), "case")
        .otherwise("other")
    )
    return tiles.where(~G.passes_wkt_guard("tile")).select("ogc_fid", "quadkey", reason.alias("reason"))


def cells_in_bbox(towers: DataFrame, bbox: prepare.BBox) -> DataFrame:
    """Cell points inside the closed rectangle."""
    return prepare.cell_points(towers).where(
        F.col("lon").between(bbox.xmin, bbox.xmax) & F.col("lat").between(bbox.ymin, bbox.ymax))


def mcc_audit(towers: DataFrame, bbox: prepare.BBox) -> DataFrame:
    """Cells inside a region by network code, rows and distinct cell identities."""
    cells = cells_in_bbox(towers, bbox)
    return cells.groupBy("mcc", "mnc").agg(
        F.count(F.lit(1)).alias("cells"),
        F.count_distinct("mcc", "mnc", "lac", "cellid").alias("distinct_cells"),
    )


def sites(towers: DataFrame) -> DataFrame:
    """Cell rows grouped by exact location: rows, distinct cells and radio classes."""
    cells = prepare.cell_points(prepare.normalize_radio(towers))
    return cells.groupBy("lon", "lat").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("mcc", "mnc", "lac", "cellid").alias("distinct_cells"),
        F.array_sort(F.collect_set("radio_norm")).alias("classes"),
    )


def mcc_variants(dump: DataFrame) -> DataFrame:
    """Distinct country-code texts with their integer code and whether they are plain."""
    mcc = F.col("mcc")
    trimmed = F.regexp_replace(mcc, r"^\s+|\s+\z", "")
    code = F.when(trimmed.rlike(r"^[0-9]+\z"), trimmed.try_cast("int"))
    plain = mcc.rlike(r"^(0|[1-9][0-9]*)\z")
    counts = dump.groupBy("mcc").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("mcc", code.alias("code"), "rows",
                         F.coalesce(plain & code.isNotNull(), F.lit(False)).alias("exact"))


def repeat_rows(df: DataFrame) -> DataFrame:
    """Rows beyond the first of each group of identical rows (NULLs equal)."""
    counts = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return counts.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("repeats"))


def quality_report(towers: DataFrame, tiles: DataFrame, region_tiles: DataFrame) -> DataFrame:
    """Nine input health counts, one row each; each table is scanned once per figure group."""
    cell_figs = towers.agg(
        F.count(F.lit(1)).cast("bigint").alias("cells"),
        F.count_if(F.col("lon").isNull() | F.col("lat").isNull()).cast("bigint").alias("cells_without_point"),
        F.count_if((F.col("lon") == 0.0) & (F.col("lat") == 0.0)).cast("bigint").alias("cells_at_origin"),
    )
    tile_figs = tiles.agg(
        F.count(F.lit(1)).cast("bigint").alias("tiles"),
        F.count_if(~G.passes_wkt_guard("tile")).cast("bigint").alias("tiles_without_polygon"),
        F.count_if(F.col("avg_u_kbps").isNull()).cast("bigint").alias("tiles_null_upload"),
    )
    quad = tiles.groupBy("quadkey").agg(F.count(F.lit(1)).alias("_n")).agg(
        F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).cast("bigint")
        .alias("tile_repeat_geometries"))
    repeats = repeat_rows(towers).withColumnRenamed("repeats", "cell_repeat_rows")
    in_region = region_tiles.agg(F.count(F.lit(1)).cast("bigint").alias("tiles_in_region"))
    parts = [df.unpivot([], df.columns, "check", "value") for df in (cell_figs, repeats, tile_figs, in_region, quad)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
