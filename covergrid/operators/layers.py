"""Map products: choropleth classes, heat points and density, vector tiles, QA.

All of them are row expressions or grouped aggregations with partial
(map-side) aggregation, so hot cells collapse before any shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from covergrid.functions import geometry as G
from covergrid.functions.choropleth import SCALES, choropleth_class, choropleth_colour

# Text that reads as a decimal number, white space around it allowed.
NUMBER_TEXT = r"^\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*$"

# Tolerance, in tile widths, for deciding that two edges coincide.
_EDGE_TOLERANCE = 1e-9

HEAT_ZOOM = 12
HEAT_RADIUS_PX = 18
TILE_PX = 256


def classify_layer(layer: DataFrame, layer_name: str, value: str) -> DataFrame:
    """``layer, tile_id, value, class, colour`` for one map layer."""
    scale = SCALES[layer_name]
    cls = choropleth_class(value, scale["breaks"])
    return layer.select(
        F.lit(layer_name).alias("layer"),
        "tile_id",
        F.col(value).cast("bigint").alias("value"),
        cls.alias("class"),
        choropleth_colour(cls, scale["colours"]).alias("colour"),
    )


def class_counts(classified: DataFrame) -> DataFrame:
    """Tiles per layer and class, every class 0 to 5 of every layer present."""
    spark = classified.sparkSession
    grid = spark.createDataFrame([(name, c) for name in SCALES for c in range(6)], "layer string, class int")
    counts = classified.groupBy("layer", "class").agg(F.count(F.lit(1)).alias("tiles"))
    return grid.join(counts, on=["layer", "class"], how="left").select(
        "layer", "class", F.coalesce(F.col("tiles"), F.lit(0)).cast("bigint").alias("tiles"))


def heat_weight(text_col: str) -> F.Column:
    """Weight from property text: a decimal number is used, anything else or 0 gives 1."""
    text = F.col(text_col)
    num = F.when(text.rlike(NUMBER_TEXT), F.trim(text).cast("double"))
    return F.when(num.isNull() | F.isnan(num) | (num == 0.0), F.lit(1.0)).otherwise(num)


def heat_points(features: DataFrame, weight_by: str | None = "weight") -> DataFrame:
    """Point features as ``file_name, feature_index, lat, lon, weight``."""
    pts = features.where((F.col("geometry_type") == "Point") & F.col("lon").isNotNull() & F.col("lat").isNotNull())
    weight = heat_weight("_w") if weight_by else F.lit(1.0)
    if weight_by:
        pts = pts.withColumn("_w", F.col("properties").getItem(weight_by))
    return pts.select("file_name", "feature_index", "lat", "lon", weight.alias("weight"))


def heat_cells(points: DataFrame, zoom: int = HEAT_ZOOM, radius_px: int = HEAT_RADIUS_PX,
               weight: str | None = "weight") -> DataFrame:
    """Sum weights per Web Mercator cell of ``radius_px`` pixels at ``zoom``."""
    inside = points.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()
                          & (F.abs(F.col("lat")) < G.MERCATOR_MAX_LAT))
    px = G.mercator_world_pixel(F.col("lon"), F.col("lat"), zoom, TILE_PX)
    keyed = inside.select(
        F.floor(px["px"] / radius_px).alias("cx"),
        F.floor(px["py"] / radius_px).alias("cy"),
        (F.col(weight) if weight else F.lit(1.0)).alias("w"),
    )
    aggs = [F.count(F.lit(1)).alias("points")]
    if weight:
        aggs.insert(0, F.sum("w").alias("weight_sum"))
    out = keyed.groupBy("cx", "cy").agg(*aggs)
    return out.select(F.lit(zoom).cast("int").alias("zoom"), "cx", "cy", *[a for a in out.columns if a not in ("cx", "cy")])


def _span(lo, hi):
    """Integers lo..hi, empty when hi < lo (``sequence`` alone would count down)."""
    return F.when(hi >= lo, F.sequence(lo, hi))


def vector_tile_boxes(layer: DataFrame, zoom: int = 12, extent: int = 4096, buffer: int = 256,
                      value: str = "towers_all") -> DataFrame:
    """Assign rectangle features to z/x/y tiles with clipped integer tile coordinates.

    A feature lands in every tile whose interior its rectangle's interior
    overlaps. Coordinates are tile-local with y pointing down, rounded half
    away from zero and clamped to ``[-buffer, extent + buffer]``.
    """
    r = G.MERCATOR_RADIUS_M
    half = math.pi * r
    size = 2.0 * math.pi * r / (2 ** zoom)
    lo = G.mercator_metres(F.col("xmin"), F.col("ymin"))
    hi = G.mercator_metres(F.col("xmax"), F.col("ymax"))
    df = layer.select("tile_id", value, lo["mx"].alias("mx0"), lo["my"].alias("my0"),
                      hi["mx"].alias("mx1"), hi["my"].alias("my1"))
    # Edges that meet a tile edge land a hair off it after projection; the
    # tolerance (in tile widths) keeps a mere touch from counting as overlap.
    eps = F.lit(_EDGE_TOLERANCE)
    df = (df.withColumn("x", F.explode(_span(F.floor((F.col("mx0") + half) / size + eps),
                                             F.ceil((F.col("mx1") + half) / size - eps) - 1)))
            .withColumn("y", F.explode(_span(F.floor((half - F.col("my1")) / size + eps),
                                             F.ceil((half - F.col("my0")) / size - eps) - 1))))
    tminx = F.lit(-half) + F.col("x") * size
    tmaxy = F.lit(half) - F.col("y") * size

    def local(v):
        return F.least(F.greatest(F.round(v, 0), F.lit(-buffer)), F.lit(extent + buffer)).cast("int")

    return df.select(
        F.lit(zoom).cast("int").alias("z"),
        F.col("x").cast("int").alias("x"),
        F.col("y").cast("int").alias("y"),
        "tile_id",
        local((F.col("mx0") - tminx) / size * extent).alias("px_min"),
        local((tmaxy - F.col("my1")) / size * extent).alias("py_min"),
        local((F.col("mx1") - tminx) / size * extent).alias("px_max"),
        local((tmaxy - F.col("my0")) / size * extent).alias("py_max"),
        F.col(value).alias(value),
    )


def layer_report(layers: dict[str, tuple[DataFrame, str]], n: int = 3) -> DataFrame:
    """Per layer: features, NULL geometries, and the ``n`` rows with the smallest tile_id.

    The sample uses a ranked window limited to ``n``; Spark applies that limit
    within each partition before the shuffle, so no layer is gathered whole.
    """
    parts = []
    for name, (df, count_col) in layers.items():
        parts.append(df.select(
            F.lit(name).alias("layer"), "tile_id", F.col("rings").isNull().alias("no_geom"),
            F.struct(F.col("tile_id").cast("bigint").alias("tile_id"), F.col(count_col).cast("bigint").alias("count"),
                     F.col("avg_download_kbps").cast("decimal(12,2)").alias("avg_download_kbps"),
                     F.col("avg_upload_kbps").cast("decimal(12,2)").alias("avg_upload_kbps")).alias("s")))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    spark = rows.sparkSession
    names = spark.createDataFrame([(k,) for k in layers], "layer string")
    totals = rows.groupBy("layer").agg(F.count(F.lit(1)).alias("features"),
                                       F.count_if("no_geom").alias("null_geometries"))
    w = Window.partitionBy("layer").orderBy("tile_id")
    sample = (rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n)
              .groupBy("layer").agg(F.array_sort(F.collect_list("s")).alias("sample")))
    out = names.join(totals, on="layer", how="left").join(sample, on="layer", how="left")
    empty = F.array().cast("array<struct<tile_id:bigint,count:bigint,avg_download_kbps:decimal(12,2),"
                           "avg_upload_kbps:decimal(12,2)>>")
    return out.select(
        "layer",
        F.coalesce(F.col("features"), F.lit(0)).cast("bigint").alias("features"),
        F.coalesce(F.col("null_geometries"), F.lit(0)).cast("bigint").alias("null_geometries"),
        F.coalesce(F.col("sample"), empty).alias("sample"),
    )
