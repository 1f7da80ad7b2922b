"""Hand-worked geometry cases: boundaries, holes, region selection, centroids, WKT."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from covergrid.functions import geometry as G
from covergrid.operators import prepare
from covergrid.operators.coverage import centroids, count_in_tiles
from covergrid.operators.spatial_join import spatial_join, with_unmatched


def _tiles(spark, rows):
    df = spark.createDataFrame(rows, "ogc_fid bigint, tile string, avg_d_kbps bigint, avg_u_kbps bigint")
    return prepare.parse_tiles(df)


def _square(x0, y0, x1, y1):
    return f"POLYGON(({x0} {y0}, {x1} {y0}, {x1} {y1}, {x0} {y1}, {x0} {y0}))"


def test_shared_edge_and_corner_count_in_every_tile(spark):
    tiles = _tiles(spark, [(1, _square(0, 0, 1, 1), 1, 1), (2, _square(1, 0, 2, 1), 1, 1),
                           (3, _square(0, 1, 1, 2), 1, 1), (4, _square(1, 1, 2, 2), 1, 1)])
    pts = spark.createDataFrame([(1.0, 0.5, "e"), (1.0, 1.0, "c")], "lon double, lat double, id string")
    pairs = spatial_join(tiles.select("tile_id", *prepare.POLYGON_COLUMNS), pts, cell_deg=0.5)
    got = {r.id: r.n for r in pairs.groupBy("id").agg(F.count("*").alias("n")).collect()}
    assert got == {"e": 2, "c": 4}


def test_hole_excludes_inside_but_counts_its_edge(spark):
    wkt = "POLYGON((0 0, 4 0, 4 4, 0 4, 0 0), (1 1, 2 1, 2 2, 1 2, 1 1))"
    tiles = _tiles(spark, [(1, wkt, 1, 1)])
    assert tiles.first().is_rect is False
    pts = spark.createDataFrame([(1.5, 1.5, "in_hole"), (1.0, 1.5, "hole_edge"), (3.0, 3.0, "inside")],
                                "lon double, lat double, id string")
    pairs = spatial_join(tiles.select("tile_id", *prepare.POLYGON_COLUMNS), pts, cell_deg=1.0)
    assert sorted(r.id for r in pairs.collect()) == ["hole_edge", "inside"]


def test_region_needs_real_intersection_for_non_rectangles(spark):
    tiles = _tiles(spark, [(1, "POLYGON((0 0, 4 0, 0 4, 0 0))", 1, 1), (2, _square(0, 0, 4, 4), 1, 1)])
    near = prepare.subset_region(tiles, prepare.BBox(3, 3, 5, 5))
    assert [r.tile_id for r in near.collect()] == [2]
    inside = prepare.subset_region(tiles, prepare.BBox(1, 1, 2, 2))
    assert sorted(r.tile_id for r in inside.collect()) == [1, 2]
    touching = prepare.subset_region(tiles, prepare.BBox(4, 4, 5, 5))
    assert [r.tile_id for r in touching.collect()] == [2]


def test_centroid_is_area_weighted(spark):
    tiles = _tiles(spark, [(1, "POLYGON((0 0, 1 0, 4 0, 4 4, 0 4, 0 0))", 1, 1),
                           (2, "POLYGON((0 0, 0 4, 4 4, 4 0, 0 0))", 1, 1),
                           (3, "POLYGON((0 0, 4 0, 0 4, 0 0))", 1, 1),
                           (4, "POLYGON((0 0, 1 1, 2 2, 0 0))", 1, 1)])
    got = {r.tile_id: (r.centroid_lon, r.centroid_lat) for r in centroids(tiles).collect()}
    assert got[1] == (2.0, 2.0)
    assert got[2] == (2.0, 2.0)
    assert got[3] == pytest.approx((4 / 3, 4 / 3))
    assert got[4] == (None, None)


def test_empty_tile_counts_zero_and_keeps_speeds(spark):
    tiles = _tiles(spark, [(1, _square(0, 0, 1, 1), 1234, None)])
    towers = spark.createDataFrame([(5.0, 5.0)], "lon double, lat double")
    out = count_in_tiles(tiles, towers, {"towers_all": F.lit(True)},
                         keep=[F.col("avg_d_kbps").cast("decimal(12,2)").alias("d"),
                               F.col("avg_u_kbps").cast("decimal(12,2)").alias("u")]).first()
    assert (out.towers_all, float(out.d), out.u) == (0, 1234.0, None)


def test_unmatched_tiles_get_one_null_row(spark):
    tiles = _tiles(spark, [(1, _square(0, 0, 1, 1), 1, 1), (2, _square(5, 5, 6, 6), 1, 1)])
    pts = spark.createDataFrame([(0.5, 0.5), (0.5, 0.5)], "lon double, lat double")
    pairs = spatial_join(tiles.select("tile_id", *prepare.POLYGON_COLUMNS), pts, cell_deg=0.25)
    rows = with_unmatched(tiles.select("tile_id"), pairs.select("tile_id", "lon", "lat"), pairs).collect()
    assert sorted((r.tile_id, r.lon) for r in rows if r.tile_id == 1) == [(1, 0.5), (1, 0.5)]
    assert [(r.tile_id, r.lon) for r in rows if r.tile_id == 2] == [(2, None)]


@pytest.mark.parametrize("wkt", ["POLYGON ((0 0, 1 0, 1 1, 0 0))", "polygon((0 0, 1 0, 1 1, 0 0))",
                                 "MULTIPOLYGON(((0 0, 1 0, 1 1, 0 0)))", None])
def test_wkt_guard_leaves_polygon_null(spark, wkt):
    row = _tiles(spark, [(1, wkt, 1, 1)]).first()
    assert row.rings is None and row.xmin is None


def test_bad_wkt_past_the_guard_fails(spark):
    with pytest.raises(Exception, match="invalid WKT polygon"):
        _tiles(spark, [(1, "POLYGON((junk", 1, 1)]).collect()


def test_wkt_numbers_are_parsed_exactly(spark):
    wkt = "POLYGON((-59.974365234375 13.389619591747598, -59.9688720703125 13.389619591747598, " \
          "-59.9688720703125 13.394963380464144, -59.974365234375 13.389619591747598))"
    row = _tiles(spark, [(1, wkt, 1, 1)]).first()
    assert row.rings[0][0] == [-59.974365234375, 13.389619591747598]
    assert row.xmax == -59.9688720703125 and row.ymax == 13.394963380464144


def test_haversine_examples(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 1.0), (179.5, 0.0, -179.5, 0.0)], "a double, b double, c double, d double")
    got = [r.m for r in df.select(G.haversine_m(F.col("a"), F.col("b"), F.col("c"), F.col("d")).alias("m")).collect()]
    assert [round(v, 2) for v in got] == [111195.08, 111195.08]


def test_polygon_text_must_have_closed_rings_and_may_be_long(spark):
    from covergrid.functions.geometry import parse_wkt_polygon

    n = 20_000
    long = ", ".join(f"{k} {k % 7}" for k in [*range(n), 0])
    texts = ["POLYGON((0 0, 4 0, 4 4, 0 4))", "POLYGON((0 0, 1 1))", "POLYGON((0 0, 1 0, 1 x, 0 0))",
             "POLYGON((0 0, 4 0, 4 4, 0 0))", f"POLYGON(({long}))"]
    rows = spark.createDataFrame(list(enumerate(texts)), "k int, wkt string").select(
        "k", F.size(F.get(parse_wkt_polygon("wkt", strict=False), F.lit(0))).alias("n")).orderBy("k").collect()
    assert [r["n"] for r in rows] == [None, None, None, 4, n + 1]


def test_correlation_is_missing_for_a_constant_side(spark):
    from covergrid.operators.stats import metric_correlations

    table = spark.range(0, 1000, 1, 7).select(F.lit(0.1).alias("x"), F.col("id").cast("double").alias("y"))
    row = metric_correlations(table, ["x"], "y").first()
    assert row["correlation"] is None and row["slope"] is None
