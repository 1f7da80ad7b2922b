"""Tile clusters on hand-built layouts, and loading tiles only once."""

from __future__ import annotations

import os

from covergrid.operators import prepare
from covergrid.operators.clusters import tile_clusters
from covergrid.operators.spatial_join import polygon_cells
from covergrid.sources import files


def _square(x0, y0, w=1.0):
    return f"POLYGON(({x0} {y0}, {x0 + w} {y0}, {x0 + w} {y0 + w}, {x0} {y0 + w}, {x0} {y0}))"


def test_long_chain_copies_and_corner_touches(spark):
    rows = [(i, _square(float(i), 0.0), 1, 1) for i in range(1, 201)]      # a chain of 200 tiles
    rows.append((500, _square(5.0, 0.0), 1, 1))                           # a copy of tile 5
    rows.append((600, _square(201.0, 1.0), 1, 1))                         # touches tile 200 at a corner only
    rows.append((700, _square(300.0, 300.0), 1, 1))                       # alone
    rows.append((800, _square(300.5, 300.25), 1, 1))                      # overlaps tile 700
    df = spark.createDataFrame(rows, "ogc_fid bigint, tile string, avg_d_kbps bigint, avg_u_kbps bigint")
    got = {r.tile_id: (r.cluster_id, r.cluster_tiles) for r in tile_clusters(prepare.parse_tiles(df)).collect()}
    assert all(got[i] == (1, 201) for i in range(1, 201))
    assert got[500] == (1, 201)
    assert got[600] == (600, 1)
    assert got[700] == (700, 2) and got[800] == (700, 2)


def test_polygons_of_any_shape_join_when_they_share_an_area(spark):
    shapes = {
        1: "POLYGON((0 0, 4 0, 2 3, 0 0))", 2: "POLYGON((0 2, 4 2, 2 -1, 0 2))",  # crossing triangles, no corner of one in the other
        10: "POLYGON((10 0, 18 0, 14 8, 10 0))", 11: _square(13.5, 1.0),  # a square inside a triangle
        20: "POLYGON((20 0, 24 0, 24 4, 20 4, 20 0))", 21: "POLYGON((22 0, 24 2, 22 4, 20 2, 22 0))",  # inscribed: all corners on the edges
        30: "POLYGON((30 0, 39 0, 39 9, 30 9, 30 0), (31 1, 38 1, 38 8, 31 8, 31 1))", 31: "POLYGON((33 3, 35 3, 34 5, 33 3))",  # in the hole
        40: "POLYGON((40 0, 42 0, 41 2, 40 0))", 41: "POLYGON((41 2, 42 4, 40 4, 41 2))",  # touching at one corner
        50: "POLYGON((50 0, 54 0, 50 4, 50 0))", 51: "POLYGON((54 4, 54 1, 51 4, 54 4))",  # bounds overlap, shapes don't
        60: "POLYGON((60 0, 62 0, 61 2, 60 0))", 61: "POLYGON((60 0, 62 0, 61 -2, 60 0))",  # a shared edge
    }
    df = spark.createDataFrame([(i, shape, 1, 1) for i, shape in shapes.items()],
                               "ogc_fid bigint, tile string, avg_d_kbps bigint, avg_u_kbps bigint")
    got = {r.tile_id: r.cluster_id for r in tile_clusters(prepare.parse_tiles(df)).collect()}
    assert got == {1: 1, 2: 1, 10: 10, 11: 10, 20: 20, 21: 20, 30: 30, 31: 31, 40: 40, 41: 41, 50: 50, 51: 51, 60: 60, 61: 60}


def test_a_large_polygon_takes_few_cells(spark):
    rows = [(1, _square(0.0, 0.0, 80.0), 1, 1), (2, _square(80.0, 5.0, 0.004), 1, 1), (3, _square(90.0, 5.0, 0.004), 1, 1)]
    tiles = prepare.parse_tiles(spark.createDataFrame(rows, "ogc_fid bigint, tile string, avg_d_kbps bigint, avg_u_kbps bigint"))
    assert polygon_cells(tiles).count() < 60
    assert {r.tile_id: r.cluster_id for r in tile_clusters(tiles).collect()} == {1: 1, 2: 1, 3: 3}


def test_ingest_loads_once_and_reports_missing_input(spark, tmp_path):
    src = str(tmp_path / "tiles.parquet")
    spark.createDataFrame([(1, "POLYGON((0 0, 1 0, 1 1, 0 0))"), (2, None)], "ogc_fid bigint, tile string") \
        .write.parquet(src)
    root = str(tmp_path / "tables")
    # A folder left behind by a stopped run must not count as a loaded table.
    os.makedirs(os.path.join(root, "ingest_test", "tiles-stopped"))
    assert files.ingest_tiles_once(spark, str(tmp_path / "nope.parquet"), "ingest_test.tiles", root) == "missing"
    assert not spark.catalog.tableExists("ingest_test.tiles")
    assert files.ingest_tiles_once(spark, src, "ingest_test.tiles", root) == "loaded"
    first = sorted(spark.table("ingest_test.tiles").collect())
    assert [r.tile_id for r in first] == [1, 2] and spark.table("ingest_test.tiles").columns[0] == "tile_id"
    spark.createDataFrame([(3, None)], "ogc_fid bigint, tile string").write.mode("append").parquet(src)
    assert files.ingest_tiles_once(spark, src, "ingest_test.tiles", root) == "exists"
    assert sorted(spark.table("ingest_test.tiles").collect()) == first
