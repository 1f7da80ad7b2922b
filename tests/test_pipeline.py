"""The deployed pipeline end to end on a small hand-built input, run twice."""

from __future__ import annotations

import json
import math
import os

import pytest
from pyspark.sql import functions as F

from covergrid.operators.prepare import BBox
from covergrid.plans.pipeline import run_pipeline
from covergrid.sources import files


def _inputs(spark, tmp_path, bad=False):
    # Cell rows and tiles made up for the test; one cell sits on a shared edge.
    cells = [(0.5, 0.5, 342, 600, 1, 10, "LTE"), (1.0, 0.5, 342, 600, 1, 11, "UMTS"),
             (1.0, 0.5, 342, 600, 1, 11, "UMTS"), (None, 0.5, 342, 600, 1, 12, "NR"), (5.0, 5.0, 338, 5, 2, 13, "nr")]
    towers = spark.createDataFrame(cells, "lon double, lat double, mcc int, mnc int, lac int, cellid bigint, radio string")
    full = towers.select(*[(F.col(c) if c in towers.columns else F.lit(None).cast(t)).alias(c)
                           for c, t in (("lat", "double"), ("lon", "double"), ("mcc", "int"), ("mnc", "int"),
                                        ("lac", "int"), ("cellid", "bigint"), ("averagesig", "int"),
                                        ("range", "int"), ("samples", "int"), ("changeable", "int"),
                                        ("radio", "string"), ("rnc", "int"), ("cid", "int"), ("tac", "int"),
                                        ("sid", "int"), ("nid", "int"), ("bid", "int"))])
    csv = str(tmp_path / "cells")
    files.write_csv(files.towers_for_csv(full), csv)
    if bad:
        with open(os.path.join(csv, "part-bad.csv"), "w") as fh:
            fh.write("lat,lon,mcc,mnc,lac,cellid,averageSignalStrength,range,samples,changeable,radio,rnc,cid,tac,sid,nid,bid\n")
            fh.write("x,1,1,1,1,1,,,,,LTE,,,,,,\n")
    tiles = spark.createDataFrame(
        [(1, "POLYGON((0 0, 1 0, 1 1, 0 1, 0 0))", 100, 10), (2, "POLYGON((1 0, 2 0, 2 1, 1 1, 1 0))", 200, None),
         (3, "POLYGON ((0 0, 1 0, 1 1, 0 1, 0 0))", 300, 30), (4, "POLYGON((8 8, 9 8, 9 9, 8 9, 8 8))", 400, 40)],
        "ogc_fid bigint, tile string, avg_d_kbps bigint, avg_u_kbps bigint")
    tiles_path = str(tmp_path / "tiles.parquet")
    tiles.write.parquet(tiles_path)
    return csv, tiles_path


def test_pipeline_writes_tables_and_layers_and_reruns_the_same(spark, tmp_path):
    csv, tiles = _inputs(spark, tmp_path)
    out = str(tmp_path / "out")
    first = run_pipeline(spark, csv, tiles, BBox(0, 0, 2, 1), out, namespace="pipe_test")
    counts = {r.tile_id: r.towers_all for r in spark.table("pipe_test.towers_per_tile").collect()}
    assert counts == {1: 3, 2: 2}
    fiveg = {r.tile_id: r.meters_to_nearest_5g for r in spark.table("pipe_test.tile_5g_summary").collect()}
    assert fiveg[1] is not None and fiveg[1] > 0
    lte = {r.tile_id: r.meters_to_nearest_lte for r in spark.table("pipe_test.nearest_lte_distance").collect()}
    p = math.radians(0.5)
    a = math.cos(p) ** 2 * math.sin(math.radians(1.0) / 2) ** 2
    want = pytest.approx(2 * 6371008.7714 * math.asin(math.sqrt(a)), abs=1e-6)
    assert lte == {1: 0.0, 2: want}
    layer = first.layers["towers_per_tile"]
    bodies = [json.loads(r.value) for r in spark.read.text(layer, wholetext=True).collect()]
    feats = [f for b in bodies for f in b["features"]]
    assert sorted(f["properties"]["tile_id"] for f in feats) == [1, 2]
    assert [f for f in feats if f["properties"]["tile_id"] == 2][0]["properties"]["avg_upload_kbps"] is None
    before = sorted(spark.table("pipe_test.tile_lte_summary").collect())
    run_pipeline(spark, csv, tiles, BBox(0, 0, 2, 1), out, namespace="pipe_test")
    assert sorted(spark.table("pipe_test.tile_lte_summary").collect()) == before


def test_pipeline_stops_on_a_bad_value_before_writing(spark, tmp_path):
    csv, tiles = _inputs(spark, tmp_path, bad=True)
    with pytest.raises(Exception):
        run_pipeline(spark, csv, tiles, BBox(0, 0, 2, 1), str(tmp_path / "out"), namespace="pipe_bad")
    assert not spark.catalog.tableExists("pipe_bad.cell_towers")


def test_pipeline_without_tiles_still_loads_cells(spark, tmp_path):
    csv, _ = _inputs(spark, tmp_path)
    result = run_pipeline(spark, csv, str(tmp_path / "missing.parquet"), BBox(0, 0, 2, 1),
                          str(tmp_path / "out"), namespace="pipe_missing")
    assert result.tiles_status == "missing"
    assert spark.table("pipe_missing.cell_towers").count() == 5
