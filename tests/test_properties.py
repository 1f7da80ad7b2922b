"""Grid joins and the nearest search equal brute force on random data with odd rows."""

from __future__ import annotations

import math
import random

import pytest

from covergrid.functions import geometry as G
from covergrid.operators import nearest, prepare
from covergrid.operators.nearest import nearest_distance
from covergrid.operators.spatial_join import spatial_join
from covergrid.session import cut_lineage


def _haversine(lon1, lat1, lon2, lat2, r=G.EARTH_RADIUS_M):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * r * math.asin(math.sqrt(min(1.0, a)))


@pytest.mark.parametrize("cell_deg", [0.003, 0.01, 0.5])
def test_spatial_join_equals_brute_force(spark, cell_deg):
    rnd = random.Random(7)
    step = 1 / 256
    tiles, rows = [], []
    for i in range(60):
        x0 = -60 + rnd.randrange(40) * step
        y0 = 13 + rnd.randrange(40) * step
        w = step * rnd.choice([1, 1, 2, 30])
        tiles.append((i, x0, y0, x0 + w, y0 + w))
        if rnd.random() < 0.5:
            wkt = f"POLYGON(({x0} {y0}, {x0 + w} {y0}, {x0 + w} {y0 + w}, {x0} {y0 + w}, {x0} {y0}))"
        else:
            wkt = f"POLYGON(({x0} {y0}, {x0} {y0 + w}, {x0 + w} {y0 + w}, {x0 + w} {y0}, {x0} {y0}))"
        rows.append((i, wkt, 1, 1))
    rows.append((99, None, 1, 1))
    pts = []
    for k in range(800):
        lon = -60 + rnd.randrange(60 * 4) * step / 4
        lat = 13 + rnd.randrange(60 * 4) * step / 4
        pts.append((k, lon if k % 97 else None, lat))
    pts += [pts[1]] * 5
    tdf = prepare.parse_tiles(spark.createDataFrame(rows, "ogc_fid bigint, tile string, avg_d_kbps bigint, avg_u_kbps bigint"))
    pdf = spark.createDataFrame(pts, "pid bigint, lon double, lat double")
    got = sorted((r.tile_id, r.pid) for r in spatial_join(
        tdf.select("tile_id", *prepare.POLYGON_COLUMNS), pdf, cell_deg=cell_deg).collect())
    want = sorted((t[0], p[0]) for t in tiles for p in pts
                  if p[1] is not None and t[1] <= p[1] <= t[3] and t[2] <= p[2] <= t[4])
    assert got == want


def test_spatial_join_plan_is_an_equi_join_without_python(spark):
    tdf = prepare.parse_tiles(spark.createDataFrame([(1, "POLYGON((0 0, 1 0, 1 1, 0 1, 0 0))", 1, 1)],
                                                    "ogc_fid bigint, tile string, avg_d_kbps bigint, avg_u_kbps bigint"))
    pdf = spark.createDataFrame([(0.5, 0.5)], "lon double, lat double")
    plan = spatial_join(tdf.select("tile_id", *prepare.POLYGON_COLUMNS), pdf)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_nearest_equals_brute_force_across_the_antimeridian(spark):
    rnd = random.Random(11)
    origins = [(i, rnd.uniform(-180, 180), rnd.uniform(-80, 80)) for i in range(40)]
    origins += [(100, 179.9, 0.0), (101, -179.9, 0.0), (102, None, None)]
    sites = [(rnd.uniform(-180, 180), rnd.uniform(-85, 85)) for _ in range(300)]
    sites += [(-179.95, 0.01), (sites[0][0], sites[0][1]), (None, 5.0)]
    odf = spark.createDataFrame(origins, "tile_id bigint, centroid_lon double, centroid_lat double")
    sdf = spark.createDataFrame(sites, "lon double, lat double")
    got = {r.tile_id: r.meters for r in nearest_distance(odf, sdf).collect()}
    for tid, lon, lat in origins:
        if lon is None:
            assert got[tid] is None
            continue
        want = min(_haversine(lon, lat, s[0], s[1]) for s in sites if s[0] is not None)
        assert got[tid] == pytest.approx(want, rel=1e-9, abs=1e-6)


def _nearest_matches(spark, origins, sites, slack=1.0):
    odf = spark.createDataFrame([(i, *o) for i, o in enumerate(origins)], "tile_id bigint, centroid_lon double, centroid_lat double")
    sdf = spark.createDataFrame(sites, "lon double, lat double")
    got = {r.tile_id: r.meters for r in nearest_distance(odf, sdf, slack=slack).collect()}
    assert len(got) == len(origins)
    for i, (lon, lat) in enumerate(origins):
        want = min(_haversine(lon, lat, *site) for site in sites)
        assert want - 1e-6 <= got[i] <= slack * want + 1e-6


@pytest.mark.parametrize("levels", [2, 5])
@pytest.mark.parametrize("slack", [1.0, 1.01])
def test_nearest_equals_brute_force_when_all_sites_are_far(spark, monkeypatch, levels, slack):
    """Origins an ocean away from a dense block, next to one, and at the poles; with few levels, cubes stay full of sites."""
    monkeypatch.setattr(nearest, "_LEVELS", levels)
    rnd = random.Random(5)
    block = lambda n, lon, lat: [(round(rnd.uniform(lon, lon + 1), 4), round(rnd.uniform(lat, lat + 1), 4)) for _ in range(n)]
    origins = block(40, 60, 0) + block(20, 1.2, 0) + [(0.0, 90.0), (12.0, -90.0), (-179.9, 5.0), (-179.0, 0.5)]
    _nearest_matches(spark, origins, block(400, 0, 0) + [(170.0, 60.0), (90.0, -89.0)], slack)


def test_near_search_deals_out_crowded_blocks(spark, monkeypatch):
    """A town with more sites than are kept together: parts are searched apart, and each origin gets the best of them."""
    monkeypatch.setattr(nearest, "_BLOCK_SITES", 100)
    monkeypatch.setattr(nearest, "_far", None)  # everything is settled nearby
    rnd = random.Random(8)
    place = lambda: (round(rnd.uniform(10, 10.1), 5), round(rnd.uniform(50, 50.1), 5))
    _nearest_matches(spark, [place() for _ in range(150)], [place() for _ in range(1000)])


def test_far_search_visits_few_cubes(spark, monkeypatch):
    """The rows that a level keeps grow with the origins, not with the sites behind the nearest ones."""
    sizes = []
    monkeypatch.setattr(nearest, "cut_lineage", lambda df: (lambda kept: sizes.append(
        kept.selectExpr("sum(size(cubes)) AS n").first()["n"] if "cubes" in kept.columns else 0) or kept)(cut_lineage(df)))
    rnd = random.Random(6)
    origins = [(60 + rnd.random(), rnd.random()) for _ in range(50)]
    _nearest_matches(spark, origins, [(rnd.random(), rnd.random()) for _ in range(5000)])
    assert 0 < max(sizes) < 50 * 100


def test_nearest_without_candidates_or_points(spark):
    odf = spark.createDataFrame([(1, 0.0, 0.0)], "tile_id bigint, centroid_lon double, centroid_lat double")
    none = spark.createDataFrame([], "lon double, lat double")
    assert nearest_distance(odf, none).count() == 0
    pointless = spark.createDataFrame([(None, None)], "lon double, lat double")
    assert [r.meters for r in nearest_distance(odf, pointless).collect()] == [None]


def test_approximate_nearest_stays_within_slack(spark):
    rnd = random.Random(3)
    origins = [(i, rnd.uniform(-60, -59), rnd.uniform(13, 14)) for i in range(50)]
    sites = [(rnd.uniform(-61, -58), rnd.uniform(12, 15)) for _ in range(200)]
    odf = spark.createDataFrame(origins, "tile_id bigint, centroid_lon double, centroid_lat double")
    sdf = spark.createDataFrame(sites, "lon double, lat double")
    got = {r.tile_id: r.meters for r in nearest_distance(odf, sdf, slack=1.01).collect()}
    for tid, lon, lat in origins:
        exact = min(_haversine(lon, lat, s[0], s[1]) for s in sites)
        assert exact - 1e-6 <= got[tid] <= 1.01 * exact + 1e-6
