"""Zones of any shape over tiles, shared areas, clipping, and what is left of an interrupted crawl."""

from __future__ import annotations

import json
import random

import pytest
from pyspark.sql import functions as F

from covergrid.functions.geometry import clip_ring, overlap_area, rings_type
from covergrid.operators.grid import pages_to_fetch
from covergrid.plans import jobs


def box(x0, y0, x1, y1):
    return [[x0, y0], [x1, y0], [x1, y1], [x0, y1], [x0, y0]]


def clipped(ring, x0, y0, x1, y1):
    """Plain clipping of a closed ring, one side after the other."""
    points = ring[:-1]
    for axis, side, sign in ((0, x0, 1), (0, x1, -1), (1, y0, 1), (1, y1, -1)):
        out = []
        for p, q in zip(points[-1:] + points[:-1], points):
            dp, dq = sign * (p[axis] - side), sign * (q[axis] - side)
            if (dp >= 0) != (dq >= 0):
                t = dp / (dp - dq)
                out.append([p[0] + t * (q[0] - p[0]), p[1] + t * (q[1] - p[1])])
            if dq >= 0:
                out.append(q)
        points = out
    return points


def area(points):
    return abs(sum(p[0] * q[1] - q[0] * p[1] for p, q in zip(points, points[1:] + points[:1]))) / 2


def star(rng, corners):
    """A ring around (0, 0) with corners at random distances, in either direction."""
    import math
    ring = [[rng.uniform(0.3, 2) * math.cos(2 * math.pi * k / corners), rng.uniform(0.3, 2) * math.sin(2 * math.pi * k / corners)]
            for k in range(corners)]
    ring = ring if rng.random() < 0.5 else ring[::-1]
    return ring + ring[:1]


def test_shared_area_and_clipping_match_plain_clipping(spark):
    rng = random.Random(5)
    cases = []
    for k in range(200):
        x, y = rng.uniform(-2, 1.5), rng.uniform(-2, 1.5)
        cases.append((k, [star(rng, rng.randint(3, 9))], x, y, x + rng.uniform(0.1, 2), y + rng.uniform(0.1, 2)))
    df = spark.createDataFrame(cases, f"k int, rings {rings_type()}, x0 double, y0 double, x1 double, y1 double")
    side = [F.col(c) for c in ("x0", "y0", "x1", "y1")]
    corners = F.array(*[F.array(side[a], side[b]) for a, b in ((0, 1), (2, 1), (2, 3), (0, 3), (0, 1))])
    rows = df.select("k", overlap_area(F.col("rings"), F.array(corners)).alias("area"),
                     clip_ring(F.col("rings")[0], *side).alias("ring")).collect()
    assert len(rows) == 200
    for row in rows:
        _, rings, *bounds = cases[row.k]
        want = area(clipped(rings[0], *bounds))
        assert row.area == pytest.approx(want, abs=1e-12)
        assert area(row.ring[:-1]) == pytest.approx(want, abs=1e-12)
        assert all(bounds[0] <= x <= bounds[2] and bounds[1] <= y <= bounds[3] for x, y in row.ring)


def test_shared_area_of_shapes_with_holes_and_notches(spark):
    frame = [box(0, 0, 4, 4), box(1, 1, 3, 3)]
    hook = [[[0, 0], [4, 0], [4, 1], [1, 1], [1, 4], [0, 4], [0, 0]]]
    cases = [(frame, [box(1, 1, 3, 3)], 0), (frame, [box(0, 0, 2, 2)], 3), ([box(0, 0, 2, 2)], frame, 3), (frame, frame, 12),
             (hook, [box(1, 1, 4, 4)], 0), (hook, [box(0, 0, 4, 4)], 7), (hook, hook, 7), (hook, frame, 7), ([box(0, 0, 1, 1)], [box(1, 0, 2, 1)], 0)]
    cases = [([[list(map(float, p)) for p in r] for r in a], [[list(map(float, p)) for p in r] for r in b], float(c)) for a, b, c in cases]
    df = spark.createDataFrame(cases, f"a {rings_type()}, b {rings_type()}, want double")
    for row in df.select(overlap_area(F.col("a"), F.col("b")).alias("got"), "want").collect():
        assert row.got == pytest.approx(row.want, abs=1e-12)


def wkt(ring):
    return "POLYGON((" + ",".join(f"{x} {y}" for x, y in ring) + "))"


def test_zone_figures(spark, tmp_path):
    def tile(fid, ring, down, up):
        return (fid, "0", wkt(ring) if ring else None, down, up, 1)

    tiles = [tile(1, box(0, 0, 1, 1), 100, 10), tile(2, box(1, 0, 2, 1), 300, None), tile(3, box(1, 0, 2, 1), 300, None),
             tile(4, box(5, 5, 6, 6), 900, 90), tile(5, None, 1, 1), tile(6, box(-50, -50, -10, 50), 700, 70)]
    spark.createDataFrame(tiles, "ogc_fid long, quadkey string, tile string, avg_d_kbps long, avg_u_kbps long, tests long").write.parquet(
        str(tmp_path / "speed_tiles.parquet"))
    spark.createDataFrame([(0.5, 0.5, "LTE"), (5.5, 5.5, "GSM")], "lon double, lat double, radio string").write.parquet(
        str(tmp_path / "cell_towers.parquet"))

    def feature(coordinates, **properties):
        return {"type": "Feature", "properties": properties, "geometry": {"type": "Polygon", "coordinates": coordinates}}

    shapes = [feature([[[0, 0], [2, 0], [0, 2], [0, 0]]], zone="triangle"),     
              feature([box(2, 0, 3, 1)], zone="touches"), feature([box(-30, 0, -29.999, 0.001)]),
              {"type": "Feature", "properties": {"zone": "point"}, "geometry": {"type": "Point", "coordinates": [0.5, 0.5]}},
              feature([box(-1, -1, 7, 7), box(-0.5, -0.5, 2.5, 2.5)], zone="ring")]
    body = json.dumps({"type": "FeatureCollection", "features": shapes})
    spark.createDataFrame([("a", body), ("b", '{"features": null}')], "file_name string, body string").write.parquet(
        str(tmp_path / "layer_files.parquet"))
    got = {r.feature_index: tuple(r)[2:] for r in jobs.zone_coverage_overlay(spark, str(tmp_path)).collect()}
    assert got.keys() == {0, 1, 2, 4}
    # The triangle covers the whole first tile and half of each copy of the second.
    assert got[0] == ("triangle", 3, pytest.approx((100 + 150 + 150) / 2), pytest.approx(10), pytest.approx(0.5))
    assert got[1] == ("touches", 0, None, None, None)
    assert got[2] == (None, 1, pytest.approx(700), pytest.approx(70), 0.0)
    assert got[4] == ("ring", 1, pytest.approx(900), pytest.approx(90), 0.0)


def test_pages_left_to_fetch(spark):
    fetches = [("cut", 0, True, 50), ("cut", 50, False, 0), ("cut", 100, True, 12),
               ("done", 0, True, 50), ("done", 50, True, 0), ("full", 0, True, 50), ("full", 0, False, 0),
               ("short", 0, True, 7), ("short", 150, False, 0), ("odd", 25, True, 50), ("failed", 0, False, 0)]
    labels = spark.createDataFrame([("done",), ("never",)], "label string")
    df = spark.createDataFrame(fetches, "label string, offset int, good boolean, data_rows int")
    got = sorted(tuple(r) for r in pages_to_fetch(labels, df).collect())
    assert got == [("cut", 50, "retry"), ("failed", 0, "retry"), ("full", 50, "next"), ("never", 0, "new"), ("odd", 0, "new"),
                   ("short", 0, "retry"), ("short", 50, "retry"), ("short", 100, "retry"), ("short", 150, "retry")]
