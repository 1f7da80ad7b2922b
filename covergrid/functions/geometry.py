"""Column expressions for planar lon/lat geometry.

Geometry lives in plain Spark types so that every test runs inside the JVM:

* a point is ``struct<lon:double, lat:double>``;
* a polygon is ``rings: array<array<array<double>>>`` (ring 0 is the shell, the
  others are holes, each ring a list of ``[x, y]`` pairs with the closing vertex
  repeated) plus its bounds ``xmin, ymin, xmax, ymax`` and a flag ``is_rect``
  telling whether the polygon is an axis-aligned rectangle.

Rectangles, which is what speed-test tiles are, take fast paths made of plain
comparisons that stay in whole-stage code generation; any other polygon falls
back to higher-order functions over its edges (on-edge test plus even-odd ray
casting).
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in metres used for great-circle distances.
EARTH_RADIUS_M = 6371008.7714
# Web Mercator sphere radius in metres.
MERCATOR_RADIUS_M = 6378137.0
# Latitude limit of the square Web Mercator world.
MERCATOR_MAX_LAT = 85.0511287798

WKT_GUARD = "POLYGON("

_NUMBER = r"^[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?\z"
_EDGE_SPACE = r"^\s+|\s+\z"
# The rings of a polygon, without the first and last parenthesis.
_RINGS = r"(?s)^POLYGON\(\s*\((.*)\)\s*\)\s*\z"


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def point(lon: str | Column = "lon", lat: str | Column = "lat") -> Column:
    """Point struct, NULL when either coordinate is NULL (no range check)."""
    lon, lat = _c(lon), _c(lat)
    return F.when(lon.isNotNull() & lat.isNotNull(), F.struct(lon.alias("lon"), lat.alias("lat")))


def passes_wkt_guard(wkt: str | Column) -> Column:
    """True only when the text starts with exactly ``POLYGON(``; NULL text gives False."""
    return F.coalesce(_c(wkt).startswith(WKT_GUARD), F.lit(False))


def parse_wkt_polygon(wkt: str | Column, strict: bool = True) -> Column:
    """Rings of a WKT polygon guarded by the literal ``POLYGON(`` prefix.

    Text failing the guard gives NULL. Text passing it must be a valid polygon:
    every ring is closed and has at least four points. With ``strict`` the job
    fails on anything else, otherwise it gives NULL.
    Every number is cast with Spark's string-to-double cast, which returns the
    double nearest the decimal text.
    """
    wkt = _c(wkt)
    number = lambda v: F.when(v.rlike(_NUMBER), v.try_cast("double"))
    rings = F.transform(
        F.split(F.regexp_extract(wkt, _RINGS, 1), r"\)\s*,\s*\("),
        lambda r: F.transform(F.split(r, ","), lambda p: F.transform(F.split(F.regexp_replace(p, _EDGE_SPACE, ""), r"\s+"), number)),
    )
    valid = lambda whole: F.forall(whole, lambda r: (F.size(r) >= 4) & (F.get(r, F.lit(0)) == F.element_at(r, -1)) & F.forall(
        r, lambda p: (F.size(p) == 2) & F.forall(p, lambda v: v.isNotNull())))
    if strict:
        invalid = F.raise_error(F.concat(F.lit("invalid WKT polygon: "), F.substring(wkt, 1, 120))).cast(rings_type())
    else:
        invalid = F.lit(None).cast(rings_type())
    # The one-element array lets the check and the result share a single parse.
    checked = F.get(F.transform(F.array(rings), lambda whole: F.when(valid(whole), whole).otherwise(invalid)), F.lit(0))
    return F.when(passes_wkt_guard(wkt), checked)


def rings_type() -> str:
    return "array<array<array<double>>>"


def _all_vertices(rings: Column) -> Column:
    return F.flatten(rings)


def polygon_bounds(rings: str | Column) -> dict[str, Column]:
    """Minimum and maximum vertex coordinates of a polygon."""
    verts = _all_vertices(_c(rings))
    xs = F.transform(verts, lambda p: p[0])
    ys = F.transform(verts, lambda p: p[1])
    return {
        "xmin": F.array_min(xs),
        "ymin": F.array_min(ys),
        "xmax": F.array_max(xs),
        "ymax": F.array_max(ys),
    }


def _ring_edges(ring: Column) -> Column:
    """Edges of one ring as ``struct<ax, ay, bx, by>``."""
    n = F.size(ring)
    return F.transform(
        F.slice(ring, 1, n - 1),
        lambda p, i: F.struct(
            p[0].alias("ax"),
            p[1].alias("ay"),
            F.element_at(ring, i + 2)[0].alias("bx"),
            F.element_at(ring, i + 2)[1].alias("by"),
        ),
    )


def polygon_edges(rings: str | Column) -> Column:
    """Edges of all rings of a polygon."""
    return F.flatten(F.transform(_c(rings), _ring_edges))


def _ring_signed_area2(ring: Column, ox: Column, oy: Column) -> Column:
    return F.aggregate(
        _ring_edges(ring),
        F.lit(0.0),
        lambda acc, e: acc + ((e.ax - ox) * (e.by - oy) - (e.bx - ox) * (e.ay - oy)),
    )


def polygon_area(rings: str | Column) -> Column:
    """Planar area of a polygon without its holes, whichever way its rings run."""
    areas = F.transform(_c(rings), lambda ring: F.abs(_ring_signed_area2(ring, ring[0][0], ring[0][1])) / 2.0)
    return F.aggregate(areas, 2.0 * F.get(areas, F.lit(0)), lambda total, area: total - area)


def is_rectangle(rings: str | Column, xmin: Column, ymin: Column, xmax: Column, ymax: Column) -> Column:
    """True when a one-ring polygon is exactly its bounding rectangle.

    Every edge must run along a side of the bounds and the ring must enclose
    the bounds' area once; collinear extra vertices and either orientation
    are allowed.
    """
    rings = _c(rings)
    shell = rings[0]
    along_sides = F.forall(
        _ring_edges(shell),
        lambda e: ((e.ax == e.bx) & ((e.ax == xmin) | (e.ax == xmax)))
        | ((e.ay == e.by) & ((e.ay == ymin) | (e.ay == ymax))),
    )
    area2 = F.abs(_ring_signed_area2(shell, xmin, ymin))
    box2 = 2.0 * (xmax - xmin) * (ymax - ymin)
    return (
        (F.size(rings) == 1)
        & (xmax > xmin)
        & (ymax > ymin)
        & along_sides
        & (F.abs(area2 - box2) <= F.lit(1e-9) * box2)
    )


def with_polygon_columns(df, wkt: str = "tile", strict: bool = True):
    """Add ``rings``, bounds and ``is_rect`` parsed from a WKT column."""
    df = df.withColumn("rings", parse_wkt_polygon(wkt, strict))
    for name, expr in polygon_bounds("rings").items():
        df = df.withColumn(name, expr)
    return df.withColumn(
        "is_rect",
        F.coalesce(
            is_rectangle("rings", F.col("xmin"), F.col("ymin"), F.col("xmax"), F.col("ymax")),
            F.lit(False),
        ),
    )


def _on_edge(px: Column, py: Column, e: Column) -> Column:
    cross = (e.bx - e.ax) * (py - e.ay) - (e.by - e.ay) * (px - e.ax)
    return (
        (cross == 0.0)
        & (px >= F.least(e.ax, e.bx))
        & (px <= F.greatest(e.ax, e.bx))
        & (py >= F.least(e.ay, e.by))
        & (py <= F.greatest(e.ay, e.by))
    )


def _crosses_ray(px: Column, py: Column, e: Column) -> Column:
    straddles = (e.ay > py) != (e.by > py)
    x_at = e.ax + (py - e.ay) * (e.bx - e.ax) / F.when(straddles, e.by - e.ay)
    return F.when(straddles, px < x_at).otherwise(F.lit(False))


def point_in_polygon_general(px: Column, py: Column, rings: Column) -> Column:
    """Closed point-in-polygon test for any polygon with holes.

    A point on any ring (shell or hole) counts; otherwise even-odd ray casting
    over all rings decides, so a point inside a hole is outside.
    """
    edges = polygon_edges(rings)
    on_boundary = F.exists(edges, lambda e: _on_edge(px, py, e))
    inside = F.aggregate(edges, F.lit(False), lambda acc, e: acc != _crosses_ray(px, py, e))
    return on_boundary | inside


def point_in_polygon(
    px: str | Column,
    py: str | Column,
    rings: str | Column = "rings",
    is_rect: str | Column = "is_rect",
    xmin: str | Column = "xmin",
    ymin: str | Column = "ymin",
    xmax: str | Column = "xmax",
    ymax: str | Column = "ymax",
) -> Column:
    """Point inside the polygon or on its boundary (planar, lon/lat degrees)."""
    px, py = _c(px), _c(py)
    in_box = (px >= _c(xmin)) & (px <= _c(xmax)) & (py >= _c(ymin)) & (py <= _c(ymax))
    return in_box & F.when(_c(is_rect), F.lit(True)).otherwise(point_in_polygon_general(px, py, _c(rings)))


def _segment_touches_rect(e: Column, rx0, ry0, rx1, ry1) -> Column:
    box = (
        (F.least(e.ax, e.bx) <= rx1)
        & (F.greatest(e.ax, e.bx) >= rx0)
        & (F.least(e.ay, e.by) <= ry1)
        & (F.greatest(e.ay, e.by) >= ry0)
    )
    dx, dy = e.bx - e.ax, e.by - e.ay

    def side(cx, cy):
        return F.signum(dx * (cy - e.ay) - dy * (cx - e.ax))

    sides = [side(rx0, ry0), side(rx1, ry0), side(rx1, ry1), side(rx0, ry1)]
    all_pos = sides[0] > 0
    all_neg = sides[0] < 0
    for s in sides[1:]:
        all_pos = all_pos & (s > 0)
        all_neg = all_neg & (s < 0)
    return box & ~(all_pos | all_neg)


def polygon_intersects_rect(
    rx0: float, ry0: float, rx1: float, ry1: float,
    rings: str | Column = "rings",
    is_rect: str | Column = "is_rect",
    xmin: str | Column = "xmin",
    ymin: str | Column = "ymin",
    xmax: str | Column = "xmax",
    ymax: str | Column = "ymax",
) -> Column:
    """Polygon intersects the closed rectangle (touching counts).

    Rectangles need only the bounds test. Other polygons intersect when an
    edge touches the rectangle or the rectangle lies inside the polygon.
    """
    rx0, ry0, rx1, ry1 = (F.lit(float(v)) if not isinstance(v, Column) else v for v in (rx0, ry0, rx1, ry1))
    overlap = (_c(xmin) <= rx1) & (_c(xmax) >= rx0) & (_c(ymin) <= ry1) & (_c(ymax) >= ry0)
    rings = _c(rings)
    general = F.exists(polygon_edges(rings), lambda e: _segment_touches_rect(e, rx0, ry0, rx1, ry1)) | (
        point_in_polygon_general(rx0, ry0, rings)
    )
    return _c(rings).isNotNull() & overlap & F.when(_c(is_rect), F.lit(True)).otherwise(general)


def _enters(inner: Column, outer: Column) -> Column:
    """Whether some stretch of one polygon's boundary runs through the inside of another.

    Each edge is cut where it meets the other boundary, so every stretch is wholly inside or wholly outside.
    """
    around = polygon_edges(outer)

    def meeting(e: Column, f: Column) -> Column:
        fx, fy, ex, ey = f.bx - f.ax, f.by - f.ay, e.bx - e.ax, e.by - e.ay
        cross = F.nullif(fx * ey - fy * ex, F.lit(0.0))
        along = ((e.ax - f.ax) * ey - (e.ay - f.ay) * ex) / cross
        across = ((e.ax - f.ax) * fy - (e.ay - f.ay) * fx) / cross
        return F.when((across >= 0) & (across <= 1) & (along > 0) & (along < 1), along)

    def inside(px: Column, py: Column) -> Column:
        return F.aggregate(around, F.lit(False), lambda acc, e: acc != _crosses_ray(px, py, e))

    def stretch_inside(f: Column) -> Column:
        met = F.filter(F.transform(around, lambda e: meeting(e, f)), lambda t: t.isNotNull())
        stops = F.array_sort(F.concat(F.array(F.lit(0.0)), met))
        middles = F.zip_with(stops, F.concat(F.slice(stops, 2, F.size(stops)), F.array(F.lit(1.0))), lambda a, b: F.when(a < b, (a + b) / 2))
        return F.exists(middles, lambda t: F.coalesce(inside(f.ax + t * (f.bx - f.ax), f.ay + t * (f.by - f.ay)), F.lit(False)))

    return F.exists(polygon_edges(inner), stretch_inside)


def polygons_overlap(a_rings: Column, b_rings: Column) -> Column:
    """Two different polygons of any shape share an area: they cross, or one lies in the other and not in a hole.

    Polygons that only share stretches of their boundaries may give either answer.
    """
    return _enters(a_rings, b_rings) | _enters(b_rings, a_rings)


def _shared(value: Column, use) -> Column:
    """``use(value)``, with the value worked out once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _slopes(rings: Column, ox: Column, oy: Column) -> Column:
    """Edges from left to right, relative to an origin, without vertical ones.

    A polygon is the sum of the areas below its edges, each taken with sign ``s``: 1 for edges with
    the polygon below them and -1 for those with it above, whatever the direction of the rings.
    """
    def ring_slopes(ring, idx):
        turn = F.signum(_ring_signed_area2(ring, ring[0][0], ring[0][1])) * F.when(idx == 0, F.lit(-1.0)).otherwise(F.lit(1.0))
        return _shared(turn, lambda t: F.transform(F.filter(_ring_edges(ring), lambda e: e.ax != e.bx), lambda e: F.struct(
            (F.least(e.ax, e.bx) - ox).alias("x0"), (F.greatest(e.ax, e.bx) - ox).alias("x1"),
            (F.when(e.ax < e.bx, e.ay).otherwise(e.by) - oy).alias("y0"), ((e.by - e.ay) / (e.bx - e.ax)).alias("rise"),
            F.when(e.ax < e.bx, t).otherwise(-t).alias("s"))))

    return F.flatten(F.transform(rings, ring_slopes))


def overlap_area(a_rings: Column, b_rings: Column) -> Column:
    """Planar area that two polygons of any shape share; holes belong to neither.

    The areas below two edges share the area below the lower one. Summed over all pairs of edges, with their
    signs, that gives the shared area without clipping anything. Rounding leaves an error of about
    1e-14 of the polygons' bounds, also where they only touch.
    """
    ox, oy = b_rings[0][0][0], b_rings[0][0][1]

    def shared_below(e, f):
        def between(span):
            gap = lambda x: (f.y0 + (x - f.x0) * f.rise) - (e.y0 + (x - e.x0) * e.rise)
            middle = f.y0 + ((span.lo + span.hi) / 2 - f.x0) * f.rise

            def lower(g):
                most, least = F.greatest(g.a, g.b), F.least(g.a, g.b)
                above = F.when(least >= 0, (most + least) / 2).when(most <= 0, F.lit(0.0)).otherwise(most * most / (2 * (most - least)))
                return (middle - above) * (span.hi - span.lo) * e.s * f.s

            return F.when(span.hi > span.lo, _shared(F.struct(gap(span.lo).alias("a"), gap(span.hi).alias("b")), lower)).otherwise(F.lit(0.0))

        return _shared(F.struct(F.greatest(e.x0, f.x0).alias("lo"), F.least(e.x1, f.x1).alias("hi")), between)

    return _shared(_slopes(b_rings, ox, oy), lambda below: F.aggregate(
        _slopes(a_rings, ox, oy), F.lit(0.0),
        lambda total, e: total + F.aggregate(below, F.lit(0.0), lambda part, f: part + shared_below(e, f))))


def clip_ring(ring: Column, xmin: Column, ymin: Column, xmax: Column, ymax: Column) -> Column:
    """The part of a closed ring inside a rectangle, cut at one side after the other; empty when it lies outside.

    Where a ring leaves the rectangle and returns, its parts stay joined along the rectangle's side.
    """
    def cut(points: Column, axis: int, side: Column, sign: int) -> Column:
        def step(p, q):
            dp, dq = sign * (p[axis] - side), sign * (q[axis] - side)
            other = p[1 - axis] + (q[1 - axis] - p[1 - axis]) * (dp / (dp - dq))
            met = F.array(side, other) if axis == 0 else F.array(other, side)
            return (F.when((dp >= 0) & (dq >= 0), F.array(q)).when(dp >= 0, F.array(met))
                    .when(dq >= 0, F.array(met, q)).otherwise(F.array().cast("array<array<double>>")))

        return _shared(points, lambda r: F.flatten(F.transform(
            r, lambda q, i: step(F.when(i == 0, F.element_at(r, -1)).otherwise(F.get(r, i - 1)), q))))

    points = F.slice(ring, 2, F.size(ring) - 1)
    for axis, side, sign in ((0, xmin, 1), (0, xmax, -1), (1, ymin, 1), (1, ymax, -1)):
        points = cut(points, axis, side, sign)
    return _shared(points, lambda r: F.when(F.size(r) > 0, F.concat(r, F.slice(r, 1, 1))).otherwise(r))


def polygon_centroid(
    rings: str | Column = "rings",
    is_rect: str | Column = "is_rect",
    xmin: str | Column = "xmin",
    ymin: str | Column = "ymin",
    xmax: str | Column = "xmax",
    ymax: str | Column = "ymax",
) -> Column:
    """Planar area-weighted centroid ``struct<lon, lat>``; holes are subtracted.

    Rectangles give the midpoint of their bounds. Coordinates are taken
    relative to the first vertex for precision. Zero area gives NULL.
    """
    rings = _c(rings)
    ox, oy = rings[0][0][0], rings[0][0][1]

    def ring_terms(ring, idx):
        edges = _ring_edges(ring)
        init = F.struct(F.lit(0.0).alias("a"), F.lit(0.0).alias("mx"), F.lit(0.0).alias("my"))

        def step(acc, e):
            x0, y0, x1, y1 = e.ax - ox, e.ay - oy, e.bx - ox, e.by - oy
            cr = x0 * y1 - x1 * y0
            return F.struct(
                (acc.a + cr).alias("a"),
                (acc.mx + (x0 + x1) * cr).alias("mx"),
                (acc.my + (y0 + y1) * cr).alias("my"),
            )

        def signed(t):
            # Shell counts positive and holes negative whatever their orientation.
            sign = F.when(idx == 0, F.lit(1.0)).otherwise(F.lit(-1.0)) * F.signum(t.a)
            return F.struct((t.a * sign).alias("a"), (t.mx * sign).alias("mx"), (t.my * sign).alias("my"))

        return _shared(F.aggregate(edges, init, step), signed)

    terms = F.transform(rings, ring_terms)
    total = F.aggregate(
        terms,
        F.struct(F.lit(0.0).alias("a"), F.lit(0.0).alias("mx"), F.lit(0.0).alias("my")),
        lambda acc, t: F.struct((acc.a + t.a).alias("a"), (acc.mx + t.mx).alias("mx"), (acc.my + t.my).alias("my")),
    )
    general = _shared(total, lambda t: F.when(t.a != 0.0, F.struct(
        (ox + t.mx / (3.0 * t.a)).alias("lon"), (oy + t.my / (3.0 * t.a)).alias("lat"))))
    rect = F.struct(((_c(xmin) + _c(xmax)) / 2.0).alias("lon"), ((_c(ymin) + _c(ymax)) / 2.0).alias("lat"))
    return F.when(rings.isNull(), F.lit(None)).when(_c(is_rect), rect).otherwise(general)


def haversine_m(lon1: Column, lat1: Column, lon2: Column, lat2: Column, radius: float = EARTH_RADIUS_M) -> Column:
    """Great-circle distance in metres on a sphere (haversine, argument clamped)."""
    phi1, phi2 = F.radians(lat1), F.radians(lat2)
    dphi = phi2 - phi1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2.0), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlmb / 2.0), 2)
    return 2.0 * radius * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


def unit_vector(lon: Column, lat: Column) -> dict[str, Column]:
    """Point on the unit sphere for a lon/lat pair."""
    phi, lmb = F.radians(lat), F.radians(lon)
    return {"ux": F.cos(phi) * F.cos(lmb), "uy": F.cos(phi) * F.sin(lmb), "uz": F.sin(phi)}


def chord_for_metres(metres: float, radius: float = EARTH_RADIUS_M) -> float:
    """Straight-line distance through the unit sphere for an arc length in metres."""
    return 2.0 * math.sin(min(math.pi, metres / radius) / 2.0)


def metres_for_chord(chord: float, radius: float = EARTH_RADIUS_M) -> float:
    return 2.0 * radius * math.asin(min(1.0, chord / 2.0))


def mercator_world_pixel(lon: Column, lat: Column, zoom: int, tile_px: int = 256) -> dict[str, Column]:
    """Web Mercator world pixel coordinates at a zoom level."""
    scale = float(tile_px * (2 ** zoom))
    lat_rad = F.radians(lat)
    px = (lon + 180.0) / 360.0 * scale
    py = (1.0 - F.ln(F.tan(F.lit(math.pi / 4.0) + lat_rad / 2.0)) / math.pi) / 2.0 * scale
    return {"px": px, "py": py}


def mercator_metres(lon: Column, lat: Column) -> dict[str, Column]:
    """Spherical Web Mercator metres (EPSG:3857)."""
    mx = MERCATOR_RADIUS_M * F.radians(lon)
    my = MERCATOR_RADIUS_M * F.ln(F.tan(F.lit(math.pi / 4.0) + F.radians(lat) / 2.0))
    return {"mx": mx, "my": my}
