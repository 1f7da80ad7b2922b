"""Exact nearest-neighbour distance on the sphere, with no radius limit.

Every origin needs the great-circle distance to its nearest candidate point,
wherever that point is. Candidate locations are deduplicated (a minimum can't
change) and mapped to unit vectors, and so are origin locations. Chords are
monotonic in arc length, so poles and the antimeridian need no special case.
Two searches share the work:

1. **Near.** The sphere is cut into blocks, cubes of ``_BLOCK_M`` a side. Each site goes to its own
   block and each origin to every block within ``_REACH_M`` of it, where it is compared with the sites
   around it. It is final when the best chord is within that reach: any closer point would
   lie in one of the same blocks. Both sides are shuffled once, and an origin rarely meets more
   than two blocks with sites.
2. **Far.** All other origins descend a hierarchy of cubes, each split into
   smaller ones, that holds only cubes with candidates. A cube knows the bounds of its
   candidates and one of them. On every level an origin measures that one, and goes on
   only into cubes whose bounds begin nearer than the best candidate so far. The
   cubes that are left form a thin front, however many candidates lie behind it, so the
   work grows with the number of origins and not with the product of both sides.

With ``slack > 1`` the search may stop at a point whose distance is at most
``slack`` times the true minimum, which ends it sooner.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covergrid.functions import geometry as G
from covergrid.session import cut_lineage, scratch_path

# Relative margin that keeps the stopping test safe against rounding.
_MARGIN = 1e-9


def _with_unit(df: DataFrame, lon: str, lat: str) -> DataFrame:
    for name, expr in G.unit_vector(F.col(lon), F.col(lat)).items():
        df = df.withColumn(name, expr)
    return df


# Side of a block of sites and how far around an origin they are searched, as arc lengths, and the most sites kept together.
_BLOCK_M = 16000.0
_REACH_M = 4000.0
_BLOCK_SITES = 200_000
# Side of the cubes whose origins are compared with the same sites, and the number of distances held at once.
_BUNCH_M = 2000.0
_DISTANCES = 1_000_000
# The hierarchy's whole cube, into how many parts each side is cut on the next level, and the number of levels.
_ROOT_SIDE = 2.0 + 1e-6
_SPLIT = 8
_LEVELS = 5
_ORIGIN = ["_grp", "o_lon", "o_lat"]
_PAIR = [*_ORIGIN, "s_lon", "s_lat"]


def _chord() -> Column:
    return F.sqrt(F.pow(F.col("o_ux") - F.col("s_ux"), 2) + F.pow(F.col("o_uy") - F.col("s_uy"), 2)
                  + F.pow(F.col("o_uz") - F.col("s_uz"), 2))


def _within(chord: Column, other: Column, slack: float) -> Column:
    """Whether an arc is surely no longer than ``slack`` times another, both given by their chords."""
    if slack == 1.0:
        return chord <= other * (1.0 - _MARGIN)
    arc = lambda c: F.asin(F.least(F.lit(1.0), c / 2.0))
    return arc(chord) <= arc(other) * (slack * (1.0 - _MARGIN))


def _metres() -> Column:
    return G.haversine_m(F.col("o_lon"), F.col("o_lat"), F.col("s_lon"), F.col("s_lat"))


def _unit_vectors(table: pa.Table, prefix: str) -> np.ndarray:
    lon, lat = (np.radians(table[f"{prefix}_{name}"].to_numpy()) for name in ("lon", "lat"))
    return np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=1)


def _nearest_rows(origins: np.ndarray, sites: np.ndarray) -> np.ndarray:
    """Row of the site nearest to each origin, all given as unit vectors.

    Origins close together share a choice of sites: with all of them within ``r`` of a centre, none has its
    nearest site further from the centre than the centre's own nearest site plus ``2 r``.
    """
    best = np.empty(len(origins), dtype=np.int64)
    _, bunch = np.unique(np.floor(origins / G.chord_for_metres(_BUNCH_M)), axis=0, return_inverse=True)
    order = np.argsort(bunch.ravel(), kind="stable")
    for rows in np.split(order, np.flatnonzero(np.diff(bunch.ravel()[order])) + 1):
        centre = origins[rows].mean(axis=0)
        radius = np.linalg.norm(origins[rows] - centre, axis=1).max()
        away = np.linalg.norm(sites - centre, axis=1)
        near = np.flatnonzero(away <= (away.min() + 2.0 * radius) * (1.0 + _MARGIN) + 1e-15)
        step = max(1, _DISTANCES // len(near))
        for k in range(0, len(rows), step):
            some = rows[k:k + step]
            squares = sum((origins[some, a, None] - sites[None, near, a]) ** 2 for a in range(3))
            best[some] = near[squares.argmin(axis=1)]
    return best


def _match_block(origins: pa.Table, sites: pa.Table) -> pa.Table:
    """Each origin of a block with its nearest site there."""
    if not len(origins) or not len(sites):
        return pa.table({c: pa.array([], pa.string() if c == "_grp" else pa.float64()) for c in _PAIR})
    rows = _nearest_rows(_unit_vectors(origins, "o"), _unit_vectors(sites, "s"))
    found = sites.select(["s_lon", "s_lat"]).take(pa.array(rows))
    return pa.table([*(origins[c] for c in _ORIGIN), *found.columns], names=_PAIR)


def _near(locs: DataFrame, pts: DataFrame, slack: float) -> DataFrame:
    """Best site in the blocks around each origin, and whether it is final; origins without a site there are left out."""
    side, reach = G.chord_for_metres(_BLOCK_M), G.chord_for_metres(_REACH_M)
    block = ["_gx", "_gy", "_gz"]
    keyed = pts.select("_grp", "s_lon", "s_lat", *[F.floor(F.col(f"s_u{a}") / side).cast("int").alias(f"_g{a}") for a in "xyz"])
    probe = locs
    for a in "xyz":
        around = F.sequence(*[F.floor((F.col(f"o_u{a}") + d) / side).cast("int") for d in (-reach, reach)])
        probe = probe.withColumn(f"_g{a}", F.explode(around))
    # A crowded block is dealt out in parts, and its origins visit each of them.
    filled = cut_lineage(keyed.groupBy("_grp", *block).agg(F.ceil(F.count(F.lit(1)) / _BLOCK_SITES).cast("int").alias("_parts")))
    crowded = F.broadcast(filled.where("_parts > 1"))
    keyed = keyed.join(crowded, ["_grp", *block], "left").withColumn(
        "_part", F.coalesce(F.pmod(F.hash("s_lon", "s_lat"), "_parts"), F.lit(0))).drop("_parts")
    probe = probe.select(*_ORIGIN, *block).join(filled, ["_grp", *block]).withColumn(
        "_part", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))).drop("_parts")
    group = ["_grp", *block, "_part"]
    pairs = probe.groupBy(*group).cogroup(keyed.groupBy(*group)).applyInArrow(
        _match_block, "_grp string, o_lon double, o_lat double, s_lon double, s_lat double")
    for prefix in "os":
        pairs = _with_unit(pairs, f"{prefix}_lon", f"{prefix}_lat").withColumnsRenamed({f"u{a}": f"{prefix}_u{a}" for a in "xyz"})
    best = pairs.groupBy(*_ORIGIN).agg(F.min(_chord()).alias("chord"), F.min(_metres()).alias("meters"))
    return best.select("*", _within(F.col("chord"), F.lit(reach), slack).alias("final"))


def _write_hierarchy(pts: DataFrame) -> DataFrame:
    """Every cube with sites on each level: its parent, its number of sites, their bounds, and one of them."""
    side = F.lit(_ROOT_SIDE) / F.pow(F.lit(float(_SPLIT)), F.col("level"))
    cubes = pts.withColumn("level", F.explode(F.sequence(F.lit(1), F.lit(_LEVELS)))).groupBy(
        "_grp", "level", *[F.floor((F.col(f"s_u{a}") + 1.0) / side).alias(f"_g{a}") for a in "xyz"]).agg(
        F.count(F.lit(1)).alias("sites"), F.min(F.struct("s_lon", "s_lat", "s_ux", "s_uy", "s_uz")).alias("one"),
        *[f(f"s_u{a}").alias(f"{name}_{a}") for a in "xyz" for name, f in (("low", F.min), ("high", F.max))])
    path = scratch_path(pts.sparkSession, "candidate_cubes")
    cubes.select("*", *[F.floor(F.col(f"_g{a}") / _SPLIT).alias(f"_p{a}") for a in "xyz"]).write.partitionBy("level").parquet(path)
    return pts.sparkSession.read.parquet(path)


def _far(pending: DataFrame, pts: DataFrame, slack: float) -> DataFrame:
    """Distance from each origin, however far its nearest site is, by descent through the hierarchy.

    ``pending`` has ``chord`` and ``meters`` of the best site known so far, or NULL.
    """
    cubes = _write_hierarchy(pts)
    located = [*_ORIGIN, "o_ux", "o_uy", "o_uz"]
    parent, cube = ["_px", "_py", "_pz"], ["_gx", "_gy", "_gz"]
    begins = F.sqrt(sum(F.pow(F.greatest(F.col(f"low_{a}") - F.col(f"o_u{a}"), F.col(f"o_u{a}") - F.col(f"high_{a}"), F.lit(0.0)), 2)
                        for a in "xyz"))
    nearer = lambda begin: ~_within(F.col("best.chord"), begin, slack)
    front = pending.select(*located, F.struct("chord", "meters").alias("best"), *[F.lit(0).cast("long").alias(c) for c in parent])
    done: list[DataFrame] = []
    for level in range(1, _LEVELS + 1):
        inner = front.join(cubes.where(F.col("level") == level), on=["_grp", *parent]).where(
            F.col("best.chord").isNull() | nearer(begins))
        one = inner.select(*located, "best", "sites", *cube, begins.alias("begins"), *[F.col(f"one.{c}") for c in pts.columns if c != "_grp"])
        found = one.groupBy(*located).agg(
            F.min(F.struct(_chord().alias("chord"), _metres().alias("meters"))).alias("one"), F.first("best").alias("best"),
            F.collect_list(F.when(F.col("sites") > 1, F.struct("begins", *cube))).alias("cubes"))
        better = F.when(F.col("best.chord") <= F.col("one.chord"), F.col("best")).otherwise(F.col("one"))
        # Cubes of one site are settled; of the others, those that begin nearer than the best site go on.
        step = found.select(*located, better.alias("best"), "cubes").select(
            *located, "best", F.filter("cubes", lambda c: nearer(c["begins"])).alias("cubes"))
        step = cut_lineage(step)
        done.append(step.select(*_ORIGIN, "best.chord", "best.meters"))
        front = step.select(*located, "best", F.explode("cubes").alias("cube")).select(
            *located, "best", *[F.col(f"cube.{c}").alias(p) for c, p in zip(cube, parent)])
        if front.isEmpty():
            break
    else:
        side = _ROOT_SIDE / _SPLIT**_LEVELS
        keyed = pts.select("*", *[F.floor((F.col(f"s_u{a}") + 1.0) / side).alias(f"_p{a}") for a in "xyz"])
        done.append(front.join(keyed, on=["_grp", *parent]).select(*_ORIGIN, _chord().alias("chord"), _metres().alias("meters")))
    found = pending.select(*_ORIGIN, "chord", "meters").where("chord IS NOT NULL")
    for part in done:
        found = found.unionByName(part)
    return found.groupBy(*_ORIGIN).agg(F.min("meters").alias("meters"))


def nearest_site_distance(origins: DataFrame, sites: DataFrame, slack: float = 1.0) -> DataFrame:
    """Minimum distance in metres from each distinct origin location to a site of its group.

    ``origins`` has ``_grp, o_lon, o_lat`` and ``sites`` has ``_grp, s_lon,
    s_lat``; coordinates must be non-NULL, sites distinct, and every origin group must have
    sites. Several groups (say, technologies) share one search.
    Returns ``_grp, o_lon, o_lat, meters``.
    """
    locs = _with_unit(cut_lineage(origins.select(*_ORIGIN).distinct()), "o_lon", "o_lat")
    locs = locs.select(*_ORIGIN, *[F.col(f"u{a}").alias(f"o_u{a}") for a in "xyz"])
    pts = _with_unit(sites.select("_grp", "s_lon", "s_lat"), "s_lon", "s_lat")
    pts = pts.select("_grp", "s_lon", "s_lat", *[F.col(f"u{a}").alias(f"s_u{a}") for a in "xyz"])

    near = cut_lineage(_near(locs, pts, slack))
    final = near.where("final").select(*_ORIGIN, "meters")
    rest = cut_lineage(locs.join(near, on=_ORIGIN, how="left").where("NOT coalesce(final, false)").drop("final"))
    return final if rest.isEmpty() else final.unionByName(_far(rest, pts, slack))


def nearest_distance_by_group(
    origins: DataFrame,
    candidates: DataFrame,
    group: Column,
    groups: list[str],
    key: str = "tile_id",
    origin_lon: str = "centroid_lon",
    origin_lat: str = "centroid_lat",
    out: str = "meters",
    slack: float = 1.0,
) -> DataFrame:
    """``key, group, out``: distance from every origin to the nearest candidate of each group.

    ``group`` names each candidate's group (for example its radio class); all
    ``groups`` are searched together. Per group: no candidate row at all gives
    no rows; candidates without any point give NULL for every origin, and so
    does an origin without a location. Otherwise every origin gets the minimum
    haversine distance in metres to a candidate point of that group.
    """
    spark = origins.sparkSession
    tagged = candidates.select(group.alias("_grp"), "lon", "lat").where(F.col("_grp").isin(*groups))
    # One pass over the candidates: distinct locations per group, a NULL
    # location kept as one row, so presence and sites come from the same table.
    locations = cut_lineage(tagged.distinct())
    has_point = F.col("lon").isNotNull() & F.col("lat").isNotNull()
    present = {r["_grp"]: r["pts"] for r in locations.groupBy("_grp").agg(
        F.count_if(has_point).alias("pts")).collect()}
    key_type = dict(origins.dtypes)[key]
    empty = spark.createDataFrame([], f"{key} {key_type}, group string, {out} double")
    searched = [g for g in groups if present.get(g)]
    pointless = [g for g in groups if g in present and not present[g]]
    parts = []
    if pointless:
        parts.append(origins.select(F.col(key), F.explode(F.array(*[F.lit(g) for g in pointless])).alias("group"),
                                    F.lit(None).cast("double").alias(out)))
    if searched:
        sites = locations.where(has_point & F.col("_grp").isin(*searched)).select(
            "_grp", F.col("lon").alias("s_lon"), F.col("lat").alias("s_lat"))
        grp = F.explode(F.array(*[F.lit(g) for g in searched])).alias("_grp")
        located = origins.where(F.col(origin_lon).isNotNull() & F.col(origin_lat).isNotNull()).select(
            grp, F.col(origin_lon).alias("o_lon"), F.col(origin_lat).alias("o_lat"))
        best = nearest_site_distance(located, sites, slack)
        rows = origins.select(key, F.col(origin_lon).alias("o_lon"), F.col(origin_lat).alias("o_lat"), grp)
        joined = rows.join(best, on=["_grp", "o_lon", "o_lat"], how="left")
        parts.append(joined.select(key, F.col("_grp").alias("group"), F.col("meters").alias(out)))
    out_df = empty
    for part in parts:
        out_df = out_df.unionByName(part)
    return out_df


def nearest_distance(
    origins: DataFrame,
    candidates: DataFrame,
    key: str = "tile_id",
    origin_lon: str = "centroid_lon",
    origin_lat: str = "centroid_lat",
    out: str = "meters",
    slack: float = 1.0,
) -> DataFrame:
    """Distance from every origin row to the nearest candidate point.

    No candidate row at all gives no rows. Candidates without any point give
    NULL for every origin, and so does an origin without a location. Otherwise
    every origin row gets the minimum haversine distance in metres.
    """
    res = nearest_distance_by_group(origins, candidates, F.lit("all"), ["all"], key, origin_lon, origin_lat,
                                    out, slack)
    return res.drop("group")
