"""Vector tiles, read back with a small decoder of the binary format."""

from __future__ import annotations

import math
import struct

from pyspark.sql import functions as F
from covergrid.plans import jobs


def fields(data):
    at = 0

    def number():
        nonlocal at
        n = shift = 0
        while True:
            byte = data[at]
            at += 1
            n |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return n

    while at < len(data):
        key = number()
        if key & 7 == 2:
            size = number()
            value = data[at:at + size]
            at += size
        elif key & 7 == 1:
            value = struct.unpack("<d", data[at:at + 8])[0]
            at += 8
        else:
            value = number()
        yield key >> 3, value


def numbers(data):
    out, n, shift = [], 0, 0
    for byte in data:
        n |= (byte & 127) << shift
        shift += 7
        if byte < 128:
            out.append(n)
            n = shift = 0
    return out


def outlines(commands):
    rings, at, k = [], [0, 0], 0
    while k < len(commands):
        kind, count = commands[k] & 7, commands[k] >> 3
        k += 1
        if kind == 7:
            continue
        if kind == 1:
            rings.append([])
        for _ in range(count):
            at = [a + (c >> 1 ^ -(c & 1)) for a, c in zip(at, commands[k:k + 2])]
            rings[-1].append(tuple(at))
            k += 2
    return rings


def decode(mvt):
    layers = {}
    for _, layer in fields(mvt):
        parts = list(fields(layer))
        assert (15, 2) in parts and (5, 4096) in parts
        keys = [v.decode() for f, v in parts if f == 3]
        values = [next(v.decode() if f == 1 else v for f, v in fields(value)) for f, value in parts if f == 4]
        features = []
        for feature in (dict(fields(v)) for f, v in parts if f == 2):
            tags = numbers(feature[2])
            features.append(({keys[a]: values[b] for a, b in zip(tags[::2], tags[1::2])}, outlines(numbers(feature[4]))))
        layers[next(v.decode() for f, v in parts if f == 1)] = features
    return layers


def turn(ring):
    return sum(p[0] * q[1] - q[0] * p[1] for p, q in zip(ring, ring[1:] + ring[:1])) / 2


def test_tileset_holds_every_tile_of_every_zoom(spark, sf_tiny):
    rows = jobs.vector_tileset_build(spark, sf_tiny).collect()
    assert len({(r.z, r.x, r.y) for r in rows}) == len(rows) and {r.z for r in rows} == set(range(10, 15))
    table = {r.tile_id: r for r in jobs.tile_layer_all(spark, sf_tiny).collect()}
    polygons = {r.ogc_fid for r in jobs.tile_polygon_parse(spark, sf_tiny).where(F.col("rings").isNotNull()).collect()}
    for z in range(10, 15):
        seen = set()
        for row in (r for r in rows if r.z == z):
            layers = decode(row.mvt)
            assert list(layers) == ["towers_per_tile", "towers_per_tile_lte", "towers_per_tile_5g"]
            assert {len(f) for f in layers.values()} == {row.features}
            for properties, rings in layers["towers_per_tile"]:
                seen.add(properties["tile_id"])
                assert len(rings) == 1 and turn(rings[0]) > 0
                if properties["tile_id"] in table:
                    assert properties["towers_all"] == table[properties["tile_id"]].towers_all
        assert seen == polygons
