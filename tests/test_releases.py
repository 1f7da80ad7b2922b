"""Cell sync, releases that appear at once, the overview pyramid and the quarterly trend."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from covergrid.operators.pyramid import roll_up
from covergrid.operators.stats import quarter_change
from covergrid.operators.sync import sync_cells
from covergrid.sources.releases import ReleaseStore

CELLS = "mcc int, mnc int, lac int, cellid bigint, samples int, radio string"


def crawl(spark, rows):
    schema = "bbox string, offset int, fetched_at timestamp, line_no int, " + CELLS
    return spark.createDataFrame([(b, o, dt.datetime(2026, 3, day), n, *cell) for b, o, day, n, *cell in rows], schema)


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_sync_renews_adds_and_keeps(spark):
    cells = spark.createDataFrame([
        (342, 1, 5, 10, 1, "LTE"), (342, 1, 5, 10, 2, "LTE"),  # both go: the cell was crawled
        (342, None, 5, 11, 3, "GSM"),  # renewed, a missing part of the key equals a missing one
        (342, 1, 5, 12, 4, "GSM"), (342, 1, 5, 12, 4, "GSM"),  # not in the crawl: stays with its repeat
        (338, 1, 5, 10, 5, "LTE")], CELLS)
    crawled = crawl(spark, [
        ("b", 0, 2, 1, 342, 1, 5, 10, 7, "GSM"), ("a", 50, 3, 1, 342, 1, 5, 10, None, None), ("z", 50, 1, 1, 342, 1, 5, 10, 9, "LTE"),
        ("a", 0, 1, 1, 342, None, 5, 11, 8, "LTE"), ("a", 0, 1, 2, 342, None, 5, 11, 9, "LTE"),  # the later line wins
        ("a", 0, 1, 3, 342, 2, 5, 10, 6, "NR"), ("a", 0, 1, 4, 338, 1, 5, 10, 6, "NR")])
    synced = sync_cells(cells, crawled, 342)
    want = sorted([(342, 1, 5, 10, None, None), (342, None, 5, 11, 9, "LTE"), (342, 1, 5, 12, 4, "GSM"), (342, 1, 5, 12, 4, "GSM"),
                   (338, 1, 5, 10, 5, "LTE"), (342, 2, 5, 10, 6, "NR")], key=str)
    assert rows_of(synced) == want
    assert rows_of(sync_cells(synced, crawled.union(crawled), 342)) == want
    assert rows_of(sync_cells(cells, crawled.limit(0), 342)) == rows_of(cells)


def test_a_stopped_release_leaves_the_old_one(spark, tmp_path):
    store = ReleaseStore(spark, str(tmp_path / "store"))
    assert store.current() is None
    with store.next_release() as release:
        release.write_table(spark.range(3), "numbers")
        release.write_table(spark.range(1), "others")
    for _ in range(2):
        with pytest.raises(RuntimeError), store.next_release() as release:
            release.write_table(spark.range(9), "numbers")
            raise RuntimeError("stopped midway")
        assert store.table("numbers").count() == 3 and store.table("others").count() == 1
    for size in (5, 6, 7):
        with store.next_release() as release:
            release.write_table(spark.range(size), "numbers")
        assert store.table("numbers").count() == size
        with pytest.raises(KeyError):
            store.table("others")
    assert store.current()["number"] == 4
    assert sorted(name for name in os.listdir(tmp_path / "store") if not name.startswith(".")) == ["a", "b", "current.json"]


def test_pyramid_sums_every_zoom(spark):
    keys = ["0123012301230123", "0123012301230123", "0123012301230122", "0123", "3" * 16, "2" * 20, ""]
    rows = [(key, k + 1, None if k == 1 else 10 * k) for k, key in enumerate(keys)]
    found = roll_up(spark.createDataFrame(rows, "quadkey string, n int, speed bigint"), {"total": F.sum("n")}, {"mean": "speed"})
    want = []
    for zoom in range(17):
        for name in {key[:zoom] for key in keys if len(key) >= zoom}:
            inside = [(n, speed) for key, n, speed in rows if len(key) >= zoom and key[:zoom] == name]
            speeds = [speed for _, speed in inside if speed is not None]
            want.append((zoom, name, len(inside), sum(n for n, _ in inside), sum(speeds) / len(speeds) if speeds else None))
    assert rows_of(found) == sorted(want, key=str)


def test_quarter_change_counts_second_imports_once(spark):
    schema = "ogc_fid bigint, quadkey string, avg_d_kbps bigint, avg_u_kbps bigint, tests bigint"
    first = spark.createDataFrame([(1, "a", 100, None, 3), (2, "a", 100, None, 3), (3, "a", 300, 10, 1), (4, "b", 0, 5, 2)], schema)
    second = spark.createDataFrame([(1, "a", 100, 20, 7), (2, "b", 50, 10, 1), (9, "c", 1, None, 1)], schema)
    assert rows_of(quarter_change(first, second)) == [
        ("a", 200.0, 100.0, -50.0, 10.0, 20.0, 100.0, 4, 7), ("b", 0.0, 50.0, None, 5.0, 10.0, 100.0, 2, 1),
        ("c", None, 1.0, None, None, None, None, None, 1)]
