"""Every named job with reference SQL equals it on the small tables and the odd tables."""

from __future__ import annotations

import math
import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from covergrid.plans import jobs

from ._compare import duck_rows, same_rows

SQL_DIR = Path(jobs.__file__).resolve().parent / "sql"
NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, data_dir, name, folder):
    path = os.path.join(data_dir, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    got = getattr(jobs, name)(spark, path).collect()
    ok, only_spark, only_sql = same_rows(got, duck_rows(path, (SQL_DIR / f"{name}.sql").read_text()))
    assert ok, f"only in Spark: {only_spark}; only in SQL: {only_sql}"


def test_approx_sites_within_five_percent(spark, sf_small):
    got = {r.region_id: (r.cells, r.sites) for r in jobs.approx_tower_sites_per_region(spark, sf_small).collect()}
    towers = jobs.T.cell_towers(spark, sf_small).where(F.col("lon").isNotNull() & F.col("lat").isNotNull())
    regions = jobs.T.study_regions(spark, sf_small).collect()
    for reg in regions:
        inside = towers.where(F.col("lon").between(reg.xmin, reg.xmax) & F.col("lat").between(reg.ymin, reg.ymax))
        cells, sites = inside.count(), inside.select("lon", "lat").distinct().count()
        assert got[reg.region_id][0] == cells
        assert abs(got[reg.region_id][1] - sites) <= 0.05 * sites


def test_approx_percentiles_rank_rule(spark, sf_small):
    from covergrid.operators.layers import classify_layer

    cov = jobs.coverage(spark, sf_small)
    classes = classify_layer(cov.counts, "all", "towers_all").join(
        cov.tiles.select("tile_id", "avg_d_kbps"), on="tile_id").collect()
    groups: dict[int, list[int]] = {}
    for r in classes:
        groups.setdefault(r["class"], []).append(r.avg_d_kbps)
    for row in jobs.approx_speed_percentiles(spark, sf_small).collect():
        values = sorted(groups[row["class"]])
        n = len(values)
        assert row.tiles == n
        for q, v in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            target = math.ceil(q * n)
            assert ranks, f"{v} is not a value of class {row['class']}"
            assert min(abs(r - target) for r in ranks) <= 0.01 * n


def test_approx_nearest_within_one_percent(spark, sf_small):
    exact = {r.tile_id: r.meters_to_nearest_lte for r in jobs.nearest_lte_distance(spark, sf_small).collect()}
    approx = {r.tile_id: r.meters_to_nearest_lte for r in jobs.approx_nearest_lte_distance(spark, sf_small).collect()}
    assert exact.keys() == approx.keys()
    for k, d in exact.items():
        assert d <= approx[k] + 0.01 and approx[k] <= 1.01 * d + 0.01


def test_speed_model_beats_the_mean_on_held_out_tiles(spark, sf_small):
    preds = jobs.download_speed_model(spark, sf_small)
    table = jobs.coverage(spark, sf_small).run_table().select("tile_id", "avg_download_kbps")
    rows = preds.join(table, on="tile_id").collect()
    train = [math.log(float(r.avg_download_kbps)) for r in rows if not r.holdout]
    held = [(math.log(r.predicted_kbps), math.log(float(r.avg_download_kbps))) for r in rows if r.holdout]
    mean = sum(train) / len(train)
    rmse_model = math.sqrt(sum((p - y) ** 2 for p, y in held) / len(held))
    rmse_mean = math.sqrt(sum((mean - y) ** 2 for _, y in held) / len(held))
    assert all(r.predicted_kbps > 0 for r in rows)
    assert rmse_model < rmse_mean
