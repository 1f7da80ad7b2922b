"""Crawl grids over study regions and the page plan of an area crawl.

A region is cut into ``step``-degree cells, row by row from the south-west;
the last row and column are clamped to the region. Cells are indexed by
integers, so no floating-point drift adds sliver rows. Large grids are
generated row by row and spread over partitions before each row is expanded,
so no single task produces a whole grid.
"""

from __future__ import annotations

from decimal import ROUND_CEILING, Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covergrid.operators import prepare

_DEC = "decimal(24,10)"


def _cells_across(lo: str, hi: str, step: float):
    span = F.col(hi).cast(_DEC) - F.col(lo).cast(_DEC)
    return F.ceil(span / F.lit(step).cast(_DEC)).cast("long")


def bbox_grid(regions: DataFrame, step_lon: float = 0.01, step_lat: float = 0.01) -> DataFrame:
    """Crawl cells of each region: ``region_id, cell_id, ix, iy, lon0, lat0, lon1, lat1, label``.

    ``nx`` and ``ny`` are computed in exact decimal arithmetic; the label is
    ``lat0,lon0,lat1,lon1`` with five decimals, latitude first.
    """
    sized = regions.select("region_id", "xmin", "ymin", "xmax", "ymax",
                           _cells_across("xmin", "xmax", step_lon).alias("nx"),
                           _cells_across("ymin", "ymax", step_lat).alias("ny"))
    rows = sized.where((F.col("nx") > 0) & (F.col("ny") > 0)).withColumn(
        "iy", F.explode(F.sequence(F.lit(0).cast("long"), F.col("ny") - 1)))
    n_parts = max(1, rows.sparkSession.sparkContext.defaultParallelism)
    rows = rows.repartition(n_parts, "region_id", "iy")
    cells = rows.withColumn("ix", F.explode(F.sequence(F.lit(0).cast("long"), F.col("nx") - 1)))
    lon0 = F.col("xmin") + F.col("ix") * F.lit(step_lon)
    lat0 = F.col("ymin") + F.col("iy") * F.lit(step_lat)
    cells = cells.select(
        "region_id", "nx", "ny",
        (F.col("iy") * F.col("nx") + F.col("ix")).alias("cell_id"),
        F.col("ix").cast("int").alias("ix"),
        F.col("iy").cast("int").alias("iy"),
        lon0.alias("lon0"),
        lat0.alias("lat0"),
        F.least(lon0 + F.lit(step_lon), F.col("xmax")).alias("lon1"),
        F.least(lat0 + F.lit(step_lat), F.col("ymax")).alias("lat1"),
    )
    label = F.format_string("%.5f,%.5f,%.5f,%.5f", F.col("lat0"), F.col("lon0"), F.col("lat1"), F.col("lon1"))
    return cells.withColumn("label", label)


def _locate(v: Column, lo: float, hi: float, n: int, step: float) -> Column:
    """Index of the half-open cell holding ``v``; the far edge belongs to the last cell."""
    guess = F.least(F.greatest(F.floor((v - F.lit(lo)) / F.lit(step)), F.lit(0)), F.lit(n - 1))
    start = F.lit(lo) + guess * F.lit(step)
    end = F.least(start + F.lit(step), F.lit(hi))
    return (F.when(v < start, guess - 1)
            .when((v >= end) & (guess < F.lit(n - 1)), guess + 1)
            .otherwise(guess))


def _cells_across_exact(lo: float, hi: float, step: float) -> int:
    span = Decimal(repr(hi)) - Decimal(repr(lo))
    return int((span / Decimal(repr(step))).to_integral_value(rounding=ROUND_CEILING))


def with_offsets(cells: DataFrame, last: Column, limit: int, together: int = 10_000) -> DataFrame:
    """Each row once per page ``offset`` from 0 to ``last``; a cell with very many pages never forms one long list."""
    starts = cells.withColumn("_last", last.cast("long")).withColumn(
        "_start", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_last"), F.lit(limit * together).cast("long"))))
    end = F.least(F.col("_last"), F.col("_start") + F.lit(limit * (together - 1)))
    return starts.withColumn("offset", F.explode(F.sequence(F.col("_start"), end, F.lit(limit).cast("long")))).drop("_start", "_last")


def pages_to_fetch(labels: DataFrame, fetches: DataFrame, limit: int = 50) -> DataFrame:
    """``label, offset, reason`` of every page that an interrupted crawl still has to fetch.

    ``labels`` lists the crawl cells; ``fetches`` has ``label, offset, good, data_rows`` for each page fetched, in any
    order and with repeats, and may add cells. A cell without fetches starts at offset 0 (``new``). Up to a
    cell's last fetched offset, each page without a good fetch, or with a short one before the last, comes again (``retry``).
    If the last page is good and full, the one after it follows (``next``). Offsets between pages are ignored.
    """
    pages = fetches.where((F.col("offset") >= 0) & (F.col("offset") % limit == 0)).groupBy("label", "offset").agg(
        F.max(F.when(F.col("good"), F.col("data_rows"))).alias("rows"))
    last = pages.groupBy("label").agg(F.max("offset").alias("last"), F.max_by("rows", "offset").alias("last_rows"))
    cells = labels.select("label").unionByName(fetches.select("label")).distinct().join(last, "label", "left")
    new = cells.where(F.col("last").isNull()).select("label", F.lit(0).cast("long").alias("offset"), F.lit("new").alias("reason"))
    after = cells.where(F.col("last_rows") >= limit).select(
        "label", (F.col("last") + limit).cast("long").alias("offset"), F.lit("next").alias("reason"))
    due = with_offsets(last.select("label", "last"), F.col("last"), limit).join(pages, ["label", "offset"], "left")
    again = due.where(F.col("rows").isNull() | ((F.col("offset") < F.col("last")) & (F.col("rows") < limit))).select(
        "label", "offset", F.lit("retry").alias("reason"))
    return new.unionByName(after).unionByName(again)


def cell_pages(points: DataFrame, region: DataFrame, bbox: prepare.BBox, step_lon: float = 0.01,
               step_lat: float = 0.01, limit: int = 50, radio: str | None = None) -> DataFrame:
    """Pages of ``limit`` rows to request per non-empty crawl cell of one region.

    ``region`` is the one-row region table and ``bbox`` its rectangle. Points
    fall in the cell with ``lon0 <= lon < lon1`` and ``lat0 <= lat < lat1``, the
    region's far edges closed; points outside the region are ignored, and the
    region test is a plain filter that reaches the Parquet scan. Returns
    ``label, offset, cell_count, page_rows``.
    """
    nx = _cells_across_exact(bbox.xmin, bbox.xmax, step_lon)
    ny = _cells_across_exact(bbox.ymin, bbox.ymax, step_lat)
    pts = prepare.cell_points(points)
    if radio is not None:
        pts = pts.where(F.col("radio") == F.lit(radio))
    inside = pts.where(F.col("lon").between(bbox.xmin, bbox.xmax) & F.col("lat").between(bbox.ymin, bbox.ymax))
    keyed = inside.select(_locate(F.col("lon"), bbox.xmin, bbox.xmax, nx, step_lon).cast("int").alias("ix"),
                          _locate(F.col("lat"), bbox.ymin, bbox.ymax, ny, step_lat).cast("int").alias("iy"))
    counts = keyed.groupBy("ix", "iy").agg(F.count(F.lit(1)).alias("cell_count"))
    grid = bbox_grid(region, step_lon, step_lat).select("ix", "iy", "label")
    labelled = counts.join(grid, on=["ix", "iy"], how="inner")
    pages = with_offsets(labelled, F.col("cell_count") - 1, limit)
    return pages.select(
        "label",
        F.col("offset").cast("int").alias("offset"),
        F.col("cell_count").cast("bigint").alias("cell_count"),
        F.least(F.lit(limit).cast("long"), F.col("cell_count") - F.col("offset")).cast("int").alias("page_rows"),
    )
