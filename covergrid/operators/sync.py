"""Bring a cell table up to date with a crawl."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What makes a row the same cell; a missing part equals a missing part.
CELL_KEY = ["mcc", "mnc", "lac", "cellid"]


def newest_cells(crawled: DataFrame, columns: list[str]) -> DataFrame:
    """Each crawled cell's newest row: the latest fetch, then the greatest page and line.

    A running maximum, so a cell that was crawled very often doesn't gather in one task.
    """
    row = F.struct("fetched_at", "bbox", "offset", "line_no", F.struct(*columns).alias("row"))
    return crawled.groupBy(*[F.col(c).alias(f"_{c}") for c in CELL_KEY]).agg(F.max(row).alias("newest")).select("newest.row.*")


def sync_cells(cells: DataFrame, crawled: DataFrame, mcc: int) -> DataFrame:
    """``cells`` with every crawled cell of one country renewed by its newest row, and new cells added.

    A renewed cell's old rows all go, and the newest row counts whole, with its missing values. Rows of other cells stay as
    they are, repeats included; nothing is removed because the crawl lacks it. Syncing again with the same pages changes nothing.
    """
    newest = newest_cells(crawled.where(F.col("mcc") == mcc), cells.columns)
    same = reduce(lambda a, b: a & b, [cells[c].eqNullSafe(newest[c]) for c in CELL_KEY])
    return cells.join(newest, same, "left_anti").unionByName(newest)
