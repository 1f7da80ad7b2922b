"""Figures of map tiles rolled up into the larger tiles of every lower zoom."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covergrid.session import cut_lineage

#: Zooms that are summed in one step, from the tiles of the step before.
STEPS = [(13, 16), (9, 12), (5, 8), (1, 4), (0, 0)]


def roll_up(tiles: DataFrame, sums: dict[str, Column], means: dict[str, str], key: str = "quadkey") -> DataFrame:
    """``zoom, <key>, tiles``, the sums and the means, per map tile of each zoom from 0 to 16.

    A map tile of zoom z is the first z characters of the key; a row with a shorter key is left out of zoom z. ``sums`` names
    plain sums over the rows, ``means`` the column behind each mean. The rows are read once. From then on, sums
    and counts of larger tiles come from those of smaller ones, so means are exact and never means of means.
    """
    measures = {"tiles": F.count(F.lit(1)), **sums}
    for name, column in means.items():
        measures |= {f"{name}_sum": F.sum(column), f"{name}_n": F.count(column)}
    current = cut_lineage(tiles.groupBy(key).agg(*[column.alias(name) for name, column in measures.items()]))
    add = [F.sum(name).alias(name) for name in measures]
    done = []
    for low, high in STEPS:
        reached = F.length(key) >= low
        zooms = F.explode(F.sequence(F.lit(low), F.least(F.lit(high), F.length(key)))).alias("zoom")
        summed = cut_lineage(current.where(reached).select(zooms, *current.columns).groupBy(
            "zoom", F.substring(F.col(key), F.lit(1), F.col("zoom")).alias(key)).agg(*add))
        done.append(summed)
        current = summed.where(F.col("zoom") == low).drop("zoom").unionByName(current.where(~reached))
    mean = [(F.col(f"{name}_sum") / F.col(f"{name}_n")).alias(name) for name in means]
    return reduce(DataFrame.unionByName, done).select("zoom", key, "tiles", *sums, *mean)
