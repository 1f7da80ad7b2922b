"""Choropleth classes of the coverage map.

A value's class is the number of breaks it strictly exceeds (0 to 5); NULL
counts as 0. Each layer has its own breaks and colour ramp.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Count breaks and colour ramps (class 0 to 5) of the three map layers.
SCALES = {
    "all": {
        "breaks": [5, 10, 20, 30, 40],
        "colours": ["#9ecae1", "#6baed6", "#4292c6", "#2171b5", "#08519c", "#08306b"],
    },
    "lte": {
        "breaks": [2, 6, 12, 18, 25],
        "colours": ["#a1d99b", "#74c476", "#41ab5d", "#238b45", "#006d2c", "#00441b"],
    },
    "5g": {
        "breaks": [2, 6, 12, 18, 25],
        "colours": ["#bcbddc", "#9e9ac8", "#807dba", "#6a51a3", "#54278f", "#3f007d"],
    },
}


def choropleth_class(value: str | Column, breaks: list[float]) -> Column:
    v = F.coalesce(F.col(value) if isinstance(value, str) else value, F.lit(0))
    cls = F.lit(0)
    for b in breaks:
        cls = cls + F.when(v > F.lit(b), 1).otherwise(0)
    return cls.cast("int")


def choropleth_colour(cls: Column, colours: list[str]) -> Column:
    return F.element_at(F.array(*[F.lit(c) for c in colours]), cls + 1)
