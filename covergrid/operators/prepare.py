"""Row-level preparation of cells and tiles: points, polygons, filters, classes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covergrid.functions import geometry as G
from covergrid.functions import radio as R


@dataclass(frozen=True)
class BBox:
    """A lon/lat rectangle, closed on all sides."""

    xmin: float
    ymin: float
    xmax: float
    ymax: float

    def as_tuple(self):
        return (self.xmin, self.ymin, self.xmax, self.ymax)


# The island study region used by the deployed analysis.
STUDY_REGION = BBox(-59.95, 13.03, -59.35, 13.40)


def with_point(df: DataFrame, lon: str = "lon", lat: str = "lat", name: str = "geom") -> DataFrame:
    """Add a point column; NULL when either coordinate is NULL, the row stays."""
    return df.withColumn(name, G.point(lon, lat))


def ensure_geometry(df: DataFrame, lon: str = "lon", lat: str = "lat") -> DataFrame:
    """Make sure a point table has ``geom``.

    An existing ``geom`` is kept as is; an importer's ``wkb_geometry`` is renamed
    to ``geom``; otherwise the point is built from ``lon`` and ``lat``. The
    coordinates are WGS84 lon/lat and are never reprojected.
    """
    if "geom" in df.columns:
        return df
    if "wkb_geometry" in df.columns:
        return df.withColumnRenamed("wkb_geometry", "geom")
    return with_point(df, lon, lat)


def parse_tiles(tiles: DataFrame, wkt: str = "tile", key: str = "ogc_fid", strict: bool = True,
                columns: list[str] | None = None) -> DataFrame:
    """Tiles with ``tile_id`` plus parsed ``rings``, bounds and ``is_rect``.

    Only text starting with exactly ``POLYGON(`` is parsed; other text leaves the
    polygon NULL and the row stays. Invalid text past the guard fails the job
    unless ``strict`` is off.

    The result is persisted: it is reused by every per-tile figure, and the
    cached relation stops the optimizer from inlining the parse into each
    later predicate that reads the bounds. ``columns`` limits the other
    columns kept (and cached) to those a job needs.
    """
    df = tiles if "tile_id" in tiles.columns else tiles.withColumn("tile_id", F.col(key))
    if columns is not None:
        df = df.select("tile_id", wkt, *[c for c in columns if c not in ("tile_id", wkt)])
    return G.with_polygon_columns(df, wkt, strict).persist(StorageLevel.MEMORY_AND_DISK)


POLYGON_COLUMNS = ["rings", "xmin", "ymin", "xmax", "ymax", "is_rect"]


def subset_region(parsed_tiles: DataFrame, bbox: BBox) -> DataFrame:
    """Tiles whose polygon intersects the closed rectangle, kept whole.

    The bounds comparisons are plain column predicates, so they run first and
    can use Parquet statistics when bounds are stored as columns.
    """
    return parsed_tiles.where(G.polygon_intersects_rect(*bbox.as_tuple()))


def normalize_radio(df: DataFrame, rules: str = "etl", column: str = "radio", name: str = "radio_norm") -> DataFrame:
    """Add the radio class; an existing class column is only filled where NULL."""
    cls = R.classifier(rules)(column)
    if name in df.columns and rules == "etl":
        return df.withColumn(name, F.coalesce(F.col(name), cls))
    return df.withColumn(name, cls)


def filter_radio(df: DataFrame, tech: str | None, column: str = "radio_norm") -> DataFrame:
    """Keep one technology by normalised class or raw label; None keeps all."""
    if tech is None:
        return df
    return df.where(F.col(column) == F.lit(tech))


def filter_country(df: DataFrame, name: str, iso: str) -> DataFrame:
    """Keep one country by the first column present of country, country_name, iso_country."""
    for column, value in (("country", name), ("country_name", name), ("iso_country", iso)):
        if column in df.columns:
            return df.where(F.col(column) == F.lit(value))
    raise KeyError("no country, country_name or iso_country column")


def filter_mcc(df: DataFrame, mcc: str) -> DataFrame:
    """Keep rows whose country-code text equals ``mcc`` exactly, as text."""
    return df.where(F.col("mcc") == F.lit(str(mcc)))


def cell_points(towers: DataFrame) -> DataFrame:
    """Cell rows that have both coordinates."""
    return towers.where(F.col("lon").isNotNull() & F.col("lat").isNotNull())
