"""Readers for the coverage tables stored as Parquet in one folder.

Each table is ``<folder>/<name>.parquet``. Only the columns a query uses are
read: Catalyst prunes the rest at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TOWER_COLUMNS = [
    "lat", "lon", "mcc", "mnc", "lac", "cellid", "averagesig", "range", "samples",
    "changeable", "radio", "rnc", "cid", "tac", "sid", "nid", "bid",
]

# Column types of a cell row, in the cell API's column order.
TOWER_SCHEMA_DDL = (
    "lat double, lon double, mcc int, mnc int, lac int, cellid bigint, averagesig int, "
    "range int, samples int, changeable int, radio string, rnc int, cid int, tac int, "
    "sid int, nid int, bid int"
)

# Header line of the cell API's CSV output.
API_HEADER = "lat,lon,mcc,mnc,lac,cellid,averageSignalStrength,range,samples,changeable,radio,rnc,cid,tac,sid,nid,bid"

TILE_COLUMNS = [
    "ogc_fid", "quadkey", "tile", "avg_d_kbps", "avg_u_kbps", "avg_lat_ms", "avg_lat_down_ms",
    "avg_lat_up_ms", "tests", "devices", "country_name", "iso_country",
]


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def cell_towers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "cell_towers")


def speed_tiles(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "speed_tiles")


def cell_dump(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "cell_dump")


def api_pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "api_pages")


def layer_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "layer_files")


def study_regions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "study_regions")
