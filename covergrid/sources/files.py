"""CSV and Parquet files, and tables in the Spark catalog.

Tables are registered in the catalog over Parquet folders that each write
gets to itself. Registering (or swapping) the catalog entry is the last step,
so a job stopped midway leaves no partial table behind.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covergrid.operators import prepare
from covergrid.sources.tables import TOWER_COLUMNS, TOWER_SCHEMA_DDL


# Unquoted empty fields read as NULL and quoted ones as the empty string, as in
# PostgreSQL's CSV format: the reader's NULL marker is set to a text no field holds.
_NULL_MARKER = "\u0000"


def _csv_reader(spark: SparkSession):
    return (spark.read.option("header", "true").option("multiLine", "true")
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
            .option("nullValue", _NULL_MARKER).option("emptyValue", ""))


def read_towers_csv(spark: SparkSession, path: str) -> DataFrame:
    """Strict load of the cell CSV: 17 typed columns by position, header skipped.

    Field names in the header are ignored, so ``averageSignalStrength`` lands in
    ``averagesig``. Empty fields are NULL; any value that doesn't parse as its
    column type fails the read (see ``validate_all``). A missing file fails.
    """
    return (_csv_reader(spark).option("enforceSchema", "true").option("mode", "FAILFAST")
            .schema(TOWER_SCHEMA_DDL).csv(path))


def validate_all(df: DataFrame) -> int:
    """Parse every column of every row; returns the row count.

    Counting a struct of all columns keeps the CSV reader from pruning any
    column, so a strict reader fails here, before anything is written.
    """
    return df.agg(F.count(F.struct(*[F.col(c) for c in df.columns]))).first()[0]


def read_points_csv(spark: SparkSession, path: str, lon: str = "lon", lat: str = "lat") -> DataFrame:
    """Load a CSV by header names with types inferred from the values, plus ``geom``.

    Column names are lower-cased. Whole numbers that fit 32 bits become int,
    larger ones bigint, decimals double, anything else string.
    """
    df = _csv_reader(spark).option("inferSchema", "true").csv(path)
    df = df.toDF(*[c.lower() for c in df.columns])
    return prepare.with_point(df, lon, lat)


def towers_for_csv(towers: DataFrame) -> DataFrame:
    """Cell rows with the API's column names, ready for ``write_csv``."""
    return towers.select(*[F.col(c).alias("averageSignalStrength" if c == "averagesig" else c)
                           for c in TOWER_COLUMNS])


def write_csv(df: DataFrame, path: str) -> None:
    """UTF-8 CSV with a header row in each part file and the input's column order.

    NULL is written as an empty field and an empty string as ``""``, so the
    two stay apart on reading.
    """
    (df.write.mode("overwrite").option("header", "true").option("encoding", "UTF-8")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("emptyValue", '""').option("nullValue", "").csv(path))


def write_parquet(df: DataFrame, path: str) -> None:
    """Parquet with the input schema unchanged and no added index column."""
    df.write.mode("overwrite").parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when Spark can list the path (file or folder)."""
    try:
        spark.read.format("binaryFile").load(path).select("path").limit(1).collect()
        return True
    except AnalysisException:
        return False


def _new_location(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name.replace('.', '/')}-{uuid.uuid4().hex[:12]}"


def register_table(spark: SparkSession, name: str, location: str) -> None:
    """Point the catalog table ``name`` at a written Parquet folder, creating its namespace when missing."""
    if "." in name:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.rsplit('.', 1)[0]}")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=location, source="parquet")


def replace_table(df: DataFrame, name: str, location_root: str) -> str:
    """Write ``df`` to a fresh folder, then point the catalog table ``name`` at it.

    Reruns are idempotent: the table
    always holds exactly the last complete write. Returns the new location.
    """
    location = _new_location(location_root, name)
    df.write.mode("errorifexists").parquet(location)
    register_table(df.sparkSession, name, location)
    return location


def ingest_tiles_once(spark: SparkSession, source: str, target: str, location_root: str,
                      key: str = "ogc_fid") -> str:
    """Load the speed-tile file into ``target`` only when that table is absent.

    The table gets every input row and column unchanged plus ``tile_id``, the
    caller's unique key. An existing table is left as it is. The data is
    written to a folder of its own first and registered only once complete,
    so a stopped run leaves no partial table and the next run loads it whole.
    Returns ``"loaded"``, ``"exists"`` or ``"missing"`` (no input file; nothing
    is written and nothing fails).
    """
    if spark.catalog.tableExists(target):
        return "exists"
    if not path_exists(spark, source):
        return "missing"
    tiles = spark.read.parquet(source)
    if key not in tiles.columns:
        raise KeyError(f"tile key column {key!r} missing")
    out = tiles.select(F.col(key).alias("tile_id"), *tiles.columns)
    if "." in target:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {target.rsplit('.', 1)[0]}")
    location = _new_location(location_root, target)
    out.write.mode("errorifexists").parquet(location)
    if spark.catalog.tableExists(target):
        return "exists"
    spark.catalog.createTable(target, path=location, source="parquet")
    return "loaded"
