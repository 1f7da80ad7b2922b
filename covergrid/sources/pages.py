"""Crawled API pages: validate each page and turn its CSV body into cell rows.

A page body is CSV text: the API header line and up to 50 data lines. Each page
is checked on its own with array functions over its lines, so the same code
serves a batch table of pages and a stream of arriving pages. Nothing is
deduplicated: retried pages and repeated lines all give rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covergrid.sources.tables import API_HEADER

# Spark type of each field of a data line, in header order.
FIELD_TYPES = [
    ("lat", "double"), ("lon", "double"), ("mcc", "int"), ("mnc", "int"), ("lac", "int"),
    ("cellid", "bigint"), ("averagesig", "int"), ("range", "int"), ("samples", "int"),
    ("changeable", "int"), ("radio", "string"), ("rnc", "int"), ("cid", "int"), ("tac", "int"),
    ("sid", "int"), ("nid", "int"), ("bid", "int"),
]
N_FIELDS = len(FIELD_TYPES)


def body_lines(body: Column) -> Column:
    """Lines split at LF or CRLF, without lines that are blank after trimming."""
    return F.filter(F.split(body, r"\r?\n"), lambda line: line.rlike(r"\S"))


def _field_ok(value: Column, dtype: str) -> Column:
    if dtype == "string":
        return F.lit(True)
    return (value == "") | value.try_cast(dtype).isNotNull()


def _line_ok(line: Column) -> Column:
    fields = F.split(line, ",", -1)
    ok = F.size(fields) == N_FIELDS
    for i, (_, dtype) in enumerate(FIELD_TYPES):
        ok = ok & _field_ok(F.coalesce(F.get(fields, i), F.lit("")), dtype)
    return ok


def page_status(pages: DataFrame) -> DataFrame:
    """Add ``_lines``, ``_data`` and ``status``, ``reason``, ``data_rows`` per page.

    ``status`` is ``empty`` (no line left), ``header_only``, ``ok`` (header and
    data lines) or ``bad_header``. ``reason`` is NULL for a usable page, else
    why it is set aside: ``empty``, ``bad_header`` or ``bad_row``.
    """
    lines = body_lines(F.col("body"))
    df = pages.withColumn("_lines", lines)
    header_ok = F.get(F.col("_lines"), 0) == F.lit(API_HEADER)
    data = F.slice(F.col("_lines"), 2, F.greatest(F.size(F.col("_lines")) - 1, F.lit(0)))
    df = df.withColumn("_data", F.when(F.coalesce(header_ok, F.lit(False)), data).otherwise(F.array().cast("array<string>")))
    n = F.size(F.col("_lines"))
    status = (F.when(n == 0, "empty")
              .when(~F.coalesce(header_ok, F.lit(False)), "bad_header")
              .when(n == 1, "header_only")
              .otherwise("ok"))
    rows_ok = F.forall(F.col("_data"), _line_ok)
    df = df.withColumn("status", status)
    reason = (F.when(F.col("status") == "empty", "empty")
              .when(F.col("status") == "bad_header", "bad_header")
              .when(~rows_ok, "bad_row"))
    return df.withColumn("reason", reason).withColumn(
        "data_rows", F.when(F.col("status") == "ok", F.size(F.col("_data"))).otherwise(0).cast("int"))


def merge_pages(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cell rows of the good pages, and the bad pages set aside.

    A page is good when its first non-blank line is exactly the API header and
    every later line has 17 fields of the cell types. Each data line of a good
    page gives one row with the page's ``bbox, offset, fetched_at`` and its
    1-based ``line_no``; empty fields are NULL and text is kept as is.
    """
    checked = page_status(pages)
    good = checked.where(F.col("reason").isNull())
    rows = good.select("bbox", "offset", "fetched_at", F.posexplode("_data").alias("_pos", "_line"))
    fields = F.split(F.col("_line"), ",", -1)
    typed = [F.nullif(F.get(fields, i), F.lit("")).cast(dtype).alias(name)
             for i, (name, dtype) in enumerate(FIELD_TYPES)]
    cells = rows.select("bbox", "offset", "fetched_at", (F.col("_pos") + 1).cast("int").alias("line_no"), *typed)
    bad = checked.where(F.col("reason").isNotNull()).select("bbox", "offset", "fetched_at", "reason")
    return cells, bad


def audit_pages(pages: DataFrame) -> DataFrame:
    """Status, data rows and repeat flag of every page row.

    A row is a repeat when another row has the same ``bbox`` and ``offset`` and a
    strictly earlier ``fetched_at``. The earliest fetch per page is found with a
    partial aggregation and joined back, so a page fetched very many times does
    not gather in one task.
    """
    checked = page_status(pages)
    first = pages.groupBy("bbox", "offset").agg(F.min("fetched_at").alias("_first"))
    joined = checked.join(first, on=["bbox", "offset"], how="left")
    return joined.select("bbox", "offset", "fetched_at", "status", "data_rows",
                         (F.col("fetched_at") > F.col("_first")).alias("repeated"))

