"""Removal of boilerplate lines, found by the number of distinct sites they appear on.

Each line's hash gathers a HyperLogLog sketch of its sites; sketches merge wherever Spark
combines partial aggregates, so a line that is on every page costs each task one sketch.
Only lines whose estimate is too close to the threshold to trust are counted exactly. A
boilerplate line stays in the document with the smallest id that has it and goes from all
others, so no content disappears from the corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covergrid.session import cut_lineage

#: Base-2 logarithm of a sketch's registers, and three of its standard errors.
SKETCH_BITS, SKETCH_ERROR = 10, 0.1


def line_sites(docs: DataFrame, site: str = "source") -> DataFrame:
    """``doc_id, whole, position, line, site``: each non-blank line of each text, as the hash of its trimmed text.

    ``whole`` is the hash of the text itself and tells apart different texts with one id.
    """
    lines = docs.select("doc_id", F.xxhash64("text").alias("whole"), F.xxhash64(site).alias("site"), F.col(site).isNotNull().alias("sited"),
                        F.posexplode(F.split("text", "\n")).alias("position", "content"))
    return lines.select("doc_id", "whole", "position", F.xxhash64(F.trim("content")).alias("line"),
                        F.when(F.col("sited"), F.col("site")).alias("site")).where(F.trim("content") != "")


def widespread_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """``line, keeper``: lines on at least ``min_sites`` distinct sites, with the smallest doc_id that has each."""
    spread = cut_lineage(
        lines.groupBy("line").agg(F.hll_sketch_agg("site", F.lit(SKETCH_BITS)).alias("sketch"), F.min("doc_id").alias("keeper"))
        .select("line", "keeper", F.hll_sketch_estimate("sketch").alias("sites"))
        .where(F.col("sites") >= min_sites * (1 - SKETCH_ERROR) - 1))
    sure = F.col("sites") > min_sites * (1 + SKETCH_ERROR) + 1
    close = spread.where(~sure)
    counted = (lines.join(close.select("line"), "line", "left_semi").select("line", "site").distinct()
               .groupBy("line").agg(F.count("site").alias("exact")).where(F.col("exact") >= min_sites))
    return spread.where(sure).select("line", "keeper").unionByName(
        close.join(counted, "line").select("line", "keeper"))


def remove_widespread_lines(docs: DataFrame, min_sites: int = 5, site: str = "source") -> DataFrame:
    """``docs`` (``doc_id, text`` and the ``site`` column) with boilerplate lines cut from ``text``.

    A line counts by its text without surrounding spaces. Every row and every other column is
    kept; a text that was all boilerplate becomes empty, and a missing text stays missing. Blank
    lines are never boilerplate. Rows without a site add no site, and rows without an id
    lose no lines. Repeated rows count once and are cut alike; different texts with one id lose each their own lines.
    """
    lines = cut_lineage(line_sites(docs.select("doc_id", "text", site), site))
    dropped = (lines.join(widespread_lines(lines, min_sites), "line").where("doc_id > keeper")
               .groupBy("doc_id", "whole").agg(F.collect_set("position").alias("dropped_positions")))
    mine = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"), F.col("doc_id").alias("cut_id"),
                       F.xxhash64("text").alias("whole"), F.split("text", "\n").alias("parts"))
    joined = mine.join(dropped.withColumnRenamed("doc_id", "cut_id"), ["cut_id", "whole"], "left")
    kept = F.array_except(F.sequence(F.lit(0), F.size("parts") - 1), F.col("dropped_positions"))
    text = F.when(F.col("dropped_positions").isNull(), F.col("row.text")).otherwise(
        F.array_join(F.transform(kept, lambda k: F.get("parts", k)), "\n"))
    return joined.select(*[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])
