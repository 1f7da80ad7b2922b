"""From raw documents to token ids: the stages that make a training corpus.

Each stage takes (spark, docs, folder), where ``folder`` holds the reference tables, and returns the documents that
go on. Between stages the documents are written as Parquet and read again, so that a lost
executor costs at most one stage's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covergrid.llm.benchmark_leaks import without_leaks
from covergrid.llm.pieces import encode_texts
from covergrid.llm.quality import score_quality
from covergrid.llm.queries import piece_model_path
from covergrid.llm.similar_texts import similar_texts
from covergrid.llm.site_lines import remove_widespread_lines
from covergrid.session import scratch_path
from covergrid.sources.tables import read_table

#: A document goes when its quality score is lower.
LEAST_QUALITY = 0.3


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts.

    A score depends on the text alone, so rows go by their text, also those without an id. The id is in the digest
    only to spread the copies of a text.
    """
    digest = F.md5(F.concat_ws(":", F.coalesce(F.col("doc_id").cast("string"), F.lit("")), "text").cast("binary"))
    scores = score_quality(docs, read_table(spark, folder, "labels"), F.lit(True), keep={"digest": digest})
    rejected = scores.where(F.col("score") < LEAST_QUALITY).select("digest").distinct()
    return docs.join(rejected, digest == F.col("digest"), "left_anti")


def boilerplate_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without lines that many sites share."""
    cut = remove_widespread_lines(docs)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cut


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each group of near-identical texts: one with the smallest id, or any if none has an id.

    Rows are told apart by a number that is written with them, so repeated rows and rows without an id are copies
    like others. Rows without words all stay.
    """
    path = scratch_path(spark, "numbered_documents")
    number = "row_number"
    while number in docs.columns:
        number += "_"
    docs.withColumn(number, F.monotonically_increasing_id()).write.parquet(path)
    numbered = spark.read.parquet(path)
    groups = similar_texts(numbered.select(F.col(number).alias("doc_id"), "text")).select(
        F.col("doc_id").alias(number), "component")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", number))
    kept = (groups.join(numbered.select(number, "doc_id"), number).groupBy("component").agg(first.alias("first"))
            .select(f"first.{number}"))
    return numbered.join(kept, number, "left_semi").select(*[numbered[f"`{name}`"] for name in docs.columns])


def benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return without_leaks(docs, read_table(spark, folder, "benchmark"))


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents with the SentencePiece ids of their texts."""
    return encode_texts(docs, piece_model_path())


STAGES = [("quality", quality), ("boilerplate_lines", boilerplate_lines), ("near_duplicates", near_duplicates),
          ("benchmark_items", benchmark_items), ("token_ids", token_ids)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
