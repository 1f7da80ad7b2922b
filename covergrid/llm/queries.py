"""Jobs over a folder of corpus tables; each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from covergrid.llm import personal_data, secrets
from covergrid.llm.benchmark_leaks import benchmark_leaks
from covergrid.llm.centroids import cluster_vectors
from covergrid.llm.language_model import score_texts
from covergrid.llm.neighbours import nearest_vectors
from covergrid.llm.pieces import PieceModel, decoded, encode_texts
from covergrid.llm.quality import score_quality
from covergrid.llm.shards import shuffle_to_shards
from covergrid.llm.similar_texts import similar_texts
from covergrid.llm.site_lines import remove_widespread_lines
from covergrid.llm.source_terms import source_divergence
from covergrid.llm.word_pieces import decoded_words, encode_words
from covergrid.sources.tables import read_table


def _fold(parts: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the labels of four fifths of them."""
    scored = score_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"), _fold(5) != 0)
    return scored.select("doc_id", (~F.col("training")).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def cross_site_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that appear on five or more sites."""
    return remove_widespread_lines(read_table(spark, folder, "documents")).select("doc_id", "text")


def near_identical_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    found = similar_texts(read_table(spark, folder, "documents"), width=3, percent=90)
    return found.select("doc_id", F.col("size").alias("n_shingles"), F.col("component").alias("component_id"))


def training_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Size and checksum of every document, in its place after all documents are shuffled into eight even shards.

    Both are taken from the whole document in its shard, so that no column is dropped before the documents move.
    """
    docs = read_table(spark, folder, "documents")
    text = lambda doc: F.coalesce(doc["text"], F.lit(""))
    digest = F.transform(F.array(F.struct(*docs.columns)), lambda doc: F.struct(
        (F.octet_length(text(doc)) + 1).cast("long").alias("size"), F.crc32(text(doc).cast("binary")).alias("text_crc32")))
    return shuffle_to_shards(docs, 8).select("doc_id", F.inline(digest), "shard", "slot").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Where documents contain benchmark items, with up to a tenth of the characters changed."""
    return benchmark_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def _span_list(spans: Column, kinds: tuple[str, ...]) -> Column:
    named = F.array(*[F.lit(k) for k in kinds])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(named, s["kind"]), s["start"], s["stop"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts of the known formats, and all spans."""
    found = secrets.find_secrets(read_table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    known = F.filter("spans", lambda s: s["kind"] < 3)
    return found.select("doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
                        F.sha2(_span_list(known, secrets.KINDS).cast("binary"), 256).alias("base_sha256"),
                        _span_list(F.col("spans"), secrets.KINDS).alias("spans"), count(3).alias("n_random"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts of the strict formats, and all spans."""
    found = personal_data.find_personal_data(read_table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *[count(k).alias(f"n_{kind}") for k, kind in enumerate(personal_data.KINDS)],
        F.sha2(_span_list(F.col("known"), personal_data.KINDS).cast("binary"), 256).alias("base_sha256"),
        _span_list(F.array_sort(F.concat("known", "added")), personal_data.KINDS).alias("spans"),
        F.size("added").cast("long").alias("n_added"))


def piece_model_path() -> str:
    """The merge-ranked SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document, and the text that they decode to."""
    found = encode_texts(read_table(spark, folder, "documents").select("doc_id", "text"), piece_model_path())
    return found.select("doc_id", "piece_ids", F.size("piece_ids").alias("n_pieces"),
                        decoded(PieceModel.load(piece_model_path()), F.col("piece_ids")).alias("decoded"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth embedding."""
    return nearest_vectors(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document, learned from six sevenths of them."""
    scored = score_texts(read_table(spark, folder, "documents"), _fold(7) != 2)
    return scored.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every embedding, how far it is from its centroid, and how tight the clusters are."""
    found = cluster_vectors(read_table(spark, folder, "embeddings"))
    digest = F.sha2(F.array_join("centroid", ",").cast("binary"), 256)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))


def document_word_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's word-piece ids, and the digest of the text that they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    found = encode_words(read_table(spark, folder, "documents").select("doc_id", "text"), path)
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return found.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                        digest(F.array_join("token_ids", " ")).alias("ids_sha256"),
                        digest(decoded_words(path, F.col("token_ids"))).alias("decoded_sha256"))


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How far the wording of each source is from the others of its language, and the terms that set it apart."""
    return source_divergence(read_table(spark, folder, "documents"))
