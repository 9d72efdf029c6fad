"""The corpus operators applied to a folder of Parquet tables.

Every function takes a session and the folder that holds ``documents.parquet``
and its companions, and returns one row per document unless it says otherwise.
Models learn from four fifths of the documents, split by a checksum of the id,
so that the rest can show how well they do.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm import (
    clustering, decontaminate, exact_dedup, language_id, license_scan, mixing, near_dedup, personal_data, quality, repeats, search,
)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One of the folder's tables."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def held_out() -> Column:
    """Whether a document is kept back from training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def score_text_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learnt from the labelled ones; 0.3 and more is predicted good."""
    documents = table(spark, root, "documents").select("doc_id", "text")
    model = quality.fit_quality(documents, table(spark, root, "labels").where(~held_out()))
    return quality.score_quality(documents, model, keep=["doc_id"]).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def predict_language(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learnt from the documents that name theirs."""
    documents = table(spark, root, "documents")
    model = language_id.fit_languages(documents.where(~held_out()))
    return language_id.identify_language(documents.select("doc_id", "text"), model, keep=["doc_id"]).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score")


def mix_to_weights(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix takes from every document when sources weigh 1, 2 and 3 in turn."""
    return mixing.mix_sources(table(spark, root, "documents").select("doc_id", "text", "source")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies")


def find_exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents with identical texts; the one with the largest id stays."""
    return exact_dedup.group_copies(table(spark, root, "documents"), largest=True)


def find_benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document is covered by passages of the benchmark, and of which items."""
    hits = decontaminate.benchmark_hits(
        table(spark, root, "documents").select("doc_id", "text"), table(spark, root, "benchmark"), keep=["doc_id"])
    return hits.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def find_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Components of documents whose sets of three-word shingles are at least 85 percent alike."""
    return near_dedup.near_duplicates(table(spark, root, "documents"), words=3, similarity=85)


def remove_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur twice."""
    return repeats.remove_repeats(table(spark, root, "documents"), left="kept_text")


def scan_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License notices in documents, one row per document and license."""
    return license_scan.find_licenses(table(spark, root, "documents"), license_scan.notices(spark))


def cluster_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Cluster and distance of every embedding, with the spread of its cluster and of all."""
    found, centroids = clustering.cluster_vectors(table(spark, root, "embeddings"))
    spread = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = spread.agg(F.sum("cluster_inertia")).scalar()
    digests = spark.createDataFrame(
        [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids)],
        "cluster int, centroid_sha256 string")
    # A row for each centroid.
    clusters = F.broadcast(spread.join(digests, "cluster").withColumn("inertia", total))
    return found.join(clusters, "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def find_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: what patterns find, and what a tagger adds."""
    tagger = personal_data.fit_tagger(personal_data.marked_sentences())
    return personal_data.find_personal_data(table(spark, root, "documents").select("doc_id", "text"), tagger, keep=["doc_id"])


def search_benchmark_texts(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that rank highest for the words of each benchmark item."""
    return search.rank_documents(table(spark, root, "documents"), table(spark, root, "benchmark")).select(
        "item_id", "rank", "doc_id", "score")
