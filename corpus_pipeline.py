"""Prepare a text corpus for training in five stages.

Each stage takes a session, the documents that the stage before it kept, and
the folder of Parquet tables; it returns the documents it keeps.  ``run``
writes every result to the shared checkpoint folder and reads it back, so an
executor lost late in the run costs no finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.llm import decontaminate, exact_dedup, language_id, mixing, near_dedup
from panelcast.session import remove_written, scratch_path, temporary_cuts

LEAST_LANGUAGE_SCORE = 0.3


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those that fit none of the languages that the corpus names.

    A text too short to have n-grams says nothing about its fit and stays.
    """
    kept = language_id.identify_language(
        docs.withColumnsRenamed({c: f"_in_{c}" for c in docs.columns}), language_id.fit_languages(docs), text="_in_text")
    return kept.where(f"lang_pred <> '{language_id.UNKNOWN}' AND (score >= {LEAST_LANGUAGE_SCORE} OR n_grams = 0)").select(
        *[kept[f"_in_{c}"].alias(c) for c in docs.columns])


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of the documents with identical texts."""
    return exact_dedup.drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that passages of the benchmark cover to a twentieth or more."""
    hits = decontaminate.benchmark_hits(
        docs.withColumnsRenamed({c: f"_in_{c}" for c in docs.columns}), spark.read.parquet(f"{sf_dir}/benchmark.parquet"),
        text="_in_text")
    return hits.where("NOT contaminated").select(*[hits[f"_in_{c}"].alias(c) for c in docs.columns])


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring sources to their target weights: documents that the mix takes, with how many copies of each."""
    return mixing.mix_sources(docs).where("copies > 0")


STAGES = [
    ("language identification", known_language),
    ("exact deduplication", without_copies),
    ("near deduplication", without_near_copies),
    ("benchmark decontamination", without_benchmark),
    ("source mixing", mixed_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training mix made from the folder's documents; only the last stage's result stays on disk."""
    docs, written = spark.read.parquet(f"{sf_dir}/documents.parquet"), None
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        with temporary_cuts(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        if written:
            remove_written(spark, written)
        docs, written = spark.read.parquet(path), path
    return docs
