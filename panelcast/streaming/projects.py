"""Continuous scoring of housing-project uploads with Structured Streaming.

New upload files are picked up as they land; each micro-batch is cleaned,
validated and scored against a fixed, materialised table of municipality
predictions.  Outputs are written per batch id with overwrite, and the batch
id of a set of files is fixed in the checkpoint before the batch runs, so a
restart replays unfinished batches into the same folders: every project is
written exactly once, scored or quarantined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from panelcast.operators.scoring import score_projects
from panelcast.sources.loaders import load_projects

RAW_PROJECT_SCHEMA = "projet_id bigint, code_insee string, surface_m2 string, nb_pieces string, nb_logements string"


def start_project_scoring(
    spark: SparkSession,
    upload_dir: str,
    entity_scores: DataFrame,
    output_dir: str,
    checkpoint: str,
    files_per_batch: int = 1,
    available_now: bool = False,
) -> StreamingQuery:
    """Start the stream; scored rows go to ``<output>/scored``, rejected ones to ``<output>/quarantine``."""
    stream = (
        spark.readStream.schema(RAW_PROJECT_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(upload_dir)
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        scored, rejected = score_projects(load_projects(batch), entity_scores)
        scored.write.mode("overwrite").parquet(f"{output_dir}/scored/batch_id={batch_id}")
        rejected.write.mode("overwrite").parquet(f"{output_dir}/quarantine/batch_id={batch_id}")

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()


def read_scored(spark: SparkSession, output_dir: str) -> DataFrame:
    """All scored rows written by the stream so far."""
    return spark.read.parquet(f"{output_dir}/scored").drop("batch_id")


def read_quarantine(spark: SparkSession, output_dir: str) -> DataFrame:
    """All rejected projects written by the stream so far, with their reasons."""
    return spark.read.parquet(f"{output_dir}/quarantine").drop("batch_id")
