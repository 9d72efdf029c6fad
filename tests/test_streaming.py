"""The project-scoring stream equals the batch scorer and survives a restart without repeats."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from panelcast.operators.scoring import score_projects
from panelcast.sources.loaders import load_municipalities, load_projects
from panelcast.streaming.projects import read_quarantine, read_scored, start_project_scoring


def test_stream_restart_matches_batch(spark, small_dir):
    raw = spark.read.parquet(os.path.join(small_dir, "housing_projects.parquet"))
    munis = load_municipalities(spark.read.parquet(os.path.join(small_dir, "municipalities.parquet")))
    # Made-up municipality predictions: the test only checks the stream plumbing.
    scores = munis.select(
        "code_insee", "nom_commune",
        (F.length("nom_commune") * 10.0).alias("pred_maternelle"),
        (F.length("nom_commune") * 20.0).alias("pred_elementaire"),
    ).cache()
    uploads = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    checkpoint = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = raw.filter(F.col("projet_id") % 2 == 0)
    second = raw.filter(F.col("projet_id") % 2 == 1)
    first.repartition(2).write.mode("append").parquet(uploads)
    start_project_scoring(spark, uploads, scores, out, checkpoint, available_now=True).awaitTermination()
    second.repartition(2).write.mode("append").parquet(uploads)
    start_project_scoring(spark, uploads, scores, out, checkpoint, available_now=True).awaitTermination()
    streamed = read_scored(spark, out)
    batch, rejected = score_projects(load_projects(raw), scores)
    assert streamed.count() == streamed.select("projet_id").distinct().count()
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.select(streamed.columns).collect()))
    quarantined = read_quarantine(spark, out)
    assert quarantined.count() == rejected.count() == quarantined.select("projet_id").distinct().count()
