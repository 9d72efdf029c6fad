"""Stages of the corpus pipeline on small made-up texts."""

from __future__ import annotations

import corpus_pipeline


def test_texts_without_n_grams_keep_their_place(spark):
    english = "the people in the town were reading the morning paper"
    rows = [(i, english, "en") for i in range(5)] + [(5, "A.", "en"), (6, "12 !?", "en"), (7, None, "en"), (8, "zzqx vvkj", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()) == [0, 1, 2, 3, 4, 5]
