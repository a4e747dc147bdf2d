"""The stages of the corpus pipeline, on stored tables and on small rows made up for the test."""

import os

import corpus_pipeline as pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def test_one_document_of_each_group_stays(spark):
    long = "one two three four five six seven eight nine ten"
    texts = [(5, long), (3, long.upper()), (3, long.upper()), (3, "other words with the same id"), (None, None), (9, ""), (8, "alone here now")]
    docs = spark.createDataFrame([(i, t, "en", None, 0) for i, t in texts], SCHEMA)
    kept = pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    found = sorted(((r["doc_id"] or 0, r["text"] or "") for r in kept.collect()))
    assert found == [(0, ""), (3, long.upper()), (3, "other words with the same id"), (8, "alone here now")]
    assert pipeline.drop_near_duplicates(spark, docs.limit(0), "").count() == 0
