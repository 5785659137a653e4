"""Each stage of the corpus pipeline works on what the one before has kept."""

from __future__ import annotations

import corpus_pipeline
from tracecarbon.sources.files import written_table


def test_stages_on_a_small_corpus(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    out = corpus_pipeline.run(spark, sf0001)
    assert out.columns == [*docs.columns, "token_ids", "n_tokens", "round_trip"]
    assert 0.5 * docs.count() < out.count() < docs.count()
    assert out.filter("NOT round_trip").count() == 0
    assert out.count() == out.select("doc_id").distinct().count()


def test_missing_texts_and_ids_stay(spark, sf0001):
    rows = [(1, None, "en", "s", 0), (2, "", None, None, None), (None, "a b c", "en", "s", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES:
        docs = written_table(stage(spark, docs, sf0001), "test-stage")
    assert docs.count() == 3
