"""The additive model learns what labels mark, on texts it has not seen."""

from __future__ import annotations

import os

import numpy as np

from riskframe.llm import quality as q


def test_tables_capture_single_effects_and_interactions():
    rng = np.random.default_rng(3)
    x = rng.random((6000, 4))
    good = (((x[:, 0] > 0.4) ^ (x[:, 1] > 0.6)) | (x[:, 2] > 0.9)).astype(float)
    model = q.fit_additive_model(x[:4000], good[:4000])
    assert (0, 1) in model.pairs
    assert ((model.score(x[4000:]) >= 0.5) == good[4000:]).mean() > 0.95


def test_held_out_accuracy(spark):
    got = q.scored_documents(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    labels = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "labels.parquet"))
    both = got.join(labels, "doc_id").where("held_out").toPandas()
    assert got.count() == 1000 and got.where("score between 0 and 1").count() == 1000
    assert (both.predicted == both.quality).mean() > 0.95


def test_missing_values_repeated_rows_and_few_labels(spark):
    texts = [None, "", "One plain line.", "One plain line.", "x" * 200_000]
    documents = spark.createDataFrame([(k or None, t, 0.5) for k, t in enumerate(texts)], "doc_id long, text string, score double")
    none = q.train_quality_model(documents, spark.createDataFrame([(None, 1), (2, None)], "doc_id long, quality int"))
    one_kind = q.train_quality_model(documents, spark.createDataFrame([(2, 1), (2, 1), (9, 0)], "doc_id long, quality int"))
    assert {round(r.score, 6) for r in q.score_quality(documents, none).collect()} == {0.5}
    rows = q.score_quality(documents, one_kind, ("doc_id", "score")).collect()
    assert len(rows) == 5 and {r.predicted for r in rows} == {1} and {r.document.score for r in rows} == {0.5}
    assert q.score_quality(documents.limit(0), none).count() == 0
