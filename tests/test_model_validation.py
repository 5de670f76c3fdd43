"""Held-out scores come from other folds alone, and the saved classifier scores again."""

from __future__ import annotations

import os
import random
import tempfile

import pytest
from pyspark.ml import PipelineModel

from riskframe.plans import model_validation as validation
from riskframe.plans.scoring import score_table


@pytest.fixture(scope="module")
def applicants(spark):
    """Made-up applicants: ``clear`` separates the classes, ``noise`` doesn't, and values are missing."""
    rng = random.Random(4)
    rows = [(7 * k, int(k % 7 == 0), None if k % 11 == 1 else float(k % 7 == 0) + rng.random() / 2, rng.randrange(9) if k % 5 else None) for k in range(203)]
    return spark.createDataFrame(rows + [(5000, None, 0.1, 1)], "SK_ID_CURR long, TARGET int, clear double, noise int").repartition(5)


def test_scores_of_unseen_applicants(spark, applicants):
    path = os.path.join(tempfile.mkdtemp(prefix="run-model-"), "model")
    scores = validation.train_and_validate(applicants, path, folds=3)
    got = {r.sk_id_curr: r for r in scores.collect()}
    assert got.keys() == {7 * k for k in range(203)} and all(r.fold == k % 3 + 1 and 0 <= r.proba_class_1 <= 1 for k, r in ((i // 7, r) for i, r in got.items()))
    quality = spark.read.parquet(f"{path}/fold_quality").collect()
    assert sorted(r.applicants for r in quality) == [67, 68, 68]
    for q in quality:
        bad, good = ([r.proba_class_1 for r in got.values() if r.fold == q.fold and r.true_class == c] for c in (1, 0))
        wins = sum((b > g) + (b == g) / 2 for b in bad for g in good)
        assert q.auc == pytest.approx(wins / len(bad) / len(good)) and q.auc > 0.9
    assert [r.feature for r in spark.read.parquet(f"{path}/columns").orderBy("position").collect()] == ["clear", "noise"]
    assert score_table(validation.as_doubles(applicants), PipelineModel.load(f"{path}/classifier")).count() == 204


def test_targets_of_a_fold_change_none_of_its_scores(spark, applicants):
    flipped = applicants.selectExpr("SK_ID_CURR", "if(SK_ID_CURR div 7 % 2 = 0, 1 - TARGET, TARGET) as TARGET", "clear", "noise")
    first, second = ({r.sk_id_curr: r.proba_class_1 for r in validation.held_out_scores(f.coalesce(1).orderBy("SK_ID_CURR"), 2).where("fold = 1").collect()} for f in (applicants, flipped))
    assert first.keys() == second.keys() and all(abs(first[k] - second[k]) < 1e-9 for k in first)


def test_applicants_without_defaults(spark, applicants):
    scores = validation.held_out_scores(applicants.where("TARGET = 0"), 2)
    assert {r.proba_class_1 for r in scores.collect()} == {0.0}
    assert all(r.auc is None for r in validation.area_by_fold(scores).collect())
