"""Score reviews equal the same results stated in SQL."""

from __future__ import annotations

import pytest

from riskframe.plans import score_review as review
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck

CASES = {"quality": (review.score_quality, review.SCORE_QUALITY_SQL, ["applicants"]),
         "calibration": (review.score_calibration, review.SCORE_CALIBRATION_SQL, ["band"]),
         "threshold": (review.decision_threshold, review.DECISION_THRESHOLD_SQL, ["policy"]),
         "outdated": (review.outdated_decisions, review.OUTDATED_DECISIONS_SQL, ["user_id", "sk_id_curr"])}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_same_as_sql(spark, name, folder):
    job, sql, keys = CASES[name]
    assert_same_rows(job(spark, data_dir(folder)).toPandas(), duck(data_dir(folder)).execute(sql).df(), keys=keys)


def test_fairness_groups_cover_the_same_applicants(spark):
    got = review.decision_fairness(spark, data_dir("sf0.01")).toPandas()
    totals = got.groupby("attribute").applicants.sum()
    assert totals["CODE_GENDER"] == totals["AGE_RANGE"] > 0
    for share in ("flagged_share", "false_alarm_share", "missed_share"):
        assert got[share].dropna().between(0, 1).all()


def test_threshold_of_few_and_no_scores(spark):
    frame = lambda rows: spark.createDataFrame(rows, "sk_id_curr long, proba_class_1 double, true_class int")
    best = lambda rows, **cost: [tuple(r) for r in review.cheapest_threshold(frame(rows), **cost).where("policy = 'best'").collect()]
    assert best([]) == [("best", None, 0, 0, 0, 0.0)]
    assert best([(1, 0.4, 0), (2, float("nan"), 1), (3, None, 1), (4, 0.9, None), (5, 1.5, 1)]) == [("best", None, 0, 0, 0, 0.0)]
    tied = [(1, 0.5, 1), (2, 0.5, 0), (3, 0.2, 1)]
    assert best(tied) == [("best", 0.2, 3, 0, 1, 1.0)]
    assert best(tied, miss_cost=1.0) == [("best", 0.2, 3, 0, 1, 1.0)]
    assert best(tied, miss_cost=0.5) == [("best", None, 0, 2, 0, 1.0)]  # as cheap as 0.2, but flags nobody
