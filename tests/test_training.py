"""Missing features are filled alike while a forest is grown and when its pipeline scores."""

from __future__ import annotations

import numpy as np

from riskframe.operators.training import feature_sums, filled_features, means_of, pack_features
from riskframe.plans.scoring import train_classifier


def test_missing_features_take_the_mean_of_their_column(spark):
    nan = float("nan")
    rows = [(k, k % 2, None if k % 5 == 0 else nan if k % 5 == 1 else float(k), k if k % 3 else None, nan, None) for k in range(40)]
    frame = spark.createDataFrame(rows, "SK_ID_CURR long, TARGET int, `a b` double, whole int, never double, nowhere int").repartition(3)
    names = ["a b", "whole", "never", "nowhere"]
    packed = pack_features(frame, names, ["SK_ID_CURR"])
    halves = feature_sums(packed, 4, "SK_ID_CURR % 2")
    first, second = [k for k in range(40) if k % 5 > 1], [k for k in range(40) if k % 3]
    assert np.allclose(means_of([halves[1]], 4)[:2], [np.mean([k for k in ids if k % 2]) for ids in (first, second)])
    means = means_of(halves.values(), 4)
    assert np.isnan(means[2:]).all()

    model = train_classifier(frame)
    assert model.stages[0].getInputCols() == names[:2]
    as_doubles = frame.selectExpr("SK_ID_CURR", "`a b`", "double(whole) as whole", "never", "double(nowhere) as nowhere")
    expected = {k: [k if k in first else np.mean(first), k if k in second else np.mean(second)] for k in range(40)}
    for table in (filled_features(packed, means), model.transform(as_doubles)):
        got = {r.SK_ID_CURR: r.features.toArray() for r in table.select("SK_ID_CURR", "features").collect()}
        assert got.keys() == expected.keys() and all(np.allclose(got[k], expected[k]) for k in got)
