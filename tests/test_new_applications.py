"""New applications are scored with what was fixed on earlier ones."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from riskframe.plans.assembly import read_raw_tables, rows_of
from riskframe.plans.scoring import fit_on_earlier, score_new
from riskframe.sources.versions import current_table, replace_current
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def fitted(spark):
    raw = read_raw_tables(spark, data_dir("sf0.001"))
    app = raw["application_train"]
    cut = app.approxQuantile("SK_ID_CURR", [0.7], 0.0)[0]
    path = os.path.join(tempfile.mkdtemp(prefix="run-state-"), "state")
    fit_on_earlier(rows_of(app.where(F.col("SK_ID_CURR") <= cut), raw), path)
    return raw, app.where(F.col("SK_ID_CURR") > cut), path


def test_scores_depend_on_the_application_alone(spark, fitted):
    """Other new rows, the target and unseen categories change no other score,
    and the stored predictions keep all other applicants."""
    raw, new, path = fitted
    predictions = os.path.join(tempfile.mkdtemp(prefix="run-scores-"), "predictions")
    one = new.orderBy("SK_ID_CURR").first().SK_ID_CURR
    stored = spark.createDataFrame([(1, 0, 0.5, 0.5, 0), (one, 1, 0.0, 1.0, 1)],
                                   "sk_id_curr long, predicted_class int, proba_class_0 double, proba_class_1 double, true_class int")
    replace_current(stored, predictions)
    scores = {r.sk_id_curr: r for r in score_new(rows_of(new, raw), path, predictions).collect()}
    assert scores.keys() == {r.SK_ID_CURR for r in new.where("CODE_GENDER <> 'XNA' and AMT_INCOME_TOTAL < 20000000").collect()}
    assert all(0 <= r.proba_class_1 <= 1 and abs(r.proba_class_0 + r.proba_class_1 - 1) < 1e-6 for r in scores.values())
    table = {r.sk_id_curr: r for r in current_table(spark, predictions).collect()}
    assert table.keys() == {1, *scores} and table[1].proba_class_1 == 0.5 and table[one] == scores[one]

    changed = new.where(F.col("SK_ID_CURR") % 2 == 0).withColumns({"TARGET": 1 - F.col("TARGET"), "NAME_TYPE_SUITE": F.when(F.col("SK_ID_CURR") == one, "Unseen").otherwise(F.col("NAME_TYPE_SUITE"))})
    again = score_new(rows_of(changed, raw), path, predictions).collect()
    assert again and all(r.proba_class_1 == scores[r.sk_id_curr].proba_class_1 for r in again if r.sk_id_curr != one)
