"""Scoring output with a stub model, lookups with logging, the quarantine
table, dashboard edge cases and the debugging extract."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir

from riskframe.operators.scoring import inference_timings
from riskframe.plans import assembly, monitoring
from riskframe.plans.scoring import score_and_store, score_table
from riskframe.sources.tables import read_table
from riskframe.sources.versions import current_table, replace_current, upsert


class StubModel:
    """A made-up classifier returning fixed probabilities per first feature value."""
    table = {1.0: (0.8, 0.2), 2.0: (0.3, 0.7), 3.0: (0.9, 0.1)}

    def predict_proba(self, x):
        return np.array([self.table[v] for v in x[:, 0]])

    def predict(self, x):
        return (self.predict_proba(x)[:, 1] > 0.5).astype(int)


def _features(spark, with_target=True):
    # the three made-up applicants of the scoring fixture
    rows = [(100001, 0, 1.0, 4.0), (100002, 1, 2.0, 5.0), (100003, 0, 3.0, 6.0)]
    df = spark.createDataFrame(rows, "SK_ID_CURR bigint, TARGET int, feature_a double, feature_b double")
    return df if with_target else df.drop("TARGET")


def test_stub_model_scores_have_the_output_columns(spark):
    out = score_table(_features(spark), StubModel()).orderBy("sk_id_curr").collect()
    assert [r["predicted_class"] for r in out] == [0, 1, 0]
    assert [r["proba_class_1"] for r in out] == [0.2, 0.7, 0.1]
    assert all(abs(r["proba_class_0"] + r["proba_class_1"] - 1) < 1e-6 for r in out)
    assert [r["true_class"] for r in out] == [0, 1, 0]
    no_target = score_table(_features(spark, with_target=False), StubModel())
    assert "true_class" not in no_target.columns


def test_scores_replace_the_stored_table(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-scores-"), "predictions")
    assert current_table(spark, path) is None
    first = score_and_store(_features(spark), StubModel(), path)
    score_and_store(_features(spark).where("SK_ID_CURR != 100001"), StubModel(), path)
    assert current_table(spark, path).count() == 2
    assert first.count() == 3  # who still reads the old version can go on


def test_a_failed_run_leaves_the_old_table(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-scores-"), "predictions")
    old = replace_current(spark.range(5), path)
    with pytest.raises(Exception):
        replace_current(spark.range(9).selectExpr("if(id = 8, raise_error('made-up failure'), id) as id"), path)
    assert {r.id for r in current_table(spark, path).collect()} == {r.id for r in old.collect()} == set(range(5))


def test_upsert_replaces_adds_and_keeps(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-scores-"), "scores")
    for rows in ([(1, "a"), (2, "b")], [(2, "c"), (3, "d")], []):
        upsert(spark.createDataFrame(rows, "id int, v string"), path, ["id"])
    assert {tuple(r) for r in current_table(spark, path).collect()} == {(1, "a"), (2, "c"), (3, "d")}


def test_timings_cover_every_row_in_whole_batches(spark):
    frame = spark.range(1050).selectExpr("id as SK_ID_CURR", "1 + id % 3 as a", "double(null) as b").repartition(3)
    model = StubModel()
    model.table = {**model.table, 0.0: (1, 0)}
    got = {(r.engine, r.batch_size): r for r in inference_timings(frame, {"stub": model}, (10, 400), ["SK_ID_CURR"]).collect()}
    assert got.keys() == {("stub", 10), ("stub", 400)}
    for (_, size), r in got.items():
        assert r.rows == 1050 and 1050 / size <= r.batches <= 1050 / size + 3 and r.mean_batch_ms > 0
        assert abs(r.rows_per_second * r.batches * r.mean_batch_ms / 1000 - 1050) < 1e-3


def test_threshold_boundary_and_labels(spark):
    # made-up stored scores around the served threshold
    pred = spark.createDataFrame([(1, 0, 0.03), (2, 0, 0.09), (3, 0, 0.0913), (4, 1, 0.8)],
                                 "sk_id_curr bigint, predicted_class int, proba_class_1 double")
    rows = {r["sk_id_curr"]: r for r in monitoring.decisions(pred).collect()}
    assert [rows[i]["decision"] for i in (1, 2, 3, 4)] == [0, 0, 1, 1]
    assert rows[3]["risk_label"] == "Défaut" and rows[1]["risk_label"] == "Remboursé"
    assert rows[3]["disagrees"] and not rows[4]["disagrees"]


def test_dashboard_metrics_edge_cases(spark):
    schema_logs = "sk_id_curr bigint, inference_time_ms double, found boolean, requested_at timestamp_ntz"
    schema_pred = "sk_id_curr bigint, proba_class_1 double"
    empty = spark.createDataFrame([], schema_logs)
    pred = spark.createDataFrame([(99, 0.5), (100, 0.6)], schema_pred)
    r = monitoring.dashboard_metrics(empty, pred).first()
    assert (r["taux_defaut"], r["score_moyen"], r["temps_moyen"], r["n_clients"]) == (0.0, 0.0, 0.0, 0)
    import datetime as dt
    t = dt.datetime(2026, 5, 1, 10)
    logs = spark.createDataFrame([(i, 75.0, True, t) for i in range(1, 6)], schema_logs)
    r = monitoring.dashboard_metrics(logs, pred).first()
    assert (r["taux_defaut"], r["score_moyen"], r["temps_moyen"], r["n_clients"]) == (0.0, 0.0, 75.0, 0)
    pred2 = spark.createDataFrame([(i, s) for i, s in zip(range(1, 6), [0.1, 0.2, 0.3, 0.4, 0.5])], schema_pred)
    r = monitoring.dashboard_metrics(logs, pred2).first()
    assert abs(r["score_moyen"] - 0.3) < 1e-12 and r["taux_defaut"] == 100.0 and r["n_clients"] == 5


def test_lookup_logs_valid_requests_only(spark):
    base = data_dir("odd")
    log_path = os.path.join(tempfile.mkdtemp(prefix="run-log-"), "prediction_logs")
    served = monitoring.score_lookup(spark, base, log_path=log_path)
    logged = spark.read.parquet(log_path)
    assert logged.count() == served.count()
    assert logged.where(~F.col("found")).where(F.col("proba_class_1").isNotNull()).count() == 0
    assert set(logged.columns) == set(monitoring.LOG_COLUMNS)


def test_invalid_requests_are_quarantined(spark):
    base = data_dir("sf0.01")
    q = os.path.join(tempfile.mkdtemp(prefix="run-q-"), "quarantine")
    out = monitoring.request_validation(spark, base, quarantine=q)
    bad = spark.read.parquet(q)
    assert bad.count() == out.where(~F.col("valid")).count() > 0
    assert bad.where(F.col("reason").isNull()).count() == 0


def test_debug_extract_keeps_source_schemas_and_references(spark):
    base = data_dir("odd")
    tables = {t: read_table(spark, base, t) for t in assembly.RAW_TABLES}
    out_dir = tempfile.mkdtemp(prefix="run-extract-")
    counts = {r["table_name"]: r["rows"] for r in assembly.extract_subset(spark, tables, 100, out_dir).collect()}
    assert counts["application_train"] == 100
    for t in assembly.RAW_TABLES:
        back = spark.read.parquet(f"{out_dir}/{t}.parquet")
        assert back.schema == tables[t].schema
    kept = spark.read.parquet(f"{out_dir}/application_train.parquet").select("SK_ID_CURR")
    for t in assembly.CHILD_TABLES:
        child = spark.read.parquet(f"{out_dir}/{t}.parquet")
        assert child.join(kept, "SK_ID_CURR", "left_anti").count() == 0
    bb = spark.read.parquet(f"{out_dir}/bureau_balance.parquet")
    credits = spark.read.parquet(f"{out_dir}/bureau.parquet").select("SK_ID_BUREAU")
    assert bb.join(credits, "SK_ID_BUREAU", "left_anti").count() == 0
