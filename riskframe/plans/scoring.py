"""Scoring the feature table, storing the scores, and scoring new applications
with features and a classifier fixed on earlier ones."""

from __future__ import annotations

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.numeric import quoted
from riskframe.operators.scoring import feature_columns, score_onnx_model, score_python_model, score_spark_model
from riskframe.operators.training import classifier_of_columns, feature_sums, grow_forest, means_of, pack_features
from riskframe.plans.assembly import assemble, finish, read_raw_tables, rows_of
from riskframe.plans.drift import CURRENT, REFERENCE, split_by_id
from riskframe.plans.feature_state import FeatureState, fit_feature_state
from riskframe.session import checkpoint_root, scratch_path
from riskframe.sources.sinks import stored
from riskframe.sources.versions import replace_current, upsert

ID = "SK_ID_CURR"
TARGET = "TARGET"
TREES, TREE_DEPTH = 40, 5


def score_table(features: DataFrame, model) -> DataFrame:
    """Scores of every applicant with whichever model form is supplied."""
    target = TARGET if TARGET in features.columns else None
    if isinstance(model, (bytes, bytearray)):
        return score_onnx_model(features, bytes(model), ID, target)
    if hasattr(model, "transform"):
        return score_spark_model(features, model, ID, target)
    return score_python_model(features, model, ID, target)


def score_and_store(features: DataFrame, model, predictions_path: str) -> DataFrame:
    """Replace the predictions table at ``predictions_path`` with fresh
    scores and return the stored table."""
    return replace_current(score_table(features, model), predictions_path)


def train_classifier(features: DataFrame) -> PipelineModel:
    """Fit a random forest on the rows of a feature table whose target is 0 or
    1.  Missing features take the column's mean; columns without any value
    are left out.  The fitted pipeline holds its columns and their order."""
    names = feature_columns(features, [ID, TARGET])
    rows = stored(pack_features(features.where(F.col(TARGET).isin(0, 1)), names, [TARGET]), "training-features")
    return classifier_of_rows(rows, names, means_of(feature_sums(rows, len(names), "0").values(), len(names)))


def classifier_of_rows(rows: DataFrame, names: list[str], means: np.ndarray) -> PipelineModel:
    """Fit the classifier on packed rows, given the names and means of their features."""
    return classifier_of_columns(rows.sparkSession, names, means, grow_forest(rows, means, TARGET, TREES, TREE_DEPTH))


def fit_on_earlier(tables: dict[str, DataFrame], path: str) -> None:
    """Fix features and classifier on earlier applications: fit the feature
    state and the classifier on the raw tables and save both below ``path``."""
    spark = tables["application_train"].sparkSession
    state = fit_feature_state(tables)
    features = finish(assemble(tables, state), narrow=False)
    state.features = features.columns
    state.save(spark, f"{path}/features")
    train_classifier(features).save(f"{path}/classifier")


def score_new(tables: dict[str, DataFrame], path: str, predictions_path: str) -> DataFrame:
    """Score the applications in the raw tables with the features and the
    classifier saved below ``path``, and put the scores into the stored
    predictions in place of older ones of the same applicants.  Returns the new
    scores, one row per application."""
    spark = tables["application_train"].sparkSession
    state = FeatureState.load(spark, f"{path}/features")
    features = assemble(tables, state)
    kept = features.select(*[F.expr(f"double({quoted(c)}) as {quoted(c)}") if c not in (ID, TARGET) else c for c in state.features])
    scores = stored(score_table(kept, PipelineModel.load(f"{path}/classifier")), "new-scores")
    upsert(scores, predictions_path, ["sk_id_curr"])
    return scores


# ---------------------------------------------------------------- jobs

def score_new_applications(spark: SparkSession, base: str, predictions_path: str | None = None) -> DataFrame:
    """Take the 70 % of applications with the lowest ids as the earlier ones,
    fix features and classifier on them, and score all others as new."""
    raw = read_raw_tables(spark, base)
    sided = split_by_id(raw["application_train"])
    earlier, new = (sided.where(F.col("side") == side).drop("side") for side in (REFERENCE, CURRENT))
    path = scratch_path(spark, "scoring-state")
    fit_on_earlier(rows_of(earlier, raw), path)
    return score_new(rows_of(new, raw), path, predictions_path or f"{checkpoint_root(spark)}/predictions")
