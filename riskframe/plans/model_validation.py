"""Training the default classifier, and judging it on applicants it never saw."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.numeric import quoted
from riskframe.operators.scoring import feature_columns
from riskframe.operators.training import feature_sums, filled_features, grow_forest, means_of, pack_features
from riskframe.operators.windows import running_totals
from riskframe.plans.assembly import feature_table_build
from riskframe.plans.scoring import ID, TARGET, TREE_DEPTH, TREES, classifier_of_rows, score_table
from riskframe.session import scratch_path
from riskframe.sources.sinks import stored

FOLDS = 5


def folds_of_ids(ids: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Deal the distinct ids out in ascending order, so that the ``fold`` (from
    1) depends on the ids alone and fold sizes differ by one at most."""
    ranked = running_totals(ids.select(ID).distinct().select(ID, F.lit(0).alias("_all"), F.lit(1).alias("one")), "_all", ID, ["one"])
    return ranked.select(ID, ((F.col("cum_one") - 1) % folds + 1).cast("int").alias("fold"))


def as_doubles(features: DataFrame) -> DataFrame:
    """Features as the classifier takes them, whatever types the table stores;
    with ints, a missing value would be filled by a rounded mean."""
    numeric = set(feature_columns(features, [ID, TARGET]))
    return features.select(*[F.expr(f"double({quoted(c)}) as {quoted(c)}") if c in numeric else F.expr(quoted(c)) for c in features.columns])


def rows_with_folds(features: DataFrame, names: list[str], folds: int = FOLDS) -> DataFrame:
    """The applicants whose target is 0 or 1, with their fold and packed features, stored once for all classifiers."""
    known = features.where(F.col(TARGET).isin(0, 1))
    packed = pack_features(known, names, [ID, TARGET])
    return stored(packed.join(folds_of_ids(known, folds), ID, "left").select(ID, TARGET, "fold", "values").sortWithinPartitions(ID), "folded-features")


def scores_by_fold(rows: DataFrame, sums: dict[int | None, np.ndarray], size: int) -> DataFrame:
    """Score the applicants of each fold with a forest that was grown on the
    other folds only, and with feature means of those folds."""
    present = sorted(fold for fold in sums if fold is not None)
    if len(present) < 2:
        raise ValueError("held-out scores need applicants in two folds or more")
    forests = scratch_path(rows.sparkSession, "fold-classifiers")

    def scored(fold: int) -> DataFrame:
        means = means_of([sums[k] for k in present if k != fold], size)
        path = f"{forests}/fold-{fold}"
        # A model just fitted refers to its training data and session, which can't be sent to tasks; a loaded one doesn't.
        grow_forest(rows.where(F.col("fold") != fold), means, TARGET, TREES, TREE_DEPTH).save(path)
        scores = score_table(filled_features(rows.where(F.col("fold") == fold), means), RandomForestClassificationModel.load(path))
        return scores.select("sk_id_curr", F.lit(fold).alias("fold"), "proba_class_1", "true_class")

    return stored(reduce(DataFrame.union, map(scored, present)), "held-out-scores")


def held_out_scores(features: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Score each applicant whose target is 0 or 1 with a classifier trained on
    the other folds only: sk_id_curr, fold, proba_class_1 and true_class."""
    names = feature_columns(features, [ID, TARGET])
    rows = rows_with_folds(features, names, folds)
    return scores_by_fold(rows, feature_sums(rows, len(names), "fold"), len(names))


def area_by_fold(scores: DataFrame) -> DataFrame:
    """Applicants, defaults and area under the ROC curve of each fold; the area
    is null where a fold has one class only.  Equal scores count half."""
    bad = F.col("true_class").cast("long")
    counts = scores.groupBy("fold", "proba_class_1").agg(F.sum(bad).alias("bad"), F.sum(1 - bad).alias("good"))
    pairs = F.sum(F.col("bad") * (F.col("cum_good") - F.col("good") / 2))
    return running_totals(counts, "fold", "proba_class_1", ["bad", "good"]).groupBy("fold").agg(
        F.sum(F.col("bad") + F.col("good")).alias("applicants"), F.sum("bad").alias("defaults"),
        F.try_divide(pairs, F.sum("bad").cast("double") * F.sum("good")).alias("auc"))


def train_and_validate(features: DataFrame, path: str, folds: int = FOLDS) -> DataFrame:
    """Judge the classifier by held-out scores, which are returned, then train
    the final one on all applicants.

    The new folder ``path`` gets ``fold_quality`` (see ``area_by_fold``),
    ``classifier``, a pipeline that ``score_table`` takes, and ``columns``, the
    names of its features in order."""
    names = feature_columns(features, [ID, TARGET])
    rows = rows_with_folds(features, names, folds)
    sums = feature_sums(rows, len(names), "fold")
    scores = scores_by_fold(rows, sums, len(names))
    area_by_fold(scores).coalesce(1).write.parquet(f"{path}/fold_quality")
    model = classifier_of_rows(rows, names, means_of(sums.values(), len(names)))
    model.save(f"{path}/classifier")
    used = list(enumerate(model.stages[0].getInputCols()))
    features.sparkSession.createDataFrame(used, "position int, feature string").coalesce(1).write.parquet(f"{path}/columns")
    return scores


def model_training(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Train and judge the default classifier on the assembled feature table."""
    return train_and_validate(feature_table_build(spark, base), path or scratch_path(spark, "trained-model"))
