"""Batch scoring with a supplied binary classifier.

Three model forms are accepted:

* a Spark ML ``PipelineModel`` (or any ``Transformer``) that adds a
  ``probability`` vector and a ``prediction`` column - scored on the JVM;
* a Python object with ``predict_proba(X) -> (n, 2)`` and optionally
  ``predict(X)`` - broadcast once and applied to Arrow batches with
  ``mapInPandas``;
* an exported ONNX model (bytes) returning a label and a class-to-probability
  map - one ONNX Runtime session per task, fed float32 batches.

Scoring is a narrow, row-preserving stage: no shuffle, and every executor
works on its own partitions.
"""

from __future__ import annotations

import time
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from riskframe.session import ship_package

def feature_columns(df: DataFrame, exclude: Sequence[str]) -> list[str]:
    """Numeric columns in table order, without the id and target."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name not in set(exclude)]


def _output(df: DataFrame, id_col: str, target_col: str | None, label, p1) -> DataFrame:
    cols = [F.col(id_col).cast("bigint").alias("sk_id_curr"), label.cast("int").alias("predicted_class"),
            (F.lit(1.0) - p1).alias("proba_class_0"), p1.alias("proba_class_1")]
    if target_col and target_col in df.columns:
        cols.append(F.col(target_col).cast("int").alias("true_class"))
    return df.select(*cols)


def score_spark_model(df: DataFrame, model, id_col: str, target_col: str | None = None) -> DataFrame:
    """Score with a Spark ML model producing ``probability`` and ``prediction``.
    A model that was fitted without any default gives everyone 0."""
    from pyspark.ml.functions import vector_to_array
    scored = model.transform(df)
    p1 = F.coalesce(F.get(vector_to_array("probability"), 1), F.lit(0.0))
    return _output(scored, id_col, target_col, F.col("prediction"), p1)


def _schema(with_target: bool) -> str:
    s = "sk_id_curr bigint, predicted_class int, proba_class_0 double, proba_class_1 double"
    return s + (", true_class int" if with_target else "")


def score_python_model(df: DataFrame, model, id_col: str, target_col: str | None = None,
                       features: Sequence[str] | None = None) -> DataFrame:
    """Score with a Python ``predict_proba`` model over Arrow batches.  Missing
    features reach the model as NaN; the model never sees id or target."""
    features = list(features or feature_columns(df, [id_col, target_col or ""]))
    with_target = bool(target_col and target_col in df.columns)
    bc = df.sparkSession.sparkContext.broadcast(model)
    ship_package(df.sparkSession)
    keep = [id_col] + ([target_col] if with_target else [])
    inp = df.select(*keep, *[F.col(f"`{c}`").cast("double").alias(c) for c in features])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        m = bc.value
        for pdf in batches:
            x = pdf[features].to_numpy(dtype=np.float64, na_value=np.nan)
            proba = np.asarray(m.predict_proba(x), dtype=np.float64)
            label = np.asarray(m.predict(x)).reshape(-1) if hasattr(m, "predict") else (proba[:, 1] >= 0.5)
            out = pd.DataFrame({"sk_id_curr": pdf[id_col].astype("int64"),
                                "predicted_class": label.astype("int32"),
                                "proba_class_0": proba[:, 0], "proba_class_1": proba[:, 1]})
            if with_target:
                out["true_class"] = pdf[target_col].astype("Int32")
            yield out
    return inp.mapInPandas(run, _schema(with_target))


def _onnx_session(model_bytes: bytes):
    """A session on one thread, as Spark already runs a task on every core."""
    import onnxruntime as ort
    options = ort.SessionOptions()
    options.intra_op_num_threads = 1
    return ort.InferenceSession(model_bytes, sess_options=options, providers=["CPUExecutionProvider"])


def score_onnx_model(df: DataFrame, model_bytes: bytes, id_col: str, target_col: str | None = None,
                     features: Sequence[str] | None = None) -> DataFrame:
    """Score with an exported ONNX classifier on float32 features in table
    order.  The model bytes are broadcast once; each task opens one session
    and feeds it whole Arrow batches."""
    features = list(features or feature_columns(df, [id_col, target_col or ""]))
    with_target = bool(target_col and target_col in df.columns)
    bc = df.sparkSession.sparkContext.broadcast(model_bytes)
    keep = [id_col] + ([target_col] if with_target else [])
    inp = df.select(*keep, *[F.col(f"`{c}`").cast("float").alias(c) for c in features])

    ship_package(df.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sess = _onnx_session(bc.value)
        name = sess.get_inputs()[0].name
        for pdf in batches:
            x = pdf[features].to_numpy(dtype=np.float32, na_value=np.nan)
            label, probs = sess.run(None, {name: x})
            if isinstance(probs, list):
                p0 = np.array([d[0] for d in probs], dtype=np.float64)
                p1 = np.array([d[1] for d in probs], dtype=np.float64)
            else:
                p0, p1 = probs[:, 0].astype(np.float64), probs[:, 1].astype(np.float64)
            out = pd.DataFrame({"sk_id_curr": pdf[id_col].astype("int64"),
                                "predicted_class": np.asarray(label).reshape(-1).astype("int32"),
                                "proba_class_0": p0, "proba_class_1": p1})
            if with_target:
                out["true_class"] = pdf[target_col].astype("Int32")
            yield out
    return inp.mapInPandas(run, _schema(with_target))


def _predictor(model):
    """The model as a function of a feature matrix, and the type it takes."""
    if isinstance(model, (bytes, bytearray)):
        session = _onnx_session(bytes(model))
        name = session.get_inputs()[0].name
        return (lambda x: session.run(None, {name: x})), np.float32
    return model.predict_proba, np.float64


def inference_timings(df: DataFrame, models: Mapping[str, object], batch_sizes: Sequence[int] = (100, 1_000, 10_000),
                      exclude: Sequence[str] = ()) -> DataFrame:
    """Time the models alone, by batch size: engine, batch_size, rows, batches,
    mean_batch_ms and rows_per_second.

    ``models`` names Python classifiers with ``predict_proba`` and exported ONNX
    bytes.  Every row of ``df`` is scored once per model and size, all in one
    pass: a task cuts its rows into batches of exactly that size, but for the
    last.  Reading, converting and loading are not timed; neither is a first
    call on zeros.  Tasks report sums, so timings of any number of tasks merge.
    """
    features = feature_columns(df, exclude)
    sizes = sorted(set(batch_sizes))
    models = dict(models)  # travels with the tasks
    ship_package(df.sparkSession)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        predictors = {name: _predictor(model) for name, model in models.items()}
        for predict, kind in predictors.values():
            predict(np.zeros((1, len(features)), kind))
        held = {size: np.empty((0, len(features))) for size in sizes}
        spent = {(name, size): [0, 0, 0.0] for name in predictors for size in sizes}

        def score(size: int, x: np.ndarray) -> None:
            for name, (predict, kind) in predictors.items():
                batch = np.ascontiguousarray(x, kind)
                begin = time.perf_counter()
                predict(batch)
                seconds = time.perf_counter() - begin
                total = spent[name, size]
                total[:] = total[0] + len(x), total[1] + 1, total[2] + seconds

        for frame in frames:
            x = frame.to_numpy(dtype=np.float64, na_value=np.nan)
            for size in sizes:
                rows = np.concatenate([held[size], x])
                whole = len(rows) - len(rows) % size
                for k in range(0, whole, size):
                    score(size, rows[k:k + size])
                held[size] = rows[whole:]
        for size, rest in held.items():
            if len(rest):
                score(size, rest)
        yield pd.DataFrame([(*key, *total) for key, total in spent.items()], columns=["engine", "batch_size", "rows", "batches", "seconds"])

    data = df.select(*[F.col(f"`{c}`").cast("double").alias(c) for c in features])
    sums = (data.mapInPandas(run, "engine string, batch_size int, rows bigint, batches bigint, seconds double")
            .groupBy("engine", "batch_size").agg(*[F.sum(c).alias(c) for c in ("rows", "batches", "seconds")]).where("batches > 0"))
    return sums.select("engine", "batch_size", "rows", "batches", (1000 * F.col("seconds") / F.col("batches")).alias("mean_batch_ms"),
                       (F.col("rows") / F.col("seconds")).alias("rows_per_second"))
