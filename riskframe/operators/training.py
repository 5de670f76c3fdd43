"""Training a random forest on tables with hundreds of feature columns.

Reading and filling such columns one by one costs more than growing the trees, and
the forest reads its rows several times.  So the features of a row are packed into
one array once; each later pass reads that and fills missing values by whole batches.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.numeric import quoted
from riskframe.session import ship_package


def pack_features(df: DataFrame, names: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """The columns ``keep``, and the features ``names`` as the array ``values``, with NaN where one is missing."""
    values = ", ".join(f"nvl(double({quoted(c)}), double('NaN'))" for c in names)
    return df.select(*keep, F.expr(f"cast(array({values}) as array<double>) as values"))


def _matrix(values: pa.Array) -> np.ndarray:
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)


def feature_sums(rows: DataFrame, size: int, part: str) -> dict[int | None, np.ndarray]:
    """For each value of the integer expression ``part``, the sums of the ``size``
    packed features and how many rows have them."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int | None, np.ndarray] = {}
        for batch in batches:
            if not len(batch):
                continue
            parts, x = np.array(batch.column(0).to_pylist(), object), _matrix(batch.column(1))
            for key in set(parts):
                own = x[parts == key]
                found[key] = found.get(key, 0) + np.array([np.nansum(own, axis=0), (~np.isnan(own)).sum(axis=0)])
        for key, (sums, counts) in found.items():
            yield pa.RecordBatch.from_arrays([pa.array([key] * size, pa.int32()), pa.array(np.arange(size, dtype=np.int32)), pa.array(sums), pa.array(counts)],
                                             ["part", "slot", "total", "present"])

    ship_package(rows.sparkSession)
    sums: dict[int | None, np.ndarray] = {}
    for r in rows.select(F.expr(f"int({part})"), "values").mapInArrow(add, "part int, slot int, total double, present double").groupBy(
            "part", "slot").agg(F.sum("total").alias("total"), F.sum("present").alias("present")).collect():  # one row per part and feature
        sums.setdefault(r.part, np.zeros((2, size)))[:, r.slot] = r.total, r.present
    return sums


def means_of(sums: Sequence[np.ndarray], size: int) -> np.ndarray:
    """Mean of each feature over several parts; NaN where no row has it."""
    total, present = sum(sums, np.zeros((2, size)))
    return np.divide(total, present, out=np.full(size, np.nan), where=present > 0)


def filled_features(rows: DataFrame, means: np.ndarray) -> DataFrame:
    """Packed features as the vector ``features``: a missing one takes its mean,
    and those without a mean are left out."""
    used, names = ~np.isnan(means), [c for c in rows.columns if c != "values"]

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(len(names)))[:, used] if len(batch) else np.empty((0, used.sum()))
            x = np.where(np.isnan(x), means[used], x)
            ends = np.arange(len(x) + 1, dtype=np.int32) * np.int32(x.shape[1])
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.ListArray.from_arrays(pa.array(ends), pa.array(x.ravel()))], [*names, "features"])

    ship_package(rows.sparkSession)
    schema = ", ".join(f"{quoted(c)} {rows.schema[c].dataType.simpleString()}" for c in names)
    return rows.select(*names, "values").mapInArrow(fill, f"{schema}, features array<double>").withColumn("features", array_to_vector("features"))


def classifier_of_columns(spark: SparkSession, names: Sequence[str], means: np.ndarray, forest) -> PipelineModel:
    """A pipeline that takes a table with the feature columns ``names``, fills and
    assembles them as ``filled_features`` does, and scores them with ``forest``."""
    used = {c: float(m) for c, m in zip(names, means) if not np.isnan(m)}
    filled = [f"filled_{k}" for k in range(len(used))]
    known = spark.createDataFrame([tuple(used.values())], ", ".join(f"{quoted(c)} double" for c in used))  # the mean of one row is that row
    imputer = Imputer(inputCols=list(used), outputCols=filled, strategy="mean").fit(known)
    return PipelineModel([imputer, VectorAssembler(inputCols=filled, outputCol="features"), forest])


def grow_forest(rows: DataFrame, means: np.ndarray, label: str, trees: int, depth: int):
    """Fit a random forest on packed rows."""
    return RandomForestClassifier(labelCol=label, numTrees=trees, maxDepth=depth, featureSubsetStrategy="onethird", seed=42).fit(filled_features(rows, means))
