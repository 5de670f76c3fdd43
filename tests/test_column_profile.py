"""Column profiles: exact figures, however a column's values lie over partitions."""

from __future__ import annotations

from pyspark.sql import functions as F

from riskframe.operators.profiling import column_profile, quasi_constant_columns


def test_profile_finds_the_only_value_that_can_be_common(spark):
    big = 2 ** 60 + 1  # no double holds it
    rows = spark.range(0, 1000, 1, 7).select(
        F.when(F.col("id") >= 5, big).otherwise(F.col("id")).alias("late"),
        F.when(F.col("id") % 100 != 0, -0.0).otherwise(F.col("id").cast("double")).alias("spread"),
        F.when(F.col("id") % 50 == 0, float("nan")).otherwise(1.5).alias("gaps"),
        F.when(F.col("id") < 990, "x").alias("text"), F.col("id").alias("own"), F.lit(None).cast("int").alias("empty"))
    profile = column_profile(rows)
    assert profile["rows"] == 1000
    assert profile["missing"] == {"late": 0, "spread": 0, "gaps": 20, "text": 10, "own": 0, "empty": 1000}
    assert profile["range"]["own"] == (0, 999) and profile["range"]["gaps"] == (1.5, 1.5) and profile["range"]["empty"] == (None, None)
    assert profile["common"]["late"] == str(big) and float(profile["common"]["spread"]) == 0
    assert quasi_constant_columns(rows, 0.99) == ["late", "spread", "text", "empty"]


def test_profile_of_an_empty_table(spark):
    profile = column_profile(spark.range(0))
    assert profile["rows"] == 0 and profile["missing"] == {"id": 0} and profile["range"] == {"id": (None, None)}
    assert quasi_constant_columns(spark.range(0), 0.99) == []
