"""Column profiles of a table that drive pruning and storage narrowing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators.profiling import narrow_types, null_shares, top_value_shares
from riskframe.plans.assembly import PROTECTED, QUASI_CONSTANT_LIMIT, SPARSE_LIMIT
from riskframe.sources.tables import read_table


def sparse_column_report(df: DataFrame) -> DataFrame:
    """Per column: missing share and whether it exceeds the limit (kept at exactly 40 %)."""
    return null_shares(df).withColumn("dropped", F.col("null_share") > SPARSE_LIMIT)


def quasi_constant_report(df: DataFrame, protected=PROTECTED) -> DataFrame:
    """Per column: share of the most frequent value and whether it reaches 99 %."""
    return top_value_shares(df).withColumn(
        "dropped", (F.col("top_share") >= QUASI_CONSTANT_LIMIT) & ~F.col("column_name").isin(list(protected)))


def sparse_column_pruning(spark: SparkSession, base: str) -> DataFrame:
    return sparse_column_report(read_table(spark, base, "application_train"))


def quasi_constant_pruning(spark: SparkSession, base: str) -> DataFrame:
    return quasi_constant_report(read_table(spark, base, "application_train"))


def schema_narrowing(spark: SparkSession, base: str) -> DataFrame:
    return narrow_types(read_table(spark, base, "application_train"))


# ---------------------------------------------------------------- reference SQL (DuckDB, raw tables as views)

_LONG_APPLICATIONS = """
WITH c AS (SELECT COLUMNS(*)::VARCHAR FROM application_train),
long AS (SELECT column_name, CASE WHEN value = 'nan' THEN NULL ELSE value END AS value
         FROM c UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*))))
"""

SPARSE_COLUMN_PRUNING_SQL = _LONG_APPLICATIONS + """
SELECT column_name, avg(CASE WHEN value IS NULL THEN 1.0 ELSE 0.0 END) AS null_share,
       avg(CASE WHEN value IS NULL THEN 1.0 ELSE 0.0 END) > 0.4 AS dropped
FROM long GROUP BY column_name
"""

QUASI_CONSTANT_PRUNING_SQL = _LONG_APPLICATIONS + """
, counts AS (SELECT column_name, value, count(*) AS k FROM long GROUP BY ALL),
n AS (SELECT count(*) AS n FROM application_train)
SELECT column_name, max(k) / any_value(n) AS top_share,
       max(k) / any_value(n) >= 0.99 AND column_name NOT IN ('SK_ID_CURR', 'TARGET') AS dropped
FROM counts CROSS JOIN n GROUP BY column_name
"""
