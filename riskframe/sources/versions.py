"""Stored tables that are replaced or updated without deleting anything.

Such a table is a folder that holds each version as a Parquet folder of its
own, and a small log, ``commits``, that numbers them.  The version with the
highest number is the table.  A version counts only once its commit is
written, after all its rows, so a run that fails leaves the old table, and a
query that still reads an older version goes on undisturbed.  One job at a time
may write a table.  Versions that nobody reads any more may be archived or
removed from outside.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMITS = "number long, version string"


def _last_commit(spark: SparkSession, path: str):
    try:
        log = spark.read.schema(COMMITS).parquet(f"{path}/commits")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return log.orderBy(F.desc("number")).first()


def current_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The table stored at ``path``, or None if there is none yet."""
    last = _last_commit(spark, path)
    return spark.read.parquet(f"{path}/{last.version}") if last else None


def replace_current(df: DataFrame, path: str) -> DataFrame:
    """Make ``df`` the table at ``path`` and return it as stored."""
    spark, version = df.sparkSession, f"version-{uuid.uuid4().hex}"
    df.write.parquet(f"{path}/{version}")
    last = _last_commit(spark, path)
    commit = spark.createDataFrame([(last.number + 1 if last else 1, version)], COMMITS)
    commit.coalesce(1).write.mode("append").parquet(f"{path}/commits")
    return spark.read.schema(df.schema).parquet(f"{path}/{version}")


def upsert(df: DataFrame, path: str, keys: Sequence[str]) -> DataFrame:
    """Replace the rows of the table at ``path`` that have the keys of ``df``,
    add the others, and keep all remaining rows.  Returns the new table.
    ``df`` is read twice, so pass a stored one; its columns are those of the
    table."""
    old = current_table(df.sparkSession, path)
    if old is None:
        return replace_current(df, path)
    return replace_current(old.join(df.select(*keys), list(keys), "left_anti").select(df.columns).unionByName(df), path)
