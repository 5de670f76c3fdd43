"""Scans of the source tables.

Tables are Parquet folders or files named ``<name>.parquet`` below a base
path.  Parquet is the default because filters and column selections reach the
scan; CSV input is read with an explicit schema, never with inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base`` (a Parquet file or folder)."""
    return spark.read.parquet(table_path(base, name))


def read_csv_table(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a CSV file with a header row and a declared schema (a StructType,
    or the name of a source table whose schema is declared in ``schemas``)."""
    if isinstance(schema, str):
        from riskframe.sources.schemas import SCHEMAS
        schema = SCHEMAS[schema]
    from riskframe.sources.sinks import TIMESTAMP_FORMAT
    return (spark.read.schema(schema)
            .options(header=True, mode="PERMISSIVE", enforceSchema=False,
                     timestampNTZFormat=TIMESTAMP_FORMAT, timestampFormat=TIMESTAMP_FORMAT)
            .csv(path))
