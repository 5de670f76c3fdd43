"""Sinks: replacing a stored table, appending to a log, and reading it back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.session import scratch_path

# Text timestamps keep microseconds, so a table survives a CSV round trip.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def replace_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Drop and rewrite the table at ``path`` (the stored predictions, a feature table)."""
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.options(header=True, timestampNTZFormat=TIMESTAMP_FORMAT, timestampFormat=TIMESTAMP_FORMAT)
    writer.save(path)


def append_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Append rows to an append-only table such as the request log."""
    df.write.mode("append").format(fmt).save(path)


def read_back(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).load(path)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a result that several steps read to a new folder below the
    checkpoint folder, by columns, and read it back.

    Values are written plainly: a dictionary for each of hundreds of columns
    takes longer to build than it saves in a table read a few times."""
    path = f"{scratch_path(df.sparkSession, name)}/data"
    df.write.option("parquet.enable.dictionary", "false").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
