"""One-hot encoding of the child tables' category columns: fit once, apply
to the tables, and report how many rows each dummy marks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators.encoding import dummy_counts
from riskframe.plans.previous import CATEGORY_COLUMNS
from riskframe.sources.tables import read_table

# Category columns one-hot encoded in each child table.
ONE_HOT_COLUMNS = {
    "bureau": ["CREDIT_ACTIVE", "CREDIT_CURRENCY", "CREDIT_TYPE"],
    "bureau_balance": ["STATUS"],
    "previous_application": CATEGORY_COLUMNS,
    "pos_cash_balance": ["NAME_CONTRACT_STATUS"],
    "credit_card_balance": ["NAME_CONTRACT_STATUS"],
}


def one_hot_encoding(spark: SparkSession, base: str) -> DataFrame:
    out = None
    for table, cols in ONE_HOT_COLUMNS.items():
        df = read_table(spark, base, table)
        part = dummy_counts(df, cols, table)
        out = part if out is None else out.unionByName(part)
    return out
