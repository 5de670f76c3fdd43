"""Stored history features that follow new months of payments and balances."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.plans.credit_card import usage_summary
from riskframe.plans.installments import payment_summary
from riskframe.plans.pos_cash import status_summary
from riskframe.session import scratch_path
from riskframe.sources.sinks import stored
from riskframe.sources.tables import read_table
from riskframe.sources.versions import current_table, replace_current, upsert

ID = "SK_ID_CURR"
#: The source tables, and what each adds to an applicant's features.
BLOCKS = {"installments_payments": payment_summary, "pos_cash_balance": status_summary, "credit_card_balance": usage_summary}
#: Rows of the latest month in each table; a payment without a day is still to come.
LATEST_MONTH = {"installments_payments": "DAYS_ENTRY_PAYMENT is null or DAYS_ENTRY_PAYMENT >= -30",
                "pos_cash_balance": "MONTHS_BALANCE >= -1", "credit_card_balance": "MONTHS_BALANCE >= -1"}


def history_features(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per applicant found in any of the tables in ``BLOCKS``; the
    features of a table in which the applicant has no row are null."""
    return reduce(lambda left, right: left.join(right, ID, "full"), [block(tables[t]) for t, block in BLOCKS.items()])


def refresh_history(tables: dict[str, DataFrame], new: dict[str, DataFrame], path: str) -> DataFrame:
    """Bring the features stored at ``path`` up to date with the rows ``new``,
    which ``tables`` already hold, and return the new table with ``refreshed``,
    which tells the applicants with new rows.

    Only applicants with new rows are computed again, from all their rows.
    Others keep their stored row, so a refresh without new rows changes nothing."""
    changed = stored(reduce(DataFrame.union, [rows.select(ID) for rows in new.values()]).distinct(), "changed-applicants")
    own = {t: rows.join(changed, ID, "left_semi") for t, rows in tables.items()}
    table = upsert(stored(history_features(own), "changed-features"), path, [ID])
    return table.join(changed.withColumn("refreshed", F.lit(True)), ID, "left").withColumn("refreshed", F.coalesce("refreshed", F.lit(False)))


# ---------------------------------------------------------------- jobs

def monthly_feature_refresh(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Refresh the features at ``path`` with the latest month of each table.
    Where none are stored yet, they are first built from all earlier rows."""
    path = path or scratch_path(spark, "history-features")
    tables = {t: read_table(spark, base, t) for t in BLOCKS}
    if current_table(spark, path) is None:
        replace_current(history_features({t: rows.where(f"not ({LATEST_MONTH[t]})") for t, rows in tables.items()}), path)
    return refresh_history(tables, {t: rows.where(LATEST_MONTH[t]) for t, rows in tables.items()}, path)
