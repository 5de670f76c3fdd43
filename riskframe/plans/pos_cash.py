"""Monthly balances of point-of-sale and cash loans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.numeric import flag, safe_divide
from riskframe.operators.aggregates import aggregate_spec, spec_aggregates
from riskframe.operators.encoding import OneHotModel, fit_one_hot
from riskframe.operators.windows import top_n_per_group
from riskframe.plans import specs
from riskframe.sources.tables import read_table

ID = "SK_ID_CURR"
LOAN = "SK_ID_PREV"
STATUS_COLUMNS = ["NAME_CONTRACT_STATUS"]
# Status shares left out of the POS block.
POS_DROPPED_SHARES = ["POS_NAME_CONTRACT_STATUS_Canceled_MEAN", "POS_NAME_CONTRACT_STATUS_Amortized debt_MEAN",
                      "POS_NAME_CONTRACT_STATUS_XNA_MEAN"]
RECENT_LOANS = 3


def with_late_flag(pos: DataFrame) -> DataFrame:
    return pos.withColumn("LATE_PAYMENT", flag(F.col("SK_DPD") > 0))


def loan_rollup(pos: DataFrame) -> DataFrame:
    """Per loan in month order: share of Completed months, whether it was
    completed early (first instalment count above the last), the last
    remaining-instalment count and its ratio to the last instalment count;
    the loan belongs to the applicant of its earliest row.  Missing values
    are skipped when picking first and last; ties go to the larger count."""
    month = F.col("MONTHS_BALANCE")
    cnt = F.col("CNT_INSTALMENT")
    fut = F.col("CNT_INSTALMENT_FUTURE")
    per_loan = pos.groupBy(LOAN).agg(
        F.min(F.struct(month, (-cnt).alias("t"), F.col(ID).alias("v")))["v"].alias(ID),
        F.avg(F.when(F.col("NAME_CONTRACT_STATUS") == "Completed", 1.0).otherwise(0.0)).alias("completed"),
        F.min(F.when(cnt.isNotNull(), F.struct(month, (-cnt).alias("t"), cnt.alias("v"))))["v"].alias("first_cnt"),
        F.max(F.when(cnt.isNotNull(), F.struct(month, cnt.alias("t"), cnt.alias("v"))))["v"].alias("last_cnt"),
        F.max(F.when(fut.isNotNull(), F.struct(month, cnt.alias("t"), fut.alias("v"))))["v"].alias("remaining"),
    )
    return per_loan.withColumns({
        "early": flag((F.col("first_cnt") > F.col("last_cnt")) & (F.col("completed") > 0)),
        "remaining_ratio": safe_divide("remaining", "last_cnt"),
    })


def applicant_rollup(pos: DataFrame) -> DataFrame:
    """The four per-loan measures summed over each applicant's loans."""
    per_loan = loan_rollup(pos)
    return per_loan.groupBy(ID).agg(
        F.coalesce(F.sum("completed"), F.lit(0.0)).alias("POS_LOAN_COMPLETED_MEAN"),
        F.coalesce(F.sum("early"), F.lit(0)).cast("bigint").alias("POS_COMPLETED_BEFORE_MEAN"),
        F.coalesce(F.sum("remaining"), F.lit(0.0)).alias("POS_REMAINING_INSTALMENTS"),
        F.coalesce(F.sum("remaining_ratio"), F.lit(0.0)).alias("POS_REMAINING_INSTALMENTS_RATIO"),
    )


def recent_loans_late(pos: DataFrame, order: str = LOAN, n: int = RECENT_LOANS) -> DataFrame:
    """Mean number of late months over each owner's ``n`` loans with the
    largest ``order`` value (the loan id by default, or ``last_month``);
    the owner of a loan is the applicant of its latest month."""
    month = F.col("MONTHS_BALANCE")
    per_loan = pos.groupBy(LOAN).agg(
        F.count_if(F.col("SK_DPD") > 0).alias("late_months"),
        F.max(month).alias("last_month"),
        F.max(F.struct(month, F.col(ID).alias("v")))["v"].alias(ID),
    )
    top = top_n_per_group(per_loan, ID, [F.col(order).desc(), F.col(LOAN).desc()], n)
    return top.groupBy(ID).agg(F.avg("late_months").alias("LATE_PAYMENT_SUM"))


def pos_block(pos: DataFrame, categories: OneHotModel | None = None) -> DataFrame:
    """POS features per applicant: the spec aggregates with status shares,
    the per-loan rollups and the late months of the three latest loans.
    Shares cover the statuses in ``categories``, or those of ``pos``."""
    pos = with_late_flag(pos)
    model = categories or fit_one_hot(pos, STATUS_COLUMNS)
    enc = model.transform(pos, drop_source=False)
    spec = {**specs.POS_CASH_AGG, **{d: ["mean"] for d in model.dummy_names}}
    agg = aggregate_spec(enc, ID, spec, "POS_")
    agg = agg.drop(*[c for c in POS_DROPPED_SHARES if c in agg.columns])
    return (agg.join(applicant_rollup(pos), ID, "left")
            .join(recent_loans_late(pos), ID, "left"))


# ---------------------------------------------------------------- jobs

def pos_loan_rollup(spark: SparkSession, base: str) -> DataFrame:
    return applicant_rollup(read_table(spark, base, "pos_cash_balance"))


def pos_recent_loans_late(spark: SparkSession, base: str) -> DataFrame:
    return recent_loans_late(read_table(spark, base, "pos_cash_balance"))


def status_summary(months: DataFrame) -> DataFrame:
    """Per applicant, months, days past due and status shares of the loan months ``months``."""
    pos = with_late_flag(months)
    status = F.col("NAME_CONTRACT_STATUS")
    return pos.groupBy(ID).agg(
        *spec_aggregates(pos, specs.POS_CASH_AGG, "POS_"),
        F.avg(F.when(status == "Completed", 1.0).otherwise(0.0)).alias("POS_COMPLETED_SHARE"),
        F.avg(F.when(status == "Active", 1.0).otherwise(0.0)).alias("POS_ACTIVE_SHARE"))


def pos_status_shares(spark: SparkSession, base: str) -> DataFrame:
    return status_summary(read_table(spark, base, "pos_cash_balance"))


def pos_cash_features(spark: SparkSession, base: str) -> DataFrame:
    return pos_block(read_table(spark, base, "pos_cash_balance"))


# ---------------------------------------------------------------- reference SQL (DuckDB, raw tables as views)

POS_LOAN_ROLLUP_SQL = """
WITH loan AS (
    SELECT SK_ID_PREV,
           first(SK_ID_CURR ORDER BY MONTHS_BALANCE, CNT_INSTALMENT DESC NULLS FIRST) AS SK_ID_CURR,
           avg(CASE WHEN NAME_CONTRACT_STATUS = 'Completed' THEN 1.0 ELSE 0.0 END) AS completed,
           first(CNT_INSTALMENT ORDER BY MONTHS_BALANCE, CNT_INSTALMENT DESC)
               FILTER (WHERE CNT_INSTALMENT IS NOT NULL) AS first_cnt,
           first(CNT_INSTALMENT ORDER BY MONTHS_BALANCE DESC, CNT_INSTALMENT DESC)
               FILTER (WHERE CNT_INSTALMENT IS NOT NULL) AS last_cnt,
           first(CNT_INSTALMENT_FUTURE ORDER BY MONTHS_BALANCE DESC, CNT_INSTALMENT DESC NULLS LAST)
               FILTER (WHERE CNT_INSTALMENT_FUTURE IS NOT NULL) AS remaining
    FROM pos_cash_balance GROUP BY SK_ID_PREV)
SELECT SK_ID_CURR,
       coalesce(sum(completed), 0) AS POS_LOAN_COMPLETED_MEAN,
       CAST(coalesce(sum(CASE WHEN first_cnt > last_cnt AND completed > 0 THEN 1 ELSE 0 END), 0) AS BIGINT)
           AS POS_COMPLETED_BEFORE_MEAN,
       coalesce(sum(remaining), 0) AS POS_REMAINING_INSTALMENTS,
       coalesce(sum(CASE WHEN last_cnt = 0 THEN NULL ELSE remaining / last_cnt END), 0)
           AS POS_REMAINING_INSTALMENTS_RATIO
FROM loan GROUP BY SK_ID_CURR
"""

POS_RECENT_LOANS_LATE_SQL = """
WITH loan AS (
    SELECT SK_ID_PREV, count(*) FILTER (WHERE SK_DPD > 0) AS late_months,
           first(SK_ID_CURR ORDER BY MONTHS_BALANCE DESC, SK_ID_CURR DESC) AS SK_ID_CURR
    FROM pos_cash_balance GROUP BY SK_ID_PREV),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY SK_ID_CURR ORDER BY SK_ID_PREV DESC) AS rn FROM loan)
SELECT SK_ID_CURR, avg(late_months) AS LATE_PAYMENT_SUM FROM ranked WHERE rn <= 3 GROUP BY SK_ID_CURR
"""

POS_STATUS_SHARES_SQL = """
SELECT SK_ID_CURR, count(DISTINCT SK_ID_PREV) AS POS_SK_ID_PREV_NUNIQUE,
       max(MONTHS_BALANCE) AS POS_MONTHS_BALANCE_MAX, min(MONTHS_BALANCE) AS POS_MONTHS_BALANCE_MIN,
       count(*) AS POS_MONTHS_BALANCE_SIZE,
       max(SK_DPD) AS POS_SK_DPD_MAX, avg(SK_DPD) AS POS_SK_DPD_MEAN, CAST(coalesce(sum(SK_DPD), 0) AS BIGINT) AS POS_SK_DPD_SUM,
       var_samp(SK_DPD) AS POS_SK_DPD_VAR,
       max(SK_DPD_DEF) AS POS_SK_DPD_DEF_MAX, avg(SK_DPD_DEF) AS POS_SK_DPD_DEF_MEAN,
       CAST(coalesce(sum(SK_DPD_DEF), 0) AS BIGINT) AS POS_SK_DPD_DEF_SUM,
       avg(CASE WHEN SK_DPD > 0 THEN 1.0 ELSE 0.0 END) AS POS_LATE_PAYMENT_MEAN,
       avg(CASE WHEN NAME_CONTRACT_STATUS = 'Completed' THEN 1.0 ELSE 0.0 END) AS POS_COMPLETED_SHARE,
       avg(CASE WHEN NAME_CONTRACT_STATUS = 'Active' THEN 1.0 ELSE 0.0 END) AS POS_ACTIVE_SHARE
FROM pos_cash_balance GROUP BY SK_ID_CURR
"""
