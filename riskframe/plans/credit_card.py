"""Monthly card balances: usage ratios, the card block, the latest month of
each card and recently active cards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.numeric import flag, ieee_divide
from riskframe.operators.aggregates import aggregate_segments_long, spec_aggregates
from riskframe.plans import specs
from riskframe.sources.tables import read_table

ID = "SK_ID_CURR"
CARD = "SK_ID_PREV"
# Periods, in months, of the recently-active-card blocks.
CARD_PERIODS = [12, 24, 48]


def usage_ratios(cc: DataFrame) -> DataFrame:
    """Limit use, payment over minimum due, late flag and ATM drawings over
    limit, with IEEE division; the input's misspelt AMT_RECIVABLE is renamed."""
    out = cc.withColumnsRenamed({"AMT_RECIVABLE": "AMT_RECEIVABLE"}) if "AMT_RECIVABLE" in cc.columns else cc
    return out.withColumns({
        "LIMIT_USE": ieee_divide("AMT_BALANCE", "AMT_CREDIT_LIMIT_ACTUAL"),
        "PAYMENT_DIV_MIN": ieee_divide("AMT_PAYMENT_CURRENT", "AMT_INST_MIN_REGULARITY"),
        "LATE_PAYMENT": flag(F.col("SK_DPD") > 0),
        "DRAWING_LIMIT_RATIO": ieee_divide("AMT_DRAWINGS_ATM_CURRENT", "AMT_CREDIT_LIMIT_ACTUAL"),
    })


def latest_month(cc: DataFrame) -> DataFrame:
    """Mean and maximum balance over each applicant's cards' latest months
    (largest month per card, ties to the larger balance)."""
    last = cc.groupBy(CARD).agg(
        F.max(F.struct("MONTHS_BALANCE", "AMT_BALANCE", ID)).alias("_last")).select("_last.*")
    return last.groupBy(ID).agg(F.avg("AMT_BALANCE").alias("CC_LAST_AMT_BALANCE_MEAN"),
                                F.max("AMT_BALANCE").alias("CC_LAST_AMT_BALANCE_MAX"))


def with_recent_cards(cc: DataFrame, periods=CARD_PERIODS) -> DataFrame:
    latest = cc.groupBy(CARD).agg(F.max("MONTHS_BALANCE").alias("_card_latest"))
    out = cc.join(latest, CARD, "left")
    return out.withColumns({f"_recent_{m}": F.coalesce(F.col("_card_latest") >= -m, F.lit(False))
                            for m in periods})


def card_block(cc: DataFrame) -> DataFrame:
    """Card features per applicant: the CC_ block and the recent-card blocks
    in one conditional aggregate, then the latest-month balances."""
    df = with_recent_cards(usage_ratios(cc))
    cols = spec_aggregates(df, specs.CREDIT_CARD_AGG, "CC_")
    for m in CARD_PERIODS:
        cols += spec_aggregates(df, specs.CREDIT_CARD_TIME_AGG, f"INS_{m}M_", where=f"_recent_{m}")
    return df.groupBy(ID).agg(*cols).join(latest_month(cc), ID, "left")


# ---------------------------------------------------------------- jobs

def card_usage_ratios(spark: SparkSession, base: str) -> DataFrame:
    return usage_ratios(read_table(spark, base, "credit_card_balance")).select(
        CARD, "MONTHS_BALANCE", ID, "LIMIT_USE", "PAYMENT_DIV_MIN", "LATE_PAYMENT", "DRAWING_LIMIT_RATIO")


def card_latest_month(spark: SparkSession, base: str) -> DataFrame:
    return latest_month(read_table(spark, base, "credit_card_balance"))


def card_recent_activity(spark: SparkSession, base: str) -> DataFrame:
    df = with_recent_cards(usage_ratios(read_table(spark, base, "credit_card_balance")))
    segments = {m: F.col(f"_recent_{m}") for m in CARD_PERIODS}
    spec = {"CNT_DRAWINGS_ATM_CURRENT": ["mean"], "SK_DPD": ["max", "sum"], "AMT_BALANCE": ["max", "mean"],
            "LIMIT_USE": ["max", "mean"]}
    out = aggregate_segments_long(df, ID, segments, spec, name="months")
    return out.withColumn("months", F.col("months").cast("int"))


def usage_summary(months: DataFrame) -> DataFrame:
    """Per applicant, the main figures of the card months ``months``."""
    df = usage_ratios(months)
    spec = {"MONTHS_BALANCE": ["min"], "AMT_BALANCE": ["max"], "AMT_CREDIT_LIMIT_ACTUAL": ["max"],
            "AMT_DRAWINGS_CURRENT": ["sum"], "AMT_PAYMENT_TOTAL_CURRENT": ["var"], "SK_DPD": ["max", "mean"],
            "LATE_PAYMENT": ["sum"], "LIMIT_USE": ["mean"], "PAYMENT_DIV_MIN": ["min"]}
    return df.groupBy(ID).agg(*spec_aggregates(df, spec, "CC_"))


def card_summary(spark: SparkSession, base: str) -> DataFrame:
    return usage_summary(read_table(spark, base, "credit_card_balance"))


def credit_card_features(spark: SparkSession, base: str) -> DataFrame:
    return card_block(read_table(spark, base, "credit_card_balance"))


# ---------------------------------------------------------------- reference SQL (DuckDB, raw tables as views)

def _ieee(num: str, den: str) -> str:
    return f"CASE WHEN ({den}) = 0 AND ({num}) = 0 THEN NULL ELSE ({num}) / ({den}) END"


def _finite(expr: str) -> str:
    return f"CASE WHEN isinf({expr}) OR isnan({expr}) THEN NULL ELSE {expr} END"


_USAGE = f"""
SELECT *, {_ieee("AMT_BALANCE", "AMT_CREDIT_LIMIT_ACTUAL")} AS LIMIT_USE,
       {_ieee("AMT_PAYMENT_CURRENT", "AMT_INST_MIN_REGULARITY")} AS PAYMENT_DIV_MIN,
       CASE WHEN SK_DPD > 0 THEN 1 ELSE 0 END AS LATE_PAYMENT,
       {_ieee("AMT_DRAWINGS_ATM_CURRENT", "AMT_CREDIT_LIMIT_ACTUAL")} AS DRAWING_LIMIT_RATIO
FROM credit_card_balance
"""

CARD_USAGE_RATIOS_SQL = f"""
SELECT SK_ID_PREV, MONTHS_BALANCE, SK_ID_CURR, LIMIT_USE, PAYMENT_DIV_MIN, LATE_PAYMENT, DRAWING_LIMIT_RATIO
FROM ({_USAGE})
"""

CARD_LATEST_MONTH_SQL = """
WITH last AS (
    SELECT SK_ID_PREV, first(AMT_BALANCE ORDER BY MONTHS_BALANCE DESC, AMT_BALANCE DESC) AS AMT_BALANCE,
           first(SK_ID_CURR ORDER BY MONTHS_BALANCE DESC, AMT_BALANCE DESC) AS SK_ID_CURR
    FROM credit_card_balance GROUP BY SK_ID_PREV)
SELECT SK_ID_CURR, avg(AMT_BALANCE) AS CC_LAST_AMT_BALANCE_MEAN, max(AMT_BALANCE) AS CC_LAST_AMT_BALANCE_MAX
FROM last GROUP BY SK_ID_CURR
"""

CARD_RECENT_ACTIVITY_SQL = f"""
WITH u AS ({_USAGE}),
latest AS (SELECT SK_ID_PREV, max(MONTHS_BALANCE) AS latest FROM u GROUP BY SK_ID_PREV)
""" + " UNION ALL ".join(f"""
SELECT SK_ID_CURR, CAST({m} AS INTEGER) AS months, avg(CNT_DRAWINGS_ATM_CURRENT) AS CNT_DRAWINGS_ATM_CURRENT_MEAN,
       max(SK_DPD) AS SK_DPD_MAX, CAST(coalesce(sum(SK_DPD), 0) AS BIGINT) AS SK_DPD_SUM,
       max(AMT_BALANCE) AS AMT_BALANCE_MAX, avg(AMT_BALANCE) AS AMT_BALANCE_MEAN,
       {_finite("max(LIMIT_USE)")} AS LIMIT_USE_MAX, {_finite("avg(LIMIT_USE)")} AS LIMIT_USE_MEAN
FROM u JOIN latest USING (SK_ID_PREV) WHERE latest >= -{m} GROUP BY SK_ID_CURR
""" for m in CARD_PERIODS)

CARD_SUMMARY_SQL = f"""
SELECT SK_ID_CURR, min(MONTHS_BALANCE) AS CC_MONTHS_BALANCE_MIN, max(AMT_BALANCE) AS CC_AMT_BALANCE_MAX,
       max(AMT_CREDIT_LIMIT_ACTUAL) AS CC_AMT_CREDIT_LIMIT_ACTUAL_MAX,
       coalesce(sum(AMT_DRAWINGS_CURRENT), 0) AS CC_AMT_DRAWINGS_CURRENT_SUM,
       var_samp(AMT_PAYMENT_TOTAL_CURRENT) AS CC_AMT_PAYMENT_TOTAL_CURRENT_VAR,
       max(SK_DPD) AS CC_SK_DPD_MAX, avg(SK_DPD) AS CC_SK_DPD_MEAN,
       CAST(coalesce(sum(LATE_PAYMENT), 0) AS BIGINT) AS CC_LATE_PAYMENT_SUM,
       {_finite("avg(LIMIT_USE)")} AS CC_LIMIT_USE_MEAN, {_finite("min(PAYMENT_DIV_MIN)")} AS CC_PAYMENT_DIV_MIN_MIN
FROM ({_USAGE}) GROUP BY SK_ID_CURR
"""
