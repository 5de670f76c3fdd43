"""Instalment payments: per-row lateness measures, the instalment block,
recent-loan blocks, payment trends and last-loan statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.functions.numeric import clip_at_zero, flag, ieee_divide
from riskframe.operators.aggregates import aggregate_segments_long, spec_aggregates
from riskframe.operators.windows import trend_slopes
from riskframe.plans import specs
from riskframe.sources.tables import read_table

ID = "SK_ID_CURR"
LOAN = "SK_ID_PREV"
# Periods, in months, of the recent-loan blocks (a month is 30 days).
RECENT_PERIODS = [36, 60]
# Window lengths, in newest instalment rows, of the payment trends.
TREND_PERIODS = [12, 24, 60, 120]
# Thresholds of the lateness flags.
SIGNIFICANT_LATE_RATIO = 0.05
DPD_THRESHOLDS = [7, 15]

def newest_first() -> list:
    """Newest instalment first, with the tie-breaks that make the order total."""
    return [F.col("DAYS_INSTALMENT").desc_nulls_last(), F.col(LOAN).desc_nulls_last(),
            F.col("NUM_INSTALMENT_NUMBER").desc_nulls_last(), F.col("DAYS_ENTRY_PAYMENT").desc_nulls_last(),
            F.col("AMT_PAYMENT").desc_nulls_last()]


def payment_flags(pay: DataFrame) -> DataFrame:
    """Per payment row: amount paid for the instalment (split payments
    summed), shortfall and coverage ratio, over-payment, days past and
    before due, and the lateness flags.  LATE_PAYMENT flags a payment made
    *before* its due day, as the feature has always been defined."""
    grouped = F.coalesce(F.sum("AMT_PAYMENT").over(Window.partitionBy(LOAN, "NUM_INSTALMENT_NUMBER")), F.lit(0.0))
    df = pay.withColumn("AMT_PAYMENT_GROUPED", grouped)
    df = df.withColumns({
        "PAYMENT_DIFFERENCE": F.col("AMT_INSTALMENT") - F.col("AMT_PAYMENT_GROUPED"),
        "PAYMENT_RATIO": ieee_divide("AMT_INSTALMENT", "AMT_PAYMENT_GROUPED"),
        "PAID_OVER_AMOUNT": F.col("AMT_PAYMENT") - F.col("AMT_INSTALMENT"),
        "DPD": clip_at_zero(F.col("DAYS_ENTRY_PAYMENT") - F.col("DAYS_INSTALMENT")),
        "DBD": clip_at_zero(F.col("DAYS_INSTALMENT") - F.col("DAYS_ENTRY_PAYMENT")),
    })
    df = df.withColumns({
        "PAID_OVER": flag(F.col("PAID_OVER_AMOUNT") > 0),
        "LATE_PAYMENT": flag(F.col("DBD") > 0),
    })
    df = df.withColumn("LATE_PAYMENT_RATIO", F.when(F.col("LATE_PAYMENT") == 1,
                                                    ieee_divide("AMT_PAYMENT", "AMT_INSTALMENT")).otherwise(F.lit(0.0)))
    return df.withColumns({
        "SIGNIFICANT_LATE_PAYMENT": flag(F.col("LATE_PAYMENT_RATIO") > SIGNIFICANT_LATE_RATIO),
        **{f"DPD_{t}": flag(F.col("DPD") >= t) for t in DPD_THRESHOLDS},
    })


def with_recent_loans(flags: DataFrame, months: list[int], day_col: str = "DAYS_INSTALMENT",
                      factor: int = 30) -> DataFrame:
    """Mark, for each period, the rows of loans having any row dated within
    it (the whole history of such a loan counts).  The per-loan latest day is
    a partial aggregate joined back on the loan id."""
    latest = flags.groupBy(LOAN).agg(F.max(day_col).alias("_loan_latest"))
    out = flags.join(latest, LOAN, "left")
    return out.withColumns({f"_recent_{m}": F.coalesce(F.col("_loan_latest") >= -factor * m, F.lit(False))
                            for m in months})


def trends(flags: DataFrame, periods=TREND_PERIODS) -> DataFrame:
    """Least-squares slopes of DPD and over-payment over the newest rows."""
    return trend_slopes(flags, ID, newest_first(), ["DPD", "PAID_OVER_AMOUNT"], periods)


def last_loan_stats(flags: DataFrame) -> DataFrame:
    """Thirteen statistics over the rows of the loan holding the applicant's
    newest instalment (ties to the larger loan id).  The newest day per
    (applicant, loan) is a hash aggregate, so the struct maximum that picks
    the loan runs over one row per loan, not per payment."""
    per_loan = flags.groupBy(ID, LOAN).agg(F.max("DAYS_INSTALMENT").alias("_newest"))
    last = per_loan.groupBy(ID).agg(F.max(F.struct("_newest", LOAN))[LOAN].alias(LOAN))
    rows = flags.join(last, [ID, LOAN], "left_semi")
    spec = {"DPD": ["sum", "mean", "max", "std"], "LATE_PAYMENT": ["count", "mean"],
            "PAID_OVER_AMOUNT": ["sum", "mean", "max", "min", "std"], "PAID_OVER": ["count", "mean"]}
    return rows.groupBy(ID).agg(*spec_aggregates(rows, spec, "LAST_LOAN_", upper=False, clear_nonfinite=False))


def group_shape_stats(flags: DataFrame, col: str = "DPD") -> DataFrame:
    """Sum, mean, extremes, spread, count, median, skewness, kurtosis and
    interquartile range of ``col`` per applicant; the three shape statistics
    are null when any value is missing."""
    c = F.col(col)
    missing = F.count_if(c.isNull()) > 0
    none = F.lit(None).cast("double")
    return flags.groupBy(ID).agg(
        F.coalesce(F.sum(c), F.lit(0.0)).alias(f"{col}_sum"),
        F.avg(c).alias(f"{col}_mean"), F.max(c).alias(f"{col}_max"), F.min(c).alias(f"{col}_min"),
        F.stddev_samp(c).alias(f"{col}_std"), F.count(c).alias(f"{col}_count"),
        F.median(c).alias(f"{col}_median"),
        F.when(missing, none).otherwise(F.skewness(c)).alias(f"{col}_skew"),
        F.when(missing, none).otherwise(F.kurtosis(c)).alias(f"{col}_kurt"),
        F.when(missing, none).otherwise(F.percentile(c, 0.75) - F.percentile(c, 0.25)).alias(f"{col}_iqr"),
    )


def installments_block(pay: DataFrame) -> DataFrame:
    """Instalment features per applicant: the INS_ block and the recent-loan
    blocks in one conditional aggregate, then trends and last-loan stats."""
    flags = with_recent_loans(payment_flags(pay), RECENT_PERIODS)
    cols = spec_aggregates(flags, specs.INSTALLMENTS_AGG, "INS_")
    for m in RECENT_PERIODS:
        cols += spec_aggregates(flags, specs.INSTALLMENTS_TIME_AGG, f"INS_{m}M_", where=f"_recent_{m}")
    agg = flags.groupBy(ID).agg(*cols)
    return (agg.join(trends(flags), ID, "left")
            .join(last_loan_stats(flags), ID, "left"))


TREND_SCHEMA = f"{ID} bigint, " + ", ".join(
    f"{k}_TREND_{v} double" for k in TREND_PERIODS for v in ("DPD", "PAID_OVER_AMOUNT"))


def trend_rows(group: "pd.DataFrame") -> "pd.DataFrame":
    """User function for one applicant's newest rows (``_pos`` 1 = newest):
    least-squares slopes of DPD and over-payment over the first k rows."""
    import numpy as np
    import pandas as pd
    order = np.argsort(group["_pos"].to_numpy(), kind="stable")
    values = {v: group[v].to_numpy(dtype=np.float64, na_value=np.nan)[order] for v in ("DPD", "PAID_OVER_AMOUNT")}
    row = {ID: [int(group[ID].iloc[0])]}
    for k in TREND_PERIODS:
        for v, y_all in values.items():
            y = y_all[:k]
            if np.isnan(y).any():
                slope = None
            elif len(y) == 1:
                slope = 0.0
            else:
                xc = np.arange(len(y), dtype=np.float64) - (len(y) - 1) / 2.0
                slope = float((xc * (y - y.mean())).sum() / (xc * xc).sum())
            row[f"{k}_TREND_{v}"] = [slope]
    return pd.DataFrame(row)


def trends_with_user_function(flags: DataFrame, periods=TREND_PERIODS) -> DataFrame:
    """The payment trends computed by a per-applicant Python function; each
    group holds at most the newest ``max(periods)`` rows."""
    from riskframe.operators.grouped import apply_per_group
    return apply_per_group(flags, ID, trend_rows, TREND_SCHEMA, columns=["DPD", "PAID_OVER_AMOUNT"],
                           order=newest_first(), newest=max(periods))


# ---------------------------------------------------------------- jobs

def _flags(spark, base):
    return payment_flags(read_table(spark, base, "installments_payments"))


def instalment_payment_flags(spark: SparkSession, base: str) -> DataFrame:
    return _flags(spark, base)


def instalment_trends(spark: SparkSession, base: str) -> DataFrame:
    return trends(_flags(spark, base))


def last_loan_instalment_stats(spark: SparkSession, base: str) -> DataFrame:
    return last_loan_stats(_flags(spark, base))


def instalment_group_statistics(spark: SparkSession, base: str) -> DataFrame:
    return group_shape_stats(_flags(spark, base))


def recent_loan_instalments(spark: SparkSession, base: str) -> DataFrame:
    flags = with_recent_loans(_flags(spark, base), RECENT_PERIODS)
    segments = {m: F.col(f"_recent_{m}") for m in RECENT_PERIODS}
    spec = {"AMT_INSTALMENT": ["sum"], "AMT_PAYMENT": ["sum", "min"], "DPD": ["max", "mean", "var"],
            "DBD": ["mean"], "LATE_PAYMENT": ["mean"], "DPD_15": ["mean"]}
    out = aggregate_segments_long(flags, ID, segments, spec, name="months",
                                  extra=[F.count(F.lit(1)).alias("rows")])
    return out.withColumn("months", F.col("months").cast("int"))


def payment_summary(pay: DataFrame) -> DataFrame:
    """Per applicant, the main figures of the payment rows ``pay``."""
    flags = payment_flags(pay)
    spec = {"SK_ID_PREV": ["nunique", "size"], "DAYS_ENTRY_PAYMENT": ["max"], "AMT_INSTALMENT": ["sum"],
            "AMT_PAYMENT": ["min", "max", "mean"], "DPD": ["max"], "DBD": ["mean"], "PAID_OVER": ["mean"],
            "LATE_PAYMENT": ["sum"], "SIGNIFICANT_LATE_PAYMENT": ["mean"]}
    return flags.groupBy(ID).agg(*spec_aggregates(flags, spec, "INS_"))


def instalment_summary(spark: SparkSession, base: str) -> DataFrame:
    return payment_summary(read_table(spark, base, "installments_payments"))


def per_group_user_function(spark: SparkSession, base: str) -> DataFrame:
    return trends_with_user_function(_flags(spark, base))


def installment_features(spark: SparkSession, base: str) -> DataFrame:
    return installments_block(read_table(spark, base, "installments_payments"))


# ---------------------------------------------------------------- reference SQL (DuckDB, raw tables as views)

def _ieee(num: str, den: str) -> str:
    return f"CASE WHEN ({den}) = 0 AND ({num}) = 0 THEN NULL ELSE ({num}) / ({den}) END"


def _clip(expr: str) -> str:
    return f"CASE WHEN ({expr}) <= 0 THEN 0.0 ELSE ({expr}) END"


_PAYMENT_FLAGS = f"""
WITH g AS (
    SELECT *, coalesce(sum(AMT_PAYMENT) OVER (PARTITION BY SK_ID_PREV, NUM_INSTALMENT_NUMBER), 0)
              AS AMT_PAYMENT_GROUPED
    FROM installments_payments),
d AS (
    SELECT *, AMT_INSTALMENT - AMT_PAYMENT_GROUPED AS PAYMENT_DIFFERENCE,
           {_ieee("AMT_INSTALMENT", "AMT_PAYMENT_GROUPED")} AS PAYMENT_RATIO,
           AMT_PAYMENT - AMT_INSTALMENT AS PAID_OVER_AMOUNT,
           {_clip("DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT")} AS DPD,
           {_clip("DAYS_INSTALMENT - DAYS_ENTRY_PAYMENT")} AS DBD
    FROM g),
e AS (
    SELECT *, CASE WHEN PAID_OVER_AMOUNT > 0 THEN 1 ELSE 0 END AS PAID_OVER,
           CASE WHEN DBD > 0 THEN 1 ELSE 0 END AS LATE_PAYMENT
    FROM d),
f AS (
    SELECT *, CASE WHEN LATE_PAYMENT = 1 THEN {_ieee("AMT_PAYMENT", "AMT_INSTALMENT")} ELSE 0.0 END
              AS LATE_PAYMENT_RATIO
    FROM e)
SELECT *, CASE WHEN LATE_PAYMENT_RATIO > 0.05 THEN 1 ELSE 0 END AS SIGNIFICANT_LATE_PAYMENT,
       CASE WHEN DPD >= 7 THEN 1 ELSE 0 END AS DPD_7, CASE WHEN DPD >= 15 THEN 1 ELSE 0 END AS DPD_15
FROM f
"""

INSTALMENT_PAYMENT_FLAGS_SQL = f"""
SELECT SK_ID_PREV, SK_ID_CURR, NUM_INSTALMENT_NUMBER, DAYS_INSTALMENT, DAYS_ENTRY_PAYMENT, AMT_INSTALMENT,
       AMT_PAYMENT, AMT_PAYMENT_GROUPED, PAYMENT_DIFFERENCE, PAYMENT_RATIO, PAID_OVER_AMOUNT, PAID_OVER, DPD, DBD,
       LATE_PAYMENT, LATE_PAYMENT_RATIO, SIGNIFICANT_LATE_PAYMENT, DPD_7, DPD_15
FROM ({_PAYMENT_FLAGS})
"""


def _trend_sql(k: int, v: str) -> str:
    return (f"CASE WHEN count(*) FILTER (WHERE x < {k} AND {v} IS NULL) > 0 THEN NULL "
            f"WHEN count(*) FILTER (WHERE x < {k}) = 1 THEN 0.0 "
            f"ELSE regr_slope({v}, x) FILTER (WHERE x < {k}) END AS \"{k}_TREND_{v}\"")


INSTALMENT_TRENDS_SQL = f"""
WITH r AS (
    SELECT *, row_number() OVER (PARTITION BY SK_ID_CURR ORDER BY DAYS_INSTALMENT DESC NULLS LAST,
              SK_ID_PREV DESC NULLS LAST, NUM_INSTALMENT_NUMBER DESC NULLS LAST,
              DAYS_ENTRY_PAYMENT DESC NULLS LAST, AMT_PAYMENT DESC NULLS LAST) - 1.0 AS x
    FROM ({_PAYMENT_FLAGS}))
SELECT SK_ID_CURR, {", ".join(_trend_sql(k, v) for k in TREND_PERIODS for v in ("DPD", "PAID_OVER_AMOUNT"))}
FROM r GROUP BY SK_ID_CURR
"""

LAST_LOAN_INSTALMENT_STATS_SQL = f"""
WITH f AS ({_PAYMENT_FLAGS}),
last AS (SELECT SK_ID_CURR, first(SK_ID_PREV ORDER BY DAYS_INSTALMENT DESC, SK_ID_PREV DESC) AS SK_ID_PREV
         FROM f GROUP BY SK_ID_CURR)
SELECT SK_ID_CURR,
       coalesce(sum(DPD), 0) AS LAST_LOAN_DPD_sum, avg(DPD) AS LAST_LOAN_DPD_mean, max(DPD) AS LAST_LOAN_DPD_max,
       stddev_samp(DPD) AS LAST_LOAN_DPD_std,
       count(LATE_PAYMENT) AS LAST_LOAN_LATE_PAYMENT_count, avg(LATE_PAYMENT) AS LAST_LOAN_LATE_PAYMENT_mean,
       coalesce(sum(PAID_OVER_AMOUNT), 0) AS LAST_LOAN_PAID_OVER_AMOUNT_sum,
       avg(PAID_OVER_AMOUNT) AS LAST_LOAN_PAID_OVER_AMOUNT_mean, max(PAID_OVER_AMOUNT) AS LAST_LOAN_PAID_OVER_AMOUNT_max,
       min(PAID_OVER_AMOUNT) AS LAST_LOAN_PAID_OVER_AMOUNT_min, stddev_samp(PAID_OVER_AMOUNT) AS LAST_LOAN_PAID_OVER_AMOUNT_std,
       count(PAID_OVER) AS LAST_LOAN_PAID_OVER_count, avg(PAID_OVER) AS LAST_LOAN_PAID_OVER_mean
FROM f SEMI JOIN last USING (SK_ID_CURR, SK_ID_PREV)
GROUP BY SK_ID_CURR
"""

INSTALMENT_GROUP_STATISTICS_SQL = f"""
WITH f AS ({_PAYMENT_FLAGS}),
m AS (SELECT SK_ID_CURR, avg(DPD) AS mu FROM f GROUP BY SK_ID_CURR),
c AS (
    SELECT f.SK_ID_CURR, DPD, avg(power(DPD - mu, 2)) OVER w AS m2, avg(power(DPD - mu, 3)) OVER w AS m3,
           avg(power(DPD - mu, 4)) OVER w AS m4
    FROM f JOIN m USING (SK_ID_CURR) WINDOW w AS (PARTITION BY f.SK_ID_CURR))
SELECT SK_ID_CURR, coalesce(sum(DPD), 0) AS DPD_sum, avg(DPD) AS DPD_mean, max(DPD) AS DPD_max,
       min(DPD) AS DPD_min, stddev_samp(DPD) AS DPD_std, count(DPD) AS DPD_count, median(DPD) AS DPD_median,
       CASE WHEN count(*) FILTER (WHERE DPD IS NULL) > 0 OR any_value(m2) = 0 THEN NULL
            ELSE any_value(m3) / power(any_value(m2), 1.5) END AS DPD_skew,
       CASE WHEN count(*) FILTER (WHERE DPD IS NULL) > 0 OR any_value(m2) = 0 THEN NULL
            ELSE any_value(m4) / power(any_value(m2), 2) - 3 END AS DPD_kurt,
       CASE WHEN count(*) FILTER (WHERE DPD IS NULL) > 0 THEN NULL
            ELSE quantile_cont(DPD, 0.75) - quantile_cont(DPD, 0.25) END AS DPD_iqr
FROM c GROUP BY SK_ID_CURR
"""

_RECENT = f"""
WITH f AS ({_PAYMENT_FLAGS}),
latest AS (SELECT SK_ID_PREV, max(DAYS_INSTALMENT) AS latest FROM f GROUP BY SK_ID_PREV)
"""

RECENT_LOAN_INSTALMENTS_SQL = _RECENT + " UNION ALL ".join(f"""
SELECT SK_ID_CURR, CAST({m} AS INTEGER) AS months, count(*) AS rows,
       coalesce(sum(AMT_INSTALMENT), 0) AS AMT_INSTALMENT_SUM, coalesce(sum(AMT_PAYMENT), 0) AS AMT_PAYMENT_SUM,
       min(AMT_PAYMENT) AS AMT_PAYMENT_MIN, max(DPD) AS DPD_MAX, avg(DPD) AS DPD_MEAN, var_samp(DPD) AS DPD_VAR,
       avg(DBD) AS DBD_MEAN, avg(LATE_PAYMENT) AS LATE_PAYMENT_MEAN, avg(DPD_15) AS DPD_15_MEAN
FROM f JOIN latest USING (SK_ID_PREV) WHERE latest >= -30 * {m} GROUP BY SK_ID_CURR
""" for m in RECENT_PERIODS)

INSTALMENT_SUMMARY_SQL = f"""
SELECT SK_ID_CURR, count(DISTINCT SK_ID_PREV) AS INS_SK_ID_PREV_NUNIQUE, count(*) AS INS_SK_ID_PREV_SIZE,
       max(DAYS_ENTRY_PAYMENT) AS INS_DAYS_ENTRY_PAYMENT_MAX, coalesce(sum(AMT_INSTALMENT), 0) AS INS_AMT_INSTALMENT_SUM,
       min(AMT_PAYMENT) AS INS_AMT_PAYMENT_MIN, max(AMT_PAYMENT) AS INS_AMT_PAYMENT_MAX,
       avg(AMT_PAYMENT) AS INS_AMT_PAYMENT_MEAN, max(DPD) AS INS_DPD_MAX, avg(DBD) AS INS_DBD_MEAN,
       avg(PAID_OVER) AS INS_PAID_OVER_MEAN, CAST(coalesce(sum(LATE_PAYMENT), 0) AS BIGINT) AS INS_LATE_PAYMENT_SUM,
       avg(SIGNIFICANT_LATE_PAYMENT) AS INS_SIGNIFICANT_LATE_PAYMENT_MEAN
FROM ({_PAYMENT_FLAGS}) GROUP BY SK_ID_CURR
"""
