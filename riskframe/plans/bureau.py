"""Credits held at other lenders (bureau) and their monthly history."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.numeric import finite_or_null, ieee_divide, safe_divide
from riskframe.operators.aggregates import aggregate_segments_long, aggregate_segments_wide
from riskframe.operators.encoding import OneHotModel, fit_one_hot
from riskframe.plans import specs
from riskframe.sources.tables import read_table

ID = "SK_ID_CURR"
CREDIT = "SK_ID_BUREAU"

# Monthly status codes: 0-5 days-past-due bands, C closed, X unknown.
STATUS_CODES = ["0", "1", "2", "3", "4", "5", "C", "X"]
LATE_STATUS_CODES = ["1", "2", "3", "4", "5"]
# Credit types with their own block and the block names used for them.
CREDIT_TYPE_SEGMENTS = {
    "CONSUMER": "Consumer credit",
    "CREDIT": "Credit card",
    "MORTGAGE": "Mortgage",
    "CAR": "Car loan",
    "MICROLOAN": "Microloan",
}
# Periods, in months, of the recent-credit blocks (a month is 30 days).
BUREAU_PERIODS = [6, 12]
CREDIT_CATEGORIES = ["CREDIT_ACTIVE", "CREDIT_CURRENCY", "CREDIT_TYPE"]
# Measures averaged over credits with the same history length.
COHORT_MEASURES = ["AMT_CREDIT_MAX_OVERDUE", "AMT_CREDIT_SUM_OVERDUE", "AMT_CREDIT_SUM",
                   "AMT_CREDIT_SUM_DEBT", "DEBT_PERCENTAGE", "DEBT_CREDIT_DIFF", "STATUS_0", "STATUS_12345"]


def credit_ratios(bureau: DataFrame) -> DataFrame:
    """Per credit: duration, end-date gap, credit over debt (named
    DEBT_PERCENTAGE), credit minus debt and credit over annuity; divisions
    keep IEEE infinities until the final aggregates."""
    return bureau.withColumns({
        "CREDIT_DURATION": F.col("DAYS_CREDIT_ENDDATE") - F.col("DAYS_CREDIT"),
        "ENDDATE_DIF": F.col("DAYS_CREDIT_ENDDATE") - F.col("DAYS_ENDDATE_FACT"),
        "DEBT_PERCENTAGE": ieee_divide("AMT_CREDIT_SUM", "AMT_CREDIT_SUM_DEBT"),
        "DEBT_CREDIT_DIFF": F.col("AMT_CREDIT_SUM") - F.col("AMT_CREDIT_SUM_DEBT"),
        "CREDIT_TO_ANNUITY_RATIO": ieee_divide("AMT_CREDIT_SUM", "AMT_ANNUITY"),
    })


def balance_summary(bb: DataFrame) -> DataFrame:
    """Per credit id: share of months in each status (all rows in the
    denominator) and the month offsets' minimum, maximum, mean and count."""
    n = F.count(F.lit(1))
    shares = [(F.count_if(F.col("STATUS") == s) / n).alias(f"STATUS_{s}") for s in STATUS_CODES]
    return bb.groupBy(CREDIT).agg(
        *shares,
        F.min("MONTHS_BALANCE").alias("MONTHS_BALANCE_MIN"),
        F.max("MONTHS_BALANCE").alias("MONTHS_BALANCE_MAX"),
        F.avg("MONTHS_BALANCE").alias("MONTHS_BALANCE_MEAN"),
        n.alias("MONTHS_BALANCE_SIZE"),
    )


def with_status_shares(bureau: DataFrame, bb: DataFrame) -> DataFrame:
    """Attach each credit's monthly-status summary and the combined late
    share STATUS_12345 (null for a credit without history)."""
    joined = bureau.join(balance_summary(bb), CREDIT, "left")
    late = None
    for s in LATE_STATUS_CODES:
        late = F.col(f"STATUS_{s}") if late is None else late + F.col(f"STATUS_{s}")
    return joined.withColumn("STATUS_12345", late)


def cohort_means(credits: DataFrame) -> DataFrame:
    """Means of the cohort measures among credits with the same history
    length (credits without history belong to no cohort)."""
    return (credits.where(F.col("MONTHS_BALANCE_SIZE").isNotNull())
            .groupBy("MONTHS_BALANCE_SIZE")
            .agg(F.count(F.lit(1)).alias("credits"),
                 *[finite_or_null(F.avg(m)).alias(f"LL_{m}") for m in COHORT_MEASURES]))


@dataclass
class CreditState:
    """What a credit's features take from other credits: the category values
    that become columns and the means of credits with equal history length."""
    categories: OneHotModel
    cohorts: DataFrame


def fit_credit_state(bureau: DataFrame, bb: DataFrame) -> CreditState:
    return CreditState(fit_one_hot(bureau, CREDIT_CATEGORIES), cohort_means(with_status_shares(credit_ratios(bureau), bb)).drop("credits"))


def enriched_credits(bureau: DataFrame, bb: DataFrame, state: CreditState) -> DataFrame:
    """Credits with ratios, one-hot categories, status shares and cohort means."""
    credits = state.categories.transform(credit_ratios(bureau), drop_source=False)
    return with_status_shares(credits, bb).join(state.cohorts, "MONTHS_BALANCE_SIZE", "left")


def bureau_block(bureau: DataFrame, bb: DataFrame, state: CreditState | None = None) -> DataFrame:
    """The bureau features per applicant, all segments in one aggregate:
    overall, active, closed, per credit type and the last 6 and 12 months,
    plus the latest credit's maximum overdue and two debt-over-credit ratios.
    Categories and cohorts come from ``state``, or from these credits."""
    credits = enriched_credits(bureau, bb, state or fit_credit_state(bureau, bb))
    blocks = [("BUREAU_", None, specs.BUREAU_AGG),
              ("BUREAU_ACTIVE_", F.col("CREDIT_ACTIVE") == "Active", specs.BUREAU_ACTIVE_AGG),
              ("BUREAU_CLOSED_", F.col("CREDIT_ACTIVE") == "Closed", specs.BUREAU_CLOSED_AGG)]
    for name, ctype in CREDIT_TYPE_SEGMENTS.items():
        blocks.append((f"BUREAU_{name}_", F.col("CREDIT_TYPE") == ctype, specs.BUREAU_LOAN_TYPE_AGG))
    for months in BUREAU_PERIODS:
        blocks.append((f"BUREAU_LAST{months}M_", F.col("DAYS_CREDIT") >= -30 * months, specs.BUREAU_TIME_AGG))
    agg = aggregate_segments_wide(credits, ID, blocks, unique=[CREDIT])
    last = last_overdue(bureau)
    out = agg.join(last, ID, "left")
    return out.withColumns({
        "BUREAU_DEBT_OVER_CREDIT": safe_divide("BUREAU_AMT_CREDIT_SUM_DEBT_SUM", "BUREAU_AMT_CREDIT_SUM_SUM"),
        "BUREAU_ACTIVE_DEBT_OVER_CREDIT": safe_divide("BUREAU_ACTIVE_AMT_CREDIT_SUM_DEBT_SUM",
                                                      "BUREAU_ACTIVE_AMT_CREDIT_SUM_SUM"),
    })


def last_overdue(bureau: DataFrame) -> DataFrame:
    """Per applicant, the maximum overdue of its most recently opened credit
    that reports one (ties to the larger credit id).  The column keeps the
    name AMT_CREDIT_MAX_OVERDUE, as the feature table has always called it."""
    ok = F.col("AMT_CREDIT_MAX_OVERDUE").isNotNull() & F.col("DAYS_CREDIT").isNotNull()
    best = F.max(F.when(ok, F.struct("DAYS_CREDIT", CREDIT, "AMT_CREDIT_MAX_OVERDUE")))
    return bureau.groupBy(ID).agg(best["AMT_CREDIT_MAX_OVERDUE"].alias("AMT_CREDIT_MAX_OVERDUE"))


# ---------------------------------------------------------------- jobs

def _tables(spark, base):
    return read_table(spark, base, "bureau"), read_table(spark, base, "bureau_balance")


def bureau_credit_ratios(spark: SparkSession, base: str) -> DataFrame:
    return credit_ratios(read_table(spark, base, "bureau")).select(
        CREDIT, ID, "CREDIT_DURATION", "ENDDATE_DIF", "DEBT_PERCENTAGE", "DEBT_CREDIT_DIFF",
        "CREDIT_TO_ANNUITY_RATIO")


def bureau_balance_features(spark: SparkSession, base: str) -> DataFrame:
    return balance_summary(read_table(spark, base, "bureau_balance"))


def bureau_status_shares(spark: SparkSession, base: str) -> DataFrame:
    bureau, bb = _tables(spark, base)
    return with_status_shares(bureau, bb).select(
        CREDIT, ID, "STATUS_0", "STATUS_12345", "STATUS_C", "STATUS_X",
        "MONTHS_BALANCE_SIZE", "MONTHS_BALANCE_MEAN")


def bureau_cohort_means(spark: SparkSession, base: str) -> DataFrame:
    bureau, bb = _tables(spark, base)
    return cohort_means(with_status_shares(credit_ratios(bureau), bb))


def bureau_history_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per applicant: credits, amounts and debt overall, on active credits and
    in the last 12 months, left-joined to every application."""
    app = read_table(spark, base, "application_train").select(ID)
    bureau = read_table(spark, base, "bureau")
    segs = {"": None, "ACTIVE_": F.col("CREDIT_ACTIVE") == "Active",
            "LAST12M_": F.col("DAYS_CREDIT") >= -360}
    cols = []
    for prefix, pred in segs.items():
        rows = F.count(F.lit(1)) if pred is None else F.count_if(pred)
        nonempty = rows > 0

        def seg_sum(c, pred=pred, nonempty=nonempty):
            v = F.col(c) if pred is None else F.when(pred, F.col(c))
            return F.when(nonempty, F.coalesce(F.sum(v), F.lit(0.0)))
        cols.append(F.when(nonempty, rows).alias(f"BUREAU_{prefix}CREDITS"))
        cols.append(seg_sum("AMT_CREDIT_SUM").alias(f"BUREAU_{prefix}AMT_CREDIT_SUM_SUM"))
        if prefix == "":
            cols.append(seg_sum("AMT_CREDIT_SUM_DEBT").alias("BUREAU_AMT_CREDIT_SUM_DEBT_SUM"))
    agg = bureau.groupBy(ID).agg(*cols)
    out = app.join(agg, ID, "left").withColumn(
        "BUREAU_DEBT_OVER_CREDIT", safe_divide("BUREAU_AMT_CREDIT_SUM_DEBT_SUM", "BUREAU_AMT_CREDIT_SUM_SUM"))
    return out.select(ID, "BUREAU_CREDITS", "BUREAU_AMT_CREDIT_SUM_SUM", "BUREAU_AMT_CREDIT_SUM_DEBT_SUM",
                      "BUREAU_ACTIVE_CREDITS", "BUREAU_ACTIVE_AMT_CREDIT_SUM_SUM", "BUREAU_LAST12M_CREDITS",
                      "BUREAU_LAST12M_AMT_CREDIT_SUM_SUM", "BUREAU_DEBT_OVER_CREDIT")


def bureau_loan_type_aggregates(spark: SparkSession, base: str) -> DataFrame:
    credits = credit_ratios(read_table(spark, base, "bureau"))
    segments = {name: F.col("CREDIT_TYPE") == ctype for name, ctype in CREDIT_TYPE_SEGMENTS.items()}
    return aggregate_segments_long(credits, ID, segments, specs.BUREAU_LOAN_TYPE_AGG, name="segment")


def bureau_active_closed_aggregates(spark: SparkSession, base: str) -> DataFrame:
    credits = credit_ratios(read_table(spark, base, "bureau"))
    active = {"DAYS_CREDIT": ["max", "mean"], "AMT_CREDIT_SUM": ["max", "sum"],
              "AMT_CREDIT_SUM_DEBT": ["sum"], "DAYS_CREDIT_UPDATE": ["min"]}
    closed = {"DAYS_CREDIT": ["max", "var"], "AMT_CREDIT_SUM": ["max", "sum"], "ENDDATE_DIF": ["mean"]}
    return aggregate_segments_wide(credits, ID, [
        ("ACTIVE_", F.col("CREDIT_ACTIVE") == "Active", active),
        ("CLOSED_", F.col("CREDIT_ACTIVE") == "Closed", closed),
    ])


def bureau_last_overdue(spark: SparkSession, base: str) -> DataFrame:
    return last_overdue(read_table(spark, base, "bureau"))


def bureau_features(spark: SparkSession, base: str) -> DataFrame:
    bureau, bb = _tables(spark, base)
    return bureau_block(bureau, bb)


# ---------------------------------------------------------------- reference SQL (DuckDB, raw tables as views)

def _ieee(num: str, den: str) -> str:
    return f"CASE WHEN ({den}) = 0 AND ({num}) = 0 THEN NULL ELSE ({num}) / ({den}) END"


def _finite(expr: str) -> str:
    return f"CASE WHEN isinf({expr}) OR isnan({expr}) THEN NULL ELSE {expr} END"


_CREDIT_RATIOS = f"""
SELECT *, DAYS_CREDIT_ENDDATE - DAYS_CREDIT AS CREDIT_DURATION,
       DAYS_CREDIT_ENDDATE - DAYS_ENDDATE_FACT AS ENDDATE_DIF,
       {_ieee("AMT_CREDIT_SUM", "AMT_CREDIT_SUM_DEBT")} AS DEBT_PERCENTAGE,
       AMT_CREDIT_SUM - AMT_CREDIT_SUM_DEBT AS DEBT_CREDIT_DIFF,
       {_ieee("AMT_CREDIT_SUM", "AMT_ANNUITY")} AS CREDIT_TO_ANNUITY_RATIO
FROM bureau
"""

BUREAU_CREDIT_RATIOS_SQL = f"""
SELECT SK_ID_BUREAU, SK_ID_CURR, CREDIT_DURATION, ENDDATE_DIF, DEBT_PERCENTAGE, DEBT_CREDIT_DIFF,
       CREDIT_TO_ANNUITY_RATIO
FROM ({_CREDIT_RATIOS})
"""

BUREAU_BALANCE_FEATURES_SQL = f"""
SELECT SK_ID_BUREAU,
       {", ".join(f"count(*) FILTER (WHERE STATUS = '{s}') / count(*) AS STATUS_{s}" for s in STATUS_CODES)},
       min(MONTHS_BALANCE) AS MONTHS_BALANCE_MIN, max(MONTHS_BALANCE) AS MONTHS_BALANCE_MAX,
       avg(MONTHS_BALANCE) AS MONTHS_BALANCE_MEAN, count(*) AS MONTHS_BALANCE_SIZE
FROM bureau_balance GROUP BY SK_ID_BUREAU
"""

_STATUS_CREDITS = f"""
SELECT c.*, bb.* EXCLUDE (SK_ID_BUREAU),
       bb.STATUS_1 + bb.STATUS_2 + bb.STATUS_3 + bb.STATUS_4 + bb.STATUS_5 AS STATUS_12345
FROM ({_CREDIT_RATIOS}) c LEFT JOIN ({BUREAU_BALANCE_FEATURES_SQL}) bb USING (SK_ID_BUREAU)
"""

BUREAU_STATUS_SHARES_SQL = f"""
SELECT SK_ID_BUREAU, SK_ID_CURR, STATUS_0, STATUS_12345, STATUS_C, STATUS_X, MONTHS_BALANCE_SIZE,
       MONTHS_BALANCE_MEAN
FROM ({_STATUS_CREDITS})
"""

BUREAU_COHORT_MEANS_SQL = f"""
SELECT MONTHS_BALANCE_SIZE, count(*) AS credits,
       {", ".join(f"{_finite(f'avg({m})')} AS LL_{m}" for m in COHORT_MEASURES)}
FROM ({_STATUS_CREDITS})
WHERE MONTHS_BALANCE_SIZE IS NOT NULL
GROUP BY MONTHS_BALANCE_SIZE
"""

BUREAU_HISTORY_SUMMARY_SQL = """
WITH b AS (
    SELECT SK_ID_CURR, count(*) AS BUREAU_CREDITS,
           coalesce(sum(AMT_CREDIT_SUM), 0) AS BUREAU_AMT_CREDIT_SUM_SUM,
           coalesce(sum(AMT_CREDIT_SUM_DEBT), 0) AS BUREAU_AMT_CREDIT_SUM_DEBT_SUM,
           CASE WHEN count(*) FILTER (WHERE CREDIT_ACTIVE = 'Active') > 0
                THEN count(*) FILTER (WHERE CREDIT_ACTIVE = 'Active') END AS BUREAU_ACTIVE_CREDITS,
           CASE WHEN count(*) FILTER (WHERE CREDIT_ACTIVE = 'Active') > 0
                THEN coalesce(sum(AMT_CREDIT_SUM) FILTER (WHERE CREDIT_ACTIVE = 'Active'), 0) END
                AS BUREAU_ACTIVE_AMT_CREDIT_SUM_SUM,
           CASE WHEN count(*) FILTER (WHERE DAYS_CREDIT >= -360) > 0
                THEN count(*) FILTER (WHERE DAYS_CREDIT >= -360) END AS BUREAU_LAST12M_CREDITS,
           CASE WHEN count(*) FILTER (WHERE DAYS_CREDIT >= -360) > 0
                THEN coalesce(sum(AMT_CREDIT_SUM) FILTER (WHERE DAYS_CREDIT >= -360), 0) END
                AS BUREAU_LAST12M_AMT_CREDIT_SUM_SUM
    FROM bureau GROUP BY SK_ID_CURR)
SELECT a.SK_ID_CURR, b.* EXCLUDE (SK_ID_CURR),
       CASE WHEN BUREAU_AMT_CREDIT_SUM_SUM = 0 THEN NULL
            ELSE BUREAU_AMT_CREDIT_SUM_DEBT_SUM / BUREAU_AMT_CREDIT_SUM_SUM END AS BUREAU_DEBT_OVER_CREDIT
FROM application_train a LEFT JOIN b USING (SK_ID_CURR)
"""

BUREAU_LOAN_TYPE_AGGREGATES_SQL = f"""
WITH c AS (
    SELECT *, CASE CREDIT_TYPE {" ".join(f"WHEN '{t}' THEN '{n}'" for n, t in CREDIT_TYPE_SEGMENTS.items())}
              END AS segment
    FROM ({_CREDIT_RATIOS}))
SELECT SK_ID_CURR, segment,
       max(DAYS_CREDIT) AS DAYS_CREDIT_MAX, avg(DAYS_CREDIT) AS DAYS_CREDIT_MEAN,
       max(AMT_CREDIT_MAX_OVERDUE) AS AMT_CREDIT_MAX_OVERDUE_MAX, avg(AMT_CREDIT_MAX_OVERDUE) AS AMT_CREDIT_MAX_OVERDUE_MEAN,
       max(AMT_CREDIT_SUM) AS AMT_CREDIT_SUM_MAX, avg(AMT_CREDIT_SUM) AS AMT_CREDIT_SUM_MEAN,
       max(AMT_CREDIT_SUM_DEBT) AS AMT_CREDIT_SUM_DEBT_MAX, avg(AMT_CREDIT_SUM_DEBT) AS AMT_CREDIT_SUM_DEBT_MEAN,
       {_finite("avg(DEBT_PERCENTAGE)")} AS DEBT_PERCENTAGE_MEAN, avg(DEBT_CREDIT_DIFF) AS DEBT_CREDIT_DIFF_MEAN,
       max(DAYS_CREDIT_ENDDATE) AS DAYS_CREDIT_ENDDATE_MAX
FROM c WHERE segment IS NOT NULL GROUP BY SK_ID_CURR, segment
"""

BUREAU_ACTIVE_CLOSED_AGGREGATES_SQL = f"""
WITH c AS (SELECT *, CREDIT_ACTIVE = 'Active' AS a, CREDIT_ACTIVE = 'Closed' AS z FROM ({_CREDIT_RATIOS}))
SELECT SK_ID_CURR,
       max(DAYS_CREDIT) FILTER (WHERE a) AS ACTIVE_DAYS_CREDIT_MAX,
       avg(DAYS_CREDIT) FILTER (WHERE a) AS ACTIVE_DAYS_CREDIT_MEAN,
       max(AMT_CREDIT_SUM) FILTER (WHERE a) AS ACTIVE_AMT_CREDIT_SUM_MAX,
       CASE WHEN count(*) FILTER (WHERE a) > 0 THEN coalesce(sum(AMT_CREDIT_SUM) FILTER (WHERE a), 0) END
           AS ACTIVE_AMT_CREDIT_SUM_SUM,
       CASE WHEN count(*) FILTER (WHERE a) > 0 THEN coalesce(sum(AMT_CREDIT_SUM_DEBT) FILTER (WHERE a), 0) END
           AS ACTIVE_AMT_CREDIT_SUM_DEBT_SUM,
       min(DAYS_CREDIT_UPDATE) FILTER (WHERE a) AS ACTIVE_DAYS_CREDIT_UPDATE_MIN,
       max(DAYS_CREDIT) FILTER (WHERE z) AS CLOSED_DAYS_CREDIT_MAX,
       var_samp(DAYS_CREDIT) FILTER (WHERE z) AS CLOSED_DAYS_CREDIT_VAR,
       max(AMT_CREDIT_SUM) FILTER (WHERE z) AS CLOSED_AMT_CREDIT_SUM_MAX,
       CASE WHEN count(*) FILTER (WHERE z) > 0 THEN coalesce(sum(AMT_CREDIT_SUM) FILTER (WHERE z), 0) END
           AS CLOSED_AMT_CREDIT_SUM_SUM,
       avg(ENDDATE_DIF) FILTER (WHERE z) AS CLOSED_ENDDATE_DIF_MEAN
FROM c GROUP BY SK_ID_CURR
"""

BUREAU_LAST_OVERDUE_SQL = """
SELECT SK_ID_CURR,
       first(AMT_CREDIT_MAX_OVERDUE ORDER BY DAYS_CREDIT DESC, SK_ID_BUREAU DESC)
           FILTER (WHERE AMT_CREDIT_MAX_OVERDUE IS NOT NULL AND DAYS_CREDIT IS NOT NULL) AS AMT_CREDIT_MAX_OVERDUE
FROM bureau GROUP BY SK_ID_CURR
"""
