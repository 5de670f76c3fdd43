"""Earlier applications: cleaning, per-application ratios, repayment of
active loans, category shares and the previous-application feature block."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.numeric import ieee_divide, null_if, safe_divide
from riskframe.functions.text import sanitize_names
from riskframe.operators.aggregates import aggregate_segments_long, aggregate_segments_wide
from riskframe.operators.encoding import OneHotModel, category_values, fit_one_hot
from riskframe.plans import specs
from riskframe.sources.tables import read_table

ID = "SK_ID_CURR"
LOAN = "SK_ID_PREV"
# Placeholder for "no date" in the day columns (an open-ended loan has it in DAYS_LAST_DUE).
DAYS_SENTINEL = 365243
DAY_COLUMNS = ["DAYS_FIRST_DRAWING", "DAYS_FIRST_DUE", "DAYS_LAST_DUE_1ST_VERSION",
               "DAYS_LAST_DUE", "DAYS_TERMINATION"]
# Category columns that are one-hot encoded and averaged per applicant.
CATEGORY_COLUMNS = ["NAME_CONTRACT_STATUS", "NAME_CONTRACT_TYPE", "CHANNEL_TYPE", "NAME_TYPE_SUITE",
                    "NAME_YIELD_GROUP", "PRODUCT_COMBINATION", "NAME_PRODUCT_TYPE", "NAME_CLIENT_TYPE"]
CONTRACT_TYPES = ["Consumer loans", "Cash loans", "Revolving loans"]
# Loan-type blocks: block name -> contract type.
LOAN_TYPE_SEGMENTS = {"Consumer": "Consumer loans", "Cash": "Cash loans"}
# Periods, in months, of the recent-application blocks (a month is 30 days).
PREVIOUS_PERIODS = [12, 24]


def approved() -> F.Column:
    return F.col("NAME_CONTRACT_STATUS") == "Approved"


def refused() -> F.Column:
    return F.col("NAME_CONTRACT_STATUS") == "Refused"


def clean_previous(prev: DataFrame) -> DataFrame:
    """Null the placeholder in the five day columns, add the last-due gap and
    flag open-ended loans (tested on the raw value)."""
    out = prev.withColumn("open_ended", F.coalesce(F.col("DAYS_LAST_DUE") == DAYS_SENTINEL, F.lit(False)))
    out = out.withColumns({c: null_if(c, DAYS_SENTINEL) for c in DAY_COLUMNS})
    out = out.withColumn("DAYS_LAST_DUE_DIFF", F.col("DAYS_LAST_DUE_1ST_VERSION") - F.col("DAYS_LAST_DUE"))
    first = [LOAN, ID, *DAY_COLUMNS, "DAYS_LAST_DUE_DIFF", "open_ended"]
    return out.select(*first, *[c for c in prev.columns if c not in first])


def application_ratios(prev: DataFrame) -> DataFrame:
    """Asked minus granted, asked over granted, credit over annuity, down
    payment over credit and the simple interest rate, with IEEE division."""
    total = F.col("AMT_ANNUITY") * F.col("CNT_PAYMENT")
    return prev.withColumns({
        "APPLICATION_CREDIT_DIFF": F.col("AMT_APPLICATION") - F.col("AMT_CREDIT"),
        "APPLICATION_CREDIT_RATIO": ieee_divide("AMT_APPLICATION", "AMT_CREDIT"),
        "CREDIT_TO_ANNUITY_RATIO": ieee_divide("AMT_CREDIT", "AMT_ANNUITY"),
        "DOWN_PAYMENT_TO_CREDIT": ieee_divide("AMT_DOWN_PAYMENT", "AMT_CREDIT"),
        "SIMPLE_INTERESTS": ieee_divide(ieee_divide(total, "AMT_CREDIT") - 1, "CNT_PAYMENT"),
    })


def payments_per_loan(pay: DataFrame) -> DataFrame:
    """Per loan: total due, total paid (missing skipped, 0 when all missing)
    and whether any instalment was paid after its due day."""
    late = (F.col("DAYS_ENTRY_PAYMENT") - F.col("DAYS_INSTALMENT")) > 0
    return pay.groupBy(LOAN).agg(
        F.coalesce(F.sum("AMT_INSTALMENT"), F.lit(0.0)).alias("AMT_INSTALMENT"),
        F.coalesce(F.sum("AMT_PAYMENT"), F.lit(0.0)).alias("AMT_PAYMENT"),
        F.max(F.coalesce(late, F.lit(False))).alias("_late_loan"))


def with_repayment(prev: DataFrame, pay: DataFrame, divide=ieee_divide) -> DataFrame:
    """Attach per-loan payment totals and the repayment measures of active
    loans: amount still due, remaining debt and repayment ratio."""
    out = prev.join(payments_per_loan(pay), LOAN, "left")
    return out.withColumns({
        "INSTALMENT_PAYMENT_DIFF": F.col("AMT_INSTALMENT") - F.col("AMT_PAYMENT"),
        "REMAINING_DEBT": F.col("AMT_CREDIT") - F.col("AMT_PAYMENT"),
        "REPAYMENT_RATIO": divide("AMT_PAYMENT", "AMT_CREDIT"),
    })


def previous_block(prev: DataFrame, pay: DataFrame, include_late: bool = False, categories: OneHotModel | None = None) -> DataFrame:
    """The previous-application features per applicant in one conditional
    aggregate: overall (with category shares), active, approved, refused,
    per loan type and the last 12 and 24 months.  Active and approved loans
    are read with raw day values, as the model was trained on them; the
    others with cleaned ones.  The late-loan block is optional.  Category
    shares cover the values in ``categories``, or those of ``prev``."""
    raw_days = {c: f"_raw_{c}" for c in DAY_COLUMNS}
    df = application_ratios(prev).withColumns({v: F.col(k) for k, v in raw_days.items()})
    df = df.withColumn("_raw_DAYS_LAST_DUE_DIFF", F.col("DAYS_LAST_DUE_1ST_VERSION") - F.col("DAYS_LAST_DUE"))
    active = approved() & (F.col("DAYS_LAST_DUE") == DAYS_SENTINEL)
    df = df.withColumn("_active", F.coalesce(active, F.lit(False)))
    model = categories or fit_one_hot(prev, CATEGORY_COLUMNS)
    df = model.transform(df, drop_source=False)
    df = with_repayment(df, pay)
    df = df.withColumns({c: null_if(c, DAYS_SENTINEL) for c in DAY_COLUMNS})
    df = df.withColumn("DAYS_LAST_DUE_DIFF", F.col("DAYS_LAST_DUE_1ST_VERSION") - F.col("DAYS_LAST_DUE"))
    raw = {**raw_days, "DAYS_LAST_DUE_DIFF": "_raw_DAYS_LAST_DUE_DIFF"}
    overall = {**specs.PREVIOUS_AGG, **{d: ["mean"] for d in model.dummy_names}}
    blocks = [
        ("PREV_", None, overall),
        ("PREV_ACTIVE_", F.col("_active"), specs.PREVIOUS_ACTIVE_AGG, {"source": raw}),
        ("APPROVED_", approved(), specs.PREVIOUS_APPROVED_AGG, {"source": raw}),
        ("REFUSED_", refused(), specs.PREVIOUS_REFUSED_AGG),
    ]
    for name, ctype in LOAN_TYPE_SEGMENTS.items():
        blocks.append((f"PREV_{name}_", F.col("NAME_CONTRACT_TYPE") == ctype, specs.PREVIOUS_LOAN_TYPE_AGG))
    if include_late:
        blocks.append(("PREV_LATE_", F.col("_late_loan"), specs.PREVIOUS_LATE_PAYMENTS_AGG))
    for months in PREVIOUS_PERIODS:
        blocks.append((f"PREV_LAST{months}M_", F.col("DAYS_DECISION") >= -30 * months, specs.PREVIOUS_TIME_AGG))
    agg = aggregate_segments_wide(df, ID, blocks, unique=[LOAN])
    return agg.withColumn("TOTAL_REPAYMENT_RATIO",
                          safe_divide("PREV_ACTIVE_AMT_PAYMENT_SUM", "PREV_ACTIVE_AMT_CREDIT_SUM"))


def category_shares_long(prev: DataFrame, columns=CATEGORY_COLUMNS) -> DataFrame:
    """Per applicant, column and value, the share of the applicant's rows
    holding that value (rows with a missing value stay in the denominator),
    for every value the column takes anywhere.

    Shares are counted in long form.  The values are gathered in one row, from
    which every applicant gets one row per value, as the result asks for."""
    values = category_values(prev, columns).agg(F.collect_set(F.struct("column_name", "value")).alias("_values"))
    rows = prev.groupBy(ID).agg(F.count(F.lit(1)).alias("_rows"))
    grid = rows.crossJoin(F.broadcast(values)).select(F.col(ID), "_rows", F.inline("_values"))
    held = (prev.select(F.col(ID).alias("_id"), *[F.col(c).cast("string") for c in columns]).unpivot("_id", list(columns), "_column", "_value")
            .where(F.col("_value").isNotNull()).groupBy("_id", "_column", "_value").agg(F.count(F.lit(1)).alias("_held")))
    same = F.col(ID).eqNullSafe(F.col("_id")) & (F.col("column_name") == F.col("_column")) & (F.col("value") == F.col("_value"))
    return grid.join(held, same, "left").select(ID, "column_name", "value", (F.coalesce("_held", F.lit(0)) / F.col("_rows")).alias("share"))


# ---------------------------------------------------------------- jobs

def previous_application_ratios(spark: SparkSession, base: str) -> DataFrame:
    return application_ratios(read_table(spark, base, "previous_application")).select(
        LOAN, ID, "APPLICATION_CREDIT_DIFF", "APPLICATION_CREDIT_RATIO", "CREDIT_TO_ANNUITY_RATIO",
        "DOWN_PAYMENT_TO_CREDIT", "SIMPLE_INTERESTS")


def active_loan_repayment(spark: SparkSession, base: str) -> DataFrame:
    prev = read_table(spark, base, "previous_application")
    pay = read_table(spark, base, "installments_payments")
    active = prev.where(approved() & (F.col("DAYS_LAST_DUE") == DAYS_SENTINEL))
    loans = active.join(pay.groupBy(LOAN).agg(
        F.coalesce(F.sum("AMT_INSTALMENT"), F.lit(0.0)).alias("AMT_INSTALMENT"),
        F.coalesce(F.sum("AMT_PAYMENT"), F.lit(0.0)).alias("AMT_PAYMENT")), LOAN, "left")
    loans = loans.withColumns({
        "INSTALMENT_PAYMENT_DIFF": F.col("AMT_INSTALMENT") - F.col("AMT_PAYMENT"),
        "REMAINING_DEBT": F.col("AMT_CREDIT") - F.col("AMT_PAYMENT"),
        "REPAYMENT_RATIO": safe_divide("AMT_PAYMENT", "AMT_CREDIT"),
    })
    agg = loans.groupBy(ID).agg(
        F.count(LOAN).alias("PREV_ACTIVE_SK_ID_PREV_NUNIQUE"),
        F.coalesce(F.sum("AMT_CREDIT"), F.lit(0.0)).alias("PREV_ACTIVE_AMT_CREDIT_SUM"),
        F.coalesce(F.sum("AMT_PAYMENT"), F.lit(0.0)).alias("PREV_ACTIVE_AMT_PAYMENT_SUM"),
        F.coalesce(F.sum("REMAINING_DEBT"), F.lit(0.0)).alias("PREV_ACTIVE_REMAINING_DEBT_SUM"),
        F.avg("REPAYMENT_RATIO").alias("PREV_ACTIVE_REPAYMENT_RATIO_MEAN"),
        F.avg("INSTALMENT_PAYMENT_DIFF").alias("PREV_ACTIVE_INSTALMENT_PAYMENT_DIFF_MEAN"))
    return agg.withColumn("TOTAL_REPAYMENT_RATIO",
                          safe_divide("PREV_ACTIVE_AMT_PAYMENT_SUM", "PREV_ACTIVE_AMT_CREDIT_SUM"))


def previous_category_shares(spark: SparkSession, base: str) -> DataFrame:
    return category_shares_long(read_table(spark, base, "previous_application"))


def late_previous_loans(spark: SparkSession, base: str) -> DataFrame:
    """Statistics of earlier loans with at least one instalment paid after
    its due day."""
    prev = application_ratios(clean_previous(read_table(spark, base, "previous_application")))
    pay = read_table(spark, base, "installments_payments")
    late_ids = pay.where((F.col("DAYS_ENTRY_PAYMENT") - F.col("DAYS_INSTALMENT")) > 0).select(LOAN)
    late = prev.join(late_ids, LOAN, "left_semi")
    aggs = [F.max("DAYS_DECISION").alias("PREV_LATE_DAYS_DECISION_MAX"),
            F.avg("DAYS_DECISION").alias("PREV_LATE_DAYS_DECISION_MEAN"),
            F.min("DAYS_DECISION").alias("PREV_LATE_DAYS_DECISION_MIN"),
            F.max("DAYS_LAST_DUE_1ST_VERSION").alias("PREV_LATE_DAYS_LAST_DUE_1ST_VERSION_MAX"),
            F.avg("DAYS_LAST_DUE_1ST_VERSION").alias("PREV_LATE_DAYS_LAST_DUE_1ST_VERSION_MEAN"),
            F.min("DAYS_LAST_DUE_1ST_VERSION").alias("PREV_LATE_DAYS_LAST_DUE_1ST_VERSION_MIN"),
            F.min("APPLICATION_CREDIT_DIFF").alias("PREV_LATE_APPLICATION_CREDIT_DIFF_MIN")]
    for t in CONTRACT_TYPES:
        aggs.append(F.avg(F.when(F.col("NAME_CONTRACT_TYPE") == t, 1.0).otherwise(0.0))
                    .alias(f"PREV_LATE_NAME_CONTRACT_TYPE_{t.replace(' ', '_')}_MEAN"))
    return late.groupBy(ID).agg(*aggs)


def approved_refused_summary(spark: SparkSession, base: str) -> DataFrame:
    prev = read_table(spark, base, "previous_application")
    approved_spec = {"SK_ID_PREV": ["nunique"], "AMT_CREDIT": ["max", "mean", "min"], "AMT_ANNUITY": ["mean"]}
    refused_spec = {"SK_ID_PREV": ["nunique"], "AMT_APPLICATION": ["max", "mean"], "DAYS_DECISION": ["min"]}
    return aggregate_segments_wide(prev, ID, [("APPROVED_", approved(), approved_spec),
                                              ("REFUSED_", refused(), refused_spec)], unique=[LOAN])


def recent_previous_applications(spark: SparkSession, base: str) -> DataFrame:
    prev = read_table(spark, base, "previous_application")
    periods = {m: F.col("DAYS_DECISION") >= -30 * m for m in PREVIOUS_PERIODS}
    shares = [F.avg(F.when(F.col("NAME_CONTRACT_TYPE") == t, 1.0).otherwise(0.0)).alias(n)
              for t, n in zip(CONTRACT_TYPES, ["CONSUMER_SHARE", "CASH_SHARE", "REVOLVING_SHARE"])]
    spec = {"AMT_CREDIT": ["sum"], "AMT_ANNUITY": ["max", "mean"], "DAYS_DECISION": ["mean", "min"]}
    out = aggregate_segments_long(prev, ID, periods, spec, name="months",
                                  extra=[F.count(F.lit(1)).alias("applications"), *shares])
    return out.select(ID, F.col("months").cast("int"), "applications", "AMT_CREDIT_SUM", "AMT_ANNUITY_MAX",
                      "AMT_ANNUITY_MEAN", "DAYS_DECISION_MEAN", "DAYS_DECISION_MIN",
                      "CONSUMER_SHARE", "CASH_SHARE", "REVOLVING_SHARE")


def previous_loan_type_aggregates(spark: SparkSession, base: str) -> DataFrame:
    prev = application_ratios(read_table(spark, base, "previous_application"))
    segments = {name: F.col("NAME_CONTRACT_TYPE") == t for name, t in LOAN_TYPE_SEGMENTS.items()}
    spec = {"AMT_CREDIT": ["sum"], "AMT_ANNUITY": ["max", "mean"], "SIMPLE_INTERESTS": ["mean", "var"],
            "APPLICATION_CREDIT_RATIO": ["min", "max"], "DAYS_DECISION": ["max"], "CNT_PAYMENT": ["mean"]}
    return aggregate_segments_long(prev, ID, segments, spec, name="segment")


def feature_name_sanitizing(spark: SparkSession, base: str) -> DataFrame:
    """Dummy names ``column_value`` of the eight category columns, cleaned
    and made unique.  Names are schema-level state (one per category value),
    so they are collected, fixed in code-point order and returned."""
    prev = read_table(spark, base, "previous_application")
    model = fit_one_hot(prev, CATEGORY_COLUMNS)
    raw = sorted(model.dummy_names)
    clean = sanitize_names(raw)
    return spark.createDataFrame(list(zip(raw, clean)), "raw_name string, clean_name string")


def previous_application_features(spark: SparkSession, base: str) -> DataFrame:
    return previous_block(read_table(spark, base, "previous_application"),
                          read_table(spark, base, "installments_payments"), include_late=True)


# ---------------------------------------------------------------- reference SQL (DuckDB, raw tables as views)

def _ieee(num: str, den: str) -> str:
    return f"CASE WHEN ({den}) = 0 AND ({num}) = 0 THEN NULL ELSE ({num}) / ({den}) END"


def _finite(expr: str) -> str:
    return f"CASE WHEN isinf({expr}) OR isnan({expr}) THEN NULL ELSE {expr} END"


def _share(cond: str) -> str:
    return f"avg(CASE WHEN {cond} THEN 1.0 ELSE 0.0 END)"


CLEANED_PREVIOUS_SQL = f"""
SELECT SK_ID_PREV, SK_ID_CURR,
       {", ".join(f"CASE WHEN {c} = 365243 THEN NULL ELSE {c} END AS {c}" for c in DAY_COLUMNS)},
       CASE WHEN DAYS_LAST_DUE_1ST_VERSION = 365243 OR DAYS_LAST_DUE = 365243 THEN NULL
            ELSE DAYS_LAST_DUE_1ST_VERSION - DAYS_LAST_DUE END AS DAYS_LAST_DUE_DIFF,
       coalesce(DAYS_LAST_DUE = 365243, false) AS open_ended
FROM previous_application
"""

_PREVIOUS_RATIOS = f"""
SELECT *, AMT_APPLICATION - AMT_CREDIT AS APPLICATION_CREDIT_DIFF,
       {_ieee("AMT_APPLICATION", "AMT_CREDIT")} AS APPLICATION_CREDIT_RATIO,
       {_ieee("AMT_CREDIT", "AMT_ANNUITY")} AS CREDIT_TO_ANNUITY_RATIO,
       {_ieee("AMT_DOWN_PAYMENT", "AMT_CREDIT")} AS DOWN_PAYMENT_TO_CREDIT,
       {_ieee(f"({_ieee('AMT_ANNUITY * CNT_PAYMENT', 'AMT_CREDIT')}) - 1", "CNT_PAYMENT")} AS SIMPLE_INTERESTS
FROM previous_application
"""

PREVIOUS_APPLICATION_RATIOS_SQL = f"""
SELECT SK_ID_PREV, SK_ID_CURR, APPLICATION_CREDIT_DIFF, APPLICATION_CREDIT_RATIO, CREDIT_TO_ANNUITY_RATIO,
       DOWN_PAYMENT_TO_CREDIT, SIMPLE_INTERESTS
FROM ({_PREVIOUS_RATIOS})
"""

ACTIVE_LOAN_REPAYMENT_SQL = """
WITH pay AS (
    SELECT SK_ID_PREV, coalesce(sum(AMT_INSTALMENT), 0) AS AMT_INSTALMENT, coalesce(sum(AMT_PAYMENT), 0) AS AMT_PAYMENT
    FROM installments_payments GROUP BY SK_ID_PREV),
loans AS (
    SELECT p.SK_ID_CURR, p.SK_ID_PREV, p.AMT_CREDIT, pay.AMT_INSTALMENT, pay.AMT_PAYMENT,
           pay.AMT_INSTALMENT - pay.AMT_PAYMENT AS INSTALMENT_PAYMENT_DIFF,
           p.AMT_CREDIT - pay.AMT_PAYMENT AS REMAINING_DEBT,
           CASE WHEN p.AMT_CREDIT = 0 THEN NULL ELSE pay.AMT_PAYMENT / p.AMT_CREDIT END AS REPAYMENT_RATIO
    FROM previous_application p LEFT JOIN pay USING (SK_ID_PREV)
    WHERE p.NAME_CONTRACT_STATUS = 'Approved' AND p.DAYS_LAST_DUE = 365243),
agg AS (
    SELECT SK_ID_CURR, count(SK_ID_PREV) AS PREV_ACTIVE_SK_ID_PREV_NUNIQUE,
           coalesce(sum(AMT_CREDIT), 0) AS PREV_ACTIVE_AMT_CREDIT_SUM,
           coalesce(sum(AMT_PAYMENT), 0) AS PREV_ACTIVE_AMT_PAYMENT_SUM,
           coalesce(sum(REMAINING_DEBT), 0) AS PREV_ACTIVE_REMAINING_DEBT_SUM,
           avg(REPAYMENT_RATIO) AS PREV_ACTIVE_REPAYMENT_RATIO_MEAN,
           avg(INSTALMENT_PAYMENT_DIFF) AS PREV_ACTIVE_INSTALMENT_PAYMENT_DIFF_MEAN
    FROM loans GROUP BY SK_ID_CURR)
SELECT *, CASE WHEN PREV_ACTIVE_AMT_CREDIT_SUM = 0 THEN NULL
               ELSE PREV_ACTIVE_AMT_PAYMENT_SUM / PREV_ACTIVE_AMT_CREDIT_SUM END AS TOTAL_REPAYMENT_RATIO
FROM agg
"""

PREVIOUS_CATEGORY_SHARES_SQL = f"""
WITH long AS (
    FROM (SELECT SK_ID_CURR, {", ".join(CATEGORY_COLUMNS)} FROM previous_application)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN ({", ".join(CATEGORY_COLUMNS)}))),
vocab AS (SELECT DISTINCT column_name, value FROM long WHERE value IS NOT NULL),
apps AS (SELECT SK_ID_CURR, count(*) AS n FROM previous_application GROUP BY SK_ID_CURR),
hits AS (SELECT SK_ID_CURR, column_name, value, count(*) AS k FROM long WHERE value IS NOT NULL GROUP BY ALL)
SELECT apps.SK_ID_CURR, vocab.column_name, vocab.value, coalesce(hits.k, 0) / apps.n AS share
FROM apps CROSS JOIN vocab
LEFT JOIN hits ON hits.SK_ID_CURR IS NOT DISTINCT FROM apps.SK_ID_CURR AND hits.column_name = vocab.column_name
              AND hits.value = vocab.value
"""

LATE_PREVIOUS_LOANS_SQL = f"""
WITH late AS (
    SELECT DISTINCT SK_ID_PREV FROM installments_payments WHERE DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT > 0)
SELECT SK_ID_CURR,
       max(DAYS_DECISION) AS PREV_LATE_DAYS_DECISION_MAX, avg(DAYS_DECISION) AS PREV_LATE_DAYS_DECISION_MEAN,
       min(DAYS_DECISION) AS PREV_LATE_DAYS_DECISION_MIN,
       max(nullif(DAYS_LAST_DUE_1ST_VERSION, 365243)) AS PREV_LATE_DAYS_LAST_DUE_1ST_VERSION_MAX,
       avg(nullif(DAYS_LAST_DUE_1ST_VERSION, 365243)) AS PREV_LATE_DAYS_LAST_DUE_1ST_VERSION_MEAN,
       min(nullif(DAYS_LAST_DUE_1ST_VERSION, 365243)) AS PREV_LATE_DAYS_LAST_DUE_1ST_VERSION_MIN,
       min(APPLICATION_CREDIT_DIFF) AS PREV_LATE_APPLICATION_CREDIT_DIFF_MIN,
       {_share("NAME_CONTRACT_TYPE = 'Consumer loans'")} AS PREV_LATE_NAME_CONTRACT_TYPE_Consumer_loans_MEAN,
       {_share("NAME_CONTRACT_TYPE = 'Cash loans'")} AS PREV_LATE_NAME_CONTRACT_TYPE_Cash_loans_MEAN,
       {_share("NAME_CONTRACT_TYPE = 'Revolving loans'")} AS PREV_LATE_NAME_CONTRACT_TYPE_Revolving_loans_MEAN
FROM ({_PREVIOUS_RATIOS}) p SEMI JOIN late USING (SK_ID_PREV)
GROUP BY SK_ID_CURR
"""

APPROVED_REFUSED_SUMMARY_SQL = """
WITH p AS (SELECT *, NAME_CONTRACT_STATUS = 'Approved' AS a, NAME_CONTRACT_STATUS = 'Refused' AS r
           FROM previous_application)
SELECT SK_ID_CURR,
       CASE WHEN count(*) FILTER (WHERE a) > 0 THEN count(DISTINCT SK_ID_PREV) FILTER (WHERE a) END
           AS APPROVED_SK_ID_PREV_NUNIQUE,
       max(AMT_CREDIT) FILTER (WHERE a) AS APPROVED_AMT_CREDIT_MAX,
       avg(AMT_CREDIT) FILTER (WHERE a) AS APPROVED_AMT_CREDIT_MEAN,
       min(AMT_CREDIT) FILTER (WHERE a) AS APPROVED_AMT_CREDIT_MIN,
       avg(AMT_ANNUITY) FILTER (WHERE a) AS APPROVED_AMT_ANNUITY_MEAN,
       CASE WHEN count(*) FILTER (WHERE r) > 0 THEN count(DISTINCT SK_ID_PREV) FILTER (WHERE r) END
           AS REFUSED_SK_ID_PREV_NUNIQUE,
       max(AMT_APPLICATION) FILTER (WHERE r) AS REFUSED_AMT_APPLICATION_MAX,
       avg(AMT_APPLICATION) FILTER (WHERE r) AS REFUSED_AMT_APPLICATION_MEAN,
       min(DAYS_DECISION) FILTER (WHERE r) AS REFUSED_DAYS_DECISION_MIN
FROM p GROUP BY SK_ID_CURR
"""

RECENT_PREVIOUS_APPLICATIONS_SQL = " UNION ALL ".join(f"""
SELECT SK_ID_CURR, CAST({m} AS INTEGER) AS months, count(*) AS applications,
       coalesce(sum(AMT_CREDIT), 0) AS AMT_CREDIT_SUM, max(AMT_ANNUITY) AS AMT_ANNUITY_MAX,
       avg(AMT_ANNUITY) AS AMT_ANNUITY_MEAN, avg(DAYS_DECISION) AS DAYS_DECISION_MEAN,
       min(DAYS_DECISION) AS DAYS_DECISION_MIN,
       {_share("NAME_CONTRACT_TYPE = 'Consumer loans'")} AS CONSUMER_SHARE,
       {_share("NAME_CONTRACT_TYPE = 'Cash loans'")} AS CASH_SHARE,
       {_share("NAME_CONTRACT_TYPE = 'Revolving loans'")} AS REVOLVING_SHARE
FROM previous_application WHERE DAYS_DECISION >= -30 * {m} GROUP BY SK_ID_CURR
""" for m in PREVIOUS_PERIODS)

PREVIOUS_LOAN_TYPE_AGGREGATES_SQL = f"""
WITH p AS (SELECT *, CASE NAME_CONTRACT_TYPE WHEN 'Consumer loans' THEN 'Consumer'
                          WHEN 'Cash loans' THEN 'Cash' END AS segment
           FROM ({_PREVIOUS_RATIOS}))
SELECT SK_ID_CURR, segment, coalesce(sum(AMT_CREDIT), 0) AS AMT_CREDIT_SUM,
       max(AMT_ANNUITY) AS AMT_ANNUITY_MAX, avg(AMT_ANNUITY) AS AMT_ANNUITY_MEAN,
       {_finite("avg(SIMPLE_INTERESTS)")} AS SIMPLE_INTERESTS_MEAN,
       {_finite("var_samp(SIMPLE_INTERESTS)")} AS SIMPLE_INTERESTS_VAR,
       {_finite("min(APPLICATION_CREDIT_RATIO)")} AS APPLICATION_CREDIT_RATIO_MIN,
       {_finite("max(APPLICATION_CREDIT_RATIO)")} AS APPLICATION_CREDIT_RATIO_MAX,
       max(DAYS_DECISION) AS DAYS_DECISION_MAX, avg(CNT_PAYMENT) AS CNT_PAYMENT_MEAN
FROM p WHERE segment IS NOT NULL GROUP BY SK_ID_CURR, segment
"""
