"""What was known when earlier loans were decided, and when loans fall into arrears."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.functions.numeric import clip_at_zero
from riskframe.sources.tables import read_table

ID, LOAN = "SK_ID_CURR", "SK_ID_PREV"
_COUNTS = ("earlier_applications", "earlier_refused", "external_credits", "payments", "late_payments")


def record_at_decision(previous: DataFrame, credits: DataFrame, payments: DataFrame) -> DataFrame:
    """Each approved loan with the applicant's record before its decision day,
    and the most days that a payment of the loan came late.

    All events are counted per applicant and day first, so running counts go
    over days, however many rows an applicant has, and no loan is paired with
    single events."""
    paid = payments.where("DAYS_ENTRY_PAYMENT is not null").withColumn("late", clip_at_zero(F.col("DAYS_ENTRY_PAYMENT") - F.col("DAYS_INSTALMENT")))

    def daily(rows: DataFrame, day: str, late: str = "cast(null as double)", **counts: str) -> DataFrame:
        return rows.groupBy(ID, F.col(day).cast("double").alias("day")).agg(
            *[F.count_if(F.expr(counts.get(c, "false"))).alias(c) for c in _COUNTS], F.max(F.expr(late)).alias("max_days_late"))

    days = (daily(previous, "DAYS_DECISION", earlier_applications="true", earlier_refused="NAME_CONTRACT_STATUS = 'Refused'")
            .unionByName(daily(credits, "DAYS_CREDIT", external_credits="true"))
            .unionByName(daily(paid, "DAYS_ENTRY_PAYMENT", "late", payments="true", late_payments="late > 0"))
            .groupBy(ID, "day").agg(*[F.sum(c).alias(c) for c in _COUNTS], F.max("max_days_late").alias("max_days_late")))
    before = Window.partitionBy(ID).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    known = days.select(ID, F.col("day").alias("DAYS_DECISION"), *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c) for c in _COUNTS],
                        F.max("max_days_late").over(before).alias("max_days_late"))
    approved = previous.where("NAME_CONTRACT_STATUS = 'Approved'").select(LOAN, ID, F.col("DAYS_DECISION").cast("double").alias("DAYS_DECISION"))
    outcome = paid.groupBy(LOAN).agg(F.max("late").alias("loan_max_days_late"))
    return approved.join(known, [ID, "DAYS_DECISION"]).join(outcome, LOAN, "left").select(
        LOAN, ID, "DAYS_DECISION", *_COUNTS, "max_days_late", "loan_max_days_late")


def arrears_curve(months: DataFrame, previous: DataFrame) -> DataFrame:
    """Per loan type and age in months: loans never in arrears before, those
    that fall into arrears at that age, and the share that stays free of them
    (Kaplan-Meier).  ``months`` has one row per loan and month."""
    month, late = F.col("MONTHS_BALANCE"), F.col("SK_DPD") > 0
    loans = months.groupBy(LOAN).agg(F.min(month).alias("begin"), F.max(month).alias("end"), F.min(F.when(late, month)).alias("arrears"))
    types = previous.select(LOAN, F.col("NAME_CONTRACT_TYPE").alias("contract_type"))
    # A loan leaves the curve at its first arrears or after its last month.
    leaving = loans.join(types, LOAN, "left").groupBy("contract_type", (F.coalesce("arrears", "end") - F.col("begin")).alias("last_age")).agg(
        F.count(F.lit(1)).alias("leave"), F.count("arrears").alias("fall"))
    # From here on there is one row per type and age, a few hundred at most.
    ages = leaving.groupBy("contract_type").agg(
        F.map_from_entries(F.collect_list(F.struct("last_age", F.struct("leave", "fall")))).alias("at"), F.max("last_age").alias("oldest")).select(
        "contract_type", "at", F.explode(F.sequence(F.lit(0), "oldest")).alias("loan_age"))
    counts = ages.select("contract_type", "loan_age", *[F.coalesce(F.col("at")[F.col("loan_age")][c], F.lit(0)).alias(c) for c in ("leave", "fall")])
    by_age = Window.partitionBy("contract_type").orderBy("loan_age")
    risk = counts.withColumn("at_risk", F.sum("leave").over(by_age.rowsBetween(0, Window.unboundedFollowing)))
    return risk.select("contract_type", F.col("loan_age").cast("int").alias("loan_age"), "at_risk", F.col("fall").alias("first_arrears"),
                       F.product(1 - F.col("fall") / F.col("at_risk")).over(by_age.rowsBetween(Window.unboundedPreceding, 0)).alias("arrears_free_share"))


# ---------------------------------------------------------------- jobs

def history_at_decision(spark: SparkSession, base: str) -> DataFrame:
    """Test data for features on past decisions, free of hindsight."""
    return record_at_decision(*(read_table(spark, base, t) for t in ("previous_application", "bureau", "installments_payments")))


def first_arrears_curve(spark: SparkSession, base: str) -> DataFrame:
    """When and in which products repayment trouble starts, over POS, cash and card loans."""
    months = [read_table(spark, base, t).select(LOAN, "MONTHS_BALANCE", "SK_DPD") for t in ("pos_cash_balance", "credit_card_balance")]
    return arrears_curve(months[0].unionByName(months[1]), read_table(spark, base, "previous_application"))


# ---------------------------------------------------------------- reference SQL (DuckDB, raw tables as views)

HISTORY_AT_DECISION_SQL = """
WITH paid AS (SELECT *, greatest(DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT, 0) AS late FROM installments_payments WHERE DAYS_ENTRY_PAYMENT IS NOT NULL),
a AS (SELECT * FROM previous_application WHERE NAME_CONTRACT_STATUS = 'Approved'),
p AS (SELECT a.SK_ID_PREV, count(*) AS n, count(*) FILTER (e.NAME_CONTRACT_STATUS = 'Refused') AS refused
      FROM a JOIN previous_application e ON a.SK_ID_CURR = e.SK_ID_CURR AND e.DAYS_DECISION < a.DAYS_DECISION GROUP BY ALL),
b AS (SELECT a.SK_ID_PREV, count(*) AS n FROM a JOIN bureau e ON a.SK_ID_CURR = e.SK_ID_CURR AND e.DAYS_CREDIT < a.DAYS_DECISION GROUP BY ALL),
i AS (SELECT a.SK_ID_PREV, count(*) AS n, count(*) FILTER (late > 0) AS n_late, max(late) AS most
      FROM a JOIN paid e ON a.SK_ID_CURR = e.SK_ID_CURR AND e.DAYS_ENTRY_PAYMENT < a.DAYS_DECISION GROUP BY ALL),
o AS (SELECT SK_ID_PREV, max(late) AS most FROM paid GROUP BY ALL)
SELECT a.SK_ID_PREV, a.SK_ID_CURR, a.DAYS_DECISION, coalesce(p.n, 0) AS earlier_applications, coalesce(refused, 0) AS earlier_refused,
       coalesce(b.n, 0) AS external_credits, coalesce(i.n, 0) AS payments, coalesce(n_late, 0) AS late_payments,
       i.most AS max_days_late, o.most AS loan_max_days_late
FROM a LEFT JOIN p USING (SK_ID_PREV) LEFT JOIN b USING (SK_ID_PREV) LEFT JOIN i USING (SK_ID_PREV) LEFT JOIN o USING (SK_ID_PREV)"""

FIRST_ARREARS_CURVE_SQL = """
WITH m AS (SELECT SK_ID_PREV, MONTHS_BALANCE, SK_DPD FROM pos_cash_balance UNION ALL SELECT SK_ID_PREV, MONTHS_BALANCE, SK_DPD FROM credit_card_balance),
l AS (SELECT SK_ID_PREV, max(MONTHS_BALANCE) - min(MONTHS_BALANCE) AS oldest, min(MONTHS_BALANCE) FILTER (SK_DPD > 0) - min(MONTHS_BALANCE) AS arrears
      FROM m GROUP BY ALL),
r AS (SELECT NAME_CONTRACT_TYPE AS contract_type, unnest(range(oldest + 1)) AS age, arrears FROM l LEFT JOIN previous_application USING (SK_ID_PREV)),
c AS (SELECT contract_type, age::INT AS loan_age, count(*) AS at_risk, count(*) FILTER (arrears = age) AS first_arrears
      FROM r WHERE arrears IS NULL OR arrears >= age GROUP BY ALL)
SELECT *, product(1 - first_arrears / at_risk) OVER (PARTITION BY contract_type ORDER BY loan_age) AS arrears_free_share FROM c"""
