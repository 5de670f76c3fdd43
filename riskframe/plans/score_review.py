"""Reviews of the stored scores against known outcomes and earlier decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.functions.rowwise import age_band
from riskframe.operators.windows import running_totals
from riskframe.plans.monitoring import DECISION_THRESHOLD, decision
from riskframe.sources.tables import read_table

BANDS = 10


def with_outcome(pred: DataFrame) -> DataFrame:
    """Scores in [0, 1] whose outcome is known."""
    return pred.where(F.col("true_class").isin(0, 1) & F.col("proba_class_1").between(0, 1)).select(
        F.col("sk_id_curr").cast("bigint").alias("sk_id_curr"), F.col("proba_class_1").alias("score"), F.col("true_class").cast("bigint").alias("outcome"))


def _cumulated(rows: DataFrame) -> DataFrame:
    """Per distinct score, defaults and others with it, and with it or a lower
    one, and the totals."""
    counts = rows.groupBy("score").agg(F.sum("outcome").alias("bad"), F.sum(1 - F.col("outcome")).alias("good")).withColumn("all", F.lit(0))
    totals = counts.groupBy("all").agg(F.sum("bad").alias("defaults"), F.sum("good").alias("others"))
    return running_totals(counts, "all", "score", ["bad", "good"]).join(totals, "all")


def score_quality(spark: SparkSession, base: str) -> DataFrame:
    """Area under the ROC curve, KS distance and Brier score, in one row."""
    rows = _cumulated(with_outcome(read_table(spark, base, "predictions")))
    bad, good = F.sum("bad"), F.sum("good")
    pairs = F.sum(F.col("bad").cast("double") * (F.col("cum_good") - F.col("good") / 2))
    both = (bad > 0) & (good > 0)
    distance = F.max(F.abs(F.try_divide("cum_bad", "defaults") - F.try_divide("cum_good", "others")))
    error = F.sum(F.col("bad") * (F.col("score") - 1) ** 2 + F.col("good") * F.col("score") ** 2)
    return rows.agg(F.coalesce(bad + good, F.lit(0)).alias("applicants"), F.coalesce(bad, F.lit(0)).alias("defaults"),
                    F.when(both, pairs / bad / good).alias("auc"), F.when(both, distance).alias("ks"), (error / (bad + good)).alias("brier"))


def score_calibration(spark: SparkSession, base: str) -> DataFrame:
    """Predicted and observed default rates over ten bands, the riskiest first;
    equal scores share a band."""
    rows = _cumulated(with_outcome(read_table(spark, base, "predictions"))).withColumn("band", F.expr(
        f"cast({BANDS} * (defaults + others - cum_bad - cum_good) div (defaults + others) + 1 as int)"))
    held = F.col("bad") + F.col("good")
    bands = rows.groupBy("band").agg(F.sum(held).alias("applicants"), F.min("score").alias("score_min"), F.max("score").alias("score_max"),
                                     (F.sum(F.col("score") * held) / F.sum(held)).alias("mean_score"), F.sum("bad").alias("_bad"), F.max("defaults").alias("_all"))
    riskier = F.sum("_bad").over(Window.orderBy("band"))  # over ten rows at most
    return bands.select("band", "applicants", "score_min", "score_max", "mean_score", (F.col("_bad") / F.col("applicants")).alias("default_rate"),
                        F.try_divide(riskier, F.col("_all")).alias("captured_defaults"))


def decision_fairness(spark: SparkSession, base: str) -> DataFrame:
    """How often the served decision flags, wrongly flags and misses applicants,
    by gender and by age band."""
    people = read_table(spark, base, "application_train").select(
        F.col("SK_ID_CURR").alias("sk_id_curr"), F.col("CODE_GENDER").alias("gender"), age_band("DAYS_BIRTH").cast("string").alias("age"))
    groups = F.explode(F.array(*(F.struct(F.lit(a).alias("attribute"), F.col(c).alias("value")) for a, c in (("CODE_GENDER", "gender"), ("AGE_RANGE", "age")))))
    rows = with_outcome(read_table(spark, base, "predictions")).join(people, "sk_id_curr").select(
        groups.alias("group"), decision("score").alias("flagged"), "outcome")
    return rows.groupBy("group.attribute", "group.value").agg(
        F.count(F.lit(1)).alias("applicants"), F.avg("flagged").alias("flagged_share"),
        F.avg(F.when(F.col("outcome") == 0, F.col("flagged"))).alias("false_alarm_share"),
        F.avg(F.when(F.col("outcome") == 1, 1 - F.col("flagged"))).alias("missed_share"))


def cheapest_threshold(pred: DataFrame, miss_cost: float = 10.0) -> DataFrame:
    """The served threshold beside the one at which wrong decisions cost least,
    where a missed default costs ``miss_cost`` false alarms.  Of equally cheap
    thresholds the one that flags fewest applicants wins; null flags nobody."""
    rows = _cumulated(with_outcome(pred))

    def outcome(threshold, flagged, missed, alarms):
        cost = miss_cost * missed + alarms
        return F.struct(cost.cast("double").alias("cost"), flagged.alias("flagged"), threshold.alias("threshold"),
                        missed.alias("missed_defaults"), alarms.alias("false_alarms"))

    below_bad, below_good = F.col("cum_bad") - F.col("bad"), F.col("cum_good") - F.col("good")
    alarms = F.col("others") - below_good
    each = outcome(F.col("score"), F.col("defaults") - below_bad + alarms, below_bad, alarms)
    over = F.col("score") >= DECISION_THRESHOLD
    total = lambda rows, where=F.lit(True): F.coalesce(F.sum(F.when(where, rows)), F.lit(0))
    none = F.lit(0).cast("long")
    served = outcome(F.lit(DECISION_THRESHOLD), total(F.col("bad") + F.col("good"), over), total(F.col("bad"), ~over), total(F.col("good"), over))
    nobody = outcome(F.lit(None).cast("double"), none, total(F.col("bad")), none)
    both = rows.agg(served.alias("served"), F.least(F.coalesce(F.min(each), nobody), nobody).alias("best"))
    policies = F.explode(F.array(*[F.struct(F.lit(p).alias("policy"), F.col(p).alias("is")) for p in ("served", "best")]))
    return both.select(policies.alias("p")).select("p.policy", *[f"p.is.{c}" for c in ("threshold", "flagged", "missed_defaults", "false_alarms", "cost")])


def decision_threshold(spark: SparkSession, base: str) -> DataFrame:
    return cheapest_threshold(read_table(spark, base, "predictions"))


def outdated_decisions(spark: SparkSession, base: str) -> DataFrame:
    """The decision each user last saw for an applicant beside today's."""
    valid = F.col("proba_class_1").between(0, 1)
    last = (read_table(spark, base, "prediction_logs").where(F.col("found") & valid).groupBy("user_id", "sk_id_curr")
            .agg(F.max(F.struct("requested_at", "proba_class_1")).alias("_last")))
    today = read_table(spark, base, "predictions").where(valid).select(F.col("sk_id_curr").alias("_id"), F.col("proba_class_1").alias("current_score"))
    rows = last.join(today, F.col("sk_id_curr") == F.col("_id"), "left").select(
        "user_id", "sk_id_curr", F.col("_last.requested_at").alias("last_requested_at"), F.col("_last.proba_class_1").alias("served_score"), "current_score")
    served, current = decision("served_score"), decision("current_score")
    return rows.select("user_id", "sk_id_curr", "last_requested_at", "served_score", served.alias("served_decision"), "current_score",
                       current.alias("current_decision"), (~served.eqNullSafe(current)).alias("outdated"))


# ---------------------------------------------------------------- reference SQL (DuckDB, raw tables as views)

_SCORED = """WITH s AS (SELECT sk_id_curr, proba_class_1 AS p, true_class AS t FROM predictions
                        WHERE true_class IN (0, 1) AND proba_class_1 >= 0 AND proba_class_1 <= 1)"""

SCORE_QUALITY_SQL = f"""{_SCORED},
n AS (SELECT sum(t) AS bad, sum(1 - t) AS good FROM s),
r AS (SELECT p, t, rank() OVER (ORDER BY p) + (count(*) OVER (PARTITION BY p) - 1) / 2.0 AS k,
             abs(sum(t) OVER (ORDER BY p) / bad - sum(1 - t) OVER (ORDER BY p) / good) AS gap FROM s, n)
SELECT count(*) AS applicants, sum(t)::BIGINT AS defaults,
       (sum(k) FILTER (t = 1) - sum(t) * (sum(t) + 1) / 2.0) / (sum(t) * sum(1 - t)) AS auc, max(gap) AS ks, avg((p - t) ^ 2) AS brier FROM r"""

SCORE_CALIBRATION_SQL = f"""{_SCORED},
b AS (SELECT p, t, (10 * (rank() OVER (ORDER BY p DESC) - 1)) // (count(*) OVER ()) + 1 AS band FROM s)
SELECT band, count(*) AS applicants, min(p) AS score_min, max(p) AS score_max, avg(p) AS mean_score, avg(t) AS default_rate,
       sum(sum(t)) OVER (ORDER BY band) / sum(sum(t)) OVER () AS captured_defaults FROM b GROUP BY band"""

OUTDATED_DECISIONS_SQL = """
WITH l AS (SELECT * FROM prediction_logs WHERE found AND proba_class_1 >= 0 AND proba_class_1 <= 1
           QUALIFY row_number() OVER (PARTITION BY user_id, sk_id_curr ORDER BY requested_at DESC, proba_class_1 DESC) = 1),
p AS (SELECT sk_id_curr, proba_class_1 AS c FROM predictions WHERE proba_class_1 >= 0 AND proba_class_1 <= 1)
SELECT user_id, l.sk_id_curr, requested_at AS last_requested_at, proba_class_1 AS served_score, (proba_class_1 >= 0.0913)::INT AS served_decision,
       c AS current_score, (c >= 0.0913)::INT AS current_decision, (proba_class_1 >= 0.0913) IS DISTINCT FROM (c >= 0.0913) AS outdated
FROM l LEFT JOIN p ON l.sk_id_curr = p.sk_id_curr"""

DECISION_THRESHOLD_SQL = f"""{_SCORED},
t AS (SELECT 'served' AS policy, 0.0913::DOUBLE AS threshold UNION ALL SELECT DISTINCT 'best', p FROM s UNION ALL SELECT 'best', NULL),
c AS (SELECT policy, threshold, count(*) FILTER (p >= threshold) AS flagged,
             count(*) FILTER (s.t = 1 AND (threshold IS NULL OR p < threshold)) AS missed_defaults, count(*) FILTER (s.t = 0 AND p >= threshold) AS false_alarms
      FROM t LEFT JOIN s ON true GROUP BY ALL)
SELECT policy, threshold, flagged, missed_defaults, false_alarms, (10 * missed_defaults + false_alarms)::DOUBLE AS cost FROM c
QUALIFY row_number() OVER (PARTITION BY policy ORDER BY cost, flagged) = 1"""
