"""Serving and monitoring over the stored scores and the request log:
served decisions, lookups with validation and logging, dashboard metrics,
score histogram, request history, user activity and latency percentiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.functions.text import id_from_text, id_text_reason
from riskframe.session import checkpoint_root, scratch_path
from riskframe.sources.sinks import append_table, replace_table
from riskframe.sources.tables import read_table

# Served decision: default when the stored probability reaches this threshold.
DECISION_THRESHOLD = 0.0913
# Risk labels shown for a default (decision 1) and a repayment (decision 0).
LABEL_DEFAULT = "Défaut"
LABEL_REPAID = "Remboursé"
# Size of the "newest requests" window of the monitoring page.
NEWEST_REQUESTS = 50
HISTOGRAM_BINS = 50
# Marks shown for found and not-found lookups.
FOUND_MARK, NOT_FOUND_MARK = "✓", "✗"

LOG_COLUMNS = ["user_id", "username", "sk_id_curr", "inference_time_ms", "found", "proba_class_1", "requested_at"]


def decision(p) -> F.Column:
    p = F.col(p) if isinstance(p, str) else p
    return F.when(p >= DECISION_THRESHOLD, F.lit(1)).when(p.isNotNull(), F.lit(0))


def risk_label(d) -> F.Column:
    return F.when(d == 1, F.lit(LABEL_DEFAULT)).when(d == 0, F.lit(LABEL_REPAID))


def decisions(pred: DataFrame) -> DataFrame:
    d = decision("proba_class_1")
    return pred.select("sk_id_curr", "proba_class_1", "predicted_class", d.alias("decision"),
                       risk_label(d).alias("risk_label"),
                       (~d.eqNullSafe(F.col("predicted_class"))).alias("disagrees"))


def outcome_table(pred: DataFrame) -> DataFrame:
    """Confusion counts of the served decision against the known outcome."""
    rows = pred.where(F.col("true_class").isNotNull() & F.col("proba_class_1").isNotNull())
    counts = rows.groupBy(decision("proba_class_1").alias("decision"), "true_class").agg(
        F.count(F.lit(1)).alias("n"), F.avg("proba_class_1").alias("mean_score"))
    total = F.sum("n").over(Window.partitionBy())  # at most four rows
    return counts.select("decision", "true_class", "n", (F.col("n") / total).alias("share"), "mean_score")


def parity(first: DataFrame, second: DataFrame, tolerance: float = 1e-5) -> DataFrame:
    """Compare two score sets id by id: matched and unmatched ids, largest
    probability gaps, ids over the tolerance and label mismatches."""
    a = first.select("sk_id_curr", F.col("proba_class_0").alias("a0"), F.col("proba_class_1").alias("a1"),
                     F.col("predicted_class").cast("bigint").alias("al"), F.lit(True).alias("in_a"))
    b = second.select("sk_id_curr", F.col("proba_class_0").alias("b0"), F.col("proba_class_1").alias("b1"),
                      F.col("predicted_class").cast("bigint").alias("bl"), F.lit(True).alias("in_b"))
    j = a.join(b, "sk_id_curr", "full_outer")
    both = F.col("in_a").isNotNull() & F.col("in_b").isNotNull()
    gap1 = F.when(both, F.abs(F.col("a1") - F.col("b1")))
    out = j.agg(
        F.count_if(both).alias("matched"),
        F.count_if(F.col("in_a").isNotNull() & F.col("in_b").isNull()).alias("only_first"),
        F.count_if(F.col("in_b").isNotNull() & F.col("in_a").isNull()).alias("only_second"),
        F.max(F.when(both, F.abs(F.col("a0") - F.col("b0")))).alias("max_abs_diff_0"),
        F.max(gap1).alias("max_abs_diff_1"),
        F.count_if(gap1 > tolerance).alias("n_over"),
        F.count_if(both & ~F.col("al").eqNullSafe(F.col("bl"))).alias("label_mismatches"))
    return out.withColumn("parity", (F.col("matched") > 0) & F.coalesce(F.col("max_abs_diff_1") < tolerance,
                                                                         F.lit(False)))


def validate_requests(requests: DataFrame) -> DataFrame:
    """Validity, parsed id and rejection reason of every typed lookup."""
    reason = id_text_reason(F.col("sk_id_text"))
    return requests.withColumns({"reason": reason, "valid": reason.isNull(),
                                 "sk_id_curr": id_from_text(F.col("sk_id_text"))})


def lookups(requests: DataFrame, pred: DataFrame) -> DataFrame:
    """Valid lookups joined to the stored scores, with the served decision;
    unknown ids are kept with a null score."""
    valid = validate_requests(requests).where("valid").withColumn("_id", F.col("sk_id_curr").cast("bigint"))
    scores = pred.select(F.col("sk_id_curr").cast("bigint").alias("_id"), "proba_class_1",
                         F.lit(True).alias("_found"))
    j = valid.join(scores, "_id", "left")
    return j.select("request_id", "user_id", "username", "sk_id_curr", "inference_time_ms",
                    F.coalesce("_found", F.lit(False)).alias("found"), "proba_class_1",
                    decision("proba_class_1").alias("predicted_class"), "requested_at")


def newest_found(logs: DataFrame, n: int = NEWEST_REQUESTS) -> DataFrame:
    order = [F.col("requested_at").desc(), F.col("sk_id_curr").desc(), F.col("inference_time_ms").desc()]
    return logs.where(F.col("found")).orderBy(*order).limit(n)


def dashboard_metrics(logs: DataFrame, pred: DataFrame, n: int = NEWEST_REQUESTS) -> DataFrame:
    """Default rate (percent), mean stored score, mean latency and matched
    request count over the newest found lookups (a top-n per task, then one
    merge); only the scores of the window's ids are read and aggregated."""
    window = newest_found(logs, n)
    # the window holds at most n rows, so its ids are a broadcast of proven size
    ids = F.broadcast(window.select(F.col("sk_id_curr").cast("bigint").alias("_id")).distinct())
    wanted = pred.join(ids, pred["sk_id_curr"].cast("bigint") == ids["_id"], "left_semi")
    per_id = wanted.groupBy(F.col("sk_id_curr").cast("bigint").alias("_id")).agg(
        F.count(F.lit(1)).alias("_pairs"),
        F.count_if(F.col("proba_class_1") >= DECISION_THRESHOLD).alias("_defaults"),
        F.sum("proba_class_1").alias("_score"))
    j = window.join(per_id, window["sk_id_curr"].cast("bigint") == per_id["_id"], "left")
    pairs = F.coalesce(F.sum("_pairs"), F.lit(0))
    return j.agg(
        F.when(pairs > 0, 100.0 * F.sum("_defaults") / pairs).otherwise(F.lit(0.0)).alias("taux_defaut"),
        F.when(pairs > 0, F.sum("_score") / pairs).otherwise(F.lit(0.0)).alias("score_moyen"),
        F.coalesce(F.avg("inference_time_ms"), F.lit(0.0)).alias("temps_moyen"),
        pairs.cast("bigint").alias("n_clients"))


def histogram(pred: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Scores per (bin, risk label) over equal-width bins on [0, 1]; the
    edge comparisons are exact so a score on an edge opens the next bin.  Every score counts."""
    p = F.col("proba_class_1")
    rows = pred.where((p >= 0) & (p <= 1))
    guess = F.floor(p * bins).cast("int") + 1
    low = (guess - 1) / F.lit(float(bins))
    high = guess / F.lit(float(bins))
    b = F.when(p < low, guess - 1).when(p >= high, guess + 1).otherwise(guess)
    b = F.least(F.greatest(b, F.lit(1)), F.lit(bins))
    d = decision(p)
    return (rows.groupBy(b.alias("bin"), risk_label(d).alias("risk_label")).agg(F.count(F.lit(1)).alias("n"))
            .select("bin", "risk_label", ((F.col("bin") - 1) / F.lit(float(bins))).alias("bin_low"),
                    (F.col("bin") / F.lit(float(bins))).alias("bin_high"), "n"))


def round_half_even(col: str, digits: int) -> F.Column:
    """Round the binary value to ``digits`` decimals, exact halves to even
    (``bround`` would round the shortest decimal text instead)."""
    scale = float(10 ** digits)
    return F.rint(F.col(col) * scale) / scale


def history(logs: DataFrame, n: int = NEWEST_REQUESTS) -> DataFrame:
    """The newest log rows, ranked and formatted for the monitoring page."""
    order = [F.col("requested_at").desc(), F.col("sk_id_curr").desc(), F.col("inference_time_ms").desc(),
             F.col("username").asc()]
    top = logs.orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))  # n rows
    return ranked.select("rank", F.col("username").alias("utilisateur"), "sk_id_curr",
                         F.col("requested_at").alias("date_heure"),
                         round_half_even("inference_time_ms", 2).alias("temps_ms"),
                         F.when(F.col("found"), F.lit(FOUND_MARK)).otherwise(F.lit(NOT_FOUND_MARK))
                         .alias("client_trouve"))


def user_activity(logs: DataFrame) -> DataFrame:
    return logs.groupBy("user_id").agg(
        F.min("username").alias("username"),
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("found")).alias("found_requests"),
        F.count_distinct("sk_id_curr").alias("distinct_applicants"),
        F.avg("inference_time_ms").alias("mean_ms"),
        F.max("inference_time_ms").alias("max_ms"),
        F.min("requested_at").alias("first_at"),
        F.max("requested_at").alias("last_at"),
    ).select("user_id", "username", "requests", "found_requests",
             (F.col("found_requests") / F.col("requests")).alias("found_share"), "distinct_applicants",
             "mean_ms", "max_ms", "first_at", "last_at")


def latency_percentiles(logs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p95 and p99 latency per day; the quantile sketches
    merge across tasks, so no day's values are gathered in one place."""
    q = F.percentile_approx("inference_time_ms", [0.5, 0.95, 0.99], accuracy)
    return (logs.groupBy(F.to_date("requested_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("requests"), q.alias("_q"))
            .select("day", "requests", F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p95_ms"),
                    F.col("_q")[2].alias("p99_ms")))


# ---------------------------------------------------------------- jobs

def score_decisions(spark: SparkSession, base: str) -> DataFrame:
    return decisions(read_table(spark, base, "predictions"))


def score_outcome_table(spark: SparkSession, base: str) -> DataFrame:
    return outcome_table(read_table(spark, base, "predictions"))


def score_parity(spark: SparkSession, base: str) -> DataFrame:
    return parity(read_table(spark, base, "predictions"), read_table(spark, base, "exported_predictions"))


def request_validation(spark: SparkSession, base: str, quarantine: str | None = None) -> DataFrame:
    """Validate every typed lookup and write the invalid ones, with their
    reason, to a quarantine table."""
    out = validate_requests(read_table(spark, base, "lookup_requests")).select(
        "request_id", "sk_id_text", "valid", "sk_id_curr", "reason")
    quarantine = quarantine or scratch_path(spark, "lookup_quarantine")
    replace_table(out.where(~F.col("valid")), quarantine)
    return out


def score_lookup(spark: SparkSession, base: str, log_path: str | None = None) -> DataFrame:
    """Serve the typed lookups and append one request-log row per valid
    request (unknown ids with a null score); invalid text is not logged.
    Without ``log_path`` all runs append to one log below the checkpoint folder."""
    result = lookups(read_table(spark, base, "lookup_requests"), read_table(spark, base, "predictions"))
    log_path = log_path or f"{checkpoint_root(spark)}/prediction_logs"
    append_table(result.select(*LOG_COLUMNS), log_path)
    return result


def monitoring_metrics(spark: SparkSession, base: str) -> DataFrame:
    return dashboard_metrics(read_table(spark, base, "prediction_logs"), read_table(spark, base, "predictions"))


def score_histogram(spark: SparkSession, base: str) -> DataFrame:
    return histogram(read_table(spark, base, "predictions"))


def request_history(spark: SparkSession, base: str) -> DataFrame:
    return history(read_table(spark, base, "prediction_logs"))


def user_activity_report(spark: SparkSession, base: str) -> DataFrame:
    return user_activity(read_table(spark, base, "prediction_logs"))


def latency_percentiles_approx(spark: SparkSession, base: str) -> DataFrame:
    return latency_percentiles(read_table(spark, base, "prediction_logs"))


# ---------------------------------------------------------------- reference SQL (DuckDB, raw tables as views)

_DECISION_EXPR = "CASE WHEN proba_class_1 >= 0.0913 THEN 1 WHEN proba_class_1 IS NOT NULL THEN 0 END"
_LABEL_EXPR = f"CASE {_DECISION_EXPR} WHEN 1 THEN 'Défaut' WHEN 0 THEN 'Remboursé' END"

SCORE_DECISIONS_SQL = f"""
SELECT sk_id_curr, proba_class_1, predicted_class, {_DECISION_EXPR} AS decision, {_LABEL_EXPR} AS risk_label,
       ({_DECISION_EXPR}) IS DISTINCT FROM predicted_class AS disagrees
FROM predictions
"""

SCORE_OUTCOME_TABLE_SQL = f"""
WITH c AS (
    SELECT {_DECISION_EXPR} AS decision, true_class, count(*) AS n, avg(proba_class_1) AS mean_score
    FROM predictions WHERE true_class IS NOT NULL AND proba_class_1 IS NOT NULL GROUP BY 1, 2)
SELECT decision, true_class, n, n / sum(n) OVER () AS share, mean_score FROM c
"""

SCORE_PARITY_SQL = """
WITH j AS (
    SELECT a.sk_id_curr AS ida, b.sk_id_curr AS idb, abs(a.proba_class_0 - b.proba_class_0) AS d0,
           abs(a.proba_class_1 - b.proba_class_1) AS d1, a.predicted_class AS la, b.predicted_class AS lb
    FROM predictions a FULL OUTER JOIN exported_predictions b ON a.sk_id_curr = b.sk_id_curr)
SELECT count(*) FILTER (WHERE ida IS NOT NULL AND idb IS NOT NULL) AS matched,
       count(*) FILTER (WHERE idb IS NULL) AS only_first, count(*) FILTER (WHERE ida IS NULL) AS only_second,
       max(d0) AS max_abs_diff_0, max(d1) AS max_abs_diff_1, count(*) FILTER (WHERE d1 > 1e-5) AS n_over,
       count(*) FILTER (WHERE ida IS NOT NULL AND idb IS NOT NULL AND la IS DISTINCT FROM lb) AS label_mismatches,
       count(*) FILTER (WHERE ida IS NOT NULL AND idb IS NOT NULL) > 0 AND coalesce(max(d1) < 1e-5, false) AS parity
FROM j
"""

# White space stripped from typed ids: Unicode separators and the ASCII
# control range 0x09-0x0D and 0x1C-0x1F, plus NEL (U+0085).
_STRIPPED = r"""regexp_replace(sk_id_text, '^[\s\pZ\x{0B}\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{0B}\x{85}\x{1C}-\x{1F}]+$', '', 'g')"""

_VALIDATED = f"""
WITH s AS (SELECT *, {_STRIPPED} AS t FROM lookup_requests),
d AS (SELECT *, regexp_replace(t, '^0+', '') AS digits FROM s)
SELECT *,
       CASE WHEN sk_id_text IS NULL OR length(t) = 0 THEN 'empty'
            WHEN NOT regexp_full_match(t, '[0-9]+') THEN 'not_digits'
            WHEN length(digits) > 10 OR (length(digits) = 10 AND digits > '2147483647') THEN 'too_large' END AS reason
FROM d
"""

REQUEST_VALIDATION_SQL = f"""
SELECT request_id, sk_id_text, reason IS NULL AS valid,
       CASE WHEN reason IS NULL THEN CAST(CASE WHEN digits = '' THEN '0' ELSE digits END AS INTEGER) END AS sk_id_curr,
       reason
FROM ({_VALIDATED})
"""

SCORE_LOOKUP_SQL = f"""
WITH v AS (
    SELECT *, CAST(CASE WHEN digits = '' THEN '0' ELSE digits END AS INTEGER) AS sk_id_curr
    FROM ({_VALIDATED}) WHERE reason IS NULL)
SELECT v.request_id, v.user_id, v.username, v.sk_id_curr, v.inference_time_ms, p.sk_id_curr IS NOT NULL AS found,
       p.proba_class_1, CASE WHEN p.proba_class_1 >= 0.0913 THEN 1 WHEN p.proba_class_1 IS NOT NULL THEN 0 END
       AS predicted_class, v.requested_at
FROM v LEFT JOIN predictions p ON p.sk_id_curr = v.sk_id_curr
"""

MONITORING_METRICS_SQL = """
WITH w AS (
    SELECT * FROM prediction_logs WHERE found
    ORDER BY requested_at DESC, sk_id_curr DESC, inference_time_ms DESC LIMIT 50),
j AS (SELECT p.proba_class_1 FROM w JOIN predictions p ON p.sk_id_curr = w.sk_id_curr)
SELECT coalesce((SELECT 100.0 * avg(CASE WHEN proba_class_1 >= 0.0913 THEN 1.0 ELSE 0.0 END) FROM j), 0.0) AS taux_defaut,
       coalesce((SELECT avg(proba_class_1) FROM j), 0.0) AS score_moyen,
       coalesce((SELECT avg(inference_time_ms) FROM w), 0.0) AS temps_moyen,
       (SELECT count(*) FROM j) AS n_clients
"""

SCORE_HISTOGRAM_SQL = """
WITH s AS (SELECT proba_class_1 AS p FROM predictions WHERE proba_class_1 BETWEEN 0 AND 1),
b AS (SELECT p, CAST(least(greatest(floor(p * 50) + 1, 1), 50) AS INTEGER) AS g FROM s),
c AS (SELECT p, CASE WHEN p < (g - 1) / 50.0 THEN g - 1 WHEN p >= g / 50.0 THEN g + 1 ELSE g END AS k FROM b)
SELECT CAST(least(greatest(k, 1), 50) AS INTEGER) AS bin,
       CASE WHEN p >= 0.0913 THEN 'Défaut' ELSE 'Remboursé' END AS risk_label,
       (least(greatest(k, 1), 50) - 1) / 50.0 AS bin_low, least(greatest(k, 1), 50) / 50.0 AS bin_high, count(*) AS n
FROM c GROUP BY ALL
"""

REQUEST_HISTORY_SQL = """
SELECT CAST(row_number() OVER (ORDER BY requested_at DESC, sk_id_curr DESC, inference_time_ms DESC, username) AS INTEGER)
           AS rank,
       username AS utilisateur, sk_id_curr, requested_at AS date_heure, round_even(inference_time_ms, 2) AS temps_ms,
       CASE WHEN found THEN '✓' ELSE '✗' END AS client_trouve
FROM prediction_logs
ORDER BY requested_at DESC, sk_id_curr DESC, inference_time_ms DESC, username LIMIT 50
"""

USER_ACTIVITY_REPORT_SQL = """
SELECT user_id, min(username) AS username, count(*) AS requests, count(*) FILTER (WHERE found) AS found_requests,
       count(*) FILTER (WHERE found) / count(*) AS found_share, count(DISTINCT sk_id_curr) AS distinct_applicants,
       avg(inference_time_ms) AS mean_ms, max(inference_time_ms) AS max_ms, min(requested_at) AS first_at,
       max(requested_at) AS last_at
FROM prediction_logs GROUP BY user_id
"""

HOURLY_REQUEST_METRICS_SQL = """
SELECT date_trunc('hour', requested_at) AS hour, count(*) AS requests, count(*) FILTER (WHERE found) AS found_requests,
       avg(inference_time_ms) AS mean_ms, max(inference_time_ms) AS max_ms,
       CASE WHEN count(*) FILTER (WHERE found) > 0
            THEN count(*) FILTER (WHERE found AND proba_class_1 >= 0.0913) / count(*) FILTER (WHERE found) END
           AS default_share
FROM prediction_logs GROUP BY 1
"""
