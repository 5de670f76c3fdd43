"""Drift monitoring: the baseline/production split by applicant id, a drift
statistic per feature, the id histogram of the split, and the seeded sample
used for inference timing."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType, StringType

from riskframe.operators.selection import kth_smallest, seeded_sample
from riskframe.operators.windows import running_totals
from riskframe.sources.tables import read_table

ID = "SK_ID_CURR"
TARGET = "TARGET"
REFERENCE, CURRENT = "reference", "current"
REFERENCE_SHARE = 0.7
# Open thresholds of the drift flag: KS distance for numbers, JS distance for categories.
KS_THRESHOLD = 0.1
JS_THRESHOLD = 0.1


def split_by_id(df: DataFrame, key: str = ID, share: float = REFERENCE_SHARE) -> DataFrame:
    """Side 'reference' for the floor(share * n) smallest ids, 'current' for
    the rest.  The cut is an exact order statistic found without a global
    sort; rows are then tagged by comparison, so no row moves."""
    n = df.where(F.col(key).isNotNull()).count()
    k = math.floor(share * n)
    cut = kth_smallest(df, key, k) if k > 0 else None
    return _tag(df, key, cut)


def split_by_id_approx(df: DataFrame, key: str = ID, share: float = REFERENCE_SHARE,
                       accuracy: int = 10000) -> DataFrame:
    """The same split from an approximate quantile (rank error about
    n / accuracy), in one aggregate pass."""
    cut = df.agg(F.percentile_approx(key, share, accuracy)).first()[0]
    return _tag(df, key, cut)


def _tag(df, key, cut):
    side = F.lit(CURRENT) if cut is None else F.when(F.col(key) <= F.lit(cut), F.lit(REFERENCE)).otherwise(F.lit(CURRENT))
    return df.withColumn("side", side)


def feature_drift_stats(sided: DataFrame, exclude=(ID, TARGET)) -> DataFrame:
    """Per feature: non-missing counts and missing shares per side, the
    Kolmogorov-Smirnov distance for numeric features and the Jensen-Shannon
    distance (base 2) for categorical ones.

    Both statistics work on value counts per (feature, value, side), which
    partial aggregation shrinks before the shuffle; the KS empirical
    distribution functions come from distributed running totals, so no
    feature's values are ever sorted in one task."""
    fields = [f for f in sided.schema.fields if f.name not in set(exclude) and f.name != "side"]
    numeric = [f.name for f in fields if isinstance(f.dataType, NumericType)]
    text = [f.name for f in fields if isinstance(f.dataType, StringType)]
    is_ref = F.col("side") == REFERENCE
    sides = sided.agg(F.count_if(is_ref).alias("rows_ref"), F.count_if(~is_ref).alias("rows_cur")).first()
    rows_ref, rows_cur = sides["rows_ref"], sides["rows_cur"]
    parts = []
    if numeric:
        parts.append(_numeric_drift(sided, numeric, is_ref))
    if text:
        parts.append(_categorical_drift(sided, text, is_ref))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    nr, nc = F.lit(rows_ref), F.lit(rows_cur)
    out = out.withColumns({
        "null_share_reference": F.when(nr > 0, (nr - F.col("n_reference")) / nr),
        "null_share_current": F.when(nc > 0, (nc - F.col("n_current")) / nc),
    })
    out = out.withColumn("drifted", F.coalesce((F.col("ks") > KS_THRESHOLD) | (F.col("js") > JS_THRESHOLD),
                                               F.lit(False)))
    return out.select("feature", "kind", "n_reference", "n_current", "null_share_reference",
                      "null_share_current", "ks", "js", "drifted")


def _value_counts(sided, cols, cast, is_ref):
    exprs = [F.col(f"`{c}`").cast(cast).alias(c) for c in cols]
    long = sided.select(is_ref.alias("_ref"), *exprs).unpivot("_ref", cols, "feature", "value")
    if cast == "double":
        long = long.where(~F.isnan("value"))
    long = long.where(F.col("value").isNotNull())
    return long.groupBy("feature", "value").agg(F.count_if("_ref").alias("a"), F.count_if(~F.col("_ref")).alias("b"))


def _numeric_drift(sided, cols, is_ref):
    counts = _value_counts(sided, cols, "double", is_ref)
    totals = counts.groupBy("feature").agg(F.sum("a").alias("n_reference"), F.sum("b").alias("n_current"))
    cum = running_totals(counts, "feature", "value", ["a", "b"]).join(totals, "feature")
    gap = F.abs(F.col("cum_a") / F.col("n_reference") - F.col("cum_b") / F.col("n_current"))
    ks = cum.groupBy("feature").agg(F.max(gap).alias("ks"))
    names = sided.sparkSession.createDataFrame([(c,) for c in cols], "feature string")
    out = names.join(totals, "feature", "left").join(ks, "feature", "left")
    return out.select("feature", F.lit("numeric").alias("kind"),
                      F.coalesce("n_reference", F.lit(0)).cast("bigint").alias("n_reference"),
                      F.coalesce("n_current", F.lit(0)).cast("bigint").alias("n_current"),
                      F.when((F.col("n_reference") > 0) & (F.col("n_current") > 0), F.col("ks")).alias("ks"),
                      F.lit(None).cast("double").alias("js"))


def _categorical_drift(sided, cols, is_ref):
    counts = _value_counts(sided, cols, "string", is_ref)
    totals = counts.groupBy("feature").agg(F.sum("a").alias("n_reference"), F.sum("b").alias("n_current"))
    t = counts.join(totals, "feature")
    p = F.col("a") / F.col("n_reference")
    q = F.col("b") / F.col("n_current")
    m = (p + q) / 2

    def term(x):
        return F.when(x > 0, x * F.log2(x / m)).otherwise(F.lit(0.0))
    div = t.groupBy("feature").agg(F.sum(0.5 * term(p) + 0.5 * term(q)).alias("_div"))
    names = sided.sparkSession.createDataFrame([(c,) for c in cols], "feature string")
    out = names.join(totals, "feature", "left").join(div, "feature", "left")
    js = F.sqrt(F.greatest(F.col("_div"), F.lit(0.0)))
    return out.select("feature", F.lit("categorical").alias("kind"),
                      F.coalesce("n_reference", F.lit(0)).cast("bigint").alias("n_reference"),
                      F.coalesce("n_current", F.lit(0)).cast("bigint").alias("n_current"),
                      F.lit(None).cast("double").alias("ks"),
                      F.when((F.col("n_reference") > 0) & (F.col("n_current") > 0), js).alias("js"))


def id_histogram(sided: DataFrame, key: str = ID, bins: int = 20) -> DataFrame:
    """Ids per (side, bin) over ``bins`` equal-width bins between the
    smallest and largest id; the largest id falls in the last bin."""
    lo, hi = sided.agg(F.min(key), F.max(key)).first()
    if lo is None:
        return sided.sparkSession.createDataFrame([], "side string, bin int, bin_low double, bin_high double, n bigint")
    x = F.col(key)
    integral = isinstance(sided.schema[key].dataType, IntegralType)
    if hi == lo:
        b = F.lit(1)
    elif integral:
        b = F.least(F.expr(f"(({key} - {lo}) * {bins}) div ({hi} - {lo})") + 1, F.lit(bins))
    else:
        b = F.least(F.floor((x - F.lit(lo)) * bins / F.lit(hi - lo)) + 1, F.lit(bins))
    w = (float(hi) - float(lo)) / bins
    return (sided.where(x.isNotNull()).groupBy("side", b.cast("int").alias("bin"))
            .agg(F.count(F.lit(1)).alias("n"))
            .select("side", "bin", (F.lit(float(lo)) + (F.col("bin") - 1) * F.lit(w)).alias("bin_low"),
                    (F.lit(float(lo)) + F.col("bin") * F.lit(w)).alias("bin_high"), "n"))


# ---------------------------------------------------------------- jobs

def drift_split(spark: SparkSession, base: str) -> DataFrame:
    return split_by_id(read_table(spark, base, "application_train").select(ID)).select(ID, "side")


def drift_split_approx(spark: SparkSession, base: str) -> DataFrame:
    return split_by_id_approx(read_table(spark, base, "application_train").select(ID)).select(ID, "side")


def feature_drift(spark: SparkSession, base: str) -> DataFrame:
    return feature_drift_stats(split_by_id(read_table(spark, base, "application_train")))


def id_distribution(spark: SparkSession, base: str, bins: int = 20) -> DataFrame:
    return id_histogram(split_by_id(read_table(spark, base, "application_train").select(ID)), ID, bins)


def seeded_sample_job(spark: SparkSession, base: str, n: int = 1000, seed: int = 42) -> DataFrame:
    return seeded_sample(read_table(spark, base, "application_train"), [ID], n, seed)


# ---------------------------------------------------------------- reference SQL (DuckDB, raw tables as views)

DRIFT_SPLIT_SQL = """
WITH r AS (SELECT SK_ID_CURR, row_number() OVER (ORDER BY SK_ID_CURR) AS rn, count(*) OVER () AS n
           FROM application_train)
SELECT SK_ID_CURR, CASE WHEN rn <= floor(0.7 * n) THEN 'reference' ELSE 'current' END AS side FROM r
"""

ID_DISTRIBUTION_SQL = f"""
WITH s AS ({DRIFT_SPLIT_SQL}),
e AS (SELECT min(SK_ID_CURR) AS lo, max(SK_ID_CURR) AS hi FROM application_train),
b AS (SELECT side, lo, (hi - lo) / 20.0 AS w,
             CAST(CASE WHEN hi = lo THEN 1 ELSE least(((SK_ID_CURR - lo) * 20) // (hi - lo) + 1, 20) END AS INTEGER) AS bin
      FROM s CROSS JOIN e)
SELECT side, bin, lo + (bin - 1) * w AS bin_low, lo + bin * w AS bin_high, count(*) AS n FROM b GROUP BY side, bin, lo, w
"""
