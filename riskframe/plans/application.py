"""Current applications: cleaning, row-wise features, ratios, peer-group
statistics, label codes and the assembled application block."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.numeric import null_if, safe_divide
from riskframe.functions.rowwise import age_band, row_excess_kurtosis, row_nan_stats, row_sum_present
from riskframe.operators.encoding import apply_label_codes, label_codes, string_columns
from riskframe.operators.windows import exact_group_median, group_stats, group_stats_joined
from riskframe.sources.sinks import stored
from riskframe.sources.tables import read_table

ID = "SK_ID_CURR"
TARGET = "TARGET"

# Sentinel meaning "not employed" in DAYS_EMPLOYED, and in the previous
# applications' day columns "no date".
DAYS_SENTINEL = 365243
# Applications with this gender code or an income at or above the cap are dropped.
UNKNOWN_GENDER = "XNA"
INCOME_CAP = 20_000_000

DOCUMENT_FLAGS = [f"FLAG_DOCUMENT_{i}" for i in range(2, 22)]
EXT_SOURCES = ["EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3"]
PEER_KEYS = ["ORGANIZATION_TYPE", "NAME_EDUCATION_TYPE", "OCCUPATION_TYPE", "AGE_RANGE", "CODE_GENDER"]

# The eleven application ratios: name, numerator, denominator.
APPLICATION_RATIOS = [
    ("CREDIT_TO_ANNUITY_RATIO", "AMT_CREDIT", "AMT_ANNUITY"),
    ("CREDIT_TO_GOODS_RATIO", "AMT_CREDIT", "AMT_GOODS_PRICE"),
    ("ANNUITY_TO_INCOME_RATIO", "AMT_ANNUITY", "AMT_INCOME_TOTAL"),
    ("CREDIT_TO_INCOME_RATIO", "AMT_CREDIT", "AMT_INCOME_TOTAL"),
    ("INCOME_TO_EMPLOYED_RATIO", "AMT_INCOME_TOTAL", "DAYS_EMPLOYED"),
    ("INCOME_TO_BIRTH_RATIO", "AMT_INCOME_TOTAL", "DAYS_BIRTH"),
    ("EMPLOYED_TO_BIRTH_RATIO", "DAYS_EMPLOYED", "DAYS_BIRTH"),
    ("ID_TO_BIRTH_RATIO", "DAYS_ID_PUBLISH", "DAYS_BIRTH"),
    ("CAR_TO_BIRTH_RATIO", "OWN_CAR_AGE", "DAYS_BIRTH"),
    ("CAR_TO_EMPLOYED_RATIO", "OWN_CAR_AGE", "DAYS_EMPLOYED"),
    ("PHONE_TO_BIRTH_RATIO", "DAYS_LAST_PHONE_CHANGE", "DAYS_BIRTH"),
]

# Columns of little value to the model, dropped from the application block:
# 52 named columns and 17 of the 20 document flags (3, 8 and 18 are kept).
APPLICATION_DROP_COLUMNS = [
    "CNT_CHILDREN", "CNT_FAM_MEMBERS", "HOUR_APPR_PROCESS_START",
    "FLAG_EMP_PHONE", "FLAG_MOBIL", "FLAG_CONT_MOBILE", "FLAG_EMAIL", "FLAG_PHONE",
    "FLAG_OWN_REALTY", "REG_REGION_NOT_LIVE_REGION", "REG_REGION_NOT_WORK_REGION",
    "REG_CITY_NOT_WORK_CITY", "OBS_30_CNT_SOCIAL_CIRCLE", "OBS_60_CNT_SOCIAL_CIRCLE",
    "AMT_REQ_CREDIT_BUREAU_DAY", "AMT_REQ_CREDIT_BUREAU_MON", "AMT_REQ_CREDIT_BUREAU_YEAR",
    "COMMONAREA_MODE", "NONLIVINGAREA_MODE", "ELEVATORS_MODE", "NONLIVINGAREA_AVG",
    "FLOORSMIN_MEDI", "LANDAREA_MODE", "NONLIVINGAREA_MEDI", "LIVINGAPARTMENTS_MODE",
    "FLOORSMIN_AVG", "LANDAREA_AVG", "FLOORSMIN_MODE", "LANDAREA_MEDI",
    "COMMONAREA_MEDI", "YEARS_BUILD_AVG", "COMMONAREA_AVG", "BASEMENTAREA_AVG",
    "BASEMENTAREA_MODE", "NONLIVINGAPARTMENTS_MEDI", "BASEMENTAREA_MEDI",
    "LIVINGAPARTMENTS_AVG", "ELEVATORS_AVG", "YEARS_BUILD_MEDI", "ENTRANCES_MODE",
    "NONLIVINGAPARTMENTS_MODE", "LIVINGAREA_MODE", "LIVINGAPARTMENTS_MEDI",
    "YEARS_BUILD_MODE", "YEARS_BEGINEXPLUATATION_AVG", "ELEVATORS_MEDI", "LIVINGAREA_MEDI",
    "YEARS_BEGINEXPLUATATION_MODE", "NONLIVINGAPARTMENTS_AVG", "HOUSETYPE_MODE",
    "FONDKAPREMONT_MODE", "EMERGENCYSTATE_MODE",
] + [f"FLAG_DOCUMENT_{i}" for i in (2, 4, 5, 6, 7, 9, 10, 11, 12, 13, 14, 15, 16, 17, 19, 20, 21)]


# ---------------------------------------------------------------- transforms

def clean_applications(app: DataFrame) -> DataFrame:
    """Drop the unknown gender code (null passes) and incomes at or above the
    cap (null fails); turn the employment and phone-change sentinels into nulls."""
    keep = (~F.col("CODE_GENDER").eqNullSafe(UNKNOWN_GENDER)) & (F.col("AMT_INCOME_TOTAL") < INCOME_CAP)
    return app.where(keep).withColumns({
        "DAYS_EMPLOYED": null_if("DAYS_EMPLOYED", DAYS_SENTINEL),
        "DAYS_LAST_PHONE_CHANGE": null_if("DAYS_LAST_PHONE_CHANGE", 0),
    })


def document_stats_columns(app: DataFrame) -> dict:
    flags = [c for c in DOCUMENT_FLAGS if c in app.columns]
    return {
        "DOCUMENT_COUNT": row_sum_present(flags).cast("bigint"),
        "NEW_DOC_KURT": row_excess_kurtosis(flags),
    }


def ext_source_columns() -> dict:
    s1, s2, s3 = (F.col(c).cast("double") for c in EXT_SOURCES)
    stats = row_nan_stats(EXT_SOURCES)
    return {
        "EXT_SOURCES_PROD": s1 * s2 * s3,
        "EXT_SOURCES_WEIGHTED": s1 * 2 + s2 + s3 * 3,
        "EXT_SOURCES_MIN": stats["min"],
        "EXT_SOURCES_MAX": stats["max"],
        "EXT_SOURCES_MEAN": stats["mean"],
        "EXT_SOURCES_NANMEDIAN": stats["median"],
        "EXT_SOURCES_VAR": stats["var"],
    }


def ratio_columns() -> dict:
    return {name: safe_divide(num, den) for name, num, den in APPLICATION_RATIOS}


def with_peer_inputs(clean: DataFrame) -> DataFrame:
    """Add the three inputs of the peer statistics to cleaned applications."""
    ext = ext_source_columns()
    return clean.withColumns({
        "AGE_RANGE": age_band("DAYS_BIRTH"),
        "EXT_SOURCES_MEAN": ext["EXT_SOURCES_MEAN"],
        "CREDIT_TO_ANNUITY_RATIO": safe_divide("AMT_CREDIT", "AMT_ANNUITY"),
    })


PEER_STATISTICS = [
    ("GROUP_EXT_SOURCES_MEDIAN", F.median, "EXT_SOURCES_MEAN"),
    ("GROUP_EXT_SOURCES_STD", F.stddev_samp, "EXT_SOURCES_MEAN"),
    ("GROUP_INCOME_MEAN", F.avg, "AMT_INCOME_TOTAL"),
    ("GROUP_INCOME_STD", F.stddev_samp, "AMT_INCOME_TOTAL"),
    ("GROUP_CREDIT_TO_ANNUITY_MEAN", F.avg, "CREDIT_TO_ANNUITY_RATIO"),
    ("GROUP_CREDIT_TO_ANNUITY_STD", F.stddev_samp, "CREDIT_TO_ANNUITY_RATIO"),
    ("GROUP_CREDIT_MEAN", F.avg, "AMT_CREDIT"),
    ("GROUP_ANNUITY_MEAN", F.avg, "AMT_ANNUITY"),
    ("GROUP_ANNUITY_STD", F.stddev_samp, "AMT_ANNUITY"),
]


def peer_statistics(df: DataFrame, keys=PEER_KEYS) -> DataFrame:
    """Nine statistics of each peer group, one row per group.

    Means and standard deviations are one partial aggregate.  The exact
    median comes from value counts and distributed running totals, so a peer
    group holding a large share of all applicants is never gathered in one
    task."""
    keys = list(keys)
    out = group_stats(df, keys, [fn(col).alias(name) for name, fn, col in PEER_STATISTICS if fn is not F.median])
    for name, fn, col in PEER_STATISTICS:
        if fn is F.median:
            out = out.join(exact_group_median(df, keys, col, name), keys, "left")
    return out.select(*keys, *[name for name, _, _ in PEER_STATISTICS])


def add_peer_statistics(df: DataFrame, peers: DataFrame) -> DataFrame:
    """Join the statistics of its peer group to each row; a row with a missing
    key or of an unknown group gets nulls."""
    names = [c for c in peers.columns if c not in PEER_KEYS]
    return df.join(peers, PEER_KEYS, "left").select(*df.columns, *names)


@dataclass
class ApplicationState:
    """What an application's features take from other applications: the codes
    of text values and the statistics of peer groups."""
    codes: DataFrame
    peers: DataFrame


def fit_application_state(app: DataFrame) -> ApplicationState:
    clean = clean_applications(app)
    return ApplicationState(stored(label_codes(clean, string_columns(app), ID), "label-codes"), peer_statistics(with_peer_inputs(clean)))


def application_block(app: DataFrame, state: ApplicationState | None = None) -> DataFrame:
    """The application features: cleaning, document counts and kurtosis, age
    band, external-score statistics, ratios, peer statistics, label codes and
    the drop list, in that order.  Codes and peer statistics come from
    ``state``, or from these applications themselves."""
    state = state or fit_application_state(app)
    clean = clean_applications(app)
    df = clean.withColumns(document_stats_columns(clean))
    df = df.withColumn("AGE_RANGE", age_band("DAYS_BIRTH"))
    df = df.withColumns(ext_source_columns())
    df = df.withColumns(ratio_columns())
    df = add_peer_statistics(df, state.peers)
    df = apply_label_codes(df, state.codes, string_columns(app))
    return df.drop(*[c for c in APPLICATION_DROP_COLUMNS if c in df.columns])


# ---------------------------------------------------------------- jobs

def application_cleaning(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned current applications (all columns)."""
    return clean_applications(read_table(spark, base, "application_train"))


def previous_application_cleaning(spark: SparkSession, base: str) -> DataFrame:
    from riskframe.plans.previous import clean_previous
    return clean_previous(read_table(spark, base, "previous_application"))


def document_flag_stats(spark: SparkSession, base: str) -> DataFrame:
    app = read_table(spark, base, "application_train")
    return app.select(ID, *[v.alias(k) for k, v in document_stats_columns(app).items()])


def age_range(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "application_train").select(ID, age_band("DAYS_BIRTH").alias("AGE_RANGE"))


def ext_source_stats(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "application_train").select(
        ID, *[v.alias(k) for k, v in ext_source_columns().items()])


def application_ratios(spark: SparkSession, base: str) -> DataFrame:
    clean = clean_applications(read_table(spark, base, "application_train"))
    return clean.select(ID, *[v.alias(k) for k, v in ratio_columns().items()])


def peer_group_stats(spark: SparkSession, base: str) -> DataFrame:
    df = with_peer_inputs(clean_applications(read_table(spark, base, "application_train")))
    return add_peer_statistics(df, peer_statistics(df)).select(ID, *[name for name, _, _ in PEER_STATISTICS])


def peer_group_stats_approx(spark: SparkSession, base: str, accuracy: int = 10000) -> DataFrame:
    """Peer-group size, non-missing count and approximate median of the mean
    external score; the quantile sketch merges per task, so no group is ever
    buffered whole."""
    df = with_peer_inputs(clean_applications(read_table(spark, base, "application_train")))
    return group_stats_joined(df, PEER_KEYS, [
        F.count(F.lit(1)).alias("GROUP_SIZE"),
        F.count("EXT_SOURCES_MEAN").alias("GROUP_NON_NULL"),
        F.percentile_approx("EXT_SOURCES_MEAN", 0.5, accuracy).alias("GROUP_EXT_SOURCES_MEDIAN_APPROX"),
    ]).select(ID, "GROUP_SIZE", "GROUP_NON_NULL", "GROUP_EXT_SOURCES_MEDIAN_APPROX")


def label_encoding(spark: SparkSession, base: str) -> DataFrame:
    app = read_table(spark, base, "application_train")
    return label_codes(clean_applications(app), string_columns(app), ID)


def segment_default_rates(spark: SparkSession, base: str) -> DataFrame:
    clean = clean_applications(read_table(spark, base, "application_train"))
    return (clean.withColumn("AGE_RANGE", age_band("DAYS_BIRTH"))
            .groupBy("AGE_RANGE", "CODE_GENDER")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count_if(F.col(TARGET) == 1).alias("defaults"),
                 F.avg("AMT_INCOME_TOTAL").alias("mean_income"))
            .select("AGE_RANGE", "CODE_GENDER", "n", "defaults",
                    (F.col("defaults") / F.col("n")).alias("default_rate"), "mean_income"))


def application_features(spark: SparkSession, base: str) -> DataFrame:
    return application_block(read_table(spark, base, "application_train"))


# ---------------------------------------------------------------- reference SQL (DuckDB, raw tables as views)

_CLEAN_APPLICATIONS = """
SELECT * REPLACE (
    CASE WHEN DAYS_EMPLOYED = 365243 THEN NULL ELSE DAYS_EMPLOYED END AS DAYS_EMPLOYED,
    CASE WHEN DAYS_LAST_PHONE_CHANGE = 0 THEN NULL ELSE DAYS_LAST_PHONE_CHANGE END AS DAYS_LAST_PHONE_CHANGE)
FROM application_train
WHERE CODE_GENDER IS DISTINCT FROM 'XNA' AND AMT_INCOME_TOTAL < 20000000
"""

_AGE_BAND = """CAST(CASE WHEN -DAYS_BIRTH / 365.0 < 27 THEN 1 WHEN -DAYS_BIRTH / 365.0 < 40 THEN 2
    WHEN -DAYS_BIRTH / 365.0 < 50 THEN 3 WHEN -DAYS_BIRTH / 365.0 < 65 THEN 4
    WHEN -DAYS_BIRTH / 365.0 < 99 THEN 5 ELSE 0 END AS INTEGER)"""


def _sql_ratio(num: str, den: str) -> str:
    return f"CASE WHEN {den} = 0 THEN NULL ELSE {num} / {den} END"


CLEANED_APPLICATIONS_SQL = f"""
SELECT SK_ID_CURR, TARGET, CODE_GENDER, AMT_INCOME_TOTAL, DAYS_EMPLOYED, DAYS_LAST_PHONE_CHANGE
FROM ({_CLEAN_APPLICATIONS})
"""

DOCUMENT_FLAG_STATS_SQL = f"""
WITH f AS (
    SELECT SK_ID_CURR, list_filter([{", ".join(DOCUMENT_FLAGS)}], lambda x: x IS NOT NULL) AS l
    FROM application_train)
SELECT SK_ID_CURR,
       CAST(coalesce(list_sum(l), 0) AS BIGINT) AS DOCUMENT_COUNT,
       CASE WHEN len(l) < 4 THEN NULL
            WHEN list_aggregate(l, 'var_pop') = 0 THEN 0.0
            ELSE list_aggregate(l, 'kurtosis') END AS NEW_DOC_KURT
FROM f
"""

AGE_RANGE_SQL = f"SELECT SK_ID_CURR, {_AGE_BAND} AS AGE_RANGE FROM application_train"

EXT_SOURCE_STATS_SQL = """
WITH s AS (
    SELECT SK_ID_CURR, EXT_SOURCE_1 AS s1, EXT_SOURCE_2 AS s2, EXT_SOURCE_3 AS s3,
           list_filter([EXT_SOURCE_1, EXT_SOURCE_2, EXT_SOURCE_3], lambda x: x IS NOT NULL) AS l
    FROM application_train)
SELECT SK_ID_CURR, s1 * s2 * s3 AS EXT_SOURCES_PROD, 2 * s1 + s2 + 3 * s3 AS EXT_SOURCES_WEIGHTED,
       list_min(l) AS EXT_SOURCES_MIN, list_max(l) AS EXT_SOURCES_MAX, list_avg(l) AS EXT_SOURCES_MEAN,
       list_median(l) AS EXT_SOURCES_NANMEDIAN, list_var_pop(l) AS EXT_SOURCES_VAR
FROM s
"""

APPLICATION_RATIOS_SQL = f"""
SELECT SK_ID_CURR, {", ".join(f"{_sql_ratio(n, d)} AS {name}" for name, n, d in APPLICATION_RATIOS)}
FROM ({_CLEAN_APPLICATIONS})
"""

_PEER_INPUTS = f"""
SELECT *, {_AGE_BAND} AS AGE_RANGE,
       list_avg(list_filter([EXT_SOURCE_1, EXT_SOURCE_2, EXT_SOURCE_3], lambda x: x IS NOT NULL)) AS EXT_SOURCES_MEAN,
       {_sql_ratio("AMT_CREDIT", "AMT_ANNUITY")} AS CREDIT_TO_ANNUITY_RATIO
FROM ({_CLEAN_APPLICATIONS})
"""

PEER_GROUP_STATS_SQL = f"""
WITH a AS ({_PEER_INPUTS}),
g AS (
    SELECT ORGANIZATION_TYPE, NAME_EDUCATION_TYPE, OCCUPATION_TYPE, AGE_RANGE, CODE_GENDER,
           median(EXT_SOURCES_MEAN) AS GROUP_EXT_SOURCES_MEDIAN, stddev_samp(EXT_SOURCES_MEAN) AS GROUP_EXT_SOURCES_STD,
           avg(AMT_INCOME_TOTAL) AS GROUP_INCOME_MEAN, stddev_samp(AMT_INCOME_TOTAL) AS GROUP_INCOME_STD,
           avg(CREDIT_TO_ANNUITY_RATIO) AS GROUP_CREDIT_TO_ANNUITY_MEAN,
           stddev_samp(CREDIT_TO_ANNUITY_RATIO) AS GROUP_CREDIT_TO_ANNUITY_STD,
           avg(AMT_CREDIT) AS GROUP_CREDIT_MEAN, avg(AMT_ANNUITY) AS GROUP_ANNUITY_MEAN,
           stddev_samp(AMT_ANNUITY) AS GROUP_ANNUITY_STD
    FROM a
    WHERE ORGANIZATION_TYPE IS NOT NULL AND NAME_EDUCATION_TYPE IS NOT NULL AND OCCUPATION_TYPE IS NOT NULL
      AND CODE_GENDER IS NOT NULL
    GROUP BY ALL)
SELECT a.SK_ID_CURR, g.* EXCLUDE (ORGANIZATION_TYPE, NAME_EDUCATION_TYPE, OCCUPATION_TYPE, AGE_RANGE, CODE_GENDER)
FROM a LEFT JOIN g USING (ORGANIZATION_TYPE, NAME_EDUCATION_TYPE, OCCUPATION_TYPE, AGE_RANGE, CODE_GENDER)
"""

# Text columns of the application table, as the label codes cover them.
APPLICATION_TEXT_COLUMNS = ["NAME_CONTRACT_TYPE", "CODE_GENDER", "FLAG_OWN_CAR", "FLAG_OWN_REALTY",
                            "NAME_TYPE_SUITE", "NAME_INCOME_TYPE", "NAME_EDUCATION_TYPE", "NAME_FAMILY_STATUS",
                            "OCCUPATION_TYPE", "WEEKDAY_APPR_PROCESS_START", "ORGANIZATION_TYPE"]

LABEL_ENCODING_SQL = f"""
WITH c AS (SELECT SK_ID_CURR, {", ".join(APPLICATION_TEXT_COLUMNS)} FROM ({_CLEAN_APPLICATIONS})),
long AS (
    FROM c UNPIVOT INCLUDE NULLS (value FOR column_name IN ({", ".join(APPLICATION_TEXT_COLUMNS)}))),
v AS (SELECT column_name, value, min(SK_ID_CURR) AS first_id, count(*) AS rows FROM long GROUP BY ALL)
SELECT column_name, value,
       CAST(CASE WHEN value IS NULL THEN -1
            ELSE row_number() OVER (PARTITION BY column_name, value IS NULL ORDER BY first_id) - 1 END AS INTEGER) AS code,
       rows
FROM v
"""

SEGMENT_DEFAULT_RATES_SQL = f"""
SELECT {_AGE_BAND} AS AGE_RANGE, CODE_GENDER, count(*) AS n, count(*) FILTER (WHERE TARGET = 1) AS defaults,
       count(*) FILTER (WHERE TARGET = 1) / count(*) AS default_rate, avg(AMT_INCOME_TOTAL) AS mean_income
FROM ({_CLEAN_APPLICATIONS})
GROUP BY 1, 2
"""
