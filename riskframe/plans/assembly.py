"""Assembly of the model-ready feature table and the checks around it:
cross ratios, pruning, per-applicant history counts, orphan child rows and
a coherent debugging extract."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from riskframe.functions.numeric import quoted, safe_divide
from riskframe.functions.text import sanitize_names
from riskframe.operators.profiling import (apply_types, clear_nonfinite_columns, column_profile, quasi_constant_columns,
                                           storage_type)
from riskframe.operators.aggregates import aggregate_segments_wide
from riskframe.operators.selection import kth_smallest
from riskframe.plans.application import application_block, clean_applications
from riskframe.plans.bureau import bureau_block
from riskframe.plans.credit_card import card_block
from riskframe.plans.feature_state import FeatureState, fit_feature_state
from riskframe.plans.installments import installments_block
from riskframe.plans.pos_cash import pos_block
from riskframe.plans.previous import application_ratios, approved, previous_block
from riskframe.session import scratch_path
from riskframe.sources.sinks import read_back, replace_table, stored
from riskframe.sources.tables import read_table

LOG = logging.getLogger(__name__)

ID = "SK_ID_CURR"
TARGET = "TARGET"
RAW_TABLES = ["application_train", "bureau", "bureau_balance", "previous_application",
              "pos_cash_balance", "installments_payments", "credit_card_balance"]
CHILD_TABLES = ["bureau", "previous_application", "pos_cash_balance", "installments_payments",
                "credit_card_balance"]

# Sixteen ratios across sources: name, numerator, denominator.
CROSS_RATIOS = [
    ("BUREAU_INCOME_CREDIT_RATIO", "BUREAU_AMT_CREDIT_SUM_MEAN", "AMT_INCOME_TOTAL"),
    ("BUREAU_ACTIVE_CREDIT_TO_INCOME_RATIO", "BUREAU_ACTIVE_AMT_CREDIT_SUM_SUM", "AMT_INCOME_TOTAL"),
    ("CURRENT_TO_APPROVED_CREDIT_MIN_RATIO", "APPROVED_AMT_CREDIT_MIN", "AMT_CREDIT"),
    ("CURRENT_TO_APPROVED_CREDIT_MAX_RATIO", "APPROVED_AMT_CREDIT_MAX", "AMT_CREDIT"),
    ("CURRENT_TO_APPROVED_CREDIT_MEAN_RATIO", "APPROVED_AMT_CREDIT_MEAN", "AMT_CREDIT"),
    ("CURRENT_TO_APPROVED_ANNUITY_MAX_RATIO", "APPROVED_AMT_ANNUITY_MAX", "AMT_ANNUITY"),
    ("CURRENT_TO_APPROVED_ANNUITY_MEAN_RATIO", "APPROVED_AMT_ANNUITY_MEAN", "AMT_ANNUITY"),
    ("PAYMENT_MIN_TO_ANNUITY_RATIO", "INS_AMT_PAYMENT_MIN", "AMT_ANNUITY"),
    ("PAYMENT_MAX_TO_ANNUITY_RATIO", "INS_AMT_PAYMENT_MAX", "AMT_ANNUITY"),
    ("PAYMENT_MEAN_TO_ANNUITY_RATIO", "INS_AMT_PAYMENT_MEAN", "AMT_ANNUITY"),
    ("CTA_CREDIT_TO_ANNUITY_MAX_RATIO", "APPROVED_CREDIT_TO_ANNUITY_RATIO_MAX", "CREDIT_TO_ANNUITY_RATIO"),
    ("CTA_CREDIT_TO_ANNUITY_MEAN_RATIO", "APPROVED_CREDIT_TO_ANNUITY_RATIO_MEAN", "CREDIT_TO_ANNUITY_RATIO"),
    ("DAYS_DECISION_MEAN_TO_BIRTH", "APPROVED_DAYS_DECISION_MEAN", "DAYS_BIRTH"),
    ("DAYS_CREDIT_MEAN_TO_BIRTH", "BUREAU_DAYS_CREDIT_MEAN", "DAYS_BIRTH"),
    ("DAYS_DECISION_MEAN_TO_EMPLOYED", "APPROVED_DAYS_DECISION_MEAN", "DAYS_EMPLOYED"),
    ("DAYS_CREDIT_MEAN_TO_EMPLOYED", "BUREAU_DAYS_CREDIT_MEAN", "DAYS_EMPLOYED"),
]

# Features removed at the end of the build (redundant with kept ones).
FINAL_DROP_COLUMNS = [
    "AMT_CREDIT", "EXT_SOURCES_MEAN", "DAYS_EMPLOYED", "EXT_SOURCES_MIN",
    "INCOME_TO_EMPLOYED_RATIO", "AMT_ANNUITY", "AMT_GOODS_PRICE",
    "EXT_SOURCES_NANMEDIAN", "EMPLOYED_TO_BIRTH_RATIO", "AGE_RANGE",
    "REGION_RATING_CLIENT_W_CITY", "DAYS_LAST_PHONE_CHANGE", "INCOME_TO_BIRTH_RATIO",
    "DEF_60_CNT_SOCIAL_CIRCLE", "ID_TO_BIRTH_RATIO", "NEW_DOC_KURT", "GROUP_ANNUITY_MEAN",
]

# Features that the finished table adds to the assembled one.
LAST_FEATURES = ["ANNUITY_CREDIT_RATIO", "DEF_ESCALATION"]

SPARSE_LIMIT = 0.4
QUASI_CONSTANT_LIMIT = 0.99
PROTECTED = [ID, TARGET]


def read_raw_tables(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    return {t: read_table(spark, base, t) for t in RAW_TABLES}


def rows_of(applications: DataFrame, t: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The given applications and every child row that belongs to them
    (monthly balances through the kept credits)."""
    ids = applications.select(ID)
    parts = {"application_train": applications, **{c: t[c].join(ids, ID, "left_semi").select(*t[c].columns) for c in CHILD_TABLES}}
    balances, credits = t["bureau_balance"], parts["bureau"].select("SK_ID_BUREAU").where("SK_ID_BUREAU is not null")
    return {**parts, "bureau_balance": balances.join(credits, "SK_ID_BUREAU", "left_semi").select(*balances.columns)}


def cross_ratios(df: DataFrame) -> DataFrame:
    """The sixteen cross-source ratios; missing inputs or zero denominators
    give null and no ratio is infinite."""
    return df.withColumns({name: safe_divide(num, den) for name, num, den in CROSS_RATIOS
                           if num in df.columns and den in df.columns})


def feature_blocks(t: dict[str, DataFrame], state: FeatureState | None = None) -> dict[str, DataFrame]:
    """The features that each source gives, one row per applicant in each
    block, from the raw tables by name.  What a row takes from others comes
    from ``state``, or from these tables."""
    state = state or fit_feature_state(t)
    pay = t["installments_payments"]
    return {
        "application": application_block(t["application_train"], state.applications),
        "bureau": bureau_block(t["bureau"], t["bureau_balance"], state.credits),
        "previous": previous_block(t["previous_application"], pay, categories=state.loan_categories),
        "pos": pos_block(t["pos_cash_balance"], state.loan_statuses),
        "instalments": installments_block(pay),
        "cards": card_block(t["credit_card_balance"]),
    }


def join_blocks(blocks: dict[str, DataFrame]) -> DataFrame:
    """One row per cleaned application, left-joined to the other blocks, with
    the cross ratios.

    The features of a block pass through the joins as one struct, so no join
    copies hundreds of columns one by one."""
    df, *others = blocks.values()
    columns = [ID, *[quoted(c) for c in df.columns if c != ID]]
    for k, block in enumerate(others):
        features = [quoted(c) for c in block.columns if c != ID]
        df = df.join(block.select(ID, F.struct(*features).alias(f"_block{k}")), ID, "left")
        columns += [f"_block{k}.{c}" for c in features]
    return cross_ratios(df.select(*columns))


def assemble(t: dict[str, DataFrame], state: FeatureState | None = None) -> DataFrame:
    """The feature table before columns are dropped, stored by columns: names
    are clean, no value is infinite, and the last two features are added.

    Each block is stored first, so the join reads plain tables and no plan
    spans all sources."""
    wide = join_blocks({name: stored(block, f"{name}-features") for name, block in feature_blocks(t, state).items()})
    observed, observation = observe_nonfinite(wide)
    df, _ = clear_nonfinite_columns(observed, rename=sanitize_names(wide.columns, case_insensitive=True))
    annuity_share = safe_divide("GROUP_ANNUITY_MEAN", "GROUP_CREDIT_MEAN")
    escalation = F.col("DEF_60_CNT_SOCIAL_CIRCLE") - F.col("DEF_30_CNT_SOCIAL_CIRCLE")
    df = stored(df.withColumns(dict(zip(LAST_FEATURES, (annuity_share, escalation)))), "feature-table")
    LOG.info("feature table: %s infinite or NaN cells cleared", observation.get.get("nonfinite_cells"))
    return df


def table_shape(spark: SparkSession, blocks: dict[str, DataFrame]) -> DataFrame:
    """Per block, how many features it gives to the table and their cleaned
    names in table order.  Only schemas are read here, and no row is joined."""
    wide = join_blocks(blocks)
    clean = dict(zip(wide.columns, sanitize_names(wide.columns, case_insensitive=True)))
    names = {block: [c for c in df.columns if c not in PROTECTED] for block, df in blocks.items()}
    given = {c for columns in names.values() for c in columns}
    names["cross_ratios"] = [c for c in wide.columns if c not in given and c not in PROTECTED]
    rows = [(block, len(columns), [clean[c] for c in columns]) for block, columns in names.items()]
    return spark.createDataFrame(rows, "block string, features bigint, feature_names array<string>")


def finish(df: DataFrame, narrow: bool = True, prune: bool = True) -> DataFrame:
    """Drop sparse, quasi-constant and redundant columns of the assembled table
    and store numbers in the narrowest type.  One profile of the stored table
    decides both."""
    profile = column_profile(df)
    drop = {*FINAL_DROP_COLUMNS}
    if prune:
        sparse, quasi = pruning_decisions(df, profile)
        drop.update(sparse, quasi)
    out = df.drop(*drop)
    if not narrow:
        return out
    fields = {f.name: f for f in out.schema.fields}
    return apply_types(out, {c: storage_type(fields[c], *ends) for c, ends in profile["range"].items() if c in fields})


def observe_nonfinite(df: DataFrame):
    """Attach an observation counting the infinite or NaN cells of the
    floating columns; it is filled by the first action on the frame, at no
    extra pass."""
    cells = [f"if(abs({quoted(f.name)}) >= double('infinity'), 1, 0)" for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))] or ["0"]
    while len(cells) > 1:  # added in pairs, as one long sum would nest too deeply
        cells = [f"({' + '.join(cells[k:k + 2])})" for k in range(0, len(cells), 2)]
    observation = Observation("cleared")
    return df.withColumn("_cells", F.expr(cells[0])).observe(observation, F.sum("_cells").alias("nonfinite_cells")).drop("_cells"), observation


def pruning_decisions(df: DataFrame, profile: dict) -> tuple[list[str], list[str]]:
    """Columns dropped as sparse (more than 40 % missing) and, among the rest,
    as quasi-constant (one value on at least 99 % of rows).  The last two
    features always stay."""
    n = profile["rows"]
    judged = [c for c in df.columns if c not in LAST_FEATURES]
    sparse = [c for c in judged if n and profile["missing"][c] / n > SPARSE_LIMIT]
    kept = [c for c in judged if c not in sparse]
    return sparse, quasi_constant_columns(df, QUASI_CONSTANT_LIMIT, kept, protected=PROTECTED, profile=profile)


def pruning_report(df: DataFrame) -> DataFrame:
    """Per column of the assembled table: missing share and which pruning rule
    drops it."""
    profile = column_profile(df)
    sparse, quasi = pruning_decisions(df, profile)
    n = profile["rows"]
    rows = [(c, (profile["missing"][c] / n) if n else None, c in sparse, c in quasi) for c in df.columns if c not in LAST_FEATURES]
    return df.sparkSession.createDataFrame(rows, "column_name string, null_share double, sparse boolean, quasi_constant boolean")


def history_counts(app: DataFrame, children: dict[str, DataFrame]) -> DataFrame:
    """Rows each child table holds per applicant (0 when none).  The child
    keys are tagged with their table and unioned, so one partial aggregate
    and one join to the applicants cover all five tables."""
    names = {"bureau": "bureau_rows", "previous_application": "previous_rows", "pos_cash_balance": "pos_rows",
             "installments_payments": "instalment_rows", "credit_card_balance": "card_rows"}
    keys = None
    for i, table in enumerate(names):
        part = children[table].select(ID, F.lit(i).alias("_t"))
        keys = part if keys is None else keys.unionByName(part)
    counts = keys.groupBy(ID).agg(*[F.count_if(F.col("_t") == i).alias(col) for i, col in enumerate(names.values())])
    out = app.select(ID).join(counts, ID, "left").select(
        ID, *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in names.values()])
    none = None
    for col in names.values():
        c = F.col(col) == 0
        none = c if none is None else none & c
    return out.withColumn("no_history", none)


def orphan_counts(parent: DataFrame, child: DataFrame, key: str, name: str) -> DataFrame:
    """Child rows whose key is missing or absent from the parent.  The child
    is first reduced to one row per key (partial aggregation), so the join
    with the parent's distinct keys moves keys, not rows."""
    keys = parent.select(key).where(F.col(key).isNotNull()).distinct().withColumn("_known", F.lit(True))
    per_key = child.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    tagged = per_key.join(keys, key, "left")
    orphan = F.col("_known").isNull()
    return tagged.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum(F.when(orphan, F.col("_rows"))), F.lit(0)).alias("orphan_rows"),
        F.count_if(orphan & F.col(key).isNotNull()).alias("orphan_keys"),
    ).select(F.lit(name).alias("table_name"), F.col("rows").cast("bigint"), F.col("orphan_rows").cast("bigint"),
             "orphan_keys")


# ---------------------------------------------------------------- jobs

def cross_ratio_features(spark: SparkSession, base: str) -> DataFrame:
    """The cross ratios per cleaned application, from the bureau,
    approved-loan and instalment aggregates they need."""
    t = read_raw_tables(spark, base)
    app = clean_applications(t["application_train"]).withColumn(
        "CREDIT_TO_ANNUITY_RATIO", safe_divide("AMT_CREDIT", "AMT_ANNUITY"))
    bur = aggregate_segments_wide(t["bureau"], ID, [
        ("BUREAU_", None, {"AMT_CREDIT_SUM": ["mean"], "DAYS_CREDIT": ["mean"]}),
        ("BUREAU_ACTIVE_", F.col("CREDIT_ACTIVE") == "Active", {"AMT_CREDIT_SUM": ["sum"]})])
    prev = application_ratios(t["previous_application"])
    appr = aggregate_segments_wide(prev, ID, [("APPROVED_", approved(), {
        "AMT_CREDIT": ["min", "max", "mean"], "AMT_ANNUITY": ["max", "mean"],
        "CREDIT_TO_ANNUITY_RATIO": ["max", "mean"], "DAYS_DECISION": ["mean"]})])
    ins = t["installments_payments"].groupBy(ID).agg(
        F.min("AMT_PAYMENT").alias("INS_AMT_PAYMENT_MIN"), F.max("AMT_PAYMENT").alias("INS_AMT_PAYMENT_MAX"),
        F.avg("AMT_PAYMENT").alias("INS_AMT_PAYMENT_MEAN"))
    df = app.join(bur, ID, "left").join(appr, ID, "left").join(ins, ID, "left")
    return cross_ratios(df).select(ID, *[name for name, _, _ in CROSS_RATIOS])


def credit_to_income_exposure(spark: SparkSession, base: str) -> DataFrame:
    return cross_ratio_features(spark, base).select(
        ID, "BUREAU_INCOME_CREDIT_RATIO", "BUREAU_ACTIVE_CREDIT_TO_INCOME_RATIO",
        "CURRENT_TO_APPROVED_CREDIT_MIN_RATIO", "CURRENT_TO_APPROVED_CREDIT_MAX_RATIO",
        "CURRENT_TO_APPROVED_CREDIT_MEAN_RATIO")


def feature_table_build(spark: SparkSession, base: str, narrow: bool = True, prune: bool = True) -> DataFrame:
    return finish(assemble(read_raw_tables(spark, base)), narrow=narrow, prune=prune)


def feature_table_shape(spark: SparkSession, base: str) -> DataFrame:
    """The features that each source gives to the assembled table, before
    sparse and quasi-constant ones are dropped: the input schema to pin for a
    model."""
    return table_shape(spark, feature_blocks(read_raw_tables(spark, base)))


def feature_pruning_report(spark: SparkSession, base: str) -> DataFrame:
    """Which columns of the assembled feature table the build keeps, and why
    the others go: the pruning rules applied to the unpruned table."""
    return pruning_report(assemble(read_raw_tables(spark, base)))


def applicant_history_counts(spark: SparkSession, base: str) -> DataFrame:
    t = read_raw_tables(spark, base)
    return history_counts(t["application_train"], t)


def orphan_child_rows(spark: SparkSession, base: str) -> DataFrame:
    t = read_raw_tables(spark, base)
    parts = [orphan_counts(t["application_train"], t[c], ID, c) for c in CHILD_TABLES]
    parts.append(orphan_counts(t["bureau"], t["bureau_balance"], "SK_ID_BUREAU", "bureau_balance"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def extract_subset(spark: SparkSession, tables: dict[str, DataFrame], n: int, out_dir: str) -> DataFrame:
    """Write the applicants with the ``n`` smallest ids and every child row
    that belongs to them (bureau_balance through the kept credits), each
    table with its source schema; return the rows written per table."""
    app = tables["application_train"]
    cut = kth_smallest(app, ID, n)
    kept = app if cut is None else app.where(F.col(ID) <= F.lit(cut))
    below = {name: df if cut is None or ID not in df.columns else df.where(F.col(ID) <= F.lit(cut)) for name, df in tables.items()}  # pruned at the scan
    parts = rows_of(kept, below)
    counts = []
    for name in RAW_TABLES:
        path = f"{out_dir}/{name}.parquet"
        replace_table(parts[name], path)
        counts.append(read_back(spark, path).agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(name).alias("table_name"), "rows"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def debug_subset(spark: SparkSession, base: str, n: int = 30_000) -> DataFrame:
    return extract_subset(spark, read_raw_tables(spark, base), n, scratch_path(spark, "debug_subset"))


# ---------------------------------------------------------------- reference SQL (DuckDB, raw tables as views)

_HISTORY_COUNTS = f"""
SELECT a.SK_ID_CURR,
       {", ".join(f"coalesce((SELECT count(*) FROM {t} c WHERE c.SK_ID_CURR = a.SK_ID_CURR), 0) AS {n}"
                  for t, n in [("bureau", "bureau_rows"), ("previous_application", "previous_rows"),
                               ("pos_cash_balance", "pos_rows"), ("installments_payments", "instalment_rows"),
                               ("credit_card_balance", "card_rows")])}
FROM application_train a
"""

APPLICANT_HISTORY_COUNTS_SQL = f"""
SELECT *, bureau_rows = 0 AND previous_rows = 0 AND pos_rows = 0 AND instalment_rows = 0 AND card_rows = 0
          AS no_history
FROM ({_HISTORY_COUNTS})
"""

ORPHAN_CHILD_ROWS_SQL = " UNION ALL ".join(
    f"""SELECT '{child}' AS table_name, count(*) AS rows,
       count(*) FILTER (WHERE c.{key} IS NULL OR c.{key} NOT IN (SELECT {key} FROM {parent} WHERE {key} IS NOT NULL))
           AS orphan_rows,
       count(DISTINCT c.{key}) FILTER (WHERE c.{key} NOT IN (SELECT {key} FROM {parent} WHERE {key} IS NOT NULL))
           AS orphan_keys
FROM {child} c"""
    for child, parent, key in [(t, "application_train", "SK_ID_CURR") for t in CHILD_TABLES]
    + [("bureau_balance", "bureau", "SK_ID_BUREAU")])

CREDIT_TO_INCOME_EXPOSURE_SQL = """
WITH a AS (SELECT * FROM application_train
           WHERE CODE_GENDER IS DISTINCT FROM 'XNA' AND AMT_INCOME_TOTAL < 20000000),
b AS (SELECT SK_ID_CURR, avg(AMT_CREDIT_SUM) AS mean_credit,
             CASE WHEN count(*) FILTER (WHERE CREDIT_ACTIVE = 'Active') > 0
                  THEN coalesce(sum(AMT_CREDIT_SUM) FILTER (WHERE CREDIT_ACTIVE = 'Active'), 0) END AS active_sum
      FROM bureau GROUP BY SK_ID_CURR),
p AS (SELECT SK_ID_CURR, min(AMT_CREDIT) AS mn, max(AMT_CREDIT) AS mx, avg(AMT_CREDIT) AS av
      FROM previous_application WHERE NAME_CONTRACT_STATUS = 'Approved' GROUP BY SK_ID_CURR)
SELECT a.SK_ID_CURR,
       CASE WHEN a.AMT_INCOME_TOTAL = 0 THEN NULL ELSE b.mean_credit / a.AMT_INCOME_TOTAL END AS BUREAU_INCOME_CREDIT_RATIO,
       CASE WHEN a.AMT_INCOME_TOTAL = 0 THEN NULL ELSE b.active_sum / a.AMT_INCOME_TOTAL END
           AS BUREAU_ACTIVE_CREDIT_TO_INCOME_RATIO,
       CASE WHEN a.AMT_CREDIT = 0 THEN NULL ELSE p.mn / a.AMT_CREDIT END AS CURRENT_TO_APPROVED_CREDIT_MIN_RATIO,
       CASE WHEN a.AMT_CREDIT = 0 THEN NULL ELSE p.mx / a.AMT_CREDIT END AS CURRENT_TO_APPROVED_CREDIT_MAX_RATIO,
       CASE WHEN a.AMT_CREDIT = 0 THEN NULL ELSE p.av / a.AMT_CREDIT END AS CURRENT_TO_APPROVED_CREDIT_MEAN_RATIO
FROM a LEFT JOIN b USING (SK_ID_CURR) LEFT JOIN p USING (SK_ID_CURR)
"""

DEBUG_SUBSET_SQL = """
WITH kept AS (SELECT SK_ID_CURR FROM application_train ORDER BY SK_ID_CURR LIMIT 30000),
credits AS (SELECT SK_ID_BUREAU FROM bureau SEMI JOIN kept USING (SK_ID_CURR))
SELECT 'application_train' AS table_name, (SELECT count(*) FROM application_train SEMI JOIN kept USING (SK_ID_CURR)) AS rows
UNION ALL SELECT 'bureau', (SELECT count(*) FROM bureau SEMI JOIN kept USING (SK_ID_CURR))
UNION ALL SELECT 'bureau_balance', (SELECT count(*) FROM bureau_balance SEMI JOIN credits USING (SK_ID_BUREAU))
UNION ALL SELECT 'previous_application', (SELECT count(*) FROM previous_application SEMI JOIN kept USING (SK_ID_CURR))
UNION ALL SELECT 'pos_cash_balance', (SELECT count(*) FROM pos_cash_balance SEMI JOIN kept USING (SK_ID_CURR))
UNION ALL SELECT 'installments_payments', (SELECT count(*) FROM installments_payments SEMI JOIN kept USING (SK_ID_CURR))
UNION ALL SELECT 'credit_card_balance', (SELECT count(*) FROM credit_card_balance SEMI JOIN kept USING (SK_ID_CURR))
"""
