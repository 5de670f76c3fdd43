"""Checks of jobs whose results SQL cannot state exactly: user functions
against native plans, approximate bounds, sampling, drift statistics,
encoders, pruning decisions and the assembled feature table."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows
from tests.conftest import data_dir
from riskframe.operators.profiling import quasi_constant_columns, top_value_shares
from riskframe.operators.selection import kth_smallest
from riskframe.operators.windows import running_totals
from riskframe.plans import application, assembly, drift, installments, monitoring, previous, profiles
from riskframe.sources.sinks import stored
from riskframe.sources.tables import read_table

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_user_function_trends_equal_native_trends(spark, folder):
    base = data_dir(folder)
    native = installments.instalment_trends(spark, base).toPandas()
    by_udf = installments.per_group_user_function(spark, base).toPandas()
    assert_same_rows(by_udf, native, keys=["SK_ID_CURR"], rel=1e-7, abs_=1e-7)


@pytest.mark.parametrize("folder", FOLDERS)
def test_feature_names_match_brute_force(spark, folder):
    base = data_dir(folder)
    got = previous.feature_name_sanitizing(spark, base).toPandas()
    prev = pd.read_parquet(f"{base}/previous_application.parquet")
    raw = sorted({f"{c}_{v}" for c in previous.CATEGORY_COLUMNS for v in prev[c].dropna().unique()})
    given, want = set(), {}
    for r in raw:
        import re
        n = re.sub(r"_+", "_", re.sub(r"[^0-9A-Za-z_]+", "_", r)).strip("_") or "feature"
        base_name, i = n, 0
        while n in given:
            i += 1
            n = f"{base_name}_{i}"
        given.add(n)
        want[r] = n
    assert dict(zip(got["raw_name"], got["clean_name"])) == want
    assert got["clean_name"].is_unique


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_approximate_split_within_bounds(spark, folder):
    base = data_dir(folder)
    got = drift.drift_split_approx(spark, base).toPandas().sort_values("SK_ID_CURR")
    ids = got["SK_ID_CURR"].to_numpy()
    n = len(ids)
    ref = (got["side"] == "reference").to_numpy()
    assert abs(ref.mean() - 0.7) <= 0.01 + 1.0 / n
    # monotone: no reference id above a current id
    if ref.any() and (~ref).any():
        assert ids[ref].max() < ids[~ref].min()
    assert ref[: int(math.floor(0.69 * n))].all()
    assert (~ref[int(math.ceil(0.71 * n)):]).all()


@pytest.mark.parametrize("folder", FOLDERS)
def test_approximate_peer_median_within_rank_bounds(spark, folder):
    base = data_dir(folder)
    got = application.peer_group_stats_approx(spark, base).toPandas().set_index("SK_ID_CURR")
    inputs = application.with_peer_inputs(application.clean_applications(
        read_table(spark, base, "application_train"))).toPandas()
    for key, g in inputs.dropna(subset=application.PEER_KEYS).groupby(application.PEER_KEYS):
        vals = np.sort(g["EXT_SOURCES_MEAN"].dropna().to_numpy())
        row = got.loc[g["SK_ID_CURR"].iloc[0]]
        assert row["GROUP_SIZE"] == len(g) and row["GROUP_NON_NULL"] == len(vals)
        if len(vals) == 0:
            assert pd.isna(row["GROUP_EXT_SOURCES_MEDIAN_APPROX"])
            continue
        ranks = np.nonzero(vals == row["GROUP_EXT_SOURCES_MEDIAN_APPROX"])[0] + 1
        mid = (len(vals) + 1) / 2
        assert any(abs(r - mid) <= max(1, 0.01 * len(vals)) for r in ranks)


@pytest.mark.parametrize("folder", FOLDERS)
def test_latency_percentiles_within_rank_bounds(spark, folder):
    base = data_dir(folder)
    got = monitoring.latency_percentiles_approx(spark, base).toPandas()
    logs = pd.read_parquet(f"{base}/prediction_logs.parquet")
    logs["day"] = pd.to_datetime(logs["requested_at"]).dt.date
    for _, row in got.iterrows():
        vals = np.sort(logs.loc[logs["day"] == row["day"], "inference_time_ms"].dropna().to_numpy())
        assert row["requests"] == (logs["day"] == row["day"]).sum()
        for q, col in [(0.5, "p50_ms"), (0.95, "p95_ms"), (0.99, "p99_ms")]:
            ranks = np.nonzero(vals == row[col])[0] + 1
            assert any(abs(r - q * len(vals)) <= max(1, 0.01 * len(vals)) for r in ranks)
        assert row["p50_ms"] <= row["p95_ms"] <= row["p99_ms"]


def test_seeded_sample_is_exact_distinct_and_partition_independent(spark):
    base = data_dir("sf0.1")
    app = read_table(spark, base, "application_train")
    a = drift.seeded_sample(app, ["SK_ID_CURR"], 500, 42).toPandas()
    b = drift.seeded_sample(app.repartition(13), ["SK_ID_CURR"], 500, 42).toPandas()
    assert len(a) == 500 and a["SK_ID_CURR"].is_unique
    assert set(a["SK_ID_CURR"]) == set(b["SK_ID_CURR"])
    src = app.toPandas().set_index("SK_ID_CURR")
    for _, r in a.head(20).iterrows():
        assert src.loc[r["SK_ID_CURR"], "AMT_CREDIT"] == r["AMT_CREDIT"]
    c = drift.seeded_sample(app, ["SK_ID_CURR"], 10 ** 9, 42)
    assert c.count() == app.count()


@pytest.mark.parametrize("folder", FOLDERS)
def test_feature_drift_matches_brute_force(spark, folder):
    base = data_dir(folder)
    got = drift.feature_drift(spark, base).toPandas().set_index("feature")
    app = pd.read_parquet(f"{base}/application_train.parquet").sort_values("SK_ID_CURR")
    n = len(app)
    side = np.array(["reference"] * int(math.floor(0.7 * n)) + ["current"] * (n - int(math.floor(0.7 * n))))
    for col in [c for c in app.columns if c not in ("SK_ID_CURR", "TARGET")]:
        a = app[col][side == "reference"].dropna()
        b = app[col][side == "current"].dropna()
        row = got.loc[col]
        assert row["n_reference"] == len(a) and row["n_current"] == len(b)
        if app[col].dtype == object:
            p = a.value_counts(normalize=True)
            q = b.value_counts(normalize=True)
            idx = p.index.union(q.index)
            p, q = p.reindex(idx, fill_value=0).to_numpy(), q.reindex(idx, fill_value=0).to_numpy()
            m = (p + q) / 2
            div = 0.5 * np.sum(np.where(p > 0, p * np.log2(np.where(p > 0, p, 1) / m), 0)) + \
                0.5 * np.sum(np.where(q > 0, q * np.log2(np.where(q > 0, q, 1) / m), 0))
            assert math.isclose(row["js"], math.sqrt(max(div, 0)), abs_tol=1e-9)
        else:
            grid = np.union1d(a.to_numpy(), b.to_numpy())
            fa = np.searchsorted(np.sort(a.to_numpy()), grid, side="right") / len(a)
            fb = np.searchsorted(np.sort(b.to_numpy()), grid, side="right") / len(b)
            assert math.isclose(row["ks"], np.abs(fa - fb).max(), abs_tol=1e-12)


def test_kth_smallest_matches_sorting(spark):
    rng = np.random.default_rng(7)
    vals = np.concatenate([rng.integers(0, 50, 3000), rng.integers(10 ** 9, 10 ** 9 + 5, 200)]).tolist()
    df = spark.createDataFrame([(int(v),) for v in vals], "v bigint")
    ordered = sorted(vals)
    for k in [1, 2, 1500, 3199, 3200]:
        assert kth_smallest(df, "v", k, buckets=16) == ordered[k - 1]
    assert kth_smallest(df, "v", 3201) is None


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_running_totals_match_cumulative_sums(spark, reuse):
    rng = np.random.default_rng(3)
    n = 300_000
    pdf = pd.DataFrame({"g": rng.choice(["a", "b", "c"], n, p=[0.8, 0.1, 0.1]), "o": rng.permutation(n).astype(float), "x": rng.integers(0, 9, n)})
    before = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        got = running_totals(spark.createDataFrame(pdf).repartition(8), "g", "o", ["x"], partitions=7).toPandas()
    finally:
        spark.conf.set("spark.sql.exchange.reuse", before)
    want = pdf.sort_values(["g", "o"]).assign(cum_x=lambda d: d.groupby("g")["x"].cumsum())
    m = got.merge(want, on=["g", "o"])
    assert len(m) == n and (m["cum_x_x"] == m["cum_x_y"]).all()


@pytest.mark.parametrize("folder", FOLDERS)
def test_fast_quasi_constant_decision_equals_exact_shares(spark, folder):
    app = read_table(spark, data_dir(folder), "application_train")
    exact = top_value_shares(app).toPandas()
    want = sorted(c for c, s in zip(exact["column_name"], exact["top_share"])
                  if s >= 0.99 and c not in ("SK_ID_CURR", "TARGET"))
    got = sorted(quasi_constant_columns(app, 0.99, protected=["SK_ID_CURR", "TARGET"]))
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_schema_narrowing_matches_brute_force(spark, folder):
    base = data_dir(folder)
    got = profiles.schema_narrowing(spark, base).toPandas().set_index("column_name")
    app = pd.read_parquet(f"{base}/application_train.parquet")
    bounds = [("tinyint", -128, 127), ("smallint", -32768, 32767), ("int", -2 ** 31, 2 ** 31 - 1)]
    for col, row in got.iterrows():
        s = app[col].dropna()
        if s.empty:
            assert row["narrow_type"] == row["source_type"]
            continue
        assert row["min_value"] == float(s.min()) and row["max_value"] == float(s.max())
        if row["source_type"] in ("int", "bigint", "smallint", "tinyint"):
            want = next((n for n, lo, hi in bounds if s.min() > lo and s.max() < hi), "bigint")
        else:
            want = "float" if (s.min() > -3.4028235e38 and s.max() < 3.4028235e38) else "double"
        assert row["narrow_type"] == want, col


@pytest.mark.parametrize("folder", FOLDERS)
def test_one_hot_counts_match_value_counts(spark, folder):
    base = data_dir(folder)
    from riskframe.plans.encoding_jobs import one_hot_encoding
    got = one_hot_encoding(spark, base).toPandas()
    for (table, col), g in got.groupby(["table_name", "source_column"]):
        vc = pd.read_parquet(f"{base}/{table}.parquet")[col].value_counts()
        assert dict(zip(g["value"], g["ones"])) == {k: int(v) for k, v in vc.items()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_feature_table_has_one_clean_row_per_applicant(spark, folder):
    base = data_dir(folder)
    out = assembly.feature_table_build(spark, base)
    pdf = out.toPandas()
    cleaned = application.application_cleaning(spark, base).count()
    assert len(pdf) == cleaned and pdf["SK_ID_CURR"].is_unique
    assert len(set(out.columns)) == len(out.columns)
    assert all(c.replace("_", "").isalnum() for c in out.columns)
    num = pdf.select_dtypes("number")
    assert not np.isinf(num.to_numpy(dtype=float)).any()
    # the last two features are added after pruning and are not pruned themselves
    pruned = num.drop(columns=["ANNUITY_CREDIT_RATIO", "DEF_ESCALATION"])
    assert (pruned.isna().mean() <= 0.4).all()
    for c in assembly.FINAL_DROP_COLUMNS:
        assert c not in out.columns
    assert "DEF_ESCALATION" in out.columns and "ANNUITY_CREDIT_RATIO" in out.columns


def test_results_do_not_depend_on_partitioning(spark):
    base = data_dir("odd")
    pay = read_table(spark, base, "installments_payments")
    flags = installments.payment_flags(pay)
    a = installments.trends(flags).toPandas()
    b = installments.trends(installments.payment_flags(pay.repartition(17, "SK_ID_PREV"))).toPandas()
    assert_same_rows(b, a, keys=["SK_ID_CURR"])
    c = installments.last_loan_stats(installments.payment_flags(pay.repartition(5))).toPandas()
    d = installments.last_loan_stats(flags).toPandas()
    assert_same_rows(c, d, keys=["SK_ID_CURR"])


def test_no_python_worker_in_native_plans(spark):
    base = data_dir("odd")
    for job in (installments.instalment_trends, assembly.cross_ratio_features, monitoring.monitoring_metrics):
        plan = job(spark, base)._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "ArrowEvalPython" not in plan


def test_pruning_report_explains_the_built_table(spark):
    base = data_dir("odd")
    report = assembly.feature_pruning_report(spark, base).toPandas()
    built = set(assembly.feature_table_build(spark, base).columns)
    dropped = set(report.loc[report["sparse"] | report["quasi_constant"], "column_name"])
    kept = set(report["column_name"]) - dropped - set(assembly.FINAL_DROP_COLUMNS)
    assert kept == built - {"ANNUITY_CREDIT_RATIO", "DEF_ESCALATION"}
    assert (report.loc[report["sparse"], "null_share"] > 0.4).all()
    assert not report.loc[report["column_name"].isin(["SK_ID_CURR", "TARGET"]), "quasi_constant"].any()


def test_table_shape_names_every_feature_once(spark):
    base = data_dir("odd")
    shape = {r.block: r for r in assembly.feature_table_shape(spark, base).collect()}
    statuses = set(pd.read_parquet(f"{base}/pos_cash_balance.parquet")["NAME_CONTRACT_STATUS"].dropna()) - {"Canceled", "Amortized debt", "XNA"}
    assert {b: r.features for b, r in shape.items() if b != "previous"} == {
        "application": 62, "bureau": 155, "pos": 17 + len(statuses), "instalments": 100, "cards": 58, "cross_ratios": 16}
    names = [n for r in shape.values() for n in r.feature_names]
    assert len(names) == len(set(names)) == sum(r.features for r in shape.values())
    assert all(n.replace("_", "").isalnum() for n in names)


def test_kth_smallest_of_values_across_the_long_range(spark):
    ends = [-2 ** 63, -2 ** 63 + 1, -1, 0, 0, 2 ** 62 + 1, 2 ** 62 + 2, 2 ** 63 - 2, 2 ** 63 - 1]
    df = spark.createDataFrame([(v,) for v in ends], "v long")
    assert [kth_smallest(df, "v", k, buckets=4) for k in range(1, len(ends) + 1)] == ends


def test_block_feature_counts(spark):
    from riskframe.plans import bureau, previous
    base = data_dir("sf0.1")
    b = bureau.bureau_features(spark, base)
    assert len(b.columns) == 1 + 155
    p = previous.previous_application_features(spark, base)
    shares = [c for c in p.columns if c.startswith("PREV_") and c.endswith("_MEAN")
              and any(c.startswith(f"PREV_{k}_") for k in previous.CATEGORY_COLUMNS)]
    assert len(p.columns) - 1 - len(shares) == 182
    assert sum(c.startswith("PREV_LATE_") for c in p.columns) == 10


def test_cleared_cells_are_counted(spark):
    # made-up rows with three non-finite cells
    df = spark.createDataFrame([(float("inf"), 1.0, 1), (float("nan"), float("-inf"), 2), (2.0, None, 3)],
                               "a double, b double, c int")
    observed, obs = assembly.observe_nonfinite(df)
    observed.write.format("noop").mode("overwrite").save()
    assert obs.get["nonfinite_cells"] == 3


def test_blocks_pass_through_joins_whole(spark):
    app = spark.createDataFrame([(1.0, 7), (2.0, 8), (3.0, 7), (4.0, None)], "AMT_CREDIT double, SK_ID_CURR long")
    blocks = {"application": app,
              "loans": spark.createDataFrame([(7, 5, None), (9, 6, "x")], "SK_ID_CURR long, `A b` int, C string"),
              "cards": spark.createDataFrame([(0.5, 8)], "D double, SK_ID_CURR long")}
    wide = assembly.join_blocks(blocks)
    assert wide.columns == ["SK_ID_CURR", "AMT_CREDIT", "A b", "C", "D"]
    assert sorted(map(tuple, wide.collect()), key=lambda r: r[1]) == [
        (7, 1.0, 5, None, None), (8, 2.0, None, None, 0.5), (7, 3.0, 5, None, None), (None, 4.0, None, None, None)]
    plans, widths = [wide._jdf.queryExecution().optimizedPlan()], []
    while plans:
        plan = plans.pop()
        widths += [plan.output().size()] if plan.nodeName() == "Join" else []
        plans += [plan.children().apply(k) for k in range(plan.children().size())]
    assert len(widths) == 2 and max(widths) <= 2 + 2 * 2  # two columns of the application; key and features of each block


def test_stored_tables_have_no_dictionaries(spark):
    kept = stored(spark.range(1000).selectExpr("id % 3 as a", "double(id % 5) as b"), "plain")
    files = [pq.ParquetFile(f.removeprefix("file://")) for f in kept.inputFiles()]
    groups = [f.metadata.row_group(k) for f in files for k in range(f.metadata.num_row_groups)]
    assert groups and not any(g.column(c).has_dictionary_page for g in groups for c in range(2))
    assert kept.groupBy("a").count().count() == 3 and kept.count() == 1000
