"""Property tests: the spec compiler against pandas group-by on random
frames with missing values, and the plan shapes the design relies on."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.conftest import data_dir

from riskframe.operators.aggregates import aggregate_segments_wide
from riskframe.plans import installments

SPEC = {"x": ["min", "max", "mean", "sum", "var", "size", "nunique", "count"]}

rows = st.lists(st.tuples(st.integers(0, 4), st.one_of(st.none(), st.integers(-5, 5).map(float)),
                          st.booleans()), min_size=1, max_size=40)


def _pandas(pdf: pd.DataFrame, seg: bool) -> pd.DataFrame:
    out = {}
    for k, g in pdf.groupby("k"):
        s = g[g["flag"]] if seg else g
        x = s["x"]
        if seg and s.empty:
            out[k] = dict.fromkeys(["min", "max", "mean", "sum", "var", "size", "nunique", "count"])
            continue
        out[k] = {"min": x.min(), "max": x.max(), "mean": x.mean(), "sum": x.sum(), "var": x.var(),
                  "size": len(s), "nunique": x.nunique(), "count": x.count()}
    return pd.DataFrame.from_dict(out, orient="index")


def _same(a, b) -> bool:
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    if b is None or (isinstance(b, float) and math.isnan(b)):
        return False
    return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows)
def test_spec_aggregates_match_pandas(spark, data):
    # random made-up rows: key, value with missing entries, segment flag
    pdf = pd.DataFrame(data, columns=["k", "x", "flag"]).astype({"x": "float64"})
    df = spark.createDataFrame(pdf.astype(object).where(pdf.notna(), None), "k int, x double, flag boolean")
    got = aggregate_segments_wide(df, "k", [("ALL_", None, SPEC), ("SEG_", F.col("flag"), SPEC)]).toPandas()
    got = got.set_index("k")
    for prefix, seg in (("ALL_", False), ("SEG_", True)):
        want = _pandas(pdf, seg)
        for k, row in want.iterrows():
            for func, value in row.items():
                assert _same(got.loc[k, f"{prefix}x_{func.upper()}"], value), (prefix, k, func)


def test_newest_rows_are_limited_before_the_shuffle(spark):
    flags = installments.payment_flags(spark.read.parquet(f"{data_dir('odd')}/installments_payments.parquet"))
    plan = installments.trends(flags)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("WindowGroupLimit") >= 2
