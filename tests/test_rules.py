"""Hand-built rows for the missing-value, division, flag and text rules.
All rows here are made up for the tests."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from riskframe.functions.numeric import clip_at_zero, finite_or_null, flag, ieee_divide, safe_divide
from riskframe.functions.rowwise import age_band, row_excess_kurtosis, row_nan_stats, row_sum_present
from riskframe.operators.windows import running_totals
from riskframe.plans.previous import late_previous_loans


def _one(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_ieee_division_keeps_infinities_and_nulls_zero_over_zero(spark):
    got = _one(spark, [(5.0, 0.0), (-5.0, 0.0), (0.0, 0.0), (None, 1.0), (6.0, 3.0)], "a double, b double",
               ieee_divide("a", "b"))
    assert got[0] == math.inf and got[1] == -math.inf
    assert got[2] is None and got[3] is None and got[4] == 2.0


def test_safe_division_never_infinite(spark):
    got = _one(spark, [(5.0, 0.0), (0.0, 0.0), (None, 1.0), (6.0, 3.0)], "a double, b double", safe_divide("a", "b"))
    assert got == [None, None, None, 2.0]


def test_finite_or_null_clears_nan_and_infinities(spark):
    got = _one(spark, [(float("nan"),), (math.inf,), (-math.inf,), (1.5,), (None,)], "a double", finite_or_null("a"))
    assert got == [None, None, None, 1.5, None]


def test_flags_are_zero_on_missing_and_clip_keeps_missing(spark):
    rows = [(None,), (-3.0,), (0.0,), (4.0,)]
    assert _one(spark, rows, "a double", flag(F.col("a") > 0)) == [0, 0, 0, 1]
    assert _one(spark, rows, "a double", clip_at_zero("a")) == [None, 0.0, 0.0, 4.0]


def test_age_band_edges_belong_to_the_upper_band(spark):
    days = [(-9855.0,), (-9854.0,), (-14600.0,), (-18250.0,), (-23725.0,), (-36135.0,), (None,), (-40000.0,)]
    assert _one(spark, days, "d double", age_band("d")) == [2, 1, 3, 4, 5, 0, 0, 0]


def test_row_kurtosis_rules(spark):
    schema = "a int, b int, c int, d int, e int"
    rows = [(1, 1, 1, 1, 1), (1, 0, None, None, None), (0, 0, 0, 1, 0), (1, 0, 1, 0, None)]
    got = _one(spark, rows, schema, row_excess_kurtosis(["a", "b", "c", "d", "e"]))
    assert got[0] == 0.0 and got[1] is None
    # pandas' bias-corrected kurtosis of [0, 0, 0, 1, 0] is 5.0 and of [1, 0, 1, 0] is -6.0
    assert math.isclose(got[2], 5.0) and math.isclose(got[3], -6.0)


def test_row_sum_skips_missing(spark):
    got = _one(spark, [(None, None), (1, None), (1, 1)], "a int, b int", row_sum_present(["a", "b"]))
    assert got == [0.0, 1.0, 2.0]


def test_row_stats_skip_missing(spark):
    s = row_nan_stats(["a", "b", "c"])
    df = spark.createDataFrame([(None, None, None), (0.2, None, None), (0.2, 0.6, None), (0.1, 0.9, 0.3)],
                               "a double, b double, c double")
    rows = df.select(*[s[k].alias(k) for k in ("min", "max", "mean", "median", "var")]).collect()
    assert all(v is None for v in rows[0])
    assert rows[1]["var"] == 0.0 and rows[1]["median"] == 0.2
    assert math.isclose(rows[2]["median"], 0.4) and math.isclose(rows[2]["var"], 0.04)
    assert math.isclose(rows[3]["median"], 0.3) and math.isclose(rows[3]["mean"], 13 / 30)


# Typed ids as a user might enter them (made up).
ID_CASES = [
    ("", None, "empty"), ("   ", None, "empty"), ("abc", None, "not_digits"), ("123.45", None, "not_digits"),
    ("56586613315", None, "too_large"), ("2147483647", 2147483647, None), ("2147483648", None, "too_large"),
    ("00000000000000000123", 123, None), (" 42\t", 42, None), ("  7\r\n", 7, None), ("+5", None, "not_digits"),
    ("-7", None, "not_digits"), ("1 2", None, "not_digits"), ("１２", None, "not_digits"),
    ("٣", None, "not_digits"), ("0", 0, None), ("999999", 999999, None), ("1e6", None, "not_digits"),
]


def test_running_totals_of_hot_groups(spark):
    rows = [("a", float(k), 1) for k in range(500)] + [("b", v, 2) for v in (float("-inf"), -1e300, 0.0, 250.5, float("inf"))]
    got = running_totals(spark.createDataFrame(rows, "g string, x double, n long"), "g", "x", ["n"], partitions=40).collect()
    assert {(r.g, r.x): r.cum_n for r in got} == {**{("a", float(k)): k + 1 for k in range(500)}, **{("b", r[1]): 2 * k for k, r in enumerate(rows[500:], 1)}}


def test_late_loans_ignore_the_placeholder_day(spark, tmp_path):
    # made-up loans, one with the placeholder for "no date"
    prev = spark.createDataFrame([(1, 9, 365243.0), (2, 9, -50.0), (3, 9, -10.0)], "SK_ID_PREV long, SK_ID_CURR long, DAYS_LAST_DUE_1ST_VERSION double")
    others = {c: F.lit(-5.0) for c in ("DAYS_FIRST_DRAWING", "DAYS_FIRST_DUE", "DAYS_LAST_DUE", "DAYS_TERMINATION", "DAYS_DECISION", "AMT_APPLICATION",
                                       "AMT_CREDIT", "AMT_ANNUITY", "AMT_DOWN_PAYMENT", "CNT_PAYMENT")}
    prev.withColumns(others).withColumn("NAME_CONTRACT_TYPE", F.lit("Cash loans")).write.parquet(f"{tmp_path}/previous_application.parquet")
    spark.createDataFrame([(1, 3.0, 1.0), (2, 3.0, 1.0), (3, 1.0, 1.0)], "SK_ID_PREV long, DAYS_ENTRY_PAYMENT double, DAYS_INSTALMENT double").write.parquet(
        f"{tmp_path}/installments_payments.parquet")
    row = late_previous_loans(spark, str(tmp_path)).first()
    assert (row.PREV_LATE_DAYS_LAST_DUE_1ST_VERSION_MAX, row.PREV_LATE_DAYS_LAST_DUE_1ST_VERSION_MEAN) == (-50.0, -50.0)
