"""Records at decision days, arrears curves and refreshed history features
equal SQL or a full rebuild."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from riskframe.plans import history_refresh as refresh
from riskframe.plans import loan_history as history
from riskframe.sources.tables import read_table
from riskframe.sources.versions import current_table
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck

CASES = {"record": (history.history_at_decision, history.HISTORY_AT_DECISION_SQL, ["SK_ID_PREV"]),
         "arrears": (history.first_arrears_curve, history.FIRST_ARREARS_CURVE_SQL, ["contract_type", "loan_age"])}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_same_as_sql(spark, name, folder):
    job, sql, keys = CASES[name]
    assert_same_rows(job(spark, data_dir(folder)).toPandas(), duck(data_dir(folder)).execute(sql).df(), keys=keys)


def test_a_month_without_rows_has_no_arrears(spark):
    months = spark.createDataFrame([(1, -9, 0), (1, -5, 3), (1, -2, 0), (2, -4, 0), (3, -1, 7)], "SK_ID_PREV long, MONTHS_BALANCE int, SK_DPD int")
    types = spark.createDataFrame([(1, "Cash loans"), (2, "Cash loans")], "SK_ID_PREV long, NAME_CONTRACT_TYPE string")
    got = {(r.contract_type, r.loan_age): tuple(r)[2:] for r in history.arrears_curve(months, types).collect()}
    assert got == {("Cash loans", 0): (2, 0, 1.0), **{("Cash loans", a): (1, 0, 1.0) for a in (1, 2, 3)}, ("Cash loans", 4): (1, 1, 0.0), (None, 0): (1, 1, 0.0)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_refresh_equals_a_full_rebuild(spark, folder):
    base, path = data_dir(folder), os.path.join(tempfile.mkdtemp(prefix="run-refresh-"), "features")
    tables = {t: read_table(spark, base, t) for t in refresh.BLOCKS}
    full = refresh.history_features(tables).toPandas()
    got = refresh.monthly_feature_refresh(spark, base, path).toPandas()
    assert_same_rows(got, full, keys=["SK_ID_CURR"])
    new = {r.SK_ID_CURR for t, rows in tables.items() for r in rows.where(refresh.LATEST_MONTH[t]).select("SK_ID_CURR").collect()}
    assert set(got[got.refreshed].SK_ID_CURR) == new and 0 < len(new) <= len(got)

    idle = refresh.refresh_history(tables, {t: rows.where(F.lit(False)) for t, rows in tables.items()}, path).toPandas()
    assert not idle.refreshed.any()
    assert_same_rows(idle, full, keys=["SK_ID_CURR"])
    assert_same_rows(current_table(spark, path).toPandas(), full, keys=["SK_ID_CURR"])
