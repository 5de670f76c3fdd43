"""Sources and sinks: CSV written and read back with the declared schemas
gives the same rows; Parquet replace and append behave as tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from tests.compare import assert_same_rows
from tests.conftest import data_dir

from riskframe.sources.schemas import SCHEMAS
from riskframe.sources.sinks import append_table, read_back, replace_table
from riskframe.sources.tables import read_csv_table, read_table


@pytest.mark.parametrize("table", ["application_train", "bureau", "installments_payments", "prediction_logs"])
def test_csv_round_trip_with_declared_schema(spark, table):
    src = read_table(spark, data_dir("odd"), table)
    assert src.schema == SCHEMAS[table]
    path = os.path.join(tempfile.mkdtemp(prefix="run-csv-"), table)
    replace_table(src, path, fmt="csv")
    back = read_csv_table(spark, path, table)
    assert back.schema == SCHEMAS[table]
    assert_same_rows(back.toPandas(), src.toPandas(), rel=1e-12, abs_=1e-12)


def test_replace_then_append(spark):
    src = read_table(spark, data_dir("sf0.001"), "prediction_logs")
    path = os.path.join(tempfile.mkdtemp(prefix="run-sink-"), "log")
    replace_table(src, path)
    replace_table(src, path)
    assert read_back(spark, path).count() == src.count()
    append_table(src, path)
    assert read_back(spark, path).count() == 2 * src.count()
