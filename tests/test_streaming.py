"""Streaming jobs resumed from their checkpoints give the batch answer:
no row lost, none counted twice, late rows counted in their own hour."""

from __future__ import annotations

import os
import tempfile

import pandas as pd

from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck

from riskframe.plans.monitoring import HOURLY_REQUEST_METRICS_SQL, SCORE_LOOKUP_SQL
from riskframe.sources.tables import read_table
from riskframe.streaming import request_log


def _split(pdf: pd.DataFrame, folder: str, parts: int, late: int = 0) -> list[str]:
    """Write ``pdf`` as ``parts`` files in time order; the last ``late`` rows
    of each part move to the next part, so they arrive after newer rows."""
    pdf = pdf.sort_values("requested_at").reset_index(drop=True)
    bounds = [round(i * len(pdf) / parts) for i in range(parts + 1)]
    chunks = [pdf.iloc[bounds[i]:bounds[i + 1]] for i in range(parts)]
    for i in range(parts - 1):
        if late:
            moved = chunks[i].tail(late)
            chunks[i] = chunks[i].iloc[:-late]
            chunks[i + 1] = pd.concat([moved, chunks[i + 1]])
    names = []
    for i, c in enumerate(chunks):
        name = os.path.join(folder, f"part-{i:03d}.parquet")
        c.to_parquet(name, index=False)
        names.append(name)
    return names


def test_hourly_metrics_resume_and_count_late_rows(spark):
    base = data_dir("sf0.01")
    logs = read_table(spark, base, "prediction_logs")
    work = tempfile.mkdtemp(prefix="run-stream-")
    staged, source = os.path.join(work, "staged"), os.path.join(work, "source")
    os.makedirs(staged)
    os.makedirs(source)
    files = _split(pd.read_parquet(f"{base}/prediction_logs.parquet"), staged, parts=4, late=3)
    sink, ckpt = os.path.join(work, "sink"), os.path.join(work, "ckpt")
    for f in files[:2]:
        os.rename(f, os.path.join(source, os.path.basename(f)))
    request_log.run_hourly_metrics(spark, source, sink, ckpt, schema=logs.schema, max_files=1)
    for f in files[2:]:
        os.rename(f, os.path.join(source, os.path.basename(f)))
    request_log.run_hourly_metrics(spark, source, sink, ckpt, schema=logs.schema, max_files=1)
    request_log.run_hourly_metrics(spark, source, sink, ckpt, schema=logs.schema, max_files=1)
    got = request_log.read_hourly_metrics(spark, sink).toPandas()
    want = duck(base).execute(HOURLY_REQUEST_METRICS_SQL).df()
    assert_same_rows(got, want, keys=["hour"])


def test_stream_lookup_logs_each_valid_request_once(spark):
    base = data_dir("odd")
    req = read_table(spark, base, "lookup_requests")
    pred = read_table(spark, base, "predictions")
    work = tempfile.mkdtemp(prefix="run-stream-")
    staged, source = os.path.join(work, "staged"), os.path.join(work, "source")
    os.makedirs(staged)
    os.makedirs(source)
    files = _split(pd.read_parquet(f"{base}/lookup_requests.parquet"), staged, parts=3)
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    os.rename(files[0], os.path.join(source, os.path.basename(files[0])))
    request_log.run_score_lookup(spark, source, pred, out, ckpt, schema=req.schema, max_files=1)
    for f in files[1:]:
        os.rename(f, os.path.join(source, os.path.basename(f)))
    request_log.run_score_lookup(spark, source, pred, out, ckpt, schema=req.schema, max_files=1)
    got = request_log.read_score_lookup(spark, out).toPandas()
    want = duck(base).execute(SCORE_LOOKUP_SQL).df()
    assert_same_rows(got, want, keys=["request_id"])
    logged = spark.read.parquet(os.path.join(out, "prediction_logs")).count()
    assert logged == len(want)
    bad = spark.read.parquet(os.path.join(out, "quarantine")).toPandas()
    assert len(bad) + len(want) == req.count() and bad["request_id"].is_unique
