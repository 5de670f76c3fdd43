"""The search equals a comparison of every query with every vector."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest

from riskframe.llm import vector_search as vs


def plain_search(rows, asked, k):
    whole = [(i, [math.floor(256 * float(x)) for x in v]) for i, v in rows
             if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = set()
    for own, q in whole:
        if asked(own):
            scores = [(-min(max(sum(a * b for a, b in zip(q, v)), -2**63), 2**63 - 1), i) for i, v in whole if i != own]
            found |= {(own, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)}
    return found


@pytest.mark.parametrize("width, count", [(64, 900), (5, 300), (16, 40), (20, 3)])
def test_equals_all_pairs(spark, monkeypatch, width, count):
    monkeypatch.setattr(vs, "BLOCK_ROWS", 64)
    rng = np.random.default_rng(width)
    centres = rng.normal(size=(12, width))
    vectors = centres[rng.integers(0, 12, count)] + rng.normal(size=(count, width)) * rng.choice([0, 0.1, 1], (count, 1))
    rows = [(k * 5, v.tolist()) for k, v in enumerate(vectors)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(5)
    got = {tuple(r) for r in vs.nearest_neighbours(frame, frame.where("vec_id % 20 = 0"), 5).collect()}
    assert got == plain_search(rows, lambda i: i % 20 == 0, 5)


def test_odd_vectors(spark):
    """Missing, empty, short, huge and non-finite vectors, and a repeated row."""
    rows = [(0, [1.0, -2.0, 0.5]), (1, None), (2, [1.0, None, 3.0]), (3, [float("nan"), 1.0, 1.0]), (4, [float("inf"), 1.0, 1.0]), (5, []),
            (6, [3.0]), (7, [1e300, 1.0, 2.0]), (8, [-1e300, 5.0, 5.0]), (9, [1e7, 1e7, 1e7]), (50, [1e9, -3.0, 2.0]), (51, [0.0, 0.0, 0.0]),
            (None, [1.0, 1.0, 1.0]), (52, [0.0, 0.0, 0.0, 4.0]), (52, [0.0, 0.0, 0.0, 4.0])]
    frame = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, score int")
    got = [tuple(r) for r in vs.nearest_neighbours(frame, frame.where("vec_id % 50 = 0 or vec_id = 7"), 20).collect()]
    assert len(got) == len(set((q, r) for q, r, _, _ in got)) and set(got) == plain_search(rows, lambda i: i in (0, 50, 7), 20)
    assert vs.nearest_neighbours(frame.limit(0), frame).count() == 0 and vs.nearest_neighbours(frame, frame.limit(0)).count() == 0


def test_whole_table(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{base}/embeddings.parquet").collect()]
    assert {tuple(r) for r in vs.neighbours_of_every_fiftieth(spark, base).collect()} == plain_search(rows, lambda i: i % 50 == 0, 5)
