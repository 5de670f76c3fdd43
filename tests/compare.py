"""Frame comparison with float tolerance, treating NaN like null."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def _close(a, b, rel, abs_):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def rows_of(pdf: pd.DataFrame, columns) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in pdf[list(columns)].itertuples(index=False, name=None)]


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame, columns=None, keys=None,
                     rel: float = 1e-9, abs_: float = 1e-9) -> None:
    columns = list(columns or want.columns)
    missing = [c for c in columns if c not in got.columns]
    assert not missing, f"missing columns {missing}"
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    order = list(keys) if keys else columns
    idx = [columns.index(k) for k in order] if keys else list(range(len(columns)))
    g = sorted(rows_of(got, columns), key=lambda r: _sort_key([r[i] for i in idx]))
    w = sorted(rows_of(want, columns), key=lambda r: _sort_key([r[i] for i in idx]))
    for rg, rw in zip(g, w):
        for c, a, b in zip(columns, rg, rw):
            assert _close(a, b, rel, abs_), f"column {c}: {a!r} != {b!r} in row {rg} vs {rw}"
