"""Per-group user functions.

A user function maps one group's rows (a pandas frame) to feature rows.
Spark hands each group to one Python call, so a group must fit in a task:
when the function only needs a group's newest rows, ``newest`` preselects
them with a per-task top-k before the shuffle, which bounds every group
however skewed the key is.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame

from riskframe.operators.windows import top_n_per_group
from riskframe.session import ship_package


def apply_per_group(df: DataFrame, key: str | Sequence[str], func: Callable[[pd.DataFrame], pd.DataFrame],
                    schema: str, columns: Sequence[str] | None = None, order: Sequence[Column] | None = None,
                    newest: int | None = None, position_col: str = "_pos", batched: bool = True) -> DataFrame:
    """Apply ``func`` to each group of rows sharing ``key`` and collect its
    output rows.

    With ``newest`` and ``order``, only each group's first ``newest`` rows in
    ``order`` reach the function, with their 1-based position in
    ``position_col``.  The batched path (default) clusters the rows by key,
    sorts each partition by key and hands every group to ``func`` from
    ``mapInPandas`` batches - far less per-group overhead than
    ``applyInPandas`` when groups are small and many; a group split across
    two Arrow batches is carried over and completed."""
    keys = [key] if isinstance(key, str) else list(key)
    if newest is not None:
        if not order:
            raise ValueError("newest needs an order")
        df = top_n_per_group(df, keys, order, newest, position_col)
    if columns is not None:
        keep = list(dict.fromkeys([*keys, *columns, *([position_col] if newest is not None else [])]))
        df = df.select(*keep)
    ship_package(df.sparkSession)
    if not batched:
        return df.groupBy(*keys).applyInPandas(func, schema)
    sort_cols = [*keys, *([position_col] if newest is not None else [])]
    clustered = df.repartition(*keys).sortWithinPartitions(*sort_cols)

    def run(batches):
        carry = None
        for pdf in batches:
            if carry is not None and len(carry):
                pdf = pd.concat([carry, pdf], ignore_index=True)
            if pdf.empty:
                continue
            last = pdf[keys].iloc[-1]
            tail = (pdf[keys] == last).all(axis=1)
            carry, done = pdf[tail], pdf[~tail]
            out = [func(g) for _, g in done.groupby(keys, sort=False)] if len(done) else []
            if out:
                yield pd.concat(out, ignore_index=True)
        if carry is not None and len(carry):
            yield func(carry)
    return clustered.mapInPandas(run, schema)
