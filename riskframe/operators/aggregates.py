"""Spec-driven aggregation.

An aggregation spec is plain data, ``{column: [function, ...]}``, compiled to
one list of Spark aggregate expressions.  Output columns are named
``<prefix><column>_<FUNCTION>``.  A segment predicate turns the spec into a
conditional aggregate, so that all segments of a block (active and closed
credits, loan types, recent periods) are computed in one pass over the child
table, with map-side partial aggregation before the shuffle.

Semantics follow the source data's conventions:

* ``min max mean var std median`` skip missing values and are null over none;
  ``var`` and ``std`` are sample statistics (null below two values).
* ``sum`` skips missing values and is 0 when all of a group's values are
  missing; ``size`` counts rows; ``count`` counts non-missing values;
  ``nunique`` counts distinct non-missing values.
* With a segment predicate, a group with no row in the segment gets null in
  every output, counts and sums included.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, FractionalType

from riskframe.functions.numeric import finite_sql, quoted

Spec = Mapping[str, Sequence[str]]

_DOUBLE_RESULTS = {"mean", "var", "std", "median", "skew", "kurt", "iqr"}


#: SQL of the functions that need no guard for empty segments.
_PLAIN = {"min": "min({v})", "max": "max({v})", "mean": "avg({v})", "var": "var_samp({v})", "std": "stddev_samp({v})",
          "median": "median({v})", "skew": "skewness({v})", "kurt": "kurtosis({v})", "iqr": "percentile({v}, 0.75) - percentile({v}, 0.25)"}
_COUNTS = {"sum": "coalesce(sum({v}), 0)", "count": "count({v})", "nunique": "count(distinct {v})"}


def _agg_sql(func: str, v: str, where: str | None, unique: bool) -> str:
    if func in _PLAIN:
        return _PLAIN[func].format(v=v)
    if func == "size":
        sql = "count(1)" if where is None else f"count_if({where})"
    elif func in _COUNTS:
        sql = _COUNTS["count" if unique and func == "nunique" else func].format(v=v)
    else:
        raise ValueError(f"unknown aggregate function {func!r}")
    return sql if where is None else f"case when count_if({where}) > 0 then {sql} end"


def spec_aggregates(df: DataFrame, spec: Spec, prefix: str = "", where: str | None = None,
                    upper: bool = True, unique: Iterable[str] = (), clear_nonfinite: bool = True,
                    rename: Callable[[str], str] | None = None,
                    source: Mapping[str, str] | None = None) -> list[Column]:
    """Compile ``spec`` into aggregate columns over ``df``, over the rows that
    the boolean column ``where`` marks, if given.  Each aggregate is one SQL
    expression, so hundreds of them are built quickly.

    Columns absent from ``df`` are skipped.  ``unique`` names columns known to
    be unique per row, whose distinct count is a plain count (no extra
    distinct-aggregation pass).  ``clear_nonfinite`` turns infinite or NaN
    floating results into null, as the final feature table requires.
    ``rename`` maps a spec column to the name used in the output, and
    ``source`` maps a spec column to the input column that feeds it (for a
    block that reads the raw version of a cleaned column).
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    unique = set(unique)
    out: list[Column] = []
    for col, funcs in spec.items():
        src = (source or {}).get(col, col)
        if src not in types:
            continue
        v = quoted(src) if where is None else f"case when {where} then {quoted(src)} end"
        label = rename(col) if rename else col
        for func in funcs:
            e = _agg_sql(func, v, where, src in unique)
            floating = func in _DOUBLE_RESULTS or (
                isinstance(types[src], FractionalType) and func in {"min", "max", "sum"})
            if clear_nonfinite and floating:
                e = finite_sql(e)
            suffix = func.upper() if upper else func
            out.append(F.expr(e).alias(f"{prefix}{label}_{suffix}"))
    return out


def aggregate_spec(df: DataFrame, by: str | Sequence[str], spec: Spec, prefix: str = "",
                   **kwargs) -> DataFrame:
    """``groupBy(by).agg(spec)``: one row per group."""
    by = [by] if isinstance(by, str) else list(by)
    return df.groupBy(*by).agg(*spec_aggregates(df, spec, prefix, **kwargs))


def aggregate_segments_wide(df: DataFrame, by: str | Sequence[str],
                            blocks: Sequence[tuple],
                            **kwargs) -> DataFrame:
    """Several ``(prefix, predicate, spec[, options])`` blocks in one
    conditional aggregate (``options`` are extra ``spec_aggregates`` arguments).

    This is the fused form of running one aggregation per segment and
    joining the results: one scan, one shuffle, one row per group.
    """
    by = [by] if isinstance(by, str) else list(by)
    marks = {f"_segment{k}": block[1] for k, block in enumerate(blocks) if block[1] is not None}
    df = df.withColumns(marks)
    cols: list[Column] = []
    for k, block in enumerate(blocks):
        prefix, spec, where = block[0], block[2], f"_segment{k}" if f"_segment{k}" in marks else None
        extra = block[3] if len(block) > 3 else {}
        cols.extend(spec_aggregates(df, spec, prefix, where=where, **{**kwargs, **extra}))
    return df.groupBy(*by).agg(*cols)


def explode_segments(df: DataFrame, segments: Mapping, name: str = "segment") -> DataFrame:
    """Tag each row with every segment whose predicate it meets, one output
    row per (row, segment); rows in no segment are dropped.  Overlapping
    segments (nested periods) duplicate a row once per segment it falls in."""
    tags = [F.when(pred, F.lit(value)) for value, pred in segments.items()]
    arr = F.filter(F.array(*tags), lambda x: x.isNotNull())
    return df.withColumn(name, F.explode(arr))


def aggregate_segments_long(df: DataFrame, by: str | Sequence[str], segments: Mapping,
                            spec: Spec, name: str = "segment", prefix: str = "",
                            extra: Sequence[Column] = (), **kwargs) -> DataFrame:
    """One row per (group, segment) holding at least one row of the segment."""
    by = [by] if isinstance(by, str) else list(by)
    tagged = explode_segments(df, segments, name)
    return tagged.groupBy(*by, name).agg(*extra, *spec_aggregates(tagged, spec, prefix, **kwargs))


def group_and_merge(base: DataFrame, child: DataFrame, by: str | Sequence[str], spec: Spec,
                    prefix: str, **kwargs) -> DataFrame:
    """Aggregate ``child`` by ``by`` and left-join the result to ``base``."""
    by = [by] if isinstance(by, str) else list(by)
    return base.join(aggregate_spec(child, by, spec, prefix, **kwargs), by, "left")


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    exclude = set(exclude)
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, NumericType) and f.name not in exclude]
