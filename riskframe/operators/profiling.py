"""Column profiles that decide pruning and storage types: missing shares,
the share of the most frequent value, and the narrowest numeric type.

Each profile is one or two distributed aggregates whose result has the size
of the schema, collected to build a small per-column table; no data row
reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, FractionalType, IntegralType, NumericType

from riskframe.functions.numeric import finite_sql, quoted
from riskframe.session import ship_package

FLOAT32_MAX = 3.4028235e38
# Integer storage types from narrowest to widest, with their bounds.
INTEGER_TYPES = [("tinyint", -128, 127), ("smallint", -32768, 32767),
                 ("int", -2147483648, 2147483647), ("bigint", -9223372036854775808, 9223372036854775807)]


def _floating(f) -> bool:
    return isinstance(f.dataType, (DoubleType, FloatType))


def _missing(f) -> str:
    """SQL condition: the value is null, or NaN in a floating column."""
    c = quoted(f.name)
    return f"{c} is null or isnan({c})" if _floating(f) else f"{c} is null"


def _number(f) -> str:
    """SQL of a numeric column without NaN."""
    c = quoted(f.name)
    return f"nullif({c}, double('NaN'))" if _floating(f) else c


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> tuple[int, dict[str, int]]:
    """Rows, and missing rows per column (null, or NaN for floating columns),
    from one aggregate whose result is a single schema-sized row."""
    fields = [f for f in df.schema.fields if columns is None or f.name in set(columns)]
    row = df.agg(F.count(F.lit(1)).alias("_n"),
                 *[F.expr(f"count_if({_missing(f)})").alias(f"_{i}") for i, f in enumerate(fields)]).first()
    return row["_n"], {f.name: row[f"_{i}"] for i, f in enumerate(fields)}


def null_shares(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``column_name, null_share``: missing (null, or NaN for floating
    columns) rows over all rows, for every column of the schema."""
    n, counts = null_counts(df, columns)
    rows = [(c, (k / n) if n else None) for c, k in counts.items()]
    return df.sparkSession.createDataFrame(rows, "column_name string, null_share double")


def _majority(values: np.ndarray) -> tuple:
    """The only value that can fill more than half of ``values``, and by how
    many it outnumbers all others (0: no value does)."""
    middle = np.partition(values, len(values) // 2)[len(values) // 2]
    return middle.item(), max(0, 2 * int((values == middle).sum()) - len(values))


def _profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Profile each column of a partition.  Majorities of two batches are one
    value with both leads, or the one with the greater lead, less the other's."""
    found: dict[int, list] = {}
    for batch in batches:
        for i, column in enumerate(batch.columns):
            part = found.setdefault(i, [i, 0, 0, None, None, None, 0])
            part[1] += len(column)
            part[2] += column.null_count
            if column.null_count == len(column) or pa.types.is_boolean(column.type):
                continue
            values = column.drop_null().to_numpy(zero_copy_only=False)
            low, high = float(values.min()), float(values.max())
            part[3], part[4] = (low, high) if part[3] is None else (min(part[3], low), max(part[4], high))
            value, lead = _majority(values)
            if value == part[5]:
                part[6] += lead
            elif lead > part[6]:
                part[5], part[6] = value, lead - part[6]
            else:
                part[6] -= lead
    rows = [(*part[:5], None if part[5] is None else repr(part[5] + 0), part[6]) for part in found.values()]  # -0.0 + 0 is 0.0
    types = [pa.int32(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.string(), pa.int64()]
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["slot", "n", "missing", "low", "high", "value", "lead"])


def column_profile(df: DataFrame, columns: Sequence[str] | None = None) -> dict:
    """One pass over the table: row count, missing rows per column, and for each
    numeric column its minimum, maximum and ``common``, the only value that can
    fill more than half of its present rows, as text.

    Tables have hundreds of columns, so each partition is profiled by columns,
    and one row per partition and column is aggregated."""
    fields = [f for f in df.schema.fields if columns is None or f.name in set(columns)]
    numeric = [isinstance(f.dataType, NumericType) for f in fields]
    casts = ["bigint" if isinstance(f.dataType, IntegralType) else "double" for f in fields]
    ship_package(df.sparkSession)
    parts = df.select(*[F.expr(f"cast({_number(f)} as {cast}) as _{i}" if number else f"if({_missing(f)}, null, true) as _{i}")
                        for i, (f, number, cast) in enumerate(zip(fields, numeric, casts))]).mapInArrow(
        _profile_batches, "slot int, n long, missing long, low double, high double, value string, lead long")
    # A value with more than half of all rows leads by more than all others together.
    values = parts.groupBy("slot", "value").agg(*[F.expr(e) for e in ("sum(n) as n", "sum(missing) as missing", "min(low) as low", "max(high) as high", "sum(lead) as lead")])
    rows = {r.slot: r for r in values.groupBy("slot").agg(*[F.expr(e) for e in (
        "sum(n) as n", "sum(missing) as missing", "min(low) as low", "max(high) as high", "max_by(value, lead) as value")]).collect()}
    get = lambda i, name, empty=None: getattr(rows[i], name) if i in rows else empty
    return {"rows": get(0, "n", 0),
            "missing": {f.name: get(i, "missing", 0) for i, f in enumerate(fields)},
            "common": {f.name: get(i, "value") for i, f in enumerate(fields) if numeric[i]},
            "range": {f.name: (get(i, "low"), get(i, "high")) for i, f in enumerate(fields) if numeric[i]}}


def storage_type(field, low, high) -> str:
    """The first integer type whose bounds strictly contain the two values, or
    float when a floating column fits in single precision (half precision is
    never chosen)."""
    source = field.dataType.simpleString()
    if low is None:
        return source
    if isinstance(field.dataType, IntegralType):
        return next((name for name, least, most in INTEGER_TYPES if low > least and high < most), source)
    return "float" if low > -FLOAT32_MAX and high < FLOAT32_MAX else "double"


def quasi_constant_columns(df: DataFrame, threshold: float, columns: Sequence[str] | None = None,
                           protected: Iterable[str] = (), profile: dict | None = None) -> list[str]:
    """Columns whose most frequent value (missing counted as one value)
    covers at least ``threshold`` of the rows, decided exactly.

    A numeric column has one candidate, the only value that can fill more than
    half of its present rows; text columns take their candidates from
    ``freqItems``.  One more aggregate counts the candidates exactly."""
    cols = [c for c in (columns or df.columns) if c not in set(protected)]
    if not cols:
        return []
    profile = profile or column_profile(df, cols)
    types = {f.name: f for f in df.schema.fields}
    text = [c for c in cols if not isinstance(types[c].dataType, NumericType)]
    candidates: dict[str, list] = {c: [] for c in cols}
    for c in cols:
        v = profile["common"].get(c)
        if v is not None:
            candidates[c].append(F.lit(v).cast(types[c].dataType))
    if text:
        support = max(1e-4, threshold - 0.01)
        freq = df.select(*[F.col(f"`{c}`").alias(f"_{i}") for i, c in enumerate(text)]) \
            .freqItems([f"_{i}" for i in range(len(text))], support).first()
        for i, c in enumerate(text):
            candidates[c] += [F.lit(v) for v in (freq[f"_{i}_freqItems"] or []) if v is not None]
    aggs, slots = [], []
    for i, c in enumerate(cols):
        for j, v in enumerate(candidates[c]):
            aggs.append(F.count_if(F.col(f"`{c}`") == v).alias(f"_c{i}_{j}"))
            slots.append((c, f"_c{i}_{j}"))
    hits = df.agg(*aggs).first() if aggs else None
    n = profile["rows"]
    top = {c: profile["missing"][c] for c in cols}
    for c, name in slots:
        top[c] = max(top[c], hits[name])
    return [c for c in cols if n and top[c] / n >= threshold]


def top_value_shares(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``column_name, top_share``: rows holding the column's most frequent
    value over all rows; null and NaN count together as one value.

    Columns are unpivoted by type family (integers as bigint, floating values
    as double, text as string), counted per (column, value) with map-side
    partial aggregation, and reduced to the top count per column."""
    fields = [f for f in df.schema.fields if columns is None or f.name in set(columns)]
    families = {"int": [], "float": [], "string": []}
    for f in fields:
        if isinstance(f.dataType, IntegralType):
            families["int"].append(f)
        elif isinstance(f.dataType, FractionalType):
            families["float"].append(f)
        else:
            families["string"].append(f)
    casts = {"int": "bigint", "float": "double", "string": "string"}
    counts = None
    for fam, fs in families.items():
        if not fs:
            continue
        exprs = []
        for i, f in enumerate(fs):
            c = F.col(f"`{f.name}`")
            if fam == "float":
                c = F.when(F.isnan(c), F.lit(None)).otherwise(c)
            exprs.append(c.cast(casts[fam]).alias(f"_{i}"))
        long = df.select(*exprs).unpivot([], [f"_{i}" for i in range(len(fs))], "_slot", "value")
        names = F.create_map(*[x for i, f in enumerate(fs) for x in (F.lit(f"_{i}"), F.lit(f.name))])
        part = (long.groupBy("_slot", "value").count()
                .groupBy("_slot").agg(F.max("count").alias("top"))
                .select(names[F.col("_slot")].alias("column_name"), "top"))
        counts = part if counts is None else counts.unionByName(part)
    spark = df.sparkSession
    if counts is None:
        return spark.createDataFrame([], "column_name string, top_share double")
    n = df.count()
    return counts.select("column_name", (F.col("top") / F.lit(n)).cast("double").alias("top_share"))


def narrow_types(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """``column_name, source_type, min_value, max_value, narrow_type`` for the
    numeric columns: the narrowest type that holds them (``storage_type``)."""
    fields = [f for f in df.schema.fields if isinstance(f.dataType, NumericType)
              and (columns is None or f.name in set(columns))]
    spark = df.sparkSession
    schema = "column_name string, source_type string, min_value double, max_value double, narrow_type string"
    if not fields:
        return spark.createDataFrame([], schema)
    aggs = []
    for i, f in enumerate(fields):
        c = _number(f)
        aggs += [F.expr(f"double(min({c})) as _min{i}"), F.expr(f"double(max({c})) as _max{i}")]
    row = df.agg(*aggs).first()
    rows = []
    for i, f in enumerate(fields):
        lo, hi = row[f"_min{i}"], row[f"_max{i}"]
        rows.append((f.name, f.dataType.simpleString(), lo, hi, storage_type(f, lo, hi)))
    return spark.createDataFrame(rows, schema)


def apply_types(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast columns to the chosen storage types in one projection."""
    return df.select(*[F.expr(f"cast({quoted(c)} as {types[c]}) as {quoted(c)}") if c in types else quoted(c) for c in df.columns])


def clear_nonfinite_columns(df: DataFrame, rename: Sequence[str] | None = None) -> tuple[DataFrame, list[str]]:
    """Clear NaN and infinities in every floating column, in one projection
    that can also rename the columns.  Returns the new frame and the
    floating columns touched."""
    floating = [f.name for f in df.schema.fields if _floating(f)]
    names = list(rename) if rename is not None else df.columns
    cleared = {c: finite_sql(quoted(c)) for c in floating}
    return df.select(*[F.expr(f"{cleared.get(c, quoted(c))} as {quoted(name)}") for c, name in zip(df.columns, names)]), floating
