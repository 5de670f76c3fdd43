"""Row-wise statistics over a fixed list of columns, as array expressions.

Each function builds one expression over an array of the values, with at
most one pass of a lambda per row, and needs no Python worker.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _present(cols: Sequence[str]) -> Column:
    return F.array_compact(F.array(*[F.col(c).cast("double") for c in cols]))


def _power_sums(arr: Column, finish) -> Column:
    """One pass over the values accumulating the count and the first four
    power sums of the values shifted by the first one (the shift keeps the
    central moments accurate when the values are large and close together);
    ``finish`` turns the accumulator into the result once per row."""
    shift = F.coalesce(F.try_element_at(arr, F.lit(1)), F.lit(0.0))
    zero = F.struct(F.lit(0.0).alias("n"), F.lit(0.0).alias("s1"), F.lit(0.0).alias("s2"),
                    F.lit(0.0).alias("s3"), F.lit(0.0).alias("s4"))

    def step(acc, x):
        d = x - shift
        return F.struct((acc["n"] + 1).alias("n"), (acc["s1"] + d).alias("s1"), (acc["s2"] + d * d).alias("s2"),
                        (acc["s3"] + d * d * d).alias("s3"), (acc["s4"] + d * d * d * d).alias("s4"))
    return F.aggregate(arr, zero, step, finish)


def _kurtosis(acc) -> Column:
    n, s1, s2, s3, s4 = acc["n"], acc["s1"], acc["s2"], acc["s3"], acc["s4"]
    d2 = s2 - s1 * s1 / n
    d4 = s4 - 4 * s1 * s3 / n + 6 * s1 * s1 * s2 / (n * n) - 3 * s1 * s1 * s1 * s1 / (n * n * n)
    num = n * (n + 1) * (n - 1) * d4
    den = (n - 2) * (n - 3) * d2 * d2
    corr = 3 * (n - 1) * (n - 1) / ((n - 2) * (n - 3))
    return (F.when(n < 4, F.lit(None).cast("double"))
            .when(d2 <= 0, F.lit(0.0))
            .otherwise(num / den - corr))


def row_sum_present(cols: Sequence[str]) -> Column:
    """Sum of the non-missing values (0 when all are missing)."""
    return F.aggregate(_present(cols), F.lit(0.0), lambda acc, x: acc + x)


def row_excess_kurtosis(cols: Sequence[str]) -> Column:
    """Bias-corrected sample excess kurtosis of the non-missing values.

    With n values, mean m and d_k = sum((x - m)^k):
    n(n+1)(n-1) d4 / ((n-2)(n-3) d2^2) - 3(n-1)^2 / ((n-2)(n-3)).
    It is 0 when all values are equal and null when n < 4.
    """
    return _power_sums(_present(cols), _kurtosis)


def row_nan_stats(cols: Sequence[str]) -> dict[str, Column]:
    """Minimum, maximum, mean, median and population variance of the
    non-missing values; all null when every value is missing."""
    arr = _present(cols)
    n = F.size(arr)
    total = F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x)
    mean = total / n
    srt = F.array_sort(arr)
    half = F.floor(n / 2).cast("int")
    median = (F.when(n % 2 == 1, F.try_element_at(srt, half + 1))
              .otherwise((F.try_element_at(srt, half) + F.try_element_at(srt, half + 1)) / 2))
    var = F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + (x - mean) * (x - mean)) / n
    empty = n == 0
    none = F.lit(None).cast("double")
    return {
        "min": F.when(empty, none).otherwise(F.array_min(arr)),
        "max": F.when(empty, none).otherwise(F.array_max(arr)),
        "mean": F.when(empty, none).otherwise(mean),
        "median": F.when(empty, none).otherwise(median),
        "var": F.when(empty, none).otherwise(var),
    }


def age_band(days_birth, bounds: Sequence[float] = (27, 40, 50, 65, 99)) -> Column:
    """Band 1..len(bounds) of the age ``-days_birth / 365`` (years, real
    arithmetic); each bound belongs to the band above it; anything else,
    missing included, is band 0."""
    d = F.col(days_birth) if isinstance(days_birth, str) else days_birth
    age = -d.cast("double") / F.lit(365.0)
    expr = None
    for i, b in enumerate(bounds, start=1):
        expr = F.when(age < b, F.lit(i)) if expr is None else expr.when(age < b, F.lit(i))
    return expr.otherwise(F.lit(0))
