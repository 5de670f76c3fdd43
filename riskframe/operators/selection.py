"""Row selection: exact order statistics, seeded samples and key subsets.

``kth_smallest`` finds an exact order statistic without a global sort or a
global window: it narrows a histogram of the column over a few passes, each a
distributed aggregate with a bounded result, until one value is left.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

_BUCKETS = 4096


def kth_smallest(df: DataFrame, col: str, k: int, buckets: int = _BUCKETS):
    """The k-th smallest non-null value of a column of finite numbers (1-based,
    duplicates counted), or None when it has fewer than k values."""
    rows = df.where(F.col(col).isNotNull()).select(F.col(col).alias("v"))
    exact = "decimal(38,0)" if isinstance(rows.schema["v"].dataType, IntegralType) else "double"  # differences of longs overflow
    lo, hi, n = rows.agg(F.min("v"), F.max("v"), F.count("v")).first()
    if n == 0 or k < 1 or k > n:
        return None
    while lo != hi:
        # The ends fall into the first and the last bucket, so every pass narrows the range.
        share = (F.col("v").cast(exact) - F.lit(lo).cast(exact)).cast("double") / F.lit(float(hi - lo))
        hist = (rows.where(F.col("v").between(lo, hi))
                .groupBy(F.least(F.floor(share * buckets), F.lit(buckets - 1)).alias("b"))
                .agg(F.count("v").alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi"))
                .orderBy("b").collect())  # one row per bucket
        for r in hist:
            if k <= r["n"]:
                lo, hi = r["lo"], r["hi"]
                break
            k -= r["n"]
    return lo


def seeded_sample(df: DataFrame, keys: Sequence[str], n: int, seed: int = 42) -> DataFrame:
    """Exactly ``min(n, rows)`` distinct rows, each equally likely, chosen by
    the hash of the row key and the seed, so the choice does not depend on
    partitioning.

    The n-th smallest hash is found exactly and rows are kept by comparison
    with it, so no task holds or sorts the sample, whatever its size."""
    if n <= 0:
        return df.limit(0)
    hashed = df.withColumn("_sample_hash", F.xxhash64(*[F.col(k) for k in keys], F.lit(seed)))
    total = df.count()
    if n >= total:
        return df
    cut = kth_smallest(hashed, "_sample_hash", n)
    below = hashed.where(F.col("_sample_hash") < F.lit(cut))
    need = n - below.count()
    at_cut = hashed.where(F.col("_sample_hash") == F.lit(cut)).orderBy(*keys).limit(need)
    return below.unionByName(at_cut).drop("_sample_hash")
