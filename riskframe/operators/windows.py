"""Window-style results: latest rows, newest-k rows, group statistics joined
back to rows, least-squares trends, and distributed running totals.

Newest-k selections use ``row_number() <= k``, which Spark plans as a
``WindowGroupLimit``: each map task keeps only its k best rows per group
before the shuffle, so a key that holds a third of all rows still sends at
most k rows per task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _list(x) -> list:
    return [x] if isinstance(x, (str, Column)) else list(x)


def top_n_per_group(df: DataFrame, keys, order: Sequence[Column], n: int,
                    rank_col: str = "_rank") -> DataFrame:
    """The first ``n`` rows of each group in ``order`` (a total order with its
    tie-breaks), with their 1-based position in ``rank_col``."""
    w = Window.partitionBy(*_list(keys)).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def latest_per_group(df: DataFrame, keys, order: Sequence[Column]) -> DataFrame:
    """One row per group: the first in ``order``."""
    return top_n_per_group(df, keys, order, 1, "_rank").drop("_rank")


def group_stats(df: DataFrame, keys: Sequence[str], aggs: Sequence[Column]) -> DataFrame:
    """Statistics (mean, median, std or sum) of each group, one row per group
    whose keys are all present."""
    complete = F.lit(True)
    for k in keys:
        complete = complete & F.col(k).isNotNull()
    return df.where(complete).groupBy(*keys).agg(*aggs)


def group_stats_joined(df: DataFrame, keys: Sequence[str], aggs: Sequence[Column]) -> DataFrame:
    """Attach group statistics to every row.  Rows with a missing key belong
    to no group and get nulls.

    The statistics are aggregated once per group (partial aggregation before
    the shuffle) and joined back on the keys; AQE turns the join into a
    broadcast only when the measured group table is small.
    """
    keys = list(keys)
    stats = group_stats(df, keys, aggs)
    added = [c for c in stats.columns if c not in keys]
    return df.join(stats, keys, "left").select(*df.columns, *added)


def trend_slopes(df: DataFrame, key: str, order: Sequence[Column], values: Sequence[str],
                 periods: Sequence[int], name: str = "{k}_TREND_{v}") -> DataFrame:
    """Least-squares slope of each value against position over each group's
    first ``k`` rows in ``order`` (position 0 first), for every k in
    ``periods``.  One row gives slope 0; any missing value in the window
    gives null.  One row per group."""
    kmax = max(periods)
    ranked = top_n_per_group(df, key, order, kmax, "_pos").withColumn("_x", (F.col("_pos") - 1).cast("double"))
    aggs = []
    for k in periods:
        inwin = F.col("_x") < k
        n = F.count_if(inwin)
        for v in values:
            y = F.col(v).cast("double")
            missing = F.count_if(inwin & y.isNull())
            slope = F.regr_slope(F.when(inwin, y), F.when(inwin, F.col("_x")))
            aggs.append(F.when(missing > 0, F.lit(None).cast("double"))
                        .when(n == 1, F.lit(0.0))
                        .otherwise(slope)
                        .alias(name.format(k=k, v=v)))
    return ranked.groupBy(key).agg(*aggs)


def running_totals(df: DataFrame, group: str, order: str, values: Sequence[str],
                   partitions: int | None = None) -> DataFrame:
    """Cumulative sums of ``values`` within each ``group`` in ascending
    ``order`` (which must be unique within a group), computed without putting
    a whole group into one task.

    Quantiles of ``order`` over all rows, fixed once, cut each group into parts
    of bounded size; a binary search finds the part of a row.  Each part
    computes local running sums, part totals give offsets, and the offsets are
    joined back.  ``order`` is numeric.
    """
    spark = df.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = df.withColumn("_order", F.col(order).cast("double"))
    edges = sorted(set(placed.approxQuantile("_order", [k / parts for k in range(1, parts)], 0.25 / parts)))
    finite = [e for e in edges if math.isfinite(e)]
    cut = Bucketizer(splits=[-math.inf, *finite, math.inf], inputCol="_order", outputCol="_part", handleInvalid="keep")
    ranged = (cut.transform(placed) if finite else placed.withColumn("_part", F.lit(0.0))).drop("_order")
    w_local = (Window.partitionBy("_part", group).orderBy(order)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = ranged.select("*", *[F.sum(v).over(w_local).alias(f"_local_{v}") for v in values])
    totals = ranged.groupBy("_part", group).agg(*[F.sum(v).alias(f"_tot_{v}") for v in values])
    w_off = (Window.partitionBy(group).orderBy("_part")
             .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select("_part", group, *[F.coalesce(F.sum(f"_tot_{v}").over(w_off), F.lit(0)).alias(f"_off_{v}")
                                              for v in values])
    joined = local.join(offsets, ["_part", group], "left")
    return joined.select(*[c for c in df.columns],
                         *[(F.col(f"_local_{v}") + F.col(f"_off_{v}")).alias(f"cum_{v}") for v in values])


def exact_group_median(df: DataFrame, keys: Sequence[str], value: str, name: str = "median") -> DataFrame:
    """Exact median of ``value`` per group (middle two averaged), one row per
    group with at least one non-missing value.

    Values are counted per (group, value) with partial aggregation, cumulative
    counts come from range-partitioned running totals, and each group's
    middle ranks are located with plain aggregates - so no group's values
    are ever buffered in a single task, however large the group."""
    keys = list(keys)
    cond = F.col(value).isNotNull()
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    v = F.col(value).cast("double")
    rows = df.where(cond).select(F.struct(*keys).alias("_g"), v.alias("_v"))
    counts = rows.groupBy("_g", "_v").agg(F.count(F.lit(1)).alias("_c"))
    totals = counts.groupBy("_g").agg(F.sum("_c").alias("_n"))
    cum = running_totals(counts, "_g", "_v", ["_c"]).join(totals, "_g")
    lower = F.floor((F.col("_n") + 1) / 2)
    upper = F.floor(F.col("_n") / 2) + 1
    med = cum.groupBy("_g").agg(
        F.min(F.when(F.col("cum__c") >= lower, F.col("_v"))).alias("_lo"),
        F.min(F.when(F.col("cum__c") >= upper, F.col("_v"))).alias("_hi"))
    return med.select(*[F.col("_g")[k].alias(k) for k in keys], ((F.col("_lo") + F.col("_hi")) / 2).alias(name))
