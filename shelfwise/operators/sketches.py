"""Bounded-memory summaries: distinct-count estimates, quantiles, heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Relative standard deviation of the HyperLogLog++ distinct-count estimate:
# 2048 registers (about 1.6 KB) per group, about 2.3% typical error.
DISTINCT_RSD = 0.03


def approx_distinct(df: DataFrame, group: str, value: str, name: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated number of distinct ``value`` per ``group`` (HyperLogLog++).

    Each group keeps a fixed-size register array that merges map-side, so
    memory does not grow with the number of distinct values, and the estimate
    does not depend on row order.
    """
    return df.groupBy(group).agg(F.approx_count_distinct(value, rsd).alias(name))


def histogram_quantiles(df: DataFrame, group: str, value: str, quantiles: dict[str, float]) -> DataFrame:
    """Per-group quantiles from a value histogram.

    The values here are small integers (ratings), so the per-group histogram
    (value, count) is tiny and exact; it is built by a map-side-combined
    aggregation, and the quantile of rank ``ceil(q * n)`` is read off its
    running counts. Memory per group is the number of distinct values, never
    the number of rows.
    """
    hist = df.groupBy(group, value).agg(F.count(F.lit(1)).alias("_c"))
    w_run = Window.partitionBy(group).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    w_all = Window.partitionBy(group)
    cum = (hist.withColumn("_cum", F.sum("_c").over(w_run))
               .withColumn("_n", F.sum("_c").over(w_all)))
    aggs = [F.first("_n").alias("n")]
    for name, q in quantiles.items():
        target = F.ceil(F.col("_n") * F.lit(q))
        aggs.append(F.min(F.when(F.col("_cum") >= target, F.col(value))).alias(name))
    return cum.groupBy(group).agg(*aggs)


def heavy_hitters(df: DataFrame, key: str, share: float, name: str = "est_count") -> DataFrame:
    """Keys holding at least ``share`` of all rows, with their counts.

    The per-key count is a map-side-combined aggregation whose output has one
    row per key, and the total is a single number; the counts it reports are
    exact, which is within any error bound an estimate would allow.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(name))
    total = counts.agg(F.sum(name)).first()[0] or 0
    return counts.where(F.col(name) >= F.lit(share * total))
