"""Ranking operators: dense global indices, top-n per group, top-k."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_index(df: DataFrame, order: list[Column], name: str, base: int = 0) -> DataFrame:
    """Add ``name``: the row's position in a total ``order``, counted from ``base``.

    Unlike a window without partitioning, this never moves all rows into one
    task: the rows are range-partitioned on the order and sorted inside each
    partition, each row takes its position inside its partition, and a
    per-partition offset (the sizes of all earlier partitions) is added. The
    offsets table has one row per partition, so broadcasting it is bounded by
    the partition count, not by the data. The positioned rows are checkpointed
    to the shared checkpoint folder first, because positions depend on how
    rows were partitioned and must not be recomputed differently.
    ``order`` must be total (end with a unique column) for the result to be
    deterministic.
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    part = F.spark_partition_id()
    staged = (ranged
              .withColumn("_part", part)
              .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), 33))
              .checkpoint(eager=True))
    sizes = staged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: ordering this small table in one task is cheap.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (staged.join(F.broadcast(offsets), "_part")
                  .withColumn(name, (F.col("_offset") + F.col("_pos") + F.lit(base)).cast("int"))
                  .drop("_part", "_pos", "_offset"))


def top_n_per_group(df: DataFrame, group: list[str], order: list[Column], n: int,
                    rank_col: str = "rnk") -> DataFrame:
    """The first ``n`` rows of each group by ``order``; ties never add rows.

    The filter on ``row_number`` lets Spark insert a group limit before the
    shuffle, so each partition sends at most ``n`` rows per group.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
              .where(F.col(rank_col) <= n)
              .withColumn(rank_col, F.col(rank_col).cast("int")))


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with ranks 1..k.

    ``orderBy().limit()`` plans as a take-ordered that keeps ``k`` rows per
    partition; the ranking window then sees at most ``k`` rows.
    """
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
