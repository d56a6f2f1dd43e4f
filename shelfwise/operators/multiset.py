"""Multiset difference that stays balanced when one row is repeated very often."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Copies of one distinct row re-emitted by a single task, at most.
CHUNK_ROWS = 100_000


def except_all(left: DataFrame, right: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Rows of ``left`` minus rows of ``right``, as multisets (like ``exceptAll``).

    Copies are counted per distinct row with a map-side-combined aggregation.
    A distinct row that must be emitted n times is cut into chunks of at most
    ``chunk_rows`` copies, and the chunks are spread round-robin over all
    partitions before being expanded; a line landed millions of times is
    therefore re-emitted by many tasks, not one.
    """
    cols = left.columns
    tagged = (left.select(*cols, F.lit(1).alias("_m"))
                  .unionByName(right.select(*cols, F.lit(-1).alias("_m"))))
    counts = tagged.groupBy(*cols).agg(F.sum("_m").alias("_n")).where(F.col("_n") > 0)
    starts = F.explode(F.sequence(F.lit(0), F.col("_n") - 1, F.lit(chunk_rows).cast("long")))
    chunks = (counts.select(*cols, "_n", starts.alias("_start"))
                    .withColumn("_len", F.least(F.lit(chunk_rows).cast("long"), F.col("_n") - F.col("_start"))))
    partitions = left.sparkSession.sparkContext.defaultParallelism
    spread = chunks.repartition(partitions)
    copies = F.explode(F.array_repeat(F.lit(0), F.col("_len").cast("int")))
    return spread.select(*cols, copies.alias("_copy")).drop("_copy")
