"""Which vectors can be compared, for the jobs on embeddings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.sources.tables import require_columns


def is_finite(vector: Column) -> Column:
    """True for a non-empty vector without null, NaN or infinite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def usable_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``(id, vector)`` of the rows that can be compared, one row per id (its smallest vector)."""
    require_columns(table, [id_col, vector_col], "embeddings")
    rows = table.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    return rows.where(F.col("id").isNotNull() & is_finite(F.col("vector"))).groupBy("id").agg(F.min("vector").alias("vector"))
