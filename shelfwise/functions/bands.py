"""Reader age bands used by the reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Left-closed band edges and their labels: [5,10) is '5-9', ..., [65,100) is
# '65-100'. Age 100 lies in no band although the last label names it.
AGE_EDGES = [5, 10, 18, 25, 35, 50, 65, 100]
AGE_LABELS = ["5-9", "10-17", "18-24", "25-34", "35-49", "50-64", "65-100"]

UNKNOWN_GROUP = "unknown"


def age_group(age) -> Column:
    """Band label of an integer age, null outside every band."""
    a = F.col(age) if isinstance(age, str) else age
    expr = None
    for lo, hi, label in zip(AGE_EDGES, AGE_EDGES[1:], AGE_LABELS):
        cond = (a >= lo) & (a < hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def band_ordinal(group) -> Column:
    """Ordinal 1..7 of a band label, for sorting (as text '5-9' sorts late)."""
    g = F.col(group) if isinstance(group, str) else group
    expr = None
    for i, label in enumerate(AGE_LABELS, start=1):
        expr = F.when(g == label, F.lit(i)) if expr is None else expr.when(g == label, F.lit(i))
    return expr


def band_table(spark: SparkSession) -> DataFrame:
    """The seven bands as a small lookup table (age_group, band)."""
    return spark.createDataFrame(
        [(label, i) for i, label in enumerate(AGE_LABELS, start=1)], "age_group string, band int")
