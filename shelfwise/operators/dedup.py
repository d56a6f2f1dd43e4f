"""Keep one row per key: the first by lineage order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_by_lineage(df: DataFrame, key: str, order=("src_file", "src_line")) -> DataFrame:
    """One row per ``key``: the row with the smallest lineage ``order``.

    Written as a ``min`` over a struct that leads with the lineage columns, so
    the aggregate combines map-side before the shuffle: a key with millions of
    lines ships one candidate per partition, never all its lines to one task.
    Rows equal in the lineage columns are copies of one line, so the winner is
    well defined.
    """
    rest = [c for c in df.columns if c != key and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])
    return (df.groupBy(key)
              .agg(F.min(packed).alias("_first"))
              .select(F.col(key), *[F.col(f"_first.{c}").alias(c) for c in list(order) + rest])
              .select(*df.columns))
