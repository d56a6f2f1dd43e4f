"""Joins of a large table with small tables that were just aggregated."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfwise.session import ensure_checkpoint_dir


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder and read back, for use as one side of a join.

    An aggregate leaves its rows partitioned by its key, and a join by that key builds on this. Adaptive execution then
    can't split the other side, so one very frequent key would keep a single task busy. After a stored side both sides
    are shuffled for the join alone, and frequent keys are split by their measured size, however many there are.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()
