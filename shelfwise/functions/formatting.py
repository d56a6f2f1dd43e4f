"""Printed labels for chart data."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def decimal_label(value: str | Column, decimals: int = 2) -> Column:
    """A mean printed with exactly ``decimals`` decimals; null stays null.

    Rounding works on the double's exact binary value with ties to the even
    digit (with two decimals 7.125 gives '7.12' and 10 gives '10.00'), which
    Java's formatter does not do; the labels are few (one per charted value),
    so a vectorised Python helper is cheap here.
    """
    @F.pandas_udf(T.StringType())
    def printed(values: pd.Series) -> pd.Series:
        return values.map(lambda v: None if pd.isna(v) else format(float(v), f".{decimals}f"))

    return printed(value)
