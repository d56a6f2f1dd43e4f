"""The chunked multiset difference equals Spark's exceptAll, also for heavily repeated rows."""

from __future__ import annotations

from collections import Counter

from shelfwise.operators.multiset import except_all


def test_matches_except_all_with_nulls_and_hot_row(spark):
    left_rows = [(1, "a"), (1, "a"), (2, None), (2, None), (3, "c")] + [(9, "hot")] * 2500
    right_rows = [(1, "a"), (2, None), (4, "d"), (9, "hot")]
    left = spark.createDataFrame(left_rows, "k int, v string")
    right = spark.createDataFrame(right_rows, "k int, v string")
    got = Counter(tuple(r) for r in except_all(left, right, chunk_rows=300).collect())
    want = Counter(tuple(r) for r in left.exceptAll(right).collect())
    assert got == want and got[(9, "hot")] == 2499


def test_empty_difference(spark):
    df = spark.createDataFrame([(1,)], "k int")
    assert except_all(df, df).count() == 0
