"""Month by month tests of a recommender."""

from __future__ import annotations

import datetime as dt

from shelfwise.plans.backtest import backtest_recommender, months_from


def test_a_month_is_tested_on_earlier_ratings_only(spark):
    # Made up for the test: February knows readers 1 and 2 and book a; March has no ratings; one file has no date.
    rows = [(1, "a", 8, "r/2026-01-05/x.csv"), (2, "a", 4, "r/2026-01-31/x.csv"), (2, "a", 4, "r/2026-01-31/x.csv"),
            (1, "a", 8, "r/2026-02-01/x.csv"), (1, "a", 8, "r/2026-02-01/x.csv"), (3, "a", 8, "r/2026-02-02/x.csv"),
            (1, "b", 8, "r/2026-02-03/x.csv"), (1, "a", 8, "r/undated.csv")]
    silver = spark.createDataFrame(rows, "user_id long, isbn string, rating int, src_file string")
    users = spark.createDataFrame([(1, 0), (2, 1), (3, 2)], "user_id long, user_index int")
    items = spark.createDataFrame([("a", 0), ("b", 1)], "isbn string, item_index int")
    january, february, march = backtest_recommender(silver, users, items, months_from(dt.date(2026, 1, 9), 3)).collect()
    assert tuple(january) == (dt.date(2026, 1, 1), 0, 0, None, None)
    assert february[:3] == (dt.date(2026, 2, 1), 3, 2)
    assert abs(february["baseline"] - (8 - 16 / 3)) < 1e-6 and february["rmse"] < february["baseline"]
    assert tuple(march) == (dt.date(2026, 3, 1), 7, 0, None, None)


def test_months_cross_the_year():
    assert months_from(dt.date(2026, 12, 1), 2) == [dt.date(2026, 12, 1), dt.date(2027, 1, 1)]
