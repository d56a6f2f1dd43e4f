"""How well a recommender trained on the past would have predicted the ratings that came next."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.joins import stored
from shelfwise.plans import recommender as rec
from shelfwise.sources.tables import require_columns

BACKTEST_DDL = "month date, n_train bigint, n_pairs bigint, rmse double, baseline double"


def months_from(first: dt.date, count: int) -> list[dt.date]:
    """The first days of ``count`` months, from the month of ``first`` on."""
    start = 12 * first.year + first.month - 1
    return [dt.date(m // 12, m % 12 + 1, 1) for m in range(start, start + count)]


def backtest_recommender(silver: DataFrame, users: DataFrame, items: DataFrame, months: list[dt.date]) -> DataFrame:
    """Per month: a model fitted to all earlier ratings, tested on the month's ratings.

    A rating's month is that of the date in its file's name; rows without one are left out. ``n_pairs`` counts the
    month's rows whose reader and book both occur earlier; ``rmse`` is the model's error on them, and ``baseline`` that of
    always predicting the earlier ratings' mean. Both are null without such rows. ``users`` and ``items`` are the index
    dictionaries of ``silver``.
    """
    require_columns(silver, ["user_id", "isbn", "rating", "src_file"], "silver")
    day = F.to_date(F.regexp_extract("src_file", r"([0-9]{4}-[0-9]{2}-[0-9]{2})", 1), "yyyy-MM-dd")
    dated = silver.where(F.col("src_file").rlike("[0-9]{4}-[0-9]{2}-[0-9]{2}")).select("user_id", "isbn", "rating", F.trunc(day, "month").alias("month"))
    rows = stored(dated.join(users.select("user_id", "user_index"), "user_id").join(items.select("isbn", "item_index"), "isbn")
                       .select("month", F.col("user_index").cast("int").alias("user_index"), F.col("item_index").cast("int").alias("item_index"),
                               F.col("rating").cast("float").alias("rating")))
    results = []
    for month in months:
        earlier, current = rows.where(F.col("month") < F.lit(month)).drop("month"), rows.where(F.col("month") == F.lit(month)).drop("month")
        n_train = earlier.count()
        if n_train == 0:
            results.append((month, 0, 0, None, None))
            continue
        tested = rec.evaluate(rec.score_pairs(rec.fit(earlier), current), earlier).first()
        results.append((month, n_train, tested["n_pairs"], tested["value"], tested["baseline"]))
    return silver.sparkSession.createDataFrame(results, BACKTEST_DDL)
