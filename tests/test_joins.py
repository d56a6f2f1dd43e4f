"""Very active readers and best-sellers are split over several tasks when Silver is built."""

from __future__ import annotations

import pytest

from shelfwise.plans.cleaning import rejected_ratings
from shelfwise.plans.silver import silver
from shelfwise.sources.schemas import BOOKS, RATINGS, USERS

# So small that the made-up ratings of one reader and of one book count as skewed, and nothing is broadcast.
SKEW = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2"}


@pytest.fixture
def skewed(spark):
    before = {name: spark.conf.get(name, None) for name in SKEW}
    for name, value in SKEW.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def landed(spark, schema, columns, n):
    """``n`` made-up rows; columns that are not given are text that differs from row to row."""
    rows = spark.range(n, numPartitions=8)
    given = {"src_file": "'f'", "src_line": "id", "landed_at": "timestamp_ntz'2026-01-01 00:00:00'", **columns}
    return rows.selectExpr(*[f"CAST({given.get(f.name, 'sha(string(id))')} AS {f.dataType.simpleString()}) AS {f.name}" for f in schema.fields])


def test_frequent_keys_of_both_joins_are_split(spark, skewed):
    users = landed(spark, USERS, {"user_id": "id", "age": "'30'"}, 2000)
    books = landed(spark, BOOKS, {"isbn": "string(id)"}, 2000)
    reader, book = "IF(id % 2 = 0, 412, id % 2100)", "IF(id % 3 = 0, 77, id % 2200)"
    ratings = landed(spark, RATINGS, {"user_id": reader, "isbn": f"string({book})", "rating": "'5'"}, 60_000)
    for result, kept in ((silver(books, users, ratings), True), (rejected_ratings(books, users, ratings), False)):
        rows = result.collect()
        plan = result._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
        assert plan.count("SortMergeJoin(skew=true)") == 2
        both = ratings.where(f"(user_id < 2000 AND int(isbn) < 2000) = {kept}").count()
        assert len(rows) == both > 0
