"""Gold model features: dense user and item indices, saved dictionaries, hash split."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.hashing import split_bucket
from shelfwise.plans.silver import SILVER_CTES_SQL
from shelfwise.operators.ranking import global_index
from shelfwise.sources.sinks import replace_table
from shelfwise.sources.tables import require_columns

FEATURE_COLUMNS = ["user_index", "item_index", "rating"]
SPLIT_SEED = 42
TRAIN_PERCENT = 80


def user_dictionary(silver: DataFrame) -> DataFrame:
    """Map each Silver user id to a dense index, most active reader first.

    Ties in activity break on the id's decimal text (so 10 precedes 9). The
    dictionary is built as a distributed table, never as a label list on the
    driver, so it holds for any number of readers.
    """
    require_columns(silver, ["user_id"], "silver")
    counts = (silver.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_ratings"))
                    .withColumn("_key", F.col("user_id").cast("string")))
    indexed = global_index(counts, [F.col("n_ratings").desc(), F.col("_key").asc()], "user_index")
    return indexed.select("user_id", "user_index", "n_ratings")


def item_dictionary(silver: DataFrame) -> DataFrame:
    """Map each Silver ISBN to a dense index, most rated book first, ties by ISBN."""
    require_columns(silver, ["isbn"], "silver")
    counts = silver.groupBy("isbn").agg(F.count(F.lit(1)).alias("n_ratings"))
    indexed = global_index(counts, [F.col("n_ratings").desc(), F.col("isbn").asc()], "item_index")
    return indexed.select("isbn", "item_index", "n_ratings")


def model_features(silver: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    """Silver ratings as (user_index, item_index, rating) triples.

    One row per Silver row; both dictionaries hold one row per id, so nothing
    multiplies. Rows with any null are dropped.
    """
    require_columns(silver, ["user_id", "isbn", "rating"], "silver")
    joined = (silver.select("user_id", "isbn", "rating")
                    .join(users.select("user_id", "user_index"), "user_id")
                    .join(items.select("isbn", "item_index"), "isbn"))
    return joined.select(F.col("user_index").cast("double").alias("user_index"),
                         F.col("item_index").cast("double").alias("item_index"),
                         F.col("rating").cast("float").alias("rating")).dropna()


def build_features(silver: DataFrame, root: str) -> dict:
    """Write the dictionaries and the features under ``root``.

    The dictionaries are written first and read back, so the features are
    joined against exactly the saved indices. Features are only replaced when
    there is at least one row; otherwise the previous copy stays. Returns the
    written paths and whether features were written.
    """
    spark = silver.sparkSession
    require_columns(silver, ["user_id", "isbn", "rating"], "silver")
    paths = {"users": f"{root}/user_dictionary", "items": f"{root}/item_dictionary",
             "features": f"{root}/features"}
    if silver.isEmpty():
        return {**paths, "written": False}
    replace_table(user_dictionary(silver), paths["users"])
    replace_table(item_dictionary(silver), paths["items"])
    users = spark.read.parquet(paths["users"])
    items = spark.read.parquet(paths["items"])
    replace_table(model_features(silver, users, items), paths["features"])
    return {**paths, "written": True}


def train_test_split(features: DataFrame, seed: int = SPLIT_SEED, train_percent: int = TRAIN_PERCENT) -> DataFrame:
    """Mark each feature row 'train' or 'test' by hashing (seed, user, item).

    The result does not depend on partitioning or row order, and all rows of a
    (user, item) pair land on the same side.
    """
    bucket = split_bucket(seed, "user_index", "item_index")
    return (features.withColumn("bucket", bucket)
                    .withColumn("part", F.when(F.col("bucket") < train_percent, "train").otherwise("test")))


def decoded_features(features: DataFrame, users: DataFrame, items: DataFrame, books: DataFrame) -> DataFrame:
    """Features decoded back to user ids, ISBNs and cleaned titles through the dictionaries."""
    u = users.select(F.col("user_index").cast("double").alias("user_index"), "user_id")
    i = items.select(F.col("item_index").cast("double").alias("item_index"), "isbn")
    decoded = features.join(u, "user_index").join(i, "item_index").join(books.select("isbn", "title"), "isbn")
    return decoded.select("user_id", "isbn", "title", F.col("rating").cast("float").alias("rating"))


# Expected results as SQL (DuckDB) of the dictionaries, features and split.

FEATURE_CTES_SQL = SILVER_CTES_SQL + """,
user_dictionary AS (
  SELECT user_id, CAST(row_number() OVER (ORDER BY count(*) DESC, CAST(user_id AS VARCHAR)) - 1 AS INTEGER)
         AS user_index, count(*) AS n_ratings FROM silver GROUP BY user_id),
item_dictionary AS (
  SELECT isbn, CAST(row_number() OVER (ORDER BY count(*) DESC, isbn) - 1 AS INTEGER) AS item_index,
         count(*) AS n_ratings FROM silver GROUP BY isbn),
model_features AS (
  SELECT CAST(u.user_index AS DOUBLE) AS user_index, CAST(i.item_index AS DOUBLE) AS item_index,
         CAST(s.rating AS FLOAT) AS rating
  FROM silver s JOIN user_dictionary u USING (user_id) JOIN item_dictionary i USING (isbn)),
split AS (
  SELECT *, CAST(CAST(('0x' || substr(md5('42|' || CAST(CAST(user_index AS BIGINT) AS VARCHAR) || '|'
         || CAST(CAST(item_index AS BIGINT) AS VARCHAR)), 1, 8)) AS BIGINT) % 100 AS INTEGER) AS bucket
  FROM model_features)
"""
USER_INDEX_DICTIONARY_SQL = FEATURE_CTES_SQL + "SELECT * FROM user_dictionary"
ITEM_INDEX_DICTIONARY_SQL = FEATURE_CTES_SQL + "SELECT * FROM item_dictionary"
MODEL_FEATURES_SQL = FEATURE_CTES_SQL + "SELECT * FROM model_features"
TRAIN_TEST_SPLIT_SQL = FEATURE_CTES_SQL + (
    "SELECT user_index, item_index, rating, bucket, CASE WHEN bucket < 80 THEN 'train' ELSE 'test' END AS part "
    "FROM split")
DECODED_FEATURES_SQL = SILVER_CTES_SQL + "SELECT user_id, isbn, title, CAST(rating AS FLOAT) AS rating FROM silver"
