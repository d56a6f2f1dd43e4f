"""Collaborative filtering on the model features with MLlib's ALS.

Training minimises the squared error of dot products over non-negative rank-10
factors plus ``reg * n * |x|^2`` per user and item (n their rating count);
MLlib alternates item and user solves over blocked factor tables, so no
single task holds all factors.
"""

from __future__ import annotations

import time

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.bands import UNKNOWN_GROUP, age_group
from shelfwise.operators.matching import best_matches
from shelfwise.session import ensure_checkpoint_dir
from shelfwise.sources.sinks import replace_table

RANK = 10
MAX_ITER = 10
REG_PARAM = 0.1
SEED = 42
TOP_N = 10

# Blocks of factors per side.
FACTOR_BLOCKS = 16
# Iterations after which the factors are stored and what was shuffled for them is deleted.
STORED_EVERY = 2


def run_stamp() -> str:
    """A run id of the form yyyyMMdd_HHmmss."""
    return time.strftime("%Y%m%d_%H%M%S")


def als_estimator(rank: int = RANK, max_iter: int = MAX_ITER, reg: float = REG_PARAM,
                  nonnegative: bool = True, seed: int = SEED, num_blocks: int | None = None) -> ALS:
    als = ALS(rank=rank, maxIter=max_iter, regParam=reg, nonnegative=nonnegative, implicitPrefs=False,
              seed=seed, userCol="user_index", itemCol="item_index", ratingCol="rating",
              coldStartStrategy="drop", checkpointInterval=STORED_EVERY)
    if num_blocks:
        als = als.setNumUserBlocks(num_blocks).setNumItemBlocks(num_blocks)
    return als


def training_rows(split: DataFrame) -> DataFrame:
    """The 'train' part of a split, with integer indices as ALS expects."""
    return (split.where(F.col("part") == "train")
                 .select(F.col("user_index").cast("int").alias("user_index"),
                         F.col("item_index").cast("int").alias("item_index"),
                         F.col("rating").cast("float").alias("rating")))


def test_rows(split: DataFrame) -> DataFrame:
    return (split.where(F.col("part") == "test")
                 .select(F.col("user_index").cast("int").alias("user_index"),
                         F.col("item_index").cast("int").alias("item_index"),
                         F.col("rating").cast("float").alias("rating")))


def fit(train: DataFrame, **params) -> ALSModel:
    """Fit explicit-feedback ALS on training rows (zeros are scores).

    The first factors are drawn block by block, so the block count is a fixed
    parameter: the same rows give the same model on any cluster. A cluster with
    many more task slots than ``FACTOR_BLOCKS`` trains faster with a larger
    ``num_blocks``.
    """
    params.setdefault("num_blocks", FACTOR_BLOCKS)
    ensure_checkpoint_dir(train.sparkSession)
    return als_estimator(**params).fit(train)


def save_model(model: ALSModel, model_dir: str, users: DataFrame | None = None,
               items: DataFrame | None = None) -> str:
    """Save the model, and the id dictionaries when given, under ``model_dir``.

    Saving overwrites only this directory, so other runs' models stay; with the
    dictionaries beside it the model's indices can always be decoded.
    """
    model.write().overwrite().save(f"{model_dir}/als")
    if users is not None:
        replace_table(users, f"{model_dir}/user_dictionary")
    if items is not None:
        replace_table(items, f"{model_dir}/item_dictionary")
    return model_dir


def load_model(model_dir: str) -> ALSModel:
    return ALSModel.load(f"{model_dir}/als")


def factor_rows(model: ALSModel) -> DataFrame:
    """The factors as rows (side 'user' or 'item', index, features)."""
    users = model.userFactors.select(F.lit("user").alias("side"), F.col("id").cast("int").alias("index"),
                                     F.col("features"))
    items = model.itemFactors.select(F.lit("item").alias("side"), F.col("id").cast("int").alias("index"),
                                     F.col("features"))
    return users.unionByName(items)


def factor_fit(model: ALSModel, train: DataFrame) -> DataFrame:
    """Factors with each index's training-row count, repeats counted."""
    user_n = train.groupBy(F.col("user_index").alias("index")).agg(F.count(F.lit(1)).alias("n_train"))
    item_n = train.groupBy(F.col("item_index").alias("index")).agg(F.count(F.lit(1)).alias("n_train"))
    counts = (user_n.select(F.lit("user").alias("side"), "index", "n_train")
                    .unionByName(item_n.select(F.lit("item").alias("side"), "index", "n_train")))
    return factor_rows(model).join(counts, ["side", "index"], "left").select("side", "index", "features", "n_train")


def score_pairs(model: ALSModel, test: DataFrame) -> DataFrame:
    """Score (user, item) rows; rows with an unseen user or item are dropped."""
    scored = model.transform(test.select("user_index", "item_index", "rating"))
    return scored.select(F.col("user_index").cast("int").alias("user_index"),
                         F.col("item_index").cast("int").alias("item_index"),
                         F.col("rating").cast("float").alias("rating"),
                         F.col("prediction").cast("float").alias("prediction"))


def evaluate(scored: DataFrame, train: DataFrame) -> DataFrame:
    """Hold-out RMSE against predicting the training mean, as one row.

    The training mean is a single number, taken to the driver and used as a
    literal in the error expression.
    """
    mean = train.agg(F.avg("rating")).first()[0]
    base = F.lit(mean).cast("double") if mean is not None else F.lit(None).cast("double")
    err = F.col("prediction").cast("double") - F.col("rating").cast("double")
    base_err = base - F.col("rating").cast("double")
    return scored.agg(
        F.lit("rmse").alias("metric"),
        F.sqrt(F.avg(err * err)).alias("value"),
        F.count(F.lit(1)).alias("n_pairs"),
        F.sqrt(F.avg(base_err * base_err)).alias("baseline"))


def _factors(factors: DataFrame) -> DataFrame:
    return factors.select(F.col("id").cast("int").alias("id"), "features")


def _lists(best: DataFrame, key: str, other: str) -> DataFrame:
    return best.select(F.col("query").alias(key), F.col("item").alias(other), F.col("score").cast("float").alias("score"), "rank")


def recommend_top_n(model: ALSModel, n: int = TOP_N) -> DataFrame:
    """The ``n`` highest-scoring items for every user with a factor (rated ones may appear), ties to the smaller index."""
    return _lists(best_matches(_factors(model.userFactors), _factors(model.itemFactors), n), "user_index", "item_index")


def recommend_readers(model: ALSModel, n: int = TOP_N) -> DataFrame:
    """The ``n`` highest-scoring users for every item with a factor, ties to the smaller index."""
    return _lists(best_matches(_factors(model.itemFactors), _factors(model.userFactors), n), "item_index", "user_index")


def recommend_excluding_rated(model: ALSModel, rated: DataFrame, n: int = TOP_N) -> DataFrame:
    """Top-``n`` items per user among the items that user has not rated, ties to the smaller index.

    Rated items are left out while a block of items is scored, so all users take one and the same search.
    """
    pairs = rated.select(F.col("user_index").cast("int").alias("query"), F.col("item_index").cast("int").alias("item"))
    return _lists(best_matches(_factors(model.userFactors), _factors(model.itemFactors), n, left_out=pairs), "user_index", "item_index")


def decode_user_recs(recs: DataFrame, users: DataFrame, items: DataFrame, books: DataFrame) -> DataFrame:
    """Per-user recommendations decoded to user ids, ISBNs and cleaned titles."""
    named = items.select("item_index", "isbn").join(books.select("isbn", "title"), "isbn", "left")
    out = recs.join(users.select("user_index", "user_id"), "user_index").join(named, "item_index")
    return out.select("user_id", "rank", "isbn", "title", "score")


def decode_item_recs(recs: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    out = (recs.join(items.select("item_index", "isbn"), "item_index")
               .join(users.select("user_index", "user_id"), "user_index"))
    return out.select("isbn", "rank", "user_id", "score")


def rmse_by_age_group(scored: DataFrame, users: DataFrame, profiles: DataFrame) -> DataFrame:
    """Hold-out error per reader age band; null or unbanded ages form 'unknown'."""
    with_age = (scored.join(users.select("user_index", "user_id"), "user_index")
                      .join(profiles.select("user_id", "age"), "user_id", "left"))
    group = F.coalesce(age_group("age"), F.lit(UNKNOWN_GROUP))
    err = F.col("prediction").cast("double") - F.col("rating").cast("double")
    return (with_age.withColumn("age_group", group)
                    .groupBy("age_group")
                    .agg(F.count(F.lit(1)).alias("n_pairs"), F.sqrt(F.avg(err * err)).alias("rmse")))


def cold_start(profiles: DataFrame, trained_users: DataFrame, fallback: DataFrame, n: int = TOP_N) -> DataFrame:
    """The fallback list for every reader without a training row.

    The fallback has at most ``n`` rows, so it is broadcast and joined on rank
    to each cold reader's ``n`` rank slots.
    """
    cold = profiles.select("user_id").join(trained_users.select("user_id").distinct(), "user_id", "left_anti")
    slots = cold.select("user_id", F.explode(F.sequence(F.lit(1), F.lit(n))).alias("rank"))
    top = fallback.where(F.col("rank") <= n).select("rank", "isbn", "title")
    return slots.join(F.broadcast(top), "rank").select("user_id", F.col("rank").cast("int").alias("rank"),
                                                       "isbn", "title")
