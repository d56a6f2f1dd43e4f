"""Training, scoring and top-N on a planted rank-2 rating table.

The ratings are made up: (1 + u % 3)(1 + i % 2) + (u % 2)(i % 5) for a
pseudo-random two thirds of 120 users by 60 items, which a rank-10
non-negative factorisation can learn.
"""

from __future__ import annotations

import math
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.plans import features as feat
from shelfwise.plans import recommender as rec


@pytest.fixture(scope="module")
def planted(spark):
    rows = spark.sql("""
        SELECT CAST(u.id AS DOUBLE) AS user_index, CAST(i.id AS DOUBLE) AS item_index,
               CAST((1 + u.id % 3) * (1 + i.id % 2) + (u.id % 2) * (i.id % 5) AS FLOAT) AS rating
        FROM range(120) u JOIN range(60) i ON substr(md5(concat(u.id, '|', i.id)), 1, 1) < 'a'""")
    split = feat.train_test_split(rows)
    train, test = rec.training_rows(split), rec.test_rows(split)
    model = rec.fit(train)
    return rows, train, test, model


def _factors(df):
    return {r["id"]: np.array(r["features"], dtype=float) for r in df.collect()}


def test_factors_are_finite_and_non_negative(planted):
    _, _, _, model = planted
    rows = rec.factor_rows(model).collect()
    assert rows and all(len(r["features"]) == 10 for r in rows)
    assert all(math.isfinite(v) and v >= 0 for r in rows for v in r["features"])


def test_learns_the_planted_table(planted):
    _, train, test, model = planted
    m = rec.evaluate(rec.score_pairs(model, test), train).first()
    assert m["n_pairs"] > 0 and m["value"] < 0.5 and m["value"] <= 0.9 * m["baseline"]


def test_user_side_optimality(planted):
    _, train, _, model = planted
    users, items = _factors(model.userFactors), _factors(model.itemFactors)
    grads = {}
    counts = {}
    for r in train.collect():
        x, y = users[r["user_index"]], items[r["item_index"]]
        grads.setdefault(r["user_index"], np.zeros(10))
        grads[r["user_index"]] += (x @ y - r["rating"]) * y
        counts[r["user_index"]] = counts.get(r["user_index"], 0) + 1
    for u, g in grads.items():
        g = (g + 0.1 * counts[u] * users[u]) / counts[u]
        positive = users[u] > 0
        assert np.all(np.abs(g[positive]) <= 1e-3)
        assert np.all(g[~positive] >= -1e-3)


def test_top_n_against_brute_force(planted):
    _, _, _, model = planted
    users, items = _factors(model.userFactors), _factors(model.itemFactors)
    got = {}
    for r in rec.recommend_top_n(model, 5).collect():
        got.setdefault(r["user_index"], {})[r["rank"]] = (r["item_index"], r["score"])
    for u, x in users.items():
        scores = sorted(((float(x @ y), i) for i, y in items.items()), key=lambda s: (-s[0], s[1]))
        ranks = got[u]
        assert sorted(ranks) == [1, 2, 3, 4, 5]
        listed = [ranks[k][1] for k in sorted(ranks)]
        assert all(a >= b - 1e-5 for a, b in zip(listed, listed[1:]))
        assert abs(listed[-1] - scores[4][0]) <= 1e-4
        assert max(s for s, i in scores if i not in {ranks[k][0] for k in ranks}) <= listed[-1] + 1e-4


def test_excluding_rated_lists_only_unrated(planted):
    rows, _, _, model = planted
    recs = rec.recommend_excluding_rated(model, rows, 5)
    rated = {(r["user_index"], r["item_index"]) for r in rows.select(
        F.col("user_index").cast("int"), F.col("item_index").cast("int")).collect()}
    got = recs.collect()
    assert got and all((r["user_index"], r["item_index"]) not in rated for r in got)
    users, items = _factors(model.userFactors), _factors(model.itemFactors)
    by_user = {}
    for r in got:
        by_user.setdefault(r["user_index"], []).append(r)
    for u, lst in by_user.items():
        last = min(r["score"] for r in lst)
        listed = {r["item_index"] for r in lst}
        others = [float(users[u] @ y) for i, y in items.items() if (u, i) not in rated and i not in listed]
        assert not others or max(others) <= last + 1e-4
        assert sorted(r["rank"] for r in lst) == list(range(1, len(lst) + 1))


def test_reloaded_model_scores_the_same(planted, scratch):
    _, _, test, model = planted
    rec.save_model(model, f"{scratch}/m")
    again = rec.load_model(f"{scratch}/m")
    a = {(r[0], r[1]): r[3] for r in rec.score_pairs(model, test).collect()}
    b = {(r[0], r[1]): r[3] for r in rec.score_pairs(again, test).collect()}
    assert a == b


def test_hash_split_keeps_pairs_together(planted):
    rows = planted[0]
    doubled = rows.unionByName(rows)
    parts = feat.train_test_split(doubled).groupBy("user_index", "item_index").agg(
        F.count_distinct("part").alias("sides")).where("sides > 1")
    assert parts.count() == 0


def test_zero_factor_users_get_smallest_indices(spark):
    # Made-up ratings: users 0-3 rate everything 0, so non-negative ALS gives them zero factors.
    rows = [(float(u), float(i), 0.0 if u < 4 else float(1 + (u * i) % 5)) for u in range(20) for i in range(15)]
    df = spark.createDataFrame(rows, "user_index double, item_index double, rating float")
    model = rec.fit(rec.training_rows(feat.train_test_split(df, train_percent=100)))
    zero_users = {r["id"] for r in model.userFactors.collect() if not any(r["features"])}
    assert zero_users >= {0, 1, 2, 3}
    items = sorted(r["id"] for r in model.itemFactors.collect())
    got = {}
    for r in rec.recommend_top_n(model, 5).collect():
        got.setdefault(r["user_index"], []).append((r["rank"], r["item_index"], r["score"]))
    for u in zero_users:
        assert sorted(got[u]) == [(k + 1, items[k], 0.0) for k in range(5)]
    excl = {}
    for r in rec.recommend_excluding_rated(model, df.where("user_index = 0 and item_index < 3"), 5).collect():
        excl.setdefault(r["user_index"], []).append((r["rank"], r["item_index"]))
    assert sorted(excl[0]) == [(k + 1, items[k + 3]) for k in range(5)]


def test_training_deletes_what_earlier_iterations_shuffled(spark):
    ratings = [(u, i, float((u * i) % 11)) for u in range(60) for i in range(u % 5, 50, 5)]
    train = spark.createDataFrame(ratings, "user_index int, item_index int, rating float").checkpoint()
    files = lambda: frozenset(spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString("\n").split("\n"))

    def settled():
        # Files are deleted in the background, so wait until they stay the same.
        counts = [files()]
        while len(counts) < 60 and (len(counts) < 5 or len(set(counts[-5:])) > 1):
            time.sleep(0.5)
            counts.append(files())
        return counts[-1]

    def left_by(every):
        spark._jvm.System.gc()  # what earlier work left is deleted before, not while, files are counted
        before = settled()
        model = rec.als_estimator(num_blocks=4).setCheckpointInterval(every).fit(train)
        return len(settled() - before), {  # files of earlier work may still go meanwhile
            r["id"]: r["features"] for r in model.userFactors.collect()}

    (stored, factors), (kept, same) = left_by(rec.als_estimator().getCheckpointInterval()), left_by(-1)
    assert stored < kept / 2 and factors == same
