"""Dense global indices and per-group top-n against brute force."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from shelfwise.operators.ranking import global_index, top_k, top_n_per_group


def test_global_index_matches_sorted_positions(spark):
    rng = random.Random(7)
    rows = [(i, rng.randint(0, 20)) for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, n long").repartition(13)
    order = [F.col("n").desc(), F.col("id").cast("string").asc()]
    got = {r["id"]: r["ix"] for r in global_index(df, order, "ix").collect()}
    want = sorted(rows, key=lambda r: (-r[1], str(r[0])))
    assert got == {r[0]: pos for pos, r in enumerate(want)}


def test_global_index_of_empty_table(spark):
    df = spark.createDataFrame([], "id long, n long")
    assert global_index(df, [F.col("id").asc()], "ix").count() == 0


def test_top_n_ties_never_add_rows(spark):
    rows = [("g", f"t{i}", 5.0) for i in range(6)] + [("h", "a", 1.0)]
    df = spark.createDataFrame(rows, "grp string, title string, score double")
    top = top_n_per_group(df, ["grp"], [F.col("score").desc(), F.col("title").asc()], 5)
    got = sorted((r["grp"], r["title"], r["rnk"]) for r in top.collect())
    assert got == [("g", f"t{i}", i + 1) for i in range(5)] + [("h", "a", 1)]


def test_top_k_ranks(spark):
    df = spark.createDataFrame([(i, float(i % 4)) for i in range(50)], "id long, v double")
    got = [(r["rank"], r["id"]) for r in top_k(df, [F.col("v").desc(), F.col("id").asc()], 5).orderBy("rank").collect()]
    assert got == [(1, 3), (2, 7), (3, 11), (4, 15), (5, 19)]
