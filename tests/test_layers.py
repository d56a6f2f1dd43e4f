"""Bronze landing, guarded writes, the daily refresh, ORC copies and SQL views."""

from __future__ import annotations

import pytest
from shelfwise.plans.features import build_features
from shelfwise.sources.sinks import replace_table, write_if_nonempty
from tests import fixtures


def _sources(spark):
    books, users, ratings = fixtures.tables(spark)
    return {"books": books, "users": users, "ratings": ratings}


def test_write_if_nonempty_keeps_old_copy(spark, scratch):
    path = f"{scratch}/t"
    assert write_if_nonempty(spark.createDataFrame([(1,)], "a int"), path)
    assert not write_if_nonempty(spark.createDataFrame([], "a int"), path)
    assert spark.read.parquet(path).count() == 1


def test_features_need_their_columns(spark, scratch):
    silver = spark.createDataFrame([(1, "x")], "user_id long, isbn string")
    with pytest.raises(ValueError, match="rating"):
        build_features(silver, scratch)


def test_jobs_on_empty_tables(spark, scratch):
    from shelfwise import jobs
    from shelfwise.sources.schemas import RAW_SCHEMAS

    for name, schema in RAW_SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{scratch}/{name}.parquet")
    for name in ("silver_build", "book_summary", "model_features", "user_index_dictionary", "score_pairs",
                 "recommend_top_n", "top_titles_by_age_group", "rejected_ratings", "csv_books_tolerant"):
        assert getattr(jobs, name)(spark, scratch).count() == 0, name
    row = jobs.evaluate_recommender(spark, scratch).first()
    assert (row["n_pairs"], row["value"], row["baseline"]) == (0, None, None)
    assert jobs.age_group_counts(spark, scratch).where("n > 0").count() == 0


def test_failed_write_leaves_the_old_copy(spark, scratch):
    path = f"{scratch}/t"
    replace_table(spark.range(3), path)
    with pytest.raises(Exception, match="broken row"):
        replace_table(spark.range(5).selectExpr("IF(id = 4, raise_error('broken row'), id) AS id"), path)
    assert spark.read.parquet(path).count() == 3
    replace_table(spark.read.parquet(path).where("id > 0"), path)
    assert spark.read.parquet(path).count() == 2
