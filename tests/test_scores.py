"""Jobs that need only readers, books, titles and ratings don't move the rest of Silver."""

from __future__ import annotations

import os

import pytest

from shelfwise import jobs
from shelfwise.plans.silver import silver
from shelfwise.session import workspace
from shelfwise.sources.schemas import BOOKS, RATINGS, USERS


@pytest.fixture
def landed(spark, tmp_path):
    """Made-up tables with repeats, unknown keys, an untitled first listing and nulls."""
    line = lambda n: (f"f{n % 2}", n)
    tables = {
        "books": ([("b1", None, "A", "1999", "P", "u", *line(1)), ("b1", "One", "A", "1999", "P", "u", *line(2)),
                   ("b2", "Two", None, None, None, None, *line(3)), (None, "None", "A", "1999", "P", "u", *line(4))], BOOKS),
        "users": ([(1, "x, y, z", "30", *line(1)), (1, "later", "31", *line(3)), (2, None, None, *line(2)), (None, "w", "9", *line(5))], USERS)}
    rated = [(1, "b1", "5"), (1, "b1", "5"), (2, "b1", "0"), (2, "b2", "9"), (3, "b2", "7"), (1, "b9", "8"), (None, "b1", "4"), (1, "b2", "?"), (1, None, "3")]
    tables["ratings"] = [(*row, *line(n)) for n, row in enumerate(rated)], RATINGS
    for name, (rows, schema) in tables.items():
        frame = spark.createDataFrame(rows, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields if f.name != "landed_at"))
        if name == "ratings":
            frame = frame.selectExpr("*", "timestamp_ntz'2026-01-01 00:00:00' AS landed_at")
        frame.write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_some_columns_of_silver_have_the_same_rows(spark, landed):
    tables = jobs.raw_tables(spark, landed)
    for columns in (jobs.SCORE_COLUMNS, ["rating"], ["age", "publisher", "src_line"]):
        expected = silver(*tables).select(*columns).collect()
        found = silver(*tables, columns=columns)
        assert found.columns == columns
        assert sorted(found.collect(), key=str) == sorted(expected, key=str)
        assert len(expected) == 4


def test_summary_and_features_write_only_what_they_need(spark, landed):
    summary = {tuple(row) for row in jobs.book_summary(spark, landed).collect()}
    assert summary == {("b1", "One", 10 / 3, 3), ("b2", "Two", 9.0, 1)}
    assert jobs.model_features(spark, landed).count() == 4
    versions = f"{workspace(spark, landed)}/versions".removeprefix("file:")
    (version,) = os.listdir(versions)
    assert spark.read.parquet(f"{versions}/{version}/scores").columns == jobs.SCORE_COLUMNS
    assert "silver" not in os.listdir(f"{versions}/{version}")
