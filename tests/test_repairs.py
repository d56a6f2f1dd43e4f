"""Odd texts, late files and other rare input that once gave wrong results. All rows are made up."""

from __future__ import annotations

import os
import time

from pyspark.sql import functions as F

from shelfwise.functions.parsing import decimal_number, lenient_int, parse_age
from shelfwise.sources.csv_lines import field_count
from shelfwise.sources.schemas import RATINGS
from shelfwise.streaming import ingest
from tests.fixtures import RATING_ROWS


def _values(spark, convert, texts):
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(convert("t")).collect()
    return [r[0] for r in rows]


def test_numbers_end_where_the_text_ends(spark):
    assert _values(spark, lenient_int, ["7\r", "7\n", ".", "-.", ".5", "7.9"]) == [None, None, None, None, 0, 7]
    assert _values(spark, parse_age, ["7\r", "25-34\n", "25-34"]) == [None, None, 29]
    assert _values(spark, decimal_number, ["7\r", "1e999", "-1e999", "1e1"]) == [None, None, None, 10.0]


def test_long_quoted_field_is_one_field(spark):
    line = '"' + "a;" * 50_000 + '""b";c'
    assert spark.createDataFrame([(line,)], "t string").select(field_count(F.col("t"))).first()[0] == 2


def test_file_dated_long_before_the_newest_still_lands(spark, scratch):
    landing, bronze, ckpt = (f"{scratch}/{n}" for n in ("landing", "bronze", "ckpt"))
    for day, rows in (("new", RATING_ROWS[:4]), ("old", RATING_ROWS[4:9])):
        spark.createDataFrame(rows, RATINGS).coalesce(1).write.parquet(f"{landing}/{day}")
        age = 10 * 86400 if day == "old" else 0
        for name in os.listdir(f"{landing}/{day}"):
            os.utime(f"{landing}/{day}/{name}", (time.time() - age,) * 2)
        landed = ingest.incremental_bronze_ingest(spark, landing, bronze, ckpt).count()
    assert landed == 9


def test_upsert_with_a_rebuilt_checkpoint_loses_no_row(spark, scratch):
    landing, table = f"{scratch}/landing", f"{scratch}/latest"
    spark.createDataFrame(RATING_ROWS[:2], RATINGS).write.parquet(f"{landing}/a")
    ingest.latest_rating_upsert(spark, landing, table, f"{scratch}/first")
    spark.createDataFrame(RATING_ROWS[5:6], RATINGS).write.parquet(f"{landing}/b")
    latest = ingest.latest_rating_upsert(spark, landing, table, f"{scratch}/second")
    assert {(r["user_id"], r["isbn"]) for r in latest.collect()} == {(2, "0000000011"), (10, "0000000033")}
