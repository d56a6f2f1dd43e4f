"""Lenient parsing, age bands, the hash split and printed labels on hand-picked texts."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from shelfwise.functions.bands import age_group, band_ordinal
from shelfwise.functions.formatting import decimal_label
from shelfwise.functions.parsing import decimal_number, lenient_int, parse_age, year_number


def _one_column(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


RATING_CASES = {
    "7": 7, "+7": 7, "7.": 7, "7.9": 7, ".5": 0, "-0.5": 0, "-.5": 0, "11": 11, "-1": -1, " 8 ": 8,
    "07": 7, "10.0": 10, "1e1": None, "bad": None, "99999999999": None, "": None, "n/a": None, None: None,
}


def test_lenient_int(spark):
    got = _one_column(spark, list(RATING_CASES), lenient_int)
    assert got == list(RATING_CASES.values())


AGE_CASES = {
    "25": 25, "+25": 25, "025": 25, " 25 ": 25, "0": 0, "244": 244, "25-34": 29, "25 - 34": 29, "34-25": 29,
    "-5": None, "25-": None, "1-2-3": None, "25.0": None, "NULL": None, "": None, "3O": None,
    "12345678901": None, "unknown": None, None: None,
}


def test_parse_age(spark):
    got = _one_column(spark, list(AGE_CASES), parse_age)
    assert got == list(AGE_CASES.values())


DECIMAL_CASES = {"07": 7.0, "1e1": 10.0, "-1": -1.0, " 8 ": 8.0, "7.5": 7.5, ".5": 0.5, "NaN": None,
                 "inf": None, "25-34": None, "NULL": None, "": None, "bad": None, None: None}


def test_decimal_number(spark):
    got = _one_column(spark, list(DECIMAL_CASES), decimal_number)
    assert got == list(DECIMAL_CASES.values())


def test_year_number_truncates(spark):
    got = _one_column(spark, ["1999", "1999.7", " 1987", "1999.0", "0", "unknown", None, "-3.9"], year_number)
    assert got == [1999, 1999, 1987, 1999, 0, None, None, -3]


@pytest.mark.parametrize("age,label,band", [
    (4, None, None), (5, "5-9", 1), (9, "5-9", 1), (10, "10-17", 2), (17, "10-17", 2), (64, "50-64", 6),
    (65, "65-100", 7), (99, "65-100", 7), (100, None, None)])
def test_age_bands(spark, age, label, band):
    row = spark.createDataFrame([(age,)], "a int").select(
        age_group("a").alias("g"), band_ordinal(age_group("a")).alias("b")).first()
    assert (row["g"], row["b"]) == (label, band)


def test_decimal_label_rounds_binary_value(spark):
    values = [7.125, 10.0, 2.675, 7.135, 0.005, 9.999]
    got = _one_column(spark, values, decimal_label, "double")
    assert got == [format(v, ".2f") for v in values]
    assert got[0] == "7.12" and got[1] == "10.00"
