"""CSV drops: line numbers over file splits, quoting, undeclared and missing columns."""

from __future__ import annotations

import csv
import io
import os
import random

import pytest

from shelfwise.plans.silver import csv_drops_to_silver
from shelfwise.sources import csv_drops
from shelfwise.sources.csv_drops import numbered_lines, read_tolerant_drops
from shelfwise.sources.csv_lines import MISSING_TOKENS
from shelfwise.sources.schemas import BOOKS
from shelfwise.sources.sinks import path_exists

# Made up for the test.
FILES = {
    "books/a.csv": 'isbn;title;author;pub_year;publisher;image_url;shelf\n1;"a ""b""; c";;"";p\\;u;S2\n',
    "books/b.csv": "shelf;isbn;title;author;pub_year;publisher;image_url;location\nT2;2; t ;x;1999;p;u;attic\n",
    "users/a.csv": "user_id;location;age\n7;here;30\nseven;there;40\n",
    "ratings/2026-01-01/a.csv": "user_id;isbn;rating\n7;1;5\n7;2;0\n;1;5\n",
}


def _write(root: str, files: dict[str, str]) -> None:
    for name, text in files.items():
        os.makedirs(os.path.dirname(f"{root}/{name}"), exist_ok=True)
        with open(f"{root}/{name}", "w", encoding="utf-8") as out:
            out.write(text)


def test_drops_reach_silver_with_lineage_and_undeclared_columns(spark, scratch):
    _write(f"{scratch}/drops", FILES)
    rows = {r["isbn"]: r for r in csv_drops_to_silver(spark, f"{scratch}/drops", f"{scratch}/out").collect()}
    assert set(rows) == {"1", "2"}
    first, second = rows["1"], rows["2"]
    assert (first["title"], first["author"], first["pub_year"], first["publisher"], first["shelf"]) == ('a "b"; c', None, "", "p\\", "S2")
    assert (first["src_file"], first["src_line"], first["age"], first["location"]) == ("ratings/2026-01-01/a.csv", 2, 30, "here")
    assert (second["title"], second["shelf"], second["books_location"], second["src_line"]) == (" t ", "T2", "attic", 3)
    assert spark.read.parquet(f"{scratch}/out/bronze/users").count() == 2


def test_a_missing_column_fails_before_writing(spark, scratch):
    _write(f"{scratch}/drops", FILES | {"users/b.csv": "user_id;age\n8;30\n"})
    with pytest.raises(ValueError, match="location"):
        csv_drops_to_silver(spark, f"{scratch}/drops", f"{scratch}/out")
    assert not path_exists(spark, f"{scratch}/out/bronze")


def test_lines_are_numbered_across_splits(spark, scratch):
    _write(scratch, {"books/long.csv": "".join(f"{n}\n" for n in range(1, 20_001)), "books/short.csv": "1\n2\n"})
    old = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
        spark.conf.set("spark.sql.files.openCostInBytes", "1")
        lines = numbered_lines(spark, scratch, "books").cache()
        assert lines.count() == 20_002
        assert lines.where("src_line != CAST(line AS BIGINT)").count() == 0
    finally:
        for key, value in old.items():
            spark.conf.set(key, value)


def test_records_with_line_breaks_are_read_once_across_splits(spark, scratch, monkeypatch):
    # Made-up records: breaks, separators and quotes inside fields, records that are too short or too long.
    draw, header = random.Random(8), "isbn;title;author;pub_year;publisher;image_url"
    values = ["plain", "", "a;b", 'say "so"', "two\nlines", "\n\n", "é", "NULL", "three\n\nlines; \"x\"\n", "l" * 300]
    records = [[str(i), *draw.choices(values, k=draw.choice([3, 5, 5, 5, 5, 6, 8]))] for i in range(4000)]
    folder = f"{scratch}/books"
    os.makedirs(folder)
    for name, own in (("a.csv", records[:3900]), ("b.csv", records[3900:])):
        with open(f"{folder}/{name}", "w", encoding="utf-8", newline="") as out:
            out.write(f"{header}\n")
            csv.writer(out, delimiter=";", lineterminator="\n").writerows(own)
            out.write("\n")
    monkeypatch.setattr(csv_drops, "STRETCH", 100)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        found = {r["isbn"]: r for r in read_tolerant_drops(spark, scratch, "books", BOOKS).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    want = {}
    for name in ("a.csv", "b.csv"):
        with open(f"{folder}/{name}", encoding="latin-1", newline="") as file:
            text, line = file.read(), 1
        for row in list(csv.reader(io.StringIO(text, newline=""), delimiter=";"))[:-1]:
            if line > 1 and len(row) <= 6:
                want[row[0]] = ([None if v in ("", *MISSING_TOKENS) else v for v in row] + [None] * (6 - len(row)), f"books/{name}", line)
            line += 1 + sum(v.count("\n") for v in row)
    assert {i: ([*r[:6]], r["src_file"], r["src_line"]) for i, r in found.items()} == want and len(want) > 2500
