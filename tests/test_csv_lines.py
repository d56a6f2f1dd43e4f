"""Parsing landed CSV lines, checked against Python's csv module on made-up lines."""

from __future__ import annotations

import csv

from shelfwise.sources.csv_lines import MISSING_TOKENS, books_csv_inferred, books_csv_tolerant, field_count

# Made-up catalogue drop: quoted separators, doubled quotes, short and long
# lines, an empty line, missing-value tokens and Latin-1 / UTF-8 letters.
LINES = [
    b"ISBN;Book-Title;Book-Author;Year-Of-Publication;Publisher",
    b"0001;Plain;Ann;1999;P1",
    b'0002;"Semi; colon";Bo;2001;P2',
    b'0003;"Say ""hi""";Cy;NULL;P3',
    b"0004;Short;Di",
    b"0005;Long;Ed;2000;P5;extra;",
    b"",
    b"0006;Caf\xe9;Fa;NA;P6",
    b"0007;Caf\xc3\xa9;Ga;;P7",
    b" 0008 ;  Spaced ;Ha;N/A;P8",
]


def _lines(spark):
    rows = [("drop.csv", i + 1, bytearray(b)) for i, b in enumerate(LINES)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line binary")


def _brute(charset, tolerant):
    out = {}
    for i, raw in enumerate(LINES):
        if i == 0 or not raw:
            continue
        fields = next(csv.reader([raw.decode(charset, errors="replace")], delimiter=";", quotechar='"'))
        if tolerant and len(fields) > 5:
            continue
        fields = (fields + [None] * 5)[:5]
        missing = {"", *MISSING_TOKENS} if tolerant else {""}
        out[i + 1] = tuple(None if v is None or v in missing else v for v in fields)
    return out


def test_inferred_dialect(spark):
    got = {r["line_no"]: tuple(r[2:]) for r in books_csv_inferred(_lines(spark)).collect()}
    assert got == _brute("utf-8", False)
    assert got[3][1] == "Semi; colon" and got[4][1] == 'Say "hi"' and got[4][3] == "NULL"
    assert got[8][1] == "Caf�" and got[9][1] == "Café"


def test_tolerant_dialect(spark):
    got = {r["line_no"]: tuple(r[2:]) for r in books_csv_tolerant(_lines(spark)).collect()}
    assert got == _brute("latin-1", True)
    assert 6 not in got and got[5][2] == "Di" and got[5][3] is None
    assert got[8][1] == "Café" and got[9][1] == "CafÃ©" and got[8][3] is None


def test_field_count_ignores_quoted_separators(spark):
    df = spark.createDataFrame([('a;"b;c";d',), ("a;;",), ("x",)], "t string")
    assert [r[0] for r in df.select(field_count(df.t)).collect()] == [3, 3, 1]
