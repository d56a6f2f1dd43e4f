"""Parse landed book CSV files stored one physical line per row.

The landing table keeps each file's raw bytes as (file_name, line_no, line), so
parsing is a per-row expression: decode the bytes, split the fields with
Spark's CSV parser (``from_csv``), and handle the file-level rules (header,
empty lines, field counts) as filters. Every line parses independently, so the
work spreads over all tasks whatever the file sizes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.sources.schemas import BOOK_CSV_COLUMNS, LANDING_LINES
from shelfwise.sources.tables import conform

# The drops' dialect: ';' separates, '"' quotes, '""' inside quotes is one quote.
CSV_OPTIONS = {"sep": ";", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}

# Tokens that the report reader takes as missing values, besides the empty field.
MISSING_TOKENS = ["NULL", "null", "NA", "N/A", "n/a", "NaN", "nan", "None", "#N/A", "<NA>"]

# A doubled quote inside a field counts as the end of one piece and the start of the next.
_QUOTED = r'"[^"]*"'


def decode_line(line: Column, charset: str) -> Column:
    """Bytes to text. UTF-8 turns invalid bytes into U+FFFD; Latin-1 maps every byte."""
    if charset.upper().replace("_", "-") in ("UTF-8", "UTF8"):
        return F.make_valid_utf8(line.cast("string"))
    return F.decode(line, charset)


def field_count(text: Column) -> Column:
    """Number of fields on a line: separators outside quoted fields, plus one."""
    bare = F.regexp_replace(text, _QUOTED, "")
    return F.length(bare) - F.length(F.replace(bare, F.lit(";"), F.lit(""))) + 1


def parse_book_lines(lines: DataFrame, charset: str = "UTF-8", max_fields: int | None = None,
                     missing_tokens=()) -> DataFrame:
    """One row per data line: file_name, line_no and the five book fields as text.

    Line 1 of each file is the header and empty lines are skipped. Short lines
    are padded with nulls; with ``max_fields`` set, longer lines are skipped,
    otherwise their extra fields are dropped. An empty field, and any of
    ``missing_tokens``, is null; nothing is trimmed.
    """
    lines = conform(lines, LANDING_LINES, "landing_lines")
    data = lines.where((F.col("line_no") > 1) & (F.length("line") > 0))
    text = decode_line(F.col("line"), charset)
    ddl = ", ".join(f"{c} STRING" for c in BOOK_CSV_COLUMNS)
    parsed = data.select("file_name", "line_no", text.alias("_text"))
    if max_fields is not None:
        parsed = parsed.where(field_count(F.col("_text")) <= max_fields)
    parsed = parsed.select("file_name", "line_no", F.from_csv("_text", ddl, CSV_OPTIONS).alias("_f"))
    missing = ["", *missing_tokens]

    def clean(c):
        v = F.col(f"_f.{c}")
        return F.when(v.isin(missing), F.lit(None).cast("string")).otherwise(v).alias(c)

    return parsed.select("file_name", "line_no", *[clean(c) for c in BOOK_CSV_COLUMNS])


def books_csv_inferred(lines: DataFrame) -> DataFrame:
    """Book drops read as the Silver job reads them: UTF-8, lenient field counts."""
    return parse_book_lines(lines, "UTF-8")


def books_csv_tolerant(lines: DataFrame) -> DataFrame:
    """Book drops read as the reports read them: Latin-1, over-long lines skipped,
    missing-value tokens as null."""
    return parse_book_lines(lines, "ISO-8859-1", max_fields=len(BOOK_CSV_COLUMNS), missing_tokens=MISSING_TOKENS)
