"""CSV drops of the landed tables, read in splits and numbered by line.

Files are ``;``-separated with a header; texts with a separator or a quote are quoted and inner quotes are doubled.
``read_drops`` takes every line as a record; an empty field is null, a quoted empty one is the empty text.
``read_tolerant_drops`` reads them as the reports do: a line break in quotes belongs to its field, records that are too
long are skipped, and common tokens mean that a value is missing.
"""

from __future__ import annotations

import csv

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.session import ensure_checkpoint_dir
from shelfwise.sources.csv_lines import CSV_OPTIONS, MISSING_TOKENS, decode_line, field_count
from shelfwise.sources.sinks import path_of

# Columns that come from where a line lies instead of from its text.
LINEAGE = ("src_file", "src_line", "landed_at")
# A null value that no text equals keeps quoted empty texts apart from nulls.
_OPTIONS = {"sep": ";", "quote": '"', "escape": '"', "nullValue": "\u0000"}
# Lines of a file whose quotes are numbered together.
STRETCH = 1_000_000


def numbered_lines(spark: SparkSession, root: str, folder: str, line_break: str | None = None) -> DataFrame:
    """All lines of the CSV files under ``root/folder`` as (src_file, src_line, landed_at, line).

    ``src_file`` is the path below ``root``, ``src_line`` counts from 1 and ``landed_at`` is the file's
    modification time. Large files are read in splits: a line's place within its split plus the number of
    lines in the file's earlier splits is its number. Lines end at any common line break, or only at ``line_break``.
    """
    ensure_checkpoint_dir(spark)
    base = f"{path_of(spark, root).rstrip('/')}/"
    reader = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv")
    files = (reader.option("lineSep", line_break) if line_break else reader).text(f"{root.rstrip('/')}/{folder}")
    lines = files.select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
        F.monotonically_increasing_id().alias("place"), F.col("value").alias("line")).checkpoint()
    blocks = lines.groupBy("path", "block").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    shifts = blocks.select("path", "block", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))
    below = F.substr("path", F.instr("path", F.lit(base)) + F.lit(len(base)))
    return lines.join(shifts, ["path", "block"]).select(
        below.alias("src_file"), (F.col("place") + F.col("shift")).alias("src_line"), "landed_at", "line")


def read_drops(spark: SparkSession, root: str, name: str, schema: T.StructType) -> DataFrame:
    """The records of table ``name`` in ``root/name``, with lineage and every column that its files have.

    Fails on a file whose header lacks a declared column. Files may differ in column order and in undeclared
    columns, which stay text and are null where a file lacks them. A number that does not parse is null.
    """
    parse = lambda records, texts, width: records.select(F.from_csv("line", texts, _OPTIONS).alias("record"), *LINEAGE).select("record.*", *LINEAGE)
    return _by_header(numbered_lines(spark, root, name), name, schema, parse)


def _by_header(lines: DataFrame, name: str, schema: T.StructType, parse) -> DataFrame:
    """Parse the records of files with equal headers together; ``parse`` gets them, their columns as DDL and how many."""
    headers = lines.where("src_line = 1").select("src_file", F.col("line").alias("header"))
    tables = []
    # One row per distinct header, so as many as the layout has versions.
    for (header,) in headers.select("header").distinct().orderBy("header").collect():
        columns = next(csv.reader([header.removeprefix("\ufeff")], delimiter=";"))
        missing = [f.name for f in schema.fields if f.name not in (*columns, *LINEAGE)]
        if missing:
            raise ValueError(f"CSV files of {name} are missing columns {missing}; their header is {columns}")
        texts = ", ".join("`" + c.replace("`", "``") + "` string" for c in columns)
        own = headers.where(F.col("header") == header).select("src_file")
        tables.append(parse(lines.where("src_line > 1").join(own, "src_file", "left_semi"), texts, len(columns)))
    if not tables:
        return lines.sparkSession.createDataFrame([], schema)
    found = tables[0]
    for more in tables[1:]:
        found = found.unionByName(more, allowMissingColumns=True)
    typed = {f.name: F.col(f.name).try_cast(f.dataType) for f in schema.fields if f.name not in LINEAGE}
    landed = [c for c in LINEAGE if c not in schema.names]
    return found.withColumns(typed).drop(*landed)


def join_quoted_lines(lines: DataFrame) -> DataFrame:
    """Join the lines between an opening and its closing quote to one record, which has the number of its first line.

    A line with an odd number of quotes opens a field or closes it, in turn. Those lines are numbered by stretches of
    their file: their place in a stretch plus the number in all earlier ones. So a file of any size is read by many
    tasks, and only the lines of broken records are gathered. A quote that is never closed leaves its line as it is.
    """
    odd = lines.where((F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit("")))) % 2 == 1).select(
        "src_file", "src_line", F.floor(F.col("src_line") / STRETCH).alias("stretch")).checkpoint()
    earlier = Window.partitionBy("src_file").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    before = odd.groupBy("src_file", "stretch").agg(F.count(F.lit(1)).alias("n")).select(
        "src_file", "stretch", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    place = F.col("before") + F.row_number().over(Window.partitionBy("src_file", "stretch").orderBy("src_line"))
    broken = (odd.join(before, ["src_file", "stretch"]).select("src_file", "src_line", F.ceil(place / 2).alias("field"))
                 .groupBy("src_file", "field").agg(F.min("src_line").alias("record"), F.max("src_line").alias("last")).where("record < last")
                 .select("src_file", "record", F.explode(F.sequence("record", "last")).alias("src_line")).checkpoint())
    whole = lines.join(broken, ["src_file", "src_line"], "left_anti")
    parts = F.transform(F.array_sort(F.collect_list(F.struct("src_line", "line"))), lambda part: part["line"])
    joined = (lines.join(broken, ["src_file", "src_line"]).groupBy("src_file", "record")
                   .agg(F.array_join(parts, "\n").alias("line"), F.first("landed_at").alias("landed_at")).withColumnRenamed("record", "src_line"))
    return whole.unionByName(joined)


def read_tolerant_drops(spark: SparkSession, root: str, name: str, schema: T.StructType) -> DataFrame:
    """The records of table ``name`` in ``root/name`` as the reports read them, from files of any size.

    Every byte is one Latin-1 character. Empty lines and records with more fields than their header are skipped, shorter
    ones end in nulls, and an empty field or one of ``MISSING_TOKENS`` is null.
    """
    lines = numbered_lines(spark, root, name, "\n")
    lines = lines.withColumn("line", F.regexp_replace(decode_line(F.col("line").cast("binary"), "ISO-8859-1"), "\r$", ""))

    def parse(records: DataFrame, texts: str, width: int) -> DataFrame:
        kept = records.where((F.length("line") > 0) & (field_count(F.col("line")) <= width))
        fields = kept.select(F.from_csv("line", texts, CSV_OPTIONS).alias("record"), *LINEAGE).select("record.*", *LINEAGE)
        present = lambda c: F.when(~F.col(f"`{c}`").isin("", *MISSING_TOKENS), F.col(f"`{c}`")).alias(c)
        return fields.select(*[present(c) for c in fields.columns if c not in LINEAGE], *LINEAGE)

    return _by_header(join_quoted_lines(lines), name, schema, parse)
