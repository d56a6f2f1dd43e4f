"""Scans of the landed tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.sources.schemas import RAW_SCHEMAS


def require_columns(df: DataFrame, required, what: str = "input") -> DataFrame:
    """Fail before any job runs when ``df`` lacks a required column.

    Names are compared case-sensitively; the error lists what was required and
    what is available. Only the schema is inspected, so no data is read.
    """
    available = list(df.columns)
    missing = [c for c in required if c not in available]
    if missing:
        raise ValueError(
            f"{what} is missing columns {missing}; required {list(required)}, available {available}")
    return df


def undeclared(df: DataFrame, schema: T.StructType) -> list[str]:
    """Names of the columns that ``schema`` does not declare."""
    return [c for c in df.columns if c not in schema.names]


def conform(df: DataFrame, schema: T.StructType, what: str = "input", extra=()) -> DataFrame:
    """Select the declared columns in declared order, then ``extra`` ones, failing on a missing one.

    Columns already of the declared type pass through untouched; others are cast,
    which only happens for inputs written with a looser type.
    """
    require_columns(df, [f.name for f in schema.fields], what)
    types = dict(df.dtypes)
    cols = []
    for field in schema.fields:
        if types[field.name] == field.dataType.simpleString():
            cols.append(F.col(field.name))
        else:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
    return df.select(*cols, *extra)


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one landed Parquet table: its declared columns with their types, then all others."""
    table = spark.read.parquet(path)
    return conform(table, RAW_SCHEMAS[name], f"table {name} at {path}", undeclared(table, RAW_SCHEMAS[name]))


def table_path(dataset_dir: str, name: str) -> str:
    """Location of table ``name`` inside a dataset folder of ``<name>.parquet`` tables."""
    return f"{dataset_dir.rstrip('/')}/{name}.parquet"


def read_dataset_table(spark: SparkSession, dataset_dir: str, name: str) -> DataFrame:
    return read_table(spark, table_path(dataset_dir, name), name)


def raw_tables(spark: SparkSession, dataset_dir: str):
    """The three landed tables (books, users, ratings) of a dataset folder."""
    return tuple(read_dataset_table(spark, dataset_dir, n) for n in ("books", "users", "ratings"))


def preview(df: DataFrame, n: int = 5) -> tuple[str, list]:
    """The schema and the first ``n`` rows, for a quick look; only ``n`` rows are fetched."""
    return df.schema.simpleString(), df.limit(n).collect()
