"""Lasting names for layers, so that any later session can query them with SQL.

A catalogue is a folder with one small file per name, which holds the path of a table. ``attach`` gives a session a view
for every name. A view reads its table's folder whenever it is queried, so it shows the rows that are there then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.sources.sinks import path_exists, replace_table


def register(spark: SparkSession, catalogue: str, name: str, path: str) -> None:
    """Name the Parquet table at ``path``. An existing name moves to the new path."""
    if not name.isidentifier():
        raise ValueError(f"{name!r} can't be a table name")
    replace_table(spark.createDataFrame([(path,)], "path string").coalesce(1), f"{catalogue}/{name}")


def names(spark: SparkSession, catalogue: str) -> dict[str, str]:
    """All names and the paths they stand for."""
    if not path_exists(spark, catalogue):
        return {}
    # Folders that begin with an underscore hold copies that are being replaced; Spark leaves them out.
    found = spark.read.option("recursiveFileLookup", "true").schema("path string").parquet(catalogue).selectExpr("_metadata.file_path AS file", "path")
    return {r["file"].rsplit("/", 2)[1]: r["path"] for r in found.collect() if "/_" not in r["file"].removeprefix(catalogue)}


def attach(spark: SparkSession, catalogue: str) -> list[str]:
    """Create a temporary view for every name of the catalogue and return the names."""
    known = names(spark, catalogue)
    for name, path in known.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS SELECT * FROM parquet.`{path}`")
    return sorted(known)


def check_names(session: SparkSession, catalogue: str, digest) -> DataFrame:
    """Query every name in ``session``: its rows, and whether they equal those of the written table.

    ``digest`` turns a table into a value that only tables with equal rows share.
    """
    found = []
    attach(session, catalogue)
    for name, path in sorted(names(session, catalogue).items()):
        by_name, written = session.sql(f"SELECT * FROM {name}"), session.read.parquet(path)
        same = by_name.dtypes == written.dtypes and digest(by_name) == digest(written)
        found.append((name, session.sql(f"SELECT count(*) FROM {name}").first()[0], same))
    return session.createDataFrame(found, "table_name string, rows bigint, same boolean")
