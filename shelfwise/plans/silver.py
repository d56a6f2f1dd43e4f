"""The Silver table: cleaned ratings joined to their reader and book."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators.joins import stored
from shelfwise.plans.bronze import BRONZE_SCHEMAS, bronze_ingest, read_bronze
from shelfwise.plans.cleaning import BOOK_COLUMNS, books_clean, ratings_clean, users_clean
from shelfwise.sources.csv_drops import read_drops
from shelfwise.sources.schemas import BOOKS, RATINGS, SILVER_COLUMNS, USERS
from shelfwise.sources.sinks import replace_table
from shelfwise.sources.tables import require_columns, undeclared


def _extra_columns(tables: dict) -> tuple[dict, dict]:
    """The tables with undeclared columns under names that Silver has free, and those names per table."""
    taken, extras = {c.lower() for c in SILVER_COLUMNS}, {}
    for name, (df, schema) in tables.items():
        extras[name] = []
        for column in undeclared(df, schema):
            free = column
            while free.lower() in taken:
                free = f"{name}_{free}"
            taken.add(free.lower())
            df = df.withColumnRenamed(column, free)
            extras[name].append(free)
        tables[name] = (df, schema)
    return {name: df for name, (df, _) in tables.items()}, extras


def silver(books: DataFrame, users: DataFrame, ratings: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One denormalised row per cleaned rating whose reader and book are known.

    Both joins are inner equi-joins against tables with one row per key, so no
    rating multiplies. The cleaned readers and books are written first; joins from
    stored tables are planned from measured sizes, and adaptive execution splits the
    ratings of very active readers and of best-sellers over several tasks. Columns that no schema declares follow the declared
    ones, from ratings, readers and books in turn; one whose name is taken gets
    its table's name in front.

    ``columns`` limits the result to some of the declared columns. The rows stay the same, but the joins then move only
    what is asked for, which is a small part of a rating with its file, reader and book.
    """
    for df, schema, name in ((books, BOOKS, "books"), (users, USERS, "users"), (ratings, RATINGS, "ratings")):
        require_columns(df, [f.name for f in schema.fields], name)
    tables, extra = _extra_columns({"ratings": (ratings, RATINGS), "users": (users, USERS), "books": (books, BOOKS)})
    kept = columns or [*SILVER_COLUMNS, *extra["ratings"], *extra["users"], *extra["books"]]
    needed = lambda df: df.select(*[c for c in df.columns if c in kept or c in ("user_id", "isbn")])
    readers = stored(needed(users_clean(tables["users"], extra["users"])))
    listed = stored(needed(books_clean(tables["books"], columns and [c for c in BOOK_COLUMNS if c in columns], extra["books"])))
    return needed(ratings_clean(tables["ratings"], extra=extra["ratings"])).join(readers, "user_id").join(listed, "isbn").select(*kept)


def build_silver(books: DataFrame, users: DataFrame, ratings: DataFrame, path: str) -> DataFrame:
    """Write Silver to ``path``, replacing the previous copy, and return the written table."""
    replace_table(silver(books, users, ratings), path)
    return books.sparkSession.read.parquet(path)


def csv_drops_to_silver(spark: SparkSession, drops: str, root: str) -> DataFrame:
    """Land the CSV files under ``drops`` as Bronze in ``root``, build Silver from them and return it.

    ``drops`` has a folder each for books, users and ratings. All headers are checked before anything is written.
    """
    bronze_ingest(spark, {name: read_drops(spark, drops, name, schema) for name, schema in BRONZE_SCHEMAS.items()}, root)
    return build_silver(*[read_bronze(spark, root, name) for name in ("books", "users", "ratings")], f"{root}/silver")


def _silver_sql():
    from shelfwise.plans.cleaning import CLEANED_TABLES_SQL
    return ("WITH " + CLEANED_TABLES_SQL + ", silver AS (\n  SELECT " + ", ".join(SILVER_COLUMNS)
            + "\n  FROM ratings_clean JOIN users_clean USING (user_id) JOIN books_clean USING (isbn))\n")


# Expected results as SQL (DuckDB) of the Silver table, as CTEs ending in ``silver``.
SILVER_CTES_SQL = _silver_sql()
SILVER_SQL = SILVER_CTES_SQL + "SELECT * FROM silver"
