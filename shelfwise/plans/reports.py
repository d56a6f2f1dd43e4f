"""Reports over the raw joined tables: age bands, top titles, year matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions.bands import AGE_LABELS, age_group, band_ordinal, band_table
from shelfwise.functions.formatting import decimal_label
from shelfwise.functions.parsing import decimal_number, year_number
from shelfwise.operators.ranking import top_n_per_group
from shelfwise.sources.csv_drops import read_tolerant_drops
from shelfwise.sources.schemas import BOOKS, RATINGS, USERS
from shelfwise.sources.sinks import replace_table
from shelfwise.sources.tables import conform

AS_OF_YEAR = 2025
MIN_YEAR = 1000


def raw_joined(books: DataFrame, users: DataFrame, ratings: DataFrame) -> DataFrame:
    """Raw ratings joined to raw profiles and listings, without cleaning.

    Repeated profile or listing lines multiply their ratings, exactly as a
    report over the landed files sees them. Ratings and ages are read as
    decimal numbers; text that is not a number becomes null.
    """
    r = conform(ratings, RATINGS, "ratings").select("user_id", "isbn", "rating")
    u = conform(users, USERS, "users").select("user_id", "age")
    b = conform(books, BOOKS, "books").select("isbn", "title", "pub_year")
    joined = r.join(u, "user_id", "inner").join(b, "isbn", "inner")
    return joined.select("user_id", "isbn", "title", "pub_year",
                         decimal_number("rating").alias("rating"),
                         decimal_number("age").alias("age"))


def banded(joined: DataFrame) -> DataFrame:
    """Raw joined rows with the reader's age band; rows outside every band go.

    Age is truncated toward zero; ages 5..99 fall in a band (100 passes the
    range check of the reports but lies in no band).
    """
    age_int = F.when((F.col("age") >= 5) & (F.col("age") < 101), F.col("age").cast("int"))
    with_age = joined.withColumn("age", age_int).where(F.col("age").isNotNull())
    grouped = with_age.withColumn("age_group", age_group("age")).where(F.col("age_group").isNotNull())
    return grouped.select("user_id", "isbn", "title", "pub_year", "rating", "age", "age_group",
                          band_ordinal("age_group").alias("band"))


def age_group_counts(bands: DataFrame) -> DataFrame:
    """Rating rows per age band; all seven bands appear, empty ones with 0."""
    counts = bands.groupBy("age_group").agg(F.count(F.lit(1)).alias("n"))
    table = band_table(bands.sparkSession)
    return (table.join(F.broadcast(counts), "age_group", "left")
                 .select("age_group", "band", F.coalesce("n", F.lit(0)).cast("long").alias("n")))


def age_title_stats(bands: DataFrame) -> DataFrame:
    """Mean and count of non-null ratings per (age band, title); no minimum support."""
    return (bands.where(F.col("title").isNotNull())
                 .groupBy("age_group", "title")
                 .agg(F.avg("rating").alias("avg_rating"), F.count("rating").alias("rating_count")))


def top_titles_by_age_group(bands: DataFrame, n: int = 5, min_count: int = 10) -> DataFrame:
    """The ``n`` best titles per age band among titles with ``min_count`` ratings.

    Ties in the mean go to the title first in code-point order.
    """
    stats = age_title_stats(bands).where(F.col("rating_count") >= min_count)
    ranked = top_n_per_group(stats, ["age_group"], [F.col("avg_rating").desc(), F.col("title").asc()], n)
    return ranked.select("age_group", "title", "avg_rating", "rating_count", "rnk")


def distinct_age_groups(top_titles: DataFrame) -> DataFrame:
    """Age bands with at least one qualifying top title, with their ordinal."""
    return top_titles.select("age_group").distinct().select("age_group", band_ordinal("age_group").alias("band"))


def top_titles_display(top_titles: DataFrame) -> DataFrame:
    """Chart rows: per band, lowest mean first, with a two-decimal label."""
    w = Window.partitionBy("age_group").orderBy(F.col("avg_rating").asc(), F.col("title").desc())
    return top_titles.select(
        "age_group", band_ordinal("age_group").alias("band"),
        F.row_number().over(w).cast("int").alias("display_order"),
        "title", "avg_rating", decimal_label("avg_rating").alias("label"))


def slice_group(top_titles: DataFrame, group: str) -> DataFrame:
    """One age band's rows of a per-band report."""
    return top_titles.where(F.col("age_group") == group)


def rating_distribution(ratings: DataFrame) -> DataFrame:
    """How often each numeric rating value occurs in the raw ratings."""
    values = conform(ratings, RATINGS, "ratings").select(decimal_number("rating").alias("rating"))
    return values.where(F.col("rating").isNotNull()).groupBy("rating").agg(F.count(F.lit(1)).alias("n"))


def rating_distribution_by_age_group(bands: DataFrame) -> DataFrame:
    """How often each raw rating value occurs within each age band."""
    return (bands.where(F.col("rating").isNotNull())
                 .groupBy("age_group", "rating").agg(F.count(F.lit(1)).alias("n")))


def plausible_years(bands: DataFrame, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Banded rows whose publication year is a number within MIN_YEAR..as_of_year."""
    with_year = bands.withColumn("pub_year", year_number("pub_year"))
    return with_year.where(F.col("pub_year").between(MIN_YEAR, as_of_year))


def year_counts(bands: DataFrame, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Banded rows per plausible publication year."""
    return plausible_years(bands, as_of_year).groupBy("pub_year").agg(F.count(F.lit(1)).alias("n"))


def top_publication_years(bands: DataFrame, k: int = 20, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """The ``k`` most-rated plausible years, ties to the earlier year, ranked 1..k."""
    counts = year_counts(bands, as_of_year)
    order = [F.col("n").desc(), F.col("pub_year").asc()]
    limited = counts.orderBy(*order).limit(k)
    return limited.select("pub_year", "n", F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"))


def age_year_cells(bands: DataFrame, k: int = 20, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Mean rating per (age band, year) for the ``k`` most-rated plausible years.

    The top years are at most ``k`` rows, so the semi join broadcasts a table
    of bounded size. Cells whose ratings are all null are absent and their
    years are not replaced.
    """
    rows = plausible_years(bands, as_of_year)
    top = top_publication_years(bands, k, as_of_year).select("pub_year")
    cells = (rows.join(F.broadcast(top), "pub_year", "left_semi")
                 .groupBy("age_group", "pub_year").agg(F.avg("rating").alias("avg_rating")))
    return cells.where(F.col("avg_rating").isNotNull()).select("age_group", "pub_year", "avg_rating")


def age_year_matrix(cells: DataFrame) -> DataFrame:
    """Age bands as rows and publication years as columns in ascending order.

    The column list is the set of years present in the cells (at most 20, from
    the top-years step), collected to name the pivot columns; an absent cell
    is null, not 0.
    """
    years = sorted(r["pub_year"] for r in cells.select("pub_year").distinct().collect())
    wide = cells.groupBy("age_group").pivot("pub_year", years).agg(F.first("avg_rating"))
    wide = wide.withColumn("band", band_ordinal("age_group"))
    return wide.select("age_group", "band", *[F.col(str(y)) for y in years]).orderBy("band")


def age_year_heatmap(cells: DataFrame) -> DataFrame:
    """Every age band with every publication year of the cells, with the mean and its one-decimal label.

    A cell without ratings has a null mean and an empty label.
    """
    bands = F.array(*[F.struct(F.lit(label).alias("age_group"), F.lit(i).alias("band")) for i, label in enumerate(AGE_LABELS, start=1)])
    grid = cells.select("pub_year").distinct().select("pub_year", F.explode(bands).alias("b")).select("b.*", "pub_year")
    label = F.coalesce(decimal_label("avg_rating", 1), F.lit(""))
    return grid.join(cells, ["age_group", "pub_year"], "left").select("age_group", "band", "pub_year", "avg_rating", label.alias("label"))


def reports_from_drops(spark: SparkSession, drops: str, root: str) -> DataFrame:
    """Rebuild the three reports from the CSV files under ``drops``, write each as a table in ``root`` and return all rows.

    ``drops`` has a folder each for books, users and ratings. ``report`` names the report of a row; columns that
    a report lacks are null.
    """
    books, users, ratings = (read_tolerant_drops(spark, drops, name, schema).checkpoint() for name, schema in
                             (("books", BOOKS), ("users", USERS), ("ratings", RATINGS)))
    bands = banded(raw_joined(books, users, ratings)).checkpoint()
    reports = {"top_titles_by_age_group": top_titles_by_age_group(bands).withColumnRenamed("rating_count", "n"),
               "age_year_cells": age_year_cells(bands).withColumnRenamed("pub_year", "value"),
               "rating_distribution": rating_distribution(ratings).withColumnRenamed("rating", "value")}
    columns = {"age_group": "string", "title": "string", "value": "double", "rnk": "int", "avg_rating": "double", "n": "bigint"}
    rows = []
    for name, report in reports.items():
        replace_table(report, f"{root}/reports/{name}")
        written = spark.read.parquet(f"{root}/reports/{name}")
        rows.append(written.select(F.lit(name).alias("report"), *[
            (F.col(c) if c in written.columns else F.lit(None)).cast(kind).alias(c) for c, kind in columns.items()]))
    return rows[0].unionByName(rows[1]).unionByName(rows[2])


# Expected results as SQL (DuckDB, over views books, users, ratings) of the reports.
_DECIMAL_RE = r"^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *$"
DECIMAL_TEXT_SQL = "CASE WHEN regexp_matches({c}, '" + _DECIMAL_RE + "') THEN TRY_CAST(trim({c}) AS DOUBLE) END"

BANDED_CTES_SQL = """
raw_joined AS (
  SELECT r.user_id, r.isbn, b.title, b.pub_year,
         """ + DECIMAL_TEXT_SQL.replace("{c}", "r.rating") + """ AS rating,
         """ + DECIMAL_TEXT_SQL.replace("{c}", "u.age") + """ AS age
  FROM ratings r JOIN users u ON r.user_id = u.user_id JOIN books b ON r.isbn = b.isbn),
banded_base AS (
  SELECT user_id, isbn, title, pub_year, rating, TRY_CAST(trunc(age) AS INTEGER) AS age FROM raw_joined),
banded AS (
  SELECT user_id, isbn, title, pub_year, rating, age,
         CASE WHEN age < 10 THEN '5-9' WHEN age < 18 THEN '10-17' WHEN age < 25 THEN '18-24'
              WHEN age < 35 THEN '25-34' WHEN age < 50 THEN '35-49' WHEN age < 65 THEN '50-64'
              ELSE '65-100' END AS age_group,
         CASE WHEN age < 10 THEN 1 WHEN age < 18 THEN 2 WHEN age < 25 THEN 3
              WHEN age < 35 THEN 4 WHEN age < 50 THEN 5 WHEN age < 65 THEN 6 ELSE 7 END AS band
  FROM banded_base WHERE age >= 5 AND age < 100),
years AS (
  SELECT *, TRY_CAST(trunc(""" + DECIMAL_TEXT_SQL.replace("{c}", "pub_year") + """) AS INTEGER) AS year
  FROM banded),
plausible AS (SELECT * FROM years WHERE year BETWEEN 1000 AND 2025),
year_counts AS (SELECT year AS pub_year, count(*) AS n FROM plausible GROUP BY year),
top_years AS (
  SELECT pub_year, n, CAST(row_number() OVER (ORDER BY n DESC, pub_year) AS INTEGER) AS rank
  FROM year_counts QUALIFY rank <= 20),
title_stats AS (
  SELECT age_group, title, avg(rating) AS avg_rating, count(rating) AS rating_count
  FROM banded WHERE title IS NOT NULL GROUP BY age_group, title),
top_titles AS (
  SELECT age_group, title, avg_rating, rating_count,
         CAST(row_number() OVER (PARTITION BY age_group ORDER BY avg_rating DESC, title) AS INTEGER) AS rnk
  FROM title_stats WHERE rating_count >= 10 QUALIFY rnk <= 5)
"""

_W = "WITH " + BANDED_CTES_SQL
RAW_JOINED_SQL = _W + "SELECT * FROM raw_joined"
BANDED_RATINGS_SQL = _W + "SELECT * FROM banded"
AGE_GROUP_COUNTS_SQL = _W + """
SELECT g.age_group, g.band, count(b.band) AS n
FROM (VALUES ('5-9', 1), ('10-17', 2), ('18-24', 3), ('25-34', 4), ('35-49', 5), ('50-64', 6), ('65-100', 7))
     g(age_group, band)
LEFT JOIN banded b ON b.age_group = g.age_group GROUP BY g.age_group, g.band"""
AGE_TITLE_STATS_SQL = _W + "SELECT * FROM title_stats"
TOP_TITLES_BY_AGE_GROUP_SQL = _W + "SELECT * FROM top_titles"
DISTINCT_AGE_GROUPS_SQL = _W + """
SELECT DISTINCT t.age_group, b.band FROM top_titles t
JOIN (SELECT DISTINCT age_group, band FROM banded) b USING (age_group)"""
TOP_TITLES_DISPLAY_SQL = _W + """
SELECT t.age_group, b.band,
       CAST(row_number() OVER (PARTITION BY t.age_group ORDER BY avg_rating, title DESC) AS INTEGER) AS display_order,
       title, avg_rating, format('{:.2f}', avg_rating) AS label
FROM top_titles t JOIN (SELECT DISTINCT age_group, band FROM banded) b USING (age_group)"""
RATING_DISTRIBUTION_SQL = ("SELECT rating, count(*) AS n FROM (SELECT " + DECIMAL_TEXT_SQL.replace("{c}", "rating")
                           + " AS rating FROM ratings) WHERE rating IS NOT NULL GROUP BY rating")
RATING_DISTRIBUTION_BY_AGE_GROUP_SQL = _W + (
    "SELECT age_group, rating, count(*) AS n FROM banded WHERE rating IS NOT NULL GROUP BY age_group, rating")
YEAR_COUNTS_SQL = _W + "SELECT * FROM year_counts"
TOP_PUBLICATION_YEARS_SQL = _W + "SELECT * FROM top_years"
AGE_YEAR_CELLS_SQL = _W + """
SELECT age_group, year AS pub_year, avg(rating) AS avg_rating
FROM plausible WHERE year IN (SELECT pub_year FROM top_years)
GROUP BY age_group, year HAVING count(rating) > 0"""
AGE_YEAR_HEATMAP_SQL = "WITH cells AS (" + AGE_YEAR_CELLS_SQL + """)
SELECT g.age_group, g.band, y.pub_year, avg_rating, coalesce(format('{:.1f}', avg_rating), '') AS label
FROM (SELECT DISTINCT pub_year FROM cells) y
CROSS JOIN (VALUES ('5-9', 1), ('10-17', 2), ('18-24', 3), ('25-34', 4), ('35-49', 5), ('50-64', 6), ('65-100', 7))
     g(age_group, band)
LEFT JOIN cells c ON c.age_group = g.age_group AND c.pub_year = y.pub_year"""
