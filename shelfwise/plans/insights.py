"""Operational insights over Silver and the landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.parsing import in_closed_range, year_number
from shelfwise.operators.joins import stored
from shelfwise.operators.ranking import top_k
from shelfwise.operators.sketches import approx_distinct, heavy_hitters, histogram_quantiles
from shelfwise.plans.cleaning import CLEANED_TABLES_SQL, books_clean
from shelfwise.plans.reports import DECIMAL_TEXT_SQL
from shelfwise.plans.silver import SILVER_CTES_SQL
from shelfwise.sources.schemas import RATINGS
from shelfwise.sources.tables import conform

AS_OF_YEAR = 2025


def user_age_distribution(silver: DataFrame) -> DataFrame:
    """Distinct Silver readers per parsed age (null ages form one row)."""
    return silver.select("user_id", "age").distinct().groupBy("age").agg(F.count(F.lit(1)).alias("users"))


def books_rated_by_location(silver: DataFrame) -> DataFrame:
    """Distinct books rated from each exact location text (null forms one row)."""
    return (silver.select("location", "isbn").distinct()
                  .groupBy("location").agg(F.count(F.lit(1)).alias("books")))


def heavy_raters(silver: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most active readers with volume, breadth and mean rating.

    Rows are first combined per (reader, book) and then per reader, so the
    breadth needs no separate distinct pass and a very active reader's rows are
    combined map-side.
    """
    pairs = (silver.groupBy("user_id", "isbn")
                   .agg(F.count(F.lit(1)).alias("_n"),
                        F.sum(F.when(F.col("rating") >= 1, 1).otherwise(0)).alias("_scored"),
                        F.sum("rating").alias("_sum")))
    per_user = (pairs.groupBy("user_id")
                     .agg(F.sum("_n").alias("n_ratings"), F.count(F.lit(1)).alias("n_books"),
                          F.sum("_scored").cast("long").alias("n_scored"), F.sum("_sum").alias("_sum")))
    per_user = per_user.withColumn("avg_rating", F.col("_sum").cast("double") / F.col("n_ratings"))
    ranked = top_k(per_user, [F.col("n_ratings").desc(), F.col("user_id").asc()], k)
    return ranked.select("rank", "user_id", "n_ratings", "n_books", "n_scored", "avg_rating")


def repeated_pairs(silver: DataFrame) -> DataFrame:
    """(reader, book) pairs with more than one Silver row and how their ratings differ."""
    return (silver.groupBy("user_id", "isbn")
                  .agg(F.count(F.lit(1)).alias("n_rows"),
                       F.count_distinct("rating").alias("n_distinct_ratings"),
                       F.min("rating").alias("min_rating"), F.max("rating").alias("max_rating"))
                  .where(F.col("n_rows") > 1))


def approx_distinct_readers_per_book(silver: DataFrame) -> DataFrame:
    return approx_distinct(silver, "isbn", "user_id", "readers")


def approx_distinct_books_by_location(silver: DataFrame) -> DataFrame:
    """Estimated number of different books rated from each reader location text.

    A location's ratings lie all over Silver. So different pairs are dealt out by location first: a task then keeps registers
    for its own locations only, where it would otherwise need them for nearly all of them.
    """
    pairs = silver.select("location", "isbn").distinct().repartition("location")
    return approx_distinct(pairs, "location", "isbn", "books")


def approx_rating_quantiles_per_book(silver: DataFrame) -> DataFrame:
    """Median and 90th percentile of each book's Silver ratings."""
    q = histogram_quantiles(silver, "isbn", "rating", {"median": 0.5, "p90": 0.9})
    return q.select("isbn", "n", F.col("median").cast("int"), F.col("p90").cast("int"))


def approx_heavy_books(silver: DataFrame, share: float = 0.0045) -> DataFrame:
    """Books drawing at least ``share`` of all Silver ratings, with their counts."""
    return heavy_hitters(silver.select("isbn"), "isbn", share)


def unmatched_isbns(books: DataFrame, ratings: DataFrame) -> DataFrame:
    """ISBN texts used by ratings that match no cleaned book, with rows and readers."""
    ratings = conform(ratings, RATINGS, "ratings")
    keys = stored(books_clean(books, columns=[]).select("isbn"))
    orphans = ratings.where(F.col("isbn").isNotNull()).join(keys, "isbn", "left_anti")
    return orphans.groupBy("isbn").agg(F.count(F.lit(1)).alias("rows"),
                                       F.count_distinct("user_id").alias("users"))


def publication_years(books: DataFrame, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Each cleaned book's year text, its numeric year and whether it is plausible."""
    year = year_number("pub_year")
    return books_clean(books).select("isbn", F.col("pub_year").alias("pub_year_text"), year.alias("pub_year"),
                                     in_closed_range(year, 1000, as_of_year).alias("plausible"))


def drop_manifest(ratings: DataFrame) -> DataFrame:
    """One row per daily ratings file: its day, landing time, lateness and repeats."""
    ratings = conform(ratings, RATINGS, "ratings")
    per_file = ratings.groupBy("src_file").agg(
        F.max("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("rows"),
        F.count_distinct("src_line").alias("distinct_lines"))
    day = F.to_date(F.regexp_extract("src_file", r"([0-9]{4}-[0-9]{2}-[0-9]{2})", 1), "yyyy-MM-dd")
    return per_file.select(
        "src_file", day.alias("file_day"), "landed_at", "rows", "distinct_lines",
        (F.col("rows") - F.col("distinct_lines")).alias("repeated_rows"),
        F.datediff(F.to_date("landed_at"), day).cast("int").alias("late_days"))


def _missing_to_null(text):
    return F.when((text == "") | (text == "n/a"), F.lit(None).cast("string")).otherwise(text)


def reader_country(location):
    """The country of a 'city, region, country' location: its last comma piece,
    trimmed and lower-cased; empty or 'n/a' is null."""
    loc = F.col(location) if isinstance(location, str) else location
    return _missing_to_null(F.lower(F.trim(F.element_at(F.split(loc, ","), -1))))


def country_rating_summary(silver: DataFrame) -> DataFrame:
    """Per reader country: readers, Silver ratings, explicit scores and their mean.

    Countries come from the free-text location, so case and surrounding spaces
    are normalised; readers without a usable country form the null row.
    """
    rows = silver.select(reader_country("location").alias("country"), "user_id", "rating")
    return rows.groupBy("country").agg(
        F.count_distinct("user_id").alias("readers"), F.count(F.lit(1)).alias("ratings"),
        F.count(F.when(F.col("rating") >= 1, 1)).alias("scored"),
        F.avg(F.when(F.col("rating") >= 1, F.col("rating"))).alias("avg_score"))


def publisher_rating_summary(silver: DataFrame) -> DataFrame:
    """Per publisher (trimmed, lower-cased): books rated, Silver ratings, mean explicit score."""
    name = F.lower(F.trim(F.col("publisher")))
    rows = silver.select(_missing_to_null(name).alias("publisher"), "isbn", "rating")
    return rows.groupBy("publisher").agg(
        F.count_distinct("isbn").alias("books"), F.count(F.lit(1)).alias("ratings"),
        F.avg(F.when(F.col("rating") >= 1, F.col("rating"))).alias("avg_score"))


def landing_day_summary(ratings: DataFrame) -> DataFrame:
    """Per landing date: rating files landed, their rows, and how many were late.

    A file is late when it landed after the day written in its name; the
    per-file rows are combined first, so each day aggregates one row per file.
    """
    files = drop_manifest(ratings)
    return (files.groupBy(F.to_date("landed_at").alias("landing_day"))
                 .agg(F.count(F.lit(1)).alias("files"), F.sum("rows").alias("rows"),
                      F.count(F.when(F.col("late_days") > 0, 1)).alias("late_files"),
                      F.max("late_days").alias("max_late_days")))


# Expected results as SQL (DuckDB, over views books, users, ratings) of the exact insights.

USER_AGE_DISTRIBUTION_SQL = SILVER_CTES_SQL + "SELECT age, count(DISTINCT user_id) AS users FROM silver GROUP BY age"
BOOKS_RATED_BY_LOCATION_SQL = SILVER_CTES_SQL + (
    "SELECT location, count(DISTINCT isbn) AS books FROM silver GROUP BY location")
HEAVY_RATERS_SQL = SILVER_CTES_SQL + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, user_id) AS INTEGER) AS rank, user_id,
       count(*) AS n_ratings, count(DISTINCT isbn) AS n_books,
       CAST(count(*) FILTER (WHERE rating >= 1) AS BIGINT) AS n_scored, avg(rating) AS avg_rating
FROM silver GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 20"""
REPEATED_PAIRS_SQL = SILVER_CTES_SQL + """
SELECT user_id, isbn, count(*) AS n_rows, count(DISTINCT rating) AS n_distinct_ratings,
       min(rating) AS min_rating, max(rating) AS max_rating
FROM silver GROUP BY user_id, isbn HAVING count(*) > 1"""
UNMATCHED_ISBNS_SQL = "WITH " + CLEANED_TABLES_SQL + """
SELECT isbn, count(*) AS rows, count(DISTINCT user_id) AS users FROM ratings
WHERE isbn IS NOT NULL AND isbn NOT IN (SELECT isbn FROM books_clean) GROUP BY isbn"""
PUBLICATION_YEARS_SQL = "WITH " + CLEANED_TABLES_SQL + """
SELECT isbn, pub_year AS pub_year_text, y AS pub_year, coalesce(y BETWEEN 1000 AND 2025, false) AS plausible
FROM (SELECT isbn, pub_year, TRY_CAST(trunc(""" + DECIMAL_TEXT_SQL.replace("{c}", "pub_year") + """) AS INTEGER) AS y
      FROM books_clean)"""
DROP_MANIFEST_SQL = """
SELECT src_file, CAST(regexp_extract(src_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS file_day,
       max(landed_at) AS landed_at, count(*) AS rows, count(DISTINCT src_line) AS distinct_lines,
       count(*) - count(DISTINCT src_line) AS repeated_rows,
       CAST(date_diff('day', CAST(regexp_extract(src_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE),
                      CAST(max(landed_at) AS DATE)) AS INTEGER) AS late_days
FROM ratings GROUP BY src_file"""

COUNTRY_RATING_SUMMARY_SQL = SILVER_CTES_SQL + """
SELECT country, count(DISTINCT user_id) AS readers, count(*) AS ratings,
       count(*) FILTER (WHERE rating >= 1) AS scored, avg(rating) FILTER (WHERE rating >= 1) AS avg_score
FROM (SELECT CASE WHEN c IN ('', 'n/a') THEN NULL ELSE c END AS country, user_id, rating
      FROM (SELECT lower(trim(string_split(location, ',')[-1])) AS c, user_id, rating FROM silver))
GROUP BY country"""
PUBLISHER_RATING_SUMMARY_SQL = SILVER_CTES_SQL + """
SELECT publisher, count(DISTINCT isbn) AS books, count(*) AS ratings,
       avg(rating) FILTER (WHERE rating >= 1) AS avg_score
FROM (SELECT CASE WHEN p IN ('', 'n/a') THEN NULL ELSE p END AS publisher, isbn, rating
      FROM (SELECT lower(trim(publisher)) AS p, isbn, rating FROM silver))
GROUP BY publisher"""
LANDING_DAY_SUMMARY_SQL = "WITH files AS (" + DROP_MANIFEST_SQL + """)
SELECT CAST(landed_at AS DATE) AS landing_day, count(*) AS files, sum(rows) AS rows,
       count(*) FILTER (WHERE late_days > 0) AS late_files, max(late_days) AS max_late_days
FROM files GROUP BY CAST(landed_at AS DATE)"""
