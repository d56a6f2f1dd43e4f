"""Cleaning of the landed tables, with quarantine of what cleaning drops."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.parsing import lenient_int, parse_age
from shelfwise.operators.dedup import first_by_lineage
from shelfwise.operators.joins import stored
from shelfwise.operators.multiset import except_all
from shelfwise.sources.schemas import BOOKS, RATINGS, USERS
from shelfwise.sources.tables import conform

BOOK_COLUMNS = ["isbn", "title", "author", "pub_year", "publisher", "image_url"]


def books_kept_lines(books: DataFrame, columns=None, extra=()) -> DataFrame:
    """The catalogue line kept for each ISBN, with its lineage columns.

    Lines without ISBN or title go first, so a titled later listing can win
    over an untitled first one; then the earliest (src_file, src_line) stays.
    Values are kept exactly as written. ``columns`` limits the carried book
    columns (the winner does not depend on them), so callers that need only a
    title do not read or shuffle the rest; ``extra`` names undeclared columns to carry.
    """
    books = conform(books, BOOKS, "books", extra)
    if columns is not None:
        keep = ["isbn", "title", *[c for c in columns if c not in ("isbn", "title")], "src_file", "src_line"]
        books = books.select(*keep)
    usable = books.where(F.col("isbn").isNotNull() & F.col("title").isNotNull())
    return first_by_lineage(usable, "isbn")


def books_clean(books: DataFrame, columns=None, extra=()) -> DataFrame:
    """One catalogue row per ISBN (isbn, title, author, pub_year, publisher, image_url).

    With ``columns``, only isbn, title and those columns are returned; without, ``extra`` columns follow.
    """
    kept = books_kept_lines(books, columns, extra)
    if columns is None:
        return kept.select(*BOOK_COLUMNS, *extra)
    return kept.select("isbn", "title", *[c for c in columns if c not in ("isbn", "title")])


def users_kept_lines(users: DataFrame, extra=()) -> DataFrame:
    """The profile line kept for each user id: the earliest by lineage."""
    users = conform(users, USERS, "users", extra)
    return first_by_lineage(users.where(F.col("user_id").isNotNull()), "user_id")


def users_clean(users: DataFrame, extra=()) -> DataFrame:
    """One profile per user id with the age text parsed to an integer.

    The first line is chosen before parsing, so a later line never repairs a bad
    age.
    """
    return users_kept_lines(users, extra).select("user_id", "location", parse_age("age").alias("age"), *extra)


def ratings_clean(ratings: DataFrame, min_rating: int = 0, extra=()) -> DataFrame:
    """Rating events whose text converts to an integer of at least ``min_rating``.

    Everything else stays: repeats, re-rated pairs, unknown readers and books.
    There is no upper bound, so 11 stays; zero means "read, not scored" and is
    kept by default (``min_rating=1`` keeps explicit scores only).
    """
    ratings = conform(ratings, RATINGS, "ratings", extra)
    parsed = ratings.withColumn("rating", lenient_int("rating"))
    return parsed.where(F.col("rating") >= min_rating).select(*RATINGS.names, *extra)


def rejected_books(books: DataFrame) -> DataFrame:
    """Every catalogue row that cleaning does not keep, with the reason.

    The difference is a multiset difference: one copy of each kept line is
    removed, so extra copies of an exactly repeated line are quarantined as
    duplicates. Copies are counted with a map-side-combined aggregation and
    re-emitted in chunks spread over all tasks, so a heavily repeated line
    does not pile up in one task.
    """
    books = conform(books, BOOKS, "books")
    kept = books_kept_lines(books).select(*books.columns)
    dropped = except_all(books, kept)
    reason = (F.when(F.col("isbn").isNull(), "no_isbn")
               .when(F.col("title").isNull(), "no_title")
               .otherwise("duplicate_isbn"))
    return dropped.withColumn("reason", reason)


def rejected_users(users: DataFrame) -> DataFrame:
    """Every profile row that cleaning does not keep, with the reason."""
    users = conform(users, USERS, "users")
    kept = users_kept_lines(users).select(*users.columns)
    dropped = except_all(users, kept)
    reason = F.when(F.col("user_id").isNull(), "no_user_id").otherwise("duplicate_user")
    return dropped.withColumn("reason", reason)


def rejected_ratings(books: DataFrame, users: DataFrame, ratings: DataFrame) -> DataFrame:
    """Every rating event that yields no Silver row, with its first failing reason.

    Reasons in order: 'bad_rating', 'no_user', 'no_book'. The rating table is
    probed against the cleaned key sets with left joins (one row per key on the
    right, so nothing multiplies).
    """
    ratings = conform(ratings, RATINGS, "ratings")
    user_keys = stored(users.where("user_id IS NOT NULL").select("user_id").distinct()).withColumn("_has_user", F.lit(True))
    book_keys = stored(books.where("isbn IS NOT NULL AND title IS NOT NULL").select("isbn").distinct()).withColumn("_has_book", F.lit(True))
    probed = (ratings.withColumn("_value", lenient_int("rating"))
                     .join(user_keys, "user_id", "left")
                     .join(book_keys, "isbn", "left"))
    reason = (F.when(F.col("_value").isNull() | (F.col("_value") < 0), "bad_rating")
               .when(F.col("_has_user").isNull(), "no_user")
               .when(F.col("_has_book").isNull(), "no_book"))
    return (probed.withColumn("reason", reason)
                  .where(F.col("reason").isNotNull())
                  .select(*ratings.columns, "reason"))


def age_parse_audit(users: DataFrame) -> DataFrame:
    """How often each age text occurs in all profile lines, and what it parses to."""
    users = conform(users, USERS, "users")
    counts = users.groupBy(F.col("age").alias("age_text")).agg(F.count(F.lit(1)).alias("lines"))
    return counts.select("age_text", parse_age("age_text").alias("age"), "lines")


def rating_parse_audit(ratings: DataFrame) -> DataFrame:
    """How often each rating text occurs, its integer value and whether it is kept."""
    ratings = conform(ratings, RATINGS, "ratings")
    counts = ratings.groupBy(F.col("rating").alias("rating_text")).agg(F.count(F.lit(1)).alias("rows"))
    value = lenient_int("rating_text")
    return counts.select("rating_text", value.alias("rating"),
                         F.coalesce(value >= 0, F.lit(False)).alias("kept"), "rows")



# Expected results as SQL (DuckDB dialect, over views named books, users and ratings)
# stating what the cleaning jobs return; tests compare the jobs with it.
_AGE_RE = r"^ *\+?([0-9]{1,9}) *(- *\+?([0-9]{1,9}) *)?$"
AGE_TEXT_TO_INT_SQL = (
    "CASE WHEN NOT regexp_matches({c}, '" + _AGE_RE + "') THEN NULL "
    "WHEN regexp_extract({c}, '" + _AGE_RE + "', 3) = '' "
    "THEN CAST(regexp_extract({c}, '" + _AGE_RE + "', 1) AS INTEGER) "
    "ELSE CAST((CAST(regexp_extract({c}, '" + _AGE_RE + "', 1) AS BIGINT) "
    "+ CAST(regexp_extract({c}, '" + _AGE_RE + "', 3) AS BIGINT)) // 2 AS INTEGER) END")
_INT_RE = r"^ *([+-]?[0-9]+)(\.[0-9]*)? *$"
RATING_TEXT_TO_INT_SQL = (
    "CASE WHEN regexp_extract({c}, '" + _INT_RE + "', 1) <> '' "
    "THEN TRY_CAST(regexp_extract({c}, '" + _INT_RE + "', 1) AS INTEGER) "
    r"WHEN regexp_matches({c}, '^ *[+-]?\.[0-9]* *$') THEN 0 END")

CLEANED_TABLES_SQL = """
books_clean AS (
  SELECT isbn, title, author, pub_year, publisher, image_url FROM books
  WHERE isbn IS NOT NULL AND title IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY isbn ORDER BY src_file, src_line) = 1),
users_clean AS (
  SELECT user_id, location, """ + AGE_TEXT_TO_INT_SQL.replace("{c}", "age") + """ AS age
  FROM users WHERE user_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY src_file, src_line) = 1),
ratings_parsed AS (
  SELECT *, """ + RATING_TEXT_TO_INT_SQL.replace("{c}", "rating") + """ AS rating_int FROM ratings),
ratings_clean AS (
  SELECT user_id, isbn, rating_int AS rating, src_file, src_line, landed_at
  FROM ratings_parsed WHERE rating_int >= 0)
"""

BOOKS_CLEAN_SQL = "WITH " + CLEANED_TABLES_SQL + "SELECT * FROM books_clean"
USERS_CLEAN_SQL = "WITH " + CLEANED_TABLES_SQL + "SELECT * FROM users_clean"
RATINGS_CLEAN_SQL = "WITH " + CLEANED_TABLES_SQL + "SELECT * FROM ratings_clean"

REJECTED_BOOKS_SQL = """
WITH numbered AS (
  SELECT *, row_number() OVER (PARTITION BY isbn ORDER BY src_file, src_line) AS pos
  FROM books WHERE isbn IS NOT NULL AND title IS NOT NULL)
SELECT isbn, title, author, pub_year, publisher, image_url, src_file, src_line,
       CASE WHEN isbn IS NULL THEN 'no_isbn' ELSE 'no_title' END AS reason
FROM books WHERE isbn IS NULL OR title IS NULL
UNION ALL
SELECT isbn, title, author, pub_year, publisher, image_url, src_file, src_line, 'duplicate_isbn'
FROM numbered WHERE pos > 1
"""

REJECTED_USERS_SQL = """
SELECT user_id, location, age, src_file, src_line, 'no_user_id' AS reason FROM users WHERE user_id IS NULL
UNION ALL
SELECT user_id, location, age, src_file, src_line, 'duplicate_user' FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY src_file, src_line) AS pos
  FROM users WHERE user_id IS NOT NULL) WHERE pos > 1
"""

REJECTED_RATINGS_SQL = "WITH " + CLEANED_TABLES_SQL + """
SELECT r.user_id, r.isbn, r.rating, r.src_file, r.src_line, r.landed_at,
       CASE WHEN r.rating_int IS NULL OR r.rating_int < 0 THEN 'bad_rating'
            WHEN u.user_id IS NULL THEN 'no_user'
            WHEN b.isbn IS NULL THEN 'no_book' END AS reason
FROM ratings_parsed r
LEFT JOIN users_clean u ON r.user_id = u.user_id
LEFT JOIN books_clean b ON r.isbn = b.isbn
WHERE r.rating_int IS NULL OR r.rating_int < 0 OR u.user_id IS NULL OR b.isbn IS NULL
"""

AGE_PARSE_AUDIT_SQL = ("SELECT age AS age_text, " + AGE_TEXT_TO_INT_SQL.replace("{c}", "age")
                       + " AS age, count(*) AS lines FROM users GROUP BY age")

RATING_PARSE_AUDIT_SQL = (
    "SELECT rating_text, rating, coalesce(rating >= 0, false) AS kept, rows FROM ("
    "SELECT rating AS rating_text, " + RATING_TEXT_TO_INT_SQL.replace("{c}", "rating")
    + " AS rating, count(*) AS rows FROM ratings GROUP BY rating)")
