"""Declared schemas of the landed tables and the layers built from them."""

from pyspark.sql import types as T

BOOKS = T.StructType([
    T.StructField("isbn", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("pub_year", T.StringType()),
    T.StructField("publisher", T.StringType()),
    T.StructField("image_url", T.StringType()),
    T.StructField("src_file", T.StringType()),
    T.StructField("src_line", T.LongType()),
])

USERS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("location", T.StringType()),
    T.StructField("age", T.StringType()),
    T.StructField("src_file", T.StringType()),
    T.StructField("src_line", T.LongType()),
])

RATINGS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("isbn", T.StringType()),
    T.StructField("rating", T.StringType()),
    T.StructField("src_file", T.StringType()),
    T.StructField("src_line", T.LongType()),
    T.StructField("landed_at", T.TimestampNTZType()),
])

LANDING_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.BinaryType()),
])

RAW_SCHEMAS = {"books": BOOKS, "users": USERS, "ratings": RATINGS, "landing_lines": LANDING_LINES}

# Column order of the Silver table: rating columns, then the reader's, then the book's.
SILVER_COLUMNS = [
    "user_id", "isbn", "rating", "location", "age", "title", "author", "pub_year",
    "publisher", "image_url", "src_file", "src_line", "landed_at",
]

# Header of the book catalogue CSV drops, in file order, and the names it maps to.
BOOK_CSV_HEADER = ["ISBN", "Book-Title", "Book-Author", "Year-Of-Publication", "Publisher"]
BOOK_CSV_COLUMNS = ["isbn", "title", "author", "pub_year", "publisher"]

BOOK_SUMMARY = T.StructType([
    T.StructField("isbn", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("avg_rating", T.DoubleType()),
    T.StructField("num_ratings", T.LongType()),
])
