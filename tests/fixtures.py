"""A hand-sized catalogue, reader and rating set with known cleaning results.

All rows are made up for the tests. Lineage columns (src_file, src_line) give
file order; the comments say which rule each odd row exercises.
"""

from __future__ import annotations

import datetime as dt

from shelfwise.sources.schemas import BOOKS, RATINGS, USERS

BOOK_ROWS = [
    ("0000000011", "Alpha", "Ann", "1999", "P1", "u1", "books/b.csv", 2),
    ("000000002X", "Alpha", "Ann", "2001", "P2", "u2", "books/b.csv", 3),
    ("0000000033", "Beta; Revised", "Bo", "0", "P1", "u3", "books/b.csv", 4),
    ("0000000033", "Beta Again", "Bo", "2002", "P1", "u3", "books/b.csv", 5),     # later listing loses
    ("0000000044", None, "Cy", "2001", "P3", "u4", "books/b.csv", 6),             # no title
    (None, "No Key", "Di", "2001", "P3", "u5", "books/b.csv", 7),                 # no isbn
    ("0000000055", "Café", "Ed", "unknown", "P2", "u6", "books/b.csv", 8),
    ("0000000055", "Café", "Ed", "unknown", "P2", "u6", "books/b.csv", 8),       # landed twice
    ("0000000066", None, "Fa", "1990", "P4", "u7", "books/a.csv", 9),             # untitled first listing
    ("0000000066", "Gamma", "Fa", "1991", "P4", "u7", "books/b.csv", 10),         # titled later listing wins
]

USER_ROWS = [
    (2, "a, x", "25", "users/u.csv", 2),
    (9, "b, x", "25-34", "users/u.csv", 3),
    (10, "c, y", "100", "users/u.csv", 4),
    (11, "d, y", "NULL", "users/u.csv", 5),
    (2, "e, z", "60", "users/u.csv", 6),         # moved: the first profile stays
    (None, "f, z", "30", "users/u.csv", 7),      # no id
    (10, "c, y", "100", "users/u.csv", 4),       # landed twice
]

_T = dt.datetime(2026, 1, 1, 5, 0)

RATING_ROWS = [
    (2, "0000000011", "8", "ratings/2026-01-01/r.csv", 2, _T),
    (2, "0000000011", "6", "ratings/2026-01-01/r.csv", 3, _T),
    (2, "000000002X", "0", "ratings/2026-01-01/r.csv", 4, _T),
    (9, "0000000011", "7.9", "ratings/2026-01-01/r.csv", 5, _T),
    (9, "0000000033", "10", "ratings/2026-01-01/r.csv", 6, _T),
    (10, "0000000033", "4", "ratings/2026-01-01/r.csv", 7, _T),
    (10, "0000000055", "11", "ratings/2026-01-01/r.csv", 8, _T),
    (11, "000000002X", "5", "ratings/2026-01-01/r.csv", 9, _T),
    (11, "0000000044", "9", "ratings/2026-01-01/r.csv", 10, _T),   # book dropped: no_book
    (11, "0000000011", "-1", "ratings/2026-01-01/r.csv", 11, _T),  # negative: bad_rating
    (11, "0000000033", "bad", "ratings/2026-01-01/r.csv", 12, _T), # junk: bad_rating
    (99, "0000000011", "3", "ratings/2026-01-01/r.csv", 13, _T),   # unknown reader: no_user
    (2, "9999999999", "3", "ratings/2026-01-01/r.csv", 14, _T),    # unknown book: no_book
    (None, "0000000011", "5", "ratings/2026-01-01/r.csv", 15, _T), # no reader: no_user
    (9, "0000000066", "6", "ratings/2026-01-01/r.csv", 16, _T),
    (9, "0000000066", "6", "ratings/2026-01-01/r.csv", 16, _T),    # landed twice: both count
]


def tables(spark):
    return (spark.createDataFrame(BOOK_ROWS, BOOKS), spark.createDataFrame(USER_ROWS, USERS),
            spark.createDataFrame(RATING_ROWS, RATINGS))
