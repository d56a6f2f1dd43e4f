"""Cleaning, quarantine, Silver and the Gold summary on the hand-sized fixture."""

from __future__ import annotations

from collections import Counter

import pytest

from shelfwise.plans import cleaning
from shelfwise.plans.silver import silver
from tests import fixtures


@pytest.fixture(scope="module")
def raw(spark):
    return fixtures.tables(spark)


def test_books_clean_keeps_first_titled_listing(raw):
    books = {r["isbn"]: r for r in cleaning.books_clean(raw[0]).collect()}
    assert sorted(books) == ["0000000011", "000000002X", "0000000033", "0000000055", "0000000066"]
    assert books["0000000033"]["title"] == "Beta; Revised"
    assert books["0000000066"]["title"] == "Gamma"


def test_users_clean_parses_the_first_profile(raw):
    ages = {r["user_id"]: r["age"] for r in cleaning.users_clean(raw[1]).collect()}
    assert ages == {2: 25, 9: 29, 10: 100, 11: None}


def test_ratings_clean_keeps_zero_and_eleven(raw):
    values = Counter(r["rating"] for r in cleaning.ratings_clean(raw[2]).collect())
    assert values[0] == 1 and values[11] == 1 and -1 not in values and len(list(values.elements())) == 14


def test_rejections_account_for_every_row(raw):
    books, users, ratings = raw
    kept_b = cleaning.books_kept_lines(books).count()
    assert kept_b + cleaning.rejected_books(books).count() == books.count()
    reasons = Counter(r["reason"] for r in cleaning.rejected_books(books).collect())
    assert reasons == {"no_title": 2, "no_isbn": 1, "duplicate_isbn": 2}
    user_reasons = Counter(r["reason"] for r in cleaning.rejected_users(users).collect())
    assert user_reasons == {"no_user_id": 1, "duplicate_user": 2}
    silver_rows = silver(books, users, ratings).count()
    rejected = Counter(r["reason"] for r in cleaning.rejected_ratings(books, users, ratings).collect())
    assert rejected == {"bad_rating": 2, "no_user": 2, "no_book": 2}
    assert silver_rows + sum(rejected.values()) == ratings.count()


def test_min_rating_keeps_explicit_scores(raw):
    assert all(r["rating"] >= 1 for r in cleaning.ratings_clean(raw[2], min_rating=1).collect())


def test_books_clean_with_fewer_columns_keeps_the_same_winners(raw):
    full = {r["isbn"]: r["title"] for r in cleaning.books_clean(raw[0]).collect()}
    slim = cleaning.books_clean(raw[0], columns=["title"])
    assert slim.columns == ["isbn", "title"]
    assert {r["isbn"]: r["title"] for r in slim.collect()} == full
