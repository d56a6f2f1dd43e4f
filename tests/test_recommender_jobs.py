"""Model jobs and reports against their definitions, computed row by row from the shared tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest

from shelfwise import jobs
from shelfwise.functions.bands import AGE_LABELS
from shelfwise.plans import reports
from shelfwise.plans.cleaning import users_clean
from shelfwise.sources.tables import preview, read_dataset_table


@pytest.fixture(scope="module")
def model(spark, small):
    return jobs.model_context(spark, small)


@pytest.fixture(scope="module")
def factors(model):
    return tuple({r["id"]: [float(x) for x in r["features"]] for r in side.collect()} for side in (model.model.userFactors, model.model.itemFactors))


def test_fitted_factors_count_their_training_rows(spark, small, model):
    train = [(r["user_index"], r["item_index"]) for r in model.train.collect()]
    want = {"user": Counter(u for u, _ in train), "item": Counter(i for _, i in train)}
    found = jobs.alternating_factor_fit(spark, small).collect()
    assert {(r["side"], r["index"]): r["n_train"] for r in found} == {(side, i): n for side, counts in want.items() for i, n in counts.items()}


def test_error_by_age_group(spark, small, model, factors):
    users, items = factors
    ages = {r["user_id"]: r["age"] for r in users_clean(read_dataset_table(spark, small, "users")).collect()}
    ids = {r["user_index"]: r["user_id"] for r in model.users.collect()}
    edges = [5, 10, 18, 25, 35, 50, 65, 100]
    misses = defaultdict(list)
    for r in model.test.collect():
        if r["user_index"] in users and r["item_index"] in items:
            age = ages.get(ids[r["user_index"]])
            band = next((label for label, a, b in zip(AGE_LABELS, edges, edges[1:]) if age is not None and a <= age < b), "unknown")
            misses[band].append(sum(x * y for x, y in zip(users[r["user_index"]], items[r["item_index"]])) - r["rating"])
    found = {r["age_group"]: (r["n_pairs"], r["rmse"]) for r in jobs.rmse_by_age_group(spark, small).collect()}
    assert found == {b: (len(m), pytest.approx(math.sqrt(sum(x * x for x in m) / len(m)), abs=1e-4)) for b, m in misses.items()}


def test_readers_for_a_book_are_those_with_the_highest_scores(spark, small, model, factors):
    users, items = factors
    ids, isbns = {r["user_id"]: r["user_index"] for r in model.users.collect()}, {r["isbn"]: r["item_index"] for r in model.items.collect()}
    found = defaultdict(dict)
    for r in jobs.recommend_readers_for_book(spark, small).collect():
        found[isbns[r["isbn"]]][r["rank"]] = (ids[r["user_id"]], r["score"])
    assert set(found) == set(items)
    for item in list(items)[:60]:
        ranked = sorted((-sum(x * y for x, y in zip(v, items[item])), u) for u, v in users.items())[:10]
        assert [found[item][k][0] for k in range(1, 11)] == [u for _, u in ranked]
        assert [found[item][k][1] for k in range(1, 11)] == pytest.approx([-s for s, _ in ranked], rel=1e-5)


def test_cold_readers_get_the_best_supported_books(spark, small, model):
    trained = {r["user_index"] for r in model.train.select("user_index").distinct().collect()}
    known = {r["user_id"] for r in model.users.collect() if r["user_index"] in trained}
    cold = {r["user_id"] for r in users_clean(read_dataset_table(spark, small, "users")).collect()} - known
    top = [(r["rank"], r["isbn"], r["title"]) for r in jobs.top_books_min_support(spark, small).where("rank <= 10").collect()]
    assert {tuple(r) for r in jobs.cold_start_recommendations(spark, small).collect()} == {(u, *book) for u in cold for book in top}


def test_matrix_holds_every_cell_and_one_group_can_be_shown(spark, small):
    cells = {(r["age_group"], str(r["pub_year"])): r["avg_rating"] for r in jobs.age_year_cells(spark, small).collect()}
    matrix = jobs.age_year_matrix(spark, small)
    years = matrix.columns[2:]
    assert years == sorted({year for _, year in cells}, key=int)
    rows = [r.asDict() for r in matrix.collect()]
    assert {(r["age_group"], y): r[y] for r in rows for y in years if r[y] is not None} == cells
    assert [r["band"] for r in rows] == sorted(r["band"] for r in rows)
    titles = jobs.top_titles_display(spark, small).collect()
    one = jobs.top_titles_display(spark, small, "25-34").collect()
    assert one and set(one) == {r for r in titles if r["age_group"] == "25-34"}


def test_years_follow_the_given_bound(spark, small):
    bands = jobs.banded_ratings(spark, small)
    early = {r["pub_year"] for r in reports.year_counts(bands, 1990).collect()}
    assert early == {r["pub_year"] for r in jobs.year_counts(spark, small).collect() if r["pub_year"] <= 1990}
    now = dt.date.today().year
    assert {r["pub_year"] for r in jobs.year_counts(spark, small, until_now=True).collect()} == {
        r["pub_year"] for r in reports.year_counts(bands, now).collect()}


def test_layers_answer_sql_and_show_a_preview(spark, small):
    found = {r["layer"]: (r["rows"], r["books"]) for r in jobs.sql_over_layers(spark, small).collect()}
    ratings = read_dataset_table(spark, small, "ratings")
    assert found["bronze_ratings"] == (ratings.count(), ratings.select("isbn").dropna().distinct().count())
    assert found["book_summary"] == (found["silver"][1],) * 2 == found["item_dictionary"]
    schema, rows = preview(ratings, 3)
    assert schema == ratings.schema.simpleString() and len(rows) == 3
