"""Named jobs over a dataset folder.

Each function takes a session and a dataset folder holding ``books.parquet``,
``users.parquet``, ``ratings.parquet`` and ``landing_lines.parquet`` and returns
the job's result as a DataFrame. Jobs that publish layers write them under the
session's shared workspace (see ``shelfwise.session.workspace``).
"""

from __future__ import annotations

import datetime as dt
import functools
import hashlib
import os
import threading

from pyspark.sql import DataFrame, SparkSession

from shelfwise.functions.parsing import current_year
from shelfwise.operators.joins import stored
from shelfwise.plans import adjusted_scores, backtest, bronze, cleaning, discovery, gold, layer_names, model_release, refresh, reports, saved_models
from shelfwise.plans import features as feat
from shelfwise.plans import insights as ins
from shelfwise.plans import recommender as rec
from shelfwise.plans.silver import build_silver, silver
from shelfwise.session import workspace
from shelfwise.sources import csv_lines
from shelfwise.sources.sinks import completed_table_exists, fingerprint, replace_table
from shelfwise.sources.tables import raw_tables, read_dataset_table, table_path


_SILVER_LOCK = threading.Lock()

SCORE_COLUMNS = ["user_id", "isbn", "title", "rating"]


@functools.lru_cache(maxsize=1)
def _code_version() -> str:
    """Digest of this library's source, so cached layers never outlive a code change."""
    root = os.path.dirname(os.path.abspath(__file__))
    digest = hashlib.sha1()
    for folder, _, files in sorted(os.walk(root)):
        for name in sorted(files):
            if name.endswith(".py"):
                with open(os.path.join(folder, name), "rb") as fh:
                    digest.update(name.encode("utf-8") + fh.read())
    return digest.hexdigest()[:8]


def _input_version(spark: SparkSession, data: str) -> str:
    """Key of the derived layers: input files' fingerprint, code version and application.

    Derived layers are shared by the jobs of one Spark application (one run),
    never across applications, so concurrent runs never write the same folder.
    """
    tables = [table_path(data, n) for n in ("books", "users", "ratings")]
    app = spark.sparkContext.applicationId
    return f"{fingerprint(spark, tables)}-{_code_version()}-{app}"


def _silver(spark: SparkSession, data: str) -> DataFrame:
    """The Silver layer of the dataset's current input version.

    It is written once per version of the input files (like the daily Silver
    layer) and every Silver-based job reads it back, so the cleaning joins run
    once instead of once per job, and later jobs scan Parquet with pruning.
    """
    path = f"{workspace(spark, data)}/versions/{_input_version(spark, data)}/silver"
    with _SILVER_LOCK:
        if not completed_table_exists(spark, path):
            replace_table(silver(*raw_tables(spark, data)), path)
    return spark.read.parquet(path)


def _scores(spark: SparkSession, data: str) -> DataFrame:
    """Reader, book, title and rating of every Silver row, for the jobs that need no more.

    They are read from the Silver layer when it is there. Otherwise they are joined and written on their own, once per
    version of the input files, without the files, readers' profiles and book details that make up most of Silver.
    """
    root = f"{workspace(spark, data)}/versions/{_input_version(spark, data)}"
    with _SILVER_LOCK:
        if completed_table_exists(spark, f"{root}/silver"):
            return spark.read.parquet(f"{root}/silver").select(*SCORE_COLUMNS)
        if not completed_table_exists(spark, f"{root}/scores"):
            replace_table(silver(*raw_tables(spark, data), columns=SCORE_COLUMNS), f"{root}/scores")
    return spark.read.parquet(f"{root}/scores")


def _bands(spark: SparkSession, data: str) -> DataFrame:
    """Raw joined ratings with reader age bands, written once per input version.

    All age-band reports start from these rows, so the three-way raw join runs
    once per input version rather than once per report.
    """
    path = f"{workspace(spark, data)}/versions/{_input_version(spark, data)}/banded"
    with _SILVER_LOCK:
        if not completed_table_exists(spark, path):
            replace_table(reports.banded(reports.raw_joined(*raw_tables(spark, data))), path)
    return spark.read.parquet(path)


def books_clean(spark: SparkSession, data: str) -> DataFrame:
    return cleaning.books_clean(read_dataset_table(spark, data, "books"))


def users_clean(spark: SparkSession, data: str) -> DataFrame:
    return cleaning.users_clean(read_dataset_table(spark, data, "users"))


def ratings_clean(spark: SparkSession, data: str) -> DataFrame:
    return cleaning.ratings_clean(read_dataset_table(spark, data, "ratings"))


def rejected_books(spark: SparkSession, data: str) -> DataFrame:
    return cleaning.rejected_books(read_dataset_table(spark, data, "books"))


def rejected_users(spark: SparkSession, data: str) -> DataFrame:
    return cleaning.rejected_users(read_dataset_table(spark, data, "users"))


def rejected_ratings(spark: SparkSession, data: str) -> DataFrame:
    return cleaning.rejected_ratings(*raw_tables(spark, data))


def age_parse_audit(spark: SparkSession, data: str) -> DataFrame:
    return cleaning.age_parse_audit(read_dataset_table(spark, data, "users"))


def rating_parse_audit(spark: SparkSession, data: str) -> DataFrame:
    return cleaning.rating_parse_audit(read_dataset_table(spark, data, "ratings"))


def silver_build(spark: SparkSession, data: str) -> DataFrame:
    """Write Silver into the workspace and return the written table."""
    return build_silver(*raw_tables(spark, data), f"{workspace(spark, data)}/silver")


def book_summary(spark: SparkSession, data: str) -> DataFrame:
    """Write the Gold summary into the workspace and return it in rank order."""
    path = f"{workspace(spark, data)}/gold/book_summary"
    gold.write_book_summary(_scores(spark, data), path)
    return spark.read.parquet(path).orderBy(*gold.summary_order())


def explicit_book_summary(spark: SparkSession, data: str) -> DataFrame:
    return gold.explicit_book_summary(_scores(spark, data))


def top_rated_books(spark: SparkSession, data: str) -> DataFrame:
    return gold.top_rated_books(gold.book_summary(_scores(spark, data)))


def top_books_min_support(spark: SparkSession, data: str) -> DataFrame:
    return gold.top_books_min_support(gold.book_summary(_scores(spark, data)))


def raw_joined(spark: SparkSession, data: str) -> DataFrame:
    return reports.raw_joined(*raw_tables(spark, data))


def banded_ratings(spark: SparkSession, data: str) -> DataFrame:
    return _bands(spark, data)


def age_group_counts(spark: SparkSession, data: str) -> DataFrame:
    return reports.age_group_counts(_bands(spark, data))


def age_title_stats(spark: SparkSession, data: str) -> DataFrame:
    return reports.age_title_stats(_bands(spark, data))


def top_titles_by_age_group(spark: SparkSession, data: str) -> DataFrame:
    return reports.top_titles_by_age_group(_bands(spark, data))


def distinct_age_groups(spark: SparkSession, data: str) -> DataFrame:
    return reports.distinct_age_groups(reports.top_titles_by_age_group(_bands(spark, data)))


def top_titles_display(spark: SparkSession, data: str, age_group: str | None = None) -> DataFrame:
    """Chart rows of all age groups, or of one."""
    titles = reports.top_titles_by_age_group(_bands(spark, data))
    return reports.top_titles_display(titles if age_group is None else reports.slice_group(titles, age_group))


def rating_distribution(spark: SparkSession, data: str) -> DataFrame:
    return reports.rating_distribution(read_dataset_table(spark, data, "ratings"))


def rating_distribution_by_age_group(spark: SparkSession, data: str) -> DataFrame:
    return reports.rating_distribution_by_age_group(_bands(spark, data))


def year_counts(spark: SparkSession, data: str, until_now: bool = False) -> DataFrame:
    """Ratings per plausible publication year, up to a fixed year or up to this one."""
    return reports.year_counts(_bands(spark, data), current_year() if until_now else reports.AS_OF_YEAR)


def top_publication_years(spark: SparkSession, data: str) -> DataFrame:
    return reports.top_publication_years(_bands(spark, data))


def age_year_cells(spark: SparkSession, data: str) -> DataFrame:
    return reports.age_year_cells(_bands(spark, data))


def age_year_matrix(spark: SparkSession, data: str) -> DataFrame:
    return reports.age_year_matrix(reports.age_year_cells(_bands(spark, data)))


def age_year_heatmap(spark: SparkSession, data: str) -> DataFrame:
    return reports.age_year_heatmap(reports.age_year_cells(_bands(spark, data)))


# ---- model features and recommender -------------------------------------------------

_MODEL_LOCK = threading.Lock()


_FEATURES_LOCK = threading.Lock()


def _version_root(spark: SparkSession, data: str) -> str:
    return f"{workspace(spark, data)}/versions/{_input_version(spark, data)}"


def _features_root(spark: SparkSession, data: str) -> str | None:
    """Dictionaries and features of the current input version, built once.

    Both dictionaries are saved next to the features they encode. Returns
    None when Silver has no rows (there is nothing to encode or train on).
    """
    root = f"{_version_root(spark, data)}/model"
    with _FEATURES_LOCK:
        if not completed_table_exists(spark, f"{root}/features"):
            written = feat.build_features(_scores(spark, data), root)
            if not written["written"]:
                return None
    return root


def _empty(spark: SparkSession, ddl: str) -> DataFrame:
    return spark.createDataFrame([], ddl)


USER_DICTIONARY_DDL = "user_id bigint, user_index int, n_ratings bigint"
ITEM_DICTIONARY_DDL = "isbn string, item_index int, n_ratings bigint"
FEATURES_DDL = "user_index double, item_index double, rating float"
FACTORS_DDL = "side string, index int, features array<float>"
USER_RECS_DDL = "user_id bigint, rank int, isbn string, title string, score float"


class ModelContext:
    """Features, dictionaries, split and trained model derived from one dataset."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root
        self.users = spark.read.parquet(f"{root}/user_dictionary")
        self.items = spark.read.parquet(f"{root}/item_dictionary")
        self.features = spark.read.parquet(f"{root}/features")
        self.split = feat.train_test_split(self.features)
        self.train = rec.training_rows(self.split)
        self.test = rec.test_rows(self.split)
        self.model = rec.load_model(root)


def model_context(spark: SparkSession, data: str) -> ModelContext | None:
    """Build (once per input version) the features and model that the model jobs share.

    The layers are keyed by a fingerprint of the input files and the code, so
    they are rebuilt when either changes and reused otherwise. The saved model
    sits beside its dictionaries.
    """
    root = _features_root(spark, data)
    if root is None:
        return None
    with _MODEL_LOCK:
        if not completed_table_exists(spark, f"{root}/als/itemFactors"):
            features = spark.read.parquet(f"{root}/features")
            rec.save_model(rec.fit(rec.training_rows(feat.train_test_split(features))), root)
    return ModelContext(spark, root)


def _feature_table(spark: SparkSession, data: str, name: str, ddl: str) -> DataFrame:
    root = _features_root(spark, data)
    return _empty(spark, ddl) if root is None else spark.read.parquet(f"{root}/{name}")


def user_index_dictionary(spark: SparkSession, data: str) -> DataFrame:
    """The saved user dictionary (written next to the features)."""
    return _feature_table(spark, data, "user_dictionary", USER_DICTIONARY_DDL)


def item_index_dictionary(spark: SparkSession, data: str) -> DataFrame:
    """The saved item dictionary (written next to the features)."""
    return _feature_table(spark, data, "item_dictionary", ITEM_DICTIONARY_DDL)


def model_features(spark: SparkSession, data: str) -> DataFrame:
    """The Gold features, written with their dictionaries."""
    return _feature_table(spark, data, "features", FEATURES_DDL)


def decoded_features(spark: SparkSession, data: str) -> DataFrame:
    root = _features_root(spark, data)
    if root is None:
        return _empty(spark, "user_id bigint, isbn string, title string, rating float")
    books = stored(cleaning.books_clean(read_dataset_table(spark, data, "books"), columns=["title"]))
    return feat.decoded_features(spark.read.parquet(f"{root}/features"),
                                 spark.read.parquet(f"{root}/user_dictionary"),
                                 spark.read.parquet(f"{root}/item_dictionary"), books)


def train_test_split(spark: SparkSession, data: str) -> DataFrame:
    return feat.train_test_split(model_features(spark, data))


def train_recommender(spark: SparkSession, data: str, run_id: str | None = None) -> DataFrame:
    """Save the recommender of the current input, with its dictionaries, under a run-stamped folder.

    It is trained once per version of the input; scoring and recommending use the same model. Returns the saved model's factors, read back from the saved copy.
    """
    ctx = model_context(spark, data)
    if ctx is None:
        return _empty(spark, FACTORS_DDL)
    model_dir = f"{workspace(spark, data)}/models/{run_id or rec.run_stamp()}"
    rec.save_model(ctx.model, model_dir, ctx.users, ctx.items)
    return rec.factor_rows(rec.load_model(model_dir))


def alternating_factor_fit(spark: SparkSession, data: str) -> DataFrame:
    ctx = model_context(spark, data)
    if ctx is None:
        return _empty(spark, FACTORS_DDL + ", n_train bigint")
    return rec.factor_fit(ctx.model, ctx.train)


def score_pairs(spark: SparkSession, data: str) -> DataFrame:
    ctx = model_context(spark, data)
    if ctx is None:
        return _empty(spark, "user_index int, item_index int, rating float, prediction float")
    return rec.score_pairs(ctx.model, ctx.test)


def evaluate_recommender(spark: SparkSession, data: str) -> DataFrame:
    ctx = model_context(spark, data)
    if ctx is None:
        return spark.createDataFrame([("rmse", None, 0, None)],
                                     "metric string, value double, n_pairs bigint, baseline double")
    return rec.evaluate(rec.score_pairs(ctx.model, ctx.test), ctx.train)


def recommend_top_n(spark: SparkSession, data: str) -> DataFrame:
    ctx = model_context(spark, data)
    if ctx is None:
        return _empty(spark, USER_RECS_DDL)
    books = cleaning.books_clean(read_dataset_table(spark, data, "books"), columns=["title"])
    return rec.decode_user_recs(rec.recommend_top_n(ctx.model), ctx.users, ctx.items, books)


def recommend_excluding_rated(spark: SparkSession, data: str) -> DataFrame:
    ctx = model_context(spark, data)
    if ctx is None:
        return _empty(spark, USER_RECS_DDL)
    books = cleaning.books_clean(read_dataset_table(spark, data, "books"), columns=["title"])
    recs = rec.recommend_excluding_rated(ctx.model, ctx.features)
    return rec.decode_user_recs(recs, ctx.users, ctx.items, books)


def recommend_readers_for_book(spark: SparkSession, data: str) -> DataFrame:
    ctx = model_context(spark, data)
    if ctx is None:
        return _empty(spark, "isbn string, rank int, user_id bigint, score float")
    return rec.decode_item_recs(rec.recommend_readers(ctx.model), ctx.users, ctx.items)


def rmse_by_age_group(spark: SparkSession, data: str) -> DataFrame:
    ctx = model_context(spark, data)
    if ctx is None:
        return _empty(spark, "age_group string, n_pairs bigint, rmse double")
    profiles = cleaning.users_clean(read_dataset_table(spark, data, "users"))
    return rec.rmse_by_age_group(rec.score_pairs(ctx.model, ctx.test), ctx.users, profiles)


def cold_start_recommendations(spark: SparkSession, data: str) -> DataFrame:
    ctx = model_context(spark, data)
    if ctx is None:
        return _empty(spark, "user_id bigint, rank int, isbn string, title string")
    profiles = cleaning.users_clean(read_dataset_table(spark, data, "users"))
    trained = ctx.train.select("user_index").distinct().join(ctx.users, "user_index").select("user_id")
    fallback = gold.top_books_min_support(gold.book_summary(_scores(spark, data)))
    return rec.cold_start(profiles, trained, fallback)


def tune_recommender(spark: SparkSession, data: str, run_id: str | None = None) -> DataFrame:
    """Try several ranks and regularisations, save a model trained with the best, and return every setting's error."""
    ddl = "rank int, reg double, n_pairs bigint, rmse double, baseline double, chosen boolean"
    root = _features_root(spark, data)
    if root is None:
        return _empty(spark, ddl)
    split = feat.train_test_split(spark.read.parquet(f"{root}/features"))
    results = saved_models.tune(split)
    rank, reg = next((r[0], r[1]) for r in results if r[-1])
    rec.save_model(rec.fit(rec.training_rows(split), rank=rank, reg=reg), f"{workspace(spark, data)}/models/{run_id or rec.run_stamp()}-tuned",
                   spark.read.parquet(f"{root}/user_dictionary"), spark.read.parquet(f"{root}/item_dictionary"))
    return spark.createDataFrame(results, ddl)


def backtest_recommender(spark: SparkSession, data: str, first_month: str = "2026-07-01", months: int = 6) -> DataFrame:
    """Test month by month how well a model of the earlier ratings predicts the month's."""
    tested = backtest.months_from(dt.date.fromisoformat(first_month), months)
    root = _features_root(spark, data)
    if root is None:
        return spark.createDataFrame([(month, 0, 0, None, None) for month in tested], backtest.BACKTEST_DDL)
    return backtest.backtest_recommender(_silver(spark, data), spark.read.parquet(f"{root}/user_dictionary"),
                                         spark.read.parquet(f"{root}/item_dictionary"), tested)


# ---- saved models -------------------------------------------------------------------

def _saved_vectors(spark: SparkSession, data: str) -> tuple[DataFrame, DataFrame]:
    return tuple(spark.read.parquet(table_path(data, name)) for name in ("model_readers", "model_books"))


def model_run_history(spark: SparkSession, data: str) -> DataFrame:
    return saved_models.model_run_history(read_dataset_table(spark, data, "ratings"), *_saved_vectors(spark, data))


def publish_saved_run(spark: SparkSession, data: str, run_id: str | None = None) -> DataFrame:
    """Write the top-10 lists of a saved run as a Gold table; by default the run with the smallest hold-out error."""
    run_id = run_id or saved_models.best_run(model_run_history(spark, data))
    if run_id is None:
        raise ValueError("no saved run has a hold-out error; name a run id")
    titles = cleaning.books_clean(read_dataset_table(spark, data, "books"), columns=["title"])
    path = f"{workspace(spark, data)}/gold/saved_run_lists"
    replace_table(saved_models.top_books_of_run(run_id, *_saved_vectors(spark, data), titles), path)
    return spark.read.parquet(path)


def release_daily_model(spark: SparkSession, data: str, trained_until: str = "2026-12-15 23:30:00", run_id: str | None = None) -> DataFrame:
    """Train the day's run, test it with the saved ones on later ratings and publish the lists of the best."""
    run_id = run_id or "".join(c for c in trained_until.replace(" ", "_") if c.isdigit() or c == "_")
    titles = cleaning.books_clean(read_dataset_table(spark, data, "books"), columns=["title"])
    return model_release.release_daily_model(spark, _silver(spark, data), *_saved_vectors(spark, data), titles, trained_until, run_id,
                                             _version_root(spark, data))


def recommend_new_readers(spark: SparkSession, data: str) -> DataFrame:
    titles = cleaning.books_clean(read_dataset_table(spark, data, "books"), columns=["title"])
    return saved_models.recommend_new_readers(read_dataset_table(spark, data, "ratings"), *_saved_vectors(spark, data), titles)


def reader_taste_neighbours(spark: SparkSession, data: str) -> DataFrame:
    return saved_models.reader_taste_neighbours(_saved_vectors(spark, data)[0])


# ---- discovery ----------------------------------------------------------------------

def similar_books(spark: SparkSession, data: str) -> DataFrame:
    return discovery.similar_books(_scores(spark, data))


def weekly_trending_books(spark: SparkSession, data: str) -> DataFrame:
    return discovery.weekly_trending_books(_silver(spark, data))


def rating_bursts(spark: SparkSession, data: str) -> DataFrame:
    return discovery.rating_bursts(_silver(spark, data), spark.read.parquet(table_path(data, "rating_times")))


def adjusted_book_scores(spark: SparkSession, data: str) -> DataFrame:
    return adjusted_scores.adjusted_book_scores(_scores(spark, data))


def isbn_repairs(spark: SparkSession, data: str) -> DataFrame:
    return discovery.isbn_repairs(read_dataset_table(spark, data, "books"), read_dataset_table(spark, data, "ratings"))


# ---- insights -----------------------------------------------------------------------

def user_age_distribution(spark: SparkSession, data: str) -> DataFrame:
    return ins.user_age_distribution(_silver(spark, data))


def books_rated_by_location(spark: SparkSession, data: str) -> DataFrame:
    return ins.books_rated_by_location(_silver(spark, data))


def heavy_raters(spark: SparkSession, data: str) -> DataFrame:
    return ins.heavy_raters(_scores(spark, data))


def repeated_pairs(spark: SparkSession, data: str) -> DataFrame:
    return ins.repeated_pairs(_scores(spark, data))


def approx_distinct_readers_per_book(spark: SparkSession, data: str) -> DataFrame:
    return ins.approx_distinct_readers_per_book(_scores(spark, data))


def approx_distinct_books_by_location(spark: SparkSession, data: str) -> DataFrame:
    return ins.approx_distinct_books_by_location(_silver(spark, data))


def approx_rating_quantiles_per_book(spark: SparkSession, data: str) -> DataFrame:
    return ins.approx_rating_quantiles_per_book(_scores(spark, data))


def approx_heavy_books(spark: SparkSession, data: str) -> DataFrame:
    return ins.approx_heavy_books(_scores(spark, data))


def unmatched_isbns(spark: SparkSession, data: str) -> DataFrame:
    return ins.unmatched_isbns(read_dataset_table(spark, data, "books"), read_dataset_table(spark, data, "ratings"))


def publication_years(spark: SparkSession, data: str) -> DataFrame:
    return ins.publication_years(read_dataset_table(spark, data, "books"))


def drop_manifest(spark: SparkSession, data: str) -> DataFrame:
    return ins.drop_manifest(read_dataset_table(spark, data, "ratings"))


def country_rating_summary(spark: SparkSession, data: str) -> DataFrame:
    return ins.country_rating_summary(_silver(spark, data))


def publisher_rating_summary(spark: SparkSession, data: str) -> DataFrame:
    return ins.publisher_rating_summary(_silver(spark, data))


def landing_day_summary(spark: SparkSession, data: str) -> DataFrame:
    return ins.landing_day_summary(read_dataset_table(spark, data, "ratings"))


# ---- landed CSV files -----------------------------------------------------------------

def csv_books_inferred(spark: SparkSession, data: str) -> DataFrame:
    return csv_lines.books_csv_inferred(read_dataset_table(spark, data, "landing_lines"))


def csv_books_tolerant(spark: SparkSession, data: str) -> DataFrame:
    return csv_lines.books_csv_tolerant(read_dataset_table(spark, data, "landing_lines"))


# ---- layers: Bronze, the daily refresh, ORC copies and SQL views ---------------------

def _sources(spark: SparkSession, data: str) -> dict[str, DataFrame]:
    return dict(zip(("books", "users", "ratings"), raw_tables(spark, data)))


def bronze_ingest(spark: SparkSession, data: str) -> DataFrame:
    """Land the three tables as Bronze in the workspace; rows landed per table."""
    return bronze.bronze_ingest(spark, _sources(spark, data), workspace(spark, data))


def refresh_all(spark: SparkSession, data: str, run_id: str | None = None) -> DataFrame:
    """Rebuild every layer for one run id (default: a time stamp); rows per layer."""
    return refresh.refresh_all(spark, _sources(spark, data), f"{workspace(spark, data)}/refresh",
                   run_id or rec.run_stamp())


def orc_export(spark: SparkSession, data: str) -> DataFrame:
    """Publish Silver, the summary and the features as ORC and check the copies."""
    ws = workspace(spark, data)
    silver_table = build_silver(*raw_tables(spark, data), f"{ws}/silver")
    gold.write_book_summary(silver_table, f"{ws}/gold/book_summary")
    tables = {"silver": silver_table,
              "book_summary": spark.read.parquet(f"{ws}/gold/book_summary"),
              "model_features": model_features(spark, data)}
    return refresh.orc_export(spark, tables, ws)


def sql_over_layers(spark: SparkSession, data: str) -> DataFrame:
    """Refresh the layers (without training), register them as views and query them with SQL."""
    root = f"{workspace(spark, data)}/views"
    refresh.refresh_all(spark, _sources(spark, data), root, "views", train=False).collect()
    views = refresh.register_layers(spark, root)
    return spark.sql(refresh.layer_overview_sql(views))


def layer_catalogue(spark: SparkSession, data: str) -> DataFrame:
    """Write the layers, register their names, and query them by name from a new session."""
    ws = workspace(spark, data)
    bronze_ingest(spark, data)
    build_silver(*raw_tables(spark, data), f"{ws}/silver")
    gold.write_book_summary(spark.read.parquet(f"{ws}/silver"), f"{ws}/gold/book_summary")
    replace_table(model_features(spark, data), f"{ws}/gold/model_features")
    layers = {f"bronze_{name}": f"bronze/{name}" for name in ("books", "users", "ratings")} | {
        "silver": "silver", "book_summary": "gold/book_summary", "model_features": "gold/model_features"}
    for name, path in layers.items():
        layer_names.register(spark, f"{ws}/names", name, f"{ws}/{path}")
    return layer_names.check_names(spark.newSession(), f"{ws}/names", refresh.table_fingerprint)
