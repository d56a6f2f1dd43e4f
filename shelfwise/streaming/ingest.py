"""Incremental landing of rating drops and an upserted table of current ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.plans.cleaning import CLEANED_TABLES_SQL, ratings_clean
from shelfwise.sources.sinks import path_exists
from shelfwise.streaming.sources import FILES_PER_TRIGGER, append_until_caught_up, ratings_stream, run_until_caught_up, stream_id

KEY = ["user_id", "isbn"]
LATEST_COLUMNS = ["user_id", "isbn", "rating", "landed_at", "src_file", "src_line"]
LATEST_DDL = "user_id bigint, isbn string, rating int, landed_at timestamp_ntz, src_file string, src_line bigint"


def incremental_bronze_ingest(spark: SparkSession, landing_dir: str, bronze_dir: str, checkpoint: str,
                              files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Append every not-yet-landed drop file to the Bronze ratings table.

    The stream's checkpoint records which files are done, and the file sink
    commits each batch atomically in its own log, so every file lands once and
    whole, across reruns and restarts. Rows are copied unchanged (repeats are
    data). Returns the Bronze ratings table as committed.
    """
    return append_until_caught_up(ratings_stream(spark, landing_dir, files_per_trigger), bronze_dir, checkpoint)


def _latest(df: DataFrame) -> DataFrame:
    """One row per (user, book): the one with the largest (landed_at, src_file, src_line)."""
    packed = F.struct("landed_at", "src_file", "src_line", "rating")
    return (df.groupBy(*KEY).agg(F.max(packed).alias("_m"))
              .select(*KEY, "_m.rating", "_m.landed_at", "_m.src_file", "_m.src_line"))


def append_latest(batch: DataFrame, table_dir: str, batch_id: str) -> None:
    """Add the latest rating per reader and book of a batch of raw rating rows to the table.

    Every batch has a folder of its own, so a batch costs as much as its own rows, however large the table
    is, and a batch that runs again after a stop replaces just what it had written before.
    """
    cleaned = ratings_clean(batch).where(F.col("user_id").isNotNull())
    _latest(cleaned).write.mode("overwrite").parquet(f"{table_dir}/batch={batch_id}")


def current_ratings(spark: SparkSession, table_dir: str) -> DataFrame:
    """The table's rows: one per (user_id, isbn), the latest over all batches."""
    return _latest(spark.read.schema(LATEST_DDL).parquet(table_dir)).select(*LATEST_COLUMNS)


def compact_latest(spark: SparkSession, table_dir: str, target_dir: str) -> None:
    """Write the current ratings as the first batch of a new table at ``target_dir``.

    Run it between two runs of the stream when many batches have gathered, and let the stream go on with the
    same checkpoint and the new folder. The old table stays as it is.
    """
    current_ratings(spark, table_dir).write.parquet(f"{target_dir}/batch=compacted")


def latest_rating_upsert(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint: str,
                         files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Upsert arriving drop files into the table of every reader's current rating per book.

    Returns the table: one row per (user_id, isbn) with the latest cleaned rating.
    """
    stream = ratings_stream(spark, landing_dir, files_per_trigger)

    def merge(batch: DataFrame, number: int) -> None:
        append_latest(batch, table_dir, f"{stream_id(spark, checkpoint)}-{number}")

    writer = stream.writeStream.foreachBatch(merge)
    run_until_caught_up(writer, checkpoint)
    if not path_exists(spark, table_dir):
        return spark.createDataFrame([], LATEST_DDL)
    return current_ratings(spark, table_dir)


# Expected results as SQL (DuckDB, over the view ratings) of the final upserted table.

LATEST_RATING_SQL = "WITH " + CLEANED_TABLES_SQL + """
SELECT user_id, isbn, rating, landed_at, src_file, src_line FROM ratings_clean WHERE user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, isbn ORDER BY landed_at DESC, src_file DESC, src_line DESC) = 1"""
