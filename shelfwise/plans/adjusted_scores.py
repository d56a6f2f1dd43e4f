"""Book scores corrected for harsh and kind readers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import ensure_checkpoint_dir
from shelfwise.sources.tables import require_columns

PENALTY = 5.0
TOLERANCE = 1e-9
MOST_STEPS = 500


def adjusted_book_scores(silver: DataFrame, penalty: float = PENALTY, tolerance: float = TOLERANCE) -> DataFrame:
    """``(isbn, title, adjusted, avg_rating, n_scores)`` per book with an explicit score.

    A score is taken as the overall mean, plus what its reader usually adds, plus what its book usually gets. Both
    additions are fitted together: they leave the least sum of squared errors, plus ``penalty`` times their own squares.
    ``adjusted`` is the mean plus the book's addition. Repeats count as often as they occur, and an empty table gives an
    empty result.

    Readers are solved for by hand, which leaves one equation per book; conjugate gradients then need few steps. A step
    passes one number per distinct reader and book through two joins. Only sums over all books reach the driver.
    """
    require_columns(silver, ["user_id", "isbn", "title", "rating"], "silver")
    ensure_checkpoint_dir(silver.sparkSession)
    scores = silver.where("rating >= 1")
    pairs = scores.groupBy("user_id", "isbn", "title").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").cast("double").alias("total")).checkpoint()
    mean = pairs.agg(F.sum("total") / F.sum("n")).first()[0]
    readers = pairs.groupBy("user_id").agg((F.sum("n") + penalty).alias("weight"), (F.sum("total") - mean * F.sum("n")).alias("excess")).checkpoint()
    shares = pairs.join(readers, "user_id").select("user_id", "isbn", "n", "weight").checkpoint()

    # What readers alone explain is taken off each book's excess.
    explained = (pairs.join(readers, "user_id").groupBy("isbn").agg(F.sum(F.col("n") * F.col("excess") / F.col("weight")).alias("explained")))
    books = (pairs.groupBy("isbn", "title").agg(F.sum("n").alias("n_scores"), F.sum("total").alias("total")).join(explained, "isbn")
                  .select("isbn", "title", "n_scores", "total", (F.col("n_scores") + penalty).alias("weight"), F.lit(0.0).alias("addition"),
                          (F.col("total") - mean * F.col("n_scores") - F.col("explained")).alias("error"))
                  .withColumn("step", F.col("error") / F.col("weight")).checkpoint())

    squares = F.sum(F.col("error") * F.col("error") / F.col("weight"))
    largest = F.max(F.abs(F.col("error") / F.col("weight")))
    size, off = books.agg(squares, largest).first()
    for _ in range(MOST_STEPS):
        if off is None or off <= tolerance:
            break
        of_readers = (shares.join(books.select("isbn", "step"), "isbn").groupBy("user_id", "weight")
                            .agg((F.sum(F.col("n") * F.col("step")) / F.col("weight")).alias("shift")))
        moved = shares.select("user_id", "isbn", "n").join(of_readers, "user_id").groupBy("isbn").agg(F.sum(F.col("n") * F.col("shift")).alias("moved"))
        books = books.join(moved, "isbn").withColumn("effect", F.col("weight") * F.col("step") - F.col("moved")).drop("moved").checkpoint()
        length = size / books.agg(F.sum(F.col("step") * F.col("effect"))).first()[0]
        books = (books.withColumn("addition", F.col("addition") + length * F.col("step"))
                      .withColumn("error", F.col("error") - length * F.col("effect")).drop("effect"))
        before, (size, off) = size, books.agg(squares, largest).first()
        books = books.withColumn("step", F.col("error") / F.col("weight") + size / before * F.col("step"))
    else:
        raise ArithmeticError(f"book scores are still off by {off} after {MOST_STEPS} steps")
    return books.select("isbn", "title", (F.lit(mean).cast("double") + F.col("addition")).alias("adjusted"),
                        (F.col("total") / F.col("n_scores")).alias("avg_rating"), "n_scores")
