"""Mix sources to target weights with whole documents.

Every source gets a share of all words by its weight, but at most ``MOST_COPIES`` times its own size; what
is cut off is shared again among the others. A source's budget is met in two steps. Whole passes take every
document equally often. The rest is fitted by document length: documents are counted by length, most of the
rest is taken evenly over all lengths, and the last words are fitted by a bounded knapsack over the lengths
still available. Where long documents keep that from meeting the budget, a knapsack over the whole budget
chooses them first. Which documents of a length are taken follows from a seeded hash, so reruns agree.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.ranking import global_index
from shelfwise.session import ensure_checkpoint_dir
from shelfwise.sources.tables import require_columns

MOST_COPIES = 3
WEIGHTS = (1, 2, 3)
# Words of a budget that the knapsack fits exactly; the part before it is spread evenly over the lengths.
FITTED_WORDS = 4096
# Units of words in which the search for long documents keeps sums at most, in one step and in all steps.
SUMS_HELD = 1 << 21
SUMS_SEARCHED = 1 << 27
# A length's documents are ranked in this many parts, so that no task ranks all documents of one length.
PARTS = 1024

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words in a text; null counts none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def fit_lengths(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their lengths sum up to nearly ``budget``."""
    taken = _spread(lengths, counts, budget)
    if lengths @ taken < min(budget, int(lengths @ counts)):
        chosen = _choose_long(lengths, counts, budget)
        others = np.where(lengths > FITTED_WORDS, 0, counts)
        again = chosen + _spread(lengths, others, budget - int(lengths @ chosen))
        if lengths @ again > lengths @ taken:
            return again
    return taken


def _choose_long(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each long length to take so that the short ones can fill the rest of the budget.

    Every unit of words remembers the largest sum in it that long documents reach. Among the sums that
    leave no more than the short documents hold, the one nearest to an even share is taken.
    """
    long = sorted(np.flatnonzero((lengths > FITTED_WORDS) & (lengths <= budget)), key=lambda i: -lengths[i])
    steps = []
    for i in long:
        free, some = min(int(counts[i]), budget // int(lengths[i])), 1
        while free > 0:
            steps.append((i, min(some, free)))
            free, some = free - some, 2 * some
    unit = budget // max(1, min(SUMS_HELD, SUMS_SEARCHED // max(1, len(steps)))) + 1
    sums = np.full(budget // unit + 1, -1, dtype=np.int64)
    sums[0], changes = 0, []
    for i, some in steps:
        more = sums[sums >= 0] + some * int(lengths[i])
        more = more[more <= budget]
        # Sums rise from unit to unit, so the last one written to a unit is its largest.
        best = np.full(len(sums), -1, dtype=np.int64)
        best[more // unit] = more
        higher = best > sums
        sums[higher] = best[higher]
        changes.append(np.packbits(higher))
    reached = sums[sums >= 0]
    short = int(lengths @ np.where(lengths > FITTED_WORDS, 0, counts))
    filled = np.minimum(budget, reached + short)
    even = budget * (1 - short / int(lengths @ counts))
    at = int(min(reached[filled == filled.max()], key=lambda x: abs(x - even)))
    taken = np.zeros(len(lengths), dtype=np.int64)
    for (i, some), higher in zip(reversed(steps), reversed(changes)):
        cell = at // unit
        if higher[cell >> 3] >> (7 - (cell & 7)) & 1:
            taken[i] += some
            at -= some * int(lengths[i])
    return taken


def _spread(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """Take documents evenly over all lengths and fit the last words exactly."""
    taken, total = np.zeros(len(lengths), dtype=np.int64), int(lengths @ counts)
    if budget >= total:
        return counts.copy()
    carried, share = 0.0, max(0, budget - FITTED_WORDS) / total
    for i in np.argsort(-lengths, kind="stable"):
        if lengths[i] > 0:
            carried += float(lengths[i]) * float(counts[i]) * share
            taken[i] = min(int(counts[i]), int(carried // lengths[i]))
            carried -= float(taken[i]) * float(lengths[i])
    left = budget - int(lengths @ taken)
    mask, reached, steps = (1 << (left + 1)) - 1, 1, []
    # From short to long, so that the choice doesn't depend on the order in which the lengths came.
    for i in sorted(np.flatnonzero((lengths > 0) & (lengths <= left)), key=lambda i: lengths[i]):
        free, some = int(counts[i] - taken[i]), 1
        while free > 0 and not reached >> left & 1:
            some = min(some, free)
            steps.append((reached, i, some))
            reached |= reached << some * int(lengths[i]) & mask
            free, some = free - some, 2 * some
    at = reached.bit_length() - 1
    for before, i, some in reversed(steps):
        if not before >> at & 1:
            taken[i] += some
            at -= some * int(lengths[i])
    return taken


def _fit(group: pd.DataFrame) -> pd.DataFrame:
    taken = fit_lengths(group["size"].to_numpy(), group["n"].to_numpy(), int(group["rest"].iloc[0]))
    return pd.DataFrame({"nth": group["nth"], "size": group["size"], "extra": taken})


def source_targets(sizes: DataFrame) -> DataFrame:
    """``(source, source_size, nth, target)`` from ``(source, size)`` rows: the words each source is to give.

    Sources take the weights in turn, in code point order with null last. The common level of words per
    unit of weight rises until the shares of the uncapped sources make up for the capped ones; each step
    brings three numbers to the driver.
    """
    sources = global_index(sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
                           [F.asc_nulls_last("source")], "nth")
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), F.col("nth") % len(WEIGHTS) + 1)
    sources = sources.withColumn("weight", weight).withColumn("most", F.col("source_size") * MOST_COPIES).checkpoint()
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level, capped = 0.0, -1
    while True:
        above = F.col("most") < F.col("weight") * F.lit(level)
        row = sources.agg(F.count_if(above), F.sum(F.when(above, F.col("most")).otherwise(0)),
                          F.sum(F.when(above, 0).otherwise(F.col("weight")))).first()
        if row[0] == capped or not row[2]:
            break
        capped, level = row[0], (total - row[1]) / row[2]
    target = F.least(F.col("most").cast("double"), F.col("weight") * F.lit(float(level)))
    return sources.select("source", "source_size", "nth", target.alias("target"))


def _order(seed: int) -> Column:
    return F.struct(F.xxhash64("id", F.lit(seed)).alias("hash"), F.col("id"))


def mix_sources(docs: DataFrame, id_col: str, text_col: str, source_col: str, seed: int = 0) -> DataFrame:
    """How often the mix takes every document.

    Returns the input's columns under ``doc`` (a struct) with ``size`` (words), ``source_size``, ``target``
    (words its source is to give), ``copies`` (0 to 3) and ``taken`` (``copies`` times ``size``). A null
    text has no words, null is a source of its own, and documents without words are taken as often as a
    whole pass takes their source. Rows that repeat an id and its length are taken alike.
    """
    require_columns(docs, [id_col, text_col, source_col], "documents")
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.struct("*").alias("doc")).select(
        "doc", F.col(f"doc.`{id_col}`").cast("long").alias("id"), F.col(f"doc.`{source_col}`").alias("source"),
        word_count(F.col(f"doc.`{text_col}`")).alias("size"))
    sizes = rows.select("id", "source", "size").checkpoint()
    targets = source_targets(sizes)
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(1)
    plan = targets.withColumn("passes", passes.cast("int")).withColumn(
        "rest", F.round(F.col("target") - F.col("passes") * F.col("source_size")).cast("long")).withColumnRenamed("source", "of")
    same = F.col("source").eqNullSafe(F.col("of"))

    counts = sizes.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n"))
    lengths = counts.join(plan, same).select("nth", "size", "n", "rest")
    fitted = lengths.groupBy("nth").applyInPandas(_fit, "nth int, size long, extra long").where("extra > 0")

    ranked = sizes.join(plan.select("of", "nth"), same).select(
        "nth", "size", _order(seed).alias("place")).withColumn("part", F.shiftright("place.hash", 54))
    before = Window.partitionBy("nth", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (ranked.groupBy("nth", "size", "part").agg(F.count(F.lit(1)).alias("n"))
                   .withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
                   .join(fitted, ["nth", "size"]).where("before < extra")
                   .select("nth", "size", "part", (F.col("extra") - F.col("before")).alias("quota")))
    in_part = Window.partitionBy("nth", "size", "part").orderBy("place")
    last = (ranked.join(parts, ["nth", "size", "part"]).withColumn("rank", F.row_number().over(in_part))
                  .where("rank <= quota").groupBy("nth", "size").agg(F.max("place").alias("last")))

    # One row per source and length that occurs; every document is decided by its own row and this one.
    rule = (counts.join(plan, same).join(last, ["nth", "size"], "left")
                  .select("of", F.col("size").alias("of_size"), "source_size", "target", "passes", "last"))
    copies = F.col("passes") + F.coalesce((_order(seed) <= F.col("last")).cast("int"), F.lit(0))
    return (rows.join(rule, same & (F.col("size") == F.col("of_size")))
                .select("doc", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken")))
