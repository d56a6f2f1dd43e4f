"""Quality rules whose cutoffs are certified to reject few good texts.

Each rule compares one rate of a text (symbols, capitals, repeats and so on) with a cutoff; every stratum,
such as a language, has its own cutoffs. They come from labelled texts in three steps:

1. On one half of the labelled rows, quantiles of the good texts' rates give a ladder of cutoffs, from one that
   rejects hardly any good text to one that rejects many.
2. On the other half, good texts that each rung rejects are counted. An exact binomial test decides whether their
   true share lies below the promised one. Rungs are tested from lenient to strict and testing stops at the first
   failure, so a stratum needs no correction for its many rungs; the error level is divided by the number of strata.
3. Of the certified rungs, the one that tells good and bad texts apart best is used.

With probability ``1 - error`` no stratum then loses more than ``most_lost`` of its good texts to these rules. A
stratum with too few labelled texts to prove anything gets no cutoffs and loses none.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.arrow import small_slices
from shelfwise.session import ensure_checkpoint_dir
from shelfwise.sources.tables import require_columns

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_marks"]
SYMBOLS, MARKS, CAPITALS = b"#*$%&|<>", b"!?", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SPACES = " \t\n\x0b\x0c\r"
WINDOW = 5

LEAST_WORDS, MOST_REPEATED = 10, 20
# The ladder of cutoffs. Its lenient rungs lie beyond the worst good text, by these multiples of its distance from the
# median; each further one lets a single rule reject that share of the good texts.
MARGINS = [4.0, 2.0, 1.0, 0.5, 0.25]
SHARES = [0.0, 0.0005, 0.001, 0.002, 0.004, 0.007, 0.01, 0.015, 0.02, 0.03]
RUNGS = len(MARGINS) + len(SHARES)
MOST_LOST, ERROR = 0.05, 0.05
# Strata whose cutoffs are sent to every executor; more of them are joined by a shuffle.
BROADCAST_STRATA = 10_000


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """How many words lie in a run of ``window`` words that the text holds at least twice."""
    if len(words) <= window:
        return 0
    numbers: dict[bytes, int] = {}
    single = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), dtype=np.int64, count=len(words))
    runs = single
    for ahead in range(1, window):  # runs that are one word longer get numbers of their own, so nothing is hashed
        runs = np.unique((runs[:-1] << 32) | single[ahead:], return_inverse=True)[1]
    starts = np.flatnonzero(np.bincount(runs)[runs] > 1)
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + window, -1)
    return int(np.count_nonzero(np.cumsum(edges)))


def text_counts(text: str) -> tuple[int, ...]:
    """The numbers named in ``COUNTS`` for one text."""
    data = text.encode("utf-8")
    words, seen, repeated, lines = data.split(), set(), 0, 0
    for line in data.split(b"\n"):
        if line and not line.isspace():
            lines += 1
            repeated += line in seen
            seen.add(line)
    of = lambda letters: len(data) - len(data.translate(None, letters))
    return (len(words), len(text) - sum(map(text.count, SPACES)), of(SYMBOLS), repeated, repeated_words(words),
            lines, of(CAPITALS), of(MARKS))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_slices(batches, 2):
        counts = zip(*(text_counts(text.as_py() or "") for text in batch.column(2)))
        yield pa.record_batch([batch.column(0), batch.column(1), *(pa.array(c, pa.int64()) for c in counts)], names=["id", "stratum", *COUNTS])


def measure_texts(docs: DataFrame, id_col: str, text_col: str, stratum_col: str) -> DataFrame:
    """``(id, stratum)`` and the counts of every whole text. Null texts count as empty, null strata as one."""
    require_columns(docs, [id_col, text_col, stratum_col], "documents")
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(stratum_col).cast("string"), F.lit("")).alias("stratum"),
                       F.col(text_col).alias("text"))
    return rows.mapInArrow(_measure, "id long, stratum string, " + ", ".join(f"{c} long" for c in COUNTS)).checkpoint()


def base_failed() -> Column:
    """True for texts that are too short, or repeat too much, to need a learned cutoff."""
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))


def _rates() -> list[Column]:
    """The rules' rates; a larger one is always the worse one."""
    share = lambda part, whole: F.col(part) / F.greatest(F.col(whole), F.lit(1))
    return [share("n_symbols", "word_chars"), share("n_dup_lines", "n_lines"), share("n_repeat_words", "n_words"),
            share("n_capitals", "word_chars"), share("n_marks", "word_chars"), share("word_chars", "n_words"), -share("word_chars", "n_words")]


def _rejected(cutoffs: Column) -> Column:
    """Whether any rate of the row exceeds its cutoff."""
    return F.exists(F.arrays_zip(F.array(*_rates()).alias("rate"), cutoffs.alias("cutoff")), lambda x: x["rate"] > x["cutoff"])


def binomial_tail(successes: int, trials: int, chance: float) -> float:
    """The exact probability of at most ``successes`` in ``trials``, for fewer successes than expected."""
    if successes >= trials * chance:
        return 1.0
    log = math.lgamma(trials + 1) - math.lgamma(successes + 1) - math.lgamma(trials - successes + 1)
    term = total = math.exp(log + successes * math.log(chance) + (trials - successes) * math.log1p(-chance))
    for k in range(successes, 0, -1):  # each term is smaller than the one before
        term *= k * (1 - chance) / ((trials - k + 1) * chance)
        total += term
        if term < 1e-17 * total:
            break
    return total


def _certify(most_lost: float, error: float):
    def run(rungs: pd.DataFrame) -> pd.DataFrame:
        """The best certified rung of one stratum; ``good`` and ``bad`` count the rows that only rungs from it on reject."""
        rungs = rungs.sort_values("rung")
        counts = {name: rungs[name].to_numpy() for name in ("good", "bad")}
        rejected, best, chosen = {name: np.cumsum(c[:-1]) for name, c in counts.items()}, 0.0, None
        for rung in range(RUNGS):
            lost, total = int(rejected["good"][rung]), int(counts["good"].sum())
            if binomial_tail(lost, total, most_lost) > error:
                break
            gain = rejected["bad"][rung] / max(1, counts["bad"].sum()) - lost / total
            if gain > best:
                best, chosen = gain, rung
        return pd.DataFrame({"stratum": rungs["stratum"].iloc[:1], "rung": [chosen]}).dropna().astype({"rung": "int32"})
    return run


def certified_cutoffs(labelled: DataFrame, most_lost: float = MOST_LOST, error: float = ERROR) -> DataFrame:
    """``(stratum, cutoffs)`` for every stratum whose labelled texts prove that few good ones are lost.

    ``labelled`` holds measured texts with ``good`` (1 or 0); other labels and rows that fail the base rules take no
    part. All labelled rows are used, and only counts per stratum and rung are moved.
    """
    rows = labelled.where(F.col("good").isin(0, 1) & ~base_failed()).withColumn("fits", F.pmod(F.xxhash64("id", F.lit("quality")), F.lit(3)) == 0)
    quantiles = (rows.where("fits AND good = 1").groupBy("stratum")
                     .agg(*[F.percentile_approx(rate, [0.5, *[1 - x for x in SHARES]], 10_000).alias(f"rule{i}") for i, rate in enumerate(_rates())]))
    rules = [F.col(f"rule{i}") for i in range(len(_rates()))]
    beyond = [F.array(*[q[1] + margin * (q[1] - q[0]) for q in rules]) for margin in MARGINS]
    ladders = quantiles.select("stratum", F.array(*beyond, *[F.array(*[q[i + 1] for q in rules]) for i in range(len(SHARES))]).alias("ladder")).checkpoint()
    strata = ladders.count()
    held = _join_strata(rows.where("NOT fits"), ladders, strata, "inner")
    first = F.coalesce(*[F.when(_rejected(F.element_at("ladder", i + 1)), F.lit(i)) for i in range(RUNGS)], F.lit(RUNGS))
    counts = held.groupBy("stratum", first.alias("rung")).agg(F.count_if(F.col("good") == 1).alias("good"), F.count_if(F.col("good") == 0).alias("bad"))
    every = ladders.select("stratum", F.explode(F.sequence(F.lit(0), F.lit(RUNGS))).alias("rung"))
    chosen = (every.join(counts, ["stratum", "rung"], "left").fillna(0, ["good", "bad"]).groupBy("stratum")
                   .applyInPandas(_certify(most_lost, error / max(1, strata)), "stratum string, rung int"))
    return ladders.join(chosen, "stratum").select("stratum", F.element_at("ladder", F.col("rung") + 1).alias("cutoffs"))


def _join_strata(rows: DataFrame, strata: DataFrame, n: int, how: str) -> DataFrame:
    return rows.join(F.broadcast(strata) if n <= BROADCAST_STRATA else strata, "stratum", how)


def apply_rules(measured: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """The measured texts with ``base_failed`` and ``kept``, false where a base rule or a certified cutoff rejects."""
    cutoffs = cutoffs.checkpoint()
    judged = _join_strata(measured, cutoffs, cutoffs.count(), "left")
    rejected = F.coalesce(_rejected(F.col("cutoffs")), F.lit(False))
    return judged.withColumn("base_failed", base_failed()).withColumn("kept", ~F.col("base_failed") & ~rejected).drop("cutoffs")
