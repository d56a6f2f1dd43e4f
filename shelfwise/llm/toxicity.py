"""Score texts for toxicity with gradient-boosted trees over a few dense features.

The features are rates over the whole text: words from a lexicon, how near they stand to a second person,
capitals, exclamation, symbols and words written to slip past a filter. The lexicon has a short fixed part
and a learned part: word beginnings that labelled toxic texts use far more often than clean ones. Lexicon,
trees and the isotonic calibration of the score each learn from rows of their own.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from shelfwise.llm.arrow import small_slices
from shelfwise.session import ensure_checkpoint_dir
from shelfwise.sources.tables import require_columns

# Insults in common use (English, German, French, Spanish).
INSULTS = frozenset("""
idiot idiots moron morons stupid loser losers pathetic worthless disgusting trash scum clown clowns dumb fool
filth vermin imbecile jerk bastard bitch asshole retard ugly
idiotin dumm dummkopf trottel arschloch abschaum widerlich versager depp blöd erbärmlich
idiote crétin débile ordure connard salope minable abruti imbécile dégoûtant
idiota estúpido estúpida imbécil basura asqueroso patético inútil payaso gilipollas cabrón
""".split())
SECOND_PERSON = frozenset("""
you your yours you're u ur yourself du dich dir dein deine deiner ihr euch tu toi te ton ta tes vous votre vos
tú ti eres usted ustedes vosotros
""".split())
# Letters that digits and symbols stand for in disguised words.
DISGUISES = str.maketrans("013457@$!", "oieastasi")
PREFIXES = (4, 5, 6)

# Labelled rows that training takes at most, chosen by a hash of their id.
TRAINING_ROWS = 20_000
# Standard errors by which a learned entry's log odds must exceed zero.
LEAST_EVIDENCE = 3.5
REMEMBERED = 300_000
TREES, DEPTH = 20, 3
# Partitions of the examples that the trees learn from; each of their many passes runs a task for every one.
EXAMPLE_PARTS = 6


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: object  # a broadcast of {word beginning: log odds}
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None


class _Words(dict):
    """Remembers for each written word (log odds, in the fixed list, disguised), or None for an ordinary one."""

    DISGUISED = re.compile(r"[^\W\d_][0134579@$!*]+[^\W\d_]")
    EDGES = re.compile(r"^[\W_]+|[\W_]+$")

    def __init__(self, lexicon: dict[str, float]):
        super().__init__()
        self.lexicon = lexicon

    def __missing__(self, written: str):
        word = self.EDGES.sub("", written.lower())
        disguised = bool(self.DISGUISED.search(word))
        word = word.translate(DISGUISES) if disguised else word
        odds = max([self.lexicon.get(word[:n], 0.0) for n in PREFIXES if len(word) >= n] + [self.lexicon.get(f"{word}$", 0.0)])
        value = (odds, word in INSULTS, disguised) if odds or disguised or word in INSULTS else None
        if len(written) <= 64:
            if len(self) >= REMEMBERED:
                self.clear()
            self[written] = value
        return value


def text_features(text: str, words: _Words) -> list[float]:
    """The dense features of one text; all are 0 for an empty one."""
    written = text.split()
    found = [(i, f) for i, f in enumerate(map(words.__getitem__, written)) if f]
    hits = [(i, odds) for i, (odds, listed, _) in found if odds or listed]
    near = sum(any(w.lower().strip(".,!?;:") in SECOND_PERSON for w in written[max(0, i - 3) : i + 4]) for i, _ in hits)
    total, data = max(1, len(written)), text.encode("utf-8")
    rate = lambda letters: 1 - len(data.translate(None, letters)) / max(1, len(data))
    return [sum(f[1] for _, f in found) / total, sum(odds > 0 for _, odds in hits) / total,
            math.log1p(sum(odds for _, odds in hits)), float(len(hits)), near / total,
            rate(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"), rate(b"!?"), rate(b"*#$%@&"), sum(f[2] for _, f in found) / total]


def _featurize(lexicon, text_col: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _Words(lexicon.value)
        for batch in small_slices(batches, 0, text_col):
            features = [text_features(text.as_py() or "", words) for text in pc.struct_field(batch.column(0), [text_col])]
            yield pa.record_batch([batch.column(0), pa.array(features, pa.list_(pa.float64()))], names=["doc", "features"])
    return run


def _with_features(docs: DataFrame, text_col: str, lexicon) -> DataFrame:
    rows = docs.select(F.struct("*").alias("doc"))
    return rows.mapInArrow(_featurize(lexicon, text_col), StructType([*rows.schema, StructField("features", ArrayType(DoubleType()))]))


def learn_lexicon(rows: DataFrame) -> dict[str, float]:
    """Log odds of word beginnings (and of whole words, marked with $) in toxic against clean texts.

    ``rows`` holds ``(text, label)``. Each text counts once per entry. Only entries whose evidence is clear
    are kept, so the result is bounded by the training rows and far smaller.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}]{3,}"), F.lit(0)))
    starts = [F.transform(F.filter("words", lambda w, n=n: F.length(w) >= n), lambda w, n=n: F.substring(w, 1, n)) for n in PREFIXES]
    entries = F.array_distinct(F.concat(F.transform("words", lambda w: F.concat(w, F.lit("$"))), *starts))
    texts = rows.select("label", words.alias("words")).checkpoint()
    total = texts.agg(F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)).first()
    smooth = lambda n: F.col(n) + 0.5
    counts = (texts.select("label", F.explode(entries).alias("entry")).groupBy("entry")
                   .agg(F.count_if(F.col("label") == 1).alias("toxic"), F.count_if(F.col("label") == 0).alias("clean")).where("toxic > 2"))
    odds = F.log(smooth("toxic") / (total[0] + 1)) - F.log(smooth("clean") / (total[1] + 1))
    clear = odds / F.sqrt(1 / smooth("toxic") + 1 / smooth("clean")) >= LEAST_EVIDENCE
    return {r["entry"]: r["odds"] for r in counts.where(clear).select("entry", odds.alias("odds")).collect()}


def train_toxicity(labelled: DataFrame, id_col: str, text_col: str, label_col: str, most_rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Learn from labelled texts, at most ``most_rows`` of them.

    Rows without a label are left out. Without both labels among the rows no trees are trained, and the
    score is the rate of words from the fixed lexicon.
    """
    require_columns(labelled, [id_col, text_col, label_col], "labelled texts")
    spark = labelled.sparkSession
    ensure_checkpoint_dir(spark)
    place = F.xxhash64(F.col(id_col).cast("string"), F.lit("toxicity"))
    rows = labelled.where(F.col(label_col).isin(0, 1)).select(
        place.alias("place"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.col(label_col).cast("double").alias("label"))
    total = rows.count()
    if total > most_rows:  # hashes are even, so a share of their range holds that share of the rows
        rows = rows.where(F.col("place") < F.lit(int(-(2**63) + 2**64 * (most_rows / total))))
    part = F.pmod("place", F.lit(10))
    lexicon = spark.sparkContext.broadcast(learn_lexicon(rows.where(part < 5)))
    examples = (_with_features(rows.where(part >= 5), "text", lexicon)
                .select(array_to_vector("features").alias("features"), "doc.label", F.pmod("doc.place", F.lit(10)).alias("part"))
                .checkpoint().coalesce(EXAMPLE_PARTS))
    fitting, held = examples.where("part < 8"), examples.where("part >= 8")
    if any(x.select("label").distinct().count() < 2 for x in (fitting, held)):
        return ToxicityModel(lexicon, None, None)
    trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=1, cacheNodeIds=False).fit(fitting)
    scored = trees.transform(held).select("label", vector_to_array("probability")[1].alias("chance"))
    return ToxicityModel(lexicon, trees, IsotonicRegression(featuresCol="chance", labelCol="label", predictionCol="calibrated").fit(scored))


def score_toxicity(docs: DataFrame, text_col: str, model: ToxicityModel) -> DataFrame:
    """All columns of ``docs`` under ``doc`` (a struct) with ``score``, from 0 (clean) to 1 (toxic).

    Whole texts are scored; null counts as empty. The score is the calibrated chance; where calibration gives
    equal chances, the trees' own chance decides the order by at most a hundredth.
    """
    require_columns(docs, [text_col], "documents")
    rows = _with_features(docs, text_col, model.lexicon)
    if model.trees is None:
        return rows.select("doc", F.least(F.lit(1.0), 10 * F.col("features")[0]).alias("score"))
    scored = model.trees.transform(rows.select("doc", array_to_vector("features").alias("features")))
    scored = model.calibration.transform(scored.select("doc", vector_to_array("probability")[1].alias("chance")))
    return scored.select("doc", (0.99 * F.col("calibrated") + 0.01 * F.col("chance")).alias("score"))
