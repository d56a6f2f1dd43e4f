"""Turn raw documents into packed training sequences.

Toxic documents are dropped, one document of each group of near duplicates stays, secrets are cut out of the
texts, sources are mixed to their target weights and the result is packed. Every stage gets all rows that the
one before it kept; its output is written as Parquet and read again. A run that failed goes on after its last
finished stage when it is started again under the same run id.
"""

from __future__ import annotations

import itertools
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.jobs import BYTE_BPE, TOXIC_FROM, tokenizer_file
from shelfwise.llm.minhash import near_duplicates
from shelfwise.llm.mixing import mix_sources
from shelfwise.llm.packing import pack_documents
from shelfwise.llm.secret_scan import character_ratios, labelled_strings, remove_secrets, scan_secrets
from shelfwise.llm.toxicity import score_toxicity, train_toxicity
from shelfwise.session import ensure_checkpoint_dir
from shelfwise.sources.sinks import completed_table_exists, path_exists
from shelfwise.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a classifier trained on the labelled ones finds toxic."""
    labels = spark.read.parquet(table_path(sf_dir, "labels")).select("doc_id", "toxic")
    model = train_toxicity(docs.select("doc_id", "text").join(labels, "doc_id"), "doc_id", "text", "toxic")
    return score_toxicity(docs, "text", model).where(F.col("score") < TOXIC_FROM).select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id of each group of near duplicates, and one row of an id that repeats."""
    found = near_duplicates(docs, "doc_id", "text")
    dropped = found.where("id != component_id").select(F.col("id").alias("doc_id"))
    repeated = found.where("id IS NOT NULL").groupBy(F.col("id").alias("doc_id")).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    kept = docs.join(dropped, "doc_id", "left_anti")
    firsts = (kept.join(repeated, "doc_id", "left_semi").select("doc_id", F.struct(*docs.columns).alias("doc"))
                  .groupBy("doc_id").agg(F.min("doc").alias("doc")).select("doc.*"))
    return kept.join(repeated, "doc_id", "left_anti").select(*docs.columns).unionByName(firsts)


def cut_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace passwords, keys and random strings in the texts; every document stays."""
    ratios = character_ratios(labelled_strings(docs, "doc_id", "text"))
    found = scan_secrets(docs, "doc_id", "text", ratios)
    text = F.col("doc.text")
    clean = F.when(F.size("spans") > 0, remove_secrets(text, F.col("spans"))).otherwise(text)
    cut = found.select("doc", F.struct(clean.alias("text"), (F.size("spans") > 0).alias("changed")).alias("clean"))
    values = {"text": F.col("clean.text"), "n_chars": F.when(F.col("clean.changed"), F.length("clean.text").cast("long")).otherwise(F.col("doc.n_chars"))}
    return cut.select(*[values.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources come near their target weights."""
    mixed = mix_sources(docs, "doc_id", "text", "source").where("copies > 0")
    return mixed.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1024 token ids."""
    pieces = pack_documents(docs, "doc_id", "text", tokenizer_file(BYTE_BPE))
    return pieces.select(F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset", "ids")


STAGES = [("toxicity", drop_toxic), ("near_duplicates", drop_near_duplicates), ("secrets", cut_secrets),
          ("mixing", mix), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str, run_id: str | None = None) -> DataFrame:
    """All stages over the documents of ``sf_dir``; stage results lie in the run's folder of the shared one.

    Each attempt at a stage has a folder of its own, and a half-written one is never read.
    """
    folder = f"{ensure_checkpoint_dir(spark).rstrip('/')}/corpus-{run_id or uuid.uuid4().hex}"
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        attempts = (f"{folder}/{name}-{n}" for n in itertools.count(1))
        path = next(p for p in attempts if completed_table_exists(spark, p) or not path_exists(spark, p))
        if not path_exists(spark, path):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
