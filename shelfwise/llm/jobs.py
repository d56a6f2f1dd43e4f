"""Training-data jobs by name. Each takes ``(spark, dataset_dir)`` and reads ``<name>.parquet`` tables there."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.chat import format_conversations, read_conversations
from shelfwise.llm.collocations import collocations
from shelfwise.llm.minhash import near_duplicates
from shelfwise.llm.mixing import mix_sources
from shelfwise.llm.packing import pack_documents
from shelfwise.llm.quality_rules import apply_rules, certified_cutoffs, measure_texts
from shelfwise.llm.secret_scan import PATTERNS, character_ratios, describe, labelled_strings, scan_secrets
from shelfwise.llm.spherical_filters import near_duplicate_vectors
from shelfwise.llm.token_alignment import align_tokens, read_tokenizers
from shelfwise.llm.token_counts import count_tokens, read_pieces
from shelfwise.llm.topk_search import top_k_search
from shelfwise.llm.toxicity import score_toxicity, train_toxicity
from shelfwise.llm.warc import read_archives, write_archives
from shelfwise.session import ensure_checkpoint_dir
from shelfwise.sources.tables import table_path

BYTE_BPE = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"
TOXIC_FROM = 0.7


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A file in the folder of public tokenizers, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _read(spark: SparkSession, dataset_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(dataset_dir, name))


def packed_documents(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """All documents as pieces of 1024-token training sequences, with a checksum of each piece's ids."""
    pieces = pack_documents(_read(spark, dataset_dir, "documents"), "doc_id", "text", tokenizer_file(BYTE_BPE))
    return pieces.select(F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def mixed_documents(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """How many words of every document a mix takes whose sources share all words by weight."""
    docs = _read(spark, dataset_dir, "documents").select("doc_id", "text", "source")
    return mix_sources(docs, "doc_id", "text", "source").select("doc.doc_id", "size", "source_size", "target", "taken", "copies")


def nearest_vectors(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others, by integer inner product."""
    return top_k_search(_read(spark, dataset_dir, "embeddings"), "vec_id", "embedding", F.col("id") % 20 == 0)


def vector_duplicates(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of 0.9 or more, and which one of each group to keep."""
    found = near_duplicate_vectors(_read(spark, dataset_dir, "embeddings"), "vec_id", "embedding", 0.9)
    return found.select(F.col("id").alias("vec_id"), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))


def document_duplicates(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their three-word shingles, and which one of each to keep."""
    found = near_duplicates(_read(spark, dataset_dir, "documents"), "doc_id", "text", size=3, percent=85)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))


def archived_pages(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Archive all pages as WARC files in the shared folder and list the records read back from them."""
    archives = write_archives(_read(spark, dataset_dir, "pages"), "page_id", "url", "html", ensure_checkpoint_dir(spark))
    return read_archives(spark, archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def toxicity_scores(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Score every document for toxicity; a third of the ids is held out from training to measure the score."""
    docs = _read(spark, dataset_dir, "documents").select("doc_id", "text")
    labels = _read(spark, dataset_dir, "labels").select("doc_id", "toxic")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = train_toxicity(docs.join(labels, "doc_id").where(~held_out), "doc_id", "text", "toxic")
    scored = score_toxicity(docs, "text", model).select("doc.doc_id", "score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations for training, read them back and sum each one up in counts and digests."""
    formatted = format_conversations(conversations, "conv_id", "turn", "role", "text")
    return read_conversations(formatted).withColumnRenamed("conv", "conv_id")


def secret_positions(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Where every document holds passwords, keys and other random strings."""
    docs = _read(spark, dataset_dir, "documents").select("doc_id", "text")
    found = scan_secrets(docs, "doc_id", "text", character_ratios(labelled_strings(docs, "doc_id", "text")))
    # A lambda with a second parameter would be given the position in the list.
    of_kind = lambda k: F.size(F.filter("base", lambda s: s["kind"] == k)).cast("long")
    counts = [of_kind(k).alias(f"n_{name}") for k, name in enumerate(PATTERNS)]
    return found.select("doc.doc_id", *counts, F.sha2(describe(F.col("base")), 256).alias("base_sha256"), describe(F.col("spans")).alias("spans"))


def document_token_counts(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Number of unigram tokens and words of every document, to plan training budgets."""
    counts = count_tokens(_read(spark, dataset_dir, "documents"), "doc_id", "text", read_pieces(tokenizer_file(PIECES)))
    return counts.withColumnRenamed("id", "doc_id")


def quality_verdicts(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Which documents to keep by quality, with rules that provably reject few good documents of any language."""
    measured = measure_texts(_read(spark, dataset_dir, "documents"), "doc_id", "text", "lang")
    labels = _read(spark, dataset_dir, "labels").select(F.col("doc_id").alias("id"), F.col("quality").alias("good"))
    judged = apply_rules(measured, certified_cutoffs(measured.join(labels, "id")))
    return judged.select(F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def document_collocations(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language."""
    return collocations(_read(spark, dataset_dir, "documents"), "text", "lang").withColumnRenamed("group", "lang")


def aligned_documents(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """How the tokens of two public tokenizers line up in every document."""
    pair = read_tokenizers(spark, tokenizer_file(BYTE_BPE), tokenizer_file(PIECES))
    return align_tokens(_read(spark, dataset_dir, "documents"), "doc_id", "text", pair).withColumnRenamed("id", "doc_id")
