"""Pack tokenised documents into fixed windows: concatenate and cut.

Pass one tokenises every text once, notes where it starts in its partition and stores the ids in the shared
checkpoint folder. Prefix sums over the partitions' token totals (one row per partition) then place every
document in one global token stream. Pass two cuts that stream at multiples of the window. Windows that one
document fills are finished there; the others are put together from boundary records, which are the only
tokens that move between tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.arrow import small_slices
from shelfwise.llm.byte_bpe import byte_encoding, token_ids
from shelfwise.session import ensure_checkpoint_dir
from shelfwise.sources.tables import require_columns

END_ID = 0
# Ids sent back to Spark together, at most (bytes).
BATCH_BYTES = 4 << 20


def _encode(definition):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, part, start = byte_encoding(definition.value), TaskContext.get().partitionId(), 0
        for batch in small_slices(batches, 1):
            ids, starts = [], []
            for text in batch.column(1):
                own = np.array([*token_ids(encoding, text.as_py() or "", added=True), END_ID], dtype="<u2")
                ids.append(own.tobytes())
                starts.append(start)
                start += len(own)
            yield pa.record_batch([pa.array([part] * len(ids), pa.int32()), pa.array(starts, pa.int64()), batch.column(0), pa.array(ids, pa.binary())],
                                  names=["part", "start_in_part", "id", "ids"])
    return run


def _cut(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
        for batch in batches:
            rows, columns, held = [], [], 0
            for row in range(batch.num_rows):
                placed = batch.column(1)[row].as_py()
                ids = np.frombuffer(batch.column(2)[row].as_buffer(), dtype="<u2").astype("<u4")
                at = 0
                while at < len(ids):
                    sequence, offset = divmod(placed + at, window)
                    piece = ids[at : at + window - offset]
                    rows.append(row)
                    columns.append((at, len(piece), piece.tobytes(), len(ids), sequence, offset))
                    at += len(piece)
                    held += piece.nbytes
                    if held > BATCH_BYTES:
                        yield _pieces(batch, rows, columns, names)
                        rows, columns, held = [], [], 0
            if rows:
                yield _pieces(batch, rows, columns, names)
    return run


def _pieces(batch: pa.RecordBatch, rows: list[int], columns: list[tuple], names: list[str]) -> pa.RecordBatch:
    types = (pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
    return pa.record_batch([batch.column(0).take(pa.array(rows)), *(pa.array(c, t) for c, t in zip(zip(*columns), types))], names=names)


def read_tokenizer(spark: SparkSession, path: str):
    """The tokenizer's definition, read once and sent to every executor; its size is that of its vocabulary."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def pack_documents(docs: DataFrame, id_col: str, text_col: str, tokenizer_path: str, window: int = 1024) -> DataFrame:
    """Pack the token ids of all texts, each followed by id 0, into sequences of ``window`` ids.

    Returns one row per piece: ``(id, start, length, ids, doc_tokens, sequence_id, offset)``, where ``ids``
    holds the piece's ids as little-endian 32-bit integers, ``start`` its place in the document and
    ``offset`` its place in the sequence. Every id lies in exactly one piece and only the last sequence may
    be shorter than the window. A text that spells an added token gets that token's id there. A null or empty text gives
    the single id 0. Repeated rows are packed as
    often as they occur, a null id is kept, and other columns are ignored. The vocabulary may hold up to
    65,536 ids.
    """
    require_columns(docs, [id_col, text_col], "documents")
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    encoded = texts.mapInArrow(_encode(read_tokenizer(spark, tokenizer_path)),
                               "part int, start_in_part long, id long, ids binary").checkpoint()
    totals = encoded.groupBy("part").agg(F.sum(F.length("ids") / 2).cast("long").alias("tokens"))
    # One row per partition, so one task can order them.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("before"))
    placed = encoded.join(F.broadcast(offsets), "part").select(
        "id", (F.col("before") + F.col("start_in_part")).alias("placed"), "ids")
    return placed.mapInArrow(_cut(window), "id long, start long, length long, ids binary, doc_tokens long, "
                                           "sequence_id long, offset long")


def assemble_sequences(pieces: DataFrame, window: int = 1024) -> DataFrame:
    """``(sequence_id, length, ids)``: the packed sequences as training input.

    ``length`` counts the ids before padding. A sequence is padded with id 0 to the window unless its
    length is a power of two. Only pieces shorter than the window are moved between tasks.
    """
    full = pieces.where(F.col("length") == window).select("sequence_id", "length", "ids")
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate("parts", F.lit(b""), lambda ids, part: F.concat(ids, part["ids"]))
    cut = (pieces.where(F.col("length") < window).groupBy("sequence_id")
                 .agg(F.sum("length").alias("length"), parts.alias("parts")).select("sequence_id", "length", joined.alias("ids")))
    power_of_two = F.bit_count("length") == 1
    padding = F.unhex(F.repeat(F.lit("00000000"), (F.lit(window) - F.col("length")).cast("int")))
    return full.unionByName(cut).withColumn("ids", F.when(power_of_two, F.col("ids")).otherwise(F.concat("ids", padding)))
