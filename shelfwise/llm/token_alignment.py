"""Align the tokens that two tokenizers make of the same text, and find which ids correspond.

Both token lists cover the same bytes, so each is an array of byte offsets at which its tokens end. Where both end
together a group ends; most groups are one token on either side. The aligner walks along the diagonal on which such
groups lie: it compares stretches of both arrays at the current shift and doubles them while they are equal, so a
long one-to-one stretch takes a few comparisons. An irregular group is then resolved token by token, which gives the
next shift.

A link is a pair of tokens that share a byte. Links are stored per text in the shared folder and counted over all texts.
Pairs that hold a certain share of all links are few by definition, so they are sent to every task; the links of
rarer pairs are looked up by a join.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.arrow import small_slices
from shelfwise.llm.byte_bpe import byte_encoding, token_ids
from shelfwise.session import ensure_checkpoint_dir
from shelfwise.sources.tables import require_columns

WORD_MARK = "▁"
# Characters of a text that the piece tokenizer takes at once; a longer text is cut in front of a word.
PIECE_CHARS = 1 << 18
# Pairs sent to every task hold more than this share of all links, so there are at most as many as its inverse.
COMMON_SHARE = 1 / 4_000_000
LINK_BITS = 16
# Tokens compared at first when a one-to-one stretch may begin.
FIRST_STRETCH = 8


@dataclass(frozen=True)
class TokenizerPair:
    """Broadcasts of a byte-level BPE definition (JSON text) and of a sentencepiece model (bytes)."""

    bytewise: object
    pieces: object


def read_tokenizers(spark: SparkSession, bytewise_path: str, pieces_path: str) -> TokenizerPair:
    with open(bytewise_path, encoding="utf-8") as definition, open(pieces_path, "rb") as model:
        return TokenizerPair(spark.sparkContext.broadcast(definition.read()), spark.sparkContext.broadcast(model.read()))


class _Tokenizers:
    """Ids of a text by both tokenizers, and the bytes that every id stands for."""

    def __init__(self, definition: str, model: bytes):
        import sentencepiece

        self.bytewise = byte_encoding(definition)
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        self.piece_bytes = [bytes([int(name[3:5], 16)]) if self.pieces.is_byte(i) else name.replace(WORD_MARK, " ").encode("utf-8")
                            for i, name in enumerate(names)]
        if any(WORD_MARK in name.lstrip(WORD_MARK) for name in names):
            raise ValueError("pieces that reach into the next word are not supported")
        ranks = self.bytewise._mergeable_ranks
        self.lengths = [np.zeros(max(ranks.values()) + 1, dtype=np.int64), np.array([len(b) for b in self.piece_bytes])]
        for token, rank in ranks.items():
            self.lengths[0][rank] = len(token)
        if max(map(len, self.lengths)) > 1 << LINK_BITS:
            raise ValueError("vocabularies of more than 65,536 ids are not supported")
        # Every id as text with the sign that follows it in a list of groups.
        self.signed = pa.array([f"{i}{sign}" for ids, signs in zip(self.lengths, (",|", ",;")) for sign in signs for i in range(len(ids))], pa.large_binary())

    def _piece_ids(self, text: str) -> list[int]:
        ids, at = [], 0
        while len(text) - at > PIECE_CHARS:
            # The tokenizer puts a space in front, so the one that is cut off comes back.
            cut = text.find(" ", at + PIECE_CHARS)
            while cut > 0 and (text[cut - 1] in (" ", WORD_MARK) or text[cut + 1 : cut + 2] in (" ", WORD_MARK, "")):
                cut = text.find(" ", cut + 1)
            if cut < 0:
                break
            ids += self.pieces.encode(text[at:cut])
            at = cut + 1
        return ids + self.pieces.encode(text[at:])

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """Both id lists, or None for a text that is empty or that the pieces don't spell."""
        if text:
            pieces = self._piece_ids(text)
            if b"".join(map(self.piece_bytes.__getitem__, pieces)) == f" {text}".encode("utf-8"):
                return np.array(token_ids(self.bytewise, f" {text}"), dtype=np.int64), np.array(pieces, dtype=np.int64)
        return None

    def describe(self, ids: tuple[np.ndarray, np.ndarray], ends: tuple[np.ndarray, np.ndarray]) -> memoryview:
        """All groups as text: ``a1,a2|b1;a3|b2,b3``. ``ends`` marks the last token of each group on either side."""
        groups = [np.cumsum(e) - e for e in ends]
        counts = [np.bincount(g) for g in groups]
        before = [np.cumsum(c) for c in counts]
        order = np.empty(sum(map(len, ids)), dtype=np.int64)
        first, second = (len(n) for n in self.lengths)
        # A token stands behind all of its own side, plus those of the other side whose groups come first.
        order[np.arange(len(ids[0])) + (before[1] - counts[1])[groups[0]]] = ids[0] + first * ends[0]
        order[np.arange(len(ids[1])) + before[0][groups[1]]] = 2 * first + ids[1] + second * ends[1]
        written = self.signed.take(pa.array(order))
        return memoryview(written.buffers()[2])[: len(written.buffers()[2]) and int(np.frombuffer(written.buffers()[1], dtype=np.int64)[len(order)]) - 1]


@functools.lru_cache(maxsize=1)
def _tokenizers(definition: str, model: bytes) -> _Tokenizers:
    return _Tokenizers(definition, model)


def align(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All links between two token lists, as positions in either, in order.

    ``a`` and ``b`` are the byte offsets at which the tokens end; both rise and have the same last value.
    """
    if not len(a):
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    kind = np.dtype("<u4" if a[-1] < 1 << 32 else "<u8")
    width, left, right = kind.itemsize, a.astype(kind).tobytes(), b.astype(kind).tobytes()
    ends_a, ends_b = a.tolist(), b.tolist()
    size_a = len(ends_a)
    links_a, links_b, i, j = [], [], 0, 0
    while i < size_a:
        # How far the tokens go on one to one: stretches double while they are equal, then the first difference counts.
        x, y, step = width * i, width * j, width * FIRST_STRETCH
        while (one := left[x : x + step]) == (other := right[y : y + step]) and one:
            x, y, step = x + len(one), y + len(one), 2 * step
        run = x // width - i
        if one != other:
            differs = int.from_bytes(one, "little") ^ int.from_bytes(other, "little")
            run += ((differs & -differs).bit_length() - 1) // (8 * width)
        if run:
            links_a.extend(range(i, i + run))
            links_b.extend(range(j, j + run))
            i, j = i + run, j + run
            if i == size_a:
                break
        # An irregular group: the side that ends first moves on until both end together.
        x, y = ends_a[i], ends_b[j]
        while True:
            links_a.append(i)
            links_b.append(j)
            if x == y:
                break
            if x < y:
                i += 1
                x = ends_a[i]
            else:
                j += 1
                y = ends_b[j]
        i, j = i + 1, j + 1
    return np.array(links_a, dtype=np.int64), np.array(links_b, dtype=np.int64)


_ALIGNED = "id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, links binary"


def _align_texts(pair: TokenizerPair):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = _tokenizers(pair.bytewise.value, pair.pieces.value)
        for batch in small_slices(batches, 1):
            rows = []
            for text in batch.column(1):
                ids = both.encode(text.as_py() or "")
                if ids is None:
                    rows.append((0, 0, 0, 0, "", b""))
                    continue
                ends = [np.cumsum(lengths[side]) for lengths, side in zip(both.lengths, ids)]
                links = align(*ends)
                together = ends[0][links[0]] == ends[1][links[1]]
                last = tuple(np.zeros(len(side), dtype=np.int64) for side in ids)
                for marks, side in zip(last, links):
                    marks[side[together]] = 1
                codes = (ids[0][links[0]] << LINK_BITS | ids[1][links[1]]).astype("<u4")
                rows.append((len(ids[0]), len(ids[1]), int(together.sum()), len(codes), hashlib.sha256(both.describe(ids, last)).hexdigest(),
                             pa.compress(codes.tobytes(), "zstd", asbytes=True)))
            types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
            yield pa.record_batch([batch.column(0), *(pa.array(c, t) for c, t in zip(zip(*rows), types))],
                                  names=["id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links"])
    return run


def _links(packed: pa.Scalar, n: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(packed.as_buffer(), 4 * n, "zstd"), dtype="<u4") if n else np.empty(0, dtype="<u4")


# Links that a task counts together.
COUNTED_LINKS = 1 << 21


def _count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0

    def counts() -> pa.RecordBatch:
        codes, n = np.unique(np.concatenate([np.empty(0, dtype="<u4"), *held]), return_counts=True)
        return pa.record_batch([pa.array(codes.astype(np.int64)), pa.array(n.astype(np.int64))], names=["link", "n"])

    for batch in batches:
        for n, packed in zip(batch.column(0).to_pylist(), batch.column(1)):
            held.append(_links(packed, n))
            size += n
            if size > COUNTED_LINKS:
                yield counts()
                held, size = [], 0
    yield counts()


def _look_up(common):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, counts, best = common.value
        for batch in batches:
            sums, bests, rare, times = [], [], [], []
            for n, packed in zip(batch.column(1).to_pylist(), batch.column(2)):
                own = _links(packed, n)
                at = np.minimum(np.searchsorted(links, own), len(links) - 1)
                known = links[at] == own
                sums.append(int(counts[at[known]].sum()))
                bests.append(int(np.count_nonzero(best[at[known]])))
                left, repeats = np.unique(own[~known], return_counts=True)
                rare.append(left.astype(np.int64))
                times.append(repeats.astype(np.int64))
            yield pa.record_batch([batch.column(0), pa.array(sums, pa.int64()), pa.array(bests, pa.int64()), pa.array(rare, pa.list_(pa.int64())),
                                   pa.array(times, pa.list_(pa.int64()))], names=["row", "count_sum", "n_best", "rare", "times"])
    return run


def align_tokens(docs: DataFrame, id_col: str, text_col: str, tokenizers: TokenizerPair, common_share: float = COMMON_SHARE) -> DataFrame:
    """Align both tokenizers' tokens in every text and say how well their ids correspond over all texts.

    The byte-level tokenizer (A) gets a space and the text, the piece tokenizer (B) adds the space itself; special tokens
    in a text are plain text. Returns per row ``(id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256)``:
    the tokens of either side, groups, links, links whose pair is its B id's most frequent one, and the sum of the pairs'
    counts over the links. A text that is null or empty, or that B doesn't spell byte by byte, has zeros and an empty
    digest. Repeated rows are aligned as often as they occur, a null id is kept, and other columns are ignored.
    """
    require_columns(docs, [id_col, text_col], "documents")
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    aligned = (texts.mapInArrow(_align_texts(tokenizers), _ALIGNED).withColumn("row", F.monotonically_increasing_id()).checkpoint())
    pairs = aligned.select("n_links", "links").mapInArrow(_count_links, "link long, n long").groupBy("link").agg(F.sum("n").alias("n"))
    # A window holds the pairs of one B id, at most as many as A has ids.
    of_piece = Window.partitionBy(F.col("link") % (1 << LINK_BITS))
    pairs = pairs.withColumn("best", F.col("n") == F.max("n").over(of_piece)).checkpoint()
    least = (aligned.agg(F.sum("n_links")).first()[0] or 0) * common_share
    found = pairs.where(F.col("n") > least).orderBy("link").toArrow()
    common = [found.column(c).to_numpy() for c in ("link", "n", "best")] if found.num_rows else [np.array([-1]), np.array([0]), np.array([False])]
    shared = spark.sparkContext.broadcast(common)
    summed = aligned.select("row", "n_links", "links").mapInArrow(_look_up(shared), "row long, count_sum long, n_best long, rare array<long>, times array<long>").checkpoint()
    rare = (summed.select("row", F.explode(F.arrays_zip("rare", "times")).alias("link")).select("row", F.col("link.rare").alias("link"), "link.times")
                  .join(pairs.where(F.col("n") <= least), "link").groupBy("row")
                  .agg(F.sum(F.col("n") * F.col("times")).alias("more_sum"), F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("more_best")))
    plus = lambda name, more: (F.col(name) + F.coalesce(more, F.lit(0))).alias(name)
    return (aligned.drop("links").join(summed.select("row", "count_sum", "n_best"), "row").join(rare, "row", "left")
                   .select("id", "n_a", "n_b", "n_groups", "n_links", plus("n_best", "more_best"), plus("count_sum", "more_sum"), "groups_sha256"))
