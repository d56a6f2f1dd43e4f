"""Find the phrases whose words occur together far more often than by chance.

Phrases of up to five words are counted exactly, per group of texts (such as a language):

1. Words are counted first, then pairs of frequent words, by their hashes. A phrase can't be more frequent than its
   parts, so a rare word or pair ends a phrase. Which ones are frequent is told to the tasks as bitmaps of fixed size;
   a collision lets a rare one through, which costs time but changes no count.
2. Frequent pairs are counted by name, and every position where one follows another by a word gives one window of three to
   five words. A task counts windows in a trie whose upper levels branch by word number and whose leaves are hash
   containers of the remaining words; a container that grows too large bursts into a further level. When the trie is
   full, its largest subtrees leave it whole, as one sorted run for each beginning of three words.
3. Runs meet in the partition of their beginning, where the count of a phrase is the sum over the windows that begin
   with it.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.arrow import small_slices
from shelfwise.operators.ranking import top_n_per_group
from shelfwise.session import ensure_checkpoint_dir
from shelfwise.sources.tables import require_columns

LONGEST = 5
LEAST_COUNT = 100
# Bits that tell frequent words, and frequent pairs; 8 MB each for every task, whatever the vocabulary.
BITMAP_BITS = 1 << 26
BLOCK_BITS = 32768
# Distinct words or windows, and occurrences of pairs, that a task holds before it passes them on.
HELD_ENTRIES = 400_000
HELD_PAIRS = 4_000_000
OUTPUT_ROWS = 65_536
# Windows in a container before it bursts.
BURST = 4096

BREAK = b"."
# A-Z become a-z, and every character that ends a phrase becomes the same one.
_FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ,;:!?\n\x0b\x0c\r\t", b"abcdefghijklmnopqrstuvwxyz" + BREAK * 9 + b" ")


def phrase_words(text: str) -> list[bytes]:
    """The text's words in lower case, with ``BREAK`` wherever a phrase ends."""
    return text.encode("utf-8").translate(_FOLD).replace(BREAK, b" . ").split()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, Counter] = {}

    def flush():
        rows = [(group, word, n) for group, words in counts.items() for word, n in words.items() if word != BREAK]
        counts.clear()
        return _record_batch(rows, ["group", "word", "n"], [pa.string(), pa.binary(), pa.int64()])

    for batch in small_slices(batches, 1):
        for group, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            counts.setdefault(group, Counter()).update(phrase_words(text.as_py() or ""))
        if sum(map(len, counts.values())) > HELD_ENTRIES:
            yield flush()
    yield flush()


def _bitmap_test(bitmap: np.ndarray, bits):
    return bitmap[bits >> 3] >> (bits & 7) & 1


class _Numbers:
    """Numbers from 1 for the frequent words that a task has met; 0 stands for rare words and breaks."""

    def __init__(self, frequent: np.ndarray):
        self.frequent = frequent
        self.clear()

    def clear(self) -> None:
        self.names, self.hashes, self.groups = [("", b"")], np.zeros(1 << 16, dtype=np.int64), {}

    def of_text(self, group: str, text: str) -> np.ndarray:
        """The numbers of the text's words, with 0 at the end."""
        if group not in self.groups:
            self.groups[group] = _OfGroup(group, self)
        words = phrase_words(text)
        words.append(BREAK)
        return np.fromiter(map(self.groups[group].__getitem__, words), dtype=np.int64, count=len(words))


class _OfGroup(dict):
    def __init__(self, group: str, words: _Numbers):
        super().__init__({BREAK: 0})
        self.group, self.key, self.words = group, group.encode("utf-8") + b"\t", words

    def __missing__(self, word: bytes) -> int:
        words, hashed = self.words, zlib.crc32(self.key + word)
        if not _bitmap_test(words.frequent, hashed % BITMAP_BITS):
            return 0
        self[word] = number = len(words.names)
        words.names.append((self.group, word))
        if number == len(words.hashes):
            words.hashes = np.concatenate([words.hashes, np.zeros_like(words.hashes)])
        words.hashes[number] = hashed
        return number


class _Occurrences:
    """Keys of eight bytes, gathered as they occur and counted together."""

    def __init__(self):
        self.keys, self.size = [], 0

    def add(self, keys: np.ndarray) -> None:
        self.keys.append(keys)
        self.size += len(keys)

    def take(self) -> tuple[np.ndarray, np.ndarray]:
        """The different keys with their counts; none are left."""
        found = np.unique(np.concatenate([np.zeros(0, dtype=np.int64), *self.keys]), return_counts=True)
        self.__init__()
        return found


def _count_pairs(frequent):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, pairs = _Numbers(np.frombuffer(frequent.value, dtype=np.uint8)), _Occurrences()

        def flush():
            keys, counts = pairs.take()
            for at in range(0, len(keys), OUTPUT_ROWS):
                yield pa.record_batch([keys[at : at + OUTPUT_ROWS], counts[at : at + OUTPUT_ROWS].astype(np.int32)], names=["pair", "n"])

        for batch in small_slices(batches, 1):
            for group, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = numbers.of_text(group, text.as_py() or "")
                both = (found[:-1] != 0) & (found[1:] != 0)
                pairs.add(numbers.hashes[found[:-1][both]] << 32 | numbers.hashes[found[1:][both]])
            if pairs.size > HELD_PAIRS:
                yield from flush()
            if len(numbers.names) > HELD_ENTRIES:
                numbers.clear()
        yield from flush()
    return run


class PhraseTrie:
    """Counts of windows, which are keys of four bytes a word.

    A node is a dictionary by the next word's key. A container is a ``Counter`` of all that follows.
    """

    def __init__(self, burst: int = BURST):
        self.root: dict[bytes, dict] = {}
        self.size, self.burst = 0, burst

    def add(self, windows: list[bytes]) -> None:
        for window in windows:
            node, at = self.root, 0
            while True:
                branch = window[at : at + 4]
                below = node.get(branch)
                if below is None:
                    below = node[branch] = Counter()
                at += 4
                if type(below) is Counter:
                    break
                node = below
            rest = window[at:]
            if rest in below:
                below[rest] += 1
            else:
                below[rest] = 1
                self.size += 1
                if len(below) > self.burst and at < 4 * (LONGEST - 1):
                    node[branch] = self._split(below)

    @staticmethod
    def _split(container: Counter) -> dict[bytes, Counter]:
        node: dict[bytes, Counter] = {}
        for rest, n in container.items():
            node.setdefault(rest[:4], Counter())[rest[4:]] = n
        return node

    def _windows(self, prefix: bytes, below: dict) -> Iterator[tuple[bytes, int]]:
        for rest, value in below.items():
            if type(value) is int:
                yield prefix + rest, value
            else:
                yield from self._windows(prefix + rest, value)

    def spill(self, keep: int) -> Iterator[tuple[bytes, list[tuple[bytes, int]]]]:
        """Take out whole subtrees, the largest first, until at most ``keep`` windows are left.

        Each gives one sorted run per beginning of three words: that beginning and the counted words after it.
        """
        sizes = {branch: sum(1 for _ in self._windows(branch, below)) for branch, below in self.root.items()}
        for branch in sorted(sizes, key=sizes.get, reverse=True):
            if self.size <= keep:
                break
            windows = sorted(self._windows(branch, self.root.pop(branch)))
            self.size -= len(windows)
            for beginning, run in groupby(windows, key=lambda w: w[0][:12]):
                yield beginning, [(window[12:], n) for window, n in run]


def _frequent_pairs(numbers: np.ndarray, pairs: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """For every position, whether a frequent pair begins there."""
    both = (numbers[:-1] != 0) & (numbers[1:] != 0)
    return both & _bitmap_test(pairs, _pair_bit(hashes[numbers[:-1]], hashes[numbers[1:]])).astype(bool)


def _windows(numbers: np.ndarray, frequent: np.ndarray) -> list[bytes]:
    """For every position that begins two frequent pairs, the key of up to ``LONGEST`` words from it on."""
    rare = np.append(np.flatnonzero(~frequent), len(frequent))
    starts = np.flatnonzero(frequent[:-1] & frequent[1:])
    ends = np.minimum(rare[np.searchsorted(rare, starts)] + 1, starts + LONGEST)
    keys = numbers.astype("<u4").tobytes()
    return [keys[a:b] for a, b in zip((4 * starts).tolist(), (4 * ends).tolist())]


def _count_windows(frequent, pairs, held: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, of_pairs = (np.frombuffer(b.value, dtype=np.uint8) for b in (frequent, pairs))
        numbers, trie, twos = _Numbers(words), PhraseTrie(), _Occurrences()

        def text(key: bytes) -> bytes:
            return b" ".join(numbers.names[i][1] for i in np.frombuffer(key, dtype="<u4").tolist())

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return _record_batch(rows, ["group", "beginning", "rests", "counts"],
                                 [pa.string(), pa.binary(), pa.list_(pa.binary()), pa.list_(pa.int32())])

        def runs(keep: int) -> pa.RecordBatch:
            return batch_of([(numbers.names[int.from_bytes(beginning[:4], "little")][0], text(beginning), [text(rest) for rest, _ in found], [n for _, n in found])
                             for beginning, found in trie.spill(keep)])

        def pair_rows() -> pa.RecordBatch:
            return batch_of([(numbers.names[pair >> 32][0], numbers.names[pair >> 32][1] + b" " + numbers.names[pair & 0xFFFFFFFF][1], [b""], [n])
                             for pair, n in zip(*(found.tolist() for found in twos.take()))])

        for batch in small_slices(batches, 1):
            for group, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = numbers.of_text(group, content.as_py() or "")
                begins = _frequent_pairs(found, of_pairs, numbers.hashes)
                twos.add(found[:-1][begins] << 32 | found[1:][begins])
                trie.add(_windows(found, begins))
                if trie.size > held:
                    yield runs(held // 2)
            if twos.size > HELD_PAIRS:
                yield pair_rows()
            if len(numbers.names) > held:  # numbers can only be given anew while nothing is held
                yield runs(0)
                yield pair_rows()
                numbers.clear()
        yield runs(0)
        yield pair_rows()
    return run


def _record_batch(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * len(names), types)], names=names)


def _word_hash(group: str, word: str) -> Column:
    return F.crc32(F.concat(F.col(group).cast("binary"), F.lit(b"\t"), F.col(word).cast("binary")))


def _pair_bit(first, second):
    """The bit for two neighbouring words, from their hashes; for columns and for arrays."""
    return (31 * first + second) % BITMAP_BITS


def _bitmap(bits: DataFrame):
    """A broadcast bitmap of the numbers in ``bit``. Only its blocks reach the driver, at most ``BITMAP_BITS`` bits."""
    blocks = bits.groupBy(F.floor(F.col("bit") / BLOCK_BITS).alias("block")).agg(F.bitmap_construct_agg(F.col("bit") % BLOCK_BITS).alias("bits"))
    bitmap = bytearray(BITMAP_BITS // 8)
    for row in blocks.collect():
        at = row["block"] * BLOCK_BITS // 8
        bitmap[at : at + BLOCK_BITS // 8] = row["bits"]
    return bits.sparkSession.sparkContext.broadcast(bytes(bitmap))


def phrase_counts(docs: DataFrame, text_col: str, group_col: str, least: int = LEAST_COUNT, held: int = HELD_ENTRIES) -> tuple[DataFrame, DataFrame]:
    """``(group, phrase, size, f)`` for every phrase of up to five words that occurs ``least`` times, and ``(group, n)``.

    ``n`` counts all words of a group. Words are separated by single spaces in ``phrase``.
    """
    texts = docs.select(F.coalesce(F.col(group_col).cast("string"), F.lit("und")).alias("group"), F.col(text_col).alias("text"))
    words = (texts.mapInArrow(_count_words, "group string, word binary, n long").groupBy("group", F.col("word").cast("string").alias("phrase"))
                  .agg(F.sum("n").alias("f")).checkpoint())
    singles = words.where(F.col("f") >= least)
    frequent = _bitmap(singles.select((_word_hash("group", "phrase") % BITMAP_BITS).alias("bit")))
    # Only hashes of pairs are exchanged here; a pair is never rarer than its hash says, and the next step counts those that are left.
    pairs = texts.mapInArrow(_count_pairs(frequent), "pair long, n int").groupBy("pair").agg(F.sum("n").alias("f")).where(F.col("f") >= least)
    frequent_pairs = _bitmap(pairs.select(_pair_bit(F.shiftrightunsigned("pair", 32), F.col("pair").bitwiseAND(0xFFFFFFFF)).alias("bit")))
    runs = texts.mapInArrow(_count_windows(frequent, frequent_pairs, held), "group string, beginning binary, rests array<binary>, counts array<int>")
    # Every window counts for the phrases of three words and more that begin it, the shortest being the beginning itself.
    opened = (runs.repartition("group", "beginning").select("group", "beginning", F.explode(F.arrays_zip("rests", "counts")).alias("w"))
                  .select("group", "beginning", F.filter(F.split(F.col("w.rests").cast("string"), " "), lambda x: x != "").alias("rest"), F.col("w.counts").alias("n")))
    ends = F.transform(F.sequence(F.lit(0), F.size("rest")), lambda k: F.slice("rest", 1, k))
    longer = (opened.select("group", "beginning", F.explode(ends).alias("rest"), "n").groupBy("group", "beginning", "rest")
                    .agg(F.sum("n").alias("f")).where(F.col("f") >= least))
    phrases = (singles.select("group", "phrase", F.lit(1).alias("size"), "f")
               .unionByName(longer.select("group", F.concat_ws(" ", F.col("beginning").cast("string"), "rest").alias("phrase"), "f")
                                  .withColumn("size", F.size(F.split("phrase", " ")))))
    return phrases.checkpoint(), words.groupBy("group").agg(F.sum("f").alias("n"))


def _part(words: str, start: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def collocations(docs: DataFrame, text_col: str, group_col: str, top: int = 2000, least: int = LEAST_COUNT, held: int = HELD_ENTRIES) -> DataFrame:
    """The ``top`` phrases of two to five words per group, as ``(group, rank, phrase, a, l, r, n, score)``.

    A phrase that occurs ``a`` times is cut after each of its words; ``l`` and ``r`` count its two parts and
    ``floor(1000 * a * n / (l * r))`` compares it with chance. The cut with the lowest score counts, the first of
    equal ones. A phrase that never occurs outside one longer phrase is left out. Scores are computed in decimals
    of 38 digits, so they are exact for up to ten trillion words. Null texts count as empty, a null group is
    ``und``, repeated rows count as often as they occur, and other columns are ignored.
    """
    require_columns(docs, [text_col, group_col], "documents")
    ensure_checkpoint_dir(docs.sparkSession)
    counts, totals = phrase_counts(docs, text_col, group_col, least, held)
    candidates = counts.where("size > 1").withColumn("words", F.split("phrase", " "))
    # What a phrase loses by one more word on either side decides: longer phrases are never more frequent.
    inner = (candidates.where("size > 2").select("group", "f", F.explode(F.array(
        _part("words", 1, F.col("size") - 1), _part("words", 2, F.col("size") - 1))).alias("phrase"))
             .groupBy("group", "phrase").agg(F.max("f").alias("f")))
    free = candidates.join(inner, ["group", "phrase", "f"], "left_anti")
    cuts = free.select("group", "phrase", F.col("f").alias("a"), "words", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")).select(
        "group", "phrase", "a", "k", _part("words", 1, F.col("k")).alias("left"), _part("words", F.col("k") + 1, F.size("words")).alias("right"))
    of = lambda side, name: counts.select("group", F.col("phrase").alias(side), F.col("f").alias(name))
    whole = lambda name, digits: F.col(name).cast(f"decimal({digits},0)")
    scored = (cuts.join(of("left", "l"), ["group", "left"]).join(of("right", "r"), ["group", "right"]).join(totals, "group")
                  .withColumn("above", whole("a", 15) * whole("n", 15) * F.lit(1000).cast("decimal(4,0)")).withColumn("below", whole("l", 15) * whole("r", 15))
                  .withColumn("score", F.expr("above div below")))
    best = (scored.groupBy("group", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("cut")).select("group", "phrase", "cut.*"))
    ranked = top_n_per_group(best, ["group"], [F.col("score").desc(), F.col("a").desc(), F.col("phrase").asc()], top, "rank")
    return ranked.select("group", "rank", "phrase", "a", "l", "r", "n", "score")
