"""Count a text's unigram tokens without producing them.

A unigram tokenizer splits each word into the vocabulary pieces with the best sum of scores. Here an
Aho-Corasick automaton lists all pieces that occur in a word in one pass, and dynamic programming carries,
for every position, the best score and the number of pieces on that path. Ties go the way the tokenizer
decides them: the first path found stays, so the piece that begins earliest wins. A character that no piece
covers costs ``UNKNOWN_PENALTY`` more than the worst piece; neighbouring ones count as one unknown token, or
as their bytes if the vocabulary holds all of them.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.sources.tables import require_columns

WORD_MARK = "▁"
UNKNOWN_PENALTY = 10.0
# Words whose counts a task remembers, and the longest of them.
REMEMBERED = 500_000
LONGEST = 64
# Control characters at which Python splits words and tokenizers don't.
SEPARATORS = "\x1c\x1d\x1e\x1f"


def split_words(text: str) -> list[str]:
    """The text cut at white space as Unicode defines it."""
    if any(c in text for c in SEPARATORS):
        return [w for w in re.split(rf"(?:(?![{SEPARATORS}])\s)+", text) if w]
    return text.split()


def read_pieces(path: str) -> list[tuple[str, float]]:
    """The pieces of a sentencepiece vocabulary with unigram scores by their rank.

    The file orders pieces by how early they were merged, which follows their frequency. Scores are the
    log frequencies that Zipf's law gives for those ranks, so no model is trained here.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    size = model.get_piece_size()
    plain = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    ranks = {i: rank for rank, i in enumerate(sorted(plain, key=lambda i: (-model.get_score(i), i)), 1)}
    total = math.log(sum(1 / rank for rank in ranks.values()))
    return [(model.id_to_piece(i), -math.log(ranks[i]) - total if i in ranks else 0.0) for i in range(size)]


class PieceCounter(dict):
    """Number of pieces of every word asked for; frequent words are remembered."""

    def __init__(self, pieces: list[tuple[str, float]]):
        import ahocorasick

        super().__init__()
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY
        names = {piece for piece, _ in pieces}
        self.letters = {piece for piece in names if len(piece) == 1}
        self.bytes = {b for b in range(256) if f"<0x{b:02X}>" in names}

    def __missing__(self, word: str) -> int:
        marked = WORD_MARK + word
        pieces = self._covered(marked) if self.letters.issuperset(marked) else self._any(marked)
        if len(word) <= LONGEST:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = pieces
        return pieces

    def _covered(self, word: str) -> int:
        """For words whose every character is a piece. Matches come by their end, the longest first."""
        scores, counts = [0.0] + [-math.inf] * len(word), [0] * (len(word) + 1)
        for last, (length, score) in self.automaton.iter(word):
            end, begin = last + 1, last + 1 - length
            if scores[begin] + score > scores[end]:
                scores[end], counts[end] = scores[begin] + score, counts[begin] + 1
        return counts[-1]

    def _any(self, word: str) -> int:
        size = len(word)
        ending: list[list] = [[] for _ in range(size + 1)]
        single = bytearray(size)
        for last, (length, score) in self.automaton.iter(word):
            ending[last + 1].append((last + 1 - length, score))
            if length == 1:
                single[last] = 1
        scores, counts = [0.0] * (size + 1), [0] * (size + 1)
        open_from = [-1] * (size + 1)  # where a run of unknown characters that ends here began
        for end in range(1, size + 1):
            best, start, unknown = -math.inf, end, False
            for begin, score in sorted(ending[end]):
                if scores[begin] + score > best:
                    best, start = scores[begin] + score, begin
            if not single[end - 1] and scores[end - 1] + self.unknown > best:
                best, start, unknown = scores[end - 1] + self.unknown, end - 1, True
            scores[end] = best
            if unknown:
                open_from[end] = open_from[start] if open_from[start] >= 0 else start
                counts[end] = counts[open_from[end]] + self._unknown_tokens(word[open_from[end] : end])
            else:
                counts[end] = counts[start] + 1
        return counts[size]

    def _unknown_tokens(self, run: str) -> int:
        encoded = run.encode("utf-8")
        return len(encoded) if self.bytes and self.bytes.issuperset(encoded) else 1


def _count(pieces):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(pieces.value)
        for batch in batches:
            tokens, words = [], []
            for text in batch.column(1):
                found = split_words(text.as_py() or "")
                words.append(len(found))
                tokens.append(sum(map(counter.__getitem__, found)))
            yield pa.record_batch([batch.column(0), pa.array(tokens, pa.int64()), pa.array(words, pa.int64())],
                                  names=["id", "n_tokens", "n_words"])
    return run


def count_tokens(docs: DataFrame, id_col: str, text_col: str, pieces: list[tuple[str, float]]) -> DataFrame:
    """``(id, n_tokens, n_words)`` for every row: how many tokens a unigram tokenizer makes of the text.

    ``pieces`` are (piece, score) pairs; words are cut at white space and begin with a word mark. Null and
    empty texts have no tokens. Repeated rows and null ids are kept as they are, other columns ignored.
    """
    require_columns(docs, [id_col, text_col], "documents")
    spark: SparkSession = docs.sparkSession
    shared = spark.sparkContext.broadcast(pieces)  # as large as the vocabulary
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(_count(shared), "id long, n_tokens long, n_words long")
