"""Hashed word shingles of whole texts, computed on the UTF-8 bytes of an Arrow batch at a time.

Words are runs of bytes other than space and the control characters 9 to 13; A-Z count as a-z. Every
word becomes one 64-bit hash and every run of ``size`` words one 64-bit shingle hash, so a text's
shingle set is a sorted array of distinct integers that can be compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes of text hashed together. A longer text is hashed in pieces that end between words.
CHUNK_BYTES = 1 << 18

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20)).integers(1, 2**64, size=256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finishing steps of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse."""
    both = np.empty((2, n), dtype=np.uint64)
    both[:, :1], both[0, 1:], both[1, 1:] = 1, _BASE, _BASE_INVERSE
    return tuple(np.cumprod(both, axis=1, dtype=np.uint64))


_POWERS = _powers(CHUNK_BYTES + 1)


def _words(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and how many words begin before each text start."""
    gap = _SPACE[data]
    first = ~gap
    first[1:] &= gap[:-1]
    begins_text = starts[starts < len(data)]
    first[begins_text] = ~gap[begins_text]
    last = ~gap
    last[:-1] &= gap[1:]
    ends_text = begins_text[begins_text > 0] - 1
    last[ends_text] = ~gap[ends_text]
    begin, end = np.flatnonzero(first), np.flatnonzero(last)
    up, down = _POWERS if len(data) <= CHUNK_BYTES else _powers(len(data) + 1)  # one very long word
    total = np.cumsum(_BYTE_VALUES[_LOWER[data]] * up[: len(data)], dtype=np.uint64)
    before = np.where(begin > 0, total[begin - 1], np.uint64(0))
    hashes = mix((total[end] - before) * down[begin])
    return hashes, np.searchsorted(begin, starts)


def _words_of_long_text(data: np.ndarray) -> np.ndarray:
    """Word hashes of one text, taken in pieces."""
    found, at = [], 0
    while at < len(data):
        stop, span = min(at + CHUNK_BYTES, len(data)), CHUNK_BYTES
        while stop < len(data) and not _SPACE[data[stop]]:
            gaps = np.flatnonzero(_SPACE[data[max(at, stop - span) : stop]])
            if len(gaps):
                stop = max(at, stop - span) + int(gaps[-1]) + 1
                break
            stop, span = min(stop + CHUNK_BYTES, len(data)), CHUNK_BYTES
        found.append(_words(data[at:stop], np.array([0]))[0])
        at = stop
    return np.concatenate(found)


def _sets(data: np.ndarray, offsets: np.ndarray, size: int) -> Iterator[np.ndarray]:
    if len(data) > CHUNK_BYTES:
        words = _words_of_long_text(data)
        bounds = np.array([0, len(words)])
    else:
        words, bounds = _words(data, offsets)
    factor, rolled = np.uint64(_BASE), np.zeros(max(0, len(words) - size + 1), dtype=np.uint64)
    for j in range(size):
        rolled = rolled * factor + words[j : j + len(rolled)]
    rolled = mix(rolled)
    for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if high - low >= size:
            ordered = np.sort(rolled[low : high - size + 1])
            yield ordered[np.diff(ordered, prepend=~ordered[:1]) != 0]
        elif high > low:
            short = np.uint64(high - low)
            for w in words[low:high]:
                short = mix(short * factor + w + np.uint64(1))
            yield np.array([short], dtype=np.uint64)
        else:
            yield np.empty(0, dtype=np.uint64)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its ``size``-word shingles.

    A text with fewer words has its whole word sequence as its one shingle; a null text or one without
    words has none.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer else np.empty(0, dtype=np.uint8)
    row = 0
    with np.errstate(over="ignore"):
        while row < len(texts):
            stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, side="right")) - 1)
            stop = min(stop, len(texts))
            part = data[offsets[row] : offsets[stop]]
            if len(part):
                yield from _sets(part, offsets[row : stop + 1] - offsets[row], size)
            else:
                yield from (np.empty(0, dtype=np.uint64) for _ in range(row, stop))
            row = stop
