"""Hashes of words and of word sequences, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_WIDTH = 1 << 16
_BASE = 0x9E3779B97F4A7C15 | 1


def _powers(base: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(_WIDTH, base, np.uint64)]))


_UP = _powers(_BASE)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(h: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def word_hashes(text: np.ndarray, lower: bool) -> tuple[np.ndarray, np.ndarray]:
    """Start and 64-bit hash of each word (run without ASCII white space) of UTF-8 bytes.

    A word's hash is a polynomial in its bytes, taken as a sum over its span."""
    word = ~_SPACE[text]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], word, [False]]).view(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return starts, np.empty(0, np.uint64)
    from_start = np.append(0, starts)
    place = np.arange(len(text)) - np.repeat(from_start, np.diff(np.append(from_start, len(text))))
    value = (_LOWER[text] if lower else text).astype(np.uint64) + np.uint64(1)
    value *= _UP[place % _WIDTH]
    value[~word] = 0
    return starts, mix(np.add.reduceat(value, starts) + (ends - starts).astype(np.uint64))


def long_text_hashes(text: np.ndarray, lower: bool, chunk_bytes: int) -> np.ndarray:
    """Word hashes of one text, taken in parts of about ``chunk_bytes`` that end at white space."""
    parts, start = [], 0
    while start < len(text):
        end = start + chunk_bytes
        while end < len(text) and not (space := _SPACE[text[end:end + chunk_bytes]]).any():
            end += chunk_bytes
        end = end + int(space.argmax()) if end < len(text) else len(text)
        parts.append(word_hashes(text[start:end], lower)[1])
        start = end
    return np.concatenate(parts)


def texts_words(column: pa.Array, lower: bool = False, chunk_bytes: int = 4_000_000
                ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The texts of a string column in chunks: the first text's number, the word count of
    each text, and the hashes of all their words in order. Nulls have no words."""
    raw = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(raw.buffers()[1], np.int64)[raw.offset:raw.offset + len(raw) + 1]
    data = np.frombuffer(raw.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(raw):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + chunk_bytes, side="right")) - 1)
        spans = offsets[first:last + 1]
        if spans[-1] - spans[0] > chunk_bytes:  # a single long text
            hashes = long_text_hashes(data[spans[0]:spans[-1]], lower, chunk_bytes)
            yield first, np.array([len(hashes)]), hashes
            first = last
            continue
        # A space between texts keeps their words apart.
        sizes = np.diff(spans)
        ends = np.cumsum(sizes + 1)
        text = np.full(int(ends[-1]), 32, np.uint8)
        inside = np.ones(len(text), bool)
        inside[ends - 1] = False
        text[inside] = data[spans[0]:spans[-1]]
        starts, hashes = word_hashes(text, lower)
        yield first, np.diff(np.searchsorted(starts, np.append(0, ends))), hashes
        first = last


def sequence_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of each run of ``size`` consecutive words."""
    n = max(0, len(words) - size + 1)
    h = np.zeros(n, np.uint64)
    for j in range(size):
        h = h * np.uint64(0xA0761D6478BD642F) + words[j:j + n]
    return mix(h)
