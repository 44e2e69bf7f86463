"""Hashed word shingles of texts, computed on whole Arrow columns with numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE = 5
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_ODD = np.uint64(0x9E3779B97F4A7C15)
# One random value for each byte and one odd factor for each place in a word.
_VALUES = np.random.default_rng(1).integers(1, 1 << 63, 256, np.uint64)
_PLACES = np.random.default_rng(2).integers(1, 1 << 63, 1 << 12, np.uint64) | np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit hashes evenly (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and for each text the place of its first word (and the end).

    ``data`` holds the texts' bytes one after the other, ``bounds`` their n + 1 borders.
    """
    inside = ~_SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    borders = bounds[:-1][bounds[:-1] < len(data)]
    first[borders] = inside[borders]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    place = np.arange(len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))[-len(data):] \
        if starts[0] == 0 else np.concatenate([np.zeros(starts[0], np.int64), np.arange(starts[0], len(data))
                                               - np.repeat(starts, np.diff(np.append(starts, len(data))))])
    low, high = place & 0xFFF, place >> 12
    values = _VALUES[_LOWER[data]] * _PLACES[low]
    far = np.flatnonzero(high)  # only in words of over 4096 bytes
    values[far] = mixed(values[far] + high[far].astype(np.uint64) * _ODD)
    values[~inside] = 0
    return mixed(np.add.reduceat(values, starts)) | np.uint64(1), np.searchsorted(starts, bounds)


def _pieces(texts: pa.Array, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bytes and borders of runs of texts of about ``most`` bytes together; null counts as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most)))
        to = min(to, len(texts))
        yield data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at]
        at = to


def shingle_sets(texts: pa.Array, most: int = 1 << 20) -> Iterator[np.ndarray]:
    """For each text its distinct 5-word shingles as sorted 64-bit hashes.

    Letters A-Z are lower-cased and words are separated by ASCII white space. A
    text of fewer words has one shingle, its whole sequence; one without words none.
    """
    for data, bounds in _pieces(texts, most):
        words, firsts = _word_hashes(data, bounds)
        counts = np.diff(firsts)
        left = np.repeat(firsts[1:], counts) - np.arange(len(words))  # words from here to the text's end
        total = np.zeros(len(words), np.uint64)
        for k in range(SHINGLE):
            following = np.zeros(len(words), np.uint64)
            following[:len(words) - k] = words[k:]
            following[left <= k] = 0
            total = total * _ODD + following
        hashes = mixed(total)
        for start, count in zip(firsts[:-1].tolist(), counts.tolist(), strict=True):
            yield np.unique(hashes[start:start + max(count - SHINGLE + 1, min(count, 1))])
