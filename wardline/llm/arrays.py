"""Texts of Arrow batches as numpy byte arrays, and hashes of their words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text taken at once; a longer text is taken whole.
CHUNK = 1 << 21
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15 | 5
_BACK = pow(_BASE, -1, 1 << 64)


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Powers:
    """Powers of the hash base and of its inverse, grown as needed."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def to(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            grown = lambda base: np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n, base, np.uint64)]))
            self.up, self.down = grown(_BASE), grown(_BACK)
        return self.up, self.down


def text_chunks(texts: pa.Array, most: int = CHUNK) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of texts as (first row, bytes, offsets of each text in them); a null text is empty."""
    wide = np.int64 if pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type) else np.int32
    n = len(texts)
    if not n:
        return
    if texts.null_count:
        texts = texts.fill_null("" if pa.types.is_string(texts.type) or pa.types.is_large_string(texts.type) else b"")
    _, ends, data = texts.buffers()
    at = np.frombuffer(ends, wide, n + 1, texts.offset * np.dtype(wide).itemsize).astype(np.int64)
    whole = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(at, at[first] + most, "right")) - 1)
        yield first, whole[at[first] : at[last]], at[first : last + 1] - at[first]
        first = last


#: ASCII characters other than letters and digits.
MARKS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def word_hashes(data: np.ndarray, offsets: np.ndarray, powers: Powers, gaps: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each lower-cased word, and the offsets of each text's words among them."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    up, down = powers.to(len(data) + 1)
    inside = np.concatenate([[False], ~gaps[data], [False]])
    starts, ends = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    edges = offsets[1:-1]
    split = edges[inside[edges] & inside[edges + 1]]  # a text ends and the next begins without white space between
    starts[split] = ends[split] = True
    starts, ends = np.flatnonzero(starts[:-1]), np.flatnonzero(ends)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((_LOWER[data].astype(np.uint64) + np.uint64(1)) * up[: len(data)])])
    words = mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))
    return words, np.searchsorted(starts, offsets)


def shingle_sets(texts: pa.Array, width: int, powers: Powers) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``width`` words.

    A text of fewer words is one run; a text without words has none.
    """
    for _, data, offsets in text_chunks(texts):
        words, at = word_hashes(data, offsets, powers)
        runs = np.full(max(0, len(words) - width + 1), width, np.uint64)
        for k in range(width):
            runs = mixed(runs) + words[k : k + len(runs)]
        runs = mixed(runs)
        for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
            if b - a >= width:
                yield np.unique(runs[a : b - width + 1])
            elif b > a:
                short = np.full(1, b - a, np.uint64)
                for w in words[a:b]:
                    short = mixed(short) + w
                yield mixed(short)
            else:
                yield runs[:0]
