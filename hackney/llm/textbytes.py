"""Vectorised word splitting and hashing over the UTF-8 bytes of a text column.

Separators below code point 128 never occur inside a multi-byte character, so
words can be cut and hashed on raw bytes for a whole Arrow column at once,
without a Python loop per document.  Long texts are hashed in bounded blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BLOCK_BYTES = 1 << 20
_rng = np.random.default_rng(20240229)
_BYTE_CODES = _rng.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)

LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[65:91] += 32

ASCII_SPACES = np.zeros(256, dtype=bool)
ASCII_SPACES[[9, 10, 11, 12, 13, 32]] = True


class Words(NamedTuple):
    """Words of consecutive texts: ``hashes[first[i]:first[i + 1]]`` belong to text i."""

    hashes: np.ndarray
    first: np.ndarray
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def mix(h: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser that spreads every input bit over the whole word."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _powers(n: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(max(n - 1, 0), _BASE)]))


def text_slices(texts: pa.Array, max_bytes: int = _BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``max_bytes`` of text; a longer text is a range of its own."""
    lengths = np.nan_to_num(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(float))
    begin, size = 0, 0.0
    for i, n in enumerate(lengths):
        if size and size + n > max_bytes:
            yield begin, i
            begin, size = i, 0.0
        size += n
    if begin < len(lengths):
        yield begin, len(lengths)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and each text's offset in them; null counts as empty."""
    column = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[bounds[0]:bounds[-1]], bounds - bounds[0]


def split_words(texts: pa.Array, separators: np.ndarray = ASCII_SPACES) -> Words:
    """Lower-case A-Z, cut texts at separator bytes and hash each word to 64 bits."""
    data, bounds = text_bytes(texts)
    return split_bytes(LOWER_ASCII[data], bounds, separators)


def split_bytes(data: np.ndarray, bounds: np.ndarray, separators: np.ndarray = ASCII_SPACES) -> Words:
    """As ``split_words``, over bytes whose texts begin at ``bounds``."""
    inside = np.concatenate([[False], ~separators[data], [False]])
    head = np.zeros(len(data) + 1, dtype=bool)
    head[bounds] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | head))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | head))
    if starts.size and starts[-1] == len(data):
        starts = starts[:-1]
    hashes = np.empty(len(starts), dtype=np.uint64)
    lengths = ends - starts
    powers = _powers(int(lengths.max(initial=1)))
    cuts = np.searchsorted(starts, np.arange(0, len(data) + _BLOCK_BYTES, _BLOCK_BYTES))
    for a, b in zip(cuts[:-1], cuts[1:]):
        if a < b:
            n = lengths[a:b]
            before = np.cumsum(n) - n
            place = np.arange(int(n.sum())) - np.repeat(before, n)
            codes = _BYTE_CODES[data[place + np.repeat(starts[a:b], n)]] * powers[place]
            hashes[a:b] = np.add.reduceat(codes, before)
    return Words(mix(hashes), np.searchsorted(starts, bounds), data, starts, ends)


def word_runs(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words, and the offset of each text's first run.

    A text with fewer words gives its whole sequence as one run; one without
    words gives none.
    """
    counts = np.diff(words.first)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    first = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(first[-1]) - np.repeat(first[:-1], runs) + np.repeat(words.first[:-1], runs)
    left = np.repeat(words.first[1:], runs)
    total = np.zeros(len(at), dtype=np.uint64)
    for k in range(size):
        there = at + k < left
        h = words.hashes[np.minimum(at + k, len(words.hashes) - 1)] if len(at) else total
        total = mix(total * _BASE + np.where(there, h, np.uint64(k + 1)))
    return total, first
