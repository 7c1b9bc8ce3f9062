"""Hashes of words and word windows, computed for a whole Arrow column at once.

A word is a run of bytes other than blank, tab, newline, vertical tab, form
feed and carriage return, i.e. what ``bytes.split()`` returns. Every hash is a
difference of prefix sums modulo 2**64, so the hash of any window costs the
same whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20  # texts worked on together; a longer text forms its own slice

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """A permutation of the 64-bit numbers that spreads every input bit over the output."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


_BYTE_CODE = mix(np.arange(1, 257, dtype=np.uint64))
_LOWER = np.arange(256)
_LOWER[65:91] += 32  # A-Z
_LOWER_CODE = _BYTE_CODE[_LOWER]


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_BASE, -1, 1 << 64)
    steps = [np.full(size, b, np.uint64) for b in (_BASE, inverse)]
    for s in steps:
        s[0] = 1
        np.cumprod(s, out=s)
    return steps[0], steps[1]


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The base's powers from 0 on and their inverses, at least ``size`` of them."""
    return _powers(max(SLICE_BYTES + 1, 1 << int(size).bit_length()))


def range_hashes(codes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of ``codes[start:end]`` for each pair of bounds; equal ranges have equal hashes."""
    up, down = powers(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * up[: len(codes)], out=sums[1:])
    return mix((sums[end] - sums[start]) * down[start])


def column_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and the bounds of each row in them; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8) if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def slices(data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of whole rows of about ``SLICE_BYTES``: first row, end row, their bytes and bounds."""
    row = 0
    while row < len(bounds) - 1:
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + SLICE_BYTES, "right")) - 1)
        yield row, end, data[bounds[row] : bounds[end]], bounds[row : end + 1] - bounds[row]
        row = end


def word_bounds(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and where each row's words begin among them."""
    solid = np.zeros(len(data) + 1, bool)
    solid[:-1] = ~_IS_SPACE[data]
    starts = solid.copy()
    starts[1:] &= ~solid[:-1]
    inner = bounds[:-1][bounds[:-1] < len(data)]
    starts[inner] = solid[inner]  # a row's first byte never continues the row before
    ends = np.zeros(len(data) + 1, bool)
    ends[1:] = solid[:-1] & (~solid[1:] | starts[1:])
    start = np.flatnonzero(starts)
    return start, np.flatnonzero(ends), np.searchsorted(start, bounds)


def word_hashes(data: np.ndarray, bounds: np.ndarray, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and where each row's words begin; ``lower`` folds A-Z first."""
    start, end, rows = word_bounds(data, bounds)
    return range_hashes((_LOWER_CODE if lower else _BYTE_CODE)[data], start, end), rows
