"""Hashes of words and byte ranges of many texts at once, with numpy.

The hash of a range is a polynomial in its bytes modulo 2**64, got from running sums, so any range costs
the same. Equal ranges have equal hashes wherever they stand.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)
#: A random number for every byte, so that no arithmetic pattern of bytes cancels out.
BYTE_VALUES = np.random.default_rng(64).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
#: Space and the control characters from tab to carriage return.
SEPARATORS = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of each 64-bit number over all of them."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


@functools.lru_cache(maxsize=2)
def _powers(base: int, size: int) -> np.ndarray:
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, base, np.uint64)]))


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers; tables grow by doubling, so that few are ever made."""
    return _powers(base, max(1 << 16, 1 << (n - 1).bit_length()))[:n]


def slices(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that what is made from a batch stays small too."""
    for batch in batches:
        for first in range(0, len(batch), rows):
            yield batch.slice(first, rows)


def groups(texts: list, most_bytes: int = 1 << 18) -> Iterator[tuple[int, int]]:
    """Ranges of texts with about ``most_bytes`` together; a longer text has a range of its own."""
    first = size = 0
    for i, text in enumerate(texts):
        n = len(text)
        if size and size + n > most_bytes:
            yield first, i
            first, size = i, 0
        size += n
    if first < len(texts):
        yield first, len(texts)


class Ranges:
    """A sequence of 64-bit values whose ranges have hashes."""

    def __init__(self, values: np.ndarray):
        self.values = values

    @functools.cached_property
    def sums(self) -> np.ndarray:
        out = np.zeros(len(self.values) + 1, np.uint64)
        np.cumsum(self.values * powers(BASE, len(self.values)), out=out[1:])
        return out

    def range_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * powers(INVERSE, len(self.sums))[starts])


class Joined(Ranges):
    """Texts in one byte array, each followed by a line feed."""

    def __init__(self, texts: list[bytes]):
        self.data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
        self.ends = np.cumsum([len(t) + 1 for t in texts], dtype=np.int64) - 1
        self.starts = np.concatenate([np.zeros(1, np.int64), self.ends[:-1] + 1])

    @functools.cached_property
    def values(self) -> np.ndarray:
        return BYTE_VALUES[self.data]

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Where words start and end."""
        apart = SEPARATORS[self.data]
        before = np.concatenate([np.ones(1, bool), apart[:-1]])
        return np.flatnonzero(before & ~apart), np.flatnonzero(~before & apart)
