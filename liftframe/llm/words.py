"""Words and word shingles as 64-bit hashes, for use inside tasks.

A word is a maximal run of characters other than the space and the ASCII
controls U+0009 to U+000D; A-Z are lower-cased.  ``bytes.split`` and
``bytes.lower`` on UTF-8 text do exactly that.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash

SHINGLE_WORDS = 5
_STEP = np.uint64(0x9E3779B97F4A7C15)


def split_words(text: bytes | None) -> list[bytes]:
    """Lower-cased words of a UTF-8 text; none for null."""
    return text.lower().split() if text else []


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word.  To hash is cheaper than to look up hashes, and leaves nothing in memory."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mix(x: np.ndarray) -> np.ndarray:
    """Finalising bit mixer, so that sums of hashes spread evenly."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def distinct(sorted_values: np.ndarray) -> np.ndarray:
    if len(sorted_values) < 2:
        return sorted_values
    keep = np.empty(len(sorted_values), bool)
    keep[0] = True
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=keep[1:])
    return sorted_values[keep]


def sequence_shingles(hashes: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Hashes of the consecutive ``size``-word windows; a shorter sequence is one shingle."""
    n = len(hashes)
    if n == 0:
        return hashes
    width = min(size, n)
    total = np.full(n - width + 1, width, np.uint64)
    for k in range(width):
        total *= _STEP
        total += hashes[k : n - width + 1 + k]
    return mix(total)


def shingle_set(text: bytes | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """The sorted distinct shingle hashes of a text; empty for null and for text without words."""
    values = sequence_shingles(word_hashes(split_words(text)), size)
    values.sort()
    return distinct(values)


@lru_cache(maxsize=1)
def _trim() -> Callable[[int], int]:
    """The C library's call that hands freed memory back to the system, where there is one."""
    return getattr(ctypes.CDLL(None), "malloc_trim", lambda _: 0)


def release_memory() -> None:
    """Give back what a task has freed, since its worker process goes on to serve others."""
    pa.default_memory_pool().release_unused()
    _trim()(0)


def slices(batches: Iterator[pa.RecordBatch], rows: int = 2_000, most_bytes: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that what is made of them stays small.

    Slices have about ``most_bytes``, unless a single row is larger.  Memory that the last
    batch, or an earlier task of the process, needed goes back to the system before the next one.
    """
    release_memory()
    for batch in batches:
        step = max(1, min(rows, batch.num_rows * most_bytes // max(1, batch.nbytes)))
        for begin in range(0, batch.num_rows, step):
            yield batch.slice(begin, step)
        release_memory()
