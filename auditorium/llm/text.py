"""Words of a text as byte strings and as 64-bit hashes.

``bytes.split()`` cuts at the space and the control characters tab to carriage
return, and ``bytes.lower()`` changes A-Z only, so both treat every other
character as part of a word, whatever its script.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

_ODD = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(words: list[bytes]) -> np.ndarray:
    """One hash per word, the same in every process."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words; empty when there are fewer words."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out = (out ^ hashes[i:i + n]) * _ODD
        out ^= out >> np.uint64(29)
    return out


def ngram_set(text: bytes | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of a text's n-grams of lower-cased words.

    A text with fewer words than ``size`` has its whole word sequence as its
    only n-gram; one without words has none.
    """
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    return np.unique(window_hashes(word_hashes(words), min(size, len(words))))


def byte_rows(batch: pa.RecordBatch, column: str) -> Iterator[bytes | None]:
    """Values of a binary column one at a time, so that only one is copied at once."""
    values = batch.column(column)
    for i in range(len(values)):
        yield values[i].as_py()
