"""Words, hashes and shingles of whole texts, computed on Arrow batches in the tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(32)


def text_bytes(column: pa.Array) -> Iterator[bytes]:
    """The column's texts as UTF-8; a null text is empty."""
    for value in column.cast(pa.binary()):
        yield value.as_py() or b""


def words_of(text: bytes) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case."""
    return text.lower().split()


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = (values ^ (values >> _SHIFT)) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> _SHIFT)) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> _SHIFT)


def shingle_set(text: bytes, size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of `size` words. A text with fewer
    words is one shingle; a text without words has none."""
    words = word_hashes(words_of(text))
    if not len(words):
        return words
    width = min(size, len(words))
    runs = np.full(len(words) - width + 1, width, np.uint64)
    for offset in range(width):
        runs = runs * _MULTIPLIER + words[offset:len(words) - width + 1 + offset]
    return np.unique(mixed(runs))
