"""Words of many texts at once, as positions and 64-bit hashes.

The operators that compare texts word by word look at every word of a corpus.
Here a whole Arrow column of texts is one byte buffer: words are found with a
table of word bytes and hashed with a polynomial over the buffer, so the cost
is a few numpy passes instead of one Python object per word.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1
_BLOCK = 1 << 19

# 1 for letters and digits of ASCII and every byte of a longer UTF-8 sequence.
ALPHANUMERIC = bytes(c >= 128 or chr(c).isalnum() for c in range(256))
# 1 for everything but the six ASCII white-space characters.
NON_SPACE = bytes(c not in b" \t\n\r\x0b\x0c" for c in range(256))


class Words(NamedTuple):
    """Words in reading order: row of the text, byte range in the buffer, hash."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def text_buffer(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the offset of each text; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if len(texts) == 0 or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def classify(data: np.ndarray, classes: bytes) -> np.ndarray:
    """The class of every byte, from a table of 256 classes."""
    return np.frombuffer(data.tobytes().translate(classes), np.uint8)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


@lru_cache(maxsize=2)
def _byte_values(lower: bool) -> np.ndarray:
    values = np.frombuffer(hashlib.shake_128(b"byte values").digest(2048), np.uint64).copy()
    if lower:
        values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    return values


@lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    def series(base: int) -> np.ndarray:
        factors = np.full(length, base, np.uint64)
        factors[0] = 1
        return np.multiply.accumulate(factors)

    return series(_BASE), series(pow(_BASE, -1, 1 << 64))


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray, lower: bool = False) -> np.ndarray:
    """Hash of each byte range; ranges are in order and do not overlap."""
    out, values, i = np.empty(len(start), np.uint64), _byte_values(lower), 0
    while i < len(start):
        base = start[i]
        j = max(i + 1, int(np.searchsorted(end, base + _BLOCK, "right")))
        size = int(end[j - 1] - base)
        power, inverse = _powers(max(_BLOCK, 1 << size.bit_length()))
        total = np.zeros(size + 1, np.uint64)
        np.cumsum(values[data[base:base + size]] * power[:size], out=total[1:])
        a, b = start[i:j] - base, end[i:j] - base
        out[i:j] = (total[b] - total[a]) * inverse[a]
        i = j
    return mix(out)


def find_words(texts: pa.Array, word_bytes: bytes, lower: bool = True) -> Words:
    """Maximal runs of word bytes in each text, hashed with A-Z lower-cased if asked."""
    data, offsets = text_buffer(texts)
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none, none, none, np.zeros(0, np.uint64))
    inside = classify(data, word_bytes).astype(bool)
    borders = offsets[1:-1]
    borders = borders[(borders > 0) & (borders < len(data))]
    before = np.concatenate(([False], inside[:-1]))
    before[borders] = False
    after = np.concatenate((inside[1:], [False]))
    after[borders - 1] = False
    start = np.flatnonzero(inside & ~before)
    end = np.flatnonzero(inside & ~after) + 1
    row = np.searchsorted(offsets, start, "right") - 1
    return Words(row, start, end, hash_spans(data, start, end, lower))


def word_counts(words: Words, n_texts: int) -> np.ndarray:
    """Number of words of each text."""
    return np.bincount(words.row, minlength=n_texts).astype(np.int64)


def combine(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words, by its first word."""
    count = max(0, len(hashes) - size + 1)
    total = np.zeros(count, np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + hashes[k:k + count]
    return mix(total)
