"""Documents as flat byte arrays inside Arrow tasks.

Tasks work on blocks of whole documents: one array of UTF-8 bytes and the
offset of each document in it.  Words and shingles become 64-bit hashes by
array arithmetic, without a Python step for each word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 21
_ODD = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)
_SHIFT = np.uint64(32)

#: ASCII white space parts words; only A to Z have a lower case.
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
#: Everything in ASCII but letters and digits parts words.
NOT_ALPHANUMERIC = bytes(b for b in range(128) if not chr(b).isalnum())


def _lower_case_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[ord("A"):ord("Z") + 1] += 32
    return table


LOWER = _lower_case_table()


def byte_column(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and its offsets; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def blocks(batches: Iterator[pa.RecordBatch], text: str = "text",
           limit: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """(rows, bytes, offsets) of runs of whole documents of about ``limit`` bytes."""
    for batch in batches:
        data, offsets = byte_column(batch.column(batch.schema.get_field_index(text)))
        first = 0
        while first < batch.num_rows:
            last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
            last = min(max(last, first + 1), batch.num_rows)
            own = offsets[first:last + 1]
            yield batch.slice(first, last - first), data[own[0]:own[-1]], own - own[0]
            first = last


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2**64, and of its inverse."""
    up, down = (np.full(size, x % 2**64, np.uint64) for x in (_ODD, pow(_ODD, -1, 2**64)))
    up[:1] = down[:1] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    return np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all others."""
    for _ in range(2):
        values = (values ^ (values >> _SHIFT)) * _MIX
    return values ^ (values >> _SHIFT)


def word_spans(data: np.ndarray, offsets: np.ndarray,
               separators: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin and end of each word, and the number of words before each document."""
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    inside = inside[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | first[1:-1]
    ends[:-1] &= ~inside[1:] | first[1:-1]
    begins = np.flatnonzero(begins)
    return begins, np.flatnonzero(ends) + 1, np.searchsorted(begins, offsets)


def hash_spans(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes, the same wherever the span lies."""
    size = max(BLOCK_BYTES, 1 << int(len(data)).bit_length())
    up, down = _powers(size)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_byte_values()[data] * up[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[begins]) * down[begins])


def hash_windows(data: np.ndarray, size: int) -> np.ndarray:
    """``hash_spans`` of the ``size`` bytes from each place on."""
    up, down = _powers(max(BLOCK_BYTES, 1 << int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_byte_values()[data] * up[:len(data)], out=sums[1:])
    return mix((sums[size:] - sums[:-size]) * down[:len(data) - size + 1])


def hash_words(data: np.ndarray, offsets: np.ndarray,
               separators: bytes = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each lower-cased word; the number of words before each document."""
    data = LOWER[data]
    begins, ends, before = word_spans(data, offsets, separators)
    return hash_spans(data, begins, ends), before


def hash_shingles(words: np.ndarray, before: np.ndarray, length: int = 5) -> list[np.ndarray]:
    """The sorted distinct shingles of ``length`` words of each document.

    A document with fewer words has one shingle, all its words; one without
    words has none.
    """
    places = np.arange(1, length + 1, dtype=np.uint64) * np.uint64(_ODD)
    padded = np.concatenate([words, np.zeros(length, np.uint64)])
    whole = np.zeros(len(words), np.uint64)
    for k in range(length):
        whole += mix(padded[k:k + len(words)] + places[k])
    found = []
    for a, b in zip(before[:-1].tolist(), before[1:].tolist()):
        if b - a >= length:
            found.append(np.unique(whole[a:b - length + 1]))
        elif b > a:
            found.append((mix(words[a:b] + places[:b - a]).sum(keepdims=True)
                          ^ np.uint64(b - a)))
        else:
            found.append(np.empty(0, np.uint64))
    return found
