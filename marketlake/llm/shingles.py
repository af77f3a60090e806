"""Word shingles of many texts at once, as 64-bit hashes in numpy arrays.

Words are runs of bytes other than blanks (space and bytes 9 to 13), with
A-Z lower-cased. All texts of a chunk are hashed together, so the cost per
byte is a few vector operations whatever the length of a text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 21
_FOLD = np.arange(256, dtype=np.uint64) + np.uint64(1)
_FOLD[65:91] = _FOLD[97:123]
_FOLD[[32, 9, 10, 11, 12, 13]] = 0
_ODD = np.random.default_rng(20).integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def text_bytes(column) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column joined together, and each value's start and end; NULL is empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset: column.offset + len(column) + 1]
    data = column.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0]: offsets[-1]], offsets - offsets[0]


def chunks(offsets: np.ndarray, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of values of about ``size`` bytes; a longer value stands alone."""
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, last
        first = last


def _powers(n: int) -> np.ndarray:
    out = np.full(n, 0x9E3779B97F4A7C15, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = _powers(4096)


def words(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and byte position of every word, and the number of words before each text (one more at the end)."""
    value = _FOLD[raw]
    inside = value != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    cuts = offsets[:-1][offsets[:-1] < len(raw)]
    begins[cuts] |= inside[cuts]
    starts = np.flatnonzero(begins)
    first = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), starts, first
    place = np.where(inside, np.arange(len(raw)) - starts[np.cumsum(begins) - 1], 0)
    longest = int(place.max()) + 1
    powers = _POWERS if longest <= len(_POWERS) else _powers(longest)
    return mix(np.add.reduceat(value * powers[place], starts)), starts, first


def shingles(raw: np.ndarray, offsets: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and the number of shingles before each text.

    A text with fewer words has one shingle, its whole sequence; one without words has none.
    """
    word, _, first = words(raw, offsets)
    counts = np.diff(first)
    many = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out_first = np.concatenate([[0], np.cumsum(many)])
    at = np.repeat(first[:-1] - out_first[:-1], many) + np.arange(out_first[-1])
    have = np.repeat(np.minimum(counts, size), many)
    total = have.astype(np.uint64)
    padded = np.concatenate([word, np.zeros(size, np.uint64)])
    for j in range(size):
        total += np.where(j < have, padded[at + j] * _ODD[j], np.uint64(0))
    return mix(total), out_first
