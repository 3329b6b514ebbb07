"""Words and word shingles of whole Arrow string columns, hashed with numpy.

A word is a run of bytes other than space and ``\\t \\n \\v \\f \\r``; ASCII letters count as
lower case. Texts are hashed straight from Arrow's character buffer, in slices of about
``SLICE_BYTES`` and at most ``SLICE_ROWS`` rows that end between rows, so memory stays small whatever the batch size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19
SLICE_ROWS = 1 << 11
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_STEP = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_STEP))
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    return values


_BYTE = _byte_values()


_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2**64; the last table is kept."""
    if n in _POWERS:
        return _POWERS[n]
    base, out = 0xD6E8FEB86659FD93, []
    for factor in (base, pow(base, -1, 1 << 64)):
        powers = np.full(n, factor, dtype=np.uint64)
        powers[0] = 1
        out.append(np.multiply.accumulate(powers))
    _POWERS.clear()
    _POWERS[n] = (out[0], out[1])
    return _POWERS[n]


@dataclass
class Words:
    """Words of consecutive rows: row ``r`` owns words ``first[r]`` to ``first[r + 1]``."""

    row: int  # position of the first row in the batch
    first: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray  # byte positions in ``data``
    ends: np.ndarray
    data: np.ndarray
    offsets: np.ndarray  # row ``r`` is data[offsets[r]:offsets[r + 1]]

    def __len__(self) -> int:
        return len(self.first) - 1


def text_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row offsets) for runs of rows; NULL counts as empty."""
    column = column.fill_null("").cast(pa.large_string())
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offsets_buffer, dtype=np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer is not None and data_buffer.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        last = int(np.searchsorted(offsets, offsets[row] + slice_bytes, "right")) - 1
        last = min(max(row + 1, last), row + SLICE_ROWS, len(column))
        yield row, data[offsets[row]:offsets[last]], offsets[row:last + 1] - offsets[row]
        row = last


def word_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[Words]:
    """Hashed words of every row of a string column."""
    for row, data, offsets in text_slices(column, slice_bytes):
        n = len(data)
        if not n:
            none = np.zeros(0, np.int64)
            yield Words(row, np.zeros(len(offsets), np.int64), none.astype(np.uint64), none, none, data, offsets)
            continue
        space = _SPACE[data]
        opens, closes = np.empty(n, dtype=bool), np.empty(n, dtype=bool)
        opens[0], opens[1:] = True, space[:-1]
        closes[-1], closes[:-1] = True, space[1:]
        inner = offsets[offsets < n]
        opens[inner] = True
        closes[inner[inner > 0] - 1] = True
        starts, ends = np.flatnonzero(opens & ~space), np.flatnonzero(closes & ~space) + 1
        up, down = _powers(max(2 * SLICE_BYTES, 1 << int(n).bit_length()))
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(_BYTE[data] * up[:n], out=sums[1:])
        yield Words(row, np.searchsorted(starts, offsets), mix((sums[ends] - sums[starts]) * down[starts]), starts, ends, data, offsets)


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``width`` consecutive words and each row's first shingle.

    A row with fewer words, but some, has its whole sequence as one shingle.
    """
    counts = np.diff(words.first)
    rows = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    first = np.concatenate([[0], np.cumsum(rows)])
    at = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], rows)
    padded = np.concatenate([words.hashes, np.zeros(width, np.uint64)])
    total = np.zeros(first[-1], dtype=np.uint64)
    ends = np.repeat(words.first[1:], rows)
    for j in range(width):
        factor = np.uint64((2 * j + 3) * _STEP & _MASK | 1)
        total += np.where(at + j < ends, padded[at + j], np.uint64(0)) * factor
    return mix(total), first


def shingle_sets(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct shingles, ascending, as 53-bit hashes, and each row's first."""
    hashes, first = shingles(words, width)
    rows = np.repeat(np.arange(len(words), dtype=np.uint64), np.diff(first))
    keyed = np.sort(rows << np.uint64(53) | hashes >> np.uint64(11))
    keyed = keyed[np.concatenate([[True], keyed[1:] != keyed[:-1]])] if len(keyed) else keyed
    return keyed & np.uint64((1 << 53) - 1), np.searchsorted(keyed >> np.uint64(53), np.arange(len(words) + 1, dtype=np.uint64))


def as_long(values: np.ndarray) -> np.ndarray:
    """Unsigned hashes as Spark's signed 64-bit integers."""
    return values.view(np.int64)
