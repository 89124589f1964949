"""Vectorised reading of text columns inside Arrow tasks.

A batch of texts is handled as one byte array with row offsets, so words,
shingles and fixed-length windows of every text are hashed with a few array
operations instead of a Python loop. A hash of bytes ``b[s:e]`` is the
polynomial ``sum(code[b[i]] * BASE ** (i - s))`` modulo 2**64, taken from one
running sum; equal bytes therefore hash alike wherever they stand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C13
_INVERSE = pow(BASE, -1, 1 << 64)
_CODES = np.random.Generator(np.random.PCG64(20)).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
# Bytes worked on at once; a longer text is one piece alone.
PIECE_BYTES = 1 << 20
PIECE_ROWS = 2000
# Words are runs of digits, lower-case letters and characters beyond ASCII.
SEPARATORS = bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])

_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """The first n (or more) powers of a base modulo 2**64, kept between calls."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, PIECE_BYTES + 1), base, np.uint64)
        known[0] = 1
        known = np.cumprod(known)
        if n <= 8 * PIECE_BYTES:
            _powers[base] = known
    return known[:n]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes (UTF-8) of all texts and the offsets of each; a null text is empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    buffers = column.buffers()
    offsets = np.frombuffer(buffers[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(buffers[2], np.uint8) if buffers[2] is not None else np.zeros(0, np.uint8)
    return data, offsets


def pieces(column: pa.Array, limit: int = PIECE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of rows of about ``limit`` bytes, PIECE_ROWS at most: first row, end
    row, bytes, offsets from 0."""
    if not len(column):
        return
    data, offsets = text_bytes(column)
    first = 0
    while first < len(column):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        end = min(end, first + PIECE_ROWS, len(column))
        yield first, end, data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end


def running_hash(data: np.ndarray) -> np.ndarray:
    """Sums from which ``span_hash`` takes the hash of any span."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * powers(BASE, len(data)), out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Mixed 64-bit hashes of the spans ``[start, end)``."""
    return mix((sums[ends] - sums[starts]) * powers(_INVERSE, len(sums))[starts])


def window_hash(sums: np.ndarray, length: int) -> np.ndarray:
    """Mixed hashes of every window of ``length`` bytes, by start."""
    count = len(sums) - length
    if count <= 0:
        return np.zeros(0, np.uint64)
    return mix((sums[length:] - sums[:-length]) * powers(_INVERSE, len(sums))[:count])


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole word."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


def word_table(separators: bytes) -> np.ndarray:
    """Byte map to lower case (A-Z only); what is a separator then becomes 0."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return np.where(np.isin(table, [0, *separators]), 0, table).astype(np.uint8)


def words(lowered: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words of all texts (runs of non-zero bytes that
    never cross a text), and the first word of each text plus the total."""
    inside = np.zeros(len(lowered) + 2, bool)
    inside[1:-1] = lowered != 0
    begins = inside[1:-1] & ~inside[:-2]
    stops = inside[1:-1] & ~inside[2:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(lowered))]
    begins[edges] = inside[1:-1][edges]
    stops[edges - 1] = inside[1:-1][edges - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets)


def shingle_hash(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of ``size`` consecutive words."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for i in range(size):
        total = total * np.uint64(0xC2B2AE3D27D4EB4F) + hashes[i:i + count]
    return mix(total + np.uint64(size))
