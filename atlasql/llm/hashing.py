"""Word and shingle hashes of whole texts, vectorised over Arrow columns.

Words are runs of characters other than the space and the controls 0x09 to
0x0D, with A-Z read as a-z.  Each word gets a 64-bit polynomial hash of its
bytes, taken from running sums over a block of texts, so no text is split
into Python strings.  Blocks hold about a megabyte, or one longer text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_MASK = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser that spreads every input bit over the output."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def _byte_codes() -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64))
    codes[65:91] = codes[97:123]
    return codes


BYTE_CODES = _byte_codes()
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base & _MASK, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


@lru_cache(maxsize=1)
def _block_powers() -> tuple[np.ndarray, np.ndarray]:
    n = 2 * BLOCK_BYTES
    return _powers(_BASE, n), _powers(_BASE_INVERSE, n)


def text_blocks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, bytes, offsets)`` for blocks of whole texts; a null text
    counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type)
    _, raw, data = column.buffers()
    offsets = np.frombuffer(raw, dtype=np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    body = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, side="right")) - 1)
        yield row, body[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def word_places(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte of each word of a block, and the one after its last."""
    n = len(data)
    inside = ~IS_SPACE[data]
    opens = np.zeros(n + 1, dtype=bool)
    opens[offsets] = True
    before = np.zeros(n, dtype=bool)
    before[1:] = inside[:-1]
    after = np.zeros(n, dtype=bool)
    after[:-1] = inside[1:]
    return np.flatnonzero(inside & (~before | opens[:n])), np.flatnonzero(inside & (~after | opens[1:])) + 1


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(hashes, word bounds per text, byte starts, byte ends)`` of a block."""
    n = len(data)
    starts, ends = word_places(data, offsets)
    power, inverse = _block_powers() if n < 2 * BLOCK_BYTES else (_powers(_BASE, n + 1), _powers(_BASE_INVERSE, n + 1))
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(BYTE_CODES[data] * power[:n], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))
    return hashes, np.searchsorted(starts, offsets), starts, ends


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``n`` words, text by text, and their bounds.  A
    text with fewer words has one shingle, its whole word sequence; a text
    without words has none."""
    counts = np.diff(bounds)
    sizes = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    out = np.zeros(len(bounds), dtype=np.int64)
    np.cumsum(sizes, out=out[1:])
    at = np.arange(out[-1]) + np.repeat(bounds[:-1] - out[:-1], sizes)
    last = np.repeat(bounds[1:], sizes)
    padded = np.concatenate([words, np.zeros(n, dtype=np.uint64)])
    total = np.zeros(len(at), dtype=np.uint64)
    for j in range(n):
        total = total * np.uint64(_BASE) + np.where(at + j < last, padded[at + j], np.uint64(j + 1))
    return mix(total), out


def distinct_shingles(column: pa.Array, n: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, sorted distinct shingle hashes, bounds per text)`` for
    blocks of texts."""
    for row, data, offsets in text_blocks(column):
        words, bounds, _, _ = word_hashes(data, offsets)
        shingles, limits = shingle_hashes(words, bounds, n)
        for a, b in zip(limits[:-1].tolist(), limits[1:].tolist()):
            if b - a > 1:
                shingles[a:b].sort()
        fresh = np.ones(len(shingles), dtype=bool)
        fresh[1:] = shingles[1:] != shingles[:-1]
        fresh[limits[:-1][np.diff(limits) > 0]] = True
        kept = np.zeros(len(shingles) + 1, dtype=np.int64)
        np.cumsum(fresh, out=kept[1:])
        yield row, shingles[fresh], kept[limits]


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between neighbouring bounds, wrapping at 64 bits."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values, out=sums[1:])
    return sums[bounds[1:]] - sums[bounds[:-1]]
