"""Texts of an Arrow column as numpy byte arrays, and polynomial hashes of their substrings.

The hash of bytes b0 b1 ... is the sum of v(bi) * BASE^i modulo 2^64, with a fixed
random value v per byte. One running sum over a text gives the hash of any
substring in constant time.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

# Bytes of text that are processed at once; a longer text is processed alone.
BLOCK_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15
BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, np.int64).astype(np.uint64)


def text_blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a binary column into runs of rows of about ``limit`` bytes; null counts as empty.

    Yields (first row, row after the last, bytes, bounds); row i of the run is
    ``bytes[bounds[i]:bounds[i + 1]]``.
    """
    if not len(texts):
        return
    texts = texts.fill_null(b"").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        stop = max(at + 1, int(np.searchsorted(bounds, bounds[at] + limit, "right")) - 1)
        yield at, stop, data[bounds[at] : bounds[stop]], bounds[at : stop + 1] - bounds[at]
        at = stop


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(base: int, size: int) -> np.ndarray:
    """``base ** i`` modulo 2^64 for i below ``size``."""
    return _powers(base, max(1 << 20, 1 << max(0, size - 1).bit_length()))[:size]


def running_hash(values: np.ndarray) -> np.ndarray:
    """Running sums from which ``span_hash`` reads the hash of any span of ``values`` (uint64)."""
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(BASE, len(values)), out=out[1:])
    return out


def span_hash(running: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each span [start, end), the same wherever its content stands."""
    inverse = powers(pow(BASE, -1, 1 << 64), len(running))
    return scrambled((running[end] - running[start]) * inverse[start])


def neighbour_hashes(running: np.ndarray, width: int) -> np.ndarray:
    """:func:`span_hash` of every ``width`` neighbouring values."""
    spans = running[width:] - running[:-width]
    return scrambled(spans * powers(pow(BASE, -1, 1 << 64), len(spans)))


def scrambled(x: np.ndarray) -> np.ndarray:
    """Mix all bits of each hash into all others (one to one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))
