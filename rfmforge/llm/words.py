"""Vectorized word hashing over Arrow text columns.

Words are maximal runs of bytes other than space and the control characters 0x09-0x0D; A-Z count
as a-z. All words of a slice of documents are hashed together with NumPy: a prefix polynomial
over the bytes gives the 64-bit hash of any byte range in constant time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
CHUNK = 1 << 18
_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_BASE = 0xD6E8FEB86659FD93

SEPARATOR = np.zeros(256, bool)
SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_CODES[65:91] = _CODES[97:123]


def _powers(base: int, n: int) -> np.ndarray:
    out = np.ones(n, np.uint64)
    out[1:] = np.uint64(base)
    return np.multiply.accumulate(out)


_POW = _powers(_BASE, CHUNK + 1)
_INV = _powers(pow(_BASE, -1, 2**64), CHUNK + 1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = (x ^ (x >> np.uint64(31))) * _MIX
    return x ^ (x >> np.uint64(29))


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges holding at most ``limit`` bytes of text each (one row at least)."""
    size = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(size)
    start = 0
    while start < len(size):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + limit, "right")))
        yield start, stop
        start = stop


def _hash_chunk(data: np.ndarray, prefixes: tuple[int, ...]) -> tuple[np.ndarray, list]:
    """Start positions and hashes of the words (and of their first bytes) in up to CHUNK bytes."""
    gap = SEPARATOR[data]
    edge = np.flatnonzero(np.diff(np.concatenate([[True], gap, [True]]).astype(np.int8)))
    start, end = edge[::2], edge[1::2]
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * _POW[:len(data)], out=total[1:])
    back = _INV[start]
    hashes = [mix((total[end] - total[start]) * back)]
    for n in prefixes:
        stop = np.minimum(start + n, end)
        hashes.append(mix((total[stop] - total[start]) * back + np.uint64(n)))
    return start, hashes


def _hash_long_word(data: np.ndarray, prefixes: tuple[int, ...]) -> list:
    """Hashes of one word longer than CHUNK bytes, folded piece by piece."""
    value = np.zeros(1, np.uint64)
    for i in range(0, len(data), CHUNK):
        piece = data[i:i + CHUNK]
        value = mix(value * _ODD + np.sum(_CODES[piece] * _POW[:len(piece)], dtype=np.uint64))
    first = [mix(np.sum(_CODES[data[:n]] * _POW[:n], dtype=np.uint64, keepdims=True)
                 + np.uint64(n)) for n in prefixes]
    return [value, *first]


def hash_words(texts: pa.Array, prefixes: tuple[int, ...] = ()) -> tuple[np.ndarray, list]:
    """Row number and hashes of every word of ``texts``, in text order.

    The second value holds one array of word hashes, then one for each length in ``prefixes``
    with the hashes of the words' first bytes. A null text has no words.
    """
    values = pc.fill_null(texts.cast(pa.large_binary()), b"")
    data = np.frombuffer(b"\n".join(values.to_pylist()) + b"\n", np.uint8)
    ends = np.cumsum(pc.binary_length(values).to_numpy(zero_copy_only=False) + 1)
    at, starts, parts = 0, [], []
    while at < len(data):
        stop = min(at + CHUNK, len(data))
        gaps = np.flatnonzero(SEPARATOR[data[at:stop]])
        if len(gaps):
            stop = at + int(gaps[-1]) + 1
            start, hashes = _hash_chunk(data[at:stop], prefixes)
        else:
            while not SEPARATOR[data[stop]]:
                stop += 1
            start, hashes = np.zeros(1, np.int64), _hash_long_word(data[at:stop], prefixes)
        starts.append(start + at)
        parts.append(hashes)
        at = stop
    if not starts:
        return np.zeros(0, np.int64), [np.zeros(0, np.uint64)] * (1 + len(prefixes))
    rows = np.searchsorted(ends, np.concatenate(starts), "right")
    return rows, [np.concatenate(x) for x in zip(*parts)]
