"""Words of a text as arrays of byte offsets and 64-bit hashes.

The operators that compare passages between documents run these helpers inside
Spark tasks, one text at a time. A word is a stretch of UTF-8 bytes without
white space (space, tab, line feed, vertical tab, form feed, carriage return).
Hashes depend on the bytes alone, so equal words hash alike in every task.
"""

from __future__ import annotations

import numpy as np

#: Texts are hashed in slices of about this many bytes, cut between words, which bounds the memory of a very long text.
SLICE_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def lower_ascii(data: bytes) -> bytes:
    """``data`` with A-Z as a-z and every other byte unchanged."""
    return data.translate(_LOWER)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_spans(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte offsets of the words of ``data``."""
    if not data:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~_SPACE[np.frombuffer(data, np.uint8)]
    edges = np.flatnonzero(np.diff(inside))
    return edges[::2], edges[1::2]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``n`` of each."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, 1 << 16)
        steps = []
        for factor in (_BASE, pow(_BASE, -1, 2**64)):
            table = np.full(size, factor, np.uint64)
            table[0] = 1
            steps.append(np.cumprod(table, dtype=np.uint64))
        _powers = tuple(steps)
    return _powers


def _hash_slice(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    up, down = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end of every word of ``data``, in text order."""
    starts, ends = word_spans(data)
    out = np.empty(len(starts), np.uint64)
    values = np.frombuffer(data, np.uint8)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + SLICE_BYTES, "right")))
        lo = starts[i]
        out[i:j] = _hash_slice(values[lo : ends[j - 1]], starts[i:j] - lo, ends[i:j] - lo)
        i = j
    return out, starts, ends


def sequence_hashes(hashes: np.ndarray, size: int, seed: int = 0) -> np.ndarray:
    """One hash for each ``size`` consecutive items; none if there are fewer."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.full(n, seed, np.uint64)
    for k in range(size):
        out = out * np.uint64(0xD6E8FEB86659FD93) + hashes[k : k + n]
        out ^= out >> np.uint64(29)
    return mix(out)


def long_sequence_hashes(hashes: np.ndarray, size: int, seed: int = 0) -> np.ndarray:
    """As :func:`sequence_hashes`, at a cost that does not depend on ``size``."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    up, down = _power_tables(len(hashes) + 1)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(mix(hashes + np.uint64(seed)) * up[: len(hashes)], out=sums[1:])
    return mix((sums[size:] - sums[:-size]) * down[:n])
