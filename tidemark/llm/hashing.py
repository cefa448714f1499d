"""Word splitting and rolling hashes over the UTF-8 bytes of one text.

Everything is vectorised with NumPy, so a text costs a few array passes
instead of a Python step per word.  Hashes are sums of products modulo 2**64
whose byte values are random constants; they are the same in every task.
"""

from __future__ import annotations

import numpy as np

#: Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True

_RANDOM = np.random.default_rng(20_260_301)
BYTE_VALUES = _RANDOM.integers(0, 2**64, 256, dtype=np.uint64)
BASE = 0x9E3779B97F4A7C15


def mix(h: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = h + np.uint64(seed)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def powers(n: int) -> np.ndarray:
    """``BASE ** i`` for i below n."""
    out = np.full(max(n, 1), BASE, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def word_bounds(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every word."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~WHITE[np.frombuffer(data, np.uint8)]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def word_hashes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One 64-bit hash per word."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    raw = np.frombuffer(data, np.uint8)
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    within = np.arange(first[-1] + lengths[-1]) - np.repeat(first, lengths)
    values = BYTE_VALUES[raw[~WHITE[raw]]] * powers(int(lengths.max()))[within]
    return mix(np.add.reduceat(values, first) + lengths.astype(np.uint64))


def window_hashes(items: np.ndarray, size: int) -> np.ndarray:
    """Hash of every ``size`` consecutive items, built by doubling."""
    if len(items) < size:
        return np.zeros(0, np.uint64)
    out, done, block, step = None, 0, items, 1
    while step <= size:
        if size & step:
            if out is None:
                out = block
            else:
                n = len(items) - done - step + 1
                out = out[:n] * np.uint64(pow(BASE, step, 2**64)) + block[done : done + n]
            done += step
        n = len(items) - 2 * step + 1
        if n <= 0:
            break
        block = block[:n] * np.uint64(pow(BASE, step, 2**64)) + block[step : step + n]
        step *= 2
    return mix(out[: len(items) - size + 1])


def covered(starts: np.ndarray, stops: np.ndarray, n: int) -> np.ndarray:
    """Mask of the n positions that lie in any of the half-open ranges."""
    change = np.bincount(starts, minlength=n + 1) - np.bincount(stops, minlength=n + 1)
    return np.cumsum(change[:n]) > 0
