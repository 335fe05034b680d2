"""64-bit codes of words and word windows, computed for many texts at once.

Words are runs of anything but the six ASCII white-space bytes. All work is
on arrays over the UTF-8 bytes, a few nanoseconds for each byte.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

_SLICE = 1 << 20  # bytes hashed at a time; bounds the memory for very long texts
_MULTIPLIER = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_MASK = (1 << 64) - 1
# A random value for every byte, drawn from a fixed seed.
_BYTE_CODES = np.random.default_rng(20240229).integers(0, 1 << 63, 256, dtype=np.uint64) * 2 + 1
_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base & _MASK, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_UP = _powers(_MULTIPLIER, _SLICE + 1)
_DOWN = _powers(pow(_MULTIPLIER, -1, 1 << 64), _SLICE + 1)


def mixed(codes: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole code."""
    codes = codes ^ (codes >> np.uint64(30))
    codes = codes * np.uint64(0xBF58476D1CE4E5B9)
    codes = codes ^ (codes >> np.uint64(27))
    codes = codes * np.uint64(0x94D049BB133111EB)
    return codes ^ (codes >> np.uint64(31))


def _sums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial code of each [start, end) within ``data`` of at most ``_SLICE`` bytes."""
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[data] * _UP[:len(data)], out=total[1:])
    return (total[ends] - total[starts]) * _DOWN[starts]


def word_codes(texts: Sequence[str], lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all words in order, and for each text the index of its first word.

    The second array has one more entry, the number of words. ``lower`` folds
    A-Z only.
    """
    pieces = [t.encode("utf-8", "replace") for t in texts]
    data = np.frombuffer(b" ".join([*pieces, b""]), dtype=np.uint8)
    if lower:
        data = _LOWER[data]
    at_text = np.cumsum([0, *[len(p) + 1 for p in pieces]])
    edge = np.diff(np.concatenate([[True], _IS_SPACE[data], [True]]).astype(np.int8))
    starts, ends = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
    codes = np.empty(len(starts), dtype=np.uint64)
    first = 0
    while first < len(starts):
        last = max(int(np.searchsorted(ends, starts[first] + _SLICE, side="right")), first + 1)
        base, end = starts[first], ends[last - 1]
        if end - base <= _SLICE:
            codes[first:last] = _sums(data[base:end], starts[first:last] - base,
                                      ends[first:last] - base)
        else:  # one word longer than a slice: chain its parts
            code = 0
            for a in range(base, end, _SLICE):
                part = data[a:min(a + _SLICE, end)]
                piece = _sums(part, np.array([0]), np.array([len(part)]))
                code = int(mixed(piece + np.uint64(code))[0])
            codes[first] = code
        first = last
    return mixed(codes), np.searchsorted(starts, at_text)


def window_codes(codes: np.ndarray, size: int) -> np.ndarray:
    """Code of every run of ``size`` consecutive words."""
    count = max(0, len(codes) - size + 1)
    out = np.zeros(count, dtype=np.uint64)
    for k in range(size):
        out = out * np.uint64(_MULTIPLIER) + codes[k:k + count]
    return mixed(out)


def joined_windows(windows: np.ndarray, size: int) -> np.ndarray:
    """Codes of all runs of ``2 * size`` words from those of ``size`` words."""
    return mixed(windows[:-size] * np.uint64(_MULTIPLIER) + windows[size:])
