"""Fingerprints of ranges of bytes or words, computed for whole blocks of text at once."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 1
_SIGN = np.uint64(1 << 63)


class Fingerprints:
    """Fingerprints of any range of a text from one running sum.

    The text is given as its bytes, or as 64-bit codes of its words.
    """

    _codes = np.random.default_rng(20240229).integers(0, 1 << 64, 256, np.uint64)
    _powers = _inverses = np.ones(1, np.uint64)

    def __init__(self, raw: np.ndarray):
        n = len(raw)
        if len(Fingerprints._powers) <= n:
            size = max(n + 1, 1 << 21)
            for name, factor in (("_powers", _BASE), ("_inverses", pow(_BASE, -1, 1 << 64))):
                row = np.full(size, factor, np.uint64)
                row[0] = 1
                setattr(Fingerprints, name, np.multiply.accumulate(row))
        self.raw = raw
        self.sums = np.zeros(n + 1, np.uint64)
        codes = self._codes[raw] if raw.dtype == np.uint8 else raw
        np.cumsum(codes * self._powers[:n], out=self.sums[1:])

    def of(self, start: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        return mixed((self.sums[start + size] - self.sums[start]) * self._inverses[start])

    def runs(self, size: int) -> np.ndarray:
        """Fingerprints of all runs of ``size`` bytes or words."""
        count = len(self.raw) - size + 1
        return mixed((self.sums[size:] - self.sums[:count]) * self._inverses[:count])

    def lead(self, start: np.ndarray) -> np.ndarray:
        """The first 8 bytes as a number that sorts like them, or the first word's code."""
        if self.raw.dtype != np.uint8:
            return self.raw[start].view(np.int64)
        out = np.zeros(len(start), np.uint64)
        for k in range(8):
            out = (out << np.uint64(8)) | self.raw[start + k]
        return (out ^ _SIGN).view(np.int64)


def mixed(x: np.ndarray) -> np.ndarray:
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(29)
    return x
