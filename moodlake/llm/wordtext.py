"""A text as numpy arrays: its words, and hashes of any run of consecutive words in constant time."""

from __future__ import annotations

import numpy as np

GAP = np.zeros(256, bool)
GAP[[32, *range(9, 14)]] = True

_BYTES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_MIX = np.uint64(0xFF51AFD7ED558CCD)


def _geometric(ratio: int, n: int) -> np.ndarray:
    out = np.full(n, ratio, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _Powers:
    up = _geometric(_BASE, 1 << 12)
    down = _geometric(_INVERSE, 1 << 12)

    @classmethod
    def reach(cls, n: int) -> None:
        if n > len(cls.up):
            cls.up, cls.down = _geometric(_BASE, 2 * n), _geometric(_INVERSE, 2 * n)


class WordText:
    """The words of a text joined by one space (``data``), with the byte range of each word."""

    def __init__(self, text: bytes):
        raw = np.frombuffer(text, np.uint8)
        gap = GAP[raw]
        keep = ~gap
        keep[:-1] |= ~gap[1:]
        data, at_gap = raw[keep], gap[keep]
        if len(at_gap) and at_gap[0]:
            data, at_gap = data[1:], at_gap[1:]
        data[at_gap] = 32
        self.data = data
        gaps = np.flatnonzero(at_gap)
        if len(data):
            self.starts = np.concatenate(([0], gaps + 1))
            self.ends = np.append(gaps, len(data))
        else:
            self.starts = self.ends = np.zeros(0, np.int64)
        self._sums: np.ndarray | None = None

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self, k: int) -> np.ndarray:
        """A 64-bit hash of every run of ``k`` consecutive words; equal runs have equal hashes in any text."""
        n = len(self) - k + 1
        if n <= 0:
            return np.zeros(0, np.uint64)
        if self._sums is None:
            _Powers.reach(len(self.data) + 1)
            self._sums = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum(_BYTES[self.data] * _Powers.up[: len(self.data)], out=self._sums[1:])
        starts = self.starts[:n]
        h = (self._sums[self.ends[k - 1:]] - self._sums[starts]) * _Powers.down[starts]
        h ^= h >> np.uint64(32)
        h *= _MIX
        h ^= h >> np.uint64(29)
        return h

    def slice(self, first: int, last: int) -> bytes:
        """The words ``first`` up to but not including ``last``, joined by one space."""
        return self.data[self.starts[first]:self.ends[last - 1]].tobytes() if last > first else b""

    def without(self, removed: np.ndarray) -> bytes:
        """The words not marked in ``removed``, joined by one space."""
        if not removed.any():
            return self.data.tobytes()
        edges = np.flatnonzero(np.diff(np.concatenate(([1], removed.astype(np.int8), [1]))))
        return b" ".join(self.slice(a, b) for a, b in edges.reshape(-1, 2))


def lowest_positions(values: np.ndarray, width: int) -> np.ndarray:
    """For every window of ``width`` values, the position of its smallest (the first of equals)."""
    at = np.arange(len(values))
    span = 1
    while span < width:
        step = min(span, width - span)
        left, right = at[:-step], at[step:]
        at = np.where(values[right] < values[left], right, left)
        span += step
    return at


def minimisers(text: WordText, window: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Content-selected anchor of every ``window``-word window, and the hash of each ``gram``-word run.

    The anchor is the position of the smallest gram hash inside the window, so
    equal windows have equal anchors wherever they stand.
    """
    grams = text.hashes(gram)
    if len(text) < window:
        return np.zeros(0, np.int64), grams
    return lowest_positions(grams, window - gram + 1), grams


def covered(n: int, spans) -> np.ndarray:
    """Which of ``n`` words lie in one of the ``(begin, end)`` spans."""
    steps = np.zeros(n + 1, np.int64)
    for begin, end in spans:
        steps[begin] += 1
        steps[end] -= 1
    return np.cumsum(steps[:n]) > 0
