"""Hashes of many words at once, from their characters in one array."""

from __future__ import annotations

import numpy as np

STRETCH = 1 << 17
_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return (x ^ (x >> np.uint64(29))) * _MIX ^ (x >> np.uint64(32))


def chained(parts: list[np.ndarray]) -> np.ndarray:
    """One hash for each place of several arrays, dependent on their order."""
    out = parts[0]
    for part in parts[1:]:
        out = mixed(out * np.uint64(_BASE) + part)
    return out


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, up to the ``n``-th."""
    return tuple(np.cumprod(np.append(np.uint64(1), np.full(n, b, np.uint64))) for b in (_BASE, pow(_BASE, -1, 1 << 64)))


class SpanHashes:
    """64-bit hashes of spans of an array of characters; equal spans have equal hashes wherever they stand."""

    def __init__(self) -> None:
        self.powers = _powers(STRETCH)

    def of(self, signs: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A polynomial hash of every span, from running sums over stretches of about a hundred thousand characters.

        Spans are in order, not empty and do not overlap.
        """
        out, at = np.empty(len(begin), np.uint64), 0
        while at < len(begin):
            until = max(at + 1, int(np.searchsorted(end, begin[at] + STRETCH, "right")))
            first, n = begin[at], int(end[until - 1] - begin[at])
            up, down = self.powers if n <= STRETCH else _powers(n)
            sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((signs[first:first + n] + np.uint64(1)) * up[:n])))
            a, b = begin[at:until] - first, end[at:until] - first
            out[at:until] = (sums[b] - sums[a]) * down[a]
            at = until
        return mixed(out)
