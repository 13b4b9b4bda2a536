"""Whole batches of texts as arrays of code points, and hashes of their words."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

#: Characters that one pass works on.
PASS_CHARS = 1 << 20
HASH_BASE = 0x9E3779B97F4A7C15


def passes(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The code points of the non-empty texts in groups of about one pass, and where each text begins."""
    group, size = [], 0
    for text in [*(t for t in texts if t), None]:
        if group and (text is None or size + len(text) > PASS_CHARS):
            sizes = np.fromiter(map(len, group), np.int64, len(group))
            yield np.frombuffer("".join(group).encode("utf-32-le"), np.uint32), np.cumsum(sizes) - sizes
            group, size = [], 0
        if text is not None:
            group.append(text)
            size += len(text)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of the hash base and of its inverse, modulo 2^64."""
    inverse = pow(HASH_BASE, -1, 1 << 64)

    def series(base: int) -> np.ndarray:
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)

    return series(HASH_BASE), series(inverse)


def word_hashes(chars: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's code points."""
    n = len(chars)
    power, inverse = _powers(max(2 * PASS_CHARS, 1 << n.bit_length()))
    total = np.zeros(n + 1, np.uint64)
    values = (chars.astype(np.uint64) + np.uint64(0x1F123BB5)) * np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    np.cumsum(values * power[:n], out=total[1:])
    return (total[ends] - total[starts]) * inverse[starts] + (ends - starts).astype(np.uint64)


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The indices start, start + 1, ... of each run, one run after the other."""
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - sizes), sizes)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every bit depends on all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))
