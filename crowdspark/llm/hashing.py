"""Hashes of many stretches of a text at once.

A text's running sums give the hash of any stretch in constant time: the
polynomial of its bytes, each first replaced by a random number, modulo 2^64.
"""

from __future__ import annotations

from functools import cache

import numpy as np

BASE = 0x9E3779B97F4A7C15 | 5
_RANDOM = np.random.Generator(np.random.PCG64(20_240_601))
BYTE_CODES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


@cache
def _powers_to(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse."""
    up, down = np.full(size, BASE, np.uint64), np.full(size, pow(BASE, -1, 2**64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers_to(1 << max(17, (size - 1).bit_length()))


def running_sums(data: np.ndarray) -> np.ndarray:
    """Of the bytes before each position; one longer than ``data``."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_CODES[data] * powers(len(data) + 1)[0][: len(data)], out=sums[1:])
    return sums


def stretches(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the bytes from ``starts`` to before ``ends``; equal for equal bytes."""
    return mixed((sums[ends] - sums[starts]) * powers(len(sums))[1][starts])


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


def word_hashes(text: str | None) -> np.ndarray:
    """Hashes of the words between ASCII white space, A-Z in lower case."""
    data = LOWER[np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)]
    blank = np.ones(len(data) + 2, bool)
    blank[1:-1] = SPACES[data]
    edges = np.flatnonzero(blank[1:] != blank[:-1])
    if not len(edges):
        return np.zeros(0, np.uint64)
    return stretches(running_sums(data), edges[::2], edges[1::2])
