"""Words of many texts at once, as 64-bit hashes in numpy arrays.

Words are found on the UTF-8 bytes: a table says which bytes belong to words, and bytes of
characters beyond ASCII always do. A word's hash is a polynomial in its bytes, taken from
running sums, so no Python code runs per word. A-Z count as a-z.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ledgerflow.llm.arrow import text_buffers

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_BYTES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15 | 1
_POWERS = np.ones(1, np.uint64), np.ones(1, np.uint64)

#: Everything but space and the control characters tab to carriage return.
NOT_SPACE = ~np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
#: Letters, digits and everything beyond ASCII.
ALPHANUMERIC = np.array([c >= 128 or chr(c).isalnum() for c in range(256)])


class Words(NamedTuple):
    hashes: np.ndarray  # of each word
    first: np.ndarray  # index of each text's first word, and at the end the number of words
    starts: np.ndarray  # where each word starts, in bytes from the start of the block
    ends: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers evenly (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    global _POWERS
    if len(_POWERS[0]) < n:
        def table(base: int) -> np.ndarray:
            steps = np.full(max(n, 1 << 20), base, np.uint64)
            steps[0] = 1
            return np.multiply.accumulate(steps)
        _POWERS = table(_BASE), table(pow(_BASE, -1, 2**64))
    return _POWERS


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each span of ``values`` (unsigned 64-bit), equal for equal contents."""
    up, down = _powers(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def split_words(texts: pa.Array, is_word: np.ndarray) -> Words:
    data, offsets = text_buffers(texts)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = is_word[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:] & (edge | ~inside[:-1]))
    ends = np.flatnonzero(inside[:-1] & (edge | ~inside[1:]))
    hashes = span_hashes(_BYTES[LOWER[data]], starts, ends)
    return Words(hashes, np.searchsorted(starts, offsets), starts, ends)


def window_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of every ``n`` words in a row (also across texts; the caller picks those inside one)."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(hashes) - n + 1, np.uint64)
    for k in range(n):
        total = total * np.uint64(_BASE) + hashes[k:k + len(total)]
    return mix(total)
