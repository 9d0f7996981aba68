"""Vectorised hashes of the words in a batch of texts.

A polynomial prefix hash over a batch's UTF-8 bytes gives the hash of every word as one
difference, so Python never loops over words. Bytes are read in steps of fixed size, which
bounds the memory whatever the length of a text or a word. Hashes are 64 bits wide.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
STEP = 1 << 16


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of some 64-bit numbers over all bits of the result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def random_numbers(n: int, seed: int) -> np.ndarray:
    """n fixed 64-bit numbers that look random."""
    return mixed(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(BASE) + np.uint64(seed))


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0 to base ** (n - 1), modulo 2**64."""
    out = np.full(n, base % 2**64, np.uint64)
    out[0] = 1
    return np.cumprod(out)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a batch of texts, end to end, and where each text starts and the last ends."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, at, data = texts.buffers()
    offsets = np.frombuffer(at, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word; a word ends with its text."""
    solid = np.ones(256, bool)
    solid[[9, 10, 11, 12, 13, 32]] = False
    solid = solid[data]
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    last = solid.copy()
    last[:-1] &= ~solid[1:]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    first[inner] = solid[inner]
    last[inner - 1] = solid[inner - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, ignore_case: bool = False) -> np.ndarray:
    """A hash of each word; with ``ignore_case``, A-Z count as a-z."""
    values = random_numbers(256, 1)
    if ignore_case:
        values[65:91] = values[97:123]
    step_powers, inverse_base = powers(BASE, STEP + 1), pow(BASE, -1, 2**64)
    step_inverses = powers(inverse_base, STEP + 1)
    low, high, scale = (np.zeros(len(starts), np.uint64) for _ in range(3))
    so_far, factor, inverse = np.uint64(0), np.uint64(1), np.uint64(1)
    with np.errstate(over="ignore"):
        for at in range(0, len(data), STEP):
            sums = np.zeros(min(STEP, len(data) - at) + 1, np.uint64)
            np.cumsum(values[data[at : at + STEP]] * step_powers[: len(sums) - 1], out=sums[1:])
            sums = sums * factor + so_far
            a, b = np.searchsorted(starts, [at, at + len(sums) - 1])
            low[a:b] = sums[starts[a:b] - at]
            scale[a:b] = step_inverses[starts[a:b] - at] * inverse
            a, b = np.searchsorted(ends, [at + 1, at + len(sums)])
            high[a:b] = sums[ends[a:b] - at]
            so_far, factor, inverse = sums[-1], factor * step_powers[-1], inverse * step_inverses[-1]
        return mixed((high - low) * scale + np.uint64(1))
