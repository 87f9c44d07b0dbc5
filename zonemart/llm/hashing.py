"""Vectorised hashes of words and byte strings."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_random = np.random.default_rng(1_618_033)
# A random odd number for every byte value; A-Z share those of a-z in FOLDED.
BYTE_VALUES = _random.integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
FOLDED = BYTE_VALUES.copy()
FOLDED[65:91] = BYTE_VALUES[97:123]
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)

# White space between words: blank and 0x09 to 0x0D.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[32, *range(9, 14)]] = True

_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0, base ** 1, ... modulo 2 ** 64, at least n of them."""
    if len(_powers.get(base, ())) < n:
        factors = np.full(max(n, 1 << 16), base, np.uint64)
        factors[0] = 1
        _powers[base] = np.cumprod(factors, dtype=np.uint64)
    return _powers[base]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of x over the whole number."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> list[np.ndarray]:
    """The UTF-8 bytes of every text without copying them; null is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)
    return [data[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]


def word_hashes(text: np.ndarray) -> np.ndarray:
    """A hash of every word of text, A-Z read as a-z."""
    if not len(text):
        return np.empty(0, np.uint64)
    space = np.concatenate(([True], IS_SPACE[text], [True]))
    starts = np.flatnonzero(space[:-2] & ~space[1:-1])
    ends = np.flatnonzero(~space[1:-1] & space[2:]) + 1
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(FOLDED[text] * powers(BASE, len(text))[: len(text)])))
    return mixed((sums[ends] - sums[starts]) * powers(INVERSE, len(text))[starts])
