"""Words of a text and 64-bit hashes of them.

A word is a run of characters other than space and the controls 9 to 13,
which is what ``bytes.split`` does with UTF-8.  The hashes are computed for a
whole text at once: each byte's code times a power of an odd number, summed
up to every position; the difference between a word's ends, divided by the
power at its start, depends on the word alone.
"""

from __future__ import annotations

import numpy as np

U = np.uint64
_GAP = np.zeros(256, bool)
_GAP[[32, 9, 10, 11, 12, 13]] = True
_BASE = 0x9E3779B97F4A7C15


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    h = (h ^ (h >> U(30))) * U(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> U(27))) * U(0x94D049BB133111EB)
    return h ^ (h >> U(31))


_CODE = mix(np.arange(1, 257, dtype=U) * U(_BASE))
_CODE_LOWER = _CODE.copy()
_CODE_LOWER[65:91] = _CODE[97:123]
_powers = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, for at least ``n`` positions."""
    if _powers.get("n", 0) < n:
        size = max(1 << 16, 1 << (n - 1).bit_length())
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            table = np.full(size, base, U)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
        _powers["n"] = size
    return _powers["up"], _powers["down"]


def word_hashes(raw: bytes, lower: bool = False) -> np.ndarray:
    """One hash per word of UTF-8 text; with ``lower``, A-Z count as a-z."""
    b = np.frombuffer(raw, np.uint8)
    if not b.size:
        return np.zeros(0, U)
    up, down = _power_tables(b.size)
    gap = np.ones(b.size + 2, bool)
    gap[1:-1] = _GAP[b]
    edge = np.flatnonzero(gap[1:] != gap[:-1])
    starts, ends = edge[::2], edge[1::2]
    total = np.zeros(b.size + 1, U)
    np.cumsum((_CODE_LOWER if lower else _CODE)[b] * up[:b.size], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts])


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """One hash per ``width`` consecutive word hashes, in order."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, U)
    out = np.zeros(n, U)
    for i in range(width):
        out = out * U(_BASE) + words[i:n + i]
    return mix(out)


def distinct(h: np.ndarray) -> np.ndarray:
    """Sorted distinct values; for short arrays much faster than ``np.unique``."""
    h = np.sort(h)
    new = np.ones(len(h), bool)
    np.not_equal(h[1:], h[:-1], out=new[1:])
    return h[new]


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of a text's word shingles, A-Z lower-cased.

    A text with fewer words than ``width`` has one shingle, its whole
    sequence; one without words has none.
    """
    words = word_hashes((text or "").encode(), lower=True)
    if not len(words):
        return words
    if len(words) < width:
        return window_hashes(words, len(words)) + U(len(words))
    return distinct(window_hashes(words, width))
