"""Code points of texts as arrays, with letter tests, lower case and scripts.

The tables come from Python's own Unicode data.
"""

from __future__ import annotations

import unicodedata
from functools import cache

import numpy as np

#: First code point and name of each range of letters; a range ends where the next begins.
SCRIPTS = [
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"),
    (0x0590, "hebrew"), (0x0600, "arabic"), (0x0900, "indic"), (0x0E00, "thai"),
    (0x0E80, "other"), (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "other"),
    (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "other"), (0x2C60, "latin"),
    (0x2C80, "other"), (0x3040, "kana"), (0x3100, "han"), (0x3130, "hangul"), (0x3190, "han"),
    (0xA000, "other"), (0xAC00, "hangul"), (0xD7B0, "other"), (0xF900, "han"), (0xFB00, "other"),
    (0x20000, "han"),
]
SCRIPT_NAMES = list(dict.fromkeys(name for _, name in SCRIPTS))


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


#: All letters lie below this code point.
LETTERS_END = 0x33480


@cache
def letter_table() -> np.ndarray:
    """Lower-case code point of each letter, 0 for other characters."""
    lower = ((c, chr(c).lower()) for c in range(LETTERS_END) if chr(c).isalpha())
    out = np.zeros(LETTERS_END + 1, np.uint32)
    for c, x in lower:
        out[c] = ord(x) if len(x) == 1 else c
    return out


def lower_letters(points: np.ndarray) -> np.ndarray:
    """Letters in lower case, other characters as 0."""
    return letter_table()[np.minimum(points, LETTERS_END)]


def script_of(points: np.ndarray) -> np.ndarray:
    """Index in ``SCRIPT_NAMES`` of each code point's range."""
    starts = np.array([s for s, _ in SCRIPTS])
    names = np.array([SCRIPT_NAMES.index(n) for _, n in SCRIPTS])
    return names[np.searchsorted(starts, points, side="right") - 1]


@cache
def folded_table(lookalikes: tuple[tuple[str, str], ...]) -> np.ndarray:
    """Lower-case letter of each character of the basic plane: full-width and
    styled forms as plain ones, ``lookalikes`` as the letters they imitate,
    characters that are no letters as a blank."""
    out = np.full(0x10000, 32, np.uint32)
    for c in range(0x10000):
        plain = unicodedata.normalize("NFKC", chr(c)).lower()
        if len(plain) == 1 and plain.isalpha():
            out[c] = ord(plain)
    for shapes, letter in lookalikes:
        for s in shapes:
            out[ord(s)] = ord(letter)
    return out
