"""Texts as arrays of a few symbol classes, for character-level models."""

from __future__ import annotations

import unicodedata
from functools import cache

import numpy as np

N_SYMBOLS = 64
BEYOND = 0x323B0  # no letters come after the last ideographs; this code itself is unassigned
LAST_MARKS = range(0xE0000, 0xE01F1)  # tags and variation selectors; all codes between, and from its last one on, have no class


def _symbol(code: int) -> int:
    """0 white space, 1 line end, 2 digit, 3 capital, 4-17 marks, 18-43 a-z, 44-63 other letters."""
    char = chr(code)
    if char == "\n":
        return 1
    if "a" <= char <= "z":
        return 18 + code - ord("a")
    kind = unicodedata.category(char)
    if kind[0] in "ZC":
        return 0
    if kind[0] == "N":
        return 2
    if kind == "Lu":
        return 3
    return 44 + code % 20 if kind[0] in "LM" else 4 + code % 14


@cache
def _table() -> np.ndarray:
    found = np.zeros(LAST_MARKS.stop, np.uint8)
    for codes in (range(BEYOND), LAST_MARKS):
        found[codes.start:codes.stop] = [_symbol(code) for code in codes]
    return found


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")


def symbols(text: str) -> np.ndarray:
    """The class of each character; unassigned ones count as white space."""
    return _table()[np.minimum(code_points(text), LAST_MARKS[-1])]


def _letter(code: int) -> int:
    """0 for all but letters, 1-26 for a-z in either case, 27-63 for other letters."""
    char = chr(code).lower()
    if "a" <= char <= "z":
        return 1 + ord(char[0]) - ord("a")
    return 27 + ord(char[0]) % 37 if unicodedata.category(char[0])[0] in "LM" else 0


@cache
def _letters() -> np.ndarray:
    return np.array([_letter(code) for code in range(BEYOND + 1)], np.uint8)


def letters(text: str) -> np.ndarray:
    """The letters of a text as classes, with one 0 for whatever stands between words."""
    found = _letters()[np.minimum(code_points(text), BEYOND)]
    return found[(found > 0) | np.concatenate([[False], found[:-1] > 0])] if len(found) else found
