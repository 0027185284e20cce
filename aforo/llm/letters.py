"""Texts as arrays of letter codes, and counts of their letter triples."""

from __future__ import annotations

from functools import cache

import numpy as np

# 0 stands between words, 1 to 26 for a to z; all other letters share the rest.
CODES = 48
TRIPLES = CODES**3


@cache
def code_table() -> np.ndarray:
    """The code of each Unicode code point; 0 for what is no letter."""
    table = np.zeros(0x110000, dtype=np.uint8)
    letters = np.array([point for point in range(0x110000) if chr(point).isalpha()])
    table[letters] = 27 + letters % (CODES - 27)
    table[ord("a") : ord("z") + 1] = np.arange(1, 27)
    return table


def letter_points(text: str) -> np.ndarray:
    """Code points of the letters of a text, with one 0 before, between and after words."""
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    points = np.where(code_table()[points] > 0, points, 0)
    return points[(points > 0) | np.append(True, points[:-1] > 0)]


def letter_codes(text: str) -> np.ndarray:
    """Codes of the letters of a text, with one 0 before, between and after words."""
    return code_table()[letter_points(text)]


def letter_triples(codes: np.ndarray) -> np.ndarray:
    """The number of each three letters in a row; word ends count as letters."""
    wide = codes.astype(np.int32)
    return (wide[:-2] * CODES + wide[1:-1]) * CODES + wide[2:]
