"""Texts as arrays of lower-cased letters, for features that ignore everything else."""

from __future__ import annotations

import sys
from functools import cache

import numpy as np

GAP = 32


@cache
def _letter_table() -> np.ndarray:
    """For each code point its lower-case letter, or 0 if it is no letter."""
    table = np.zeros(sys.maxunicode + 1, np.uint32)
    for code in range(sys.maxunicode + 1):
        char = chr(code)
        if char.isalpha():
            table[code] = ord(char.lower()[0])
    return table


def letter_runs(text: str | None) -> np.ndarray:
    """The text's letters with one ``GAP`` before, between and after words; empty without letters."""
    codes = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = np.concatenate([[0], _letter_table()[codes], [0]]).astype(np.uint64)
    kept = letters[np.append(True, (letters[1:] != 0) | (letters[:-1] != 0))]
    if len(kept) < 2:
        return np.empty(0, np.uint64)
    kept[kept == 0] = GAP
    return kept


def counted(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values in ascending order and how often each occurs."""
    values = np.sort(values)
    first = np.flatnonzero(np.append(True, values[1:] != values[:-1])) if len(values) else np.empty(0, np.int64)
    return values[first], np.diff(np.append(first, len(values)))
