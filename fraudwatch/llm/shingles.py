"""Word shingles of whole texts as sets of 64-bit hashes.

Words are the byte runs between ASCII white space, with A-Z lower-cased. A word's
hash is a polynomial in its bytes, so one running sum over a text hashes all words.
"""

from __future__ import annotations

import numpy as np

_STEP = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(32)
_BASE = 0xD1342543DE82EF95
SLICE_BYTES = 1 << 20


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> _SHIFT)) * _STEP
    return values ^ (values >> _SHIFT)


_LOWERED = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_BYTE_VALUES = _mixed(_mixed(_LOWERED.astype(np.uint64) + np.uint64(1)))
_IS_SPACE = np.isin(np.arange(256), list(b"\t\n\v\f\r "))
_powers = np.ones((2, 1), np.uint64)


def _base_powers(n: int) -> np.ndarray:
    """The first n powers of the base and of its inverse modulo 2^64."""
    global _powers
    if _powers.shape[1] < n:
        steps = np.ones((2, max(n, 2 * _powers.shape[1])), np.uint64)
        steps[0, 1:], steps[1, 1:] = _BASE, pow(_BASE, -1, 1 << 64)
        _powers = np.cumprod(steps, axis=1, dtype=np.uint64)
    return _powers


def _hashes(text: bytes) -> np.ndarray:
    data = np.frombuffer(text, np.uint8)
    up, down = _base_powers(len(data))
    edges = np.flatnonzero(np.diff(_IS_SPACE[data], prepend=True, append=True))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=sums[1:])
    starts, ends = edges[::2], edges[1::2]
    return _mixed((sums[ends] - sums[starts]) * down[starts])


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash of each word in order; none for a null or blank text."""
    data = (text or "").encode("utf-8", "surrogatepass")
    if len(data) <= SLICE_BYTES:
        return _hashes(data)
    # Long texts are hashed in slices that end between words, to bound memory.
    parts, start = [], 0
    while start < len(data):
        end = start + SLICE_BYTES
        while end < len(data) and not _IS_SPACE[data[end]]:
            end += 1
        parts.append(_hashes(data[start:end]))
        start = end
    return np.concatenate(parts)


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    words = word_hashes(text)
    size = min(size, len(words))
    if not size:
        return np.empty(0, np.uint64)
    n = len(words) - size + 1
    shingles = np.full(n, size, np.uint64)
    for k in range(size):
        shingles = _mixed(shingles ^ words[k : k + n])
        shingles *= _STEP
    shingles.sort()
    return shingles[np.append(True, shingles[1:] != shingles[:-1])]
