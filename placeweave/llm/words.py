"""Words of a text and 64-bit hashes of word runs, for use inside Python tasks.

Words are runs of characters other than the space and U+0009 to U+000D.  On
UTF-8 bytes that is exactly ``bytes.split()``, and ``bytes.lower()`` changes
A-Z alone.
"""

from __future__ import annotations

import numpy as np
import xxhash

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_SHIFT = np.uint64(32)


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    hashes = (hashes ^ (hashes >> _SHIFT)) * _MIX
    return hashes ^ (hashes >> _SHIFT)


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` consecutive words (none if fewer)."""
    count = len(words) - length + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    out = words[:count].copy()
    for k in range(1, length):
        out *= _MULTIPLIER
        out += words[k : k + count]
    return mixed(out)


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of a text's ``size``-word shingles, A-Z lower-cased.

    A text with fewer words is one shingle; a text without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    runs = np.sort(run_hashes(word_hashes(words), min(size, len(words))))
    return runs[np.concatenate([[True], runs[1:] != runs[:-1]])]
