"""64-bit hashes of words and word runs, the same on every machine."""

from __future__ import annotations

import numpy as np
import xxhash

_PLACE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def distinct(x: np.ndarray) -> np.ndarray:
    """Sorted distinct values; for short arrays much faster than ``np.unique``."""
    x = np.sort(x)
    return x[np.concatenate([[True], x[1:] != x[:-1]])] if len(x) else x


def word_hashes(text: bytes) -> np.ndarray:
    """One hash per word of UTF-8 text; words are split at ASCII white space (9 to 13 and 32)."""
    words = text.split()
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """One hash per run of ``length`` consecutive words; a shorter text is one run, an empty one has none."""
    if not len(words):
        return words
    width = min(length, len(words))
    count = len(words) - width + 1
    out = np.full(count, width, np.uint64)
    for k in range(width):
        out = out * _PLACE + words[k : k + count]
    return mix(out)
