"""64-bit fingerprints of words and word n-grams."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from xxhash import xxh3_64_intdigest

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def fingerprint_words(text: bytes) -> np.ndarray:
    """Split the text on ASCII whitespace and return one fingerprint per word."""
    return np.fromiter(map(xxh3_64_intdigest, text.split()), np.uint64)


def fingerprint_ngrams(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return one fingerprint per n-gram of `ngram_size` words."""
    return reduce_sliding_windows(
        word_hashes, ngram_size, lambda left, right: mix64(mix64(left) + right)
    )


def reduce_sliding_windows(
    values: np.ndarray,
    window_size: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window by repeated doubling. The two subwindows that `combine` merges may overlap."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = combine(values[:-step], values[step:])
        current_size = current_size + step
    return values


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective, non-linear bit mixer to 64-bit values."""
    values = values * _ODD_MULTIPLIER
    return values ^ (values >> np.uint64(32))
