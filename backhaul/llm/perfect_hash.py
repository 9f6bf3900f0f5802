"""Minimal perfect hashing for 128-bit keys, using about 3.3 bits per key.

Based on Limasset, Rizk, Chikhi and Peterlongo, "Fast and scalable minimal perfect hashing for massive key
sets", 2017. At each level, keys that hash without a collision set their bit, and colliding keys move to the
next level. A key's slot is the rank of its bit, i.e. the number of set bits before it.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np

from backhaul.llm.fingerprints import mix64

_SLOTS_PER_KEY = 2
# Each level places about 60% of the remaining keys, so only duplicates are left after this many levels.
_MAX_LEVELS = 64


@dataclass(frozen=True)
class PerfectHash:
    """Per-level bit arrays packed into 64-bit `words`, with the word offsets of their boundaries in `level_bounds`."""

    words: np.ndarray
    level_bounds: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """Build a hash that maps n distinct keys, each a row of two uint64 values, to slots 0 to n - 1."""
        levels: list[np.ndarray] = []
        while len(keys):
            if len(levels) == _MAX_LEVELS:
                raise ValueError("the keys of a perfect hash must be distinct")
            num_bits = 64 * (1 + _SLOTS_PER_KEY * len(keys) // 64)
            positions = _hash_to_slots(keys, len(levels), num_bits)
            is_singleton = np.bincount(positions, minlength=num_bits) == 1
            levels.append(np.packbits(is_singleton, bitorder="little").view("<u8"))
            keys = keys[~is_singleton[positions]]
        return cls(
            np.concatenate([np.empty(0, "<u8"), *levels]),
            np.cumsum([0, *map(len, levels)]),
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. Unknown keys map to -1 or to another key's slot."""
        slots = np.full(len(keys), -1)
        unresolved = np.arange(len(keys))
        for level, (start, stop) in enumerate(pairwise(self.level_bounds.tolist())):
            positions = _hash_to_slots(keys[unresolved], level, 64 * (stop - start))
            word_indices = start + (positions >> 6)
            prefix_bits = self.words[word_indices] << (63 - (positions & 63)).astype(
                np.uint64
            )
            is_set = prefix_bits >= 2**63
            slots[unresolved[is_set]] = (
                self._set_before[word_indices] + np.bitwise_count(prefix_bits) - 1
            )[is_set]
            unresolved = unresolved[~is_set]
        return slots

    @cached_property
    def _set_before(self) -> np.ndarray:
        counts = np.bitwise_count(self.words).astype(np.int64)
        return counts.cumsum() - counts


def _hash_to_slots(keys: np.ndarray, level: int, num_bits: int) -> np.ndarray:
    hashes = mix64(mix64(mix64(keys[:, 0] + np.uint64(level))) ^ keys[:, 1])
    return (hashes % np.uint64(num_bits)).astype(np.int64)
