"""A minimal perfect hash function that maps n integer keys to distinct slots in [0, n).

Implements the cascading bitsets of Limasset, Rizk, Chikhi and Peterlongo, "Fast and Scalable
Minimal Perfect Hashing for Massive Key Sets" (SEA 2017). A key with no collision sets the bit it
hashes to; colliding keys fall through to the next, smaller level. A key's slot is the rank of its
bit. A lookup visits 1.6 levels on average, regardless of the number of keys.
"""

from __future__ import annotations

import numpy as np

BITS_PER_KEY = 2
# The increment and the two multipliers of the SplitMix64 generator.
INCREMENT = 0x9E3779B97F4A7C15
FIRST_FACTOR = 0xBF58476D1CE4E5B9
SECOND_FACTOR = 0x94D049BB133111EB


def hash_keys(keys: np.ndarray, seed: int) -> np.ndarray:
    """Hash 64-bit keys. The hash is collision-free for a given seed."""
    values = keys.astype(np.uint64) + np.uint64(seed * INCREMENT % 2**64)
    values = (values ^ (values >> 30)) * np.uint64(FIRST_FACTOR)
    values = (values ^ (values >> 27)) * np.uint64(SECOND_FACTOR)
    return values ^ (values >> 31)


class PerfectHash:
    """A minimal perfect hash, stored as level ``sizes`` in bits and packed 64-bit ``words``."""

    def __init__(self, sizes: np.ndarray, words: np.ndarray):
        self.sizes, self.words = sizes, words
        popcounts = np.bitwise_count(words).astype(np.int64)
        self._ranks = popcounts.cumsum() - popcounts

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        if len(np.unique(keys)) < len(keys):
            raise ValueError("A perfect hash needs distinct keys.")
        levels = []
        while len(keys):
            size = -(-len(keys) * BITS_PER_KEY // 64) * 64
            positions = _bit_positions(keys, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            keys = keys[~levels[-1][positions]]
        bits = np.packbits(
            np.concatenate([np.zeros(0, bool), *levels]), bitorder="little"
        )
        return cls(np.array(list(map(len, levels)), np.int64), bits.view("<u8"))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot. An unknown key maps to -1 or to another key's slot."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        word_offset = 0
        for level, size in enumerate(self.sizes.tolist()):
            word, bit = np.divmod(_bit_positions(keys[pending], level, size), 64)
            word += word_offset
            prefix_bits = self.words[word] << (63 - bit).astype(np.uint64)
            is_set = prefix_bits >> 63 == 1
            slots[pending[is_set]] = (
                self._ranks[word] + np.bitwise_count(prefix_bits) - 1
            )[is_set]
            pending = pending[~is_set]
            word_offset = word_offset + size // 64
            if not len(pending):
                break
        return slots


def _bit_positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (hash_keys(keys, level + 1) % np.uint64(size)).astype(np.int64)
