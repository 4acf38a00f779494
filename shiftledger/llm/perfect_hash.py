"""A minimal perfect hash function for 128-bit keys, using just over 3 bits per key.

Follows Limasset et al., "Fast and scalable minimal perfect hashing for massive key sets" (2017).
Each level sets a bit for every key that has no collision at that level, and passes colliding keys to
the next. A key's slot is the rank of its bit, i.e. the number of set bits before it.
"""

from __future__ import annotations

import numpy as np

from shiftledger.llm.batches import lengths_to_offsets
from shiftledger.llm.words import mix_hashes

_KEYS_PER_WORD = 32


class PerfectHash:
    """Maps n distinct keys, given as rows of two uint64 values, to slots 0 to n - 1."""

    def __init__(self, level_words: list[int], bits: np.ndarray) -> None:
        self.level_words = level_words
        self.bits = bits
        self._ranks = lengths_to_offsets(np.bitwise_count(bits))

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """Build a perfect hash function for `keys`, which must be distinct."""
        levels: list[np.ndarray] = []
        while len(keys):
            n_words = len(keys) // _KEYS_PER_WORD + 1
            positions = _bit_positions(keys, len(levels), n_words)
            is_collision_free = np.bincount(positions, minlength=64 * n_words) == 1
            levels.append(np.packbits(is_collision_free, bitorder="little").view("<u8"))
            keys = keys[~is_collision_free[positions]]
        return cls(
            [len(level) for level in levels],
            np.concatenate([np.empty(0, "<u8"), *levels]),
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot. A key outside the build set gets -1 or another key's slot."""
        slots = np.full(len(keys), -1)
        pending, word_offset = np.arange(len(keys)), 0
        for level, n_words in enumerate(self.level_words):
            positions = _bit_positions(keys[pending], level, n_words)
            word_indices = word_offset + (positions >> 6)
            prefix_bits = self.bits[word_indices] << (63 - (positions & 63)).astype(
                np.uint64
            )
            found = prefix_bits >> 63 == 1
            slots[pending[found]] = (
                self._ranks[word_indices] + np.bitwise_count(prefix_bits) - 1
            )[found]
            pending = pending[~found]
            word_offset = word_offset + n_words
        return slots


def _bit_positions(keys: np.ndarray, level: int, n_words: int) -> np.ndarray:
    hashes = mix_hashes(mix_hashes(keys[:, 0] + np.uint64(level)) ^ keys[:, 1])
    return (hashes % np.uint64(64 * n_words)).astype(np.int64)
