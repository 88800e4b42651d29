"""A minimal perfect hash function implemented as a cascade of bit arrays.

Each level hashes the remaining keys into a bit array with two bits per key. Keys that do not
collide set their bit; colliding keys move to the next level. A key's slot is the rank of its bit
(the number of set bits before it), and a lookup visits 1.6 levels on average. See Limasset et al.,
"Fast and scalable minimal perfect hashing for massive key sets" (2017).
"""

from typing import NamedTuple

import numpy as np

from shelftally.llm.common.arrays import lengths_to_bounds, mix64

_BITS_PER_KEY = 2
_MAX_LEVELS = 100


def hash_keys(keys: np.ndarray, seed: int) -> np.ndarray:
    """Hash keys given as rows of two integers. No two distinct keys collide for all seeds."""
    return mix64(mix64(keys[:, 0], seed) + keys[:, 1].astype(np.uint64))


class PerfectHash(NamedTuple):
    """A minimal perfect hash function.

    ``words`` holds the bit arrays as 64-bit words, ``ranks`` the number of set bits before each
    word, and ``levels`` the offset of each level's first word.
    """

    words: np.ndarray
    ranks: np.ndarray
    levels: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> "PerfectHash":
        """Build a hash function that maps distinct keys one-to-one onto ``range(len(keys))``."""
        levels = []
        while len(keys):
            if len(levels) == _MAX_LEVELS:
                raise ValueError("The keys of a perfect hash function must be distinct")
            n_bits = 64 * (_BITS_PER_KEY * len(keys) // 64 + 1)
            bit_indices = (hash_keys(keys, len(levels)) % np.uint64(n_bits)).astype(
                np.int64
            )
            has_one_key = np.bincount(bit_indices, minlength=n_bits) == 1
            levels.append(np.packbits(has_one_key, bitorder="little").view("<u8"))
            keys = keys[~has_one_key[bit_indices]]
        words = np.concatenate([np.empty(0, np.uint64), *levels])
        sizes = np.array([len(level) for level in levels], np.int64)
        return cls(
            words, lengths_to_bounds(np.bitwise_count(words)), lengths_to_bounds(sizes)
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot. An unknown key maps to -1 or to another key's slot."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        for level, (level_offset, n_words) in enumerate(
            zip(self.levels, np.diff(self.levels))
        ):
            bit_indices = hash_keys(keys[pending], level) % np.uint64(64 * n_words)
            word_indices = level_offset + (bit_indices >> np.uint64(6)).astype(np.int64)
            bit_masks = np.uint64(1) << (bit_indices & np.uint64(63))
            is_hit = self.words[word_indices] & bit_masks != 0
            rank_in_word = np.bitwise_count(
                self.words[word_indices] & (bit_masks - np.uint64(1))
            )
            slots[pending[is_hit]] = (self.ranks[word_indices] + rank_in_word)[is_hit]
            pending = pending[~is_hit]
        return slots
