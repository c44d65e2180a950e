"""Minimal perfect hashing of integer keys using cascaded bit arrays (Limasset et al., 2017)."""

import numpy as np

from scorevane.llm.arrays import counts_to_offsets, mix_hash64

# Bits allocated per remaining key at each level. With 2, about 60% of those keys are placed without a collision.
BITS_PER_KEY = 2


def _hash_to_bit_positions(keys: np.ndarray, start: int, end: int) -> np.ndarray:
    return start + (
        mix_hash64(mix_hash64(keys) + np.uint64(start)) % np.uint64(end - start)
    ).astype(np.int64)


class PerfectHash:
    """Maps n distinct keys to the slots 0 to n - 1.

    A key is placed at the first level where it has no collision, and its slot is the number of set bits before its
    own. Unknown keys can also map to a slot, so ``keys`` stores each slot's key to verify lookups.
    """

    def __init__(self, keys: np.ndarray):
        keys = remaining_keys = np.unique(keys)
        levels, self._bounds = [np.zeros(0, bool)], [0]
        while len(remaining_keys):
            start = self._bounds[-1]
            size = -(-BITS_PER_KEY * len(remaining_keys) // 64) * 64
            positions = (
                _hash_to_bit_positions(remaining_keys, start, start + size) - start
            )
            levels.append(np.bincount(positions, minlength=size) == 1)
            self._bounds.append(start + size)
            remaining_keys = remaining_keys[~levels[-1][positions]]
        self._words = np.packbits(np.concatenate(levels), bitorder="little").view("<u8")
        self._ranks = counts_to_offsets(np.bitwise_count(self._words))
        self.keys = np.empty_like(keys)
        self.keys[self._unverified(keys)] = keys

    def __len__(self) -> int:
        return len(self.keys)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key, or -1 for unknown keys."""
        slots = self._unverified(keys)
        hit_indices = np.flatnonzero(slots >= 0)
        slots[hit_indices[self.keys[slots[hit_indices]] != keys[hit_indices]]] = -1
        return slots

    def _unverified(self, keys: np.ndarray) -> np.ndarray:
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        for start, end in zip(self._bounds, self._bounds[1:]):
            word_index, bit_index = np.divmod(
                _hash_to_bit_positions(keys[pending], start, end), 64
            )
            prefix_bits = self._words[word_index] << (63 - bit_index).astype(np.uint64)
            is_set = prefix_bits >> 63 == 1
            slots[pending[is_set]] = (
                self._ranks[word_index[is_set]]
                + np.bitwise_count(prefix_bits[is_set])
                - 1
            )
            pending = pending[~is_set]
        return slots
