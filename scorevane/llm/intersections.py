"""Vectorised computation of exact pairwise intersection sizes between two lists of sets."""

from collections.abc import Sequence

import numpy as np

from scorevane.llm.arrays import expand_ranges, chunk_by_weight, find_run_offsets

# Enumerating one pair of sets costs about as much as computing this many cells of a matrix product.
CELLS_PER_PAIR = 256
MAX_ENTRIES_PER_CHUNK = 1 << 21


class _InvertedIndex:
    """Maps each distinct set member, in ascending order, to the indices of the sets that contain it."""

    def __init__(self, sets: Sequence[np.ndarray]):
        members = np.concatenate(sets)
        order = np.argsort(members)
        offsets = find_run_offsets(members[order])
        self.n_sets = len(sets)
        self.members = members[order[offsets[:-1]]]
        self.starts = offsets[:-1]
        self.counts = np.diff(offsets)
        self.sets = np.arange(len(sets)).repeat(
            [len(member_set) for member_set in sets]
        )[order]

    def of(self, member_indices: np.ndarray) -> np.ndarray:
        return self.sets[
            expand_ranges(self.starts[member_indices], self.counts[member_indices])
        ]

    def matrix(self, member_indices: np.ndarray) -> np.ndarray:
        matrix = np.zeros((len(member_indices), self.n_sets), np.float32)
        matrix[
            np.arange(len(member_indices)).repeat(self.counts[member_indices]),
            self.of(member_indices),
        ] = 1
        return matrix


def intersection_sizes(
    left_sets: Sequence[np.ndarray], right_sets: Sequence[np.ndarray]
) -> np.ndarray:
    """Return intersection sizes with one row per left set and one column per right set.

    Each set is an array of distinct numbers. Members shared by many sets, such as those from a template, are counted
    with a matrix product; rare members are counted by enumerating pairs.
    """
    left = _InvertedIndex(left_sets)
    right = _InvertedIndex(right_sets)
    _, left_indices, right_indices = np.intersect1d(
        left.members, right.members, assume_unique=True, return_indices=True
    )
    sizes = np.zeros((len(left_sets), len(right_sets)), np.int64)
    pair_counts = left.counts[left_indices] * right.counts[right_indices]
    is_common = pair_counts * CELLS_PER_PAIR > sizes.size

    common = np.flatnonzero(is_common)
    for chunk in chunk_by_weight(
        np.full(len(common), sum(sizes.shape)), MAX_ENTRIES_PER_CHUNK
    ):
        sizes += (
            left.matrix(left_indices[common[chunk]]).T
            @ right.matrix(right_indices[common[chunk]])
        ).astype(np.int64)
    rare = np.flatnonzero(~is_common)
    for chunk in chunk_by_weight(pair_counts[rare], MAX_ENTRIES_PER_CHUNK):
        left_members = left_indices[rare[chunk]]
        repeated_right_members = right_indices[rare[chunk]].repeat(
            left.counts[left_members]
        )
        flat_indices = left.of(left_members).repeat(
            right.counts[repeated_right_members]
        ) * len(right_sets) + right.of(repeated_right_members)
        sizes += np.bincount(flat_indices, minlength=sizes.size).reshape(sizes.shape)
    return sizes
