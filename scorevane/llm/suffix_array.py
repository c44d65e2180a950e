"""Suffix array construction for token streams using prefix doubling."""

import numpy as np

from scorevane.llm.arrays import offsets_to_segment_ids, find_run_offsets


def build_suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return suffix positions sorted by their first ``depth`` tokens, and the offsets of runs with equal prefixes.

    A run of two or more suffixes is an interval whose longest common prefix is at least ``depth``. Longer
    repeats are chains of such prefixes, so no deeper sort is needed. Each iteration doubles the sorted prefix
    length and re-sorts only the suffixes that are still tied.
    """
    num_tokens = len(tokens)
    suffix_array = np.argsort(tokens)
    tied_idx = np.arange(num_tokens)
    sort_keys = tokens[suffix_array]
    prefix_length = 1
    # A suffix's rank is the start index of its run plus 1. Positions past the end of the stream have rank 0.
    rank = np.zeros(num_tokens + depth, np.int64)
    while True:
        run_offsets = find_run_offsets(sort_keys)
        run_ids = offsets_to_segment_ids(run_offsets)
        rank[suffix_array[tied_idx]] = tied_idx[run_offsets[run_ids]] + 1
        tied_idx = tied_idx[np.diff(run_offsets)[run_ids] > 1]
        if prefix_length >= depth:
            return suffix_array, find_run_offsets(rank[suffix_array])
        step = min(prefix_length, depth - prefix_length)
        suffixes = suffix_array[tied_idx]
        sort_keys = rank[suffixes] * (num_tokens + 1) + rank[suffixes + step]
        sort_order = np.argsort(sort_keys)
        suffix_array[tied_idx], sort_keys = suffixes[sort_order], sort_keys[sort_order]
        prefix_length += step
