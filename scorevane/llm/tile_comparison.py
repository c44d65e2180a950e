"""All-pairs comparison within size-bounded tiles, using sketches or full shingle sets. Pairs are never shuffled.

Each batch must contain complete tiles, sorted by ``tile`` and ``side``.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from scorevane.llm import shingles
from scorevane.llm.arrays import (
    expand_ranges,
    list_array_to_matrix,
    chunk_by_weight,
    find_run_offsets,
)
from scorevane.llm.batches import BatchColumns, text_portions
from scorevane.llm.components import union_edges
from scorevane.llm.intersections import intersection_sizes

MAX_PAIRS_PER_CHUNK = 1 << 16


def suspects(batch: pa.RecordBatch, percent: int) -> BatchColumns:
    """Return the rows with a sketch match on another side, each with the minimum id of its connected component."""
    ids = batch["id"].to_numpy()
    roots = np.arange(len(batch))
    sketches = list_array_to_matrix(batch["sketch"])
    max_distance = shingles.max_sketch_distance(percent / 100)
    sizes = batch["size"].to_numpy()
    for left, right in _iter_candidate_pairs(
        batch["tile"].to_numpy(), batch["side"].to_numpy()
    ):
        is_disconnected = roots[left] != roots[right]
        left = left[is_disconnected]
        right = right[is_disconnected]
        has_similar_size = 100 * np.minimum(
            sizes[left], sizes[right]
        ) >= percent * np.maximum(sizes[left], sizes[right])
        left = left[has_similar_size]
        right = right[has_similar_size]
        is_match = (
            shingles.sketch_distances(
                sketches.take(left, axis=0), sketches.take(right, axis=0)
            )
            <= max_distance
        )
        roots = union_edges(roots, left[is_match], right[is_match])
    min_ids = ids.copy()
    np.minimum.at(min_ids, roots, ids)
    has_match = np.bincount(roots)[roots] > 1
    return (
        min_ids[roots][has_match],
        *batch.select(["id", "side", "size"]).filter(has_match).columns,
    )


def _iter_candidate_pairs(
    tile: np.ndarray, side: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of index pairs for rows on different sides of the same tile."""
    tile_offsets = find_run_offsets(tile)
    side_offsets = find_run_offsets(tile, side)
    right_starts = side_offsets[1:].repeat(np.diff(side_offsets))
    pair_counts = tile_offsets[1:].repeat(np.diff(tile_offsets)) - right_starts
    for chunk in chunk_by_weight(pair_counts, MAX_PAIRS_PER_CHUNK):
        yield np.arange(chunk.start, chunk.stop).repeat(
            pair_counts[chunk]
        ), expand_ranges(right_starts[chunk], pair_counts[chunk])


def confirmed_links(
    batch: pa.RecordBatch, shingle_words: int, percent: int
) -> BatchColumns:
    """Return id pairs connecting the rows whose exact Jaccard similarity meets the threshold, at most one per row.

    Side 0 of each tile is compared with side 1, or with itself if the tile has only one side.
    """
    text_chunks = text_portions([batch], "text")
    shingle_sets = [
        shingle_set
        for chunk in text_chunks
        for shingle_set in shingles.build_shingle_sets(chunk["text"], shingle_words)
    ]
    sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
    roots = np.arange(len(batch))
    ids, tile, side = (batch[name].to_numpy() for name in ("id", "tile", "side"))
    for start, end in itertools.pairwise(find_run_offsets(tile).tolist()):
        split = start + side[start:end].searchsorted(1)
        left_rows = slice(start, split)
        right_rows = slice(split if split < end else start, end)
        intersection = intersection_sizes(
            shingle_sets[left_rows], shingle_sets[right_rows]
        )
        union = np.add.outer(sizes[left_rows], sizes[right_rows]) - intersection
        left, right = np.nonzero((100 * intersection >= percent * union) & (union > 0))
        roots[start:end] = start + union_edges(
            np.arange(end - start), left, right + right_rows.start - start
        )
    is_linked = ids != ids[roots]
    return ids[is_linked], ids[roots[is_linked]]
