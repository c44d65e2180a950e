"""Word shingle sets, and the MinHash tokens and compact sketches used to approximate them."""

import math
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from scorevane.llm.arrays import counts_to_offsets, mix_hash64
from scorevane.llm.words import WordSpans, window_hashes

NUM_MINHASH_TOKENS = 96
# Number of MinHash values per sketch. Two bits of each are stored, as two bit planes of 64-bit words.
SKETCH_SIZE = 256
# Probability that the sketch filter rejects a pair of sets whose similarity is exactly at the threshold.
SKETCH_FALSE_NEGATIVE_RATE = 1e-6


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text, after ASCII lowercasing.

    A text with fewer than ``shingle_words`` words produces a single shingle; a text with no words produces none.
    """
    words = WordSpans(pc.ascii_lower(texts))
    word_hashes = words.hashes()
    shingle_hashes = window_hashes(word_hashes, shingle_words)
    offsets = words.bounds.tolist()
    shingle_sets = []
    for start, end in zip(offsets, offsets[1:]):
        if end - start >= shingle_words:
            sorted_hashes = np.sort(shingle_hashes[start : end - shingle_words + 1])
            shingle_sets.append(
                sorted_hashes[np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])]
            )
        else:
            shingle_sets.append(
                window_hashes(word_hashes[start:end], max(end - start, 1))
                + np.uint64(end - start)
            )
    return shingle_sets


def compute_signatures(
    shingle_sets: list[np.ndarray], seed: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return matrices of 128-bit digests, MinHash tokens and sketches, each with one row per set."""
    shingle_sets = [
        shingle_set if len(shingle_set) else np.zeros(1, np.uint64)
        for shingle_set in shingle_sets
    ]
    shingle_hashes = np.concatenate(shingle_sets)
    starts = counts_to_offsets([len(shingle_set) for shingle_set in shingle_sets])[:-1]
    seeded_hashes = mix_hash64(shingle_hashes + np.uint64(seed))
    digests = np.stack(
        [
            np.add.reduceat(shingle_hashes, starts),
            np.add.reduceat(seeded_hashes, starts),
        ],
        axis=1,
    )

    hashes32 = seeded_hashes.astype(np.uint32)
    multipliers = mix_hash64(np.arange(SKETCH_SIZE)).astype(np.uint32) | 1
    minhashes = np.stack(
        [
            np.minimum.reduceat(hashes32 * multiplier, starts)
            for multiplier in multipliers
        ],
        axis=1,
    )
    bits = mix_hash64(minhashes).astype(np.uint8)
    sketches = np.packbits(np.concatenate([bits & 1, bits & 2], axis=1), axis=1).view(
        np.int64
    )
    return digests, minhashes[:, :NUM_MINHASH_TOKENS].view(np.int32), sketches


def sketch_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the row-wise Hamming distance between sketches, counted in two-bit MinHash values."""
    low, high = np.hsplit((left ^ right).view(np.uint64), 2)
    return np.einsum("ij->i", np.bitwise_count(low | high), dtype=np.int32)


def sketch_distance_expr(left: str, right: str) -> str:
    """Return the SQL equivalent of ``sketch_distances`` for two array columns."""
    words_per_plane = SKETCH_SIZE // 64
    xor_exprs = [f"({left}[{i}] ^ {right}[{i}])" for i in range(2 * words_per_plane)]
    return " + ".join(
        f"bit_count({low} | {high})"
        for low, high in zip(xor_exprs, xor_exprs[words_per_plane:])
    )


def max_sketch_distance(similarity: float) -> int:
    """Return the sketch distance threshold for a Jaccard similarity.

    Sets with exactly this similarity exceed it with a probability of about ``SKETCH_FALSE_NEGATIVE_RATE``.
    """
    mismatch_rate = (1 - similarity) * 3 / 4
    angle = math.asin(math.sqrt(mismatch_rate)) - NormalDist().inv_cdf(
        SKETCH_FALSE_NEGATIVE_RATE
    ) / (2 * math.sqrt(SKETCH_SIZE))
    return math.floor(SKETCH_SIZE * math.sin(angle) ** 2)
