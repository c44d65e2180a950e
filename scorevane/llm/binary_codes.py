"""Learned binary codes for vectors, and multi-index hashing to find all codes within a Hamming radius.

Each code is split into substrings, with one hash table per substring (Norouzi, Punjani and Fleet, 2012). By the
pigeonhole principle, two codes within the radius match within the per-table radius in at least one substring, so
probing each table up to that radius finds every match. Each table is partitioned into cells by substring prefix.
"""

from dataclasses import dataclass

import numpy as np

from scorevane.llm.arrays import counts_to_offsets, expand_ranges

MIN_SUBSTRING_BITS, MAX_SUBSTRING_BITS = 8, 31
ROTATION_ITERATIONS = 30


@dataclass(frozen=True)
class CodeShape:
    """Code layout: ``tables`` substrings of ``substring_bits``, whose low ``bucket_bits`` select a bucket in a cell."""

    tables: int
    substring_bits: int
    bucket_bits: int

    @classmethod
    def for_rows(cls, num_rows: int, tables: int, rows_per_cell: int) -> "CodeShape":
        """Use about log2(num_rows) bits per substring, so buckets hold about one row and codes grow with the data."""
        substring_bits = min(
            max((num_rows - 1).bit_length(), MIN_SUBSTRING_BITS), MAX_SUBSTRING_BITS
        )
        return cls(
            tables, substring_bits, min(rows_per_cell.bit_length() - 1, substring_bits)
        )

    @property
    def bits(self) -> int:
        """The code length in bits."""
        return self.tables * self.substring_bits

    def shares(self, radius: int) -> np.ndarray:
        """Return the search radius for each table, or -1 for tables that don't need probing."""
        return (radius - np.arange(self.tables)) // self.tables

    def prefix_flips(self, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the cells to probe, as table indices and XOR masks for the query's prefix in that table."""
        bit_counts = np.bitwise_count(
            np.arange(1 << self.substring_bits - self.bucket_bits)
        )
        return np.nonzero(bit_counts <= self.shares(radius)[:, None])


@dataclass(frozen=True)
class Encoder:
    """Encodes vectors as sign bits after a rotation learned by iterative quantization (Gong and Lazebnik, 2011).

    Vectors are divided by the maximum norm and padded to unit length with an extra dimension, which is 0 for
    queries. Ranking vectors by their angle to the query is then equivalent to ranking by inner product.
    """

    shape: CodeShape
    longest: float
    rotation: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, shape: CodeShape, max_norm: float, seed: int
    ) -> "Encoder":
        """Fit by alternating between binarizing the sample and solving for the rotation closest to those signs."""
        points = _lift_to_unit_sphere(sample / max_norm)
        principal_axes = np.linalg.eigh(points.T @ points)[1][:, -shape.bits :]
        points = points @ principal_axes
        rotation = _orthonormalise(
            np.random.default_rng(seed).normal(
                size=(principal_axes.shape[1], shape.bits)
            )
        )
        for _ in range(ROTATION_ITERATIONS):
            rotation = _orthonormalise(points.T @ np.sign(points @ rotation))
        return cls(shape, max_norm, principal_axes @ rotation)

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """Encode vectors for indexing."""
        return self._substrings(
            _lift_to_unit_sphere(vectors / self.longest) @ self.rotation
        )

    def query_codes(self, queries: np.ndarray) -> np.ndarray:
        """Encode query vectors for probing the index."""
        return self._substrings(queries @ self.rotation[:-1])

    def _substrings(self, rotated: np.ndarray) -> np.ndarray:
        signs = (rotated > 0).reshape(-1, self.shape.tables, self.shape.substring_bits)
        return signs @ (1 << np.arange(self.shape.substring_bits, dtype=np.int32))


def _lift_to_unit_sphere(points: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [points, np.sqrt(np.clip(1 - np.square(points).sum(axis=1), 0, 1))]
    )


def _orthonormalise(matrix: np.ndarray) -> np.ndarray:
    left, _, right = np.linalg.svd(matrix, full_matrices=False)
    return left @ right


class IndexCell:
    """Hash buckets for codes that share a prefix in the substring at index ``table``."""

    def __init__(self, codes: np.ndarray, table: int, shape: CodeShape, radius: int):
        self.table = table
        self.radius = radius
        self.shares = shape.shares(radius)
        self.buckets = 1 << shape.bucket_bits
        self.prefix, bucket_ids = (
            int(codes[0, table]) // self.buckets,
            codes[:, table] % self.buckets,
        )
        self.rows = np.argsort(bucket_ids, kind="stable")
        self.substrings = np.ascontiguousarray(codes[self.rows].T, np.uint32)
        self.sizes = np.bincount(bucket_ids, minlength=self.buckets)
        self.starts, self.is_filled = counts_to_offsets(self.sizes), self.sizes > 0
        self.earlier_shares = self.shares[:table, None].astype(np.uint8)
        bit_counts = np.bitwise_count(np.arange(self.buckets))
        self.flips = [
            np.flatnonzero(bit_counts <= max_flips)
            for max_flips in range(self.shares[table] + 1)
        ]

    def probe(self, query_code: np.ndarray) -> tuple[np.ndarray, int]:
        """Return the rows within the radius that no earlier table matches, and the number of candidates scanned."""
        prefix, bucket = divmod(int(query_code[self.table]), self.buckets)
        buckets = (
            bucket
            ^ self.flips[self.shares[self.table] - (prefix ^ self.prefix).bit_count()]
        )
        buckets = buckets.compress(self.is_filled.take(buckets))
        candidates = expand_ranges(self.starts.take(buckets), self.sizes.take(buckets))
        distances = np.bitwise_count(
            self.substrings.take(candidates, axis=1)
            ^ query_code.astype(np.uint32)[:, None]
        )
        is_new = (distances[: self.table] > self.earlier_shares).all(axis=0)
        return self.rows[
            candidates.compress(
                is_new & (distances.sum(axis=0, dtype=np.int16) <= self.radius)
            )
        ], len(candidates)
