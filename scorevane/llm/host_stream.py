"""Find content repeated across one host's pages by treating them as a single token stream. Runs inside a task."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from scorevane.llm.arrays import mix_hash64, offsets_to_segment_ids, find_run_offsets
from scorevane.llm.suffix_array import build_suffix_array
from scorevane.llm.words import WordSpans, window_hashes


class Repeats(NamedTuple):
    """64-bit fingerprints of substrings or whole blocks, with the number of distinct pages containing each."""

    fingerprints: np.ndarray
    pages: np.ndarray

    def on_at_least(self, min_pages: int) -> "Repeats":
        """Return the entries that occur on at least ``min_pages`` pages."""
        return Repeats(*(column[self.pages >= min_pages] for column in self))

    def pages_of(self, fingerprints: np.ndarray) -> np.ndarray:
        """Look up the page count of each fingerprint, defaulting to 0."""
        return np.append(self.pages, 0)[
            _lookup_indices(fingerprints, self.fingerprints)
        ]


def _lookup_indices(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return (
        pc.index_in(values, pa.array(value_set))
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )


class HostTokenStream:
    """Token stream over the ``lines`` of some pages, each a block's tag and words. Substrings are ``width`` tokens.

    ``content_hashes`` is equal for duplicate pages, which are counted once, and null for pages counted elsewhere.
    """

    def __init__(
        self,
        lines: pa.Array,
        page_offsets: np.ndarray,
        content_hashes: pa.Array,
        width: int,
    ):
        self.lines = lines
        self.width = width
        self.tokens = WordSpans(lines)
        self.page_of = offsets_to_segment_ids(page_offsets)
        dict_encoded = content_hashes.dictionary_encode()
        self.distinct_pages = len(dict_encoded.dictionary)
        self._content_of = dict_encoded.indices.fill_null(-1).to_numpy()

        # End each distinct page with a unique sentinel token so that repeats cannot cross page boundaries.
        page_ends = self.tokens.bounds[page_offsets[1:]]
        self._stream = np.insert(
            self.tokens.hashes(),
            page_ends,
            mix_hash64(content_hashes.fill_null(0).to_numpy()),
        )
        self._closers = page_ends + np.arange(len(page_ends))
        self._page_at = offsets_to_segment_ids(np.append(0, self._closers + 1))
        self._substrings = window_hashes(
            np.append(self._stream, np.zeros(width - 1, np.uint64)), width
        ).view(np.int64)

    def substrings(self) -> Repeats:
        """Count distinct pages for every substring, using the suffixes in its suffix array interval."""
        suffixes, offsets = build_suffix_array(self._stream, self.width)
        return self._counted(
            self._substrings[suffixes[offsets[:-1]]],
            offsets_to_segment_ids(offsets),
            self._page_at[suffixes],
        )

    def substrings_among(self, candidates: np.ndarray) -> Repeats:
        """Count distinct pages for the ``candidates`` that occur in this stream."""
        indices = _lookup_indices(self._substrings, candidates)
        return self._counted(
            candidates, indices[indices >= 0], self._page_at[indices >= 0]
        )

    def whole_blocks(self, block_mask: np.ndarray) -> Repeats:
        """Count distinct pages for the blocks in ``block_mask`` that have at least ``width`` tokens."""
        block_indices, fingerprints = self._long_blocks(block_mask)
        return self._counted(
            *np.unique_inverse(fingerprints), self.page_of[block_indices]
        )

    def cover_support(self, frequent: Repeats, min_coverage: float) -> np.ndarray:
        """Return, per block, the largest n for which substrings on n or more pages cover ``min_coverage`` of its words."""
        substring_support = frequent.pages_of(self._substrings)
        support = substring_support.copy()
        for shift in range(1, self.width):
            np.maximum(support[shift:], substring_support[:-shift], out=support[shift:])

        support = np.delete(support, self._closers)
        support[self.tokens.bounds[:-1]] = 0
        radix = support.max(initial=0) + 1
        sorted_support = np.sort(self.tokens.text_of * radix + support) % radix
        required_words = np.ceil(min_coverage * (self.tokens.counts - 1)).astype(
            np.int64
        )
        return sorted_support[self.tokens.bounds[1:] - np.maximum(required_words, 1)]

    def whole_support(self, frequent: Repeats, block_mask: np.ndarray) -> np.ndarray:
        """Return each block's page count if it is in both ``block_mask`` and ``frequent``, otherwise 0."""
        support, (block_indices, fingerprints) = np.zeros(
            len(block_mask), np.int64
        ), self._long_blocks(block_mask)
        support[block_indices] = frequent.pages_of(fingerprints)
        return support

    def _long_blocks(self, block_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        block_indices = np.flatnonzero(block_mask & (self.tokens.counts >= self.width))
        digests = map(
            xxhash.xxh3_64_intdigest,
            self.lines.take(block_indices).cast(pa.binary()).to_pylist(),
        )
        return block_indices, np.fromiter(digests, np.uint64).view(np.int64)

    def _counted(
        self,
        fingerprints: np.ndarray,
        fingerprint_indices: np.ndarray,
        page_indices: np.ndarray,
    ) -> Repeats:
        """Count distinct pages per fingerprint, given the fingerprint index and page index of each occurrence."""
        content_ids = self._content_of[page_indices]
        radix = max(self.distinct_pages, 1)
        pair_keys = np.sort(
            (fingerprint_indices * radix + content_ids)[content_ids >= 0]
        )
        counts = np.bincount(
            pair_keys[find_run_offsets(pair_keys)[:-1]] // radix,
            minlength=len(fingerprints),
        )
        return Repeats(fingerprints, counts).on_at_least(1)
