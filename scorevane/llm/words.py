"""Vectorised word splitting and hashing. A word is a maximal run of characters other than space and U+0009 to U+000D."""

import numpy as np
import pyarrow as pa
import xxhash

from scorevane.llm.arrays import (
    HASH_MULTIPLIER,
    get_binary_buffers,
    mix_hash64,
    offsets_to_segment_ids,
)

# Words longer than this are rare, so they are hashed individually.
SHORT_WORD_BYTES = 32


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes in UTF-8 data."""
    return (data == 32) | (data - np.uint8(9) < 5)


class WordSpans:
    """Byte ranges of the words in a text column, indexed consecutively across texts. Null texts have no words."""

    def __init__(self, texts: pa.Array):
        self.data, self.text_bounds = get_binary_buffers(texts)
        is_word_byte = ~is_space(self.data)
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.text_bounds] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)
        self.text_of = offsets_to_segment_ids(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed eight bytes at a time."""
        padded = np.concatenate((self.data, np.zeros(8, np.uint8)))
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))

        def read_chunks(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
            return uint64_view[starts] << (64 - 8 * np.minimum(lengths, 8)).astype(
                np.uint64
            )

        lengths = self.ends - self.starts
        hashes = mix_hash64(
            read_chunks(self.starts, lengths)
            + lengths.astype(np.uint64) * HASH_MULTIPLIER
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, SHORT_WORD_BYTES, 8):
            hashes[pending] = mix_hash64(
                hashes[pending]
                ^ read_chunks(self.starts[pending] + offset, lengths[pending] - offset)
            )
            pending = pending[lengths[pending] > offset + 8]
        for word_idx in pending:
            hashes[word_idx] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word_idx] : self.ends[word_idx]]
            )
        return hashes

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` consecutive words within a single text."""
        end_text_ids = self.text_of[width - 1 :]
        return np.flatnonzero(self.text_of[: len(end_text_ids)] == end_text_ids)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` hashes by recursively combining its two halves, which may overlap."""
    if width == 1:
        return hashes
    half_hashes = window_hashes(hashes, (width + 1) // 2)
    shift = width // 2
    return mix_hash64(half_hashes[:-shift] * HASH_MULTIPLIER + half_hashes[shift:])
