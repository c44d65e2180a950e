"""Vectorized term extraction. A term is a lowercased word or a fixed-length prefix (stem) of one.

A word is a sequence of letters and digits. Stems are written with a trailing asterisk, as in "idiot*".
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from scorevane.llm.arrays import (
    build_binary_array,
    counts_to_offsets,
    get_binary_buffers,
    offsets_to_segment_ids,
    find_run_offsets,
)

STEM_LENGTHS = (4, 5, 6, 7)

_IS_WORD_BYTE = np.array([byte >= 128 or chr(byte).isalnum() for byte in range(256)])
# UTF-8 lead byte to sequence length, for Latin-1 symbols, general punctuation and symbols, and emoji.
_MULTIBYTE_SEPARATOR_LENGTHS = {0xC2: 2, 0xE2: 3, 0xF0: 4}


def get_stem_length(term: str) -> int:
    """Return the length of a stem, or 0 for a whole word."""
    return len(term) - 1 if term.endswith("*") else 0


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[find_run_offsets(values)[:-1]]


class Terms:
    """Index of the terms in a batch of texts. Each distinct word is stemmed once. Null texts have no terms."""

    def __init__(self, texts: pa.Array):
        data, text_offsets = get_binary_buffers(pc.utf8_lower(texts))
        in_word = _IS_WORD_BYTE[data]
        for lead_byte, length in _MULTIBYTE_SEPARATOR_LENGTHS.items():
            in_word[np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)] = (
                False
            )
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        words = build_binary_array(
            counts_to_offsets(ends - starts), data[in_word], pa.string()
        ).dictionary_encode()
        self._vocabulary = words.dictionary
        self._word = words.indices.to_numpy()
        self._text = offsets_to_segment_ids(np.searchsorted(starts, text_offsets))

    def _forms(self) -> Iterator[pa.Array]:
        """Yield the vocabulary, then its stems for each stem length, with null where a word is too short."""
        yield self._vocabulary
        lengths = pc.utf8_length(self._vocabulary)
        for length in STEM_LENGTHS:
            stems = pc.binary_join_element_wise(
                pc.utf8_slice_codeunits(self._vocabulary, 0, length), "", "*"
            )
            yield pc.if_else(pc.greater_equal(lengths, length), stems, None)

    def find(self, query_terms: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct (text index, term index) matches for ``query_terms`` as two arrays."""
        pair_keys = []
        num_terms = max(len(query_terms), 1)
        for form in self._forms():
            term_ids = pc.index_in(form, query_terms).fill_null(-1).to_numpy()
            positions = np.flatnonzero((term_ids >= 0)[self._word])
            pair_keys.append(
                self._text[positions] * num_terms + term_ids[self._word[positions]]
            )
        return np.divmod(_deduplicate_sorted(np.concatenate(pair_keys)), num_terms)

    def tallies(
        self, weights: np.ndarray
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """For each word form, yield its terms, their document frequencies and the summed weights of matching texts."""
        for form in self._forms():
            terms = form.dictionary_encode()
            term_ids = terms.indices.fill_null(-1).to_numpy()[self._word]
            num_terms = max(len(terms.dictionary), 1)
            text_idx, term_idx = np.divmod(
                _deduplicate_sorted((self._text * num_terms + term_ids)[term_ids >= 0]),
                num_terms,
            )
            yield terms.dictionary, np.bincount(term_idx), np.bincount(
                term_idx, weights[text_idx]
            ).astype(float)
