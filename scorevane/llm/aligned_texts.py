"""Executor-side alignment of the tokens that two tokenizers produce for a batch of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from scorevane.llm.arrays import (
    build_binary_array,
    counts_to_offsets,
    get_binary_buffers,
    build_list_array,
    offsets_to_segment_ids,
    segment_sums,
)
from scorevane.llm.byte_tokenizer import IS_WORD_END_BYTE, ByteTokenizer

# A token id pair is packed into one integer, with the second tokenizer's id in this many low bits.
ID_BITS = 32


def _split_text_units(
    texts: pa.Array, by_words: bool
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Prefix non-empty texts with a space; return their units (words or whole texts) and per-text unit offsets."""
    data, offsets = get_binary_buffers(texts)
    is_non_empty = np.diff(offsets) > 0
    data = np.insert(data, offsets[:-1][is_non_empty], 32)
    offsets = offsets + counts_to_offsets(is_non_empty)
    is_boundary = np.zeros(len(data) + 1, bool)
    if by_words:
        is_boundary[1:-1] = (data[1:] == 32) & IS_WORD_END_BYTE[data[:-1]]
    is_boundary[offsets] = True
    unit_offsets = np.flatnonzero(is_boundary)
    return build_binary_array(
        unit_offsets, data, pa.string()
    ).dictionary_encode(), np.searchsorted(unit_offsets, offsets)


class AlignedTexts:
    """Aligned token groups for a batch of texts, with a link between the last tokens of each pair of groups.

    If both tokenizers start a new token at every word, a text's alignment is the concatenation of its word alignments,
    so each distinct word is aligned only once. ``pairs`` holds the packed id pair for each link in the distinct units.
    """

    def __init__(
        self, texts: pa.Array, tokenizer_a: ByteTokenizer, tokenizer_b: ByteTokenizer
    ):
        by_words = tokenizer_a.by_words and tokenizer_b.by_words
        units, text_offsets = _split_text_units(texts, by_words)
        data, unit_offsets = get_binary_buffers(units.dictionary)
        encodings = [
            tokenizer.encode(units.dictionary, by_words)
            for tokenizer in (tokenizer_a, tokenizer_b)
        ]

        end_counts = np.zeros(len(data) + 1, np.int8)
        for _, ends in encodings:
            end_counts[ends] += 1
        shared_ends = np.flatnonzero(end_counts == 2)
        self._link_bounds = np.searchsorted(shared_ends, unit_offsets, "right")
        # If either tokenizer can't encode a unit, it has no links and the other tokenizer's tokens are dropped.
        is_encodable = np.diff(self._link_bounds) > 0
        self._ids, self._group_bounds = [], []
        for ids, ends in encodings:
            token_mask = is_encodable.repeat(
                np.diff(np.searchsorted(ends, unit_offsets, "right"))
            )
            self._ids.append(ids[token_mask])
            self._group_bounds.append(
                np.append(0, np.flatnonzero(end_counts[ends[token_mask]] == 2) + 1)
            )
        last_a, last_b = (
            ids[offsets[1:] - 1].astype(np.int64)
            for ids, offsets in zip(self._ids, self._group_bounds)
        )
        self.pairs = last_a << ID_BITS | last_b

        unit_ids = units.indices.to_numpy()
        lengths = np.diff(text_offsets)
        is_valid_text = np.ones(len(texts), bool)
        is_valid_text[
            np.searchsorted(
                text_offsets, np.flatnonzero(~is_encodable[unit_ids]), "right"
            )
            - 1
        ] = False
        self._unit = unit_ids[is_valid_text.repeat(lengths)]
        self._text_bounds = counts_to_offsets(lengths * is_valid_text)

    def pair_counts(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct id pairs and the number of links with each pair across all texts."""
        unit_counts = np.bincount(self._unit, minlength=len(self._link_bounds) - 1)
        pairs, inverse = np.unique_inverse(self.pairs)
        return pairs, np.bincount(
            inverse, unit_counts[offsets_to_segment_ids(self._link_bounds)]
        ).astype(np.int64)

    def group_sizes(self) -> list[np.ndarray]:
        """Return, for each tokenizer, the token count of the group ending at each entry of ``pairs``."""
        return [np.diff(offsets) for offsets in self._group_bounds]

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, one integer per entry of ``pairs``, over the links of each text."""
        return segment_sums(
            segment_sums(values, self._link_bounds)[self._unit], self._text_bounds
        )

    def unit_groups(self) -> pa.Array:
        """Serialize the token groups of each distinct unit, e.g. ``5,6|7;8|9,10``."""
        sides = zip(
            self._group_bounds, (pa.array(ids).cast(pa.string()) for ids in self._ids)
        )
        groups = pc.binary_join_element_wise(
            *(pc.binary_join(build_list_array(*side), ",") for side in sides), "|"
        )
        return pc.binary_join(build_list_array(self._link_bounds, groups), ";")

    def text_groups(self, unit_groups: pa.Array, text_slice: slice) -> pa.Array:
        """Concatenate ``unit_groups`` into the serialized token groups of each text in ``text_slice``."""
        offsets = self._text_bounds[text_slice.start : text_slice.stop + 1]
        return pc.binary_join(
            build_list_array(
                offsets - offsets[0],
                unit_groups.take(self._unit[offsets[0] : offsets[-1]]),
            ),
            ";",
        )
