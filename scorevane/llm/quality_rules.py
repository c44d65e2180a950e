"""Line-level quality filtering: remove lines that fail the rules and reject documents that lose too much text."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from scorevane.llm.arrays import (
    counts_to_offsets,
    range_coverage_mask,
    build_list_array,
    mix_hash64,
    offsets_to_segment_ids,
    segment_sums,
)
from scorevane.llm.batches import BatchColumns, with_text_columns
from scorevane.llm.words import WordSpans, window_hashes

REPEAT_WINDOW = 5
SYMBOL_CHARS = b"#*$%&|<>"
# Characters that are infrequent in normal prose.
NOISE_CHARS = SYMBOL_CHARS + b"!?=~^{}\\"

SENTENCE_END_PATTERN = r"""[.!?…؟।]["'”’»)\]]*(\s|$)|[。！？]"""
MENU_SEPARATOR_PATTERN = r"\s[|>»›·•/]\s"
MENU_LINE_PATTERN = (
    r"(?i)^\W*(home|menu|search|log ?in|log ?out|sign (in|up|out)|register|next( page)?|previous( page)?"
    r"|back to top|skip to (main )?content|read more|click here|share( this)?|contact us|about us)[[:punct:]\s]*$"
)
# Licence statements are deliberately not matched, because downstream steps may filter documents on them.
NOTICE_PATTERN = (
    r"(?i)all rights reserved|©|copyright (\(c\) )?\d{4}"
    r"|privacy policy|cookie policy|uses? (of )?cookies|terms of (use|service)"
    r"|enable javascript|javascript is (disabled|required)|subscribe to our newsletter|lorem ipsum"
)

VERDICT_SCHEMA = """n_words BIGINT, word_chars BIGINT, n_symbols BIGINT, n_dup_lines BIGINT, n_repeat_words BIGINT,
    base_failed BOOLEAN, kept BOOLEAN, n_punctuation_lines BIGINT, n_navigation_lines BIGINT,
    n_boilerplate_lines BIGINT, lost_share DOUBLE, clean_text STRING"""


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the line-level and document-level quality rules."""

    max_noise_share: float = 0.12
    min_noise_marks: int = 4
    min_menu_separators: int = 2
    min_separator_share: float = 0.2
    max_notice_words: int = 30
    min_repeated_line_words: int = 3
    max_lost_share: float = 0.5
    min_words: int = 10
    max_repeat_percent: int = 20


def judge_documents(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Apply the quality rules to ``text`` and add the cleaned text, the ``kept`` flag and the underlying metrics.

    A line fails the punctuation rule if it has no sentence terminator or too many symbols; the navigation rule if it
    is a menu label or a delimited list of labels; and the boilerplate rule if it is a short legal or technical notice
    or duplicates an earlier line. ``clean_text`` contains the remaining lines unchanged, including blank ones.

    A document is rejected if the failed lines contain too large a fraction of its word characters (``lost_share``), or
    if it is too short or has too many words in repeated 5-grams (``base_failed``).

    Rows are evaluated independently, without a shuffle, so duplicate rows get the same result and empty input gives
    empty output. A null or empty text is rejected, with zero counts and an empty ``clean_text``; very long texts are
    evaluated in full. Other columns pass through unless an output column has the same name.
    """
    return with_text_columns(
        documents, lambda batch: _evaluate_texts(batch["text"], rules), VERDICT_SCHEMA
    )


class _DocumentLines:
    """A text column split into lines, with per-line statistics."""

    def __init__(self, texts: pa.Array):
        line_lists = pc.split_pattern(texts.fill_null(""), "\n")
        self.texts = line_lists.flatten()
        self.bounds = line_lists.offsets.to_numpy()
        self.document_of = offsets_to_segment_ids(self.bounds)
        self.words = WordSpans(self.texts)
        word_bytes = segment_sums(
            self.words.ends - self.words.starts, self.words.bounds
        )
        self.word_chars = word_bytes - self._count(self.words.data >> 6 == 0b10)

    def _count(self, byte_mask: np.ndarray) -> np.ndarray:
        return np.diff(
            np.searchsorted(np.flatnonzero(byte_mask), self.words.text_bounds)
        )

    def count_of(self, characters: bytes) -> np.ndarray:
        """Count occurrences of the given ASCII characters in each line."""
        lookup_table = bytes(value in characters for value in range(256))
        return self._count(
            np.frombuffer(self.words.data.tobytes().translate(lookup_table), bool)
        )

    def matches(self, pattern: str) -> np.ndarray:
        """Return a mask of the lines that contain a match for the regex."""
        return pc.match_substring_regex(self.texts, pattern).to_numpy(
            zero_copy_only=False
        )

    def repeated(self) -> np.ndarray:
        """Return a mask of the non-blank lines that duplicate an earlier line in the same document."""
        keys = (
            self.document_of * len(self.texts)
            + self.texts.dictionary_encode().indices.to_numpy()
        )
        is_duplicate = self.words.counts > 0
        is_duplicate[np.unique(keys, return_index=True)[1]] = False
        return is_duplicate

    def per_document(self, values: np.ndarray) -> np.ndarray:
        """Sum per-line values by document."""
        return segment_sums(values, self.bounds)


def _fails_punctuation(lines: _DocumentLines, rules: QualityRules) -> np.ndarray:
    noise_counts = lines.count_of(NOISE_CHARS)
    is_noisy = (noise_counts >= rules.min_noise_marks) & (
        noise_counts > rules.max_noise_share * lines.word_chars
    )
    return (lines.words.counts > 0) & (is_noisy | ~lines.matches(SENTENCE_END_PATTERN))


def _is_navigation(lines: _DocumentLines, rules: QualityRules) -> np.ndarray:
    separator_counts = pc.count_substring_regex(
        lines.texts, MENU_SEPARATOR_PATTERN
    ).to_numpy()
    min_separators = np.maximum(
        rules.min_menu_separators, rules.min_separator_share * lines.words.counts
    )
    return (separator_counts >= min_separators) | lines.matches(MENU_LINE_PATTERN)


def _is_boilerplate(
    lines: _DocumentLines, is_duplicate: np.ndarray, rules: QualityRules
) -> np.ndarray:
    is_notice = (lines.words.counts <= rules.max_notice_words) & lines.matches(
        NOTICE_PATTERN
    )
    return is_notice | (
        is_duplicate & (lines.words.counts >= rules.min_repeated_line_words)
    )


def _count_repeated_words(lines: _DocumentLines) -> np.ndarray:
    """Count the words in each document that are covered by an n-gram occurring more than once in that document."""
    doc_indices = lines.document_of[lines.words.text_of]
    ngram_hashes = window_hashes(lines.words.hashes(), REPEAT_WINDOW)
    starts = np.flatnonzero(
        doc_indices[: len(ngram_hashes)] == doc_indices[REPEAT_WINDOW - 1 :]
    )
    keys = ngram_hashes[starts] + mix_hash64(doc_indices[starts])
    order = np.argsort(keys)
    equal_to_next = np.flatnonzero(np.diff(keys[order]) == 0)
    repeat_starts = starts[order[np.concatenate((equal_to_next, equal_to_next + 1))]]
    return segment_sums(
        range_coverage_mask(
            repeat_starts, repeat_starts + REPEAT_WINDOW, len(doc_indices)
        ),
        lines.words.bounds[lines.bounds],
    )


def _evaluate_texts(texts: pa.Array, rules: QualityRules) -> BatchColumns:
    lines = _DocumentLines(texts)
    is_duplicate = lines.repeated()
    failure_masks = (
        _fails_punctuation(lines, rules),
        _is_navigation(lines, rules),
        _is_boilerplate(lines, is_duplicate, rules),
    )
    failed = np.logical_or.reduce(failure_masks)
    clean_lines = build_list_array(
        counts_to_offsets(~failed)[lines.bounds],
        lines.texts.filter(~failed).cast(pa.string()),
    )

    n_words = lines.per_document(lines.words.counts)
    word_chars = lines.per_document(lines.word_chars)
    n_repeat_words = _count_repeated_words(lines)
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )
    lost_share = lines.per_document(lines.word_chars * failed) / np.maximum(
        word_chars, 1
    )
    return (
        n_words,
        word_chars,
        lines.per_document(lines.count_of(SYMBOL_CHARS)),
        lines.per_document(is_duplicate),
        n_repeat_words,
        base_failed,
        ~base_failed & (lost_share <= rules.max_lost_share),
        *map(lines.per_document, failure_masks),
        lost_share,
        pc.binary_join(clean_lines, "\n"),
    )
