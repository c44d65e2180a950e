"""Substring deduplication using Aho-Corasick automata built from repeated phrases.

1. Assign each sliding window of words an *anchor* (a minimizer): the minimum hash of the shorter n-grams it contains.
   Identical windows have the same anchor, so a window can only be a duplicate if its anchor occurs at least twice.
   Adjacent windows usually share an anchor, so only about one row per eleven words has to be counted.
2. Map each anchor to its ``home``, the lowest id of the documents that contain it. Split documents into *segments*
   of consecutive windows with the same home and shard them by home, which co-locates all copies of a passage.
   Oversized homes are salted across shards, and window fingerprints identify the duplicates that span those shards.
3. In each shard, identify the repeated passages, compile them into Aho-Corasick automata and scan the shard's
   segments to locate every occurrence.

Text is only sent to the automata that can match it, so the total work is linear in the corpus size.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorevane.functions.sql import exprs, quote
from scorevane.llm.arrays import (
    build_binary_array,
    counts_to_offsets,
    range_coverage_mask,
    expand_ranges,
    build_list_array,
    chunk_by_weight,
    find_run_offsets,
    segment_sums,
)
from scorevane.llm.batches import BatchColumns, map_text_batches, with_text_columns
from scorevane.llm.rows import DOCUMENT_KEY, join_group_aggregates, select_with_key
from scorevane.llm.words import WordSpans, window_hashes
from scorevane.operators.layout import broadcast_if_small
from scorevane.workspace import store_with_metrics, stored

# An automaton uses about 80 bytes of memory per phrase character.
AUTOMATON_CHARS = 1 << 20
# A phrase of a few hundred thousand characters overflows the automaton's stack. To bound phrase length, cap the number
# of windows per segment (consecutive segments overlap) and replace very long words with their digests.
STRETCH_WINDOWS, LONGEST_WORD = 512, 64

REMOVAL_SCHEMA = "text STRING, n_words BIGINT, n_removed BIGINT, removed_spans ARRAY<STRUCT<start: INT, end: INT>>"


@dataclass(frozen=True)
class PassageSettings:
    """``window`` is the minimum passage length in words. ``shard_bytes`` does not affect the result."""

    window: int = 35
    shard_bytes: int = 1 << 20

    @property
    def anchor_words(self) -> int:
        """Anchor length in words. Longer anchors repeat less often by chance; shorter ones cover more windows."""
        return max(1, round(self.window * 0.4))


def remove_repeated_passages(
    documents: DataFrame, settings: PassageSettings = PassageSettings()
) -> DataFrame:
    """Remove from ``text`` every word covered by a window that occurs more than once in the corpus.

    All occurrences are removed, including repeats within a document. Duplicates are detected on the original input.
    Adds ``n_words`` (before removal), ``n_removed`` and ``removed_spans`` (half-open ranges of word indices). Each
    word is removed together with its trailing whitespace; the rest of the text is unchanged.

    Null text stays null and has zero words. Long texts are not truncated. ``doc_id`` may be null or duplicated; each
    row is treated as a separate document, so duplicate rows match each other. Empty input returns no rows. Other
    columns pass through unless their names collide with an output column.
    """
    occurrences = locate_occurrences(documents, settings)
    spans = occurrences.groupBy(*DOCUMENT_KEY).agg(
        F.expr("collect_list(struct(start, end)) AS spans")
    )
    passthrough_cols = documents.drop(
        "text", "n_words", "n_removed", "removed_spans"
    ).columns
    keyed_df = select_with_key(
        documents,
        DOCUMENT_KEY,
        "text",
        f"struct({', '.join(map(quote, passthrough_cols))}) AS input",
    )
    keyed_df = keyed_df.join(spans.hint("shuffle_hash"), list(DOCUMENT_KEY), "left")
    return with_text_columns(keyed_df, _remove_spans, REMOVAL_SCHEMA).select(
        "input.*", "text", "n_words", "n_removed", "removed_spans"
    )


def locate_occurrences(documents: DataFrame, settings: PassageSettings) -> DataFrame:
    """Return the document key and the word ranges (``start``, ``end``) that exactly cover the repeated windows."""
    segments, metrics = store_with_metrics(
        _find_candidate_segments(documents, settings), "sum(bytes) AS bytes"
    )
    segments = _assign_shards(segments, metrics["bytes"] or 0, settings.shard_bytes)
    cross_shard_df = _find_cross_shard_windows(
        segments.filter("divided"), settings.window
    )

    def locate_in_shard(
        shard_rows: pa.Table, cross_shard_windows: pa.Table
    ) -> pa.Table:
        shard = _SegmentShard(shard_rows["text"].combine_chunks(), settings.window)
        starts, ends = shard.occurrences(cross_shard_windows["fingerprint"].to_numpy())
        segment_idx, starts, ends = _merge_marked_spans(
            shard.words, range_coverage_mask(starts, ends, len(shard.words))
        )
        offset = shard_rows["start"].to_numpy()[segment_idx]
        span_columns = {
            "start": (offset + starts).astype(np.int32),
            "end": (offset + ends).astype(np.int32),
        }
        return pa.table(
            {name: shard_rows[name].take(segment_idx) for name in DOCUMENT_KEY}
            | span_columns
        )

    shards = segments.select("shard", *DOCUMENT_KEY, "start", "text").groupBy("shard")
    return shards.cogroup(cross_shard_df.groupBy("shard")).applyInArrow(
        locate_in_shard, "id BIGINT, variant INT, start INT, end INT"
    )


def _find_candidate_segments(
    documents: DataFrame, settings: PassageSettings
) -> DataFrame:
    """Return possibly duplicated segments: document key, ``home``, word offset ``start`` and single-spaced ``text``."""
    texts = select_with_key(documents, DOCUMENT_KEY, "text")
    schema = "id BIGINT, variant INT, anchor BIGINT, first INT, windows INT"
    anchors = stored(
        map_text_batches(texts, lambda batch: _extract_anchors(batch, settings), schema)
    )
    anchor_stats = anchors.groupBy("anchor").agg(
        *exprs("min(id) AS home", "count(*) AS seen")
    )
    candidates = join_group_aggregates(
        anchors,
        anchor_stats.filter("seen > 1").drop("seen").hint("shuffle_hash"),
        "anchor",
    )
    candidates = candidates.groupBy(*DOCUMENT_KEY).agg(
        F.expr("sort_array(collect_set(struct(first, windows, home))) AS candidates")
    )
    return map_text_batches(
        texts.join(stored(candidates).hint("shuffle_hash"), list(DOCUMENT_KEY)),
        lambda batch: _extract_segments(batch, settings.window),
        "id BIGINT, variant INT, home BIGINT, start INT, bytes BIGINT, text BINARY",
    )


def _extract_anchors(batch: pa.RecordBatch, settings: PassageSettings) -> BatchColumns:
    """Return one row per anchor occurrence, with the first window and the number of windows that share it."""
    words = WordSpans(batch["text"])
    min_hashes = window_hashes(words.hashes(), settings.anchor_words)
    min_positions = np.arange(len(min_hashes), dtype=np.int32)
    width = 1
    ngrams_per_window = settings.window - settings.anchor_words + 1
    while width < ngrams_per_window:
        step = min(width, ngrams_per_window - width)
        min_positions = np.where(
            min_hashes[step:] < min_hashes[:-step],
            min_positions[step:],
            min_positions[:-step],
        )
        min_hashes = np.minimum(min_hashes[step:], min_hashes[:-step])
        width += step
    window_starts = words.window_starts(settings.window)
    run_offsets = find_run_offsets(min_positions[window_starts])
    first_window = window_starts[run_offsets[:-1]]
    row_idx = words.text_of[first_window]
    key_columns = [batch[name].take(row_idx) for name in DOCUMENT_KEY]
    return (
        *key_columns,
        min_hashes[first_window].view(np.int64),
        first_window - words.bounds[row_idx],
        np.diff(run_offsets),
    )


def _extract_segments(batch: pa.RecordBatch, window: int) -> BatchColumns:
    row_idx = batch["candidates"].value_parent_indices().to_numpy()
    first_window, window_counts, home = (
        field.to_numpy() for field in batch["candidates"].flatten().flatten()
    )
    run_offsets = find_run_offsets(
        row_idx,
        home,
        first_window - counts_to_offsets(window_counts)[:-1],
        first_window // STRETCH_WINDOWS,
    )
    row_idx, home, start = (
        row_idx[run_offsets[:-1]],
        home[run_offsets[:-1]],
        first_window[run_offsets[:-1]],
    )
    end = start + segment_sums(window_counts, run_offsets) + window - 1
    words = [
        _hash_long_words(text)
        for text in batch["text"].cast(pa.large_binary()).to_pylist()
    ]
    texts = [
        b" ".join(words[r][s:e])
        for r, s, e in zip(row_idx.tolist(), start.tolist(), end.tolist())
    ]
    return (
        *(batch[name].take(row_idx) for name in DOCUMENT_KEY),
        home,
        start,
        list(map(len, texts)),
        texts,
    )


def _hash_long_words(text: bytes) -> list[bytes]:
    words = text.split()
    if max(map(len, words), default=0) <= LONGEST_WORD:
        return words
    # 0xFF never appears in valid UTF-8, so a prefixed digest cannot collide with a real word.
    return [
        (
            b"\xff" + hashlib.sha256(word).hexdigest().encode()
            if len(word) > LONGEST_WORD
            else word
        )
        for word in words
    ]


def _assign_shards(
    segments: DataFrame, total_bytes: int, shard_bytes: int
) -> DataFrame:
    """Add ``shard`` and a ``divided`` flag for segments whose home is too large for one shard and is salted."""
    home_splits = segments.groupBy("home").agg(
        F.expr(f"ceil(sum(bytes) / {shard_bytes / 2}) AS parts")
    )
    num_shards = max(
        math.ceil(total_bytes / shard_bytes),
        segments.sparkSession.sparkContext.defaultParallelism,
    )
    salt_expr = "pmod(xxhash64(id, variant, start), coalesce(parts, 1))"
    return segments.join(
        broadcast_if_small(home_splits.filter("parts > 1")), "home", "left"
    ).selectExpr(
        "*",
        f"pmod(xxhash64(home, {salt_expr}), {num_shards}) AS shard",
        "parts IS NOT NULL AS divided",
    )


def _find_cross_shard_windows(segments: DataFrame, window: int) -> DataFrame:
    """Return ``shard`` and ``fingerprint`` for repeated windows that may occur only once within that shard."""

    def count_fingerprints(batch: pa.RecordBatch) -> BatchColumns:
        words = WordSpans(batch["text"])
        starts = words.window_starts(window)
        fingerprints = window_hashes(words.hashes(), window)[starts].view(np.int64)
        rows = batch.select(["shard", "home"]).take(words.text_of[starts])
        rows = pa.table(rows).append_column("fingerprint", pa.array(fingerprints))
        counts = rows.group_by(rows.column_names, use_threads=False).aggregate(
            [([], "count_all")]
        )
        return [column.combine_chunks() for column in counts.columns]

    partitioned_df = (
        segments.select("shard", "home", "text")
        .repartition("shard")
        .sortWithinPartitions("shard", "home")
    )
    counts = stored(
        map_text_batches(
            partitioned_df,
            count_fingerprints,
            "shard BIGINT, home BIGINT, fingerprint BIGINT, seen BIGINT",
        )
    )
    repeated_df = (
        counts.groupBy("home", "fingerprint")
        .agg(F.sum("seen").alias("total"))
        .filter("total > 1")
    )
    return (
        counts.filter("seen = 1")
        .join(repeated_df, ["home", "fingerprint"], "semi")
        .select("shard", "fingerprint")
    )


class _SegmentShard:
    """Finds repeated passages in the single-spaced segments of one shard."""

    def __init__(self, texts: pa.Array, window: int):
        self.words, self.window = WordSpans(texts), window
        # Latin-1 gives one character per byte. Pad with spaces so phrases only match whole words within one segment.
        text = self.words.data.tobytes().decode("latin-1")
        offsets = self.words.text_bounds.tolist()
        self.stream = "".join(
            f" {text[start:end]} " for start, end in zip(offsets, offsets[1:])
        )
        self.space_before = self.words.starts + 2 * self.words.text_of
        self.space_after = self.words.ends + 2 * self.words.text_of + 1

    def passages(
        self, cross_shard_fingerprints: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start word, length and required local match count of the phrases covering all repeated windows.

        Two windows are merged into a phrase only if they always occur together. Every occurrence of a
        window is therefore part of its full phrase, so matching whole phrases has no false negatives.
        """
        starts = self.words.window_starts(self.window)
        fingerprints = window_hashes(self.words.hashes(), self.window)[starts].view(
            np.int64
        )
        unique_fingerprints, first_idx, window_ids, counts = np.unique_all(fingerprints)
        is_cross_shard = np.isin(unique_fingerprints, cross_shard_fingerprints)

        next_ids = np.append(np.where(np.diff(starts) == 1, window_ids[1:], -1), -1)
        merges_with_next = (next_ids[first_idx] >= 0) & (
            counts == counts[next_ids[first_idx]]
        )
        merges_with_next[window_ids[next_ids != next_ids[first_idx][window_ids]]] = (
            False
        )

        repeated_idx = np.sort(first_idx[(counts > 1) | is_cross_shard])
        break_counts = counts_to_offsets(~merges_with_next[window_ids[repeated_idx]])[
            :-1
        ]
        run_offsets = find_run_offsets(
            repeated_idx - np.arange(len(repeated_idx)), break_counts
        )
        first_windows = repeated_idx[run_offsets[:-1]]
        return (
            starts[first_windows],
            np.diff(run_offsets) + self.window - 1,
            np.minimum(counts[window_ids[first_windows]], 2),
        )

    def occurrences(
        self, cross_shard_fingerprints: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the word ranges where the automata match a repeated passage."""
        first_words, lengths, min_matches = self.passages(cross_shard_fingerprints)
        matches = np.array(
            list(self._matches(first_words, first_words + lengths - 1)), np.int64
        ).reshape(-1, 2)
        # Fingerprints can collide, so confirm each candidate passage by counting exact text matches.
        is_confirmed = (
            np.bincount(matches[:, 1], minlength=len(first_words)) >= min_matches
        )
        last_chars, phrase_ids = matches[is_confirmed[matches[:, 1]]].T
        ends = np.searchsorted(self.space_after, last_chars) + 1
        return ends - lengths[phrase_ids], ends

    def _matches(
        self, first_words: np.ndarray, last_words: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        starts = self.space_before[first_words]
        ends = self.space_after[last_words] + 1
        for chunk in chunk_by_weight(ends - starts, AUTOMATON_CHARS):
            automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
            for phrase_id in range(chunk.start, chunk.stop):
                automaton.add_word(
                    self.stream[starts[phrase_id] : ends[phrase_id]], phrase_id
                )
            automaton.make_automaton()
            yield from automaton.iter(self.stream)


def _merge_marked_spans(
    words: WordSpans, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge consecutive marked words into spans and return each span's text index, start and end within that text."""
    positions = np.flatnonzero(mask)
    run_offsets = find_run_offsets(
        positions - np.arange(len(positions)), words.text_of[positions]
    )
    first_word = positions[run_offsets[:-1]]
    text_idx = words.text_of[first_word]
    return (
        text_idx,
        first_word - words.bounds[text_idx],
        first_word - words.bounds[text_idx] + np.diff(run_offsets),
    )


def _remove_spans(batch: pa.RecordBatch) -> BatchColumns:
    words = WordSpans(batch["text"])
    offset = words.bounds[batch["spans"].value_parent_indices().to_numpy()]
    starts, ends = (
        field.to_numpy() + offset for field in batch["spans"].flatten().flatten()
    )
    row_idx, starts, ends = _merge_marked_spans(
        words, range_coverage_mask(starts, ends, len(words))
    )
    span_offsets = np.searchsorted(row_idx, np.arange(len(batch) + 1))

    start_byte = words.starts[words.bounds[row_idx] + starts]
    next_word_byte = np.append(words.starts, len(words.data))[
        words.bounds[row_idx] + ends
    ]
    removed_lengths = (
        np.minimum(next_word_byte, words.text_bounds[row_idx + 1]) - start_byte
    )
    remaining_data = np.delete(words.data, expand_ranges(start_byte, removed_lengths))
    texts = build_binary_array(
        words.text_bounds - counts_to_offsets(removed_lengths)[span_offsets],
        remaining_data,
        pa.string(),
    )
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    texts = pc.if_else(batch["text"].is_valid(), texts, None)
    return (
        texts,
        words.counts,
        segment_sums(ends - starts, span_offsets),
        build_list_array(span_offsets, spans),
    )
