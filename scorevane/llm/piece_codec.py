"""Encoding and decoding for SentencePiece BPE models, using dynamic programming over text prefixes.

A sequence of pieces is a valid BPE encoding if and only if every adjacent pair is *compatible*: running BPE on
their concatenation returns the same two pieces. Each prefix of a text therefore has a unique last piece, the one
that ends there and is compatible with the last piece of the preceding prefix. An automaton finds the candidate
pieces ending at each position, the prefix table stores the compatible one, and backtracking recovers the token ids.
"""

import functools
import itertools
import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from scorevane.llm.arrays import (
    build_binary_array,
    counts_to_offsets,
    get_binary_buffers,
    range_coverage_mask,
    expand_ranges,
    find_run_offsets,
)
from scorevane.llm.batches import BatchColumns, with_text_columns
from scorevane.llm.piece_automaton import NO_PIECE, PieceAutomaton, to_code_points
from scorevane.llm.tokenizer_files import read_tokenizer

SPACE_MARK = "▁"
TOKEN_ID_DTYPE = np.dtype("<u4")
# The lowest code points that need one, two, three and four bytes in UTF-8.
UTF8_LENGTH_THRESHOLDS = (0, 0x80, 0x800, 0x10000)
# Few segments are longer than this, so their remaining prefix table entries are filled in a scalar loop.
MAX_VECTORISED_DEPTH = 64
# Number of slots (a prime) in each worker's cache of pair compatibility results.
PAIR_CACHE_SIZE = 4_000_037

_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "�")


def encode_pieces(
    documents: DataFrame,
    model: str,
    add_bos: bool = True,
    add_eos: bool = True,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize ``text`` and add ``ids`` and ``n_tokens``. With ``round_trip``, also add the ``decoded`` text.

    ``ids`` is a binary column of little-endian uint32 values, the format that training data loaders memory-map; read
    it with ``numpy.frombuffer(ids, "<u4")``. Each text is encoded in full and independently, without a shuffle; null
    is treated as empty. The output has one row per input row, so empty input gives empty output. Other columns pass
    through unless an output column has the same name.
    """
    get_codec = _broadcast_codec(documents.sparkSession, model)

    def encode_batch(batch: pa.RecordBatch) -> BatchColumns:
        ids = get_codec().encode(batch["text"].to_pylist(), add_bos, add_eos)
        columns = [ids, pc.binary_length(ids).to_numpy() // TOKEN_ID_DTYPE.itemsize]
        return (
            [*columns, list(map(get_codec().decode, ids.to_pylist()))]
            if round_trip
            else columns
        )

    return with_text_columns(
        documents,
        encode_batch,
        "ids BINARY, n_tokens BIGINT" + ", decoded STRING" * round_trip,
    )


def decode_pieces(encoded_df: DataFrame, model: str) -> DataFrame:
    """Decode ``ids``, as packed by ``encode_pieces``, into a ``decoded`` column. Null decodes to an empty string."""
    get_codec = _broadcast_codec(encoded_df.sparkSession, model)

    def decode_batch(batch: pa.RecordBatch) -> BatchColumns:
        return [[get_codec().decode(ids or b"") for ids in batch["ids"].to_pylist()]]

    return with_text_columns(encoded_df, decode_batch, "decoded STRING", text="ids")


def _broadcast_codec(spark: SparkSession, model: str) -> Callable[[], "PieceCodec"]:
    """Broadcast the model and return a codec getter for use in tasks.

    Workers cache broadcast values, so the codec is built only once per worker.
    """
    model_broadcast: Broadcast = spark.sparkContext.broadcast(
        {"model": read_tokenizer(spark, model)}
    )

    def get_codec() -> PieceCodec:
        if "codec" not in model_broadcast.value:
            model_broadcast.value["codec"] = PieceCodec(model_broadcast.value["model"])
        return model_broadcast.value["codec"]

    return get_codec


class PieceCodec:
    """Encoder and decoder for a BPE model with byte fallback and no user-defined pieces.

    The ``sentencepiece`` library is used only to read the model and normalise text.
    """

    def __init__(self, model: bytes):
        self.model = processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        piece_ids = range(processor.get_piece_size())
        self.pieces = [processor.id_to_piece(piece_id) for piece_id in piece_ids]
        byte_ids = {
            int(self.pieces[piece_id][1:-1], 16): piece_id
            for piece_id in filter(processor.is_byte, piece_ids)
        }
        if len(byte_ids) != 256 or any(map(processor.is_unused, piece_ids)):
            raise ValueError(
                "Only BPE models with byte fallback and without unused pieces are supported."
            )
        self.byte_ids = np.array([byte_ids[value] for value in range(256)])
        self.is_control = np.array(
            [processor.is_control(piece_id) for piece_id in piece_ids]
        )
        reserved_ids = {
            *byte_ids.values(),
            *np.flatnonzero(self.is_control).tolist(),
            processor.unk_id(),
        }
        vocab = {
            self.pieces[piece_id]: piece_id
            for piece_id in piece_ids
            if piece_id not in reserved_ids
        }
        self.ranks = {
            piece: -processor.get_score(piece_id) for piece, piece_id in vocab.items()
        }

        self.merges = {
            piece_id: steps
            for piece, piece_id in vocab.items()
            if (steps := self._merge_steps(piece))
        }
        self.automaton = PieceAutomaton(
            {self.pieces[piece_id]: piece_id for piece_id in self.merges}
        )
        # The extra last entry is the length for ``NO_PIECE``, which represents a single character.
        self.lengths = np.array([*map(len, self.pieces), 1])
        self.within_words = not any(
            SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in vocab
        )
        self.known_pairs = np.full(PAIR_CACHE_SIZE, -1)

        surfaces = {
            piece_id: piece.replace(SPACE_MARK, " ").encode()
            for piece, piece_id in vocab.items()
        }
        surfaces |= {piece_id: bytes([value]) for value, piece_id in byte_ids.items()}
        surfaces[processor.unk_id()] = processor.decode([processor.unk_id()]).encode()
        self.surfaces = pa.array(
            [surfaces.get(piece_id, b"") for piece_id in piece_ids], pa.large_binary()
        )
        self.drops_first_space = processor.normalize("a") != "a"

    def _merge_steps(self, piece: str) -> list[tuple[float, str, str]] | None:
        """Return the BPE merges that build a piece, each as its rank and the first and last symbols before the merge.

        A final step with infinite rank represents the complete piece. Return None if BPE cannot produce the piece.
        """
        symbols, steps = list(piece), []
        while len(symbols) > 1:
            pairs = enumerate(itertools.pairwise(symbols))
            rank, index = min(
                (self.ranks.get(left + right, math.inf), index)
                for index, (left, right) in pairs
            )
            if rank == math.inf:
                return None
            steps.append((rank, symbols[0], symbols[-1]))
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        return [*steps, (math.inf, piece, piece)]

    def _compatible(self, left_id: int, right_id: int) -> bool:
        """Replay both pieces' merges in rank order and check that no merge across their boundary takes priority."""
        left_steps = iter(self.merges[left_id])
        right_steps = iter(self.merges[right_id])
        (left_rank, _, left_symbol), (right_rank, right_symbol, _) = next(
            left_steps
        ), next(right_steps)
        while True:
            # Rank ties go to the leftmost merge.
            boundary_rank = self.ranks.get(left_symbol + right_symbol, math.inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if right_rank < left_rank:
                right_rank, right_symbol, _ = next(right_steps)
            elif left_rank < math.inf:
                left_rank, _, left_symbol = next(left_steps)
            else:
                return True

    def _all_compatible(
        self, left_ids: np.ndarray, right_ids: np.ndarray
    ) -> np.ndarray:
        """Check each pair for compatibility. A cache slot stores the pair's key with the result in the lowest bit."""
        pair_keys = left_ids * len(self.pieces) + right_ids
        entries = self.known_pairs[pair_keys % PAIR_CACHE_SIZE]
        if (is_miss := entries >> 1 != pair_keys).any():
            new_keys, inverse = np.unique(pair_keys[is_miss], return_inverse=True)
            new_entries = [
                2 * key + self._compatible(*divmod(key, len(self.pieces)))
                for key in new_keys.tolist()
            ]
            self.known_pairs[new_keys % PAIR_CACHE_SIZE], entries[is_miss] = (
                new_entries,
                np.array(new_entries)[inverse],
            )
        return entries & 1 == 1

    def prefix_table(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the last piece of each prefix of a normalised text and a boundary mask, both indexed by prefix length.

        A boundary is a position that no piece can span. The segments between boundaries are independent, so the
        computation is vectorised across them.
        """
        ends, piece_ids = self.automaton.matches(text)
        positions = np.arange(len(text) + 1)
        is_boundary = ~range_coverage_mask(
            ends - self.lengths[piece_ids] + 1, ends, len(positions)
        )
        depth = positions - np.maximum.accumulate(positions * is_boundary)
        depth = depth.astype(np.min_scalar_type(depth.max()))[ends - 1]

        last_piece = np.full(len(positions), NO_PIECE)
        order = np.argsort(depth, kind="stable")
        order, deep_matches = np.split(
            order, [np.count_nonzero(depth < MAX_VECTORISED_DEPTH)]
        )
        for low, high in itertools.pairwise(find_run_offsets(depth[order]).tolist()):
            end = ends[order[low:high]]
            piece_id = piece_ids[order[low:high]]
            start = end - self.lengths[piece_id]
            is_valid = is_boundary[start] | (last_piece[start] == NO_PIECE)
            to_check = np.flatnonzero(~is_valid)
            is_valid[to_check] = self._all_compatible(
                last_piece[start[to_check]], piece_id[to_check]
            )
            valid_indices = np.flatnonzero(is_valid)
            last_piece[end[valid_indices]] = piece_id[valid_indices]

        table = memoryview(last_piece)
        is_compatible = functools.lru_cache(1 << 16)(self._compatible)
        for end, piece_id in zip(
            memoryview(ends[deep_matches]), memoryview(piece_ids[deep_matches])
        ):
            previous_id = table[end - len(self.pieces[piece_id])]
            if previous_id == NO_PIECE or is_compatible(previous_id, piece_id):
                table[end] = piece_id
        return last_piece, is_boundary

    def _ids(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Backtrack through a normalised text's prefix table and return its ids and cumulative id count per prefix."""
        last_piece, is_boundary = self.prefix_table(text)
        counts = np.zeros(len(last_piece), int)
        ends = np.flatnonzero(is_boundary)[1:]
        while len(ends):
            counts[ends] = 1
            ends = ends - self.lengths[last_piece[ends]]
            ends = ends[~is_boundary[ends]]
        # Byte fallback: encode out-of-vocabulary characters as their UTF-8 bytes.
        oov_ends = np.flatnonzero((counts > 0) & (last_piece == NO_PIECE))
        oov_code_points = to_code_points(text)[oov_ends - 1]
        counts[oov_ends] = np.searchsorted(
            UTF8_LENGTH_THRESHOLDS, oov_code_points, "right"
        )
        ids = last_piece.repeat(counts)
        ids[ids == NO_PIECE] = self.byte_ids[
            np.frombuffer(
                oov_code_points.tobytes().decode("utf-32-le").encode(), np.uint8
            )
        ]
        return ids.astype(TOKEN_ID_DTYPE), counts.cumsum()

    def _words(self, texts: list[str | None]) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Normalise and split the texts, returning the dictionary-encoded words and each text's offsets into them.

        Texts are split before each run of spaces, but only if no piece in the vocabulary can span such a split.
        """
        data, offsets = get_binary_buffers(
            pa.array([self.model.normalize(text or "") for text in texts], pa.string())
        )
        first, second, third = SPACE_MARK.encode()
        space_starts = np.flatnonzero(
            (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
        )
        is_split = np.zeros(len(data) + 1, bool)
        is_split[space_starts], is_split[space_starts + 3], is_split[offsets] = (
            self.within_words,
            False,
            True,
        )
        word_offsets = np.flatnonzero(is_split)
        return build_binary_array(
            word_offsets, data, pa.string()
        ).dictionary_encode(), np.searchsorted(word_offsets, offsets)

    def encode(
        self, texts: list[str | None], add_bos: bool = False, add_eos: bool = False
    ) -> pa.BinaryArray:
        """Return the packed token ids of each text. Each distinct word in the batch is encoded only once."""
        words, text_offsets = self._words(texts)
        # No piece contains a literal space, so it is a safe word separator.
        ids, id_offsets = self._ids(" ".join(words.dictionary.to_pylist()))
        char_offsets = counts_to_offsets(
            pc.utf8_length(words.dictionary).to_numpy() + 1
        )
        starts, ends = (
            id_offsets[positions][words.indices.to_numpy()]
            for positions in (char_offsets[:-1], char_offsets[1:] - 1)
        )
        packed_ids = build_binary_array(
            counts_to_offsets(ends - starts)[text_offsets] * TOKEN_ID_DTYPE.itemsize,
            ids[expand_ranges(starts, ends - starts)],
        )
        bos = np.array([self.model.bos_id()] * add_bos, TOKEN_ID_DTYPE)
        eos = np.array([self.model.eos_id()] * add_eos, TOKEN_ID_DTYPE)
        return pc.binary_join_element_wise(
            bos.tobytes(), packed_ids, eos.tobytes(), b""
        )

    def decode(self, packed_ids: bytes) -> str:
        """Decode packed token ids. Control tokens are dropped, and each invalid UTF-8 byte becomes U+FFFD."""
        ids = np.frombuffer(packed_ids, TOKEN_ID_DTYPE)
        data, offsets = get_binary_buffers(self.surfaces.take(ids))
        is_control = self.is_control[ids]
        text = "".join(
            _text(part.tobytes()) for part in np.split(data, offsets[:-1][is_control])
        )
        has_leading_space = text and self.pieces[ids[is_control.argmin()]].startswith(
            SPACE_MARK
        )
        return text[1:] if has_leading_space and self.drops_first_space else text


def _text(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )
