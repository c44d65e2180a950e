"""Tokenizers whose tokens map to bytes of the input text, so that every token has a byte offset."""

import json
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers

from scorevane.functions.text import WHITE_SPACE
from scorevane.llm.arrays import get_binary_buffers, find_run_offsets
from scorevane.llm.tokenizer_files import splits_at_spaces

# Mask of byte values that cannot be the last byte of a whitespace or control character.
IS_WORD_END_BYTE = ~np.isin(
    np.arange(256), [*range(32), *(space.encode()[-1] for space in WHITE_SPACE)]
)
# Approximate size of each run of words passed to the tokenizer library.
RUN_BYTES = 1024
SPACE_MARK = "\u2581"
# The pre-tokenization regex that byte-level tokenizers apply before BPE merges.
BYTE_LEVEL_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_ABOVE_TWO_BYTE_CHAR = re.compile("[^\x00-\u07ff]")

Encoder = Callable[[str], list[int]]


def _build_char_to_byte_map() -> dict[str, int]:
    """Map vocabulary characters to bytes. Printable Latin-1 bytes represent themselves; the rest start at U+0100."""
    printable = [byte for byte in range(256) if chr(byte).isprintable() and byte != 32]
    non_printable = sorted(set(range(256)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(non_printable)
    }


def _load_byte_level_bpe(model: bytes) -> tuple[list[bytes], bool, Encoder]:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = tokenizers.Tokenizer.from_buffer(model)
    config = json.loads(model)
    char_to_byte = _build_char_to_byte_map()
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True
    tokens = (
        tokenizer.id_to_token(token_id) or ""
        for token_id in range(max(tokenizer.get_vocab().values()) + 1)
    )
    token_bytes = [
        bytes(map(char_to_byte.get, t)) if char_to_byte.keys() >= set(t) else t.encode()
        for t in tokens
    ]

    def encode_with_hf(text: str) -> list[int]:
        return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    if not (splits_at_spaces(config) and _has_merges_in_id_order(config)):
        return token_bytes, splits_at_spaces(config), encode_with_hf
    # With merges in id order, tiktoken produces the same tokens several times faster. The two libraries may support
    # different Unicode versions, so use it only for normal-length words in long-established scripts (up to U+07FF).
    ranks = {
        token_bytes[token_id]: token_id
        for token_id in config["model"]["vocab"].values()
    }
    tiktoken_encoding = tiktoken.Encoding(
        "byte-level",
        pat_str=BYTE_LEVEL_SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )

    def encode(text: str) -> list[int]:
        use_fast_path = len(text) < 4 * RUN_BYTES and not _ABOVE_TWO_BYTE_CHAR.search(
            text
        )
        return (
            tiktoken_encoding.encode_ordinary(text)
            if use_fast_path
            else encode_with_hf(text)
        )

    return token_bytes, True, encode


def _has_merges_in_id_order(config: dict) -> bool:
    """Check that the tokenizer is plain BPE over all 256 bytes and that the remaining ids follow merge order."""
    model = config["model"]
    if (
        model.get("type", "BPE") != "BPE"
        or model.get("dropout")
        or "merges" not in model
    ):
        return False
    merged_ids = [
        model["vocab"].get("".join(merge).replace(" ", "")) for merge in model["merges"]
    ]
    only_special = all(token["special"] for token in config.get("added_tokens", []))
    has_all_bytes = model["vocab"].keys() >= _build_char_to_byte_map().keys()
    return (
        only_special
        and has_all_bytes
        and merged_ids == list(range(256, 256 + len(merged_ids)))
    )


def _load_sentencepiece(model: bytes) -> tuple[list[bytes], bool, Encoder]:
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    token_bytes = [
        (
            bytes.fromhex(piece[3:5])
            if processor.is_byte(token_id)
            else piece.replace(SPACE_MARK, " ").encode()
        )
        for token_id, piece in enumerate(
            processor.id_to_piece(list(range(len(processor))))
        )
    ]
    if (
        b"".join(token_bytes[token_id] for token_id in processor.encode(" a  "))
        != b"  a  "
    ):
        raise ValueError(
            "To be aligned, a SentencePiece model must add one space and keep all others."
        )
    splits_on_words = not any(b" " in token.lstrip(b" ") for token in token_bytes)
    # SentencePiece adds the leading space itself, unless the rest of the text is empty.
    return (
        token_bytes,
        splits_on_words,
        lambda text: processor.encode(text[1:]) or [processor.piece_to_id(SPACE_MARK)],
    )


class ByteTokenizer:
    """Wraps a byte-level BPE ``.json`` or SentencePiece model. Texts must start with a space; no special tokens.

    ``spellings`` maps each token id to its bytes. ``by_words`` is true if a space after a word always starts a new
    token, regardless of context, so that words can be encoded independently.
    """

    def __init__(self, model: bytes, is_json: bool):
        self.spellings, self.by_words, self._ids = (
            _load_byte_level_bpe(model) if is_json else _load_sentencepiece(model)
        )
        self._lengths = np.array(list(map(len, self.spellings)), np.int32)

    def encode(
        self, segments: pa.Array, are_words: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all segments in order, and each token's end offset in the concatenated bytes.

        A segment that does not round-trip produces no tokens. Words are batched, several per tokenizer call.
        """
        data, offsets = get_binary_buffers(segments)
        starts_new_run = (
            ~IS_WORD_END_BYTE[data[offsets[:-1] - 1]]
            if are_words
            else np.ones(len(segments), bool)
        )
        run_offsets = find_run_offsets(
            offsets[:-1] // RUN_BYTES, np.cumsum(starts_new_run)
        ).tolist()
        text = data.tobytes()
        chunks = [
            chunk
            for run in zip(run_offsets, run_offsets[1:])
            for chunk in self._spelled(text, offsets, *run)
        ]
        ids, end_offsets = zip(*chunks, (np.zeros(0, np.int32),) * 2)
        return np.concatenate(ids), np.concatenate(end_offsets)

    def _spelled(
        self, text: bytes, offsets: np.ndarray, start: int, end: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Encode a run of segments, bisecting recursively to isolate and skip those that do not round-trip."""
        run = text[offsets[start] : offsets[end]]
        ids = self._ids(run.decode())
        if b"".join(map(self.spellings.__getitem__, ids)) == run:
            ids = np.array(ids, np.int32)
            yield ids, int(offsets[start]) + self._lengths[ids].cumsum(dtype=np.int32)
        elif end - start > 1:
            yield from self._spelled(text, offsets, start, (start + end) // 2)
            yield from self._spelled(text, offsets, (start + end) // 2, end)
