"""Helpers for locating and reading tokenizer files."""

import os

from pyspark.sql import SparkSession

from scorevane.sources.files import read_bytes

# Models are broadcast to every executor, so their size is capped.
MAX_MODEL_BYTES = 64 * 1024 * 1024


def read_tokenizer(spark: SparkSession, name_or_path: str) -> bytes:
    """Read a tokenizer from any path Spark can access. A bare file name is resolved against ``$TOKENIZER_DIR``."""
    if "/" in name_or_path:
        return read_bytes(spark, name_or_path, MAX_MODEL_BYTES)
    if not (tokenizer_dir := os.environ.get("TOKENIZER_DIR")):
        raise ValueError(
            f"Give the path of {name_or_path}, or name its folder in TOKENIZER_DIR."
        )
    tokenizer_dir = (
        tokenizer_dir
        if "://" in tokenizer_dir
        else f"file://{os.path.abspath(tokenizer_dir)}"
    )
    return read_bytes(spark, f"{tokenizer_dir}/{name_or_path}", MAX_MODEL_BYTES)


def splits_at_spaces(config: dict) -> bool:
    """Return whether the tokenizer always starts a new token at a space following a word, regardless of context."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not any(
            " " in token["content"] or token["rstrip"]
            for token in config.get("added_tokens", [])
        )
    )
