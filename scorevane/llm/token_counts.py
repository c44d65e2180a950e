"""Token counting with a content-hash cache, so only texts not counted by an earlier run are tokenized."""

import hashlib
import json
import logging
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorevane.functions.text import WHITE_SPACE
from scorevane.llm.arrays import (
    build_binary_array,
    get_binary_buffers,
    chunk_by_weight,
    segment_sums,
)
from scorevane.llm.batches import BatchColumns, map_batches
from scorevane.llm.rows import DOCUMENT_KEY, select_with_key
from scorevane.llm.tokenizer_files import read_tokenizer, splits_at_spaces
from scorevane.operators.layout import broadcast_if_small
from scorevane.sources.files import exists
from scorevane.workspace import store_with_metrics, stored

log = logging.getLogger(__name__)

# SQL expressions that normalise ``text`` before it is hashed and tokenized.
NORMALISATIONS = {
    "exact": "coalesce(text, '')",
    "newlines": r"regexp_replace(coalesce(text, ''), '\\r\\n?', '\n')",
    "spaces": r"trim(regexp_replace(coalesce(text, ''), '\\s+', ' '))",
}
CACHE_SCHEMA = "digest BINARY, n_tokens BIGINT"

# Chunk size within which words are deduplicated before encoding, and batch size per tokenizer call.
SHARING_BYTES, CALL_BYTES = 16 << 20, 128 << 10


def count_tokens(
    documents: DataFrame, tokenizer: str, cache_dir: str, normalisation: str = "exact"
) -> DataFrame:
    """Return each row's ``doc_id``, the ``n_bytes`` and ``n_tokens`` of its ``text``, and a ``cache_hit`` flag.

    ``tokenizer`` is a ``.json`` file for the tokenizers library or a SentencePiece ``.model``. Texts are not
    truncated and no special tokens are added. The cache is a Parquet table in ``cache_dir``, keyed by the SHA-256
    of the normalised text and partitioned by a digest of the tokenizer file and library version. Each distinct
    cache miss is encoded once and appended; duplicate entries from concurrent runs are harmless.

    Null text is treated as empty. ``doc_id`` only selects which duplicate of a text is encoded, and may be null or
    non-unique. The output has one row per input row, so empty input gives empty output. Other columns are ignored.
    """
    spark = documents.sparkSession
    text_expr = NORMALISATIONS[normalisation]
    model = read_tokenizer(spark, tokenizer)
    is_json = tokenizer.endswith(".json")
    library = tokenizers if is_json else sentencepiece
    tokenizer_hash = hashlib.sha256(
        f"{library.__name__} {library.__version__} ".encode() + model
    ).hexdigest()
    cache_path = f"{cache_dir.rstrip('/')}/tokenizer={tokenizer_hash}"

    digest_expr = f"unhex(sha2({text_expr}, 256))"
    keys = select_with_key(
        documents,
        DOCUMENT_KEY,
        "doc_id",
        f"{digest_expr} AS digest",
        "bigint(octet_length(text)) AS n_bytes",
    )
    keys = stored(keys.fillna({"n_bytes": 0}))
    key_counts = keys.groupBy("digest", *DOCUMENT_KEY).agg(F.count("*").alias("rows"))
    distinct_digests = key_counts.groupBy("digest").agg(
        F.expr("min(struct(rows, id, variant)) AS first")
    )
    distinct_digests, metrics = store_with_metrics(
        distinct_digests.join(_read_cache(spark, cache_path), "digest", "left"),
        "count(*) AS texts",
        "count(n_tokens) AS hits",
        "count_if(n_tokens IS NULL AND first.rows > 1) AS repeated",
    )
    log.info("Token cache: %(hits)d of %(texts)d distinct texts are known.", metrics)

    counts = distinct_digests.filter("n_tokens IS NOT NULL").selectExpr(
        "digest", "n_tokens", "true AS cache_hit"
    )
    if metrics["hits"] < metrics["texts"]:
        misses = broadcast_if_small(
            distinct_digests.filter("n_tokens IS NULL").select("first.*")
        )
        uncached_docs = select_with_key(documents, DOCUMENT_KEY, "text").join(
            misses, list(DOCUMENT_KEY)
        )
        texts = uncached_docs.filter("rows = 1").select("text")
        if metrics["repeated"]:
            # Duplicate rows share a key, so deduplicate them by text. Only these texts are shuffled.
            texts = texts.union(
                uncached_docs.filter("rows > 1").select("text").distinct()
            )
        new_counts = stored(
            _count_text_tokens(
                texts.selectExpr(f"{digest_expr} AS digest", f"{text_expr} AS text"),
                model,
                is_json,
            )
        )
        new_counts.hint("rebalance").write.parquet(cache_path, mode="append")
        counts = counts.union(
            new_counts.distinct().selectExpr("*", "false AS cache_hit")
        )
    return keys.join(counts, "digest").select(
        "doc_id", "n_bytes", "n_tokens", "cache_hit"
    )


def _read_cache(spark: SparkSession, cache_path: str) -> DataFrame:
    cache_df = spark.read.schema(CACHE_SCHEMA).parquet(
        *[cache_path] * exists(spark, cache_path)
    )
    return cache_df.groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))


def _count_text_tokens(texts: DataFrame, model: bytes, is_json: bool) -> DataFrame:
    model_broadcast = texts.sparkSession.sparkContext.broadcast(model)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[BatchColumns]:
        counter = TokenCounter(model_broadcast.value, is_json)
        for batch in batches:
            for chunk in chunk_by_weight(
                np.diff(get_binary_buffers(batch["text"])[1]), SHARING_BYTES
            ):
                yield batch["digest"][chunk], counter.count(batch["text"][chunk])

    return map_batches(texts, count_partition, CACHE_SCHEMA)


class TokenCounter:
    """Counts tokens using tokenizers or SentencePiece, depending on the model format."""

    def __init__(self, model: bytes, is_json: bool):
        self.by_words = is_json and splits_at_spaces(json.loads(model))
        if is_json:
            # Spark already runs one task per core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            tokenizer = tokenizers.Tokenizer.from_buffer(model)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            self.encode = lambda texts: tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        else:
            processor = sentencepiece.SentencePieceProcessor(model_proto=model)
            self.encode = lambda texts: processor.encode(texts, num_threads=1)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text. If tokens never span words, each distinct word is encoded only once."""
        if not self.by_words:
            return self._count_each(texts)
        data, text_offsets = get_binary_buffers(texts)
        space_offsets = np.flatnonzero(data[1:] == 32) + 1
        follows_word = ~np.isin(
            data[space_offsets - 1], [space.encode()[-1] for space in WHITE_SPACE]
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[space_offsets[follows_word]] = is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = build_binary_array(word_offsets, data, pa.string()).dictionary_encode()
        return segment_sums(
            self._count_each(words.dictionary)[words.indices.to_numpy()],
            np.searchsorted(word_offsets, text_offsets),
        )

    def _count_each(self, texts: pa.Array) -> np.ndarray:
        batches = (
            texts[chunk].to_pylist()
            for chunk in chunk_by_weight(
                np.diff(get_binary_buffers(texts)[1]), CALL_BYTES
            )
        )
        return np.fromiter(
            (len(ids) for batch in batches for ids in self.encode(batch)), np.int32
        )
