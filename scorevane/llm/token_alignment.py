"""Cross-tokenizer alignment, with corpus-wide counts of the aligned token id pairs.

Tokenizers A and B each encode the text with a leading space. Tokens are split into groups at the byte offsets where
both tokenizers end a token, and the two tokens that end a group form a *link*. The first pass collects the distinct id
pairs of all links and indexes them with a minimal perfect hash. Each task accumulates counts in a dense vector, and the
vectors are summed by tree aggregation. The second pass realigns the documents and looks up the counts, so texts and
tokens are never shuffled or persisted.

Linked tokens end at the same offset, so one is a suffix of the other. The number of distinct pairs, and hence the data
collected or broadcast, is therefore bounded by the token lengths in the two vocabularies, regardless of corpus size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorevane.llm.aligned_texts import ID_BITS, AlignedTexts
from scorevane.llm.arrays import chunk_by_weight
from scorevane.llm.batches import (
    CHUNK_BYTES,
    BatchColumns,
    map_batches,
    share,
    text_portions,
)
from scorevane.llm.byte_tokenizer import ByteTokenizer
from scorevane.llm.perfect_hash import PerfectHash
from scorevane.llm.tokenizer_files import read_tokenizer
from scorevane.workspace import stored

ALIGNMENT_SCHEMA = """doc_id BIGINT, n_a BIGINT, n_b BIGINT, n_groups BIGINT, n_links BIGINT, n_best BIGINT,
    count_sum BIGINT, groups STRING"""
COUNT_VECTOR_SCHEMA = "node BIGINT, counts BINARY"

# Bytes of text per alignment chunk. Repeated words are aligned only once per chunk.
ALIGNMENT_CHUNK_BYTES = 16 << 20
FAN_IN = 16


@dataclass
class _TokenizerPair:
    """The two tokenizer files, loaded once per Python worker and reused across its tasks."""

    files: list[tuple[bytes, bool]]

    @cached_property
    def tokenizers(self) -> list[ByteTokenizer]:
        return [ByteTokenizer(*file) for file in self.files]


@dataclass(frozen=True)
class LinkCounts:
    """Corpus-wide link counts per token id pair. ``counts`` has one entry per slot of ``index``."""

    models: Broadcast
    index: PerfectHash
    counts: np.ndarray

    def is_best(self) -> np.ndarray:
        """Return a mask of the slots whose pair has the highest count for its B id, including ties."""
        b_ids = self.index.keys % (1 << ID_BITS)
        max_counts = np.zeros(b_ids.max(initial=0) + 1, np.int64)
        np.maximum.at(max_counts, b_ids, self.counts)
        return self.counts == max_counts[b_ids]

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the vocabulary mapping, with ``a_id``, ``b_id``, ``n_links`` and ``is_best`` for each pair."""
        columns = [
            *np.divmod(self.index.keys, 1 << ID_BITS),
            self.counts,
            self.is_best(),
        ]
        return spark.createDataFrame(
            pa.table(columns, ["a_id", "b_id", "n_links", "is_best"])
        )


def count_links(
    documents: DataFrame, tokenizer_a: str, tokenizer_b: str, fan_in: int = FAN_IN
) -> LinkCounts:
    """Count the links in ``text``. Each tokenizer is a byte-level BPE ``.json`` or a SentencePiece ``.model`` file.

    Each node of the aggregation tree sums ``fan_in`` vectors. Duplicate rows are counted separately. See
    ``align_documents`` for the texts that produce no links. Empty input produces no pairs.
    """
    spark = documents.sparkSession
    tokenizers_bc = _broadcast_tokenizers(spark, tokenizer_a, tokenizer_b)

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[BatchColumns]:
        return (
            aligned.pair_counts()
            for _, aligned in _align_batches(batches, tokenizers_bc)
        )

    pair_counts_df = stored(
        map_batches(
            documents.select("text"), count_pairs, "pair BIGINT, links BIGINT"
        ).filter("links > 0")
    )
    index = PerfectHash(
        pair_counts_df.select("pair").distinct().toArrow()["pair"].to_numpy()
    )
    index_bc = share(spark, index)

    def build_count_vector(batches: Iterator[pa.RecordBatch]) -> Iterator[BatchColumns]:
        counts = np.zeros(len(index_bc.value), np.int64)
        for batch in batches:
            slots = index_bc.value.slots(batch["pair"].to_numpy())
            if (slots < 0).any():
                raise RuntimeError("A linked pair is missing from the perfect hash.")
            np.add.at(counts, slots, batch["links"].to_numpy())
        yield [[counts.tobytes()]]

    counts = (
        _tree_sum(
            map_batches(pair_counts_df, build_count_vector, "counts BINARY"), fan_in
        )
        if len(index)
        else np.zeros(0, np.int64)
    )
    return LinkCounts(tokenizers_bc, index, counts)


def link_counts_from_table(
    pairs_df: DataFrame, tokenizer_a: str, tokenizer_b: str
) -> LinkCounts:
    """Rebuild ``LinkCounts`` from ``LinkCounts.table`` rows produced with the same two tokenizers.

    Counts for the same pair are summed, so tables from several corpora can be unioned and a growing corpus can be
    counted incrementally. Rows with a null id or count are ignored. Empty input produces no pairs.
    """
    keyed_df = pairs_df.selectExpr(
        f"shiftleft(bigint(a_id), {ID_BITS}) + b_id AS pair", "n_links"
    ).dropna()
    keys, totals = (
        column.to_numpy()
        for column in keyed_df.groupBy("pair").sum("n_links").toArrow().columns
    )
    index = PerfectHash(keys)
    counts = np.zeros(len(keys), np.int64)
    counts[index.slots(keys)] = totals
    return LinkCounts(
        _broadcast_tokenizers(pairs_df.sparkSession, tokenizer_a, tokenizer_b),
        index,
        counts,
    )


def align_documents(documents: DataFrame, link_counts: LinkCounts) -> DataFrame:
    """Align each row's ``text`` and score its links using the tokenizers and counts in ``link_counts``.

    Returns ``doc_id``, the token counts ``n_a`` and ``n_b``, ``n_groups``, ``n_links``, ``n_best`` (links whose pair
    has the highest count for its B id, including ties), ``count_sum`` (the sum of the links' counts) and ``groups``
    (token ids in order, formatted as ``a1,a2|b1;a3|b2,b3``). Pairs missing from ``link_counts`` have a count of 0.

    No special tokens are added, and special token strings in the input are treated as plain text. Long texts are not
    truncated. Text that is null, empty or not reproduced exactly by both tokenizers gets zero counts and empty groups.
    Document ids are not validated, and there is exactly one output row per input row. Other columns are ignored.
    """
    # Append a sentinel entry for unknown pairs, which map to slot -1.
    lookup_tables = (
        link_counts.index,
        np.append(link_counts.counts, 0),
        np.append(link_counts.is_best(), False),
    )
    lookup_bc = share(documents.sparkSession, lookup_tables)
    tokenizers_bc = link_counts.models

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[BatchColumns]:
        index, counts, is_best = lookup_bc.value
        for batch, aligned in _align_batches(batches, tokenizers_bc):
            pairs = pa.array(aligned.pairs).dictionary_encode()
            slots = index.slots(pairs.dictionary.to_numpy())[pairs.indices.to_numpy()]
            link_metrics = (
                *aligned.group_sizes(),
                np.ones(len(slots), bool),
                is_best[slots],
                counts[slots],
            )
            n_a, n_b, n_links, n_best, count_sum = map(aligned.totals, link_metrics)
            columns, groups = (
                batch["doc_id"],
                n_a,
                n_b,
                n_links,
                n_links,
                n_best,
                count_sum,
            ), aligned.unit_groups()
            for chunk in chunk_by_weight(
                pc.binary_length(batch["text"]).fill_null(0).to_numpy(), CHUNK_BYTES
            ):
                yield *(column[chunk] for column in columns), aligned.text_groups(
                    groups, chunk
                )

    return map_batches(
        documents.selectExpr("bigint(doc_id) AS doc_id", "text"),
        align_partition,
        ALIGNMENT_SCHEMA,
    )


def _broadcast_tokenizers(spark: SparkSession, *names: str) -> Broadcast:
    return share(
        spark,
        _TokenizerPair(
            [(read_tokenizer(spark, name), name.endswith(".json")) for name in names]
        ),
    )


def _align_batches(
    batches: Iterator[pa.RecordBatch], tokenizers_bc: Broadcast
) -> Iterator[tuple[pa.RecordBatch, AlignedTexts]]:
    for batch in text_portions(batches, "text", ALIGNMENT_CHUNK_BYTES):
        yield batch, AlignedTexts(batch["text"], *tokenizers_bc.value.tokenizers)


def _tree_sum(vectors: DataFrame, fan_in: int) -> np.ndarray:
    """Sum the ``counts`` vectors, one per partition, using tree aggregation."""

    def sum_vectors(children: pa.Table) -> pa.Table:
        total = sum(
            np.frombuffer(counts.as_buffer(), np.int64) for counts in children["counts"]
        )
        return pa.table({"node": children["node"][:1], "counts": [total.tobytes()]})

    num_nodes = vectors.rdd.getNumPartitions()
    vectors = vectors.selectExpr("bigint(spark_partition_id()) AS node", "counts")
    while num_nodes > fan_in:
        parents = vectors.withColumn("node", F.expr(f"node DIV {fan_in}")).groupBy(
            "node"
        )
        num_nodes = math.ceil(num_nodes / fan_in)
        vectors = parents.applyInArrow(sum_vectors, COUNT_VECTOR_SCHEMA)
    (root,) = (
        vectors.withColumn("node", F.lit(0).cast("bigint"))
        .groupBy("node")
        .applyInArrow(sum_vectors, COUNT_VECTOR_SCHEMA)
        .collect()
    )
    return np.frombuffer(root.counts, np.int64)
