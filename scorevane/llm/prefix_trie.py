"""Build a prefix trie over conversation turns to measure prefix cache savings and find where conversations branch.

Each conversation becomes a path of turn digests, and the paths are range-partitioned into sorted shards using sampled
splitters. The trie of the splitter paths, called the skeleton, is broadcast. In a single traversal, each shard fully
computes its non-skeleton nodes and emits partial aggregates for the skeleton nodes, which are then merged. Text is
shuffled only when it is needed as a tiebreaker for ordering turns.
"""

import hashlib
import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from operator import attrgetter, itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorevane.functions.sql import exprs
from scorevane.llm.batches import BatchColumns, map_batches, share, text_portions
from scorevane.llm.trie_shards import (
    TURN_DIGEST_BYTES,
    Node,
    SkeletonTrie,
    finalise_skeleton,
    traverse_shard,
)
from scorevane.llm.turn_order import LONG_CONVERSATION_TURNS, number_turns
from scorevane.operators.layout import broadcast_if_small, create_small_df
from scorevane.workspace import store_with_metrics, stored

AGGREGATE_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
NODE_COLUMNS = ("conv_id", "depth", "parent_conv_id", *AGGREGATE_COLUMNS, "n_words")
_TRAVERSAL_COLUMNS = (*NODE_COLUMNS, "skeleton_no", "parent_no")
_PATH_SCHEMA = "path BINARY, conv_id BIGINT, words ARRAY<INT>, goes_on BOOLEAN"

SAMPLES_PER_SHARD = 32
NODES_PER_BATCH = 8192


@dataclass(frozen=True)
class TrieSettings:
    """Partitioning settings. None of them affects the result.

    ``shard_turns`` is the target number of turns per shard. Splitters are truncated so that the skeleton has at most
    ``skeleton_nodes`` nodes. Beyond ``long_turns`` turns, a path is truncated at the first turn that no other
    conversation has at that depth.
    """

    shard_turns: int = 1_000_000
    skeleton_nodes: int = 2_000_000
    long_turns: int = LONG_CONVERSATION_TURNS


@dataclass(frozen=True)
class PrefixTrie:
    """A trie stored as three DataFrames.

    ``inner`` holds the shard-local nodes, with the ids of the conversations that end at each in ``ends``. ``skeleton``
    holds the skeleton nodes, and ``skeleton_ends`` holds their ``ends``, as one list per node and shard.
    """

    inner: DataFrame
    skeleton: DataFrame
    skeleton_ends: DataFrame

    def nodes(self) -> DataFrame:
        """Return one row per node, keyed by the minimum ``conv_id`` of its members and its ``depth``.

        The other columns are ``parent_conv_id`` (null for the root), ``n_convs`` (member count), ``n_children``,
        ``n_leaves`` (leaves in its subtree), ``n_words`` (words in its last turn) and ``saved_tokens`` (the sum of
        ``n_words * (n_convs - 1)`` over its subtree).
        """
        return self.inner.select(*NODE_COLUMNS).union(
            self.skeleton.select(*NODE_COLUMNS)
        )

    def endings(self) -> DataFrame:
        """Return each conversation's id as ``member``, with the ``conv_id`` and ``depth`` of its terminal node."""
        columns = "explode(ends) AS member", "conv_id", "depth"
        return self.inner.selectExpr(*columns).union(
            self.skeleton_ends.selectExpr(*columns)
        )

    def nodes_with_digests(self) -> DataFrame:
        """Return ``nodes`` plus ``ends_sha256``, the hash of the sorted, comma-separated ids that end at each node.

        Partial hashes cannot be merged, so when a node spans shards, a single task hashes its id lists in shard order.
        """
        id_lists = self.skeleton_ends.selectExpr(
            "skeleton_no", "shard", "binary(array_join(ends, ',')) AS ids"
        )
        id_lists = id_lists.repartition("skeleton_no").sortWithinPartitions(
            "skeleton_no", "shard"
        )
        digests = map_batches(
            id_lists, _hash_ids_incrementally, "skeleton_no BIGINT, digest STRING"
        )
        skeleton_nodes = self.skeleton.join(digests, "skeleton_no", "left")
        inner_nodes = self.inner.selectExpr(
            *NODE_COLUMNS, "sha2(array_join(ends, ','), 256) AS ends_sha256"
        )
        return inner_nodes.union(
            skeleton_nodes.selectExpr(*NODE_COLUMNS, "coalesce(digest, sha2('', 256))")
        )


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    settings: TrieSettings = TrieSettings(),
) -> PrefixTrie:
    """Build the prefix trie from rows with ``conv_id``, ``turn``, ``role`` and ``text``.

    Every distinct prefix of turns is a node, including the empty root, and its members are the conversations that
    start with it. ``conversations`` can supply additional ids in ``conv_id``; those without turns end at the root.

    Turns are compared by a 128-bit truncated SHA-256 of their role and full text; null is treated as empty. They are
    ordered by ``turn`` (nulls first), then by role and text, and duplicate rows count as separate turns. Rows with a
    null ``conv_id`` are ignored, as are other columns. If there are no conversations, the trie has no nodes.

    Each path is stored in one row at 20 bytes per turn, but only for the prefix that other conversations may share.
    The build therefore tolerates skew from a single very long conversation or from many duplicate conversations.
    """
    digest_expr = f"unhex(left(sha2(length(role) || ':' || role || text, 256), {2 * TURN_DIGEST_BYTES})) AS digest"
    word_count_expr = r"regexp_count(text, r'[^\x20\x09-\x0D]+') AS n_words"
    steps = number_turns(
        turns, digest_expr, word_count_expr, long_turns=settings.long_turns
    )
    steps, metrics = store_with_metrics(steps, "coalesce(max(n_turns), 0) AS longest")
    suffix_nodes = None
    if metrics["longest"] > settings.long_turns:
        steps, suffix_nodes = _split_unshared_suffixes(steps, settings.long_turns)

    paths, metrics = store_with_metrics(
        _build_paths(steps, conversations),
        "coalesce(sum(size(words) + 1), 0) AS weight",
    )
    skeleton = SkeletonTrie(_sample_splitters(paths, metrics["weight"], settings))
    shard_nodes = stored(_traverse_shards(paths, skeleton))

    partial_aggregates = shard_nodes.filter("skeleton_no IS NOT NULL")
    skeleton_nodes = _aggregate_skeleton_nodes(partial_aggregates)
    min_conv_ids = broadcast_if_small(
        skeleton_nodes.selectExpr("skeleton_no AS number", "conv_id AS least")
    )
    inner_nodes = shard_nodes.filter("skeleton_no IS NULL").join(
        min_conv_ids, F.expr("parent_no = number"), "left"
    )
    inner_nodes = inner_nodes.withColumn(
        "parent_conv_id", F.coalesce("least", "parent_conv_id")
    ).select(*NODE_COLUMNS, "ends")
    skeleton_ends = partial_aggregates.filter("size(ends) > 0").join(
        min_conv_ids, F.expr("skeleton_no = number")
    )
    skeleton_ends = skeleton_ends.selectExpr(
        "skeleton_no", "least AS conv_id", "depth", "shard", "ends"
    )
    return PrefixTrie(
        inner_nodes if suffix_nodes is None else inner_nodes.unionByName(suffix_nodes),
        skeleton_nodes,
        skeleton_ends,
    )


def _split_unshared_suffixes(
    steps: DataFrame, long_turns: int
) -> tuple[DataFrame, DataFrame]:
    """Return the steps needed to build paths, and the remaining unshared suffixes as chains of single-member nodes."""
    deep_groups = steps.filter(f"position > {long_turns}").groupBy("position", "digest")
    unique_steps = deep_groups.agg(
        *exprs("min(conv_id) AS conv_id", "count(*) AS holders")
    ).filter("holders = 1")
    cutoffs = unique_steps.groupBy("conv_id").agg(F.min("position").alias("alone_from"))
    joined = steps.join(broadcast_if_small(cutoffs), "conv_id", "left")
    return joined.filter("(position > alone_from) IS NOT TRUE"), joined.filter(
        "position > alone_from"
    ).selectExpr(
        "conv_id",
        "position AS depth",
        "conv_id AS parent_conv_id",
        "1L AS n_convs",
        "bigint(position < n_turns) AS n_children",
        "1L AS n_leaves",
        "0L AS saved_tokens",
        "n_words",
        "array_repeat(conv_id, int(position = n_turns)) AS ends",
    )


def _build_paths(steps: DataFrame, conversations: DataFrame | None) -> DataFrame:
    steps = steps.selectExpr(
        "conv_id", "n_turns", "struct(position, digest, n_words) AS step"
    )
    if conversations is not None:
        conv_ids = conversations.filter("conv_id IS NOT NULL").selectExpr(
            "bigint(conv_id) AS conv_id"
        )
        steps = steps.unionByName(conv_ids, allowMissingColumns=True)
    paths = steps.groupBy("conv_id").agg(
        *exprs("sort_array(collect_list(step)) AS steps", "max(n_turns) AS n_turns")
    )
    return paths.selectExpr(
        "unhex(array_join(transform(steps, step -> hex(step.digest)), '')) AS path",
        "conv_id",
        "steps.n_words AS words",
        "(n_turns > size(steps)) IS TRUE AS goes_on",
    )


def _sample_splitters(
    paths: DataFrame, total_weight: int, settings: TrieSettings
) -> list[tuple[bytes, int]]:
    """Return range partition boundaries that balance turns across shards, from a sample weighted by path length."""
    parallelism = paths.sparkSession.sparkContext.defaultParallelism
    n_shards = min(
        max(math.ceil(total_weight / settings.shard_turns), parallelism),
        settings.skeleton_nodes,
    )
    sample_filter = f"pmod(xxhash64(conv_id), {max(total_weight, 1)}) < (size(words) + 1L) * {n_shards * SAMPLES_PER_SHARD}"
    prefix_expr = f"substring(path, 1, {settings.skeleton_nodes // n_shards * TURN_DIGEST_BYTES}) AS path"
    sample = paths.filter(sample_filter).selectExpr(
        f"struct({prefix_expr}, conv_id) AS key"
    )
    bucketed = sample.selectExpr(
        "key", f"ntile({n_shards}) OVER (ORDER BY key) AS shard"
    ).filter("shard > 1")
    lower_bounds = (
        bucketed.groupBy("shard").agg(F.min("key").alias("key")).select("key.*")
    )
    return [(bytes(path), conv_id) for path, conv_id in lower_bounds.collect()]


def _traverse_shards(paths: DataFrame, skeleton: SkeletonTrie) -> DataFrame:
    skeleton_broadcast = share(paths.sparkSession, skeleton)

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[BatchColumns]:
        for batch in batches:
            shard_ids = map(
                skeleton_broadcast.value.shard_of,
                batch["path"].to_pylist(),
                batch["conv_id"].to_pylist(),
            )
            yield list(shard_ids), *batch.columns

    def traverse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[BatchColumns]:
        rows = (
            row
            for batch in text_portions(batches, "path")
            for row in zip(*batch.to_pydict().values())
        )
        for shard_id, shard_rows in itertools.groupby(rows, itemgetter(0)):
            for nodes in itertools.batched(
                traverse_shard(
                    (row[1:] for row in shard_rows), skeleton_broadcast.value
                ),
                NODES_PER_BATCH,
            ):
                yield *zip(*map(attrgetter(*_TRAVERSAL_COLUMNS, "ends"), nodes)), [
                    shard_id
                ] * len(nodes)

    sharded_paths = map_batches(
        paths, assign_shards, f"shard INT, {_PATH_SCHEMA}"
    ).repartitionById(len(skeleton.splitters) + 1, "shard")
    schema = (
        ", ".join(f"{name} BIGINT" for name in _TRAVERSAL_COLUMNS)
        + ", ends ARRAY<BIGINT>, shard INT"
    )
    return map_batches(
        sharded_paths.sortWithinPartitions("path", "conv_id"),
        traverse_partition,
        schema,
    )


def _aggregate_skeleton_nodes(partial_aggregates: DataFrame) -> DataFrame:
    """Merge the per-shard partial aggregates in Spark, then link the nodes on the driver, which holds the skeleton."""
    agg_exprs = exprs(
        "min(conv_id) AS conv_id",
        *(f"sum({name}) AS {name}" for name in AGGREGATE_COLUMNS),
    )
    totals = (
        partial_aggregates.groupBy("skeleton_no", "parent_no", "depth", "n_words")
        .agg(*agg_exprs)
        .toArrow()
    )
    nodes = finalise_skeleton(
        Node(**row) for batch in totals.to_batches() for row in batch.to_pylist()
    )
    schema = ", ".join(f"{name} BIGINT" for name in _TRAVERSAL_COLUMNS)
    return create_small_df(
        partial_aggregates.sparkSession,
        map(attrgetter(*_TRAVERSAL_COLUMNS), nodes),
        schema,
    )


def _hash_ids_incrementally(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[BatchColumns]:
    rows = (
        row
        for batch in batches
        for row in zip(batch["skeleton_no"].to_pylist(), batch["ids"])
    )
    for skeleton_no, node_rows in itertools.groupby(rows, itemgetter(0)):
        digest = hashlib.sha256()
        for index, (_, ids) in enumerate(node_rows):
            digest.update(b"," * (index > 0) + ids.as_py())
        yield [skeleton_no], [digest.hexdigest()]
