"""Near-duplicate detection by a chosen-path set similarity join (Christiani, Pagh and Sivertsen, 2018).

Each tree node samples 1 / threshold MinHash positions on average and, for each one, routes every document to the
child keyed by its token at that position. Similar documents tend to share a path, while dissimilar ones separate.
Small nodes are compared exhaustively, first by sketch and then on the full sets. Independent trees increase recall.

Only the connected components are needed, so large duplicate clusters don't require all-pairs comparison. Identical
sets are deduplicated up front. Members of a large node are first compared with its most representative member, and
documents already known to be connected are not compared again. A pair that shares leaves in many trees is verified
only once.
"""

import itertools
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorevane.functions.sql import exprs
from scorevane.llm import shingles
from scorevane.llm.arrays import matrix_to_list_array
from scorevane.llm.batches import (
    BatchColumns,
    map_batches,
    map_text_batches,
    text_portions,
    rebatch_by_key,
)
from scorevane.llm.components import connected_components
from scorevane.llm.rows import (
    DOCUMENT_KEY,
    join_group_aggregates,
    select_with_key,
    deduplicate_by_doc_id,
)
from scorevane.llm.tile_comparison import confirmed_links, suspects
from scorevane.operators.layout import broadcast_if_small
from scorevane.workspace import store_with_metrics, stored

# First-level nodes with more members than this are first compared with their most representative member.
CROWD = 16
# Approximate maximum number of shingles in each of the two node partitions that a task compares.
PART_SHINGLES = 1 << 19

DIGEST_COLUMNS = ["digest_low", "digest_high"]
SIGNATURE_SCHEMA = """id BIGINT, variant INT, doc_id BIGINT, size BIGINT, digest_low BIGINT, digest_high BIGINT,
    tokens ARRAY<INT>, sketch ARRAY<BIGINT>"""
CANDIDATE_SCHEMA = "node BIGINT, id BIGINT, label BIGINT, size BIGINT"


@dataclass(frozen=True)
class SimilarityJoinSettings:
    """Similarity join settings. ``recall`` is the worst case: a pair at the threshold, at the maximum depth."""

    shingle_words: int = 5
    percent: int = 75
    recall: float = 0.99
    leaf_size: int = 1024
    max_depth: int = 16
    seed: int = 0

    def __post_init__(self):
        if 1 - self.recall <= (1 - self.percent / 100) ** shingles.NUM_MINHASH_TOKENS:
            raise ValueError(
                f"No number of trees over {shingles.NUM_MINHASH_TOKENS} tokens reaches a recall of {self.recall}."
            )

    @property
    def branching(self) -> float:
        """The mean number of MinHash positions sampled per node."""
        return 100 / self.percent

    @property
    def trees(self) -> int:
        """The minimum number of trees needed to reach ``recall``.

        All trees sample from the same tokens, so they are only conditionally independent given the number of tokens
        on which a pair agrees. The probability that every tree misses the pair is averaged over that number.
        """
        num_tokens = shingles.NUM_MINHASH_TOKENS
        similarity = self.percent / 100
        binomial_pmf = [
            math.comb(num_tokens, n)
            * similarity**n
            * (1 - similarity) ** (num_tokens - n)
            for n in range(num_tokens + 1)
        ]
        min_branches, extra_branch_prob = divmod(self.branching, 1)
        match_rate, miss_prob = np.arange(num_tokens + 1) / num_tokens, np.zeros(
            num_tokens + 1
        )
        for _ in range(self.max_depth):
            branch_miss_prob = 1 - match_rate * (1 - miss_prob)
            miss_prob = branch_miss_prob**min_branches * (
                1 - extra_branch_prob + extra_branch_prob * branch_miss_prob
            )
        return next(
            num_trees
            for num_trees in itertools.count(1)
            if np.dot(binomial_pmf, miss_prob**num_trees) <= 1 - self.recall
        )


def group_near_duplicates(
    documents: DataFrame, settings: SimilarityJoinSettings = SimilarityJoinSettings()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (the minimum ID in its component) and ``kept``.

    Two documents share an edge if the Jaccard similarity of their word shingle sets is at least the threshold.
    Every edge is verified on the full sets. ``kept`` marks the minimum ID in each connected component.

    A ``text`` that is null or has no words has no shingles and matches nothing. A row with a null ``doc_id`` also
    matches nothing and is kept. Texts are never truncated. Rows that share an ID are treated as one document with
    the edges of all its texts. Empty input yields no rows. Other columns are ignored.
    """
    texts = select_with_key(documents, DOCUMENT_KEY, "doc_id", "text")
    signatures = stored(
        map_text_batches(
            texts,
            lambda batch: _compute_batch_signatures(batch, settings),
            SIGNATURE_SCHEMA,
        )
    )

    valid_signatures = signatures.filter("doc_id IS NOT NULL AND size > 0")
    duplicate_groups = (
        valid_signatures.groupBy(*DIGEST_COLUMNS)
        .agg(*exprs("min(id) AS first", "max(id) AS last"))
        .filter("first < last")
    )
    exact_duplicates = stored(
        join_group_aggregates(
            valid_signatures.select("id", *DIGEST_COLUMNS),
            duplicate_groups,
            DIGEST_COLUMNS,
        ).filter("id != first")
    )
    distinct_signatures = valid_signatures.join(
        broadcast_if_small(exact_duplicates.select("id", *DIGEST_COLUMNS)),
        ["id", *DIGEST_COLUMNS],
        "anti",
    )
    edges = _ChosenPathJoin(
        distinct_signatures, texts.select("id", "text"), settings
    ).links()

    components = connected_components(
        edges.union(exact_duplicates.select("id", "first"))
    )
    return signatures.join(components, "id", "left").selectExpr(
        "doc_id",
        "size AS n_shingles",
        "coalesce(component, doc_id) AS component_id",
        "coalesce(component = id, true) AS kept",
    )


def without_near_duplicates(
    documents: DataFrame, settings: SimilarityJoinSettings = SimilarityJoinSettings()
) -> DataFrame:
    """Keep one row, the one with the minimum ID, per group from ``group_near_duplicates``, preserving all columns."""
    duplicate_ids = (
        group_near_duplicates(documents, settings).filter("NOT kept").select("doc_id")
    )
    return deduplicate_by_doc_id(
        documents.join(broadcast_if_small(duplicate_ids), "doc_id", "anti")
    )


def _compute_batch_signatures(
    batch: pa.RecordBatch, settings: SimilarityJoinSettings
) -> BatchColumns:
    shingle_sets = shingles.build_shingle_sets(batch["text"], settings.shingle_words)
    digests, tokens, sketches = shingles.compute_signatures(shingle_sets, settings.seed)
    key_columns = batch.drop_columns("text").columns
    return (
        *key_columns,
        list(map(len, shingle_sets)),
        *digests.view(np.int64).T,
        matrix_to_list_array(tokens),
        matrix_to_list_array(sketches),
    )


class _ChosenPathJoin:
    """Similarity self-join over distinct shingle sets, given their signatures and source texts."""

    def __init__(
        self, signatures: DataFrame, texts: DataFrame, settings: SimilarityJoinSettings
    ):
        self.tokens = signatures.select("id", "tokens")
        self.sketches = (
            signatures.select("id", "variant", "size", "sketch")
            .repartition("id")
            .distinct()
        )
        self.texts, self.settings = texts, settings

    def links(self) -> DataFrame:
        """Return enough verified edges (``a``, ``b``) to give the same connected components as the full edge set."""
        roots_expr = f"explode(transform(sequence(1, {self.settings.trees}), t -> xxhash64({self.settings.seed}, t)))"
        members = self._branch(self.tokens.selectExpr("*", f"{roots_expr} AS node"))
        shared_nodes = (
            members.groupBy("node")
            .agg(F.count("*").alias("members"))
            .filter("members > 1")
        )
        members = stored(
            join_group_aggregates(members, shared_nodes.hint("shuffle_hash"), "node")
        )

        centre_edges = self._confirm(
            self._around_centres(members.filter(f"members > {CROWD}"))
        )
        members = members.join(connected_components(centre_edges), "id", "left")
        members = members.selectExpr("node", "id", "coalesce(component, id) AS label")

        # Filter each leaf to candidate groups by sketch, so only the candidates' texts are shuffled.
        leaf_tiles = _build_tiles(
            reduce(DataFrame.union, self._leaves(members)), self.settings.leaf_size
        )
        find_candidates = partial(suspects, percent=self.settings.percent)
        candidates = _map_tiles(
            leaf_tiles.join(self.sketches, "id"), find_candidates, CANDIDATE_SCHEMA
        )
        return centre_edges.union(self._confirm(self._between_homes(candidates)))

    def _branch(self, members: DataFrame) -> DataFrame:
        """Route rows with ``node`` and ``tokens`` columns to their child nodes."""
        min_branches, extra_branch_prob = divmod(self.settings.branching, 1)
        num_branches_expr = f"{int(min_branches)} + int(pmod(xxhash64(node), 1000000) < {round(extra_branch_prob * 1e6)})"
        token_expr = (
            f"tokens[int(pmod(xxhash64(node, pick), {shingles.NUM_MINHASH_TOKENS}))]"
        )
        children = members.selectExpr(
            "*", f"explode(sequence(1, {num_branches_expr})) AS pick"
        )
        return children.withColumn(
            "node", F.expr(f"xxhash64(node, pick, {token_expr})")
        ).drop("tokens", "pick")

    def _around_centres(self, large_node_members: DataFrame) -> DataFrame:
        """Build tiles that compare each large node's centre with the members whose sketches are close to it.

        The centre is the member whose large nodes have the highest total member count.
        """
        member_scores = large_node_members.groupBy("id").agg(
            *exprs("sum(members) AS company", "collect_set(node) AS nodes")
        )
        members = stored(member_scores.join(self.sketches, "id")).selectExpr(
            "* EXCEPT (nodes)", "explode(nodes) AS node"
        )
        centre_expr = "max(struct(company, id, sketch)) AS centre"
        centres = members.groupBy("node").agg(*exprs(centre_expr, "sum(size) AS total"))
        max_distance = shingles.max_sketch_distance(self.settings.percent / 100)
        is_near_centre = f"id != centre.id AND {shingles.sketch_distance_expr('sketch', 'centre.sketch')} <= {max_distance}"
        pairs = (
            join_group_aggregates(members, centres, "node")
            .filter(is_near_centre)
            .groupBy("id", F.col("centre.id").alias("centre"))
        )
        pairs = pairs.agg(F.expr(f"ceil(max(total) / {PART_SHINGLES}) AS parts"))
        unpivot_expr = "stack(2, id, 0, centre, 1) AS (id, side)"
        return pairs.selectExpr(
            "xxhash64(centre, pmod(xxhash64(id), parts)) AS tile", unpivot_expr
        ).distinct()

    def _leaves(self, members: DataFrame) -> Iterator[DataFrame]:
        """Expand all trees level by level, yielding the members of nodes with at most ``leaf_size`` ``outsiders``.

        Nodes that are still too large at the maximum depth are yielded anyway.
        """
        for depth in range(1, self.settings.max_depth + 1):
            needs_split = f"outsiders > {self.settings.leaf_size} AND {depth} < {self.settings.max_depth}"
            level = _with_label_stats(members).filter("outsiders > 0")
            level, metrics = store_with_metrics(
                level, f"count_if({needs_split}) AS unfinished"
            )
            yield level.filter(f"NOT ({needs_split})")
            if not metrics["unfinished"]:
                return
            members = self._branch(
                level.filter(needs_split)
                .select("node", "id", "label")
                .join(self.tokens, "id")
            )

    def _between_homes(self, candidates: DataFrame) -> DataFrame:
        """Build tiles that compare each candidate pair once, regardless of how many groups the pair shares.

        Each candidate is assigned to its group with the minimum ID, and large groups are split into partitions. A tile
        pairs two partitions, or one with itself, and contains only the members that share a group with a member of the
        other partition they are not yet connected to.
        """
        group_aggs = exprs(
            "min(node) AS node", "collect_set(node) AS groups", "max(size) AS size"
        )
        assignments = stored(candidates.groupBy("id", "label").agg(*group_aggs))
        assignments = _with_label_stats(
            assignments, f"size + {PART_SHINGLES // self.settings.leaf_size}"
        )
        part_expr = f"xxhash64(node, IF(insiders + outsiders > {PART_SHINGLES}, {_part(PART_SHINGLES)}, 0)) AS part"
        memberships = assignments.selectExpr(
            "id", "label", part_expr, "explode(groups) AS group"
        )
        label_aggs = exprs("min(label) AS least", "max(label) AS greatest")
        label_ranges = memberships.groupBy("group", F.col("part").alias("other")).agg(
            *label_aggs
        )
        comparisons = join_group_aggregates(memberships, label_ranges, "group").filter(
            "label != least OR label != greatest"
        )
        tile_expr = "xxhash64(least(part, other), greatest(part, other)) AS tile"
        return comparisons.selectExpr(
            tile_expr, "id", "int(part > other) AS side"
        ).distinct()

    def _confirm(self, tiles: DataFrame) -> DataFrame:
        """Join the tile members to their distinct texts and return the verified edges between them."""
        tiles = stored(tiles)
        texts = self.texts.join(broadcast_if_small(tiles.select("id")), "id", "semi")
        texts = texts.groupBy("id").agg(F.collect_set("text").alias("texts"))
        tile_texts = texts.join(tiles.hint("shuffle_hash"), "id").selectExpr(
            "tile", "side", "id", "explode(texts) AS text"
        )
        compare = partial(
            confirmed_links,
            shingle_words=self.settings.shingle_words,
            percent=self.settings.percent,
        )
        return stored(_map_tiles(tile_texts, compare, "a BIGINT, b BIGINT"))


def _with_label_stats(members: DataFrame, weight_expr: str = "1") -> DataFrame:
    """Add each node's dominant label (``main``), its weight (``insiders``) and the remaining weight (``outsiders``).

    Members with the same label are already connected, so a node with a single label needs no comparison.
    """
    label_weights = members.groupBy("node", "label").agg(
        F.expr(f"sum({weight_expr}) AS weight")
    )
    node_stats = label_weights.groupBy("node").agg(
        *exprs("sum(weight) AS weight", "max(struct(weight, label)) AS main")
    )
    weight_columns = "main.weight AS insiders", "weight - main.weight AS outsiders"
    node_stats = node_stats.selectExpr("node", "main.label AS main", *weight_columns)
    return join_group_aggregates(members, node_stats, "node")


def _part(part_weight: int) -> str:
    """Return SQL for a member's partition index within its node. The dominant label's partitions are numbered last."""
    outsider_parts = f"ceil(outsiders / {part_weight})"
    insider_parts = f"ceil(insiders / {part_weight})"
    return f"IF(label = main, {outsider_parts} + pmod(xxhash64(id), {insider_parts}), pmod(xxhash64(id), {outsider_parts}))"


def _build_tiles(members: DataFrame, part_weight: int) -> DataFrame:
    """Partition each node and pair the partitions into tiles, skipping pairs where both have the dominant label."""
    num_parts_expr = f"ceil(outsiders / {part_weight}) + IF(label = main, 0, ceil(insiders / {part_weight}))"
    part_expr = f"{_part(part_weight)} AS part"
    other_parts_expr = f"explode(sequence(0, {num_parts_expr} - 1)) AS other"
    tile_expr = "xxhash64(node, least(part, other), greatest(part, other)) AS tile"
    return (
        members.selectExpr("*", part_expr, other_parts_expr)
        .filter("part != other")
        .selectExpr(tile_expr, "id", "label AS side", "label")
    )


def _map_tiles(
    tiles: DataFrame, compare: Callable[[pa.RecordBatch], BatchColumns], schema: str
) -> DataFrame:
    sorted_tiles = tiles.repartition("tile").sortWithinPartitions("tile", "side", "id")
    split_batches = (
        partial(text_portions, text="text") if "text" in tiles.columns else iter
    )
    return map_batches(
        sorted_tiles,
        lambda batches: map(compare, rebatch_by_key(split_batches(batches), "tile")),
        schema,
    )
