"""Resample sources to target weights using pivotal dependent rounding (Deville and Tillé, 1998).

A source's target assigns each of its documents a fractional number of copies. Fractions are rounded in pairs: mass
(in words) is randomly transferred between the two until one is integral, and the other carries over to the next pair.
Each step preserves both expected values and the pair's total mass, so a source's only error comes from rounding the
last fraction. This runs as a tree reduction: leaves are rounded in parallel and pass one residual to their parent.
"""

import itertools
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorevane.functions.sql import exprs, literal
from scorevane.llm.arrays import mix_hash64, find_run_offsets
from scorevane.llm.batches import (
    BatchColumns,
    map_batches,
    map_text_batches,
    rebatch_by_key,
)
from scorevane.llm.rows import DOCUMENT_KEY, select_with_key
from scorevane.llm.words import WordSpans
from scorevane.operators.layout import broadcast_if_small
from scorevane.operators.ordering import with_rank
from scorevane.workspace import checkpoint_with_metrics, stored

SOURCE_DOCUMENT_KEY = DOCUMENT_KEY | {
    "variant": "xxhash64(source IS NULL, source, text)"
}
SIZE_SCHEMA = "id BIGINT, variant BIGINT, doc_id BIGINT, source STRING, size BIGINT"
# A sampling unit groups the rows with the same id, source and text; ``rows`` is their count.
SAMPLING_UNIT_SCHEMA = (
    f"{SIZE_SCHEMA}, rows BIGINT, mass BIGINT, leaves BIGINT, fraction DOUBLE"
)


@dataclass(frozen=True)
class MixSettings:
    """Settings for source mixing.

    ``weights`` is either a mapping by source name (unlisted sources get 0) or a sequence cycled over the sorted
    sources, nulls last. ``volume`` is the output word count as a multiple of the corpus word count. ``max_copies``
    caps the copies of each document. ``fan_in`` is the approximate number of inputs per reduction tree node.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (1.0,)
    volume: float = 1.0
    max_copies: int = 2
    fan_in: int = 2048
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if (
            min(weights, default=-1) < 0
            or self.volume < 0
            or self.max_copies < 1
            or self.fan_in < 2
        ):
            raise ValueError(
                "A mix needs weights and a volume of 0 or more, max_copies >= 1 and fan_in >= 2."
            )


def plan_mix(documents: DataFrame, settings: MixSettings) -> DataFrame:
    """Return each row's ``doc_id``, ``source``, ``size`` in words, ``source_size``, source ``target`` and ``copies``.

    The volume is allocated to sources by weight. Each target is capped at ``max_copies`` times the source's size,
    and the excess is redistributed to the other sources. A source's sampled word count is within half a document of
    its target. The plan is deterministic for a given input and seed, regardless of row order or partitioning.

    Null is treated as a separate source. Text that is null or has no words gets size 0 and no copies; long texts are
    never split. ``doc_id`` may be null or duplicated; rows with the same id, source and text are rounded as one
    document. Empty input returns no rows. Other columns are ignored.
    """
    row_expr = "struct(doc_id, source, size, source_size, target, copies)"
    return _round_sampling_units(documents, settings).selectExpr(
        f"inline(array_repeat({row_expr}, int(rows)))"
    )


def mix_sources(documents: DataFrame, settings: MixSettings) -> DataFrame:
    """Return each row of ``documents``, with all columns, repeated the number of times given by ``plan_mix``."""
    sampled_df = broadcast_if_small(
        _round_sampling_units(documents, settings)
        .filter("copies > 0")
        .select(*SOURCE_DOCUMENT_KEY, "copies")
    )
    joined_df = select_with_key(
        documents, SOURCE_DOCUMENT_KEY, "struct(*) AS document"
    ).join(sampled_df, list(SOURCE_DOCUMENT_KEY))
    return joined_df.selectExpr("inline(array_repeat(document, copies))")


def _round_sampling_units(documents: DataFrame, settings: MixSettings) -> DataFrame:
    sizes = map_text_batches(
        select_with_key(
            documents, SOURCE_DOCUMENT_KEY, "doc_id", "string(source) AS source", "text"
        ),
        lambda batch: (
            *batch.drop_columns("text").columns,
            WordSpans(batch["text"]).counts,
        ),
        SIZE_SCHEMA,
    )
    units = stored(
        sizes.groupBy(*sizes.columns).agg(
            *exprs("count(*) AS rows", "sum(size) AS mass")
        )
    )
    sources = units.groupBy("source").agg(
        *exprs(
            "sum(mass) AS source_size", f"ceil(count(*) / {settings.fan_in}) AS leaves"
        )
    )
    sources, metrics = checkpoint_with_metrics(
        _with_source_weights(sources, settings.weights), "max(leaves) AS leaves"
    )
    sources = broadcast_if_small(
        _with_targets(sources, settings).withColumnRenamed("source", "name")
    )

    def join_source_stats(df: DataFrame) -> DataFrame:
        return df.join(sources, F.expr("source <=> name"))

    fractions = join_source_stats(units).selectExpr(
        *units.columns, "leaves", "rate % 1 AS fraction"
    )
    rounded = reduce(
        DataFrame.union,
        _tree_reduce_fractions(fractions, metrics["leaves"] or 1, settings),
    )
    return join_source_stats(rounded).withColumn(
        "copies", F.expr("int(IF(size > 0, floor(rate) + fraction, 0))")
    )


def _with_source_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        cases = (
            f"WHEN source <=> {literal(name)} THEN {literal(float(value))}"
            for name, value in weights.items()
        )
        return sources.withColumn(
            "weight", F.expr(f"CASE {' '.join(cases)} ELSE 0 END")
        )
    ranked = with_rank(
        sources.withColumn("corpus", F.lit(0)), ["corpus"], ["source IS NULL", "source"]
    )
    weight_expr = f"{literal([float(value) for value in weights])}[int((rank - 1) % {len(weights)})]"
    return ranked.withColumn("weight", F.expr(weight_expr)).drop("corpus", "rank")


def _with_targets(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Add ``target`` and ``rate`` by water-filling: raise the words per unit weight until no new source is capped."""
    cap_expr = f"double({settings.max_copies} * source_size)"
    words_per_weight = 0.0
    prev_num_capped = None
    while True:
        is_capped = f"weight * {literal(words_per_weight)} > {cap_expr}"
        num_capped, remaining_words, uncapped_weight = sources.agg(
            *exprs(
                f"count_if({is_capped})",
                f"{literal(float(settings.volume))} * sum(source_size) - sum(IF({is_capped}, {cap_expr}, 0))",
                f"sum(IF({is_capped}, 0, weight))",
            )
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            break
        words_per_weight = max(words_per_weight, remaining_words / uncapped_weight)
        prev_num_capped = num_capped
    sources = sources.withColumn(
        "target", F.expr(f"least(weight * {literal(words_per_weight)}, {cap_expr})")
    )
    return sources.withColumn("rate", F.expr("target / greatest(source_size, 1)"))


def _tree_reduce_fractions(
    pending_df: DataFrame, max_leaves: int, settings: MixSettings
) -> Iterator[DataFrame]:
    """For each tree level, yield the sampling units whose ``fraction`` has been rounded to 0 or 1."""
    for level in itertools.count():
        leaves_per_node = settings.fan_in**level
        level_df = pending_df.selectExpr(
            "*",
            f"xxhash64(source IS NULL, source, pmod(xxhash64(id, variant), leaves) DIV {leaves_per_node}) AS node",
            f"xxhash64({settings.seed}, {level}, id, variant) AS draw",
            f"leaves <= {leaves_per_node} AS at_root",
        )
        # Process large documents first so that the residual fraction tends to belong to a small one.
        level_df = level_df.repartition("node").sortWithinPartitions(
            "node", F.desc("mass"), *SOURCE_DOCUMENT_KEY
        )
        level_df = stored(
            map_batches(
                level_df,
                lambda batches: map(_round_nodes, rebatch_by_key(batches, "node")),
                SAMPLING_UNIT_SCHEMA,
            )
        )
        yield level_df.filter("fraction IN (0, 1)")
        if leaves_per_node >= max_leaves:
            return
        pending_df = level_df.filter("fraction NOT IN (0, 1)")


def _round_nodes(batch: pa.RecordBatch) -> BatchColumns:
    fractions, masses, at_root = (
        batch[name].to_pylist() for name in ("fraction", "mass", "at_root")
    )
    draws = ((mix_hash64(batch["draw"].to_numpy()) >> 11) / 2**53).tolist()
    for start, end in itertools.pairwise(
        find_run_offsets(batch["node"].to_numpy()).tolist()
    ):
        rounded = pivotal_round(
            fractions[start:end], masses[start:end], draws[start:end]
        )
        fractions[start:end] = map(round, rounded) if at_root[start] else rounded
    return (
        *batch.drop_columns(["fraction", "node", "draw", "at_root"]).columns,
        fractions,
    )


def pivotal_round(
    fractions: Sequence[float], masses: Sequence[int], draws: Sequence[float]
) -> list[float]:
    """Round all but at most one fraction to 0 or 1, preserving each expected value and the mass-weighted sum.

    ``draws`` holds one uniform random number per fraction. Fractions with zero mass become 0.
    """
    allocated = [fraction * mass for fraction, mass in zip(fractions, masses)]
    pivot = None
    for current, draw in enumerate(draws):
        if pivot is not None:
            gain = min(masses[pivot] - allocated[pivot], allocated[current])
            loss = min(masses[current] - allocated[current], allocated[pivot])
            receiver, donor = (
                (pivot, current) if draw * (gain + loss) < loss else (current, pivot)
            )
            if gain and loss:
                total = allocated[pivot] + allocated[current]
                allocated[receiver] = min(total, masses[receiver])
                allocated[donor] = min(total - allocated[receiver], masses[donor])
        pivot = next(
            (
                i
                for i in (pivot, current)
                if i is not None and 0 < allocated[i] < masses[i]
            ),
            None,
        )
    return [allocation / max(mass, 1) for allocation, mass in zip(allocated, masses)]
