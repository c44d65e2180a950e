"""Gradient-boosted classification trees, trained with DataFrame aggregations and scored as one SQL expression."""

import itertools
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from scorevane.functions.sql import exprs, literal
from scorevane.workspace import checkpoint

# Gradients are summed as integer multiples of 1 / FIXED_POINT_SCALE, so training does not depend on row order.
FIXED_POINT_SCALE = 10**9


@dataclass(frozen=True)
class BoostingSettings:
    """Model hyperparameters. ``shrinkage`` is an L2 term added to a leaf's Hessian, pulling small leaves towards 0."""

    trees: int = 10
    depth: int = 3
    bins: int = 32
    learning_rate: float = 0.5
    shrinkage: float = 1.0
    max_step: float = 4.0
    min_gain: float = 0.01


@dataclass(frozen=True)
class _TreeNode:
    condition: str = "true"
    gradient: float = 0.0
    curvature: float = 0.0

    def score(self, settings: BoostingSettings) -> float:
        return self.gradient**2 / (self.curvature + settings.shrinkage)

    def value(self, settings: BoostingSettings) -> float:
        step = self.gradient / (self.curvature + settings.shrinkage)
        return settings.learning_rate * max(
            -settings.max_step, min(step, settings.max_step)
        )


def fit_boosted_trees(
    train_df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    settings: BoostingSettings = BoostingSettings(),
) -> str:
    """Fit the model and return a SQL expression for the log odds of the boolean ``label_col``.

    ``feature_cols`` must be numeric and non-null. Trees minimise the logistic loss using Newton steps. Each tree
    level takes one aggregation, and only a histogram per node and feature is collected to the driver. Empty input
    gives log odds of 0.
    """
    train_df = checkpoint(train_df.select(*feature_cols, label_col))
    quantiles = literal([i / settings.bins for i in range(settings.bins)])
    threshold_exprs = [
        f"array_distinct(percentile({name}, {quantiles}))" for name in feature_cols
    ]
    num_rows, num_positives, *thresholds = train_df.agg(
        *exprs("count(*)", f"count_if({label_col})", *threshold_exprs)
    ).first()
    terms = [literal(math.log((num_positives + 1) / (num_rows - num_positives + 1)))]
    if not 0 < num_positives < num_rows:
        return terms[0]
    thresholds = dict(zip(feature_cols, thresholds))
    bin_exprs = ", ".join(
        f"size(filter({literal(thresholds[name])}, cut -> {name} > cut))"
        for name in feature_cols
    )
    train_df = checkpoint(
        train_df.selectExpr(
            *feature_cols, f"int({label_col}) AS _label", f"array({bin_exprs}) AS _bins"
        )
    )
    for _ in range(settings.trees):
        scored_df = train_df.withColumn(
            "_chance", F.expr(log_odds_to_probability(" + ".join(terms)))
        )
        leaves = _grow_tree(scored_df, thresholds, settings)
        terms.append(
            _build_case_when({leaf.condition: leaf.value(settings) for leaf in leaves})
        )
    return " + ".join(terms)


def log_odds_to_probability(log_odds: str) -> str:
    """Return a SQL expression that applies the sigmoid function to ``log_odds``."""
    return f"1 / (1 + exp(-({log_odds})))"


def _build_case_when(branches: dict[str, float]) -> str:
    return f"CASE {' '.join(f'WHEN {condition} THEN {literal(value)}' for condition, value in branches.items())} END"


def _grow_tree(
    scored_df: DataFrame, thresholds: dict[str, list[float]], settings: BoostingSettings
) -> list[_TreeNode]:
    """Grow one tree level by level and return its leaves."""
    leaves, frontier = [], [_TreeNode()]
    for _ in range(settings.depth):
        gradients_df = scored_df.selectExpr(
            f"{_build_case_when({node.condition: node_id for node_id, node in enumerate(frontier)})} AS node",
            f"bigint({FIXED_POINT_SCALE} * (_label - _chance)) AS gradient",
            f"bigint({FIXED_POINT_SCALE} * _chance * (1 - _chance)) AS curvature",
            "_bins",
        ).selectExpr("*", "posexplode(_bins) AS (feature, bin)")
        sum_exprs = exprs(
            f"sum(gradient) / {FIXED_POINT_SCALE} AS gradient",
            f"sum(curvature) / {FIXED_POINT_SCALE} AS curvature",
        )
        histogram = (
            gradients_df.groupBy("node", "feature", "bin").agg(*sum_exprs).collect()
        )
        splits = [
            _find_best_split(
                node,
                sorted(row for row in histogram if row.node == node_id),
                thresholds,
                settings,
            )
            for node_id, node in enumerate(frontier)
        ]
        leaves += [nodes[0] for nodes in splits if len(nodes) == 1]
        frontier = [node for nodes in splits if len(nodes) == 2 for node in nodes]
        if not frontier:
            break
    return leaves + frontier


def _find_best_split(
    node: _TreeNode,
    histogram: list[Row],
    thresholds: dict[str, list[float]],
    settings: BoostingSettings,
) -> tuple[_TreeNode, ...]:
    """Return the two children that reduce the loss most, or the unsplit node if no gain exceeds ``min_gain``."""

    def build_node(condition: str, rows: list[Row]) -> _TreeNode:
        return _TreeNode(
            condition,
            sum(row.gradient for row in rows),
            sum(row.curvature for row in rows),
        )

    bins_by_feature = [
        list(group)
        for _, group in itertools.groupby(histogram, lambda row: row.feature)
    ]
    best_split = (build_node(node.condition, bins_by_feature[0]),)
    best_score = best_split[0].score(settings) + settings.min_gain
    for name, feature_bins in zip(thresholds, bins_by_feature):
        for split_index in range(1, len(feature_bins)):
            threshold = literal(thresholds[name][feature_bins[split_index - 1].bin])
            left = build_node(
                f"{node.condition} AND {name} <= {threshold}",
                feature_bins[:split_index],
            )
            right = build_node(
                f"{node.condition} AND {name} > {threshold}", feature_bins[split_index:]
            )
            if (score := left.score(settings) + right.score(settings)) > best_score:
                best_split, best_score = (left, right), score
    return best_split
