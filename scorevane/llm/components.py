"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014)."""

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from scorevane.functions.sql import exprs
from scorevane.llm.batches import BatchColumns, map_batches
from scorevane.workspace import store_with_metrics, stored

EDGES_PER_TASK = 500_000
# In a star, each node either has the minimum id or has the minimum node as its only neighbour.
_UNCONVERGED_COUNT_EXPR = "count_if(component NOT IN (id, farthest)) AS unsettled"


def connected_components(
    edges_df: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``id`` and ``component`` (the minimum reachable id) for each node of the undirected edges ``a``, ``b``.

    Each iteration is an aggregation and a join, so node degree is unbounded. The edge count never grows, and the
    number of iterations is logarithmic in component size. Before each iteration, every task contracts its local
    edges into stars to speed up convergence.
    """
    ordered_edges_df = edges_df.filter("a != b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    num_partitions = max(math.ceil(ordered_edges_df.count() / edges_per_task), 1)
    for is_large_star in itertools.cycle((True, False)):
        ordered_edges_df = stored(
            map_batches(
                ordered_edges_df.distinct().coalesce(num_partitions),
                _contract_local_components,
                "high BIGINT, low BIGINT",
            )
        )
        neighbours_df = ordered_edges_df.selectExpr(
            "stack(2, high, low, low, high) AS (id, other)"
        )
        nodes_df = neighbours_df.groupBy("id").agg(
            *exprs("least(id, min(other)) AS component", "max(other) AS farthest")
        )
        nodes_df, metrics = store_with_metrics(
            nodes_df.coalesce(num_partitions), _UNCONVERGED_COUNT_EXPR
        )
        if not metrics["unsettled"]:
            return nodes_df.drop("farthest")
        if is_large_star:
            ordered_edges_df = (
                neighbours_df.filter("other > id")
                .join(nodes_df, "id")
                .selectExpr("other AS high", "component AS low")
            )
        else:
            smaller_neighbours_df = neighbours_df.filter("other < id").join(
                nodes_df, "id"
            )
            ordered_edges_df = smaller_neighbours_df.selectExpr(
                "IF(other = component, id, other) AS high", "component AS low"
            )


def _contract_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[BatchColumns]:
    if batch_list := list(batches):
        ids, (high, low) = np.unique_inverse(
            [column.to_numpy() for column in pa.concat_batches(batch_list).columns]
        )
        roots = union_edges(np.arange(len(ids)), high, low)
        is_non_root = roots != np.arange(len(ids))
        yield ids[is_non_root], ids[roots[is_non_root]]


def union_edges(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Add edges to an in-memory union-find. ``roots`` and the result map each node to its component's minimum."""
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
