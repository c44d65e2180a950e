"""Traversal of forward-linked chains, such as the cursors of a paginated download."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorevane.workspace import checkpoint, checkpoint_with_metrics

MAX_SHORT_CHAIN_LENGTH = 2000


def find_reachable_nodes(
    links_df: DataFrame, start: int = 0, short_chain: int = MAX_SHORT_CHAIN_LENGTH
) -> DataFrame:
    """Return the ``chain`` and ``node`` of every row reachable from node ``start`` of its chain.

    ``links_df`` has one row per ``chain`` and integer ``node``, with ``next`` either greater than ``node``
    or null. Chains of up to ``short_chain`` rows are traversed in a single expression. Longer chains are
    never collected into an array: they are traversed by pointer doubling, in log2(length) rounds of joins.
    """
    links_df = links_df.selectExpr(
        "chain", "bigint(node) AS node", "bigint(next) AS next"
    )
    long_chains_df = (
        links_df.groupBy("chain")
        .count()
        .filter(f"count > {short_chain}")
        .select("chain")
    )
    long_chains_df, metrics = checkpoint_with_metrics(
        long_chains_df, "count(*) AS chains"
    )
    if not metrics["chains"]:
        return _traverse_locally(links_df, start)
    short_chain_nodes_df = _traverse_locally(
        links_df.join(long_chains_df, "chain", "left_anti"), start
    )
    return short_chain_nodes_df.union(
        _traverse_by_pointer_doubling(
            links_df.join(long_chains_df, "chain", "left_semi"), start
        )
    )


def _traverse_locally(links_df: DataFrame, start: int) -> DataFrame:
    traversal_expr = f"""aggregate(
        sort_array(collect_list(struct(node, next))),
        named_struct('wanted', bigint({start}), 'nodes', CAST(array() AS ARRAY<BIGINT>)),
        (walk, link) -> IF(link.node = walk.wanted,
                           named_struct('wanted', link.next, 'nodes', array_append(walk.nodes, link.node)),
                           walk))"""
    paths_df = links_df.groupBy("chain").agg(F.expr(f"{traversal_expr}.nodes AS nodes"))
    return paths_df.selectExpr("chain", "explode(nodes) AS node")


def _traverse_by_pointer_doubling(links_df: DataFrame, start: int) -> DataFrame:
    """After k iterations, ``reached_df`` holds each chain's first 2**k nodes and ``jumps_df`` spans 2**k links."""
    join_keys = ["chain", "node"]
    reached_df = links_df.filter(f"node = {start}").select(*join_keys)
    jumps_df = checkpoint(links_df.filter("next IS NOT NULL"))
    while True:
        new_nodes_df = reached_df.join(jumps_df, join_keys).selectExpr(
            "chain", "next AS node"
        )
        new_nodes_df, metrics = checkpoint_with_metrics(
            new_nodes_df, "count(*) AS nodes"
        )
        if not metrics["nodes"]:
            return reached_df.join(links_df, join_keys, "left_semi")
        reached_df = reached_df.union(new_nodes_df)
        first_hop_df = jumps_df.selectExpr("chain", "node AS origin", "next AS node")
        jumps_df = checkpoint(
            first_hop_df.join(jumps_df, join_keys).selectExpr(
                "chain", "origin AS node", "next"
            )
        )
