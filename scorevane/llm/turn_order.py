"""Skew-tolerant numbering of the turns in each conversation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorevane.functions.sql import exprs
from scorevane.operators.layout import broadcast_if_small
from scorevane.operators.ordering import with_running_total
from scorevane.workspace import checkpoint_with_metrics

LONG_CONVERSATION_TURNS = 4096


def number_turns(
    turns: DataFrame, *columns: str, long_turns: int = LONG_CONVERSATION_TURNS
) -> DataFrame:
    """Return ``conv_id``, each turn's 1-based ``position``, the conversation's ``n_turns``, and ``columns``.

    ``columns`` are SQL expressions that may reference ``role`` and ``text``, where nulls become empty strings. Turns
    are ordered by ``turn`` (nulls first), then by role and text. Duplicate rows count as separate turns, and rows
    with a null ``conv_id`` are dropped.

    Text is only used as a sort key in conversations with tied turns. Conversations with more than ``long_turns``
    turns are numbered across multiple tasks.
    """
    turns = turns.filter("conv_id IS NOT NULL").selectExpr(
        "bigint(conv_id) AS conv_id",
        "turn",
        "coalesce(string(role), '') AS role",
        "coalesce(text, '') AS text",
    )
    turn_counts = turns.groupBy("conv_id", "turn").count().groupBy("conv_id")
    conv_flags = turn_counts.agg(
        *exprs("max(count) > 1 AS is_tied", f"sum(count) > {long_turns} AS is_long")
    )
    conv_flags, metrics = checkpoint_with_metrics(
        conv_flags.filter("is_tied OR is_long"), "count_if(is_long) AS long"
    )
    order_cols = ["turn", "tie"]
    flagged_df = turns.join(
        broadcast_if_small(conv_flags), "conv_id", "left"
    ).selectExpr(
        "conv_id",
        "is_long",
        "turn",
        "IF(is_tied, struct(role, text), NULL) AS tie",
        *columns,
    )

    window = "PARTITION BY conv_id"
    position_expr = f"bigint(row_number() OVER ({window} ORDER BY {', '.join(order_cols)})) AS position"
    numbered_df = flagged_df.filter("is_long IS NOT TRUE").selectExpr(
        "*", position_expr, f"count(*) OVER ({window}) AS n_turns"
    )
    if metrics["long"]:
        long_df = with_running_total(
            flagged_df.filter("is_long"), ["conv_id"], order_cols, "1"
        )
        numbered_df = numbered_df.union(
            long_df.withColumn("before", F.expr("before + 1"))
        )
    return numbered_df.drop("is_long", *order_cols)
