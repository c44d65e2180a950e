"""Per-period quota selection that excludes items selected in earlier periods."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorevane.operators.layout import broadcast_if_small
from scorevane.operators.selection import first_per_key, top_per_group_by_quota
from scorevane.workspace import checkpoint


def select_by_period_quota(
    df: DataFrame,
    group_col: str,
    period_col: str,
    item_col: str,
    order_by: str,
    quota: int,
) -> DataFrame:
    """Select up to ``quota`` previously unselected items per group and period, in ``order_by`` order.

    An item skipped because a period's quota was full remains eligible later, so each period depends on
    all earlier ones. The input to this sequential pass is bounded: the periods before the k-th select at
    most quota * (k - 1) items, so only its first quota * k distinct items are candidates, regardless of
    group size. Selected rows get a ``rank`` within their period. The group, period and item columns must
    be non-null.
    """
    deduplicated_df = checkpoint(
        first_per_key(df, [group_col, period_col, item_col], order_by)
    )
    candidate_limit = F.expr(
        f"{quota}L * row_number() OVER (PARTITION BY {group_col} ORDER BY {period_col})"
    )
    limits_df = broadcast_if_small(
        deduplicated_df.select(group_col, period_col)
        .distinct()
        .withColumn("_needed", candidate_limit)
    )
    candidates_df = top_per_group_by_quota(
        deduplicated_df.join(limits_df, [group_col, period_col]),
        [group_col, period_col],
        order_by,
        "_needed",
    )
    sorted_df = (
        candidates_df.drop("_needed")
        .repartition(group_col)
        .sortWithinPartitions(group_col, period_col, "rank")
    )

    def apply_quota(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        selected_items = set()
        current_key = (None, None)
        period_count = 0
        for batch in batches:
            ranks = []
            for group, period, item in zip(
                *(batch[name].to_pylist() for name in (group_col, period_col, item_col))
            ):
                if group != current_key[0]:
                    selected_items = set()
                if (group, period) != current_key:
                    current_key, period_count = (group, period), 0
                is_selected = period_count < quota and item not in selected_items
                if is_selected:
                    selected_items.add(item)
                    period_count += 1
                ranks.append(period_count if is_selected else None)
            ranks = pa.array(ranks, pa.int32())
            yield batch.set_column(
                batch.schema.get_field_index("rank"), "rank", ranks
            ).filter(ranks.is_valid())

    return sorted_df.mapInArrow(apply_quota, sorted_df.schema.toNullable())
