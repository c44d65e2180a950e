"""Exact order statistics over groups of any size.

A window sorts each group in a single task, so a plain window is used only when the DataFrame's row
count is small. Larger inputs are range-partitioned into equal-sized slices, regardless of group
boundaries. Windows run within each slice, and one summary row per slice and group propagates state
across slices.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorevane.functions.sql import exprs, literal, quote
from scorevane.operators.layout import broadcast_if_small
from scorevane.workspace import checkpoint_with_metrics

WINDOW_LIMIT_SETTING = "spark.scorevane.windowRows"
WINDOW_LIMIT = 200_000
SLICE_ROWS = 4_000_000
SAMPLED_PER_SLICE, MOST_SAMPLED = 100, 1_000_000
HISTOGRAM_BITS = 12

_CROSS_SLICE_WINDOW = "PARTITION BY _group ORDER BY _slice"


def _counted(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint the DataFrame and return it with its row count, or with 0 if it fits a plain window."""
    spark = df.sparkSession
    df, metrics = checkpoint_with_metrics(df, "count(*) AS rows")
    limit = int(spark.conf.get(WINDOW_LIMIT_SETTING, str(WINDOW_LIMIT)))
    return df, metrics["rows"] if metrics["rows"] > limit else 0


def _window_spec(group_cols: Sequence[str], order_by: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join(group_cols)} ORDER BY {', '.join(order_by)}"


def _with_range_slices(
    df: DataFrame, num_rows: int, group_cols: Sequence[str], order_by: Sequence[str]
) -> tuple[DataFrame, str]:
    """Return the DataFrame with ``_slice`` and ``_group`` added, and a window spec partitioned by both.

    Slice boundaries are estimated from a sample, and each row is assigned to a slice by binary search. The
    assignment is deterministic and needs no shuffle, so the result can be reused without checkpointing.
    """
    num_slices = max(
        math.ceil(num_rows / SLICE_ROWS),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    sort_key = f"struct({', '.join(f'{expr} AS k{i}' for i, expr in enumerate([*group_cols, *order_by]))})"
    fraction = min(SAMPLED_PER_SLICE * num_slices, MOST_SAMPLED) / num_rows
    sample_df = (
        df.selectExpr(f"{sort_key} AS key")
        .sample(min(fraction, 1.0), seed=0)
        .selectExpr("array_agg(key) AS keys")
    )
    quantiles_expr = f"filter(sort_array(keys), (key, place) -> (place + 1) % ceil(size(keys) / {num_slices}) = 0)"
    (bounds_json,) = sample_df.selectExpr(f"to_json({quantiles_expr})").first()
    bounds_expr = (
        f"from_json({literal(bounds_json)}, {literal(sample_df.dtypes[0][1])})"
    )
    keyed_df = df.selectExpr(
        "*",
        f"{sort_key} AS _key",
        f"struct({', '.join(group_cols)}) AS _group",
        "0 AS _slice",
    )
    # Unroll the binary search: Spark compiles a projection per step, but would interpret a lambda over the steps.
    for step in (1 << power for power in reversed(range(num_slices.bit_length()))):
        exceeds_bound = f"get({bounds_expr}, _slice + {step - 1}) < _key"
        keyed_df = keyed_df.withColumn(
            "_slice", F.expr(f"_slice + IF({exceeds_bound}, {step}, 0)")
        )
    return keyed_df.drop("_key"), _window_spec(["_slice", "_group"], order_by)


def with_running_total(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[str], weight: str
) -> DataFrame:
    """Add ``before``, the sum of the integer ``weight`` over the group's preceding rows, and ``total``, the group sum.

    ``order_by`` is ascending and must be unique within each group.
    """

    def preceding_sum_expr(window: str) -> str:
        return f"sum({weight}) OVER ({window} ROWS UNBOUNDED PRECEDING) - {weight} AS before"

    df, rows_to_slice = _counted(df)
    if not rows_to_slice:
        total_expr = (
            f"sum({weight}) OVER (PARTITION BY {', '.join(group_cols)}) AS total"
        )
        return df.selectExpr(
            "*", preceding_sum_expr(_window_spec(group_cols, order_by)), total_expr
        )

    sliced_df, window = _with_range_slices(df, rows_to_slice, group_cols, order_by)
    slice_totals_df = sliced_df.groupBy("_slice", "_group").agg(
        F.expr(f"sum({weight}) AS _size")
    )
    offsets_df = slice_totals_df.selectExpr(
        "_slice",
        "_group",
        f"sum(_size) OVER ({_CROSS_SLICE_WINDOW}) - _size AS _offset",
        "sum(_size) OVER (PARTITION BY _group) AS total",
    )
    joined_df = sliced_df.selectExpr("*", preceding_sum_expr(window)).join(
        broadcast_if_small(offsets_df), ["_slice", "_group"]
    )
    return joined_df.selectExpr(
        *map(quote, df.columns), "_offset + before AS before", "total"
    )


def with_rank(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``rank``, the 1-based row number within each group."""
    running_count_df = with_running_total(df, group_cols, order_by, "1")
    return running_count_df.withColumn("rank", F.expr("before + 1")).drop(
        "before", "total"
    )


def with_lag_and_lead(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[str], value_expr: str
) -> DataFrame:
    """Add ``previous`` and ``next``: the lag and lead of the non-null ``value_expr``, null at group boundaries."""

    def add_lag_and_lead(input_df: DataFrame, window: str) -> DataFrame:
        call_suffix = f"({value_expr}) OVER ({window})"
        return input_df.selectExpr(
            "*", f"lag{call_suffix} AS previous", f"lead{call_suffix} AS next"
        )

    df, rows_to_slice = _counted(df)
    if not rows_to_slice:
        return add_lag_and_lead(df, _window_spec(group_cols, order_by))

    sliced_df, window = _with_range_slices(df, rows_to_slice, group_cols, order_by)
    agg_args = f"({value_expr}, struct({', '.join(order_by)}))"
    endpoints_df = sliced_df.groupBy("_slice", "_group").agg(
        *exprs(f"min_by{agg_args} AS _first", f"max_by{agg_args} AS _last")
    )
    neighbors_df = endpoints_df.selectExpr(
        "_slice",
        "_group",
        f"lag(_last) OVER ({_CROSS_SLICE_WINDOW}) AS _below",
        f"lead(_first) OVER ({_CROSS_SLICE_WINDOW}) AS _above",
    )
    return (
        add_lag_and_lead(sliced_df, window)
        .join(broadcast_if_small(neighbors_df), ["_slice", "_group"])
        .selectExpr(
            *map(quote, df.columns),
            "coalesce(previous, _below) AS previous",
            "coalesce(next, _above) AS next",
        )
    )


def smallest_n_condition(
    df: DataFrame, key_expr: str, limit_fn: Callable[[int], int]
) -> str:
    """Return a SQL predicate matching the ``limit_fn(row_count)`` rows with the smallest ``key_expr``.

    ``key_expr`` must be a bigint expression with unique values. The threshold is found by iteratively
    refining a histogram of a few thousand buckets, so no input rows are sorted or shuffled; a trillion
    rows take four or five single-column scans.
    """
    keys_df = df.selectExpr(f"bigint({key_expr}) AS v")
    low, high, remaining = -(2**63), 2**63 - 1, None
    while True:
        shift = max((high - low).bit_length() - HISTOGRAM_BITS, 0)
        buckets = keys_df.filter(f"v BETWEEN {low} AND {high}").groupBy(
            F.expr(f"shiftright(v, {shift})")
        )
        histogram = sorted(
            buckets.agg(*exprs("min(v)", "max(v)", "count(*)")).collect()
        )
        if remaining is None:
            total = sum(count for *_, count in histogram)
            remaining = limit_fn(total)
            if not 0 < remaining < total:
                return "true" if remaining > 0 else "false"
        for _, low, high, count in histogram:
            if remaining == count:
                return f"({key_expr} <= {high})"
            if remaining < count:
                break
            remaining -= count
        if low == high:
            raise ValueError(
                f"{key_expr} takes the value {low} more than once, so no exact cut exists."
            )


def head(df: DataFrame, key: str, num_rows: int) -> DataFrame:
    """Return the ``num_rows`` rows with the smallest values of the unique integer column ``key``."""
    return df.filter(smallest_n_condition(df, quote(key), lambda total: num_rows))
